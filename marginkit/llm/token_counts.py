"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree over its pre-tokens (the pieces that are encoded one by one),
with characters and tokens summed in every node. An edit cuts and encodes only the pieces that
it touches and as many beside them as the cut depends on; then the sums above them are renewed.
The leaves can be stored in a table, so that later edits start from there.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import tokenizer_file
from .words import annotate, hand_back_memory, slices

#: How the vocabulary cuts text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece depends on more than this many characters after it.
AHEAD = 3
#: The leaves of a document's tree as they are stored.
LEAVES = "tree struct<characters: array<int>, tokens: array<int>>"
#: Text whose trees are held at once, in bytes.
AT_ONCE = 1 << 20
#: (first character, character after the last, new text)
Edit = tuple[int, int, str]


class PieceCounter:
    """Cuts text into pieces and counts each piece's tokens, once per distinct piece."""

    def __init__(self, ranks: str, limit: int = 300_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("counts", pat_str=PIECES, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})
        self.cut = regex.compile(PIECES).findall
        self.known: dict[str, int] = {}
        self.limit = limit

    def counts(self, pieces: list[str]) -> list[int]:
        if len(self.known) > self.limit:
            self.known = {}
        known, encode = self.known, self.encoding.encode_ordinary
        for piece in set(pieces).difference(known):
            known[piece] = len(encode(piece))
        return [known[p] for p in pieces]


class CountTree:
    """Pieces of a text as leaves; node k has the children 2k and 2k + 1.

    With the stored `leaves` (characters and tokens of each), the text is neither cut nor encoded.
    """

    def __init__(self, text: str, counter: PieceCounter, leaves: tuple[list[int], list[int]] | None = None):
        self.counter = counter
        if leaves is None:
            self.pieces = counter.cut(text)
            leaves = list(map(len, self.pieces)), counter.counts(self.pieces)
        else:
            ends = np.cumsum(leaves[0], dtype=np.int64).tolist()
            self.pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
        self.size = 1 << max(0, len(self.pieces) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)  # characters, tokens
        own = slice(self.size, self.size + len(self.pieces))
        self.sums[own, 0], self.sums[own, 1] = leaves
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def leaves(self) -> dict[str, list[int]]:
        """Characters and tokens of all leaves that hold text."""
        filled = self.sums[self.size :][self.sums[self.size :, 0] > 0]
        return {"characters": filled[:, 0].tolist(), "tokens": filled[:, 1].tolist()}

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.sums[node, 0])
            if at - start >= left and self.sums[node + 1, 0]:
                start, node = start + left, node + 1
        return node - self.size, start

    def edit(self, first: int, stop: int, new: str) -> None:
        """Replace the characters from `first` up to `stop`."""
        if not self.pieces:
            self.__init__(new, self.counter)
            return
        leaf, start = self.find(max(0, first - AHEAD))
        last, more = self.find(stop)[0], 8
        while True:
            end = min(len(self.pieces), last + more)
            old = "".join(self.pieces[leaf:end])
            text = old[: first - start] + new + old[stop - start :]
            after = len(text) - (len(old) - (stop - start))  # where the untouched rest starts
            bounds, at = {}, len(text)
            for k in range(end - 1, last, -1):  # starts of old pieces behind the edit
                at -= len(self.pieces[k])
                if self.pieces[k]:
                    bounds[at] = k
            fresh, place, join = self.counter.cut(text), 0, None
            for count, piece in enumerate(fresh):
                if place >= after and place in bounds and place + AHEAD <= len(text):
                    join = count, bounds[place]
                    break
                place += len(piece)
            if join or end == len(self.pieces):
                break
            more *= 2
        kept, upto = join or (len(fresh), end)
        self.pieces[leaf:upto] = ["".join(fresh[:kept])] + [""] * (upto - leaf - 1)
        self.sums[self.size + leaf : self.size + upto] = 0
        self.sums[self.size + leaf] = len(self.pieces[leaf]), sum(self.counter.counts(fresh[:kept]))
        low, high = self.size + leaf, self.size + upto - 1
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low : high + 1] = self.sums[2 * low : 2 * high + 2].reshape(-1, 2, 2).sum(axis=1)


def repeated_lines(text: str) -> list[Edit]:
    """Edits that take out every line that was there before in the same text, last one first."""
    seen, edits, at = set(), [], 0
    for line in text.splitlines(keepends=True):
        words = line.strip()
        if words and words in seen:
            edits.append((at, at + len(line), ""))
        seen.add(words)
        at += len(line)
    return edits[::-1]


def shared_ranks(docs: DataFrame, path: str | None) -> Broadcast[str]:
    """The vocabulary file (under 1 MB), sent to the tasks."""
    with open(path or tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def count_tokens(docs: DataFrame, edits: Callable[[str], list[Edit]] = repeated_lines, ranks_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Count each document's tokens before and after its edits.

    `edits` gives a text's edits, each in terms of the text that the edits before it left.
    Adds n_tokens, n_edits and n_tokens_edited. Null and empty texts have no tokens; repeated
    rows give repeated results; existing columns with these names are replaced.
    """
    ranks = shared_ranks(docs, ranks_path)

    def start():
        counter = PieceCounter(ranks.value)

        def count(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for text in texts.to_pylist():
                tree = CountTree(text or "", counter)
                before, todo = tree.tokens, edits(text or "")
                for one in todo:
                    tree.edit(*one)
                rows.append((before, len(todo), tree.tokens))
            return [pa.array(c, pa.int64()) for c in zip(*rows)]

        return count

    return annotate(docs, start, "n_tokens long, n_edits long, n_tokens_edited long", keep)


def count_trees(docs: DataFrame, ranks_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add n_tokens and `tree`, the leaves of each document's tree, to be stored for later edits.

    Null and empty texts have no tokens and no leaves; existing columns with these names are replaced.
    """
    ranks = shared_ranks(docs, ranks_path)

    def start():
        counter = PieceCounter(ranks.value)

        def count(texts: pa.Array) -> list[pa.Array]:
            trees = [CountTree(text or "", counter) for text in texts.to_pylist()]
            form = pa.struct({"characters": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
            return [pa.array([t.tokens for t in trees], pa.int64()), pa.array([t.leaves for t in trees], form)]

        return count

    return annotate(docs, start, f"n_tokens long, {LEAVES}", keep, AT_ONCE)


def apply_edits(stored: DataFrame, edits: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Edit stored documents; only what the edits touch is encoded.

    `stored` comes from `count_trees` with doc_id and text. `edits` has doc_id and `edits`, an
    array<struct<first: int, stop: int, new: string>>, one row for each document; each edit
    replaces the characters from `first` up to `stop` of what the edits before it left, and bounds
    outside the text mean its start or end. The result has the columns of `stored` with text, tree and n_tokens
    renewed. Documents without edits are passed on as they are, edits of unknown documents are
    left out, and a null text is edited as an empty one.
    """
    ranks = shared_ranks(stored, ranks_path)
    changes = edits.where("size(edits) > 0").select(F.col("doc_id").alias("edited_id"), F.col("edits").alias("edits to apply"))
    joined = stored.join(changes, stored["doc_id"] == changes["edited_id"], "left").drop(changes["edited_id"])
    names, schema = stored.columns, stored.schema
    todo = joined["`edits to apply`"].isNotNull()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(ranks.value)
        for batch in batches:
            for part in slices(batch, at_once=AT_ONCE):
                texts, trees, counts = [], [], []
                for text, leaves, own in zip(*(part[c].to_pylist() for c in ("text", "tree", "edits to apply"))):
                    tree = CountTree(text or "", counter, (leaves["characters"], leaves["tokens"]))
                    for one in own:
                        size = int(tree.sums[1, 0])
                        first = min(max(one["first"], 0), size)
                        tree.edit(first, min(max(one["stop"], first), size), one["new"] or "")
                    texts.append("".join(tree.pieces))
                    trees.append(tree.leaves)
                    counts.append(tree.tokens)
                new = {"text": texts, "tree": trees, "n_tokens": counts}
                columns = [pa.array(new[f.name], f.type) if f.name in new else part[f.name] for f in part.schema if f.name != "edits to apply"]
                yield pa.RecordBatch.from_arrays(columns, names)
        hand_back_memory()

    edited = joined.where(todo).mapInArrow(run, schema)
    return joined.where(~todo).select(*(joined[f"`{c}`"] for c in stored.columns)).union(edited)
