"""BPE encoding by proposal and check, and decoding, for whole documents.

Every distinct chunk of text is tokenised once per task. Greedy longest matching proposes a
word's tokens. A token sequence is the BPE encoding exactly if no merge would have joined the
inner ends of two adjacent tokens; all adjacent pairs of a batch are tested together. Only words with a failing pair go through the merges one by one.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .words import WordMemo, annotate

END = "</w>"
#: Words in byte letters that are remembered while a task runs; longer ones are not.
REMEMBERED, LONGEST = 100_000, 40
#: Text encoded at once, in bytes: its tokens take many times the memory of the text.
AT_ONCE = 1 << 20


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordBpe:
    """A lower-casing byte-level BPE with word ends, read from a `tokenizers` JSON text."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.vocab: dict[str, int] = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in {**self.vocab, **self.special}.items()}
        self.words = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.library = Tokenizer.from_str(spec)
        self.seen: dict[str, list[int]] = {}
        self.reach: dict[str, int] = {}  # longest token, by its first three letters
        for token in self.vocab:
            body = token.removesuffix(END)
            self.reach[body[:3]] = max(self.reach.get(body[:3], 1), len(body))
        # each merge (a, b) -> c as numbers; a token's time is the place of the merge that makes it
        ids = self.vocab
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["model"]["merges"]], np.int64).reshape(-1, 3)
        self.width = max(self.names) + 1
        self.made = np.full(self.width, -1)
        self.left, self.right = np.arange(self.width), np.arange(self.width)
        times = np.arange(len(merges))
        self.made[merges[:, 2]], self.left[merges[:, 2]], self.right[merges[:, 2]] = times, merges[:, 0], merges[:, 1]
        keys = merges[:, 0] * self.width + merges[:, 1]
        self.pair_time = np.argsort(keys)
        self.pair_key = keys[self.pair_time]
        # a token is whole if the merges of its own letters lead to it
        self.whole = ~self.crossed(merges[:, 0], merges[:, 1], times)
        alone = np.ones(self.width, bool)
        for (x, y, z), fine in zip(merges.tolist(), self.whole.tolist()):
            alone[z] = fine and alone[x] and alone[y]
        self.whole = alone

    def crossed(self, a: np.ndarray, b: np.ndarray, until: np.ndarray) -> np.ndarray:
        """For each pair of tokens side by side: does some merge before `until` join their inner ends?

        Going back in time, the piece at the end of a and the piece at the start of b fall apart
        into the parts they were made of. Two such pieces merge if their pair's turn comes while
        both exist; at equal turns the pair further left goes first.
        """
        bad = np.zeros(len(a), bool)
        at = np.arange(len(a))
        x, y, x_end, y_end = a, b, until, until
        while len(at):
            keys = x * self.width + y
            place = np.minimum(np.searchsorted(self.pair_key, keys), len(self.pair_key) - 1)
            turn = self.pair_time[place]
            hit = (self.pair_key[place] == keys) & (turn < x_end) & ((turn < y_end) | ((turn == y_end) & (y_end < until[at])))
            bad[at[hit]] = True
            x_made, y_made = self.made[x], self.made[y]
            go = ~hit & (np.maximum(x_made, y_made) >= 0)
            split_x = x_made > y_made
            x, x_end, y, y_end = np.where(split_x, self.right[x], x), np.where(split_x, x_made, x_end), np.where(split_x, y, self.left[y]), np.where(split_x, y_end, y_made)
            at, x, y, x_end, y_end = at[go], x[go], y[go], x_end[go], y_end[go]
        return bad

    def propose(self, word: str) -> list[int]:
        """Greedy longest match over a word's byte letters; the last token carries the word end."""
        whole = self.vocab.get(word + END)
        if whole is not None:
            return [whole]
        vocab, reach, out, at, n = self.vocab, self.reach, [], 0, len(word)
        while at < n:
            for stop in range(min(n, at + reach.get(word[at : at + 3], 2)), at, -1):
                token = vocab.get(word[at:stop] + END if stop == n else word[at:stop])
                if token is not None:
                    out.append(token)
                    at = stop
                    break
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words given in byte letters."""
        proposed = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        word_of = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, place = np.unique(flat[inner] * self.width + flat[inner + 1], return_inverse=True)
        crossed = self.crossed(pairs // self.width, pairs % self.width, np.full(len(pairs), len(self.pair_key) + 1))
        failing = np.concatenate([word_of[inner][crossed[place]], word_of[~self.whole[flat]]])
        merge = self.library.model.tokenize
        for k in np.unique(failing).tolist():
            proposed[k] = [token.id for token in merge(words[k])]
        return proposed

    def chunk_tokens(self, chunks: list[str]) -> list[list[int]]:
        """Token ids of chunks of text that hold no ASCII white space."""
        parts: list[list[str | int]] = []
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        seen, fresh = self.seen, {}  # words in byte letters
        normalize, cut = self.library.normalizer.normalize_str, self.library.pre_tokenizer.pre_tokenize_str
        for chunk in chunks:
            found: list[str | int] = []
            pieces = self.special_split.split(chunk) if self.special_split and "<|" in chunk else [chunk]
            for piece in pieces:
                if piece in self.special:
                    found.append(self.special[piece])
                    continue
                if piece.isascii() and piece.isprintable():
                    words = self.words.findall(piece.lower())
                else:  # the library's Unicode tables decide what is a letter and its lower case
                    words = [w for w, _ in cut(normalize(piece))]
                for word in words:
                    found.append(word)
                    if word not in seen:
                        fresh[word] = None
            parts.append(found)
        seen.update(zip(fresh, self.encode_words(list(fresh))))
        tokens = [seen[found[0]] if len(found) == 1 and found[0] in seen else [t for p in found for t in ([p] if isinstance(p, int) else seen[p])] for found in parts]
        for word in fresh:
            if len(word) > LONGEST:
                del seen[word]
        return tokens


class ChunkTokens:
    """The tokens of all chunks met so far, one after another in one array."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.forget()

    def forget(self) -> None:
        self.flat, self.used = np.empty(1 << 16, np.uint32), 0

    def add(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of each new chunk begin, and how many there are."""
        tokens = self.bpe.chunk_tokens(chunks)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = self.used + np.cumsum(sizes)
        last = int(ends[-1]) if len(ends) else self.used
        if last > len(self.flat):
            self.flat = np.concatenate([self.flat[: self.used], np.empty(max(last - self.used, len(self.flat)), np.uint32)])
        self.flat[self.used : last] = np.fromiter(chain.from_iterable(tokens), np.uint32, last - self.used)
        self.used = last
        return ends - sizes, sizes

    def of(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The tokens of chunks in a row."""
        before = np.cumsum(sizes) - sizes
        return self.flat[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Encode the whole text of each document and decode it again.

    Adds to the columns `keep` (default: all): n_tokens, ids (token ids as little-endian unsigned
    32-bit integers) and decoded (the token strings joined by spaces, as this vocabulary has no
    decoder of its own). Null and empty texts have no tokens. Repeated rows give repeated results;
    an existing column named like an added one is replaced. The vocabulary file is read on the
    driver and sent to the tasks (under 2 MB).
    """
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        bpe = WordBpe(spec.value)
        held = ChunkTokens(bpe)
        memo = WordMemo(held.add, limit=32 << 20, forget=held.forget)
        names = pa.array([bpe.names.get(i) for i in range(bpe.width)], pa.string())

        def encode(texts: pa.Array) -> list[pa.Array]:
            offsets, rows, (starts, sizes) = memo.look_up(texts)
            starts, sizes = starts[rows], sizes[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
            ids = held.of(starts, sizes)
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(pa.array(ids)))
            packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            return [pa.array(np.diff(ends)), packed, pc.binary_join(words, " ")]

        return encode

    return annotate(docs, start, "n_tokens long, ids binary, decoded string", keep, AT_ONCE)
