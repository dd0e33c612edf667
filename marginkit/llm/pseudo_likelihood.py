"""Masked pseudo-likelihood: how well each token of a text is predicted from both its sides.

Words are cut into the tokens of a fixed public byte-level vocabulary, so every text has tokens
of its own and none stands for a class. A network with one hidden layer predicts a masked token
from its left and right neighbour. Its output is a tree of yes-or-no choices with a token at each
leaf and frequent tokens near the root: the chances of all tokens sum to one, and one token costs
as many steps as it lies deep. It is trained on all windows of the corpus, weighted by their
counts, by workers that train side by side and average their weights. A text's score is the sum
of the log-probabilities of its tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import materialize

from .bpe import tokenizer_file
from .token_counts import PieceCounter
from .words import annotate, hand_back_memory, slices, split, sums

#: Width of the hidden layer; its last unit is always 1, which gives every choice a bias.
HIDDEN = 24
#: Passes over all windows, each followed by an average; different windows a worker takes at least.
ROUNDS, SHARE = 2, 1_000_000
#: A window that occurs more often is trained in several steps of at most this weight.
HEAVY = 16
BATCH = 2048
#: Rows of weights that are averaged together.
BLOCK = 256
#: Windows a task counts together, and rows it hands on at once.
COUNTED, HANDED_ON = 6_000_000, 1 << 17
#: White space that words may hold, since only ASCII white space parts them.
OTHER_SPACE = r"[\pZ\x{85}]"


class Subwords:
    """Token ids of white-space words; the number after the last id is the edge of a text."""

    def __init__(self, ranks: str):
        self.encoding = PieceCounter(ranks).encoding
        self.edge = self.encoding.n_vocab
        self.size = self.edge + 1
        self.opens = np.array([t.startswith(b" ") for _, t in sorted((self.encoding.encode_single_token(t), t) for t in self.encoding.token_byte_values())])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all words, where each word's begin, and how many it has; a space goes before every word."""
        apart = pc.match_substring_regex(words, OTHER_SPACE)
        plain = words.filter(pc.invert(apart))
        tokens, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(plain):
            # a token opens with a space only at the start of a word, so these words are encoded as one text
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(plain)], pa.int32()), plain), pa.scalar(" ", plain.type))
            tokens = self.encoding.encode_to_numpy(" " + joined[0].as_py()).astype(np.int32)
            sizes = np.diff(np.flatnonzero(self.opens[tokens]), append=len(tokens))
        others = [np.array(self.encoding.encode_ordinary(" " + word), np.int32) for word in words.filter(apart).to_pylist()]
        order = np.argsort(apart.to_numpy(zero_copy_only=False), kind="stable")
        own = np.empty(len(words), np.int64)
        own[order] = np.concatenate([sizes, np.array([len(ids) for ids in others], np.int64)])
        first = np.empty(len(words), np.int64)
        first[order] = np.cumsum(own[order]) - own[order]
        return np.concatenate([tokens, *others]), first, own

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, token offsets per text, and one number for each token with its left and right neighbour.

        Each distinct word of these texts is encoded once; nothing is kept for the next ones.
        """
        offsets, flat = split(texts)
        coded = flat.dictionary_encode()
        tokens, first, sizes = self.encode(coded.dictionary)
        words = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[words])])
        at = np.repeat(first[words] - ends[:-1], sizes[words])
        at += np.arange(len(at))
        tokens, ends = tokens[at], ends[offsets]
        del at
        return np.diff(offsets), ends, self.keys(*neighbours(ends, tokens, self.edge), tokens)

    def keys(self, left: np.ndarray, right: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """One number for each window."""
        keys = left.astype(np.int64)
        for part in (right, tokens):
            keys *= self.size
            keys += part
        return keys


def unpacked(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left neighbour, right neighbour and token of windows given as one number."""
    return keys // size // size, keys // size % size, keys % size


def neighbours(offsets: np.ndarray, tokens: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """Left and right neighbour of every token."""
    left, right = np.full_like(tokens, edge), np.full_like(tokens, edge)
    left[1:], right[:-1] = tokens[:-1], tokens[1:]
    full = np.diff(offsets) > 0
    left[offsets[:-1][full]], right[offsets[1:][full] - 1] = edge, edge
    return left, right


def window_counts(docs: DataFrame, ranks) -> DataFrame:
    """How often each token stands between each two neighbours, over all texts: window, n."""

    def count(batches):
        subwords, held = Subwords(ranks.value), []

        def counted() -> list[pa.RecordBatch]:
            keys = np.concatenate(held)
            held.clear()
            keys, n = np.unique(keys, return_counts=True)
            return pa.table({"window": keys, "n": n.astype(np.int64)}).to_batches(HANDED_ON)

        for batch in batches:
            for part in slices(batch):
                held.append(subwords.windows(part["text"])[2])
                if sum(map(len, held)) >= COUNTED:
                    yield from counted()
        if held:
            yield from counted()
        del subwords
        hand_back_memory()

    return docs.select("text").mapInArrow(count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))


@dataclass
class ChoiceTree:
    """The choices on the way from the root to each token: numbers of inner nodes, and 1 or -1 for the side taken."""

    first: np.ndarray
    depth: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    bias: np.ndarray

    @classmethod
    def grow(cls, counts: np.ndarray) -> ChoiceTree:
        """A Huffman tree; with the bias alone, every token has its share of the counts."""
        size = len(counts)
        weight = [*counts.tolist(), *[0] * (size - 1)]
        parent, side = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.float32)
        bias = np.zeros(size - 1, np.float32)
        heap = [(n, k) for k, n in enumerate(weight[:size])]
        heapq.heapify(heap)
        for node in range(size, 2 * size - 1):
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], side[[a, b]] = node, (-1, 1)
            bias[node - size] = np.log(m / n)
            heapq.heappush(heap, (n + m, node))
        at, tokens, steps = np.arange(size), np.arange(size), []
        while len(at):
            going = at != 2 * size - 2
            at, tokens = at[going], tokens[going]
            steps.append((tokens, parent[at] - size, side[at]))
            at = parent[at]
        tokens, nodes, sides = map(np.concatenate, zip(*steps))
        order = np.argsort(tokens, kind="stable")
        depth = np.bincount(tokens, minlength=size)
        return cls(np.cumsum(depth) - depth, depth, nodes[order], sides[order], bias)

    def ways(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All choices for these tokens: where each token's begin, whose they are, nodes and sides."""
        depth = self.depth[tokens]
        starts = np.cumsum(depth) - depth
        own = np.repeat(np.arange(len(tokens)), depth)
        at = np.arange(len(own)) + (self.first[tokens] - starts)[own]
        return starts, own, self.nodes[at], self.sides[at]


def summed(index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different numbers in `index`, how often each occurs, and the sum of its rows."""
    order = np.argsort(index)
    ranked = index[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return ranked[starts], np.diff(np.append(starts, len(index))), np.add.reduceat(values.take(order, axis=0), starts, axis=0)


@dataclass
class WindowNetwork:
    """Weights by part (left neighbour, right neighbour, choice), number and hidden unit."""

    tree: ChoiceTree
    weights: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 5) -> WindowNetwork:
        tree = ChoiceTree.grow(counts)
        weights = np.random.default_rng(seed).normal(0, 0.3, (3, len(counts) + 1, HIDDEN)).astype(np.float32)
        weights[:, :, -1] = np.array([[20], [0], [0]])
        weights[2] = 0
        weights[2, : len(tree.bias), -1] = tree.bias
        return cls(tree, weights)

    def log_chances(self, left: np.ndarray, right: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Log-probability of each token between its neighbours."""
        a, b, out = self.weights
        found = np.zeros(len(tokens), np.float32)
        for i in range(0, len(tokens), BATCH):
            part = slice(i, i + BATCH)
            hidden = np.tanh(a.take(left[part], axis=0) + b.take(right[part], axis=0))
            starts, own, nodes, sides = self.tree.ways(tokens[part])
            level = sides * np.einsum("nh,nh->n", hidden.take(own, axis=0), out.take(nodes, axis=0))
            found[part] = np.add.reduceat(np.minimum(level, 0) - np.log(1 + np.exp(-np.abs(level))), starts)
        return found

    def train(self, left: np.ndarray, right: np.ndarray, tokens: np.ndarray, n: np.ndarray, rate: float, squares: np.ndarray, seen: np.ndarray) -> None:
        """One pass over windows that occur n times; each row of weights has its own falling step size.

        `squares` and `seen` collect, for each row, squared gradients and how often it was moved.
        """
        a, b, out = self.weights
        for i in range(0, len(tokens), BATCH):
            part = slice(i, i + BATCH)
            hidden = np.tanh(a.take(left[part], axis=0) + b.take(right[part], axis=0))
            starts, own, nodes, sides = self.tree.ways(tokens[part])
            spread, chosen = hidden.take(own, axis=0), out.take(nodes, axis=0)
            error = (sides * n[part][own] / (1 + np.exp(np.clip(sides * np.einsum("nh,nh->n", spread, chosen), -60, 60))))[:, None]
            back = np.add.reduceat(error * chosen, starts, axis=0) * (1 - hidden * hidden)
            for k, index, gradient in ((0, left[part], back), (1, right[part], back), (2, nodes, error * spread)):
                rows, times, total = summed(index, gradient)
                squares[k, rows] += (total * total).mean(axis=1)
                seen[k, rows] += times
                self.weights[k, rows] += rate * total / np.sqrt(squares[k, rows] + 1e-6)[:, None]


def in_steps(windows: np.ndarray, n: np.ndarray, size: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Left, right, token and weight of windows in random order, the heavy ones in several equal parts."""
    times = -(-n // HEAVY)
    order = rng.permutation(np.repeat(np.arange(len(n)), times))
    return *unpacked(windows[order], size), (n / times).astype(np.float32)[order]


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and counts in runs of about SHARE, so that a worker's memory does not grow with its share."""
    held, rows = [], 0
    for batch in batches:
        held.append((batch["window"].to_numpy(), batch["n"].to_numpy()))
        rows += batch.num_rows
        if rows >= SHARE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*held)))


def train_network(windows: DataFrame, size: int) -> WindowNetwork:
    """Rounds of training in parallel on all windows, each followed by an average.

    The number of workers follows the number of different windows. A row of weights is averaged
    over the workers that moved it, by how often they did, so rare tokens keep what few workers
    learned. Only the averages come to the driver (vocabulary size x hidden units).
    """
    # in order of a hash, so that training does not depend on how rows arrived
    windows = materialize(windows.sortWithinPartitions(F.xxhash64("window"), "window"))
    counts, different = np.ones(size - 1, np.int64), 0
    for row in windows.groupBy((F.col("window") % size).alias("token")).agg(F.sum("n").alias("n"), F.count("*").alias("windows")).collect():
        counts[row["token"]] += row["n"]
        different += row["windows"]
    network = WindowNetwork.fresh(counts)
    if not different:
        return network
    dealt = windows.coalesce(-(-different // SHARE))
    for turn in range(ROUNDS):
        given = windows.sparkSession.sparkContext.broadcast(network)

        def work(batches, given=given, turn=turn):
            own = WindowNetwork(given.value.tree, given.value.weights.copy())
            squares, seen = np.zeros(own.weights.shape[:2], np.float32), np.zeros(own.weights.shape[:2], np.float32)
            rng, first = np.random.default_rng(turn), None
            for keys, n in gathered(batches):
                first = int(keys[0]) if first is None else first
                own.train(*in_steps(keys, n, size, rng), 0.3 / (turn + 1), squares, seen)
            rows, moved = own.weights.reshape(-1, HIDDEN), seen.ravel()
            blocks = [k for k in range(0, len(rows), BLOCK) if moved[k : k + BLOCK].any()]
            columns = [[k // BLOCK for k in blocks], [first] * len(blocks), [rows[k : k + BLOCK].tobytes() for k in blocks], [moved[k : k + BLOCK].tobytes() for k in blocks]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["block", "first", "rows", "moved"])
            del own, rows, squares, seen, moved, columns
            hand_back_memory()

        def average(table: pa.Table) -> pa.Table:
            table = table.sort_by("first")
            total, moved = 0.0, 0.0
            for rows, times in zip(table["rows"].to_pylist(), table["moved"].to_pylist()):
                times = np.frombuffer(times, np.float32).astype(float)[:, None]
                total, moved = total + times * np.frombuffer(rows, np.float32).reshape(-1, HIDDEN), moved + times
            mean = (total / np.maximum(moved, 1)).astype(np.float32)
            return pa.table({"block": table["block"][:1], "rows": pa.array([mean.tobytes()], pa.binary()), "moved": pa.array([(moved > 0).tobytes()], pa.binary())})

        found = dealt.mapInArrow(work, "block int, first long, rows binary, moved binary").groupBy("block").applyInArrow(average, "block int, rows binary, moved binary")
        weights = network.weights.copy()
        rows = weights.reshape(-1, HIDDEN)
        for row in found.toLocalIterator():
            moved = np.frombuffer(row["moved"], bool)
            rows[row["block"] * BLOCK :][: len(moved)][moved] = np.frombuffer(row["rows"], np.float32).reshape(-1, HIDDEN)[moved]
        network = WindowNetwork(network.tree, weights)
    return network


def score_documents(docs: DataFrame, keep: list[str] | None = None, ranks_path: str | None = None) -> DataFrame:
    """Train on all texts of `docs` and score each of them.

    Adds n_words, log_likelihood (the sum over all tokens, 0 without words) and mean_log_likelihood
    (per word; null without words). Any run of ASCII white space counts as one space. Null texts
    have no words; repeated rows count as often as they occur and give repeated results; existing
    columns with these names are replaced.
    """
    context = docs.sparkSession.sparkContext
    with open(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        text = f.read()
    ranks = context.broadcast(text)
    shared = context.broadcast(train_network(window_counts(docs, ranks), Subwords(text).size))

    def start():
        subwords, network = Subwords(ranks.value), shared.value

        def score(texts: pa.Array) -> list[pa.Array]:
            words, offsets, keys = subwords.windows(texts)
            coded = pa.array(keys).dictionary_encode()
            chances = network.log_chances(*unpacked(coded.dictionary.to_numpy(), subwords.size)).astype(float)
            total = sums(chances[coded.indices.to_numpy()], offsets)
            n = pa.array(words)
            return [n, pa.array(total), pc.divide(pa.array(total), pc.if_else(pc.equal(n, 0), None, n).cast(pa.float64()))]

        return score

    return annotate(docs, start, "n_words long, log_likelihood double, mean_log_likelihood double", keep)
