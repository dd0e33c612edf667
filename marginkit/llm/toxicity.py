"""Toxicity scores from a bidirectional gated recurrent network over all overlapping windows.

Each word enters the network with what its spelling (letter trigrams) and the word itself say
about toxic texts. The network reads stretches of a text in both directions, pools the states of
every window in them by attention, and a text is as toxic as its most toxic window. Stretches
overlap so that each window lies whole in one of them and words are read little more than once. All
of it is trained in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordMemo, annotate, hand_back_memory, split

#: Words in a window. A window starts at every word, so each passage of this length is read whole.
WINDOW = 24
#: Windows that start in one stretch, and the words that these windows need.
STARTS = 73
STRETCH = STARTS + WINDOW - 1
FEATURES, UNITS = 4, 8


def plain(chunk: str) -> str:
    """A word in lower case without the marks around it."""
    return chunk.lower().strip(".,;:!?\"'()[]{}<>*&%$#|-_=+/\\")


def trigrams(word: str) -> set[str]:
    marked = f"^{word}$"
    return {marked[i : i + 3] for i in range(len(marked) - 2)}


class WordEvidence:
    """Log-odds of words and of their letter trigrams, by the number of labelled texts that hold them."""

    def __init__(self, texts: list[set[str]], toxic: np.ndarray):
        counts = [[Counter(), Counter()] for _ in range(2)]
        for words, label in zip(texts, toxic.astype(int).tolist()):
            counts[0][label].update(words)
            counts[1][label].update({t for w in words for t in trigrams(w)})
        bad = max(1, int(toxic.sum()))
        good = max(1, len(texts) - bad)
        self.words, self.spelling = (
            {k: float(np.log((of[1][k] + 0.5) / (bad + 1)) - np.log((of[0][k] + 0.5 * good / bad) / (good + good / bad))) for k in of[0] | of[1]}
            for of in counts
        )

    def features(self, chunks: list[str]) -> tuple[np.ndarray]:
        out = np.zeros((len(chunks), FEATURES), np.float32)
        for k, chunk in enumerate(chunks):
            word = plain(chunk)
            odds = self.words.get(word)
            spelling = [self.spelling.get(t, 0.0) for t in trigrams(word)] if word else [0.0]
            out[k] = odds or 0.0, odds is None, sum(spelling) / len(spelling), max(spelling)
        return (out,)


@dataclass
class Stretches:
    """All stretches of all texts: first word, end of the text, windows that start there, first stretch of each text."""

    start: np.ndarray
    end: np.ndarray
    held: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> Stretches:
        """A text with fewer words than a window is one window."""
        windows = np.maximum(1, np.diff(offsets) - WINDOW + 1)
        counts = -(-windows // STARTS)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
        skipped = (np.arange(counts.sum()) - np.repeat(first, counts)) * STARTS
        return cls(np.repeat(offsets[:-1], counts) + skipped, np.repeat(offsets[1:], counts), np.minimum(STARTS, np.repeat(windows, counts) - skipped), first)

    def inputs(self, features: np.ndarray, rows: np.ndarray, which: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of some stretches: word inputs (word, feature, stretch), which of them are real words, and which places start a window."""
        at = np.arange(STRETCH)[:, None] + self.start[which]
        real = (at < self.end[which]).astype(np.float32)
        x = np.zeros((STRETCH, FEATURES, at.shape[1]), np.float32)
        if len(rows):
            x = features[rows[np.minimum(at, len(rows) - 1)]].transpose(0, 2, 1) * real[:, None]
        return x, real, np.arange(STARTS)[:, None] < self.held[which]

    def batches(self, features: np.ndarray, rows: np.ndarray, size: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The inputs of all stretches, some at a time."""
        for i in range(0, len(self.start), size):
            yield self.inputs(features, rows, slice(i, i + size))


def slide(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Combine each WINDOW neighbours along the first axis."""
    out = values[:STARTS].copy()
    for k in range(1, WINDOW):
        combine(out, values[k : k + STARTS], out=out)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class GatedReader:
    """The network's weights: for both directions input, bias and state weights, then attention and output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 7) -> GatedReader:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        one = {f"{k}{d}": v for d in "fb" for k, v in (("W", draw(3 * UNITS, FEATURES)), ("c", np.zeros((3 * UNITS, 1), np.float32)), ("U", draw(3 * UNITS, UNITS)))}
        return cls({**one, "a": draw(2 * UNITS), "o": draw(2 * UNITS), "bias": np.full(1, -1, np.float32)})

    def read(self, x: np.ndarray, real: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each word in one direction; padding leaves the state as it is."""
        W, c, U = (self.weights[k + way] for k in "WcU")
        states = np.zeros((len(x), UNITS, x.shape[2]), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            entering = W @ x[t] + c
            gates = sigmoid(entering[: 2 * UNITS] + U[: 2 * UNITS] @ h)
            z, r = gates[:UNITS] * real[t], gates[UNITS:]
            new = np.tanh(entering[2 * UNITS :] + U[2 * UNITS :] @ (r * h))
            if trace is not None:
                trace.append((t, h, z, r, new))
            h = h + z * (new - h)
            states[t] = h
        return states

    def states(self, x: np.ndarray, real: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        return np.concatenate([self.read(x, real, "f", traces[0]), self.read(x, real, "b", traces[1])], axis=1)

    def windows(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Score of the window at every start in each stretch: the states in it, weighted by attention."""
        states = self.states(x, real)
        attention = np.exp(np.tensordot(self.weights["a"], states, (0, 1))) * real
        told = attention * np.tensordot(self.weights["o"], states, (0, 1))
        return slide(np.add, told) / np.maximum(slide(np.add, attention), 1e-9) + self.weights["bias"]

    def pool(self, x: np.ndarray, real: np.ndarray, inside: np.ndarray, traces: tuple = (None, None)):
        states = self.states(x, real, traces)
        level = np.tensordot(self.weights["a"], states, (0, 1)) - 1e4 * (1 - inside)
        share = np.exp(level - level.max(axis=0)) * inside
        share /= np.maximum(share.sum(axis=0), 1e-9)
        pooled = (states * share[:, None]).sum(axis=0)
        return self.weights["o"] @ pooled + self.weights["bias"], states, share, pooled

    def gradient(self, x: np.ndarray, real: np.ndarray, inside: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy of one window a stretch, by backpropagation through time."""
        w, traces = self.weights, ([], [])
        logit, states, share, pooled = self.pool(x, real, inside, traces)
        error = (sigmoid(logit) - toxic) / len(toxic)
        out = {"o": pooled @ error, "bias": error.sum(keepdims=True)}
        d_pooled = w["o"][:, None] * error
        d_share = (states * d_pooled).sum(axis=1)
        d_level = share * (d_share - (share * d_share).sum(axis=0))
        out["a"] = np.einsum("thb,tb->h", states, d_level)
        d_states = share[:, None] * d_pooled + w["a"][:, None] * d_level[:, None]
        for way, trace, own in (("f", traces[0], d_states[:, :UNITS]), ("b", traces[1], d_states[:, UNITS:])):
            U = w["U" + way]
            dW, dc, dU = (np.zeros_like(w[k + way]) for k in "WcU")
            back = np.zeros(own.shape[1:], np.float32)
            for t, h, z, r, new in reversed(trace):
                d = own[t] + back
                d_new = d * z * (1 - new * new)
                d_reset = U[2 * UNITS :].T @ d_new
                full = np.where(real[t] > 0, z, 0)
                d_gates = np.concatenate([d * (new - h) * full * (1 - z), d_reset * h * r * (1 - r)])
                d_in = np.concatenate([d_gates, d_new])
                dW += d_in @ x[t].T
                dc += d_in.sum(axis=1, keepdims=True)
                dU[: 2 * UNITS] += d_gates @ h.T
                dU[2 * UNITS :] += d_new @ (r * h).T
                back = d * (1 - z) + d_reset * r + U[: 2 * UNITS].T @ d_gates
            out |= {"W" + way: dW, "c" + way: dc, "U" + way: dU}
        return out

    def fit(self, x: np.ndarray, real: np.ndarray, inside: np.ndarray, toxic: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over shuffled batches of windows."""
        rng = np.random.default_rng(seed)
        mean, square, steps = {}, {}, 0
        for _ in range(epochs):
            order = rng.permutation(len(toxic))
            for first in range(0, len(order), 128):
                own, steps = order[first : first + 128], steps + 1
                for k, g in self.gradient(x[:, :, own], real[:, own], inside[:, own], toxic[own]).items():
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                    move = rate * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)
                    self.weights[k] = (self.weights[k] - move).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: WordEvidence
    reader: GatedReader

    def score(self, offsets: np.ndarray, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Each text's highest window probability; a text without words is one empty window."""
        if len(offsets) == 1:
            return np.zeros(0)
        stretches = Stretches.of(offsets)
        best = [np.where(starts, self.reader.windows(x, real), -np.inf).max(axis=0) for x, real, starts in stretches.batches(features, rows)]
        return sigmoid(np.maximum.reduceat(np.concatenate(best), stretches.first).astype(float))


def fit_toxicity(texts: list[str | None], toxic: list[int], folds: int = 4) -> ToxicityModel:
    """Train on labelled texts.

    A text's label belongs to its most telling window: first the one with the strongest word,
    then the one that the network itself scores highest. Word evidence for a text comes from
    other folds, so the network learns how far to trust words it has not seen in that text.
    """
    label = np.array(toxic, np.float32)
    offsets, flat = split(pa.array(texts, pa.string()))
    coded = flat.dictionary_encode()
    chunks, codes = np.array(coded.dictionary.to_pylist(), object), coded.indices.to_numpy(zero_copy_only=False)
    words = [plain(chunk) for chunk in chunks]
    sets = [{words[k] for k in np.unique(codes[a:b]).tolist()} - {""} for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    fold = np.random.default_rng(folds).permutation(len(texts)) % folds
    inputs = np.zeros((len(codes), FEATURES), np.float32)
    for k in range(folds):
        others = np.flatnonzero(fold != k)
        evidence = WordEvidence([sets[i] for i in others.tolist()], label[others])
        own = np.flatnonzero(np.repeat(fold, np.diff(offsets)) == k)
        if len(own):
            known, place = np.unique(codes[own], return_inverse=True)
            inputs[own] = evidence.features(chunks[known].tolist())[0][place]
    reader, rows = GatedReader.fresh(), np.arange(len(codes))
    if len(texts):
        stretches = Stretches.of(offsets)
        text = np.repeat(np.arange(len(texts)), np.diff(np.append(stretches.first, len(stretches.start))))
        for turn, epochs in enumerate((12, 8)):
            found = []
            for x, real, starts in stretches.batches(inputs, rows):
                strength = np.where(starts, reader.windows(x, real) if turn else slide(np.maximum, x[:, 0]), -np.inf)
                found.append((strength.max(axis=0), strength.argmax(axis=0)))
            highest, begins = (np.concatenate(parts) for parts in zip(*found))
            # the highest window of each text: sort its stretches by their highest one
            own = np.lexsort((highest, text))[np.append(stretches.first[1:], len(text)) - 1]
            x, real, _ = stretches.inputs(inputs, rows, own)
            place = np.arange(STRETCH)[:, None] - begins[own]
            reader.fit(x, real, real * ((place >= 0) & (place < WINDOW)), label, epochs)
    return ToxicityModel(WordEvidence(sets, label), reader)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 5000, longest: int = 20_000) -> ToxicityModel:
    """Fit on about `sample` labelled documents of at most `longest` characters.

    `labels` holds doc_id and toxic (0 or 1); rows with a null in either are left out. The
    sample is chosen by a hash of doc_id, so every labelled document has the same chance.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    rows = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for r in texts.join(F.broadcast(chosen), "doc_id").toLocalIterator())
    model = fit_toxicity([r[1] for r in rows], [r[2] for r in rows])
    del rows
    hand_back_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add score (0 to 1, higher: more likely toxic) and predicted (1 from 0.5 on) to each document.

    Null and empty texts get the score of an empty window. Repeated rows give repeated results;
    no column but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        trained = shared.value
        memo = WordMemo(trained.evidence.features)

        def score(texts: pa.Array) -> list[pa.Array]:
            offsets, rows, (features,) = memo.look_up(texts)
            scores = trained.score(offsets, rows, features)
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

        return score

    return annotate(docs, start, "score double, predicted int", keep)
