"""Language identification with unigram piece models that sum over all segmentations.

The pieces are those of a fixed public vocabulary; each language only has its own
probabilities for them. A word's probability is the sum over every way to cut it into pieces,
found by the forward algorithm, so no single segmentation has to be right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marginkit.plans.sizing import checked_broadcast

from .bpe import tokenizer_file
from .words import WordMemo, annotate, split, sums

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Up to this length the sums of a run of letters cannot vanish; longer ones are rescaled letter by letter.
SHORT = 25
START = "▁"
#: As many usual letters are added to a text when its letters are judged, so that a short text is never odd.
USUAL_LETTERS = 100
#: Pieces that end at the same place and are equally long: end, length, numbers of their words and of the pieces.
Pieces = tuple[int, int, np.ndarray, np.ndarray]


def letter_runs(chunk: str) -> list[str]:
    """Lower-case words of a chunk of text, each with the mark of a word start."""
    return [START + w for w in LETTERS.findall(chunk.lower())]


def parts(word: str) -> list[str]:
    """A word as it is learned from: a long one in parts, of which only the first has the mark of a word start."""
    return [word[i : i + SHORT] for i in range(0, len(word), SHORT)]


@dataclass
class PieceModels:
    """Piece probabilities, one column per language; row 0 stands for letters outside the vocabulary.

    `usual` is the mean log-probability of a letter of each language in the texts it was learned from.
    """

    languages: list[str]
    pieces: dict[str, int]
    chance: np.ndarray
    usual: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.reach: dict[str, int] = {}  # longest piece, by its first two letters
        for piece in self.pieces:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 1), len(piece))
        self.longest = max(self.reach.values(), default=1)

    def lattice(self, words: list[str]) -> list[Pieces]:
        """All pieces that the words hold, by their end and then by their length."""
        get, reach, found = self.pieces.get, self.reach, []
        for k, w in enumerate(words):
            size = len(w)
            for at in range(size):
                found += (k, at + 1, 1, get(w[at], 0))
                for stop in range(at + 2, min(size, at + reach.get(w[at : at + 2], 1)) + 1):
                    if (piece := get(w[at:stop])) is not None:
                        found += (k, stop, stop - at, piece)
        k, stop, length, piece = np.array(found, np.int32).reshape(-1, 4).T
        place = stop * (self.longest + 1) + length
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        return [(int(stop[own[0]]), int(length[own[0]]), k[own], piece[own]) for own in np.split(order, cuts) if len(own)]

    def forward(self, lattice: list[Pieces], words: list[str]) -> np.ndarray:
        """Probability of each word's first letters up to each end, summed over segmentations."""
        alpha = np.zeros((max(map(len, words), default=0) + 1, len(words), len(self.languages)))
        alpha[0] = 1
        for stop, length, own, piece in lattice:
            alpha[stop, own] += alpha[stop - length, own] * self.chance[piece]
        return alpha

    def log_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        while order and len(words[order[-1]]) > SHORT:
            long = order.pop()
            out[long] = self.log_long(words[long])
        for first in range(0, len(order), 8192):
            own = order[first : first + 8192]
            part = [words[k] for k in own]
            alpha = self.forward(self.lattice(part), part)
            ends = list(map(len, part))
            out[own] = np.log(alpha[ends, np.arange(len(own))])
        return out

    def log_long(self, word: str) -> np.ndarray:
        """The same for one word of any length, by the forward algorithm with sums rescaled at each letter."""
        get, reach = self.pieces.get, self.reach
        logs = np.zeros(len(self.languages))
        ahead = np.zeros((self.longest + 1, len(self.languages)))  # sums up to this letter and those after it
        ahead[0] = 1
        for at in range(len(word)):
            found = {1: get(word[at], 0)}
            for length in range(2, min(len(word) - at, reach.get(word[at : at + 2], 1)) + 1):
                if (piece := get(word[at : at + length])) is not None:
                    found[length] = piece
            ahead[list(found)] += ahead[0] * self.chance[list(found.values())]
            ahead[:-1] = ahead[1:]
            ahead[-1] = 0
            scale = ahead.max(axis=0)
            ahead /= scale
            logs += np.log(scale)
        return logs + np.log(ahead[0])

    def log_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of chunks of text, and how many letters each holds."""
        runs = [letter_runs(c) for c in chunks]
        distinct = list(dict.fromkeys(w for r in runs for w in r))
        number = dict(zip(distinct, range(len(distinct))))
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs], dtype=np.int64)]).astype(np.int64)
        flat = np.fromiter((number[w] for r in runs for w in r), np.int64, int(offsets[-1]))
        letters = np.fromiter((len(w) - len(START) for w in distinct), np.int64, len(distinct))
        return sums(self.log_words(distinct)[flat], offsets).astype(np.float32), sums(letters[flat], offsets)


def fit_pieces(counts: dict[str, dict[str, int]], pieces: dict[str, int], rounds: int = 4, smoothing: float = 0.05) -> PieceModels:
    """Expectation maximisation of each language's piece probabilities from its word counts."""
    languages = sorted(counts)
    words = sorted({w for c in counts.values() for w in c}, key=lambda w: (len(w), w))
    weight = np.array([[counts[g].get(w, 0) for g in languages] for w in words], float).reshape(len(words), len(languages))
    size = max(pieces.values(), default=0) + 1
    model = PieceModels(languages, pieces, np.full((size, len(languages)), 1 / size))
    blocks = [(model.lattice(words[i : i + 8192]), words[i : i + 8192], weight[i : i + 8192]) for i in range(0, len(words), 8192)]
    for _ in range(rounds):
        expected = np.full_like(model.chance, smoothing)
        for lattice, own, count in blocks:
            alpha, rows = model.forward(lattice, own), np.arange(len(own))
            ends = np.array([len(w) for w in own])
            beta = np.zeros_like(alpha)
            beta[ends, rows] = count / alpha[ends, rows]
            for stop, length, holders, piece in reversed(lattice):
                share = model.chance[piece] * beta[stop, holders]
                for g in range(len(languages)):
                    expected[:, g] += np.bincount(piece, share[:, g] * alpha[stop - length, holders, g], size)
                beta[stop - length, holders] += share
        model.chance = expected / expected.sum(axis=0)
    letters = np.array([[len(w.removeprefix(START))] for w in words]).reshape(-1, 1)
    model.usual = (weight * model.log_words(words)).sum(axis=0) / (weight * letters).sum(axis=0)
    return model


def read_pieces(path: str) -> dict[str, int]:
    """Lower-case pieces of a SentencePiece vocabulary, numbered from 1."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return {p: i for i, p in enumerate(dict.fromkeys(p for p in found if p == p.lower()), 1)}


def learn_languages(labelled: DataFrame, vocabulary: str | None = None, docs_per_language: int = 300, longest: int = 20_000) -> PieceModels:
    """Fit the models on a bounded sample of labelled texts: `text` and non-null `lang`.

    The sample holds up to `docs_per_language` different texts of at most `longest` characters
    for each language, chosen by a hash of the text. Only hashes are ranked; then the chosen
    texts alone are fetched.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest))
    hashed = usable.select("lang", "text", F.xxhash64("text").alias("hash"))
    order = F.row_number().over(W.partitionBy("lang").orderBy("hash"))
    lowest = hashed.select("lang", "hash").distinct().withColumn("at", order).where(F.col("at") <= docs_per_language)
    bounds = checked_broadcast(lowest.groupBy("lang").agg(F.max("hash").alias("last")))
    chosen = hashed.join(bounds, "lang").where("hash <= last").groupBy("lang", "hash").agg(F.min("text").alias("text"))
    counts: dict[str, dict[str, int]] = {}
    for row in chosen.toLocalIterator():
        own = counts.setdefault(row["lang"], {})
        for word in letter_runs(row["text"]):
            for part in parts(word):
                own[part] = own.get(part, 0) + 1
    return fit_pieces(counts, read_pieces(vocabulary or tokenizer_file("piece_bpe_32k.model")))


def predict_languages(docs: DataFrame, models: PieceModels, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score (the language's share of the probability, 0 to 1) and oddity to each document.

    The oddity tells how improbable the letters are in that language, against those it was
    learned from: about 1 for its own texts, more for languages that were not learned. Texts
    that are null or hold no letter get `und` with score 1; if no language was learned, texts
    with letters get `und` with score 0; both have no oddity. Other columns are never used. Repeated rows
    give repeated results. The models are sent to the tasks (vocabulary size x languages).
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        memo = WordMemo(model.log_chunks)

        def predict(texts: pa.Array) -> list[pa.Array]:
            offsets, rows, (logs, letters) = memo.look_up(texts)
            total = sums(logs[rows].astype(float), offsets)
            size = sums(letters[rows], offsets)
            lettered = size > 0
            if not model.languages:
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.where(lettered, 0.0, 1.0)), pa.nulls(len(texts), pa.float64())]
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            usual = model.usual[best]
            oddity = (total.max(axis=1) + USUAL_LETTERS * usual) / ((size + USUAL_LETTERS) * usual)
            return [
                pa.array(names[np.where(lettered, best, -1)], pa.string()),
                pa.array(np.where(lettered, score, 1.0)),
                pa.array(oddity, pa.float64(), mask=~lettered),
            ]

        return predict

    return annotate(docs, start, "lang_pred string, score double, oddity double", keep)
