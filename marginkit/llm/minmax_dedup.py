"""Near-duplicate documents by min-max hashing of word shingles, confirmed on full sets.

Under each random permutation both the smallest and the largest shingle are kept, so half as
many permutations give a signature of the same length. Documents that agree on a band of the
signature are compared by their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import checked_broadcast, materialize

from .components import components
from .words import WordMemo, annotate

SHINGLE = 5
#: Two permutations (two minima, two maxima) make a band: at similarity 0.75 a pair is missed
#: by all bands once in about nine thousand times.
BANDS, PER_BAND = 24, 2
#: Two bits of each extreme under these many permutations estimate a pair's similarity.
PERMUTATIONS = 256
#: Documents and shingles in a block of a large bucket.
BLOCK_DOCS, BLOCK_SHINGLES = 2048, 4_000_000
SIMILAR = 75
PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes of the distinct five-word shingles of texts."""

    def __init__(self) -> None:
        self.memo = WordMemo(lambda words: (pd.util.hash_array(np.array(words, object), categorize=False),))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text; fewer than five words count as one shingle."""
        offsets, rows, (hashes,) = self.memo.look_up(pc.ascii_lower(pc.fill_null(texts, "")))
        words = hashes[rows]
        count = max(0, len(words) - SHINGLE + 1)
        rolled = np.zeros(count, np.uint64)
        for k in range(SHINGLE):
            rolled = rolled * PRIME + words[k : k + count]
        rolled = mix(rolled)
        out = []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if stop - start >= SHINGLE:
                out.append(np.unique(rolled[start : stop - SHINGLE + 1]))
                continue
            short = np.full(int(stop > start), stop - start, np.uint64)
            for word in words[start:stop]:
                short = short * PRIME + word
            out.append(mix(short))
        return out


def extremes(sets: list[np.ndarray], permutations: int, seed: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The smallest (side 0) and largest (side 1) value of each non-empty set under each permutation."""
    rng = np.random.default_rng(seed)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    for turn in range(permutations):
        salt, factor = rng.integers(0, 2**63, 2, np.uint64)
        dealt = (flat ^ salt) * (factor * np.uint64(2) + np.uint64(1))
        for side, extreme in enumerate((np.minimum, np.maximum)):
            yield turn, side, mix(extreme.reduceat(dealt, starts))


def note(bits: np.ndarray, turn: int, side: int, value: np.ndarray) -> None:
    """Put two bits of the values of one permutation in their place, 32 pairs of bits to a number."""
    bits[:, turn // 16] |= (value & np.uint64(3)) << np.uint64(turn % 16 * 4 + 2 * side)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set one key per band, from its smallest and largest values under the
    band's permutations, then two bits of the extremes under every permutation."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    bits = np.zeros((len(sets), PERMUTATIONS // 16), np.uint64)
    for turn, side, value in extremes(sets, PERMUTATIONS, seed=75):
        note(bits, turn, side, value)
        if turn < BANDS * PER_BAND:
            keys[:, turn // PER_BAND] = mix(keys[:, turn // PER_BAND] * PRIME + value)
    return np.hstack([keys, bits])


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the whole shingle set of each text, as sorted 64-bit hashes."""

    def start():
        shingler = Shingler()
        return lambda texts: [pa.array([own.tobytes() for own in shingler.sets(texts)], pa.binary())]

    return annotate(docs, start, "shingles binary", ["doc_id"])


def members_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in a pair; up to a bound the ids are sent to where docs is read."""
    paired = checked_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return docs.join(paired, "doc_id", "left_semi")


def linked_groups(members: pa.Table) -> pa.Table:
    """Links a, b between groups of one bucket (or of two blocks of it), by the whole shingle sets.

    Each document outside the bucket's main group is compared with all others at once. Two groups
    are linked by one row, however many of their documents are alike.
    """
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    root, outside = members["root"].to_numpy().copy(), members["outside"].to_numpy()
    marked, links = np.zeros(len(values), np.int32), []
    for k in np.flatnonzero(outside).tolist():
        own = place[starts[k] : starts[k] + sizes[k]]
        marked[own] = 1
        shared = np.add.reduceat(marked[place], starts)
        marked[own] = 0
        alike = 100 * shared >= SIMILAR * (sizes[k] + sizes - shared)
        for other in np.unique(root[alike & (root != root[k])]).tolist():
            links.append((int(root[k]), other))
            root[root == other] = root[k]
    return pa.table([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])


def links_between_groups(open_buckets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between groups that share a bucket (key, doc_id, n, root, outside).

    A large bucket is dealt into blocks and every two blocks meet in a task, so a task holds two
    blocks of sets at most.
    """
    totals = open_buckets.groupBy("key").agg(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    ids = checked_broadcast(open_buckets.select("doc_id").distinct())
    sets = shingle_sets(docs.join(ids, "doc_id", "left_semi")).where("length(shingles) > 0").dropDuplicates(["doc_id"])
    blocks = F.ceil("blocks").cast("int")
    placed = open_buckets.join(totals, "key").select("key", "doc_id", "root", "outside", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("own"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "root", "outside")
    return dealt.join(sets, "doc_id").groupBy("key", "i", "j").applyInArrow(linked_groups, "a long, b long").distinct()


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest of the whole set, and signature (null for an empty set)."""

    def start():
        shingler = Shingler()

        def describe(texts: pa.Array) -> list[pa.Array]:
            sets = shingler.sets(texts)
            full = [s for s in sets if len(s)]
            made = iter(signatures(full).view(np.int64)) if full else iter(())
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([next(made) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]

        return describe

    return annotate(docs, start, "n_shingles long, digest binary, signature array<long>", ["doc_id"])


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs a, b whose full shingle sets are similar enough; only texts that are in a pair are moved."""
    pairs = materialize(pairs)
    texts = members_of(pairs, docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text"), "a")

    def run(batches):
        shingler = Shingler()
        for batch in batches:
            # few distinct texts on the left: each is cut into shingles once per batch
            left = batch["text"].dictionary_encode()
            sets = shingler.sets(left.dictionary)
            others = shingler.sets(batch["text_b"])
            shared = np.array([len(np.intersect1d(sets[k], o, assume_unique=True)) for k, o in zip(left.indices.to_pylist(), others)], np.int64)
            union = np.array([len(sets[k]) + len(o) for k, o in zip(left.indices.to_pylist(), others)], np.int64) - shared
            yield batch.select(["a", "b"]).filter(pa.array((100 * shared >= SIMILAR * union) & (union > 0)))

    return both.select("a", "b", "text", "text_b").mapInArrow(run, "a long, b long")


def close_in_size(n: str, m: str) -> str:
    return f"100 * least({n}, {m}) >= {SIMILAR} * greatest({n}, {m})"


def alike(x: str, y: str) -> str:
    """Whether two sets can be similar enough by their signature bits.

    Of 512 two-bit values about 96 differ at similarity 0.75; more than 145 differ, or more than 48
    of the first quarter, in fewer than one of ten million such pairs. Most pairs with a similarity
    under 0.55 are turned away.
    """
    differ = [f"bit_count(({x}[{i}] ^ {y}[{i}] | shiftright({x}[{i}] ^ {y}[{i}], 1)) & {0x5555555555555555}L)" for i in range(PERMUTATIONS // 16)]
    return f"{' + '.join(differ[:4])} <= 48 and {' + '.join(differ)} <= 145"


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by a shingle similarity of 0.75 or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable) and kept (whether that is the document itself). Texts that are null, empty or
    without words link with nothing. Documents with equal sets are first taken together, so
    exact copies cost one row. In each bucket every member is compared with its first member;
    then only members outside the bucket's largest group are compared with the rest, all by their
    whole sets, which leaves no pair between different groups unseen. Rows that repeat a doc_id are
    given the same group; doc_id must not be null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(sketch(docs))
    full = sketches.where("n_shingles > 0")
    same = full.groupBy("digest").agg(F.min("doc_id").alias("rep"))
    one = full.join(same, (full["digest"] == same["digest"]) & (full["doc_id"] == same["rep"]), "left_semi")
    one = materialize(one.select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"]))
    bits = one.select(F.col("doc_id").alias("owner"), F.slice("signature", BANDS + 1, PERMUTATIONS // 16).alias("bits"))
    unique = one.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode(F.slice("signature", 1, BANDS)).alias("band", "key"))
    first = unique.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("*").alias("size")).where("size > 1")
    members = materialize(unique.join(first, "key").select("band", "key", "doc_id", "n", "first"))

    pairs = members.where("doc_id != first.doc_id and " + close_in_size("n", "first.n")).selectExpr("first.doc_id as a", "doc_id as b").distinct()
    pairs = pairs.join(bits.toDF("b", "bits_b"), "b").join(bits.toDF("a", "bits_a"), "a").where(alike("bits_a", "bits_b")).select("a", "b")
    links = materialize(confirm(pairs, docs))
    groups = components(links)

    placed = members.join(groups, members["doc_id"] == groups["node"], "left").select("band", "key", "doc_id", "n", F.col("first.doc_id").alias("first"), F.coalesce("root", "doc_id").alias("root"))
    sizes = placed.groupBy("key", "root").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "root")).alias("largest"), F.count("*").alias("groups"), F.sum("size").alias("all")).where("groups > 1 and all > 2")
    open_buckets = materialize(placed.join(largest.selectExpr("key", "largest.root as main"), "key").selectExpr("key", "doc_id", "n", "root", "root != main as outside"))
    late = links_between_groups(open_buckets, docs)
    groups = components(groups.toDF("a", "b").union(late))

    roots = same.join(groups, same["rep"] == groups["node"], "left").select("digest", F.coalesce("root", "rep").alias("root"))
    found = sketches.join(roots, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
