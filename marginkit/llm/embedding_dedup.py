"""Near-duplicate vectors: iterative quantisation, multi-index Hamming tables, exact reranking.

A rotation learned from a sample makes the signs of the rotated components a balanced binary
code. Codes that differ in few bits agree on at least one of eight bytes; vectors that share
such a byte are compared by the cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import materialize

from .components import components
from .vectors import matrix, usable

BITS, TABLES = 64, 8
#: Vectors of one table entry that meet in one task, from each of two blocks.
BLOCK = 1_000


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, safe against overflow."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """A projection to BITS signs: principal axes, turned so that signs lose least (iterative quantisation).

    Vectors with fewer dimensions than BITS get several independent turns.
    """
    width = sample.shape[1]
    axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=True)[2][:BITS].T if len(sample) >= width else np.eye(width)[:, :BITS]
    points, rng, turns = sample @ axes, np.random.default_rng(seed), []
    while sum(t.shape[1] for t in turns) < BITS:
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds if len(points) else 0):
            u, _, v = np.linalg.svd(points.T @ np.where(points @ turn >= 0, 1.0, -1.0))
            turn = u @ v
        turns.append(axes @ turn)
    return np.hstack(turns)[:, :BITS]


def compare(left: np.ndarray, right: np.ndarray, left_codes: np.ndarray, right_codes: np.ndarray, table: int, least: float) -> np.ndarray:
    """Which pairs are linked and meet first in this table."""
    linked = left @ right.T >= least
    for earlier in range(table):
        linked &= left_codes[:, earlier, None] != right_codes[None, :, earlier]
    return linked


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, sample: int = 5000) -> DataFrame:
    """Links between vectors of equal, non-null label with a cosine of at least `least`.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable) and kept, one row per input row. Vectors that are null, zero, or hold null or
    non-finite components link with nothing; shorter vectors count as ending in zeros. Equal
    vectors are taken together first. The rotation is fitted on about `sample` vectors, and every
    vector is indexed. Entries of a table with many vectors are dealt into blocks, and each pair
    of blocks is compared in a task of its own; a pair counts in the first table where it meets.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    able = usable(vectors).where(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
    groups = materialize(able.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    n, width = groups.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 1
    part = int(min(1.0, sample / max(1, n)) * 1_000_000)
    chosen = groups.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < part).orderBy("rep").select("embedding").toArrow()
    rotation = learn_rotation(directions(matrix(chosen["embedding"], width)))

    def encode(batches):
        for batch in batches:
            signs = directions(matrix(batch["embedding"], width)) @ rotation >= 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.packbits(signs, axis=1).astype(np.int16)), pa.list_(pa.int16()))], [*batch.schema.names, "code"])

    coded = groups.mapInArrow(encode, f"label {groups.schema['label'].dataType.simpleString()}, embedding {groups.schema['embedding'].dataType.simpleString()}, rep long, copies long, code array<smallint>")
    entry = ["label", "table", "byte"]
    placed = materialize(coded).select("*", F.posexplode("code").alias("table", "byte"))
    blocks = placed.groupBy(entry).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1").drop("size")
    dealt = placed.join(blocks, entry).withColumn("own", F.pmod(F.hash("rep"), "blocks"))
    # a row of block b meets the blocks 0..b as the later one and b..last as the earlier one
    dealt = dealt.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns({"i": F.least("own", "with"), "j": F.greatest("own", "with")})

    def links(key: tuple, rows: pa.Table) -> pa.Table:
        table, i, j = key[1].as_py(), key[3].as_py(), key[4].as_py()
        own, ids, copies = rows["own"].to_numpy(), rows["rep"].to_numpy(), rows["copies"].to_numpy()
        points = directions(matrix(rows["embedding"], width))
        codes = np.array(rows["code"].to_pylist(), np.int16).reshape(-1, TABLES)
        a, b = np.flatnonzero(own == i), np.flatnonzero(own == j)
        linked = compare(points[a], points[b], codes[a], codes[b], table, least)
        if i == j:
            np.fill_diagonal(linked, False)
        counts, root = np.zeros(len(ids), np.int64), ids.copy()
        counts[a] = linked @ copies[b]
        if i != j:
            counts[b] = linked.T @ copies[a]
        x, y = np.nonzero(linked)
        x, y = a[x], b[y]
        while len(x) and (root[x] != root[y]).any():  # smallest id within what is linked here
            low = np.minimum(root[x], root[y])
            np.minimum.at(root, x, low)
            np.minimum.at(root, y, low)
        met = counts > 0
        return pa.table({"rep": ids[met], "links": counts[met], "root": root[met]})

    found = materialize(dealt.groupBy(*entry, "i", "j").applyInArrow(links, "rep long, links long, root long"))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = components(found.select("rep", "root"))
    described = groups.join(counted, "rep", "left").join(roots, F.col("rep") == F.col("node"), "left")
    described = described.select(F.col("label").alias("own_label"), F.col("embedding").alias("own"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "rep").alias("root"))
    out = vectors.join(described, (F.col("label") == F.col("own_label")) & (F.col("embedding") == F.col("own")), "left")
    component = F.coalesce("root", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
