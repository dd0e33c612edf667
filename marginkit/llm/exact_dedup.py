"""Exact copies of documents, by an index of live digests that takes additions and removals.

The index is dealt into parts by digest. In each part a cuckoo filter says quickly that a text is
new; a hit is checked against the full SHA-256 stored in the bucket. When no slot can be freed any
more, the part gets twice the buckets and its stored keys are put in again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import materialize

SLOTS = 4
#: Keys moved to their other bucket, one after another, before the part is enlarged.
MOVES = 200
#: Texts in a part when an index is made; about 25 MB in a task.
TEXTS_PER_PART, FEWEST_PARTS = 200_000, 16
INDEX = "part int, parts int, keys binary, counts binary, firsts binary, prints binary, rows binary"
NO_ID = -(1 << 63)


class CuckooIndex:
    """Digests of 32 bytes with the number and the smallest id of the live documents that have them.

    A slot holds a 16-bit fingerprint (0: free) and the row of the stored key. Each digest has two
    buckets, the second one found from the first and the fingerprint alone.
    """

    def __init__(self, buckets: int = 16):
        self.keys: list[bytes | None] = []
        self.counts: list[int] = []
        self.firsts: list[int] = []
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints, self.rows = [0] * (buckets * SLOTS), [0] * (buckets * SLOTS)

    def other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:8], "little") & self.mask

    def slot_of(self, digest: bytes) -> int | None:
        """Where a live digest is; fingerprints that agree by chance fail the check of the whole key."""
        mark, bucket = self.place(digest)
        for at in (bucket, self.other(bucket, mark)):
            for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.keys[self.rows[slot]] == digest:
                    return slot
        return None

    def settle(self, digest: bytes, row: int) -> bool:
        """Put a key in one of its buckets, moving others on if both are full; false if that does not end."""
        mark, bucket = self.place(digest)
        for move in range(MOVES):
            for at in (bucket, self.other(bucket, mark)):
                for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.rows[slot] = mark, row
                        return True
            bucket = self.other(bucket, mark) if move % 2 else bucket
            slot = bucket * SLOTS + move % SLOTS
            (mark, row), (self.prints[slot], self.rows[slot]) = (self.prints[slot], self.rows[slot]), (mark, row)
            bucket = self.other(bucket, mark)
        return False

    def insert(self, digest: bytes) -> int:
        """Row of a new digest."""
        row = len(self.keys)
        self.keys.append(digest)
        self.counts.append(0)
        self.firsts.append(NO_ID)
        if not self.settle(digest, row):
            self.enlarge()
        return row

    def enlarge(self) -> None:
        """Twice the buckets (or more), filled again from the stored keys."""
        while True:
            self.clear(2 * (self.mask + 1))
            if all(self.settle(key, row) for row, key in enumerate(self.keys) if key is not None):
                return

    def change(self, digest: bytes, doc_id: int, count: int) -> None:
        """Add documents with this text (the smallest id is given), or remove them (negative count)."""
        slot = self.slot_of(digest)
        if count < 0 and slot is None:
            return
        row = self.insert(digest) if slot is None else self.rows[slot]
        self.counts[row] += count
        first = self.firsts[row]
        if count < 0:
            if doc_id == first:
                self.firsts[row] = NO_ID
            if self.counts[row] <= 0:
                self.prints[slot], self.keys[row] = 0, None
        elif doc_id != NO_ID:
            self.firsts[row] = doc_id if first == NO_ID else min(first, doc_id)

    def packed(self) -> list[bytes]:
        """The live keys and the slots, for storage."""
        live = [row for row, key in enumerate(self.keys) if key is not None]
        moved = np.zeros(len(self.keys) + 1, np.uint32)
        moved[live] = np.arange(len(live))
        values = (np.array([column[row] for row in live], np.int64).tobytes() for column in (self.counts, self.firsts))
        return [b"".join(self.keys[row] for row in live), *values, np.array(self.prints, np.uint16).tobytes(), moved[self.rows].tobytes()]

    @classmethod
    def unpacked(cls, keys: bytes, counts: bytes, firsts: bytes, prints: bytes, rows: bytes) -> CuckooIndex:
        index = cls()
        index.keys = [keys[at : at + 32] for at in range(0, len(keys), 32)]
        index.counts, index.firsts = (np.frombuffer(column, np.int64).tolist() for column in (counts, firsts))
        index.prints, index.rows = np.frombuffer(prints, np.uint16).tolist(), np.frombuffer(rows, np.uint32).tolist()
        index.mask = len(index.prints) // SLOTS - 1
        return index


def digests_of(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text, runs of white space counting as one space; null is empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for equal digests of a batch, so that a very common text reaches its part in few rows."""
    for batch in batches:
        if batch.num_rows:
            found = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("count", "sum")])
            yield from found.rename_columns(["digest", "doc_id", "count"]).select(batch.schema.names).to_batches()


def apply_changes(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """The stored part of an index after additions, then removals."""
    row = (stored.to_pylist() or [None])[0]
    index = CuckooIndex.unpacked(*(row[c] for c in ("keys", "counts", "firsts", "prints", "rows"))) if row else CuckooIndex()
    changes = changes.sort_by([("count", "descending")])
    for digest, doc_id, count in zip(*(changes[c].to_pylist() for c in ("digest", "doc_id", "count"))):
        index.change(digest, NO_ID if doc_id is None else doc_id, count)
    source = changes if len(changes) else stored
    values = [source["part"][0].as_py(), source["parts"][0].as_py(), *index.packed()]
    return pa.table([[v] for v in values], pa.schema([("part", pa.int32()), ("parts", pa.int32()), *((c, pa.binary()) for c in ("keys", "counts", "firsts", "prints", "rows"))]))


def update_index(index: DataFrame | None, added: DataFrame, removed: DataFrame | None = None, remaining: DataFrame | None = None) -> DataFrame:
    """The index after documents came and went; all are given as doc_id and digest (see digests_of).

    Without an index a new one is made for the size of `added`. A removed document must be one that
    was added; digests that are not in the index are passed over. If the document that stays for a
    text may be among the removed ones, give all `remaining` documents: the next one is chosen
    there. An empty table changes nothing. The result is written to the checkpoint folder.
    """
    spark = added.sparkSession
    parts = index.agg(F.max("parts")).first()[0] if index is not None else None
    parts = parts or max(FEWEST_PARTS, added.count() // TEXTS_PER_PART)
    index = index if index is not None else spark.createDataFrame([], INDEX)

    def applied(index: DataFrame, changes: DataFrame) -> DataFrame:
        dealt = changes.mapInArrow(combined, "doc_id long, digest binary, count long")
        dealt = dealt.select(F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part"), F.lit(parts).alias("parts"), "*")
        return materialize(dealt.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(apply_changes, INDEX))

    index = applied(index, added.select("doc_id", "digest", F.lit(1).cast("long").alias("count")))
    if removed is not None:
        index = applied(index, removed.select("doc_id", "digest", F.lit(-1).cast("long").alias("count")))
    if remaining is not None:
        open_texts = texts_of(index).where("keep_id is null").select("digest")
        successors = remaining.join(open_texts, "digest", "left_semi")
        index = applied(index, successors.select("doc_id", "digest", F.lit(0).cast("long").alias("count")))
    return index


def texts_of(index: DataFrame) -> DataFrame:
    """The live texts of an index: digest, group_size and keep_id, the smallest id (null if none is known)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts, firsts in zip(*(batch[c].to_pylist() for c in ("keys", "counts", "firsts"))):
                ids = np.frombuffer(firsts, np.int64)
                columns = [[keys[at : at + 32] for at in range(0, len(keys), 32)], np.frombuffer(counts, np.int64), pa.array(ids, mask=ids == NO_ID)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1]), columns[2]], ["digest", "group_size", "keep_id"])

    return index.select("keys", "counts", "firsts").mapInArrow(run, "digest binary, group_size long, keep_id long")


def copies_of(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Each document (doc_id, digest) with its group in the index.

    Groups of more than a thousandth of the documents, a thousand at most, are sent to where the
    documents are; the others meet them by digest.
    """
    groups = materialize(texts_of(index).where("group_size > 1"))
    common = F.col("group_size") * 1000 > documents.count()
    large = F.broadcast(groups.where(common))
    found = documents.join(large, "digest").unionByName(
        documents.join(large, "digest", "left_anti").join(groups.where(~common), "digest", "left"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which documents have the same text, runs of white space counting as one space, and which one stays.

    Returns one row per row of `docs`: doc_id, keep_id (the smallest doc_id with that text),
    group_size, kept and text_sha256 (of the text with single spaces, in UTF-8). A null text is
    empty; empty texts are equal. Rows that repeat a doc_id and its text share one decision. Rows
    without doc_id give way to one that has one; if none has, all of them stay. Other columns are
    ignored; an empty table gives no rows.
    """
    documents = materialize(digests_of(docs))
    return copies_of(documents, update_index(None, documents))
