"""White-space words of whole texts, numbered batch by batch so that work is done once per distinct word."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text handled at once inside a task, in bytes; a longer single text is handled alone.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str = "text", at_once: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about `at_once` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes.astype(np.int64)) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: word offsets per text, and all words in one array.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if filled.all():
        return offsets, flat
    return np.concatenate([[0], np.cumsum(filled)])[offsets], flat.filter(pa.array(filled))


class WordMemo:
    """Keeps what was computed for each distinct word while a task runs.

    `compute` takes a list of new words and returns a tuple of arrays with one row per word.
    Past `limit` bytes the memory starts afresh and `forget` is called; results do not depend on it.
    """

    #: What a word takes in the dictionary besides its letters.
    ENTRY = 120

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, ...]], limit: int = 48 << 20, forget: Callable[[], None] | None = None):
        self.compute, self.limit, self.forget = compute, limit, forget
        self.known: dict[str, int] = {}
        self.columns: tuple[np.ndarray, ...] = ()
        self.size = 0

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Word offsets per text, each word's row number, and the columns these rows are in."""
        offsets, flat = split(texts)
        coded = flat.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if self.size > self.limit:
            self.known, self.columns, self.size = {}, (), 0
            if self.forget:
                self.forget()
        fresh = [w for w in words if w not in self.known]
        if fresh or not self.columns:
            start = len(self.known)
            self.size += sum(map(len, fresh)) + self.ENTRY * len(fresh)
            self.known.update(zip(fresh, range(start, start + len(fresh))))
            added = self.compute(fresh)
            self.columns = tuple(map(np.concatenate, zip(self.columns, added))) if self.columns else added
        rows = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
        codes = coded.indices.to_numpy(zero_copy_only=False)
        return offsets, rows[codes] if len(rows) else np.zeros(0, np.int32), self.columns


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text; a text without words sums to zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0)
    return out


def hand_back_memory() -> None:
    """Return what a finished task has freed to the machine, since Python workers live on idle."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def annotate(docs: DataFrame, start: Callable[[], Callable[[pa.Array], list[pa.Array]]], added: str, keep: list[str] | None = None, at_once: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from the `text` column to the columns `keep` (default: all).

    `start` runs once in each task and returns the function that turns texts into the added
    columns, given about `at_once` bytes of text at a time. An existing column named like an
    added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    read = kept if "text" in kept else [*kept, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, at_once=at_once):
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *compute(part["text"])], [*kept, *new.names])
        del compute
        hand_back_memory()

    return docs.select(*(docs[f"`{c}`"] for c in read)).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *new]))
