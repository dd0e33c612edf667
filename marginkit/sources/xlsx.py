"""Rows of exported ``.xlsx`` workbooks, decoded in parallel.

Workbooks come as rows of (file name, content), from a table or from a folder
(Spark's ``binaryFile`` source).  A workbook is a zip archive and cannot be
split, so the unit of parallelism is the file; each task decodes one after
another.  A file that is broken off or otherwise unreadable gives no rows at
all; it is listed with the reason instead, and the others are decoded.  The
rows feed ``marginkit.sources.workbooks`` exactly like stored sheet rows.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.sources.tables import SHEET_ROWS

REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Characters that XML cannot hold are written as _x000D_ and the like.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
#: Rows that are packed together while a workbook is decoded.
ROWS_PER_BATCH = 5_000

DECODED = T.StructType([*SHEET_ROWS.fields, T.StructField("problem", T.StringType())])
_CELLS = pa.list_(pa.string())


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    n = 0
    for letter in ref.rstrip("0123456789"):
        n = n * 26 + (ord(letter) - 64)
    return n - 1


def _text(node: ET.Element) -> str:
    """Text of a shared or inline string: its runs joined, without phonetic hints."""
    parts = [*node.iterfind("{*}t"), *node.iterfind("{*}r/{*}t")]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in parts))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    return [_text(si) for si in ET.fromstring(archive.read("xl/sharedStrings.xml")).iterfind("{*}si")]


def _sheets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order."""
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    links = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {link.get("Id"): link.get("Target").lstrip("/") for link in links}
    found = [(sheet.get("name"), targets[sheet.get(REL_ID)]) for sheet in book.iterfind("{*}sheets/{*}sheet")]
    return [(name, path if path.startswith("xl/") else f"xl/{path}") for name, path in found]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    """Exact text, or the stored numeral or formula result; null when empty."""
    if cell.get("t") == "inlineStr":
        node = cell.find("{*}is")
        return (_text(node) if node is not None else None) or None
    value = cell.findtext("{*}v")
    return (shared[int(value)] if value and cell.get("t") == "s" else value) or None


def _row_cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: list[str | None] = []
    for cell in row.iterfind("{*}c"):
        text = _cell_text(cell, shared)
        at = _column_index(cell.get("r")) if cell.get("r") else len(cells)
        cells.extend([None] * (at + 1 - len(cells)))
        cells[at] = text
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, int, list[str | None]]]:
    """(sheet name, sheet position, row number, cells) for every row with a non-empty cell.

    Cells go from the first column to the last non-empty one, null where nothing is written.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        for sheet_no, (name, path) in enumerate(_sheets(archive)):
            with archive.open(path) as stream:
                row_no, rows = 0, None
                for event, element in ET.iterparse(stream, ("start", "end")):
                    kind = element.tag.rpartition("}")[2]
                    if event == "start":
                        rows = element if kind == "sheetData" else rows
                    elif kind == "row":
                        row_no = int(element.get("r") or row_no + 1)
                        cells = _row_cells(element, shared)
                        rows.remove(element)
                        if cells:
                            yield name, sheet_no, row_no, cells


def _decoded_batches(file_name: str, content: bytes | None) -> list[pa.RecordBatch]:
    """All rows of one workbook, or a single row that says why it cannot be read."""
    names = [f.name for f in DECODED.fields]
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), _CELLS, pa.string()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    packed = []
    try:
        rows = decode_workbook(content or b"")
        while some := [(file_name, *row, None) for row in islice(rows, ROWS_PER_BATCH)]:
            packed.append(pack(some))
    except Exception as problem:  # whatever a damaged file leads to, it must not stop the others
        return [pack([(file_name, None, None, None, None, f"{type(problem).__name__}: {problem}")])]
    return packed


def decode_workbooks(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sheet rows of workbooks given as ``file_name`` and ``content``, and ``problem``.

    An unreadable workbook (null content included) gives one row with its name and the problem
    alone; see ``readable_rows`` and ``unreadable_files``.  A task holds one decoded workbook.
    With ``tasks`` the files are first dealt to that many tasks: a Parquet row group that holds many
    workbooks is otherwise read by one.
    """
    files = files.select("file_name", "content")
    if tasks:
        files = files.repartition(tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                yield from _decoded_batches(name.as_py(), content.as_py())

    return files.mapInArrow(run, DECODED)


def readable_rows(decoded: DataFrame) -> DataFrame:
    """The sheet rows of all workbooks that could be read."""
    return decoded.where("problem is null").drop("problem")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """file_name and problem of every workbook that could not be read."""
    return decoded.where("problem is not null").select("file_name", "problem")


def workbook_files(spark: SparkSession, root: str, file_glob: str = "*.xlsx") -> DataFrame:
    """file_name (relative to ``root``) and content of every workbook under a folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(root))
    base = root.rstrip("/").split("://")[-1].lstrip("/") + "/"
    return files.select(F.regexp_replace("path", r"^.*?" + re.escape(base), "").alias("file_name"), "content")


def read_workbook_rows(spark: SparkSession, root: str, file_glob: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every readable workbook under ``root``, file names relative to ``root``."""
    return readable_rows(decode_workbooks(workbook_files(spark, root, file_glob)))
