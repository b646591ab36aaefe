"""Folders of XLSX workbooks (first worksheet) as long (file, row, header, value) cells.

Rate sheets, lane sheets and the route catalog are kept by hand in spreadsheets. Files
are the unit of parallelism: Spark lists and reads them as binary files and each task
opens its workbooks with ``zipfile`` and ``xml.etree`` (no spreadsheet library needed).
A file that is not a readable workbook fails the job.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "file string, row bigint, header string, value string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)(\d+)$")


class UnreadableWorkbook(ValueError):
    """A file in a workbook folder is not a readable XLSX workbook."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def number_text(raw: str) -> str:
    """Shortest decimal text of a numeric cell: 12.0 as '12', 1234.50 as '1234.5'."""
    d = Decimal(repr(float(raw)))
    text = format(d.normalize(), "f")
    return "0" if text in ("-0", "") else text


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    if first is None:
        raise UnreadableWorkbook("workbook has no worksheet")
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise UnreadableWorkbook("first worksheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return number_text(v.text)


def workbook_rows(data: bytes) -> list[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: text}) of the first worksheet, in sheet order."""
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        number = int(row.get("r"))
        cells: dict[int, str | None] = {}
        for i, cell in enumerate(row.findall("m:c", _NS), start=1):
            ref = _REF.match(cell.get("r") or "")
            col = _column_index(ref.group(1)) if ref else i
            cells[col] = _cell_text(cell, strings)
        rows.append((number, cells))
    return rows


def workbook_cells(file: str, data: bytes) -> list[tuple[str, int, str, str | None]]:
    """Long cells of one workbook: one per non-empty data row and header cell."""
    rows = workbook_rows(data)
    header_row = next((cells for number, cells in rows if number == 1), {})
    headers = {col: text for col, text in header_row.items() if text not in (None, "")}
    out = []
    for number, cells in rows:
        if number == 1 or not any(v not in (None, "") for v in cells.values()):
            continue
        for col, header in headers.items():
            value = cells.get(col)
            out.append((file, number, header, None if value == "" else value))
    return out


class MissingColumn(ValueError):
    """A workbook lacks a column that the job needs."""


def choose_columns(headers: dict[int, str], spellings: dict[str, tuple[str, ...]], normalize: Callable[[str], str]) -> dict[str, int]:
    """Column number of each name, by its first spelling found; of headings that match alike, the first counts."""
    found: dict[str, int] = {}
    for column in sorted(headers):
        found.setdefault(normalize(headers[column]), column)
    chosen = {name: [found[x] for x in map(normalize, (name, *others)) if x in found] for name, others in spellings.items()}
    return {name: columns[0] for name, columns in chosen.items() if columns}


def scan_workbook_tables(
    spark: SparkSession, path: str, spellings: dict[str, tuple[str, ...]], required: tuple[str, ...],
    normalize: Callable[[str], str],
) -> DataFrame:
    """Rows of all workbooks under ``path`` as one table of text columns, whatever each file's layout.

    ``spellings`` maps column names to the headings accepted for them, compared after ``normalize``.
    Each task resolves the headings of its own workbooks, so a file costs no plan of its own. Columns
    that a workbook lacks are NULL; without a ``required`` one the job fails and names workbook and
    column. Adds the file's ``folder`` and name, and the ``sheet_row``. Empty rows are left out.
    """
    names = list(spellings)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                try:
                    rows = workbook_rows(bytes(content))
                except UnreadableWorkbook as exc:
                    raise UnreadableWorkbook(f"{file} is not a readable workbook: {exc}") from exc
                heading = next((cells for number, cells in rows if number == 1), {})
                chosen = choose_columns({c: text for c, text in heading.items() if text}, spellings, normalize)
                if missing := [name for name in required if name not in chosen]:
                    wanted = ", ".join("/".join((name, *spellings[name])) for name in missing)
                    raise MissingColumn(f"workbook {file} has no column {wanted}")
                folder, name = posixpath.split(file)
                out = [
                    (posixpath.basename(folder), name, number, *(cells.get(chosen.get(column)) or None for column in names))
                    for number, cells in rows
                    if number > 1 and any(cells.values())
                ]
                yield pd.DataFrame(out, columns=["folder", "file", "sheet_row", *names], dtype=object)

    schema = "folder string, file string, sheet_row bigint, " + ", ".join(f"{name} string" for name in names)
    return _workbook_files(spark, path, "*.xlsx").mapInPandas(read, schema)


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                out.extend(workbook_cells(path, bytes(content)))
            except UnreadableWorkbook as exc:
                raise UnreadableWorkbook(f"{path} is not a readable workbook: {exc}") from exc
        yield pd.DataFrame(out, columns=["file", "row", "header", "value"])


def _workbook_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    return files.load(path).select("path", "content")


def scan_rate_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of the first worksheet of every workbook under ``path``, with file and row number.

    The header is row 1; numeric cells are rendered as their shortest decimal text and
    blank cells are NULL; other worksheets are ignored.
    """
    cells = _workbook_files(spark, path, pattern).mapInPandas(_read_batches, CELL_SCHEMA)
    return cells.withColumn("file", F.regexp_extract(F.col("file"), r"([^/]+)$", 1))


def sheet_table(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Pivot long workbook cells back to one row per (file, row) with the given headers."""
    return cells.groupBy("file", "row").pivot("header", columns).agg(F.first("value"))
