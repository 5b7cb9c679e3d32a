"""Bulk reading of spreadsheet workbooks (.xlsx) on the executors.

Spark has no spreadsheet source, so the folder is read with the
``binaryFile`` source and every workbook is decoded inside a
``mapInPandas`` task with the standard library only (zip + XML). A sheet is
picked by name, header rows are skipped, and columns are taken by position:
each is kept as text, typed as a number (text that is not a number becomes
null), or skipped. One task decodes one file, so a folder of many workbooks
reads in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_NUMBER = re.compile(r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")


def column_index(letters: str) -> int:
    """0-based column index of a spreadsheet column name ('A' -> 0, 'AA' -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"sheet {sheet!r} not found")
    rid = chosen.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def read_sheet(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """All rows of one sheet as lists of cell text (None for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    rows: list[list[str | None]] = []
    with z.open(_sheet_path(z, sheet)) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{{{NS['m']}}}row":
                continue
            r_no = int(el.get("r")) if el.get("r") else len(rows) + 1
            while len(rows) < r_no - 1:
                rows.append([])
            cells: list[str | None] = []
            for c in el.findall("m:c", NS):
                ref = _CELL_REF.match(c.get("r", ""))
                idx = column_index(ref.group(1)) if ref else len(cells)
                kind = c.get("t", "n")
                v = c.find("m:v", NS)
                if kind == "s":
                    value = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_el = c.find("m:is", NS)
                    value = _text(is_el) if is_el is not None else None
                elif kind == "b":
                    value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                else:
                    value = v.text if v is not None else None
                while len(cells) < idx:
                    cells.append(None)
                cells.append(value)
            rows.append(cells)
            el.clear()
    return rows


def _as_number(v: str | None) -> float | None:
    if v is None or not _NUMBER.match(v):
        return None
    return float(v)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    columns: Sequence[tuple[str, str] | None],
    sheet: str | None = None,
    skip_rows: int = 1,
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Read every workbook in ``folder``; ``columns`` gives, by position, either
    ``None`` (skip) or ``(name, "text" | "numeric")``. Adds ``source_file`` and
    ``row_no`` (1-based sheet row)."""
    kept = [(i, c) for i, c in enumerate(columns) if c is not None]
    fields = [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
    for _, (name, kind) in kept:
        fields.append(T.StructField(name, T.DoubleType() if kind == "numeric" else T.StringType()))
    schema = T.StructType(fields)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                out: dict[str, list] = {f.name: [] for f in schema.fields}
                for r_no, row in enumerate(read_sheet(bytes(content), sheet), start=1):
                    if r_no <= skip_rows or not any(x is not None for x in row):
                        continue
                    out["source_file"].append(path)
                    out["row_no"].append(r_no)
                    for i, (name, kind) in kept:
                        v = row[i] if i < len(row) else None
                        out[name].append(_as_number(v) if kind == "numeric" else v)
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    _ship_by_value()
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(decode, schema)


def _ship_by_value() -> None:
    """Send this module's code with the task, so executors need no install of the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Headcount sheet layout by position: building, district number, district,
# school, then the 13 grade columns, ungraded, female, male, Black, Latino, multiracial.
HEADCOUNT_LAYOUT: list[tuple[str, str] | None] = (
    [("building_irn", "text"), None, ("district", "text"), ("school", "text")]
    + [("grade_k", "numeric")]
    + [(f"grade_{g}", "numeric") for g in range(1, 13)]
    + [(c, "text") for c in ("grade_other", "female", "male", "black", "latino", "multi")]
)
