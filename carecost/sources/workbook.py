"""Decode the first sheet of ``.xlsx`` workbooks on the executors.

An ``.xlsx`` file is a zip archive of XML parts. Only what a catalog needs is read: the shared
string table, inline strings and plain values of the first worksheet, with cells placed by
their reference because blank cells are left out of the XML.
"""

from __future__ import annotations

import io
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Python workers may not have this package on their path, so the functions that run inside
# them are shipped by value rather than by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATALOG_HEADERS = {"HCPC": "HCPC", "LONG DESCRIPTION": "long_description",
                   "SHORT DESCRIPTION": "short_description"}
CATALOG_SCHEMA = "HCPC string, long_description string, short_description string"


def _column_index(ref: str) -> int:
    idx = 0
    for ch in ref:
        if not ch.isalpha():
            break
        idx = idx * 26 + (ord(ch.upper()) - ord("A") + 1)
    return idx - 1


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements called ``tag`` of one part, each forgotten before the next is read."""
    above: list[ET.Element] = []
    with book.open(part) as stream:
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                above.append(node)
                continue
            above.pop()
            if node.tag.rpartition("}")[2] == tag:
                yield node
                above[-1].remove(node)


def _text(node: ET.Element) -> str:
    """The text of a string item, plain or in formatted runs."""
    return "".join(t.text or "" for t in [*node.findall("{*}t"), *node.findall("{*}r/{*}t")])


def _first_sheet(book: zipfile.ZipFile) -> str:
    if "xl/workbook.xml" in book.namelist():
        sheet = next(_elements(book, "xl/workbook.xml", "sheet"))
        own = next(value for name, value in sheet.items() if name.endswith("}id"))
        for link in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
            if link.get("Id") == own:
                target = link.get("Target", "").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first worksheet as lists of cell texts (``None`` for blank cells).

    The sheet is parsed row by row; only the shared strings are held as a whole.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part = "xl/sharedStrings.xml"
        shared = [_text(item) for item in _elements(book, part, "si")] if part in book.namelist() else []
        for row in _elements(book, _first_sheet(book), "row"):
            cells: list[str | None] = []
            for cell in row.findall("{*}c"):
                place = _column_index(cell.get("r")) if cell.get("r") else len(cells)
                cells.extend([None] * (place + 1 - len(cells)))
                if cell.get("t") == "inlineStr":
                    cells[place] = _text(cell.find("{*}is"))
                else:
                    value = cell.findtext("{*}v")
                    cells[place] = shared[int(value)] if cell.get("t") == "s" and value is not None else value
            yield cells


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = sheet_rows(bytes(content))
            header = [(h or "").strip() for h in next(rows, [])]
            if missing := [name for name in CATALOG_HEADERS if name not in header]:
                raise ValueError(f"{path} has no column {', '.join(missing)} in its first sheet")
            places = [header.index(name) for name in CATALOG_HEADERS]
            while part := list(islice(rows, 10_000)):
                picked = [[row[i] if i < len(row) else None for i in places] for row in part]
                yield pd.DataFrame(picked, columns=list(CATALOG_HEADERS.values()), dtype=object)


def catalog_from_workbooks(files: DataFrame) -> DataFrame:
    """Catalog rows from a ``binaryFile`` scan of workbooks; files are never split.

    A workbook whose first sheet lacks one of the headers is an error.
    """
    return files.select("path", "content").mapInPandas(_decode, CATALOG_SCHEMA)
