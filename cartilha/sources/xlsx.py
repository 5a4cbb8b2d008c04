"""Parse the first sheet of a single ``.xlsx`` file. ``workbooks`` runs this code on the executors."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by the zip and XML readers for corrupt, encrypted or non-XLSX files.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Cell(NamedTuple):
    """A cell's raw text value and whether the cell is numeric."""

    text: str
    is_number: bool


SheetRow = tuple[int, dict[int, Cell]]


def read_first_sheet(content: bytes) -> Iterator[SheetRow]:
    """Yield each non-empty row of the first sheet in tab order as (row number, cells by zero-based column index)."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        sheet_part, strings_part = _locate_parts(workbook)
        shared_strings = (
            [
                _parse_string_item(item)
                for item in _iter_elements(workbook, strings_part, "si")
            ]
            if strings_part
            else []
        )
        row_number = 0
        for row in _iter_elements(workbook, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, col_index = {}, -1
            for element in row.iterfind("{*}c"):
                col_index = (
                    _column_index(element.attrib["r"])
                    if "r" in element.attrib
                    else col_index + 1
                )
                if cell := _parse_cell(element, shared_strings):
                    cells[col_index] = cell
            if cells:
                yield row_number, cells


def _locate_parts(workbook: zipfile.ZipFile) -> tuple[str, str | None]:
    parts_by_id, strings_part = {}, None
    for rel in _iter_elements(workbook, "xl/_rels/workbook.xml.rels", "Relationship"):
        parts_by_id[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        if (
            rel.attrib["Type"].endswith("/sharedStrings")
            and parts_by_id[rel.attrib["Id"]] in workbook.namelist()
        ):
            strings_part = parts_by_id[rel.attrib["Id"]]
    sheets = _iter_elements(workbook, "xl/workbook.xml", "sheet")
    sheet_rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return parts_by_id[sheet_rel_ids[0]], strings_part


def _iter_elements(workbook: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _parse_cell(element: Element, shared_strings: list[str]) -> Cell | None:
    cell_type = element.get("t", "n")
    for child in element:
        if child.tag.endswith("}is"):
            return Cell(_parse_string_item(child), False)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return Cell(shared_strings[int(child.text)], False)
            if cell_type == "b":
                return Cell(str(child.text == "1"), False)
            return Cell(child.text, cell_type == "n")
    return None


def _parse_string_item(item: Element) -> str:
    """Return a string item's plain text, concatenating rich-text runs and skipping phonetic hints."""
    runs = (child for child in item if not child.tag.endswith("}rPh"))
    return "".join(
        node.text or ""
        for run in runs
        for node in run.iter()
        if node.tag.endswith("}t")
    )


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
