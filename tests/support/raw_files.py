"""Builders and pure-Python reference parsers for raw CSV files and XLSX workbooks."""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from cartilha.functions.text import MISSING_MARKERS
from cartilha.sources.raw import RawSource
from cartilha.sources.tables import RAW_ARCHIVE

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006/relationships"

csv.field_size_limit(sys.maxsize)


def build_csv_file(source: RawSource, *lines: str, line_end: str = "\n") -> bytes:
    return "".join(
        line + line_end for line in (";".join(source.header), *lines)
    ).encode("latin-1")


def workbook(rows: Mapping[int, Sequence], shared_strings: bool = False) -> bytes:
    """Build a workbook with ``rows``, keyed by row number, in its first tab, which is stored as ``sheet2.xml``."""
    string_table = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        string_table.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_row(row_number: int) -> str:
        cells = [
            (column, value)
            for column, value in zip("ABCDEFGH", rows[row_number])
            if value is not None
        ]
        return (
            f'<row r="{row_number}">'
            + "".join(
                render_cell(f"{column}{row_number}", value) for column, value in cells
            )
            + "</row>"
        )

    return workbook_from_xml("".join(map(render_row, rows)), "".join(string_table))


def workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIP_NAMESPACE}"><sheets>'
        '<sheet name="Metas" sheetId="2" r:id="rId7"/><sheet name="Notas" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_NAMESPACE}">'
        f'<Relationship Id="rId1" Type="{RELATIONSHIP_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId7" Type="{RELATIONSHIP_NAMESPACE}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId9" Type="{RELATIONSHIP_NAMESPACE}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{sheet_data}</sheetData>'
        "</worksheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_archived_files(data_dir: str, source: RawSource) -> dict[str, bytes]:
    rows = pq.read_table(RAW_ARCHIVE.path(data_dir)).to_pylist()
    return {
        row["caminho"]: row["conteudo"] for row in rows if row["fonte"] == source.name
    }


def parse_valid_files(data_dir: str, source: RawSource) -> dict[str, dict[int, list]]:
    """Return the records of each valid file, keyed by line or row number.

    Records are padded to the header length, and missing-value markers become ``None``.
    """
    parse = _parse_csv_rows if source.file_format == "csv" else _parse_sheet_rows
    num_columns = len(source.header)
    files = {
        name: parse(content)
        for name, content in sorted(read_archived_files(data_dir, source).items())
    }
    return {
        name: {
            row_number: [None if value in MISSING_MARKERS else value for value in row]
            + [None] * (num_columns - len(row))
            for row_number, row in rows.items()
            if row_number > 1
        }
        for name, rows in files.items()
        if rows.get(1) == source.header
        and all(len(row) <= num_columns for row in rows.values())
    }


def read_valid_records(data_dir: str, source: RawSource) -> list[tuple]:
    """Return the records of all valid files in order, each prefixed with its file name."""
    return [
        (name, *record)
        for name, records in parse_valid_files(data_dir, source).items()
        for record in records.values()
    ]


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def parse_integer(text: str | None, bits: int = 64) -> int | None:
    is_valid = (
        text is not None
        and re.fullmatch("[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    )
    return int(text) if is_valid else None


def parse_double(text: str | None) -> float | None:
    try:
        return float(text) if text and set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def _parse_csv_rows(content: bytes) -> dict[int, list]:
    lines = [line.removesuffix("\r") for line in content.decode("latin-1").split("\n")]
    return {
        line_number: next(csv.reader([line], delimiter=";"))
        for line_number, line in enumerate(lines, 1)
        if line
    }


def _parse_sheet_rows(content: bytes) -> dict[int, list]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    def parse_cell(cell: minidom.Element) -> str | float:
        if cell.getAttribute("t") == "s":
            return string_table[int(get_text(cell, "v"))]
        return (
            get_text(cell, "t")
            if cell.getAttribute("t") == "inlineStr"
            else float(get_text(cell, "v"))
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    string_table = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        address = cell.getAttribute("r")
        row = rows.setdefault(int(address[1:]), [])
        row += [None] * (ord(address[0]) - ord("A") - len(row)) + [parse_cell(cell)]
    return rows
