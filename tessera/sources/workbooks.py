"""Spreadsheet workbooks (.xlsx) written and read on executors, row by row, so none is ever held as a tree of cells.

Text cells are inline strings, so values that look like numbers stay text and an empty text differs from
a missing one, which has no cell.  Characters that XML can't hold are written as ``_xHHHH_``, as
spreadsheet programs do.  Times are day numbers since 1899-12-30, to the second.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_ROWS = 1_048_576
EPOCH = datetime(1899, 12, 30)
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
CELLS = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_index", T.IntegerType()),
                      T.StructField("values", T.ArrayType(T.StringType())), T.StructField("columns", T.ArrayType(T.StringType()))])

_UNFIT = re.compile(r"[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")
_CODED = re.compile(r"_x([0-9A-Fa-f]{4})_")

# The fixed parts of a workbook with one worksheet; style 1 shows date and time.
PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/styles.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{RELATIONS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{RELATIONS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{RELATIONS}/styles" Target="styles.xml"/></Relationships>',
    "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><fonts count="1"><font/></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>',
}


def _letters(column: int) -> str:
    """Name of a 0-based column: A to Z, AA and so on."""
    name = ""
    while column >= 0:
        column, digit = divmod(column, 26)
        name, column = chr(65 + digit) + name, column - 1
    return name


def _cell(place: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, datetime):
        days = (value - EPOCH) // timedelta(seconds=1) / 86_400
        return f'<c r="{place}" s="1"><v>{days!r}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{place}"><v>{value!r}</v></c>'
    text = _UNFIT.sub(lambda m: "_x005F_" if m[0] == "_" else f"_x{ord(m[0]):04X}_", value)
    return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def write_sheet(out, header: Sequence[str], rows: Iterator[tuple]) -> None:
    """Write one workbook to the binary stream ``out``: a header row, then ``rows``."""
    places = [_letters(i) for i in range(len(header))]
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as book:
        for name, text in PARTS.items():
            book.writestr(name, '<?xml version="1.0" encoding="UTF-8"?>' + text)
        with book.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'<worksheet xmlns="{MAIN}"><sheetData>'.encode())
            sheet.write(_row(1, places, tuple(header)))
            for number, row in enumerate(rows, start=2):
                sheet.write(_row(number, places, row))
            sheet.write(b"</sheetData></worksheet>")


def _row(number: int, places: list[str], values: tuple) -> bytes:
    cells = "".join(_cell(f"{place}{number}", value) for place, value in zip(places, values, strict=True))
    return f'<row r="{number}">{cells}</row>'.encode()


def write_workbooks(df: DataFrame, path: str, group: str, sheet_rows: int = SHEET_ROWS) -> int:
    """Write all rows as workbooks of one ``group`` value each, under a header row; returns how many.

    ``path`` is a folder that pyarrow can open.  A group with more rows than a worksheet holds gets several
    workbooks, written by several tasks.  A workbook takes its name only when it is complete.
    """
    body, names = sheet_rows - 1, df.columns
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count(F.lit(1)) / body).alias("_books"))
    part = F.pmod(F.xxhash64(*names), F.col("_books")).alias("_part")
    dealt = df.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).select(*names, part) \
        .repartition(group, "_part").sortWithinPartitions(group)
    key = names.index(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:-1]), strict=True))
        files, folder = fs.FileSystem.from_uri(path)
        files.create_dir(folder)
        row, books = next(rows, None), 0
        while row is not None:
            first, following = row, None

            def same_book() -> Iterator[tuple]:
                nonlocal following
                yield first
                for n, following in enumerate(rows, start=2):
                    if following[key] != first[key] or n > body:
                        return
                    yield following
                following = None

            stem = f"{folder}/{re.sub(r'[^0-9A-Za-z-]', '-', str(first[key]))}-{uuid.uuid4().hex}"
            with files.open_output_stream(f"{stem}.part") as out:
                write_sheet(out, names, same_book())
            files.move(f"{stem}.part", f"{stem}.xlsx")
            row, books = following, books + 1
        yield pa.record_batch([pa.array([books], pa.int64())], ["books"])

    return dealt.mapInArrow(run, "books long").agg(F.sum("books")).first()[0] or 0


def _first_sheet(book: zipfile.ZipFile, sheet: int) -> str:
    """The part that holds the ``sheet``-th worksheet in the order of the tabs."""
    try:
        tabs = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{{{MAIN}}}sheets")
        wanted = tabs[sheet - 1].get(f"{{{RELATIONS}}}id")
        links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    except KeyError:
        return f"xl/worksheets/sheet{sheet}.xml"
    target = next(link.get("Target") for link in links if link.get("Id") == wanted)
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _text(element: ElementTree.Element) -> str:
    """Text of all runs, phonetic hints left out."""
    runs = [t for r in element if r.tag != f"{{{MAIN}}}rPh" for t in ([r] if r.tag == f"{{{MAIN}}}t" else r.findall(f"{{{MAIN}}}t"))]
    return _CODED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in runs))


def read_sheet(content: bytes, sheet: int = 1) -> Iterator[list[str | None]]:
    """Rows of one worksheet as lists of text; a missing cell is None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        with book.open(_first_sheet(book, sheet)) as part:
            held: ElementTree.Element | None = None
            for event, element in ElementTree.iterparse(part, ("start", "end")):
                if event == "start":
                    held = element if element.tag == f"{{{MAIN}}}sheetData" else held
                elif element.tag == f"{{{MAIN}}}row":
                    row: list[str | None] = []
                    for cell in element:
                        at = 0
                        for letter in re.match("[A-Z]*", cell.get("r", ""))[0]:
                            at = at * 26 + ord(letter) - 64
                        row.extend([None] * (at - 1 - len(row)))
                        value, kind = cell.find(f"{{{MAIN}}}v"), cell.get("t")
                        if kind == "inlineStr":
                            row.append(_text(cell.find(f"{{{MAIN}}}is")))
                        elif value is None:
                            row.append(None)
                        else:
                            row.append(shared[int(value.text)] if kind == "s" else value.text or "")
                    yield row
                    held.clear()


def scan_workbooks(spark: SparkSession, path: str, sheet: int = 1, header: bool = True) -> DataFrame:
    """Cell values of one worksheet of every ``.xlsx`` workbook under ``path``, as text.

    Returns (source_file, row_index, values) and, with ``header``, the first row on every row as ``columns``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"], strict=True):
                rows = read_sheet(content, sheet)
                columns, held = next(rows, None) if header else None, []
                for number, row in enumerate(rows):
                    held.append((name.rsplit("/", 1)[-1], number, row, columns))
                    if len(held) == 20_000:
                        yield pd.DataFrame(held, columns=CELLS.names)
                        held = []
                yield pd.DataFrame(held, columns=CELLS.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return files.load(path).select("path", "content").mapInPandas(run, CELLS)


def typed_cells(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from :func:`scan_workbooks`, found by the names in each workbook's header row."""
    def typed(field: T.StructField) -> Column:
        text = F.get("values", (F.array_position("columns", field.name) - 1).cast("int"))
        if isinstance(field.dataType, T.TimestampNTZType):
            seconds = F.round(text.cast("double") * 86_400).cast("long")
            return F.timestamp_add("SECOND", seconds, F.lit(EPOCH).cast("timestamp_ntz")).alias(field.name)
        return text.cast(field.dataType).alias(field.name)

    return cells.select(*map(typed, schema))
