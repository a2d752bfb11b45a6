"""Excel workbooks (``.xlsx``): first sheet, first row as header.

Workbooks are zip archives of XML parts and cannot be split, so the unit of
parallelism is the file: ``binaryFile`` lists and loads the files, and an
Arrow pass decodes each one on an executor with ``zipfile`` and
``xml.etree``.  Cells come out as text keyed by their header, which keeps
every agency's own column names; shared strings, inline strings, sparse
cells and date-formatted serial numbers are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = "file_path string, row_number bigint, cells map<string,string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(zf) -> set[int]:
    import xml.etree.ElementTree as ET

    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = (fmt.get("formatCode") or "").lower()
        stripped = "".join(ch for ch in code.split(";")[0] if ch not in '"\\[]')
        custom[int(fmt.get("numFmtId"))] = any(c in stripped for c in "ymdhs") and "general" not in stripped
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _serial_to_iso(value: str, date1904: bool) -> str:
    import datetime as dt

    serial = float(value)
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = epoch + dt.timedelta(days=serial)
    if serial == int(serial):
        return moment.date().isoformat()
    return moment.isoformat(sep=" ")


def _first_sheet(zf) -> str:
    import xml.etree.ElementTree as ET

    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def decode_workbook(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell text (None for empty cells)."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        date_styles = _date_styles(zf)
        sheet = ET.fromstring(zf.read(_first_sheet(zf)))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        values: dict[int, str | None] = {}
        for pos, c in enumerate(row.iterfind("m:c", _NS)):
            idx = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                text = _text(is_) if is_ is not None else None
            elif kind == "b" and v is not None:
                text = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and v.text is not None:
                text = v.text
                if kind == "n" and int(c.get("s", "0")) in date_styles:
                    text = _serial_to_iso(text, date1904)
            else:
                text = None
            values[idx] = text
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _decode_files(batches):
    import pyarrow as pa

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out_path, out_row, out_cells = [], [], []
        for path, content in zip(paths, contents):
            rows = decode_workbook(content)
            if not rows:
                continue
            names = column_names(rows[0], max(map(len, rows)))
            for n, row in enumerate(rows[1:], start=1):
                if all(v is None for v in row):
                    continue
                cells = [(name, row[i] if i < len(row) else None) for i, name in enumerate(names)]
                out_path.append(path)
                out_row.append(n)
                out_cells.append(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_path, pa.string()), pa.array(out_row, pa.int64()),
             pa.array(out_cells, pa.map_(pa.string(), pa.string()))],
            ["file_path", "row_number", "cells"],
        )


def column_names(header, width: int) -> list[str]:
    """A name for each column: its header, ``column 3`` for a blank one, ``Ons (2)`` for a repeated one."""
    names: list[str] = []
    for i in range(width):
        name = header[i] if i < len(header) and header[i] is not None else f"column {i + 1}"
        unique, n = name, 2
        while unique in names:
            unique, n = f"{name} ({n})", n + 1
        names.append(unique)
    return names


def workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of each workbook's first sheet: file, row number, header -> text."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_decode_files, CELLS_SCHEMA)


def _header_order(cells: DataFrame) -> list[str]:
    """Distinct header names in order of first appearance (a small driver-side list)."""
    entries = cells.select("file_path", F.posexplode(F.map_keys("cells")).alias("pos", "name"))
    first = entries.groupBy("name").agg(F.min(F.struct("file_path", "pos")).alias("first"))
    rows = first.orderBy(F.col("first.file_path"), F.col("first.pos"), F.col("name")).collect()
    return [r["name"] for r in rows]


def read_workbooks(spark: SparkSession, path: str, columns=None, glob: str = "*.xlsx") -> DataFrame:
    """A folder of workbooks as one table with the header names unchanged.

    ``columns`` fixes the column list; otherwise it is every header seen, in
    order of first appearance.  Values are text, as written in the cells.
    """
    cells = workbook_cells(spark, path, glob)
    names = list(columns) if columns is not None else _header_order(cells)
    return cells.select(
        F.col("file_path"), F.col("row_number"),
        *[F.col("cells").getItem(n).alias(n) for n in names],
    )
