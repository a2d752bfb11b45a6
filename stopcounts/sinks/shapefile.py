"""Zipped point shapefiles, one per group (for example per organisation).

A shapefile is one file per group, but no task holds a group's rows.  The headers need
the number of records, their bounds and the width of every attribute, and with these
known, every record has a fixed place.  So a first pass measures the rows and sums up per
group; then blocks of rows are encoded in parallel, each from its own record number on;
and one task per group streams the finished blocks into the zip, one at a time.  Each zip
is staged and then moved into place, so a retried task replaces its own output.  The
result is a manifest with one row per group.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import zipfile
from decimal import Decimal
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.sinks.files import filesystem

MANIFEST_SCHEMA = "group_value string, feature_count bigint, path string, field_names array<string>"
BLOCK_ROWS = 20_000

# Field name length limit of the dBASE attribute table.
DBF_NAME_LIMIT = 10
# Longest text field dBASE allows, in bytes.
DBF_TEXT_LIMIT = 254
DBF_NUMBER_LIMIT = 255

# ESRI WKT of WGS 84 geographic coordinates, written as the .prj part.
WGS84_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def field_names(columns) -> list[str]:
    """Attribute names of at most 10 characters, unique within the file, in column order."""
    out: list[str] = []
    for col in columns:
        name = col[:DBF_NAME_LIMIT]
        n = 1
        while name in out:
            suffix = f"_{n}"
            name = col[: DBF_NAME_LIMIT - len(suffix)] + suffix
            n += 1
        out.append(name)
    return out


def _safe_name(value: str) -> str:
    base = re.sub(r"[^A-Za-z0-9_-]+", "_", value or "null").strip("_")[:60] or "group"
    return f"{base}-{hashlib.sha1((value or '').encode()).hexdigest()[:8]}"


def _text_pieces(text: str) -> list[str]:
    """The text in pieces that each fit one dBASE field, cut between characters."""
    pieces, raw = [], text.encode("utf-8")
    while len(raw) > DBF_TEXT_LIMIT:
        piece = raw[:DBF_TEXT_LIMIT].decode("utf-8", "ignore")
        pieces.append(piece)
        raw = raw[len(piece.encode("utf-8")):]
    return [*pieces, raw.decode("utf-8")]


def _number_text(value) -> str:
    """All digits of a number, without an exponent unless they exceed a field."""
    if isinstance(value, float) and not {"e", "n"} & set(text := repr(value)):  # no exponent, not nan or inf
        return text
    digits = format(Decimal(repr(value) if isinstance(value, float) else value), "f")
    return digits if len(digits) <= DBF_NUMBER_LIMIT else repr(float(value))


def _cells(value, kind: str) -> list[bytes]:
    """A value as it stands in its field; a long text takes several fields."""
    if value is None:
        return [b""]
    if kind == "D":
        return [value.strftime("%Y%m%d").encode()]
    return [t.encode() for t in ([_number_text(value)] if kind == "N" else _text_pieces(str(value)))]


MEASURES = "group_value string, block bigint, field int, piece int, width int, decimals int, n bigint, west double, south double, east double, north double"


def _coded_cells(column, kind: str) -> tuple[list[list[bytes]], np.ndarray]:
    """The cells of each different value of a column, and each row's place among them."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_nested(column.type):
        return [_cells(value, kind) for value in column.to_pylist()], np.arange(len(column))
    coded = column.dictionary_encode(null_encoding="encode")
    return [_cells(value, kind) for value in coded.dictionary.to_pylist()], coded.indices.to_numpy()


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal codes together, and where each run of them begins in it."""
    order = np.argsort(codes, kind="stable")
    return order, np.flatnonzero(np.diff(codes[order], prepend=-1))


def _measure(batches, kinds: list[str]):
    """Widths of the fields of each group (field, piece), and size and bounds of each block (field -1)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        group, block, x, y, *columns = batch.columns
        owner = group.dictionary_encode(null_encoding="encode")
        names, owner, block, x, y = owner.dictionary.to_pylist(), owner.indices.to_numpy(), block.to_numpy(), x.to_numpy(), y.to_numpy()
        order, first = _runs(np.unique(block, return_inverse=True)[1] * len(names) + owner)
        sizes, (west, south), (east, north) = np.diff(first, append=len(order)), *(
            [f.reduceat(v[order], first).tolist() for v in (x, y)] for f in (np.minimum, np.maximum))
        rows = [(names[owner[k]], block[k], -1, 0, None, None, *size) for k, *size in zip(order[first], sizes, west, south, east, north)]
        order, first = _runs(owner)
        for field, (column, kind) in enumerate(zip(columns, kinds)):
            cells, codes = _coded_cells(column, kind)
            for piece in range(max(map(len, cells))):
                own = [c[piece] if piece < len(c) else None for c in cells]
                width = np.array([-1 if c is None else max(1, len(c)) for c in own])
                decimals = np.array([len(c.partition(b".")[2]) if kind == "N" and c and b"e" not in c else 0 for c in own])
                most = [np.maximum.reduceat(v[codes[order]], first).tolist() for v in (width, decimals)]
                rows += [(names[owner[k]], None, field, piece, w, d, *[None] * 5) for k, w, d in zip(order[first], *most) if w > 0]
        types = (pa.string(), pa.int64(), *[pa.int32()] * 4, pa.int64(), *[pa.float64()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[m.split()[0] for m in MEASURES.split(", ")])


def _shape_header(size: int, bounds) -> bytes:
    """The header of a .shp or .shx part of ``size`` bytes."""
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, size // 2) + struct.pack("<2i4d4d", 1000, 1, *bounds, 0.0, 0.0, 0.0, 0.0)


def _table_header(names: list[str], kinds: list[str], fields: list[dict], n: int) -> bytes:
    today = dt.date.today()
    head = struct.pack("<B3BIHH20x", 3, today.year - 1900, today.month, today.day, n, 33 + 32 * len(fields), 1 + sum(f["width"] for f in fields))
    return head + b"".join(struct.pack("<11sc4xBB14x", name.encode("ascii", "replace"), kinds[f["field"]].encode(), f["width"], f["decimals"])
                           for name, f in zip(names, fields)) + b"\r"


PARTS = ("shp", "shx", "dbf", "prj", "cpg")
CHUNKS = pa.schema([("group_value", pa.string()), ("part", pa.int32()), ("start", pa.int64()), ("data", pa.binary()),
                    ("feature_count", pa.int64()), ("field_names", pa.list_(pa.string()))])


def _chunks(rows: list[tuple]) -> dict:
    return {f.name: pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNKS)}


def _headers(batches, columns: list[str], kinds: list[str]):
    """What stands in each part before the records, and after them."""
    for batch in batches:
        for group in batch.to_pylist():
            n, bounds, fields = group["n"], [group[c] for c in ("west", "south", "east", "north")], group["fields"]
            names = field_names([columns[f["field"]] for f in fields])
            data = (_shape_header(100 + 28 * n, bounds), _shape_header(100 + 8 * n, bounds), _table_header(names, kinds, fields, n), WGS84_PRJ.encode(), b"UTF-8")
            rows = [(group["group_value"], part, -1, text, n, names) for part, text in enumerate(data)]
            yield pa.RecordBatch.from_pydict(_chunks([*rows, (group["group_value"], PARTS.index("dbf"), n, b"\x1a", n, names)]))


POINT_RECORD = np.dtype([("number", ">i4"), ("words", ">i4"), ("type", "<i4"), ("x", "<f8"), ("y", "<f8")])
INDEX_RECORD = np.dtype([("place", ">i4"), ("words", ">i4")])


def _encode_block(rows: pa.Table, head: pa.Table, kinds: list[str]) -> pa.Table:
    """The records of one block, numbered from its start."""
    [block] = head.to_pylist()
    start, fields = block["start"], block["fields"]
    group, _, xs, ys, *columns = rows.columns
    number = np.arange(start, start + len(rows))
    shp, shx = np.zeros(len(rows), POINT_RECORD), np.zeros(len(rows), INDEX_RECORD)
    shp["number"], shp["words"], shp["type"], shp["x"], shp["y"] = number + 1, 10, 1, xs.to_numpy(), ys.to_numpy()
    shx["place"], shx["words"] = 50 + 14 * number, 10
    cells = [_coded_cells(column, kind) for column, kind in zip(columns, kinds)]
    dbf = [np.full((len(rows), 1), ord(" "), dtype=np.uint8)]  # the mark of a record that is not deleted
    for f in fields:
        own, codes = cells[f["field"]]
        texts = [c[f["piece"]] if f["piece"] < len(c) else b"" for c in own]
        padded = b"".join(t.rjust(f["width"]) if kinds[f["field"]] == "N" else t.ljust(f["width"]) for t in texts)
        dbf.append(np.frombuffer(padded, dtype=np.uint8).reshape(-1, f["width"])[codes])
    parts = (shp.tobytes(), shx.tobytes(), np.hstack(dbf).tobytes())
    return pa.table(_chunks([(group[0].as_py(), part, start, data, None, None) for part, data in enumerate(parts)]))


def _write_zips(batches, target: str):
    """Stream the chunks of each group, in order, into its zip."""
    fs, root = filesystem(target)
    fs.create_dir(f"{root}/_staging", recursive=True)
    chunks = (row for batch in batches for row in zip(*(batch.column(f.name) for f in CHUNKS)))
    for group, rows in groupby(chunks, key=lambda row: row[0].as_py()):
        base = _safe_name(group)
        staged = f"{root}/_staging/{base}-{TaskContext.get().taskAttemptId()}.zip"
        with fs.open_output_stream(staged) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
            for part, pieces in groupby(rows, key=lambda row: row[1].as_py()):
                with archive.open(f"{base}.{PARTS[part]}", "w", force_zip64=True) as file:
                    for _, _, _, data, n, names in pieces:
                        file.write(data.as_buffer())
                        count, fields = (n.as_py(), names.as_py()) if n.is_valid else (count, fields)
        fs.move(staged, f"{root}/{base}.zip")
        yield pa.RecordBatch.from_arrays(
            [pa.array([group], pa.string()), pa.array([count], pa.int64()), pa.array([f"{target.rstrip('/')}/{base}.zip"]), pa.array([fields], pa.list_(pa.string()))],
            ["group_value", "feature_count", "path", "field_names"])


def _kind(spark_type: str) -> str:
    if spark_type == "date":
        return "D"
    if spark_type in ("double", "float", "int", "bigint", "smallint", "tinyint") or spark_type.startswith("decimal"):
        return "N"
    return "C"


def write_shapefiles(df: DataFrame, target: str, by: str, lon: str = "stop_lon", lat: str = "stop_lat") -> DataFrame:
    """Write one zipped point shapefile per value of ``by`` under ``target``; return the manifest.

    Rows must have both coordinates.  Every other column becomes an attribute
    (names cut to 10 characters and kept unique; texts above 254 bytes go on in
    further attributes).  The manifest is stored
    beside the zips and returned read back, so the zips are written once.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in (lon, lat)]
    kinds = [_kind(df.schema[c].dataType.simpleString()) for c in columns]
    # Consecutive rows of a task form a block; the rows are stored so that all passes see the same blocks.
    rows = df.select(F.col(by).cast("string").alias("group_value"), F.floor(F.monotonically_increasing_id() / BLOCK_ROWS).alias("block"),
                     F.col(lon).cast("double").alias("x"), F.col(lat).cast("double").alias("y"), *[F.col(c).alias(f"c{k}") for k, c in enumerate(columns)])
    rows = config.materialize(rows, spark, "shapefile_rows")
    measured = config.materialize(rows.mapInArrow(partial(_measure, kinds=kinds), MEASURES), spark, "shapefile_measures")

    widths = measured.where("field >= 0").groupBy("group_value", "field", "piece").agg(F.max("width").alias("width"), F.max("decimals").alias("decimals"))
    fields = widths.groupBy(F.col("group_value").alias("owner")).agg(F.sort_array(F.collect_list(F.struct("field", "piece", "width", "decimals"))).alias("fields"))
    earlier = Window.partitionBy("group_value").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = measured.where("field < 0").groupBy("group_value", "block").agg(
        F.sum("n").alias("n"), F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"), F.max("north").alias("north"))
    blocks = sizes.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(fields, F.col("group_value").eqNullSafe(F.col("owner")))
    groups = blocks.groupBy("group_value").agg(
        F.sum("n").alias("n"), F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"), F.max("north").alias("north"),
        F.first("fields").alias("fields"))

    chunks = "group_value string, part int, start bigint, data binary, feature_count bigint, field_names array<string>"

    def encode(own: pa.Table, head: pa.Table) -> pa.Table:
        return _encode_block(own, head, kinds)

    keys = ("group_value", "block")
    records = rows.groupBy(*keys).cogroup(blocks.select(*keys, "start", "fields").groupBy(*keys)).applyInArrow(encode, chunks)
    parts = records.union(groups.mapInArrow(partial(_headers, columns=columns, kinds=kinds), chunks))
    manifest = parts.repartition("group_value").sortWithinPartitions("group_value", "part", "start").mapInArrow(partial(_write_zips, target=target), MANIFEST_SCHEMA)
    path = f"{target.rstrip('/')}/_manifest"
    manifest.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    return stored.select(F.col("group_value").alias(by), "feature_count", "path", "field_names")
