"""Sources and sinks: round trips through every file format."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import struct
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stopcounts.sinks import files, geojson, geoparquet, shapefile, versions
from stopcounts.sources import geojson as geojson_source
from stopcounts.sources import scans, workbooks

STOPS = [("D1", "S1", "Main & 1st", 37.5, -122.0), ("D1", "S2", "Ñandú, \"Plaza\"", None, None), ("D2", "S1", None, 38.0, -121.5)]
SCHEMA = "dataset_id string, stop_id string, stop_name string, stop_lat double, stop_lon double"


def test_geoparquet_round_trip_and_footer(spark, tmp_dir):
    df = geoparquet.with_wkb(spark.createDataFrame(STOPS, SCHEMA).repartition(3))
    path = os.path.join(tmp_dir, "stops")
    geoparquet.write_geoparquet(df, path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))
    parts = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert parts and not any(f.startswith("_staging") for f in os.listdir(path))
    meta = json.loads(pq.ParquetFile(os.path.join(path, parts[0])).schema_arrow.metadata[b"geo"])
    assert meta["primary_column"] == "geometry"
    assert meta["columns"]["geometry"]["encoding"] == "WKB"
    assert meta["columns"]["geometry"]["crs"]["id"] == {"authority": "EPSG", "code": 4326}


def test_versions_switch_atomically(spark, tmp_dir):
    root = os.path.join(tmp_dir, "pub")
    v1, f1 = versions.new_version(root)
    spark.range(2).write.parquet(f1)
    versions.set_current(spark, root, v1)
    v2, f2 = versions.new_version(root)
    spark.range(5).write.parquet(f2)
    versions.set_current(spark, root, v2)
    assert spark.read.parquet(versions.current_folder(spark, root)).count() == 5


@pytest.mark.parametrize("kind", ["geojsonl", "geojson"])
def test_geojson_round_trip(spark, tmp_dir, kind):
    df = spark.createDataFrame(STOPS, SCHEMA).repartition(2)
    path = os.path.join(tmp_dir, kind)
    geojson.write_geojson(df, path, kind, properties=["dataset_id", "stop_id", "stop_name"])
    feats = geojson_source.parse_features(geojson_source.read_geojson(spark, path, kind))
    out = geojson_source.feature_columns(feats, {"dataset_id": "string", "stop_id": "string", "stop_name": "string"})
    got = sorted(tuple(r) for r in out.select("dataset_id", "stop_id", "stop_name", "lat", "lon").collect())
    assert got == sorted(STOPS)


def test_geojson_rejects_unknown_type_before_writing(spark, tmp_dir):
    path = os.path.join(tmp_dir, "never")
    with pytest.raises(ValueError):
        geojson.write_geojson(spark.createDataFrame(STOPS, SCHEMA), path, "kml")
    assert not os.path.exists(path)


def test_feature_lines_parse_and_reject(spark):
    # Made-up submission lines: separators, escapes, a truncated line and a non-feature.
    lines = [
        ("f", 1, '\u001e{"type": "Feature", "geometry": {"type": "Point", "coordinates": [-120.5, 36.25]}, '
                 '"properties": {"STOP_ID": 12, "Stop Name": "Pe\\u00f1a", "Avg Wkdy Ons": 4.5, "Period Start": "2023-11-09"}}'),
        ("f", 2, '{"type": "Feature", "geometry": null, "properties": {"Stop Name": "Peña", "Avg Wkdy Offs": "7"}}'),
        ("f", 3, '{"type": "Feature", "geometry": {"type": "Point", "coordinates": [1.0'),
        ("f", 4, '{"type": "FeatureCollection", "features": []}'),
        ("f", 5, "   "),
        ("f", 6, '{"type": "Feature", "geometry": null, "properties": {}} x'),
        ("f", 7, '{"type": "Feature", "geometry": null, "properties": {}}]'),
        ("f", 8, '{"type": "Feature", "geometry": null, "properties": {}}}'),
        ("f", 9, "{'type': 'Feature', 'geometry': null, 'properties': {}}"),
        ("f", 10, '{"type": "Feature", "geometry": null, "properties": {"Avg Wkdy Ons": NaN}}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, body string")
    parsed = geojson_source.parse_features(df)
    rejected = geojson_source.rejected_lines(parsed).first()
    assert (rejected["rejected_lines"], rejected["lines"]) == (8, 10)
    from stopcounts.operators.features import FEATURE_PROPERTIES

    rows = {r["line_no"]: r for r in geojson_source.feature_columns(parsed.where(F.col("_feature").isNotNull()), FEATURE_PROPERTIES).collect()}
    assert (rows[1]["stop_id"], rows[1]["stop_name"], rows[1]["avg_wkdy_ons"], rows[1]["lon"], rows[1]["lat"]) == ("12", "Peña", 4.5, -120.5, 36.25)
    assert rows[1]["period_start"] == dt.date(2023, 11, 9)
    assert (rows[2]["stop_name"], rows[2]["avg_wkdy_offs"], rows[2]["lon"]) == ("Peña", 7.0, None)


def test_metadata_csv_round_trip_with_index_and_quotes(spark, tmp_dir):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    df = spark.createDataFrame([("B", 'says "hi", twice', 1), ("A", "line\nbreak", 0), ("C", None, 1)],
                               "dataset_id string, notes string, flag int")
    target = files.write_single_csv(df, tmp_dir, "meta.csv", index_order=["dataset_id"])
    text = open(target, encoding="utf-8").read()
    import csv

    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[0] == ["", "dataset_id", "notes", "flag"]
    assert [r[0] for r in parsed[1:]] == ["0", "1", "2"]
    assert parsed[1][2] == "line\nbreak" and parsed[2][2] == 'says "hi", twice' and parsed[3][2] == ""
    assert '"says ""hi"", twice"' in text
    schema = StructType([StructField("dataset_id", StringType()), StructField("notes", StringType()), StructField("flag", IntegerType())])
    back = files.read_metadata_csv(spark, target, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert [f for f in os.listdir(tmp_dir) if f.startswith("_staging")] == []


def test_publish_copy_replaces_destination(spark, tmp_dir):
    from stopcounts.plans.publish import RELEASE_SCHEMA

    row = ("R1", "D1", "Org, Inc", "Svc", "S1", None, 1.5, -2.5, 3.25, None, None, "weekday", "avg_from_daily",
           dt.date(2024, 7, 1), dt.date(2025, 6, 30))
    src = os.path.join(tmp_dir, "private")
    spark.createDataFrame([row], RELEASE_SCHEMA).write.parquet(src)
    dst = os.path.join(tmp_dir, "public")
    files.publish_dataset(spark, src, dst, "csv", RELEASE_SCHEMA)
    back = files.publish_dataset(spark, src, dst, "csv", RELEASE_SCHEMA)
    assert [tuple(r) for r in back.collect()] == [row]


def _xlsx(header, rows, shared=False):
    # Made-up workbook bytes: one sheet, optional shared strings and a date-styled serial.
    def cell(ref, v, strings):
        if v is None:
            return ""
        if isinstance(v, float):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if isinstance(v, dt.date):
            serial = (v - dt.date(1899, 12, 30)).days
            return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    strings: list[str] = []
    xml_rows = []
    for r, values in enumerate([header, *rows], start=1):
        cells = "".join(cell(f"{chr(65 + i)}{r}", v, strings) for i, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>',
        "xl/styles.xml": f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
    }
    if shared:
        sis = "".join(f"<si><t>{s}</t></si>" for s in strings)
        parts["xl/sharedStrings.xml"] = f"<sst {ns}>{sis}</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_workbooks_decode_shared_strings_sparse_cells_and_dates(spark, tmp_dir):
    rows = [["0042", 1.5, dt.date(2025, 3, 1)], ["Ñ", None, None]]
    with open(os.path.join(tmp_dir, "a.xlsx"), "wb") as f:
        f.write(_xlsx(["Stop ID", "x", "Period Start"], rows, shared=True))
    with open(os.path.join(tmp_dir, "b.xlsx"), "wb") as f:
        f.write(_xlsx(["Stop ID", "y"], [["7", 2.0]]))
    table = workbooks.read_workbooks(spark, tmp_dir)
    assert table.columns == ["file_path", "row_number", "Stop ID", "x", "Period Start", "y"]
    got = sorted((r["Stop ID"], r["x"], r["Period Start"], r["y"]) for r in table.collect())
    assert got == [("0042", "1.5", "2025-03-01", None), ("7", None, None, "2.0"), ("Ñ", None, None, None)]


def test_shapefile_parts_are_consistent(spark, tmp_dir):
    df = spark.createDataFrame(
        [("Org A", "S1", 37.5, -122.0, dt.date(2025, 1, 1)), ("Org A", "S2", 38.0, -121.0, None), ("Org B", "S3", 36.0, -120.0, None)],
        "organization_name string, stop_id string, stop_lat double, stop_lon double, start_date date",
    )
    manifest = {r["organization_name"]: r for r in shapefile.write_shapefiles(df, tmp_dir, "organization_name").collect()}
    assert manifest["Org A"]["feature_count"] == 2 and manifest["Org B"]["feature_count"] == 1
    assert manifest["Org A"]["field_names"] == ["organizati", "stop_id", "start_date"]
    with zipfile.ZipFile(manifest["Org A"]["path"]) as zf:
        names = {n.rsplit(".", 1)[1]: n for n in zf.namelist()}
        assert {"shp", "shx", "dbf", "prj"} <= set(names)
        shp, shx, dbf = zf.read(names["shp"]), zf.read(names["shx"]), zf.read(names["dbf"])
    assert struct.unpack(">i", shp[:4])[0] == 9994 and struct.unpack(">i", shp[24:28])[0] * 2 == len(shp)
    assert struct.unpack(">i", shx[24:28])[0] * 2 == len(shx) == 100 + 8 * 2
    x, y = struct.unpack("<2d", shp[100 + 8 + 4:100 + 8 + 20])
    assert {(x, y)} <= {(-122.0, 37.5), (-121.0, 38.0)}
    assert struct.unpack("<I", dbf[4:8])[0] == 2


def read_shapefile(path: str) -> tuple[list[tuple], list[tuple]]:
    """Points and attribute texts of a zipped point shapefile, each record checked against the index."""
    with zipfile.ZipFile(path) as zf:
        shp, shx, dbf = (zf.read(next(n for n in zf.namelist() if n.endswith(e))) for e in (".shp", ".shx", ".dbf"))
    n, start, size = struct.unpack("<IHH", dbf[4:12])
    places = [struct.unpack(">2i", shx[k:k + 8]) for k in range(100, len(shx), 8)]
    assert len(places) == n and len(dbf) == start + n * size + 1
    points = []
    for number, (words, length) in enumerate(places, 1):
        assert struct.unpack(">2i", shp[2 * words:2 * words + 8]) == (number, length)
        points.append(struct.unpack("<2d", shp[2 * words + 12:2 * words + 28]))
    bounds = struct.unpack("<4d", shp[36:68])
    assert bounds == (min(p[0] for p in points), min(p[1] for p in points), max(p[0] for p in points), max(p[1] for p in points))
    widths, rows = [dbf[k + 16] for k in range(32, start - 1, 32)], []
    for k in range(n):
        at, row = start + size * k + 1, []
        for width in widths:
            row.append(dbf[at:at + width].decode().strip())
            at += width
        rows.append(tuple(row))
    return points, rows


def test_shapefile_attributes_keep_long_texts_and_all_digits(spark, tmp_dir):
    text, numbers = "é" * 300, [0.1234567890123, 12345678901234567890.0, -3.0, 1e-300, None]
    df = spark.createDataFrame([("Org", text, n, 1.0, 2.0) for n in numbers], "org string, notes string, value double, stop_lat double, stop_lon double")
    [entry] = shapefile.write_shapefiles(df, tmp_dir, "org").collect()
    assert entry["field_names"] == ["org", "notes", "notes_1", "notes_2", "value"]
    _, rows = read_shapefile(entry["path"])
    assert all("".join(r[1:4]) == text for r in rows)
    assert sorted(float(r[4]) for r in rows if r[4]) == sorted(numbers[:4]) and len(rows) == 5


def test_shapefile_widths_are_found_once_for_each_value(monkeypatch):
    """A text that many rows share is measured once in a batch, for all groups."""
    seen = []
    monkeypatch.setattr(shapefile, "_text_pieces", lambda text: seen.append(text) or [text])
    n = 1000
    batch = pa.RecordBatch.from_pydict({
        "group_value": pa.array(["A", None] * (n // 2)), "block": pa.array([k // 600 for k in range(n)]), "x": pa.array([float(k) for k in range(n)]),
        "y": pa.array([0.5] * n), "c0": pa.array(["wide", "x", None, "é"] * (n // 4))})
    rows = [tuple(r.values()) for found in shapefile._measure([batch], ["C"]) for r in found.to_pylist()]
    assert sorted(seen) == ["wide", "x", "é"]
    assert {r[:6] for r in rows if r[2] >= 0} == {("A", None, 0, 0, 4, 0), (None, None, 0, 0, 2, 0)}
    assert {(*r[:2], *r[6:]) for r in rows if r[2] < 0} == {
        ("A", 0, 300, 0.0, 0.5, 598.0, 0.5), (None, 0, 300, 1.0, 0.5, 599.0, 0.5), ("A", 1, 200, 600.0, 0.5, 998.0, 0.5), (None, 1, 200, 601.0, 0.5, 999.0, 0.5)}


def test_shapefile_blocks_join_to_one_table(spark, tmp_dir, monkeypatch):
    """Records encoded in many blocks follow each other without a gap; a group without a name is a group."""
    monkeypatch.setattr(shapefile, "BLOCK_ROWS", 7)
    orgs = ["A", "B", None]
    rows = [(orgs[k % 3 if k % 5 else 0], f"stop {k}" + "x" * (k % 40), k / 8, float(k % 90), -k / 4) for k in range(400)]
    df = spark.createDataFrame(rows, "org string, stop_name string, avg double, stop_lat double, stop_lon double").repartition(3)
    manifest = {r["org"]: r for r in shapefile.write_shapefiles(df, tmp_dir, "org").collect()}
    assert manifest.keys() == set(orgs)
    for org, entry in manifest.items():
        points, found = read_shapefile(entry["path"])
        got = sorted((name, float(avg), *point) for (_, name, avg), point in zip(found, points))
        assert got == sorted((name, avg, lon, lat) for o, name, avg, lat, lon in rows if o == org)
        assert entry["feature_count"] == len(got)


def test_replaced_partition_may_become_empty(spark, tmp_dir):
    df = spark.createDataFrame([("A1", 1), ("A1", 2), ("B2", 3)], "dataset_id string, n int")
    path = os.path.join(tmp_dir, "table")
    files.write_parquet(df, path, ["dataset_id"])
    files.replace_partition(df.where("n > 9"), path, "dataset_id", "A1")
    assert [tuple(r) for r in files.read_table(spark, path, df.schema).collect()] == [("B2", 3)]


def test_field_names_unique_within_ten_characters():
    names = shapefile.field_names(["avg_daily_boardings", "avg_daily_alightings", "avg_daily_ridership", "x"])
    assert names == ["avg_daily_", "avg_dail_1", "avg_dail_2", "x"]
    assert all(len(n) <= 10 for n in names)


def test_filtered_scan_never_widens_the_range(spark):
    df = spark.createDataFrame([
        (dt.date(2026, 1, 1), 1, None, "POINT(1 2)"),
        (dt.date(2026, 4, 1), 1, None, "POINT(1 2)"),
        (dt.date(2026, 3, 31), 0, "c", "bad"),
        (None, 1, None, None),
    ], "snapshot_date date, location_type int, stop_code string, pt_geom string")
    out = scans.scan_table_filtered(df, "snapshot_date", "2026-01-01", "2026-03-31", None,
                                    "location_type = 1 OR stop_code IS NULL", "pt_geom", "point")
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["snapshot_date"] == dt.datetime(2026, 1, 1)
    assert (rows[0]["geometry"]["x"], rows[0]["geometry"]["y"]) == (1.0, 2.0)
    assert "pt_geom" not in out.columns
