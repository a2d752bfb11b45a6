"""GeoJSON output: one Feature per line, or one FeatureCollection per file.

Feature text is built by Spark (``to_json`` with nulls kept), so both forms
are plain text writes.  For FeatureCollections each partition becomes one
file: an Arrow pass adds the opening line, the separating commas and the
closing line around the partition's features, streaming batch by batch; an
empty partition still gives a valid, empty collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("geojson", "geojsonl")


def feature_text(df: DataFrame, lon: str, lat: str, properties) -> Column:
    """GeoJSON Feature text of each row: a Point from (lon, lat), or null geometry."""
    geometry = F.when(
        F.col(lon).isNotNull() & F.col(lat).isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates")),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def _frame_collections(batches):
    import pyarrow as pa

    first = True
    for batch in batches:
        values = batch.column(0).to_pylist()
        if not values:
            continue
        lines = []
        if first:
            lines.append('{"type":"FeatureCollection","features":[')
        for v in values:
            lines.append(("" if first else ",") + v)
            first = False
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
    closing = "]}" if not first else '{"type":"FeatureCollection","features":[]}'
    yield pa.RecordBatch.from_arrays([pa.array([closing], pa.string())], ["value"])


def write_geojson(df: DataFrame, path: str, kind: str, lon: str = "stop_lon", lat: str = "stop_lat",
                  properties=None) -> None:
    """Write ``df`` as ``geojsonl`` (Feature per line) or ``geojson`` (FeatureCollection files).

    Any other kind raises ``ValueError`` before anything is written.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown GeoJSON output type {kind!r}; expected one of {KINDS}")
    props = list(properties) if properties is not None else [c for c in df.columns if c not in (lon, lat)]
    lines = df.select(feature_text(df, lon, lat, props).alias("value"))
    if kind == "geojson":
        lines = lines.mapInArrow(_frame_collections, "value string")
    lines.write.mode("overwrite").text(path)
