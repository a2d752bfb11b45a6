"""GeoJSON submissions: one Feature per line, or FeatureCollection files.

Lines are parsed with ``from_json`` into a Feature struct whose properties are
a string map (numbers arrive as their JSON text), so features with different
property sets share one schema.  The geometry's coordinates are kept as raw
JSON and decoded only for ``Point`` geometries, so another geometry type
cannot spoil the rest of the feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts.functions.text import snake_case, trim_space

RECORD_SEPARATOR = "\u001e"

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FEATURE_SCHEMA = (
    "type string, geometry struct<type:string, coordinates:string>, properties map<string,string>"
)


def feature_body(line: Column) -> Column:
    """The JSON text of a line: one leading record separator removed, then trimmed."""
    no_rs = F.regexp_replace(line, "^" + RECORD_SEPARATOR, "")
    return trim_space(no_rs)


def _is_one_value(body: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.

    The parser stops at the end of the first value.  Inside brackets and inside
    braces, whatever follows that value breaks at least one of the two.
    """
    in_list = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "value string", STRICT_JSON)
    return (F.size(in_list) == 1) & in_object["value"].isNotNull()


def parse_features(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_feature`` (the parsed Feature, null for unreadable lines) to ``df``."""
    body = feature_body(F.col(body_col))
    parsed = F.from_json(body, FEATURE_SCHEMA, STRICT_JSON)
    ok = _is_one_value(body) & (parsed["type"] == "Feature")
    return df.withColumn("_feature", F.when(ok, parsed))


def property_of(props: Column, name: str) -> Column:
    """Value of the property whose snake-cased name is ``name`` (first one if several)."""
    entries = F.filter(F.map_entries(props), lambda e: snake_case(e["key"]) == F.lit(name))
    return F.get(entries, 0)["value"]


def point_coordinates(geometry: Column):
    """(lon, lat) of a Point geometry; null for other or missing geometries."""
    coords = F.from_json(geometry["coordinates"], "array<double>")
    is_point = geometry["type"] == "Point"
    return F.when(is_point, F.get(coords, 0)), F.when(is_point, F.get(coords, 1))


def feature_columns(df: DataFrame, properties: dict[str, str]) -> DataFrame:
    """Project parsed features into typed property columns plus ``lon`` and ``lat``.

    ``properties`` maps snake-cased property names to Spark SQL types; absent
    or null properties become nulls, and values that do not convert become nulls.
    """
    feat = F.col("_feature")
    cols = []
    for name, typ in properties.items():
        raw = property_of(feat["properties"], name)
        if typ == "date":
            cols.append(F.to_date(F.try_to_timestamp(trim_space(raw), F.lit("yyyy-MM-dd"))).alias(name))
        else:
            cols.append(raw.try_cast(typ).alias(name))
    lon, lat = point_coordinates(feat["geometry"])
    return df.select("*", *cols, lon.alias("lon"), lat.alias("lat"))


def read_geojson(spark: SparkSession, path: str, kind: str = "geojson") -> DataFrame:
    """Read GeoJSON files into one row per feature with ``body`` and ``file_name``.

    ``kind`` is ``geojson`` (FeatureCollection files, parsed whole) or
    ``geojsonl`` (one Feature per line, split across tasks).  Any other kind is
    an error.
    """
    if kind == "geojsonl":
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
        )
        return lines.where(F.length(feature_body(F.col("body"))) > 0)
    if kind == "geojson":
        files = spark.read.text(path, wholetext=True).select(
            F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("_doc")
        )
        feats = files.select(
            "file_name",
            F.from_json("_doc", "struct<type:string, features:array<string>>").alias("_fc"),
        )
        return feats.select("file_name", F.explode_outer("_fc.features").alias("body")).where(F.col("body").isNotNull())
    raise ValueError(f"unknown GeoJSON kind {kind!r}; expected 'geojson' or 'geojsonl'")


def rejected_lines(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Number of unreadable lines per file (after :func:`parse_features`)."""
    return df.groupBy(file_col).agg(
        F.count(F.when(F.col("_feature").isNull(), 1)).alias("rejected_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
