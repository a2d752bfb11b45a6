"""GeoJSON stop submissions as standardised rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcounts.operators.standardize import clean_stop_fields
from stopcounts.sources.geojson import feature_columns, parse_features

# Properties read from stop features (snake-cased names) and their types.
FEATURE_PROPERTIES = {
    "stop_id": "string",
    "stop_name": "string",
    "avg_wkdy_ons": "double",
    "avg_wkdy_offs": "double",
    "period_start": "date",
    "period_end": "date",
}

FEATURE_COLUMNS = ("dataset_name", "file_name", "line_no", *FEATURE_PROPERTIES, "lon", "lat")


def ingest_geojson_stops(stop_features: DataFrame) -> DataFrame:
    """One row per readable Feature line, with its properties and point coordinates."""
    parsed = parse_features(stop_features).where(F.col("_feature").isNotNull())
    return feature_columns(parsed, FEATURE_PROPERTIES).select(*FEATURE_COLUMNS)


def feature_rows(stop_features: DataFrame, registry: DataFrame) -> DataFrame:
    """Features of registered datasets with cleaned stop fields, as weekday averages."""
    feats = ingest_geojson_stops(stop_features).join(
        registry.select("dataset_name", "dataset_id"), "dataset_name", "inner"
    )
    feats = feats.select(
        "dataset_id",
        "stop_id", "stop_name",
        F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"),
        F.col("period_start").alias("start_date"), F.col("period_end").alias("end_date"),
        F.lit("weekday").alias("day_type"),
        F.col("avg_wkdy_ons").alias("boardings"),
        F.col("avg_wkdy_offs").alias("alightings"),
        F.lit(None).cast("double").alias("ridership"),
    )
    return clean_stop_fields(feats).drop("_id_from_label")
