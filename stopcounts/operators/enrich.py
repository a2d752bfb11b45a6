"""Stop enrichment from the GTFS schedule feed.

Every distinct stop is resolved once and the result joined back to the
(already pre-aggregated) facts; counts never pass through the matching.
Agency values win; feed values fill what is missing.  Coordinates are an
agency pair only when the stop has exactly one distinct pair, otherwise the
feed pair.  Matching is by exact ID first, then by a unique normalised name
within the dataset's feed snapshot; there is no fuzzy matching.

Distinct coordinate pairs are summarised per stop key as (count, least pair,
greatest pair): the union of several keys' pairs has exactly one element
exactly when every non-empty set is a single pair and the least and greatest
pairs agree, so merged stops never need their pair sets collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcounts.functions import text
from stopcounts.functions.geo import EARTH_RADIUS_M, haversine_m
from stopcounts.operators.aggregate import per_dataset, stop_key

# Service area of the agencies, in degrees.
SERVICE_AREA = {"lat": (32.0, 42.5), "lon": (-124.5, -114.0)}
FAR_FROM_FEED_M = 100.0

STOP_FIELDS = ("dataset_id", "stop_id", "stop_name", "stop_lat", "stop_lon")


def select_feed_snapshot(registry: DataFrame, feed_stops: DataFrame) -> DataFrame:
    """Stops (not stations) of each dataset's named feed on its named snapshot date."""
    reg = registry.where(F.col("gtfs_dataset_name").isNotNull() & F.col("gtfs_snapshot_date").isNotNull()).select(
        "dataset_id", "gtfs_dataset_name", F.col("gtfs_snapshot_date").alias("snapshot_date")
    )
    stops = feed_stops.where(F.col("location_type") == 0)
    return stops.join(reg, ["gtfs_dataset_name", "snapshot_date"]).select(*STOP_FIELDS)


def _pair() -> Column:
    return F.when(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull(),
                  F.struct(F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")))


def stop_summaries(rows: DataFrame, keys) -> DataFrame:
    """Per key: least agency name, number of distinct pairs, least and greatest pair."""
    return rows.withColumn("_pair", _pair()).groupBy(*keys).agg(
        F.min("stop_name").alias("agency_name"),
        F.count_distinct("stop_lat", "stop_lon").alias("n_pairs"),
        F.min("_pair").alias("min_pair"),
        F.max("_pair").alias("max_pair"),
    )


def _one_pair(n_pairs: Column, min_pair: Column, max_pair: Column) -> Column:
    return F.when((n_pairs == 1) & (min_pair == max_pair), min_pair)


def _feed_by_id(feed: DataFrame) -> DataFrame:
    return feed.select(
        "dataset_id", "stop_id",
        F.col("stop_name").alias("feed_name"),
        F.col("stop_lat").alias("feed_lat"),
        F.col("stop_lon").alias("feed_lon"),
    )


def feed_names(feed: DataFrame) -> DataFrame:
    """Feed stops per dataset and normalised name: how many, and the ID when unique."""
    keyed = feed.withColumn("name_key", text.name_key(text.nfc(F.col("stop_name"))))
    return keyed.groupBy("dataset_id", "name_key").agg(
        F.count(F.lit(1)).alias("n_feed"),
        F.min("stop_id").alias("_min_id"),
    ).select("dataset_id", "name_key", "n_feed", F.when(F.col("n_feed") == 1, F.col("_min_id")).alias("feed_stop_id"))


def _finish(df: DataFrame) -> DataFrame:
    """Apply the agency-first rules for name and coordinates."""
    agency_pair = _one_pair(F.col("n_pairs"), F.col("min_pair"), F.col("max_pair"))
    feed_pair = F.when(F.col("feed_lat").isNotNull() & F.col("feed_lon").isNotNull(),
                       F.struct(F.col("feed_lat").alias("lat"), F.col("feed_lon").alias("lon")))
    return (
        df.withColumn("_agency_pair", agency_pair)
        .withColumn("_pair_out", F.coalesce(F.col("_agency_pair"), feed_pair))
        .withColumn("name_from_feed", F.col("agency_name").isNull() & F.col("feed_name").isNotNull())
        .withColumn("coords_from_feed", F.col("_agency_pair").isNull() & feed_pair.isNotNull())
        .withColumn("stop_name", F.coalesce(F.col("agency_name"), F.col("feed_name")))
        .withColumn("stop_lat", F.col("_pair_out.lat"))
        .withColumn("stop_lon", F.col("_pair_out.lon"))
    )


def enrich_by_stop_id(clean_daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Per dataset and stop ID: names and coordinates filled or replaced from the feed."""
    stops = stop_summaries(clean_daily.where(F.col("stop_id").isNotNull()), ("dataset_id", "stop_id"))
    out = _finish(stops.join(_feed_by_id(feed), ["dataset_id", "stop_id"], "left"))
    return out.select("dataset_id", "stop_id", "stop_name", "stop_lat", "stop_lon", "name_from_feed", "coords_from_feed")


def enrich_by_stop_name(clean_daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Per dataset and normalised name of ID-less stops: a feed ID when the name is unique."""
    rows = clean_daily.where(F.col("stop_id").isNull()).withColumn("name_key", text.name_key(F.col("stop_name")))
    stops = stop_summaries(rows, ("dataset_id", "name_key"))
    matched = stops.join(feed_names(feed), ["dataset_id", "name_key"], "left")
    with_feed = matched.join(
        _feed_by_id(feed).withColumnRenamed("stop_id", "feed_stop_id"), ["dataset_id", "feed_stop_id"], "left"
    )
    out = _finish(with_feed.withColumn("feed_name", F.lit(None).cast("string")))
    return out.select(
        "dataset_id", "name_key", F.col("feed_stop_id").alias("stop_id"), "stop_name", "stop_lat", "stop_lon",
        F.col("feed_stop_id").isNotNull().alias("matched"), "coords_from_feed",
    )


def resolve_coord_conflicts(clean_daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Stops whose agency rows give two or more distinct pairs, with the feed pair."""
    stops = stop_summaries(clean_daily.where(F.col("stop_id").isNotNull()), ("dataset_id", "stop_id"))
    conflicted = stops.where(F.col("n_pairs") >= 2)
    return conflicted.join(_feed_by_id(feed), ["dataset_id", "stop_id"], "left").select(
        "dataset_id", "stop_id", "n_pairs", "feed_lat", "feed_lon"
    )


def stop_rows(*inputs: DataFrame) -> DataFrame:
    """Distinct stop fields of standardised rows of any shape, keyed, stacked in one table.

    Repeats go before keys are made and stops compared, so that this works on stops and not on counts.
    """
    out = None
    for df in inputs:
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in STOP_FIELDS]
        part = df.select(*cols).distinct().withColumn("stop_key", stop_key(F.col("stop_id"), F.col("stop_name")))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("stop_key").isNotNull())


def _no_match(key: Column) -> Column:
    """A join key that no ID or name equals; unlike nulls, such keys spread over all tasks."""
    return F.concat(F.lit("\0"), key)


def resolve_stops(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Resolve every (dataset, stop key) to a final stop.

    ``rows`` comes from :func:`stop_rows`.  Returns one row per dataset and
    final key with the final stop fields, the provenance flags and the sorted
    stop keys merged into it; column ``stop_keys`` holds them.
    """
    per_key = stop_summaries(rows, ("dataset_id", "stop_key")).withColumn(
        "own_id", F.when(F.col("stop_key").startswith("id:"), F.expr("substring(stop_key, 4)"))
    ).withColumn(
        "name_key", F.when(F.col("stop_key").startswith("name:"), F.expr("substring(stop_key, 6)")).otherwise(_no_match(F.col("stop_key")))
    )
    named = per_key.join(feed_names(feed), ["dataset_id", "name_key"], "left")
    keyed = named.withColumn("final_id", F.coalesce(F.col("own_id"), F.col("feed_stop_id"))).withColumn(
        "final_key", F.when(F.col("final_id").isNotNull(), F.concat(F.lit("id:"), F.col("final_id"))).otherwise(F.col("stop_key"))
    )
    merged = keyed.groupBy("dataset_id", "final_key").agg(
        F.first("final_id", ignorenulls=True).alias("stop_id"),
        F.min("agency_name").alias("agency_name"),
        F.max("n_pairs").alias("n_pairs"),
        F.min("min_pair").alias("min_pair"),
        F.max("max_pair").alias("max_pair"),
        F.sort_array(F.collect_set("stop_key")).alias("merged_keys"),
    )
    merged = merged.withColumn("feed_id", F.coalesce("stop_id", _no_match(F.col("final_key"))))
    with_feed = merged.join(_feed_by_id(feed).withColumnRenamed("stop_id", "feed_id"), ["dataset_id", "feed_id"], "left")
    return _finish(with_feed).select(
        "dataset_id", "final_key", "stop_id", "stop_name", "stop_lat", "stop_lon",
        "name_from_feed", "coords_from_feed", "merged_keys",
    )


def key_map(resolved: DataFrame) -> DataFrame:
    """(dataset_id, stop_key) -> final_key, from :func:`resolve_stops`."""
    return resolved.select("dataset_id", "final_key", F.explode("merged_keys").alias("stop_key"))


def unmatched_stops(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Stop keys that cannot be matched to the dataset's feed, with the reason."""
    keys = rows.select("dataset_id", "stop_key").distinct()
    has_feed = per_dataset(feed.select("dataset_id").distinct().withColumn("_has_feed", F.lit(True)))
    ids = feed.select("dataset_id", F.concat(F.lit("id:"), F.col("stop_id")).alias("stop_key"), F.lit(True).alias("_id_hit"))
    names = feed_names(feed).select(
        "dataset_id", F.concat(F.lit("name:"), F.col("name_key")).alias("stop_key"), "n_feed"
    )
    j = keys.join(has_feed, "dataset_id", "left").join(ids, ["dataset_id", "stop_key"], "left").join(
        names, ["dataset_id", "stop_key"], "left"
    )
    is_id = F.col("stop_key").startswith("id:")
    reason = (
        F.when(F.col("_has_feed").isNull(), F.lit("no_feed"))
        .when(is_id & F.col("_id_hit").isNull(), F.lit("id_not_in_feed"))
        .when(~is_id & F.col("n_feed").isNull(), F.lit("name_not_in_feed"))
        .when(~is_id & (F.col("n_feed") >= 2), F.lit("ambiguous_name"))
    )
    return j.select("dataset_id", "stop_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def _cells(lat: Column, lon: Column, size: float) -> tuple[Column, ...]:
    """The cube of ``size`` metres that a place on the globe lies in; it has no seams at any latitude or longitude."""
    p, q = F.radians(lat), F.radians(lon)
    return tuple(F.floor(v * (EARTH_RADIUS_M / size)) for v in (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)))


def match_by_location(unmatched: DataFrame, rows: DataFrame, feed: DataFrame, within_m: float = FAR_FROM_FEED_M) -> DataFrame:
    """The feed stop at the place of each unmatched stop, if there is exactly one within reach.

    ``unmatched`` comes from :func:`unmatched_stops`, ``rows`` from :func:`stop_rows`.
    A stop may have several places.  Each is looked up in its own cube of space and the
    26 around it, so that only near stops are ever compared.  Between several feed stops
    nothing is guessed: all feed columns are null, and ``candidates`` says how many there are.
    """
    wanted = unmatched.where(F.col("reason") != "no_feed")
    places = rows.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        "dataset_id", "stop_key", "stop_lat", "stop_lon").distinct().join(wanted, ["dataset_id", "stop_key"], "left_semi")
    axes, size = ("x", "y", "z"), within_m * 1.01  # a little more than the distance, against rounding
    near = places.withColumns(dict(zip(axes, _cells(F.col("stop_lat"), F.col("stop_lon"), size))))
    for axis in axes:
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + k for k in (-1, 0, 1)])))
    stops = _feed_by_id(feed).withColumnRenamed("stop_id", "feed_stop_id")
    stops = stops.withColumns(dict(zip(axes, _cells(F.col("feed_lat"), F.col("feed_lon"), size))))
    found = near.join(stops, ["dataset_id", *axes]).withColumn(
        "distance_m", haversine_m(F.col("stop_lat"), F.col("stop_lon"), F.col("feed_lat"), F.col("feed_lon"))).where(F.col("distance_m") <= within_m)
    per_stop = found.groupBy("dataset_id", "stop_key").agg(
        F.count_distinct("feed_stop_id").alias("candidates"),
        F.min(F.struct("distance_m", "feed_stop_id", "feed_name", "feed_lat", "feed_lon")).alias("nearest"))
    only = F.when(F.col("candidates") == 1, F.col("nearest"))
    return wanted.join(per_stop, ["dataset_id", "stop_key"], "left").select(
        "dataset_id", "stop_key", "reason", F.coalesce("candidates", F.lit(0)).alias("candidates"), only["feed_stop_id"].alias("feed_stop_id"),
        only["feed_name"].alias("feed_stop_name"), only["feed_lat"].alias("feed_stop_lat"), only["feed_lon"].alias("feed_stop_lon"),
        only["distance_m"].alias("distance_m"))


def enrichment_provenance(registry: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per registered dataset: 1 if any released stop took its name / coordinates from the feed."""
    flags = resolved.groupBy("dataset_id").agg(
        F.max(F.col("name_from_feed").cast("int")).alias("_n"),
        F.max(F.col("coords_from_feed").cast("int")).alias("_c"),
    )
    return registry.select("dataset_id").join(flags, "dataset_id", "left").select(
        "dataset_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("stop_name_from_gtfs"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("int").alias("stop_coords_from_gtfs"),
    )


def in_service_area(lat: Column, lon: Column) -> Column:
    """Whether a place lies in the service area, its limits included; null without coordinates."""
    return lat.between(*SERVICE_AREA["lat"]) & lon.between(*SERVICE_AREA["lon"])


def coordinate_sanity_check(clean_daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Agency stop coordinates outside the service area or over 100 m from the feed stop."""
    pairs = clean_daily.where(F.col("stop_id").isNotNull() & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).select(
        "dataset_id", "stop_id", "stop_lat", "stop_lon"
    ).distinct()
    j = pairs.join(_feed_by_id(feed), ["dataset_id", "stop_id"], "left")
    dist = haversine_m(F.col("stop_lat"), F.col("stop_lon"), F.col("feed_lat"), F.col("feed_lon"))
    issue = F.when(~in_service_area(F.col("stop_lat"), F.col("stop_lon")), F.lit("outside_area")).when(F.col("distance_m") > FAR_FROM_FEED_M, F.lit("far_from_feed"))
    return (
        j.withColumn("distance_m", F.when(F.col("feed_lat").isNotNull(), dist))
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("dataset_id", "stop_id", "stop_lat", "stop_lon", "distance_m", "issue")
    )
