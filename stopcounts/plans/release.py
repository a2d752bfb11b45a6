"""The release: one comparable stop-level table plus its dataset metadata.

Plan, for every input shape at once:

1. standardise each shape (``operators.standardize``, ``operators.features``);
2. resolve every distinct stop once across all shapes (``enrich.resolve_stops``);
3. map the raw stop keys of the facts (daily rows with their trips already
   summed) to final keys and aggregate, so stops that resolve to one final stop
   are summed per day or period before averaging;
4. average by the method each shape calls for, keep each dataset's latest
   period, attach the registry fields and the enriched stop fields, and key
   each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.functions import calendar as cal
from stopcounts.functions.keys import dataset_id as dataset_key
from stopcounts.functions.keys import record_id
from stopcounts.inputs import Inputs
from stopcounts.operators import aggregate as agg
from stopcounts.operators import enrich
from stopcounts.operators import features as feat
from stopcounts.operators import standardize as std

RELEASE_COLUMNS = (
    "record_id", "dataset_id", "organization_name", "service_name", "stop_id", "stop_name",
    "stop_lat", "stop_lon", "avg_daily_boardings", "avg_daily_alightings", "avg_daily_ridership",
    "day_type", "avg_daily_method", "start_date", "end_date",
)

FLAG_FIELDS = (
    "route_id", "route_name", "direction", "stop_id", "stop_name", "stop_lat", "stop_lon",
    "boardings", "alightings", "ridership",
)

METADATA_COLUMNS = (
    "dataset_id", "dataset_name", "organization_name", "service_name", "start_date_collected",
    "end_date_collected", "reporting_unit", "ridership_measure", "geographic_grain", "notes",
    *[f"{f}_exists" for f in FLAG_FIELDS],
    "gtfs_url", "gtfs_snapshot_date", "gtfs_dataset_name", "stop_name_from_gtfs", "stop_coords_from_gtfs",
)


class Standardized:
    """Standardised rows of every input shape of one run, built on first use.

    ``overrides`` replaces a shape by an already stored table (see
    :func:`stopcounts.plans.publish.staged_inputs`).
    """

    SHAPES = ("daily", "periods", "wide", "taps", "features")

    def __init__(self, t: Inputs, overrides: dict | None = None):
        self.inputs = t
        self._frames = dict(overrides or {})

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    @property
    def registry(self) -> DataFrame:
        return self.inputs.registry

    @property
    def holidays(self) -> DataFrame:
        return self.inputs.holidays

    @property
    def daily(self) -> DataFrame:
        t = self.inputs
        return self._get("daily", lambda: std.clean_daily_counts(t.stop_day_counts, t.registry, t.holidays))

    @property
    def periods(self) -> DataFrame:
        t = self.inputs
        return self._get("periods", lambda: std.ingest_period_counts(t.period_counts, t.registry))

    @property
    def wide(self) -> DataFrame:
        t = self.inputs
        return self._get("wide", lambda: std.ingest_wide_averages(t.wide_stop_averages, t.registry))

    @property
    def taps(self) -> DataFrame:
        t = self.inputs
        return self._get("taps", lambda: std.ingest_fare_taps(t.fare_taps, t.registry))

    @property
    def features(self) -> DataFrame:
        t = self.inputs
        return self._get("features", lambda: feat.feature_rows(t.stop_features, t.registry))

    @property
    def feed(self) -> DataFrame:
        t = self.inputs
        return self._get("feed", lambda: enrich.select_feed_snapshot(t.registry, t.feed_stops))


def standardize(t: Inputs) -> Standardized:
    """Standardised views of every input table of ``t`` (lazy)."""
    return Standardized(t)


def all_stop_rows(s: Standardized, with_features: bool = True) -> DataFrame:
    parts = [s.daily, s.periods, s.wide, s.taps]
    if with_features:
        parts.append(s.features)
    return enrich.stop_rows(*parts)


def resolve(s: Standardized) -> DataFrame:
    """Final stops of every shape (one row per dataset and final key)."""
    return enrich.resolve_stops(all_stop_rows(s), s.feed)


def _to_final(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace ``stop_key`` by the final key it resolves to."""
    return df.join(keys, ["dataset_id", "stop_key"], "left").withColumn(
        "stop_key", F.coalesce(F.col("final_key"), F.col("stop_key"))
    ).drop("final_key")


def _resum_days(stop_days: DataFrame) -> DataFrame:
    return stop_days.groupBy("dataset_id", "stop_key", "service_date", "day_type").agg(
        *[F.sum(m).alias(m) for m in agg.MEASURES],
    )


def release_averages(s: Standardized, resolved: DataFrame) -> DataFrame:
    """Average daily values of every shape on final stop keys, with their method."""
    keys = enrich.key_map(resolved)
    daily_days = agg.sum_to_stop(_to_final(agg.with_stop_key(s.daily), keys))
    tap_days = _resum_days(
        _to_final(agg.count_transactions(s.taps, s.holidays), keys)
        .withColumn("boardings", F.lit(None).cast("double"))
        .withColumn("alightings", F.lit(None).cast("double"))
    )
    periods = _to_final(agg.with_stop_key(s.periods), keys)
    wide = _to_final(agg.with_stop_key(s.wide), keys)
    features = _to_final(agg.with_stop_key(s.features), keys)
    parts = [
        (agg.avg_from_daily(daily_days, agg.dataset_date_range(s.daily)), "avg_from_daily"),
        (agg.avg_from_daily(tap_days, agg.dataset_date_range(s.taps.where(F.col("stop_id").isNotNull()))), "avg_from_daily"),
        (agg.avg_from_total(periods), "avg_from_total"),
        (agg.reported_avg(periods, wide, features), "reported_avg"),
        (agg.weight_weekend(agg.sum_time_bands(periods)), "reported_avg"),
    ]
    out = None
    for df, method in parts:
        df = df.withColumn("avg_daily_method", F.lit(method))
        out = df if out is None else out.unionByName(df)
    return out


def stop_ridership_release(s: Standardized, resolved: DataFrame | None = None) -> DataFrame:
    """The 15-column release: latest period per dataset, enriched stops, keyed records.

    Resolved stops and averages are stored first, since several steps read them.
    """
    spark = s.inputs.spark
    resolved = config.materialize(resolve(s), spark, "resolved_stops") if resolved is None else resolved
    latest = agg.keep_latest_period(config.materialize(release_averages(s, resolved), spark, "release_averages"))
    info = s.registry.select("dataset_id", "organization_name", "service_name")
    stops = resolved.select(
        "dataset_id", F.col("final_key").alias("stop_key"), "stop_id", "stop_name", "stop_lat", "stop_lon"
    )
    out = latest.join(info, "dataset_id", "left").join(stops, ["dataset_id", "stop_key"], "left")
    key_parts = [F.col(c) for c in ("dataset_id", "stop_key", "day_type", "start_date", "end_date")]
    return out.withColumn("record_id", record_id(*key_parts)).select(*RELEASE_COLUMNS)


def latest_fiscal_year_slice(s: Standardized) -> DataFrame:
    """Average daily boardings and alightings per stop and day type in each daily
    dataset's latest fiscal year, with the feed's name and coordinates for ID keys."""
    days = config.reuse(agg.sum_to_stop(s.daily).withColumn("start_date", cal.fiscal_year_start(F.col("service_date"))))
    latest = agg.per_dataset(days.groupBy("dataset_id").agg(F.max("start_date").alias("start_date")))
    in_year = days.join(latest, ["dataset_id", "start_date"], "left_semi")
    avgs = in_year.groupBy("dataset_id", "stop_key", "day_type", "start_date").agg(
        F.avg("boardings").alias("avg_daily_boardings"), F.avg("alightings").alias("avg_daily_alightings")
    ).withColumn("end_date", F.date_sub(F.add_months("start_date", 12), 1)).withColumn(
        "stop_id", F.when(F.col("stop_key").startswith("id:"), F.expr("substring(stop_key, 4)"))
    )
    return avgs.join(s.feed, ["dataset_id", "stop_id"], "left").select(
        "dataset_id", "stop_key", "stop_id", "stop_name", "stop_lat", "stop_lon", "day_type",
        "start_date", "end_date", "avg_daily_boardings", "avg_daily_alightings",
    )


def _flag_rows(df: DataFrame, first: str, last: str, fields: dict) -> DataFrame:
    cols = [F.col("dataset_id"), F.col(first).alias("_first"), F.col(last).alias("_last")]
    for f in FLAG_FIELDS:
        src = fields.get(f, f if f in df.columns else None)
        if src is None:
            cols.append(F.lit(0).alias(f))
        elif isinstance(src, int):
            cols.append(F.lit(src).alias(f))
        else:
            cols.append(F.col(src).isNotNull().cast("int").alias(f))
    return df.select(*cols)


def profile_datasets(t: Inputs, s: Standardized) -> DataFrame:
    """Per registered dataset: collected date range and which shared fields it supplies."""
    geo = feat.ingest_geojson_stops(t.stop_features).join(
        s.registry.select("dataset_name", "dataset_id"), "dataset_name", "inner"
    )
    parts = [
        _flag_rows(s.daily, "service_date", "service_date", {}),
        _flag_rows(s.periods, "start_date", "end_date", {}),
        _flag_rows(s.wide, "start_date", "end_date", {}),
        _flag_rows(s.taps, "service_date", "service_date", {"ridership": 1}),
        _flag_rows(geo, "period_start", "period_end",
                   {"stop_lat": "lat", "stop_lon": "lon", "boardings": "avg_wkdy_ons", "alightings": "avg_wkdy_offs"}),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    prof = rows.groupBy("dataset_id").agg(
        F.min("_first").alias("start_date_collected"),
        F.max("_last").alias("end_date_collected"),
        *[F.max(f).alias(f"{f}_exists") for f in FLAG_FIELDS],
    )
    out = s.registry.select("dataset_id").join(prof, "dataset_id", "left")
    return out.select(
        "dataset_id", "start_date_collected", "end_date_collected",
        *[F.coalesce(F.col(f"{f}_exists"), F.lit(0)).cast("int").alias(f"{f}_exists") for f in FLAG_FIELDS],
    )


def metadata_release(t: Inputs, s: Standardized, resolved: DataFrame | None = None) -> DataFrame:
    """The 25-column metadata table, one row per registered dataset."""
    resolved = resolve(s) if resolved is None else resolved
    reg = t.ridership_submissions.withColumn("dataset_id", dataset_key(F.col("dataset_name")))
    prof = profile_datasets(t, s)
    prov = enrich.enrichment_provenance(s.registry, resolved)
    return reg.join(prof, "dataset_id", "left").join(prov, "dataset_id", "left").select(*METADATA_COLUMNS)


def agency_day_type_totals(release: DataFrame) -> DataFrame:
    """System-wide average daily activity per dataset and day type."""
    return release.groupBy("dataset_id", "day_type").agg(
        F.count(F.lit(1)).alias("stops"),
        *[F.sum(f"avg_daily_{m}").alias(f"total_avg_daily_{m}") for m in agg.MEASURES],
    )
