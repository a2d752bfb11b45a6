"""Standardise every input shape into long rows with a shared schema.

Daily counts, period totals and averages, per-day-type average columns, fare
transactions and GeoJSON features each get one function.  They share the
stop-field cleaning rules: trimmed NFC text with empty text as null, an ID
taken out of a trailing ``[ID]`` in the name when the ID field is empty, and
coordinates that are null together (also when both are 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.functions import calendar as cal
from stopcounts.functions import text
from stopcounts.operators.aggregate import sum_trips
from stopcounts.operators.deliveries import FILE_KEYS, current_rows, latest_deliveries

MEASURES = ("boardings", "alightings", "ridership")

CLEAN_DAILY_COLUMNS = (
    "dataset_id", "dataset_name", "src_file", "src_line", "service_date", "day_type",
    "route_id", "route_name", "direction", "trip_id", "stop_id", "stop_name",
    "stop_lat", "stop_lon", "boardings", "alightings", "ridership",
)

QUARANTINE_COLUMNS = ("dataset_name", "src_file", "src_line", "loaded_at", "reason")

# Rejection reasons of daily rows, in the order they are checked.
REJECT_REASONS = ("unknown_dataset", "no_date", "time_point", "no_stop", "negative_count")

PERIOD_COLUMNS = (
    "dataset_id", "src_file", "start_date", "end_date", "day_type", "time_band",
    "route_id", "direction", "trip_id", "stop_id", "stop_name", "stop_lat", "stop_lon",
    "measure", "boardings", "alightings", "ridership",
)

WIDE_COLUMNS = (
    "dataset_id", "src_file", "start_date", "end_date", "day_type", "stop_id", "stop_name",
    "stop_lat", "stop_lon", "boardings", "alightings",
)

TAP_COLUMNS = (
    "tap_id", "dataset_id", "tapped_at", "received_at", "service_date", "stop_id", "route_id",
    "direction", "stop_lat", "stop_lon", "fare_product", "device_id",
)


def clean_coordinates(df: DataFrame, lat: str = "stop_lat", lon: str = "stop_lon") -> DataFrame:
    """Null both coordinates when either is null or both are 0."""
    bad = F.col(lat).isNull() | F.col(lon).isNull() | ((F.col(lat) == 0) & (F.col(lon) == 0))
    return df.withColumns({lat: F.when(~bad, F.col(lat)), lon: F.when(~bad, F.col(lon))})


def clean_stop_fields(df: DataFrame, id_col: str = "stop_id", name_col: str = "stop_name") -> DataFrame:
    """Clean stop ID and name, take an ID out of ``Name [ID]``, and clean coordinates.

    Adds ``_id_from_label``: true when the ID came out of the name.
    """
    df = df.withColumns({"_sid": text.clean_text(F.col(id_col)), "_snm": text.clean_text(F.col(name_col))})
    # The label is taken apart once, and only where an ID is missing.
    df = df.withColumn("_label", F.when(F.col("_sid").isNull(), text.bracket_parts_of_trimmed(F.col("_snm"))))
    from_label = F.col("_label").isNotNull()
    df = df.withColumns({
        "_id_from_label": from_label,
        id_col: F.when(from_label, F.col("_label.id")).otherwise(F.col("_sid")),
        name_col: F.when(from_label, F.col("_label.base")).otherwise(F.col("_snm")),
    }).drop("_sid", "_snm", "_label")
    return clean_coordinates(df)


def drop_timepoints(df: DataFrame, role_col: str = "point_role") -> DataFrame:
    """Rows that are not virtual time points (trimmed role ``T``); null roles stay."""
    return df.where(~text.trim_space(F.col(role_col)).eqNullSafe("T"))


def _registered(df: DataFrame, registry: DataFrame, how: str, extra=()) -> DataFrame:
    reg = registry.select("dataset_name", "dataset_id", *extra)
    return df.join(reg, "dataset_name", how)


def check_daily_rows(current: DataFrame, registry: DataFrame, holidays: DataFrame) -> DataFrame:
    """Current daily rows, cleaned, each with its first rejection ``reason`` (null if valid)."""
    df = clean_stop_fields(_registered(current, registry, "left"))
    any_negative = F.lit(False)
    for m in MEASURES:
        any_negative = any_negative | (F.col(m) < 0).eqNullSafe(True)
    reason = (
        F.when(F.col("dataset_id").isNull(), F.lit("unknown_dataset"))
        .when(F.col("service_date").isNull(), F.lit("no_date"))
        .when(text.trim_space(F.col("point_role")).eqNullSafe("T"), F.lit("time_point"))
        .when(F.col("stop_id").isNull() & F.col("stop_name").isNull(), F.lit("no_stop"))
        .when(any_negative, F.lit("negative_count"))
    )
    df = df.withColumn("reason", reason)
    return cal.with_day_type(df, "service_date", holidays)


def clean_daily_counts(stop_day_counts: DataFrame, registry: DataFrame, holidays: DataFrame) -> DataFrame:
    """Valid current daily rows in the shared daily schema."""
    checked = check_daily_rows(current_rows(stop_day_counts), registry, holidays)
    return checked.where(F.col("reason").isNull()).select(*CLEAN_DAILY_COLUMNS)


def clean_stop_days(stop_day_counts: DataFrame, registry: DataFrame, holidays: DataFrame) -> DataFrame:
    """The rows of :func:`clean_daily_counts` with the trips and routes of a file, stop and service date summed.

    Rows are checked before they are shuffled, and carry a number for their file and a
    hash for fields that only tell repeats apart.  Stop texts are cleaned after trips are summed.
    """
    files = _registered(latest_deliveries(stop_day_counts), registry, "inner").withColumn("file", F.monotonically_increasing_id())
    files = config.materialize(files, stop_day_counts.sparkSession, "latest_deliveries")
    valid = F.col("service_date").isNotNull() & ~text.trim_space(F.col("point_role")).eqNullSafe("T")
    for m in MEASURES:
        valid = valid & ~(F.col(m) < 0).eqNullSafe(True)
    rows = stop_day_counts.where(valid).join(config.bounded_broadcast(files), [*FILE_KEYS, "loaded_at"])
    given = ("route_id", "route_name", "direction")
    # Nulls are hashed as such: a hash alone skips them, so that a value could move to the next field unseen.
    told_apart = [F.struct(F.col(c).isNull(), F.col(c)) for c in (*given, "day_type", "trip_id", "point_role")]
    rows = rows.select(
        "file", "service_date", "src_line", "stop_id", "stop_name", "stop_lat", "stop_lon", *MEASURES,
        *[F.when(F.col(c).isNotNull(), True).alias(c) for c in given], F.xxhash64(*told_apart).alias("rest"),
    ).repartition("file", "service_date").distinct()
    days = clean_stop_fields(sum_trips(rows)).where(F.col("stop_id").isNotNull() | F.col("stop_name").isNotNull())
    days = days.join(config.bounded_broadcast(files.select("file", "dataset_id")), "file")
    return cal.with_day_type(days, "service_date", holidays).drop("file", "_id_from_label")


def quarantine_daily_counts(stop_day_counts: DataFrame, registry: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rejected current daily rows with the first reason each fails."""
    checked = check_daily_rows(current_rows(stop_day_counts), registry, holidays)
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def split_daily_counts(stop_day_counts: DataFrame, registry: DataFrame, holidays: DataFrame):
    """(clean, quarantine) from one shared check of the current rows."""
    checked = check_daily_rows(current_rows(stop_day_counts), registry, holidays)
    clean = checked.where(F.col("reason").isNull()).select(*CLEAN_DAILY_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return clean, rejected


def _period_bounds(unit: Column, period_date: Column, start: Column, end: Column):
    s = (
        F.when(unit == "month", cal.month_start(period_date))
        .when(unit == "fiscal_year", cal.fiscal_year_start(period_date))
        .when(unit == "custom_period", start)
    )
    e = (
        F.when(unit == "month", cal.month_end(period_date))
        .when(unit == "fiscal_year", cal.fiscal_year_end(period_date))
        .when(unit == "custom_period", end)
    )
    return s, e


def ingest_period_counts(period_counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Current period rows of registered datasets as long rows with inclusive bounds.

    Bounds follow the dataset's reporting unit; rows with a missing or reversed
    period drop.  Day types are normalised.  A stop listed twice, as a plain
    name and as ``Name [ID]`` with otherwise equal values, keeps the labelled
    copy only.
    """
    rows = _registered(current_rows(period_counts), registry, "inner", ("reporting_unit", "ridership_measure"))
    start, end = _period_bounds(F.col("reporting_unit"), F.col("period_date"), F.col("period_start"), F.col("period_end"))
    rows = (
        rows.withColumns({"start_date": start, "end_date": end})
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
        .withColumns({"day_type": cal.period_day_type(F.col("day_type")), "measure": F.col("ridership_measure")})
    )
    rows = clean_stop_fields(rows).select(*PERIOD_COLUMNS, "_id_from_label")
    return drop_label_twins(rows, PERIOD_COLUMNS)


def drop_label_twins(rows: DataFrame, columns) -> DataFrame:
    """Drop plain-name rows that equal a ``Name [ID]`` row in every column but the ID."""
    others = [c for c in columns if c != "stop_id"]
    labelled = rows.where(F.col("_id_from_label") & F.col("stop_id").isNotNull()).select(*[F.col(c).alias(f"_l_{c}") for c in others]).distinct()
    plain = rows.where(F.col("stop_id").isNull())
    cond = [plain[c].eqNullSafe(labelled[f"_l_{c}"]) for c in others]
    twins_dropped = plain.join(labelled, cond, "left_anti")
    kept = rows.where(F.col("stop_id").isNotNull())
    return kept.unionByName(twins_dropped).select(*columns)


def ingest_wide_averages(wide: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-day-type average columns as long rows, one per stop, period and day type.

    A day type whose two values are both null gives no row.
    """
    rows = _registered(current_rows(wide), registry, "inner").where(F.col("period_end") >= F.col("period_start"))
    per_day = F.array(*[
        F.struct(
            F.lit(dt).alias("day_type"),
            F.col(f"{dt}_boardings").alias("boardings"),
            F.col(f"{dt}_alightings").alias("alightings"),
        )
        for dt in ("weekday", "saturday", "sunday")
    ])
    long = (
        rows.withColumn("_days", per_day)
        .select("*", F.inline("_days"))
        .where(F.col("boardings").isNotNull() | F.col("alightings").isNotNull())
        .withColumnRenamed("period_start", "start_date")
        .withColumnRenamed("period_end", "end_date")
    )
    return clean_stop_fields(long).select(*WIDE_COLUMNS)


def ingest_fare_taps(fare_taps: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct tap of a registered dataset, retransmissions removed.

    The copy kept is the earliest receipt; ties are broken on the remaining
    columns, so the result does not depend on arrival order.  Grouping is by
    ``tap_id`` alone, so the groups are tiny and evenly hashed.
    """
    taps = _registered(fare_taps, registry, "inner")
    rest = ["received_at", "dataset_id", "tapped_at", "stop_id", "route_id", "direction",
            "stop_lat", "stop_lon", "fare_product", "device_id"]
    first = taps.groupBy("tap_id").agg(F.min(F.struct(*rest)).alias("_t")).select("tap_id", "_t.*")
    first = (
        first.withColumn("service_date", F.to_date("tapped_at"))
        .withColumn("stop_id", F.nullif(text.trim_space(F.col("stop_id")), F.lit("")))
        .withColumn("route_id", F.nullif(text.trim_space(F.col("route_id")), F.lit("")))
    )
    return clean_coordinates(first).select(*TAP_COLUMNS)


def union_datasets(*dfs: DataFrame) -> DataFrame:
    """Stack tables with different fields by name; missing fields become null, duplicates stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_inputs(clean_daily: DataFrame, periods: DataFrame, wide: DataFrame) -> DataFrame:
    """Daily, period and wide rows in one long table with a ``source`` column."""
    cols = ("dataset_id", "source", "start_date", "end_date", "day_type", "time_band", "route_id",
            "direction", "trip_id", "stop_id", "stop_name", "stop_lat", "stop_lon",
            "boardings", "alightings", "ridership")
    daily = clean_daily.select(
        "*", F.lit("daily").alias("source"),
        F.col("service_date").alias("start_date"), F.col("service_date").alias("end_date"),
        F.lit(None).cast("string").alias("time_band"),
    ).drop("route_name")
    period = periods.withColumn("source", F.lit("period")).drop("measure")
    wide_rows = wide.withColumn("source", F.lit("wide"))
    out = union_datasets(daily.select(*[c for c in cols if c in daily.columns]),
                         period.select(*[c for c in cols if c in period.columns]),
                         wide_rows.select(*[c for c in cols if c in wide_rows.columns]))
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in cols])


def dedupe_stop_labels(period_counts: DataFrame) -> DataFrame:
    """Distinct raw period rows without plain twins of ``Name [ID]`` rows.

    A plain twin has a null ID and a trimmed name equal to the base name of a
    labelled row (also with null ID) that matches it in every other column.
    Names compare exactly after trimming.
    """
    rows = period_counts.distinct()
    cols = rows.columns
    others = [c for c in cols if c != "stop_name"]
    labelled = (
        rows.where(F.col("stop_id").isNull() & text.has_bracket_id(F.col("stop_name")).eqNullSafe(True))
        .select(text.bracket_base(F.col("stop_name")).alias("_l_name"), *[F.col(c).alias(f"_l_{c}") for c in others])
        .distinct()
    )
    plain = rows.where(F.col("stop_id").isNull() & F.col("stop_name").isNotNull())
    cond = [text.trim_space(plain["stop_name"]) == labelled["_l_name"]]
    cond += [plain[c].eqNullSafe(labelled[f"_l_{c}"]) for c in others]
    plain_kept = plain.join(labelled, cond, "left_anti")
    other = rows.where(F.col("stop_id").isNotNull() | F.col("stop_name").isNull())
    return other.unionByName(plain_kept).select(*cols)


def stop_label_parts(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """ID and base name of raw stop labels written as ``Name [ID]``."""
    lab = F.col(label_col)
    return labels.select(
        lab.alias("label"),
        text.bracket_id(lab).alias("extracted_id"),
        text.bracket_base(lab).alias("base_name"),
    )
