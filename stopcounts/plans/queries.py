"""One runnable job per published result, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<table>.parquet``.  Jobs that store a
table write it under the session's shared folder (``spark.checkpoint.dir``)
and return what they stored, read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcounts import config
from stopcounts.functions import calendar as cal
from stopcounts.functions import text
from stopcounts.functions.keys import dataset_id as dataset_key
from stopcounts.functions.keys import record_id as record_key
from stopcounts.inputs import Inputs
from stopcounts.operators import agency_lines
from stopcounts.operators import aggregate as agg
from stopcounts.operators import deliveries
from stopcounts.operators import periods
from stopcounts.operators import standardize as std

# Calendar covered by the day-type label table.
LABEL_CALENDAR = (dt.date(2022, 7, 1), dt.date(2026, 6, 30))


# ---------------------------------------------------------------- standardised inputs

def _clean_daily(t: Inputs) -> DataFrame:
    return std.clean_daily_counts(t.stop_day_counts, t.registry, t.holidays)


def _periods(t: Inputs) -> DataFrame:
    return std.ingest_period_counts(t.period_counts, t.registry)


def _wide(t: Inputs) -> DataFrame:
    return std.ingest_wide_averages(t.wide_stop_averages, t.registry)


def _taps(t: Inputs) -> DataFrame:
    return std.ingest_fare_taps(t.fare_taps, t.registry)


def _stop_days(t: Inputs) -> DataFrame:
    return agg.sum_to_stop(_clean_daily(t))


def _write_read(df: DataFrame, spark: SparkSession, path: str, partition_by=()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it read back in ``df``'s layout."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- keys and calendars

def dataset_id(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset key of every registered dataset name."""
    reg = Inputs(spark, folder).ridership_submissions
    return reg.select("dataset_name", dataset_key(F.col("dataset_name")).alias("dataset_id"))


def day_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday / weekend / holiday label of every date of the release calendar."""
    t = Inputs(spark, folder)
    return periods.day_type_labels(spark, t.holidays, *LABEL_CALENDAR)


def reporting_period(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar month and fiscal year bounds of every service date in the daily counts."""
    return periods.reporting_periods(Inputs(spark, folder).stop_day_counts)


def days_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Day counts by type for every reported custom period."""
    t = Inputs(spark, folder)
    return periods.days_in_period(t.period_counts, t.holidays)


def record_id(spark: SparkSession, folder: str) -> DataFrame:
    """Release key of every daily-derived average record."""
    avgs = agg.avg_from_daily(_stop_days(Inputs(spark, folder)))
    keys = ("dataset_id", "stop_key", "day_type", "start_date", "end_date")
    return avgs.select(*keys, record_key(*[F.col(k) for k in keys]).alias("record_id"))


# ---------------------------------------------------------------- labels and names

def extract_stop_id(spark: SparkSession, folder: str) -> DataFrame:
    """ID and base name of every distinct raw stop label."""
    t = Inputs(spark, folder)
    labels = (
        t.stop_day_counts.select(F.col("stop_name").alias("label"))
        .unionByName(t.period_counts.select(F.col("stop_name").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    return std.stop_label_parts(labels)


def snake_case_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Snake-case name of every raw agency header, flagging collisions within a file."""
    from stopcounts.operators.columns import snake_case_headers

    return snake_case_headers(Inputs(spark, folder).source_columns)


def drop_timepoints(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows without the virtual time points."""
    return std.drop_timepoints(Inputs(spark, folder).stop_day_counts)


def dedupe_stop_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct period rows with plain-name twins of ``Name [ID]`` rows removed."""
    return std.dedupe_stop_labels(Inputs(spark, folder).period_counts)


# ---------------------------------------------------------------- standardisation

def clean_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily table, stored partitioned by dataset, with its quarantine beside it."""
    t = Inputs(spark, folder)
    from stopcounts.operators.deliveries import current_rows

    checked = std.check_daily_rows(current_rows(t.stop_day_counts), t.registry, t.holidays)
    checked = config.materialize(checked.select(*std.CLEAN_DAILY_COLUMNS, "loaded_at", "reason"), spark, "checked_daily")
    rejected = checked.where(F.col("reason").isNotNull()).select(*std.QUARANTINE_COLUMNS)
    clean = checked.where(F.col("reason").isNull()).select(*std.CLEAN_DAILY_COLUMNS)
    _write_read(rejected, spark, config.output_path(spark, "quarantine_daily_counts"))
    return _write_read(clean, spark, config.output_path(spark, "clean_daily_counts"), ("dataset_id",))


def quarantine_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected current daily rows with their first failing check, stored as a table."""
    t = Inputs(spark, folder)
    rejected = std.quarantine_daily_counts(t.stop_day_counts, t.registry, t.holidays)
    return _write_read(rejected, spark, config.output_path(spark, "quarantine_daily_counts"))


def ingest_period_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised period table, stored partitioned by dataset."""
    df = _periods(Inputs(spark, folder))
    return _write_read(df, spark, config.output_path(spark, "period_counts"), ("dataset_id",))


def ingest_wide_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day-type average columns as long rows."""
    return _wide(Inputs(spark, folder))


def ingest_fare_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct taps with service dates, stored partitioned by dataset and service month."""
    df = _taps(Inputs(spark, folder)).withColumn("service_month", F.date_format("service_date", "yyyy-MM"))
    gathered = df.hint("rebalance", "dataset_id", "service_month")  # few files per partition; large ones are split
    out = _write_read(gathered, spark, config.output_path(spark, "fare_taps"), ("dataset_id", "service_month"))
    return out.drop("service_month")


def union_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, period and wide rows stacked in one long table."""
    t = Inputs(spark, folder)
    return std.union_inputs(_clean_daily(t), _periods(t), _wide(t))


def merge_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries applied as upserts in loaded_at order; returns the stored target."""
    t = Inputs(spark, folder)
    target = config.fresh_path(spark, "merged_deliveries")
    counts = t.stop_day_counts
    years = [r[0] for r in counts.select(F.year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    exists = False
    for y in years:
        deliveries.merge_deliveries(spark, target, counts.where(F.year("loaded_at") == y), exists)
        exists = True
    stored = spark.read.parquet(target) if exists else counts.limit(0).withColumn("file_key", F.lit(None))
    return stored.select(*counts.columns)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that came long after the month they cover."""
    return deliveries.late_deliveries(Inputs(spark, folder).stop_day_counts)


def attach_dataset_info(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation and service name of each clean daily row."""
    t = Inputs(spark, folder)
    info = t.registry.select("dataset_id", "organization_name", "service_name")
    return _clean_daily(t).select("dataset_id", "src_file", "src_line").join(info, "dataset_id", "left")


# ---------------------------------------------------------------- averages

def sum_to_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows summed to one row per dataset, stop and service date."""
    return _stop_days(Inputs(spark, folder))


def avg_from_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily stop activity per day type over each dataset's collected range."""
    return agg.avg_from_daily(_stop_days(Inputs(spark, folder)))


def monthly_stop_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily stop activity per calendar month and day type."""
    return agg.monthly_stop_averages(_stop_days(Inputs(spark, folder)))


def keep_latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages of each dataset's latest month only."""
    return agg.keep_latest_period(agg.monthly_stop_averages(_stop_days(Inputs(spark, folder))))


def avg_from_total(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily values from reported period totals."""
    return agg.avg_from_total(_periods(Inputs(spark, folder)))


def reported_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Agency-reported averages summed to the stop, with a weighted weekend."""
    from stopcounts.operators.features import feature_rows

    t = Inputs(spark, folder)
    return agg.reported_avg(_periods(t), _wide(t), feature_rows(t.stop_features, t.registry))


def sum_time_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Time-of-day band averages added into daily averages."""
    return agg.sum_time_bands(_periods(Inputs(spark, folder)))


def count_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ridership per stop counted from distinct fare taps."""
    t = Inputs(spark, folder)
    return agg.count_transactions(_taps(t), t.holidays)


def tap_stop_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily tap counts per stop and day type."""
    t = Inputs(spark, folder)
    taps = _taps(t)
    return agg.tap_stop_averages(agg.count_transactions(taps, t.holidays), taps)


def _conformed(t: Inputs) -> DataFrame:
    layouts = config.materialize(agency_lines.file_layouts(t.source_columns), t.spark, "file_layouts")
    return agency_lines.conform_schema(t.agency_file_lines, config.bounded_broadcast(layouts))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every agency file as typed rows in the shared schema, stored as Parquet."""
    return _write_read(_conformed(Inputs(spark, folder)), spark, config.output_path(spark, "conformed_lines"))


def release_from_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-level release of the raw lines of all agency files, with unusable lines set aside."""
    from stopcounts.plans.raw_release import release_from_lines

    t = Inputs(spark, folder)
    return release_from_lines(spark, _conformed(t), t, config.output_path(spark, "raw_release"))["release"]


def to_long_format(spark: SparkSession, folder: str) -> DataFrame:
    """Files with one column per measure and date as one row per line and date."""
    lines = Inputs(spark, folder).date_column_lines
    layouts = config.materialize(agency_lines.header_layouts(lines), spark, "header_layouts")
    return agency_lines.to_long_format(lines, config.bounded_broadcast(layouts))


# ---------------------------------------------------------------- enrichment

def _feed(t: Inputs) -> DataFrame:
    from stopcounts.operators.enrich import select_feed_snapshot as feed_snapshot

    return feed_snapshot(t.registry, t.feed_stops)


def select_feed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stops of each dataset's named feed on its named snapshot date."""
    return _feed(Inputs(spark, folder))


def enrich_by_stop_id(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stops with an ID, names and coordinates filled from the feed."""
    from stopcounts.operators import enrich

    t = Inputs(spark, folder)
    return enrich.enrich_by_stop_id(_clean_daily(t), _feed(t))


def enrich_by_stop_name(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stops known only by name, matched to a unique feed name."""
    from stopcounts.operators import enrich

    t = Inputs(spark, folder)
    return enrich.enrich_by_stop_name(_clean_daily(t), _feed(t))


def resolve_coord_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stops with several agency coordinate pairs, with the replacing feed pair."""
    from stopcounts.operators import enrich

    t = Inputs(spark, folder)
    return enrich.resolve_coord_conflicts(_clean_daily(t), _feed(t))


def unmatched_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stops that cannot be matched to their dataset's feed, with the reason."""
    from stopcounts.operators import enrich
    from stopcounts.plans.release import all_stop_rows, standardize

    t = Inputs(spark, folder)
    s = standardize(t)
    return enrich.unmatched_stops(all_stop_rows(s, with_features=False), s.feed)


def enrich_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every standardised stop resolved to one final stop."""
    from stopcounts.plans.release import resolve, standardize

    return resolve(standardize(Inputs(spark, folder)))


def enrichment_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: whether released stop names and coordinates came from the feed."""
    from stopcounts.operators import enrich
    from stopcounts.plans.release import resolve, standardize

    s = standardize(Inputs(spark, folder))
    return enrich.enrichment_provenance(s.registry, resolve(s))


def stop_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of stop IDs and names that occur together."""
    from stopcounts.operators import graph

    t = Inputs(spark, folder)
    cols = ("dataset_id", "stop_id", "stop_name")
    rows = _clean_daily(t).select(*cols).unionByName(_periods(t).select(*cols)).unionByName(_wide(t).select(*cols))
    return graph.stop_identity_groups(rows)


def coordinate_sanity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Agency coordinates outside the service area or far from the feed stop."""
    from stopcounts.operators import enrich

    t = Inputs(spark, folder)
    return enrich.coordinate_sanity_check(_clean_daily(t), _feed(t))


# ---------------------------------------------------------------- quality and reports

def profile_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Date range and supplied fields of every registered dataset."""
    from stopcounts.plans.release import profile_datasets as profile, standardize

    t = Inputs(spark, folder)
    return profile(t, standardize(t))


def stop_reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each dataset's collected days on which each stop has records."""
    from stopcounts.operators import quality

    return quality.stop_reporting_completeness(_stop_days(Inputs(spark, folder)))


def count_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stop days with boardings above ten times the stop's median for the day type."""
    from stopcounts.operators import quality

    return quality.count_outlier_days(_stop_days(Inputs(spark, folder)))


def missing_service_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dates in each daily dataset's range without any clean record."""
    from stopcounts.operators import quality

    t = Inputs(spark, folder)
    return quality.missing_service_days(_clean_daily(t), t.holidays)


def busiest_stops_per_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's ten busiest stops by average weekday boardings."""
    from stopcounts.operators import quality

    return quality.busiest_stops(agg.avg_from_daily(_stop_days(Inputs(spark, folder))))


def approx_distinct_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct stops per daily dataset."""
    from stopcounts.operators import quality

    return quality.approx_distinct_stops(agg.with_stop_key(_clean_daily(Inputs(spark, folder))))


def distinct_stops_per_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stops per dataset and fiscal year, merged from stored monthly sketches."""
    from stopcounts.operators import quality

    sketches = quality.stop_sketches(_clean_daily(Inputs(spark, folder)))
    stored = _write_read(sketches, spark, config.output_path(spark, "stop_sketches"))
    return quality.distinct_stops_in(stored, "dataset_id", cal.fiscal_year_start(F.col("month")).alias("start_date"))


def approx_stop_ridership_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of stop average boardings."""
    from stopcounts.operators import quality

    return quality.approx_quantiles(agg.avg_from_daily(_stop_days(Inputs(spark, folder))))


def feed_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stops added, removed, renamed or moved between consecutive feed snapshots."""
    from stopcounts.operators import quality

    return quality.feed_snapshot_changes(Inputs(spark, folder).feed_stops)


# ---------------------------------------------------------------- geometry and scans

def points_from_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Feed stops with point geometry parsed from their WKT text."""
    from stopcounts.sources.scans import with_geometry

    fs = Inputs(spark, folder).feed_stops.select("gtfs_dataset_name", "snapshot_date", "stop_id", "pt_geom")
    return with_geometry(fs, "pt_geom", "point")


def lines_from_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Route shapes with line geometry built from their ordered WKT points."""
    from stopcounts.sources.scans import with_geometry

    return with_geometry(Inputs(spark, folder).feed_shapes, "pt_array", "line")


def scan_stops_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Feed stops of the first quarter of 2026 with point geometry."""
    from stopcounts.sources.scans import scan_table

    return scan_table(
        Inputs(spark, folder).feed_stops, "snapshot_date", "2026-01-01", "2026-03-31",
        ["gtfs_dataset_name", "snapshot_date", "stop_id", "stop_name", "pt_geom"], "pt_geom", "point",
    )


def scan_stops_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Feed stations or stops without a code, first quarter of 2026, with geometry."""
    from stopcounts.sources.scans import scan_table_filtered

    return scan_table_filtered(
        Inputs(spark, folder).feed_stops, "snapshot_date", "2026-01-01", "2026-03-31",
        ["gtfs_dataset_name", "snapshot_date", "stop_id", "stop_name", "location_type", "stop_code", "pt_geom"],
        "location_type = 1 OR stop_code IS NULL", "pt_geom", "point",
    )


def scan_shapes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Route shapes of February to May 2026 with line geometry."""
    from stopcounts.sources.scans import scan_table

    return scan_table(
        Inputs(spark, folder).feed_shapes, "month_first_day", "2026-02-01", "2026-05-31",
        None, "pt_array", "line",
    )


def point_from_xy(spark: SparkSession, folder: str) -> DataFrame:
    """Feed stops with WGS84 point geometry from their coordinates."""
    from stopcounts.functions.geo import WGS84, point, reproject

    fs = Inputs(spark, folder).feed_stops.select("gtfs_dataset_name", "snapshot_date", "stop_id", "stop_lat", "stop_lon")
    return fs.withColumn("geometry", reproject(point(F.col("stop_lon"), F.col("stop_lat")), WGS84))


def reproject_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Feed stop coordinates in California Albers, metres and US survey feet."""
    from stopcounts.functions.geo import CA_ALBERS_FEET, CA_ALBERS_METRES, point, reproject

    fs = Inputs(spark, folder).feed_stops
    p = point(F.col("stop_lon"), F.col("stop_lat"))
    m, ft = reproject(p, CA_ALBERS_METRES), reproject(p, CA_ALBERS_FEET)
    return fs.select(
        "gtfs_dataset_name", "snapshot_date", "stop_id",
        m["x"].alias("x_m"), m["y"].alias("y_m"), ft["x"].alias("x_ft"), ft["y"].alias("y_ft"),
    )


# ---------------------------------------------------------------- release

def stop_ridership_release(spark: SparkSession, folder: str) -> DataFrame:
    """The published stop-level release (CSV and Parquet, with the metadata CSV beside it)."""
    from stopcounts.plans.publish import publish_release

    return publish_release(spark, Inputs(spark, folder), config.output_path(spark, "release"))["release"]


def metadata_release(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-column dataset metadata table, also written as the published CSV file."""
    from stopcounts.plans.publish import METADATA_FILE, staged_inputs
    from stopcounts.plans.release import metadata_release as metadata
    from stopcounts.sinks.files import write_single_csv

    t = Inputs(spark, folder)
    table = config.materialize(metadata(t, staged_inputs(spark, t)), spark, "metadata")
    write_single_csv(table, config.output_path(spark, "metadata"), METADATA_FILE, index_order=["dataset_id"])
    return table


def latest_fiscal_year_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop and day type, average boardings and alightings in the latest fiscal year."""
    from stopcounts.plans.release import latest_fiscal_year_slice as fy_slice, standardize

    return fy_slice(standardize(Inputs(spark, folder)))


def agency_day_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Released stop averages summed per dataset and day type."""
    from stopcounts.plans.publish import staged_inputs
    from stopcounts.plans.release import agency_day_type_totals as totals
    from stopcounts.plans.release import stop_ridership_release as release

    t = Inputs(spark, folder)
    return totals(release(staged_inputs(spark, t)))


def ingest_geojson_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Readable GeoJSON feature lines as property columns and point coordinates."""
    from stopcounts.operators.features import ingest_geojson_stops as ingest

    return ingest(Inputs(spark, folder).stop_features)


def release_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata table written as the published CSV file and read back."""
    from stopcounts.plans.publish import release_csv_roundtrip as roundtrip

    return roundtrip(spark, Inputs(spark, folder), config.output_path(spark, "metadata_csv"))


def publish_release_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The stored release copied to the public location as CSV and read back."""
    from stopcounts.plans.publish import publish_release, publish_release_copy as copy

    root = config.output_path(spark, "release")
    publish_release(spark, Inputs(spark, folder), root)
    return copy(spark, f"{root}/parquet", config.output_path(spark, "public", "release_csv"), "csv")


# ---------------------------------------------------------------- geometry exports

def _publish_geoparquet(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    from stopcounts.sinks import versions
    from stopcounts.sinks.geoparquet import with_wkb, write_geoparquet

    version, folder = versions.new_version(root)
    out = with_wkb(df)
    write_geoparquet(out, folder)
    versions.set_current(spark, root, version)
    return spark.read.schema(out.schema).parquet(versions.current_folder(spark, root)).select(*out.columns)


def export_stops_geoparquet(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset feed stops stored as GeoParquet (WKB points, EPSG:4326) and read back."""
    return _publish_geoparquet(spark, _feed(Inputs(spark, folder)), config.output_path(spark, "exports", "stops_geoparquet"))


def release_geoparquet(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-level release published as GeoParquet and read back."""
    from stopcounts.plans.publish import publish_release

    root = config.output_path(spark, "release")
    table = publish_release(spark, Inputs(spark, folder), root)["release"]
    return _publish_geoparquet(spark, table, f"{root}/geoparquet")


def export_stops_geojson(spark: SparkSession, folder: str, kind: str = "geojsonl") -> DataFrame:
    """Dataset feed stops written as GeoJSON of ``kind`` and read back feature by feature."""
    from stopcounts.sinks.geojson import write_geojson
    from stopcounts.sources.geojson import feature_columns, parse_features, read_geojson

    path = config.output_path(spark, "exports", f"stops_{kind}")
    write_geojson(_feed(Inputs(spark, folder)), path, kind, properties=["dataset_id", "stop_id", "stop_name"])
    feats = parse_features(read_geojson(spark, path, kind))
    cols = feature_columns(feats, {"dataset_id": "string", "stop_id": "string", "stop_name": "string"})
    return cols.select("dataset_id", "stop_id", "stop_name", "lon", "lat")


# ---------------------------------------------------------------- stored-table maintenance

# Deliveries loaded before this moment form the first write of the clean table.
FIRST_LOAD_CUTOFF = dt.datetime(2025, 1, 1)


def replace_dataset_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table of early deliveries, then the largest dataset's partition rebuilt from all rows.

    Only that dataset's partition is rewritten;
    every other partition keeps its files.  Returns the stored table.
    """
    from stopcounts.sinks.files import read_table, replace_partition, write_parquet

    t = Inputs(spark, folder)
    path = config.output_path(spark, "clean_daily_counts_by_dataset")
    counts = t.stop_day_counts
    first = std.clean_daily_counts(counts.where(F.col("loaded_at") < F.lit(FIRST_LOAD_CUTOFF)), t.registry, t.holidays)
    write_parquet(first, path, ["dataset_id"])
    largest = (
        counts.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("dataset_name"))
        .select("dataset_name", dataset_key(F.col("dataset_name")).alias("dataset_id")).first()
    )
    rebuilt = std.clean_daily_counts(counts, t.registry, t.holidays).where(F.col("dataset_name") == largest["dataset_name"])
    replace_partition(rebuilt, path, "dataset_id", largest["dataset_id"])
    return read_table(spark, path, first.schema)


def export_agency_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """The release's stops as one zipped point shapefile per organisation; returns the manifest."""
    from stopcounts.plans.publish import publish_release
    from stopcounts.sinks import versions
    from stopcounts.sinks.shapefile import write_shapefiles

    root = config.output_path(spark, "release")
    table = publish_release(spark, Inputs(spark, folder), root)["release"]
    version, target = versions.new_version(f"{root}/shapefiles")
    manifest = write_shapefiles(table.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()),
                                target, "organization_name")
    versions.set_current(spark, f"{root}/shapefiles", version)
    return manifest


# ---------------------------------------------------------------- further reports

def fiscal_year_stop_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily stop activity per fiscal year (1 July to 30 June) and day type from daily records."""
    return agg.fiscal_year_stop_averages(_stop_days(Inputs(spark, folder)))


def geojson_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per GeoJSON submission file: lines read and lines rejected as unreadable or not a Feature."""
    from stopcounts.sources.geojson import parse_features, rejected_lines

    return rejected_lines(parse_features(Inputs(spark, folder).stop_features))


def stop_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the stop-level release since the start of 2025: records added, removed or with other averages."""
    from stopcounts.operators.comparisons import release_diff
    from stopcounts.plans.publish import publish_release

    old = publish_release(spark, Inputs(spark, folder, before=FIRST_LOAD_CUTOFF), config.output_path(spark, "earlier_release"))
    new = publish_release(spark, Inputs(spark, folder), config.output_path(spark, "release"))
    return release_diff(old["release"], new["release"])


def activity_by_grid_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Released stop activity of all agencies per square kilometre and day type."""
    from stopcounts.operators.comparisons import activity_by_grid_cell as by_cell
    from stopcounts.plans.publish import publish_release

    return by_cell(publish_release(spark, Inputs(spark, folder), config.output_path(spark, "release"))["release"])


def year_over_year_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly stop activity of each dataset against the same month a year earlier."""
    from stopcounts.operators.comparisons import year_over_year

    return year_over_year(agg.monthly_stop_averages(_stop_days(Inputs(spark, folder))))


def dataset_coverage_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Share of days with records per dataset and month."""
    from stopcounts.operators import quality

    t = Inputs(spark, folder)
    return quality.coverage_calendar(_clean_daily(t), agg.count_transactions(_taps(t), t.holidays))


def enrich_by_stop_location(spark: SparkSession, folder: str) -> DataFrame:
    """Stops that neither ID nor name connects to the feed, matched by their place."""
    from stopcounts.operators import enrich
    from stopcounts.plans.release import all_stop_rows, standardize

    s = standardize(Inputs(spark, folder))
    rows = config.materialize(all_stop_rows(s, with_features=False).select(
        "dataset_id", "stop_key", "stop_lat", "stop_lon").distinct(), spark, "stop_places")
    return enrich.match_by_location(enrich.unmatched_stops(rows, s.feed), rows, s.feed)
