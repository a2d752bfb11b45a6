"""GeoParquet: Parquet files with a WKB geometry column and a ``geo`` footer key.

Spark's own Parquet writer cannot add footer metadata, so this is a Python
data source (``df.write.format("stopcounts_geoparquet")``).  Each task streams
its Arrow batches into one staged file; the driver's commit moves the staged
files of the successful attempts into place, and an abort removes them, so a
retried task never leaves a duplicate file.

Geometry is encoded in Spark first (:func:`stopcounts.functions.geo.wkb_point`),
so Python only writes bytes that are already final.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from stopcounts.functions.geo import wkb_point

FORMAT = "stopcounts_geoparquet"

# PROJJSON of EPSG:4326 (WGS 84, latitude/longitude in degrees).
WGS84_PROJJSON = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137, "inverse_flattening": 298.257223563},
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": "degree"},
            {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": "degree"},
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}


def geo_metadata(column: str = "geometry", geometry_types=("Point",)) -> dict:
    """The GeoParquet ``geo`` footer value for one WKB column in EPSG:4326."""
    return {
        "version": "1.1.0",
        "primary_column": column,
        "columns": {column: {"encoding": "WKB", "geometry_types": list(geometry_types), "crs": WGS84_PROJJSON}},
    }


def _fs(path: str):
    import pyarrow.fs as pafs

    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


@dataclass
class _StagedFile(WriterCommitMessage):
    staged: str | None
    final: str | None


class GeoParquetWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.column = options.get("geometry_column", "geometry")
        self.job = options.get("job_id") or uuid.uuid4().hex[:12]

    def write(self, iterator):
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, base = _fs(self.path)
        staged = f"{base}/_staging-{self.job}/part-{part:05d}-{attempt}.parquet"
        final = f"{base}/part-{part:05d}-{self.job}.parquet"
        writer = None
        meta = {b"geo": json.dumps(geo_metadata(self.column)).encode()}
        try:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                if writer is None:
                    fs.create_dir(f"{base}/_staging-{self.job}", recursive=True)
                    schema = batch.schema.with_metadata(meta)
                    sink = fs.open_output_stream(staged)
                    writer = pq.ParquetWriter(sink, schema, compression="zstd")
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
                sink.close()
        return _StagedFile(staged if writer is not None else None, final if writer is not None else None)

    def commit(self, messages):
        fs, base = _fs(self.path)
        for m in messages:
            if m is not None and m.staged:
                fs.move(m.staged, m.final)
        self._drop_staging(fs, base)

    def abort(self, messages):
        fs, base = _fs(self.path)
        self._drop_staging(fs, base)

    def _drop_staging(self, fs, base):
        import pyarrow.fs as pafs

        staging = f"{base}/_staging-{self.job}"
        if fs.get_file_info(staging).type != pafs.FileType.NotFound:
            fs.delete_dir(staging)


class GeoParquetSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def writer(self, schema, overwrite):
        return GeoParquetWriter(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(GeoParquetSource)


def with_wkb(df: DataFrame, lon: str = "stop_lon", lat: str = "stop_lat", column: str = "geometry") -> DataFrame:
    """Add the WKB point of (lon, lat) as ``column``; null when a coordinate is null."""
    return df.withColumn(column, wkb_point(F.col(lon), F.col(lat)))


def write_geoparquet(df: DataFrame, path: str, column: str = "geometry") -> None:
    """Write ``df`` (with a WKB ``column``) as GeoParquet files into the new folder ``path``."""
    register(df.sparkSession)
    (
        df.write.format(FORMAT)
        .mode("append")
        .option("path", path)
        .option("geometry_column", column)
        .option("job_id", uuid.uuid4().hex[:12])
        .save()
    )
