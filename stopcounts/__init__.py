"""stopcounts: stop-level transit ridership as Spark DataFrame jobs.

Agencies submit passenger counts in many shapes (daily rows per trip and stop,
period totals, reported averages, per-day-type columns, fare transactions,
GeoJSON features).  This package standardises them into long tables, resolves
every stop against the GTFS schedule feed, reduces each shape to an average
daily value per stop, day type and period, and publishes the release and its
dataset metadata in the usual file formats.

Subpackages:

- ``functions``: column expressions (keys, text cleaning, calendars, geometry).
- ``sources``: readers (table scans, CSV, Excel workbooks, GeoJSON).
- ``sinks``: writers (Parquet, GeoParquet, GeoJSON, shapefiles, release CSV).
- ``operators``: DataFrame -> DataFrame steps of the pipeline.
- ``plans``: whole jobs, and one runnable query per published result.
- ``streaming``: incremental versions of the tap-count and delivery jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions and classes by value for executors.

    Arrow UDFs, ``mapInArrow`` functions and Python data sources defined here
    then run on executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
