"""Agency CSV files: headed, possibly quoted, several files per dataset.

Every column is read as text (no type inference: IDs keep leading zeros), and
each row carries the file it came from.  Files may differ in the order and number
of their columns: values are matched by column name, never by place.

Large files are read by many tasks, also when quoted cells hold line breaks.
Quotes inside a cell are doubled, so a line with an odd number of quotes opens or
closes a cell that goes on across lines, and a line starts a record exactly if an
even number of quotes come before it.  Quotes are summed per block of a file first;
from these few sums each block knows how it begins and finds its records on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopcounts import config

QUOTING = {"escape": '"', "quote": '"'}


def repeated_names(names: Iterable[str]) -> list[str]:
    """The names that occur again in the list, also in other letter case."""
    keys = [name.strip().lower() for name in names]
    return [name for name, key in zip(names, keys) if key and keys.count(key) > 1]


def _joined_lines(lines: DataFrame) -> DataFrame:
    """Records of files with line breaks in quoted cells, each at its first line's place."""
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("path", "block").orderBy("place")
    opened = F.coalesce(F.sum("odd").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = lines.groupBy("path", "block").agg(F.sum("odd").alias("quotes"))
    blocks = blocks.select("path", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    first = F.when((F.col("before") + opened) % 2 == 0, F.col("place"))
    found = lines.join(blocks, ["path", "block"]).withColumn("start", first).withColumn("record", F.last("start", ignorenulls=True).over(so_far))
    # A block may begin inside a record; that record starts last in the block before, or further up.
    ends = found.groupBy("path", "block").agg(F.max("start").alias("start"))
    ends = ends.select("path", "block", F.last("start", ignorenulls=True).over(earlier).alias("open"))
    found = found.join(ends, ["path", "block"]).withColumn("record", F.coalesce("record", "open"))
    whole = (F.col("record") == F.col("place")) & (F.col("odd") == 0)
    parts = found.where(~whole).groupBy("path", "record").agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"))
    return found.where(whole).select("path", "place", "line").union(
        parts.select("path", F.col("record").alias("place"), F.array_join("lines.line", "\n").alias("line")))


def csv_records(spark: SparkSession, paths) -> DataFrame:
    """``path``, ``place`` (rising within a file) and ``line`` of every record; blank lines are skipped.

    The lines are stored once, so that their places stay the same for all later steps.
    A quote that is never closed takes the rest of its file into one record.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("odd"))
    lines = config.materialize(lines, spark, "csv_lines")
    quoted = lines.where("odd = 1").select("path").distinct()
    if quoted.isEmpty():
        records = lines.select("path", "place", "line")
    else:
        records = lines.join(quoted, "path", "left_anti").select("path", "place", "line").union(_joined_lines(lines.join(quoted, "path", "left_semi")))
    line = F.regexp_replace(F.regexp_replace("line", "\r$", ""), "^﻿", "")
    return records.withColumn("line", line).where("line <> ''")


def _cells(count: int):
    schema = ", ".join(f"c{k} string" for k in range(count))
    parsed = F.from_csv("line", schema, QUOTING | {"maxColumns": str(max(20_480, count))})
    return F.array(*[parsed[f"c{k}"] for k in range(count)])


def csv_headers(records: DataFrame) -> DataFrame:
    """``path``, ``place`` and ``names`` of each file's header; a column without a name is ``_c`` and its number."""
    # Places are compared without their lines: a least text would have all records sorted first.
    places = config.bounded_broadcast(config.materialize(records.groupBy("path").agg(F.min("place").alias("place")), records.sparkSession, "csv_places"))
    first = config.materialize(records.join(places, ["path", "place"]).select("path", "place", "line"), records.sparkSession, "csv_first_lines")
    width = first.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","))))).first()[0]
    cells = F.slice(_cells((width or 0) + 1), F.lit(1), F.size(F.split("line", ",")))
    last = F.array_max(F.transform(cells, lambda c, k: F.when(c.isNotNull(), k + 1)))
    names = F.transform(F.slice(cells, F.lit(1), F.coalesce(last, F.lit(0))), lambda c, k: F.coalesce(c, F.concat(F.lit("_c"), k.cast("string"))))
    return first.select("path", "place", names.alias("names"))


def read_agency_csv(spark: SparkSession, paths, file_col: str = "src_file", name: Callable[[str], str] = str,
                    rejected: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Read headed CSV files (a path, glob or list) into one table of text columns plus the source file.

    Columns are matched by ``name`` of their header (for example
    :func:`stopcounts.functions.text.snake_case_name`) and come in the order in which
    they are met; a file without a column has nulls there.  Empty cells are null, cells
    beyond the header are dropped.  A header that names two columns alike is an error,
    because their values could not be told apart; with a list in ``rejected``, such a
    file is left out as a whole and added there with the names.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], f"{file_col} string")
    records = csv_records(spark, paths)
    headers = config.materialize(csv_headers(records), spark, "csv_headers")
    layouts, columns = [], {}
    for row in headers.groupBy("names").agg(F.min("path").alias("path")).orderBy("path").collect():  # one row per layout, not per file
        names = [name(n) for n in row["names"]]
        repeated = [raw for raw, n in zip(row["names"], names) if n in repeated_names(names)]
        if repeated and rejected is None:
            raise ValueError(f"columns named alike: {', '.join(repeated)}")
        if repeated:
            rejected += [(r["path"], repeated) for r in headers.where(F.col("names") == F.lit(row["names"])).select("path").collect()]
            continue
        columns |= dict.fromkeys(names)
        layouts.append((row["names"], names))
    places = [(raw, [names.index(c) if c in names else -1 for c in columns]) for raw, names in layouts]
    files = headers.join(F.broadcast(spark.createDataFrame(places, "names array<string>, cells array<int>")), "names")
    files = config.bounded_broadcast(files.select("path", F.col("place").alias("header"), "cells"))
    rows = records.join(files, "path").where("place <> header").select(
        "path", "cells", _cells(max((len(raw) for raw, _ in layouts), default=1)).alias("values"))
    values = [F.get("values", F.get("cells", F.lit(k))).alias(c) for k, c in enumerate(columns)]
    return rows.select(*values, F.url_decode(F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B"))).alias(file_col))
