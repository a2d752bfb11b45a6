"""Lines of agency files, each file with its own columns, as typed rows.

A file's layout says which cells feed which field.  Layouts are worked out once
per file or header list and joined to the lines, so the lines themselves are
never shuffled or grouped: each cell is looked up by its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcounts.functions.text import SPACE_RUN, trim_space

# Fields of the shared schema and their types, in output order.
SHARED_FIELDS = {
    "service_date": "date", "period": "string", "day_type": "string", "time_band": "string",
    "route_id": "string", "route_name": "string", "direction": "string", "trip_id": "string",
    "stop_id": "string", "stop_name": "string", "stop_lat": "double", "stop_lon": "double",
    "boardings": "double", "alightings": "double", "ridership": "double",
}
LINE_KEY = ("dataset_name", "file_name", "line_no")

# First word of a header that holds a measure and a date, and the measure.
MEASURE_WORDS = {"ons": "boardings", "offs": "alightings", "riders": "ridership"}
STOP_HEADERS = {"stop id": "stop_id", "stop name": "stop_name"}

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_NUMBER = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"


def parse_date(text: Column) -> Column:
    """Date of trimmed ``YYYY-MM-DD`` or ``M/D/YYYY`` text; null for anything else."""
    iso = F.when(text.rlike(_ISO_DATE), text).when(text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2"))
    return iso.try_cast("date")


def parse_number(text: Column) -> Column:
    """Number of trimmed text such as ``-1,204.5``; null for anything else."""
    return F.when(text.rlike(_NUMBER), F.replace(text, F.lit(","), F.lit(""))).try_cast("double")


def first_text(cells: Column, positions: Column) -> Column:
    """The leftmost non-blank cell at the given positions, trimmed; null without one."""
    texts = F.transform(positions, lambda p: trim_space(F.get(cells, p)))
    return F.get(F.filter(texts, lambda t: t != ""), 0)


def _typed(name: str, typ: str) -> Column:
    parse = {"date": parse_date, "double": parse_number}.get(typ)
    return (parse(F.col(f"_{name}")) if parse else F.col(f"_{name}")).alias(name)


def _bad_fields(names) -> Column:
    """Sorted names of the fields whose text is there but gave no value."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"_{n}").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in sorted(names)])).alias("bad_fields")


def file_layouts(source_columns: DataFrame) -> DataFrame:
    """Per file, the cell positions that feed each shared field, from left to right."""
    return source_columns.groupBy("dataset_name", "file_name").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("target_field") == name, F.col("column_position")))).alias(f"_at_{name}")
        for name in SHARED_FIELDS])


def conform_schema(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """One typed row per line in the shared schema.

    ``layouts`` comes from :func:`file_layouts`.  Lines of a file without a
    layout keep their row, with all fields null.  Text that is no date or number
    where one is due gives null and is named in ``bad_fields``.
    """
    found = lines.join(layouts, ["dataset_name", "file_name"], "left").select(
        *LINE_KEY, *[first_text(F.col("cells"), F.col(f"_at_{n}")).alias(f"_{n}") for n in SHARED_FIELDS])
    typed = found.select("*", *[_typed(n, t) for n, t in SHARED_FIELDS.items()])
    return typed.select(*LINE_KEY, *SHARED_FIELDS, _bad_fields([n for n, t in SHARED_FIELDS.items() if t != "string"]))


def header_layouts(lines: DataFrame) -> DataFrame:
    """Per distinct header list, the positions of the stop columns and of each date's measures."""
    header = F.lower(trim_space(F.col("header")))
    words = F.split(header, SPACE_RUN, 2)
    measure = F.get(words, 0)
    parsed = lines.select("headers").distinct().select("headers", F.posexplode("headers").alias("position", "header")).select(
        "headers", "position", header.alias("header"), measure.alias("measure"),
        F.when(measure.isin(*MEASURE_WORDS), parse_date(F.get(words, 1))).alias("service_date"))

    def positions(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("position"))))

    per_date = parsed.groupBy("headers", "service_date").agg(
        *[positions(F.col("measure") == word).alias(field) for word, field in MEASURE_WORDS.items()],
        *[positions(F.col("header") == text).alias(field) for text, field in STOP_HEADERS.items()])
    dated = F.col("service_date").isNotNull()
    return per_date.groupBy("headers").agg(
        F.collect_list(F.when(dated, F.struct("service_date", *MEASURE_WORDS.values()))).alias("_dates"),
        *[F.flatten(F.collect_list(F.when(~dated, F.col(field)))).alias(f"_at_{field}") for field in STOP_HEADERS.values()])


def to_long_format(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per line and date among its headers, with that date's measures.

    ``layouts`` comes from :func:`header_layouts`.  A blank or missing cell is
    null, never zero; text that is no number is null and named in ``bad_fields``.
    """
    stops, measures = STOP_HEADERS.values(), MEASURE_WORDS.values()
    found = lines.join(layouts, "headers").select(
        *LINE_KEY, "cells", *[first_text(F.col("cells"), F.col(f"_at_{n}")).alias(n) for n in stops],
        F.explode("_dates").alias("_date"))
    texts = found.select(*LINE_KEY, F.col("_date.service_date").alias("service_date"), *stops,
                         *[first_text(F.col("cells"), F.col(f"_date.{n}")).alias(f"_{n}") for n in measures])
    typed = texts.select("*", *[_typed(n, "double") for n in measures])
    return typed.select(*LINE_KEY, "service_date", *stops, *measures, _bad_fields(measures))
