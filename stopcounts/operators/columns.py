"""Agency column headers: snake-case names and collisions within a file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcounts.functions.text import snake_case, snake_case_name


def snake_case_headers(source_columns: DataFrame) -> DataFrame:
    """Snake-case name of each raw header, and whether it collides within its file.

    Collisions are counted with a grouped aggregate joined back, so no file's
    headers need to meet in one window partition.
    """
    named = source_columns.withColumn("snake_name", snake_case(F.col("raw_header")))
    per_name = named.groupBy("dataset_name", "file_name", "snake_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(per_name, ["dataset_name", "file_name", "snake_name"], "left").select(
        "dataset_name", "file_name", "column_position", "raw_header", "snake_name",
        (F.col("_n") > 1).alias("collides"),
    )


def snake_case_frame(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to snake case; raise on names that collide."""
    names = [snake_case_name(c) for c in df.columns]
    seen: dict[str, list[str]] = {}
    for raw, new in zip(df.columns, names):
        seen.setdefault(new, []).append(raw)
    clashes = {k: v for k, v in seen.items() if len(v) > 1}
    if clashes:
        detail = "; ".join(f"{k!r} from {v!r}" for k, v in sorted(clashes.items()))
        raise ValueError(f"column names collide after snake-casing: {detail}")
    return df.toDF(*names)

