"""Numbering all rows of a table in a given order, without one task for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import materialize

ROWS_PER_TASK = 2**33  # monotonically_increasing_id leaves 33 bits for the rows of a task


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1 for the first row in the given order, 2 for the next, and so on without gaps.

    Spark sorts the rows into ranges, one per task. A row's number is its place
    in its range plus the rows of all ranges before, of which there are no more
    than shuffle partitions.
    """
    ordered = materialize(df.orderBy(*order)).withColumn("_id", F.monotonically_increasing_id())
    ranges = ordered.groupBy(F.floor(F.col("_id") / ROWS_PER_TASK).alias("_range")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_id") % ROWS_PER_TASK + 1
    return (ordered.withColumn("_range", F.floor(F.col("_id") / ROWS_PER_TASK)).join(F.broadcast(ranges), "_range")
            .withColumn(name, (place + F.col("_before")).cast("bigint")).drop("_id", "_range", "_before"))
