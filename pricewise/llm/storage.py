"""Intermediate tables in the cluster's shared folder, and reading texts in small slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricewise.session import new_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str, batch_rows: int = 500) -> DataFrame:
    """Write ``df`` once below the shared folder and return the table as read back.

    Later steps read the files instead of repeating the work before them, also
    after the loss of an executor. While it is written, ``batch_rows`` rows
    travel to Python at a time: Spark's 10,000 are slow and take much memory
    where each row is a long text.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows))
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[list[list]]:
    """The columns of Arrow batches as Python lists, a few rows at a time to keep long texts few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(start, rows).columns]


def partitions(df: DataFrame) -> int:
    """How many tasks a shuffle of this session has."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
