"""Listing files: a CSV scan that splits large files, and sinks that replace a table in one step."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.schema import LISTING_FIELDS
from pricewise.session import materialize

TEXT_LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_FIELDS])

# CSV options that keep values exactly: RFC 4180 quoting (inner quotes
# doubled), no white-space trimming, UTF-8, records that may span lines.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# One row per part of a file: up to this many go to every task, more are joined by a shuffle.
BROADCAST_PARTS = 100_000


def _hadoop_qualified(spark: SparkSession, uri: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


# ---------------------------------------------------------------------------
# CSV scan
# ---------------------------------------------------------------------------

def count_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line, in file order: quotes in it and before it, and records begun up to it, counted within its part.

    A line begins a record unless a quoted field is open. Whether one is open
    where the part begins is not known here, so ``begun`` holds both counts:
    for none open and for one open.
    """
    last, carried = None, np.zeros(4, "int64")
    for batch in batches:
        part = batch["part"].to_numpy()
        quotes = pc.count_substring(batch["value"], '"').to_numpy().astype("int64")
        before = np.cumsum(quotes) - quotes
        first = np.append(part[:1] != last, np.diff(part) != 0) if len(part) else np.zeros(0, bool)
        start = np.maximum.accumulate(np.where(first, np.arange(len(part)), -1))
        carry = np.where(start[:, None] < 0, carried, 0)
        before += carry[:, 0] - np.where(start < 0, 0, before[start])
        filled = pc.greater(pc.utf8_length(pc.utf8_rtrim(batch["value"], "\r")), 0).to_numpy(zero_copy_only=False)
        begun = []
        for odd in (0, 1):
            begins = (filled & (before % 2 == odd)).astype("int64")
            total = np.cumsum(begins)
            begun.append(total + carry[:, 1 + odd] - np.where(start < 0, 0, (total - begins)[start]))
        line = np.arange(len(part)) - np.maximum(start, 0) + carry[:, 3]
        if len(part):
            last, carried = part[-1], np.array([before[-1] + quotes[-1], begun[0][-1], begun[1][-1], line[-1] + 1])
        yield pa.RecordBatch.from_arrays(
            [batch["path"], batch["start"], batch["value"], *map(pa.array, (line, quotes, before, *begun))],
            ["path", "start", "value", "line", "quotes", "before", "begun_even", "begun_odd"])


COUNTED = ("path string, start long, value string, line long, quotes long, before long, begun_even long, begun_odd long")


def part_starts(lines: DataFrame) -> DataFrame:
    """For each part of a file read in several: whether a quoted field is open where it begins, and the records before it."""
    parts = lines.groupBy("path", "start").agg(
        F.sum("quotes").alias("quotes"), F.max("begun_even").alias("even"), F.max("begun_odd").alias("odd"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("opened", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("opened") == 0, F.col("even")).otherwise(F.col("odd"))
    return parts.select("path", "start", "opened", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records"))


def read_listing_csv(spark: SparkSession, root_uri: str) -> DataFrame:
    """Read every listing CSV file below ``root_uri`` with a header and no type inference.

    Returns ``source_file`` (the path below the root), ``line_no`` (the
    record's number; the header is 1) and the eight fields as text; empty
    fields read as NULL. A field that holds a quote must itself be quoted.

    Large files are read by many tasks, although titles may hold line breaks.
    A first pass over files that Spark splits counts quotes and records per
    part. Running sums over these counts tell every task whether its part
    begins inside a title, and with which record number. Only records that
    span lines are shuffled, to put them together again.
    """
    root = _hadoop_qualified(spark, root_uri)
    meta = F.col("_metadata")
    text = (spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.csv", lineSep="\n").text(root_uri)
            .select("value", meta["file_path"].alias("path"), meta["file_block_start"].alias("start"),
                    (meta["file_block_length"] < meta["file_size"]).alias("split"))
            .withColumn("part", F.xxhash64("path", "start")))
    starts = materialize(part_starts(text.filter("split").drop("split").mapInArrow(count_quotes, COUNTED)))
    if starts.count() <= BROADCAST_PARTS:
        starts = F.broadcast(starts)
    opened, records = F.coalesce("opened", F.lit(0)), F.coalesce("records", F.lit(0))
    lines = (text.drop("split").mapInArrow(count_quotes, COUNTED).join(starts, ["path", "start"], "left")
             .withColumn("record", records + F.when(opened == 0, F.col("begun_even")).otherwise(F.col("begun_odd")))
             .withColumn("open_before", (opened + F.col("before")) % 2 == 1)
             .withColumn("open_after", (opened + F.col("before") + F.col("quotes")) % 2 == 1))
    single = lines.filter(~F.col("open_before") & ~F.col("open_after") & ~F.col("value").isin("", "\r"))
    pieces = lines.filter(F.col("open_before") | F.col("open_after")).groupBy("path", "record").agg(
        F.sort_array(F.collect_list(F.struct("start", "line", "value"))).alias("pieces"))
    whole = single.select("path", "record", "value").unionByName(
        pieces.select("path", "record", F.array_join("pieces.value", "\n").alias("value")))
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "header"}
    fields = F.from_csv(F.regexp_replace("value", r"\r\z", ""), TEXT_LISTING_SCHEMA.simpleString()[7:-1].replace(":", " "), options)
    return whole.filter("record > 1").withColumn("fields", fields).select(
        F.substring("path", len(root) + 2, 2**31 - 1).alias("source_file"), F.col("record").cast("int").alias("line_no"), "fields.*")


# ---------------------------------------------------------------------------
# Tables that are replaced as a whole
# ---------------------------------------------------------------------------

def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def current_version(spark: SparkSession, uri: str) -> str:
    """The folder that holds the table at ``uri``: its newest version that was written to the end."""
    finished = find_paths(spark, f"{uri.rstrip('/')}/version=*/_SUCCESS")
    if not finished:
        raise FileNotFoundError(f"no complete version of a table at {uri}")
    return finished[-1].rpartition("/")[0]


def new_version(spark: SparkSession, uri: str) -> str:
    """The folder for the next version of the table at ``uri``, numbered after all that were begun."""
    begun = find_paths(spark, f"{uri.rstrip('/')}/version=*")
    number = int(begun[-1].rpartition("=")[2]) + 1 if begun else 1
    return f"{uri.rstrip('/')}/version={number:09d}"


def write_csv(df: DataFrame, uri: str) -> None:
    """Replace the CSV table at ``uri``, with a header; values keep outer spaces and quotes.

    Every write goes to a new version folder, and readers take the newest
    finished one. Spark marks a version as finished in one step, so a write
    that fails leaves the table as it was. Earlier versions stay on disk. Of
    two writers at the same time, the second fails.
    """
    df.write.options(**CSV_WRITE_OPTIONS).csv(new_version(df.sparkSession, uri))


def read_csv(spark: SparkSession, uri: str, schema: T.StructType) -> DataFrame:
    """Read the table that ``write_csv`` wrote last back with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(current_version(spark, uri))


def publish(df: DataFrame, uri: str, fmt: str = "parquet", partition_by: str = "category_id", key: str = "asin") -> None:
    """Replace the table at ``uri``, with one subfolder per ``partition_by`` value in its version folder.

    Rows are first dealt out by ranges of ``(partition_by, key)``. So each task
    writes about one file, and a large category is shared by several tasks.
    Any failed task fails the job and raises here, and the last version stays
    in place. CSV output carries a header row.
    """
    writer = df.repartitionByRange(partition_by, key).write.partitionBy(partition_by).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(new_version(df.sparkSession, uri))


def read_published(spark: SparkSession, uri: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read the table published last; the declared schema keeps the partition column as text."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(current_version(spark, uri))
