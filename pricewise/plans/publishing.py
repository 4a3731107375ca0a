"""Publishing jobs: CSV files, partitioned publish, and tables kept day by day: the latest listings and their history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.operators.listings import current_listings, keyed_rows, type_numbers
from pricewise.schema import LISTING_FIELDS, TYPED_LISTING_SCHEMA
from pricewise.session import new_work_dir
from pricewise.sources import files
from pricewise.sources.tables import listing_rows

PUBLISHED_SCHEMA = T.StructType(TYPED_LISTING_SCHEMA.fields + [
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("category_id", T.StringType()),
])


def csv_roundtrip(spark: SparkSession, tables_dir: str, target_uri: str | None = None) -> DataFrame:
    """Replace the CSV table at ``target_uri`` by the typed current listings and read them back with the schema."""
    cur = current_listings(listing_rows(spark, tables_dir), []).select(*LISTING_FIELDS)
    target = target_uri or new_work_dir(spark, "listings-csv")
    files.write_csv(cur, target)
    return files.read_csv(spark, target, TYPED_LISTING_SCHEMA)


def publish_listings(spark: SparkSession, tables_dir: str, target_uri: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``target_uri`` by the typed current listings, by category, and return them as read back."""
    cur = current_listings(listing_rows(spark, tables_dir))
    target = target_uri or new_work_dir(spark, "published-listings")
    files.publish(cur, target, fmt=fmt)
    back = files.read_published(spark, target, PUBLISHED_SCHEMA, fmt=fmt)
    return back.select(*LISTING_FIELDS, "category_id", "captured_at")


def csv_scan(spark: SparkSession, root_uri: str) -> DataFrame:
    """Read the listing CSV files below ``root_uri`` with their file and line numbers."""
    return files.read_listing_csv(spark, root_uri)


FILE_DAY = r"dt=(\d{4}-\d{2}-\d{2})"


def file_day(source_file, captured_at=None):
    """The publication day of a listing file, from the ``dt=`` part of its path.

    With ``captured_at`` given, a file whose path names no valid day falls back
    to the capture date of each row, so every row belongs to some day's batch.
    """
    text = F.regexp_extract(source_file, FILE_DAY, 1)
    named = F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")
    return named if captured_at is None else F.coalesce(named, F.to_date(captured_at))


def load_listing_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """Typed current listings from the published CSV files below ``root_uri``.

    Files hold no capture time, so the current line of a product is that of the
    latest file day, which their paths name together with the category. The
    modelling and pricing jobs accept this table in place of the listing rows.
    """
    path = F.col("source_file")
    lines = csv_scan(spark, root_uri).withColumns({
        "file_day": file_day(path), "category_id": F.nullif(F.regexp_extract(path, "category=([^/]*)/", 1), F.lit(""))})
    order = ["file_day", "source_file", "line_no"]
    latest = keyed_rows(lines).groupBy("asin").agg(F.max(F.struct(*order, *LISTING_FIELDS[1:], "category_id")).alias("line"))
    return type_numbers(latest.select("asin", "line.*")).select(*LISTING_FIELDS, "category_id", "file_day")


# ---------------------------------------------------------------------------
# Day-by-day upsert
# ---------------------------------------------------------------------------

UPSERT_ORDER = ["captured_at", "source_file", "line_no"]


def _merges(spark: SparkSession, table_uri: str, day: str = "*") -> list[str]:
    """Folders of the committed merges, found with one glob over their commit markers."""
    return [marker.rpartition("/")[0] for marker in files.find_paths(spark, f"{table_uri}/day={day}/merge=*/_SUCCESS")]


def merged_versions(spark: SparkSession, table_uri: str) -> list[str]:
    """Days with merged rows, in order."""
    return sorted({uri.rpartition("/day=")[2].partition("/")[0] for uri in _merges(spark, table_uri)})


def _latest(rows: DataFrame) -> DataFrame:
    """Per asin the row that is newest by ``(captured_at, source_file, line_no)``."""
    rest = [c for c in rows.columns if c not in ("asin", *UPSERT_ORDER)]
    best = rows.groupBy("asin").agg(F.max(F.struct(*UPSERT_ORDER, *rest)).alias("_r"))
    return best.select("asin", *[F.col(f"_r.{c}").alias(c) for c in rows.columns if c != "asin"])


def read_upserted(spark: SparkSession, table_uri: str) -> DataFrame | None:
    """The table over all merges, or None when nothing is merged yet."""
    merges = _merges(spark, table_uri)
    return _latest(spark.read.parquet(*merges)) if merges else None


def _spread(day_rows: DataFrame) -> DataFrame:
    """A day's keyed rows over all cores: its few files alone would keep only a few tasks busy."""
    return keyed_rows(day_rows).repartition(day_rows.sparkSession.sparkContext.defaultParallelism, "source_file", "line_no")


def merge_day(spark: SparkSession, table_uri: str, day: str, day_rows: DataFrame) -> bool:
    """Merge listing rows of one day into the table keyed by asin; False when they are all merged already.

    A merge writes only the newest row per product among its own rows; readers
    take the newest over all merges. So days may come in any order, files may
    follow for a merged day, and a repeat or a crash changes nothing.
    """
    fields = [c for c in LISTING_FIELDS if c != "asin"] + ["category_id"] + UPSERT_ORDER
    incoming = _latest(type_numbers(_spread(day_rows).select("asin", *fields)))
    before = _merges(spark, table_uri, day)
    if before:
        keys = ["asin", *UPSERT_ORDER]
        incoming = incoming.join(spark.read.parquet(*before).select(*keys), keys, "left_anti")
        if incoming.isEmpty():
            return False
    incoming.write.parquet(f"{table_uri}/day={day}/merge={uuid.uuid4().hex}")
    return True


def rows_by_file_day(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The listing rows laid out by ``file_day``, and the days in order."""
    # Lay the rows out by file day once, as published files are, so that each
    # merge reads only its own day's folder instead of rescanning everything.
    landing = new_work_dir(spark, "listings-by-day")
    # A day's rows are dealt out in as many pieces as there are cores. So all
    # cores read a day when it is merged, however large it is, and the layout
    # has no more than one file per day and core.
    rows = listing_rows(spark, tables_dir).withColumn(
        "file_day", file_day(F.col("source_file"), F.col("captured_at")))
    piece = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(spark.sparkContext.defaultParallelism))
    rows.repartition("file_day", piece).write.partitionBy("file_day").parquet(landing)
    staged = spark.read.parquet(landing)
    # The list of file days is bounded by the calendar, not by the data volume.
    days = [r["file_day"].isoformat() for r in staged.select("file_day").distinct().orderBy("file_day").collect()
            if r["file_day"] is not None]
    return staged, days


def listings_upsert(spark: SparkSession, tables_dir: str, table_uri: str | None = None) -> DataFrame:
    """Merge the published listing files into the keyed table one file day at a time, in day order."""
    target = table_uri or new_work_dir(spark, "listings-table")
    staged, days = rows_by_file_day(spark, tables_dir)
    for day in days:
        merge_day(spark, target, day,
                  staged.filter(F.col("file_day") == F.lit(day).cast("date")).drop("file_day"))
    table = read_upserted(spark, target)
    return table.select(*LISTING_FIELDS, "category_id", "captured_at")


# ---------------------------------------------------------------------------
# Listing history
# ---------------------------------------------------------------------------

VERSION_FIELDS = ["product_title", "category_id", "product_price", "product_star_rating", "sales_volume", "product_num_offers",
                  "product_original_price", "product_minimum_offer_price"]


def merge_captures(spark: SparkSession, table_uri: str, day: str, day_rows: DataFrame) -> bool:
    """Add one file day's captures to the history at ``table_uri``; False when it holds them all already.

    A capture is a product at a moment. Each merge is a new folder that appears
    as a whole, and what it adds is put in order by the reader, who also counts
    copies of a line once. So days may come in any order, and a repeat or a
    crash changes nothing.
    """
    captures = type_numbers(_spread(day_rows)).select("asin", *UPSERT_ORDER, *VERSION_FIELDS)
    before = _merges(spark, table_uri, day)
    if before:
        keys = ["asin", *UPSERT_ORDER]
        captures = captures.join(spark.read.parquet(*before).select(*keys), keys, "left_anti")
        if captures.isEmpty():
            return False
    captures.write.parquet(f"{table_uri}/day={day}/merge={uuid.uuid4().hex}")
    return True


def read_versions(spark: SparkSession, table_uri: str) -> DataFrame:
    """Every product's history as versions: what was listed from ``valid_from`` up to ``valid_to``, which is NULL for the newest."""
    # The captures are shuffled and sorted once; all windows below go through them in that order.
    captures = spark.read.parquet(*_merges(spark, table_uri)).select("asin", *UPSERT_ORDER, F.struct(*VERSION_FIELDS).alias("listing"))
    moment = F.struct("captured_at")
    following = F.lead(moment).over(Window.partitionBy("asin").orderBy(*UPSERT_ORDER, "listing"))
    moments = captures.withColumn("following", following).filter(~F.col("following").eqNullSafe(moment))
    in_order = Window.partitionBy("asin").orderBy("captured_at")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = moments.select("asin", "captured_at", "listing", F.row_number().over(in_order).alias("place"),
                            F.count("*").over(whole).alias("places"), F.lag("listing").over(in_order).alias("before"))
    versions = places.filter((F.col("place") == 1) | ~F.col("listing").eqNullSafe(F.col("before")))
    end = F.coalesce(F.lead("place").over(in_order), F.col("places") + 1)
    return versions.select("asin", F.col("captured_at").alias("valid_from"), F.lead("captured_at").over(in_order).alias("valid_to"),
                           (end - F.col("place")).alias("captures"), "listing.*")


def listing_versions(spark: SparkSession, tables_dir: str, table_uri: str | None = None) -> DataFrame:
    """Merge the published listing files into the history one file day at a time, and return all versions."""
    target = table_uri or new_work_dir(spark, "listing-history")
    staged, days = rows_by_file_day(spark, tables_dir)
    for day in days:
        merge_captures(spark, target, day, staged.filter(F.col("file_day") == F.lit(day).cast("date")))
    return read_versions(spark, target)
