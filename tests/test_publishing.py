"""Publishing jobs: the day-by-day upsert against a brute-force latest-row pick, and exact file round trips."""

from __future__ import annotations

import math
import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import types as T

from pricewise.plans import publishing
from pricewise.schema import LISTING_FIELDS
from tests.compare import assert_same_rows, rows_of, spark_rows

ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_FIELDS]
    + [T.StructField("category_id", T.StringType()),
       T.StructField("captured_at", T.TimestampNTZType()),
       T.StructField("source_file", T.StringType()),
       T.StructField("line_no", T.IntegerType())])

DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def as_double(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if DECIMAL.match(t) else None


def as_whole(text):
    d = as_double(text)
    return int(d) if d is not None and math.isfinite(d) and d == int(d) else None


def latest_per_asin(rows: pd.DataFrame) -> list[tuple]:
    """Brute force: per usable asin, the row with the greatest (captured_at, source_file, line_no), typed."""
    keyed = rows[rows["asin"].notna() & (rows["asin"].fillna("").str.strip() != "")]
    last = keyed.sort_values(["captured_at", "source_file", "line_no"]).groupby("asin").tail(1)
    out = []
    for r in last.itertuples(index=False):
        out.append((r.asin, r.product_title, as_double(r.product_price), as_double(r.product_star_rating),
                    as_whole(r.sales_volume), as_whole(r.product_num_offers),
                    as_double(r.product_original_price), as_double(r.product_minimum_offer_price),
                    r.category_id, pd.Timestamp(r.captured_at).to_pydatetime()))
    return out


def day_file(day: str, n: int) -> str:
    return f"listings/dt={day}/part-{n}.csv"


# Made-up listing lines covering the merge rules: ties, late captures in later
# files, unusable keys and number texts that must become NULL.
ROWS = [
    ("A1", "Kettle", "10.00", "4.5", "120", "3", "12.00", "9.50", "c1", datetime(2024, 1, 1, 8), day_file("2024-01-01", 0), 2),
    ("A1", "Kettle v2", "11.00", "4.6", "4.0", "2", "12.00", "10.00", "c1", datetime(2024, 1, 2, 8), day_file("2024-01-02", 0), 2),
    # A late capture published a day later must not replace the newer row.
    ("A1", "Kettle old", "9.00", "4.0", "99", "1", "12.00", "8.00", "c1", datetime(2024, 1, 1, 9), day_file("2024-01-03", 0), 5),
    # Same capture time: the greater (source_file, line_no) wins.
    ("B2", "Lamp", " 20 ", "n/a", "1,200", "4.5", "25", "", "c2", datetime(2024, 1, 2, 8), day_file("2024-01-02", 0), 3),
    ("B2", "Lamp, tall", "21", "3.9", "7", "1", "25", "19", "c2", datetime(2024, 1, 2, 8), day_file("2024-01-02", 1), 2),
    ("C3", "Mug &amp; lid", "-0.0", "0", "0", "0", "0", "0", "c1", datetime(2024, 1, 3, 8), day_file("2024-01-03", 0), 2),
    # Unusable keys are skipped.
    (None, "No key", "1", "1", "1", "1", "1", "1", "c1", datetime(2024, 1, 3, 9), day_file("2024-01-03", 0), 3),
    ("   ", "Blank key", "1", "1", "1", "1", "1", "1", "c1", datetime(2024, 1, 3, 9), day_file("2024-01-03", 0), 4),
    # A copy of a line published twice.
    ("C3", "Mug &amp; lid", "-0.0", "0", "0", "0", "0", "0", "c1", datetime(2024, 1, 3, 8), day_file("2024-01-03", 0), 2),
]


@pytest.fixture()
def built_tables(spark, scratch):
    folder = f"{scratch}/tables"
    spark.createDataFrame(ROWS, ROW_SCHEMA).coalesce(2).write.parquet(f"{folder}/listing_rows.parquet")
    return folder


def test_upsert_equals_latest_row_per_asin(spark, built_tables, scratch):
    got = publishing.listings_upsert(spark, built_tables, table_uri=f"{scratch}/table")
    want = latest_per_asin(pd.DataFrame(ROWS, columns=ROW_SCHEMA.fieldNames()))
    assert got.columns == LISTING_FIELDS + ["category_id", "captured_at"]
    assert_same_rows(spark_rows(got), want)
    assert publishing.merged_versions(spark, f"{scratch}/table") == ["2024-01-01", "2024-01-02", "2024-01-03"]


def test_remerging_a_day_changes_nothing(spark, built_tables, scratch):
    table = f"{scratch}/table"
    publishing.listings_upsert(spark, built_tables, table_uri=table)
    before = spark_rows(publishing.read_upserted(spark, table))
    rows = spark.read.parquet(f"{built_tables}/listing_rows.parquet")
    day = rows.filter(publishing.file_day(rows["source_file"]) == "2024-01-01")
    assert publishing.merge_day(spark, table, "2024-01-01", day) is False
    assert_same_rows(spark_rows(publishing.read_upserted(spark, table)), before)


def test_files_without_a_day_are_merged_by_capture_date(spark, scratch):
    folder = f"{scratch}/undated-tables"
    extra = [
        # Made-up lines from files whose path names no valid publication day.
        ("D4", "Desk", "30", "4.1", "5", "1", "35", "29", "c3", datetime(2024, 1, 2, 10), "listings/manual/part-0.csv", 2),
        ("A1", "Kettle v3", "13", "4.7", "8", "2", "14", "12", "c1", datetime(2024, 1, 4, 8),
         "listings/dt=2024-13-45/part-0.csv", 2),
    ]
    rows = ROWS + extra
    spark.createDataFrame(rows, ROW_SCHEMA).write.parquet(f"{folder}/listing_rows.parquet")
    got = publishing.listings_upsert(spark, folder, table_uri=f"{scratch}/table")
    want = latest_per_asin(pd.DataFrame(rows, columns=ROW_SCHEMA.fieldNames()))
    assert_same_rows(spark_rows(got), want)
    assert publishing.merged_versions(spark, f"{scratch}/table") == [
        "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]


def test_upsert_on_odd_tables(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    got = publishing.listings_upsert(spark, tables, table_uri=f"{scratch}/table")
    raw = pd.read_parquet(f"{tables}/listing_rows.parquet")
    assert_same_rows(spark_rows(got), latest_per_asin(raw))


def test_csv_roundtrip_is_exact(spark, built_tables, scratch):
    back = publishing.csv_roundtrip(spark, built_tables, target_uri=f"{scratch}/csv")
    direct = publishing.current_listings(spark.read.parquet(f"{built_tables}/listing_rows.parquet"), [])
    assert back.columns == LISTING_FIELDS
    assert_same_rows(spark_rows(back), spark_rows(direct.select(*LISTING_FIELDS)))


def test_publish_roundtrip_keeps_every_row(spark, built_tables, scratch):
    back = publishing.publish_listings(spark, built_tables, target_uri=f"{scratch}/published")
    direct = publishing.current_listings(spark.read.parquet(f"{built_tables}/listing_rows.parquet"))
    assert_same_rows(spark_rows(back), spark_rows(direct.select(*LISTING_FIELDS, "category_id", "captured_at")))
    got = rows_of(back.toPandas(), ["asin"])
    assert sorted(got) == [("A1",), ("B2",), ("C3",)]


def test_days_out_of_order_and_late_files_lose_nothing(spark, built_tables, scratch):
    table = f"{scratch}/table"
    rows = spark.read.parquet(f"{built_tables}/listing_rows.parquet")
    day = publishing.file_day(rows["source_file"]).cast("string")
    for name in ("2024-01-01", "2024-01-03", "2024-01-02"):
        publishing.merge_day(spark, table, name, rows.filter(day == name))
    # A made-up line of a file that follows for a merged day.
    late = [("Z9", "Lamp", "9", "4.0", "1", "1", "10", "8", "c1", datetime(2024, 1, 1, 9), "listings/late/part-0.csv", 2)]
    assert publishing.merge_day(spark, table, "2024-01-01", rows.filter(day == "2024-01-01").unionByName(
        spark.createDataFrame(late, ROW_SCHEMA))) is True
    want = latest_per_asin(pd.DataFrame(ROWS + late, columns=ROW_SCHEMA.fieldNames()))
    assert_same_rows(spark_rows(publishing.read_upserted(spark, table).select(*LISTING_FIELDS, "category_id", "captured_at")), want)


def test_history_is_the_same_in_any_order_of_days(spark, built_tables, scratch):
    rows = spark.read.parquet(f"{built_tables}/listing_rows.parquet")
    day = publishing.file_day(rows["source_file"]).cast("string")
    table = f"{scratch}/history"
    for name in ("2024-01-03", "2024-01-01", "2024-01-02"):
        assert publishing.merge_captures(spark, table, name, rows.filter(day == name))
    found = spark_rows(publishing.read_versions(spark, table))
    assert_same_rows(found, spark_rows(publishing.listing_versions(spark, built_tables, f"{scratch}/in-order")))
    assert publishing.merge_captures(spark, table, "2024-01-01", rows.filter(day == "2024-01-01")) is False
    assert_same_rows(spark_rows(publishing.read_versions(spark, table)), found)
    kettle = sorted(row[1:4] + row[6:7] for row in found if row[0] == "A1")
    # The late capture of the first day stands between the two others.
    times = [datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 8)]
    assert kettle == [(times[0], times[1], 1, 10.0), (times[1], times[2], 1, 9.0), (times[2], None, 1, 11.0)]


def test_merging_a_day_uses_all_cores(spark, data_root):
    day = spark.read.parquet(f"{data_root}/sf0.001/listing_rows.parquet").coalesce(1)
    assert publishing._spread(day).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_each_file_day_is_laid_out_for_several_tasks(spark, scratch):
    days = [f"2024-01-{d:02d}" for d in range(1, 17)]
    rows = [("A1", "Kettle", "10", "4.5", "7", "2", "12", "9", "c1", datetime(2024, 1, 1, 8), f"listings/dt={day}/part-0.csv", line)
            for day in days for line in range(2, 102)]
    spark.createDataFrame(rows, ROW_SCHEMA).write.parquet(f"{scratch}/tables/listing_rows.parquet")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # these few rows would fit one task
    try:
        staged, found = publishing.rows_by_file_day(spark, f"{scratch}/tables")
    finally:
        spark.conf.set(coalesce, before)
    assert found == days and staged.count() == len(rows)
    files = [path.rpartition("/")[0] for path in staged.inputFiles()]
    assert min(files.count(folder) for folder in set(files)) > 1


def test_copies_of_a_line_are_one_capture(spark, scratch):
    rows = spark.createDataFrame(ROWS, ROW_SCHEMA)
    rows.unionByName(rows).write.parquet(f"{scratch}/twice/listing_rows.parquet")
    rows.write.parquet(f"{scratch}/once/listing_rows.parquet")
    twice = publishing.listing_versions(spark, f"{scratch}/twice", f"{scratch}/history-twice")
    assert_same_rows(spark_rows(twice), spark_rows(publishing.listing_versions(spark, f"{scratch}/once", f"{scratch}/history-once")))
