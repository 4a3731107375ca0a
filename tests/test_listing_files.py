"""Published CSV files: large files read in parts, the typed table loaded from them, and tables replaced as a whole."""

from __future__ import annotations

import csv
import random
from datetime import date

import pytest

from pricewise.plans import publishing
from pricewise.schema import LISTING_FIELDS
from pricewise.sources import files
from tests.compare import assert_same_rows, spark_rows
from tests.rules import double_ref, whole_ref

# Made-up titles with quotes, separators, line breaks of both kinds and a run of blank lines.
TITLES = ["Lamp", 'Lamp, 19" wide', "two\nlines", "three\r\nlines\n\n\n\"quoted\"\n", '"', "\n", "Ünïcode, 灯", " outer ", None, "a" * 300]


def write_file(path, rows, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(LISTING_FIELDS)
        writer.writerows([["" if v is None else v for v in row] for row in rows])


def made_up_rows(n, seed=3):
    rng = random.Random(seed)
    return [(f"{rng.randrange(n):010d}", rng.choice(TITLES), rng.choice(["9.5", " 12 ", "n/a", None]), "4.1", "4.0", "2", "20", "8") for _ in range(n)]


@pytest.fixture()
def folder(tmp_path):
    """Three made-up files: a large one, a small one with Windows line ends, and one with a header only."""
    written = {"dt=2026-09-01/category=7/part-0.csv": made_up_rows(900), "dt=2026-09-03/category=8/part-1.csv": made_up_rows(40, 5),
               "other/part-2.csv": []}
    for name, rows in written.items():
        write_file(tmp_path / "files" / name, rows, "\r\n" if "part-1" in name else "\n")
    return f"{tmp_path}/files", written


@pytest.mark.parametrize("part_bytes", ["700", "134217728"])
def test_files_read_in_parts_equal_whole_files(spark, folder, part_bytes):
    root, written = folder
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, part_bytes)
        scan = files.read_listing_csv(spark, root)
        got = sorted(map(tuple, scan.collect()))
        tasks = spark.read.option("recursiveFileLookup", True).text(root).rdd.getNumPartitions()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == sorted((name, k, *row) for name, rows in written.items() for k, row in enumerate(rows, 2))
    assert (tasks > 50) == (part_bytes == "700")


def test_loaded_table_holds_the_latest_line_of_each_product(spark, folder):
    root, written = folder
    latest = {}
    for name in sorted(written):
        for row in written[name]:
            named = name.startswith("dt=")
            latest[row[0]] = (row[0], row[1], double_ref(row[2]), double_ref(row[3]), whole_ref(row[4]), whole_ref(row[5]), double_ref(row[6]),
                              double_ref(row[7]), name.split("category=")[1][0] if named else None, date.fromisoformat(name[3:13]) if named else None)
    assert_same_rows(spark_rows(publishing.load_listing_files(spark, root)), list(latest.values()))


def test_a_second_write_replaces_the_table_and_a_failed_one_does_not(spark, tmp_path):
    schema = "asin string, price double, category_id string"
    first, second = ([(f"P{k}", float(k), "c1") for k in range(n)] for n in (9, 4))
    uri = f"{tmp_path}/table"
    for rows in (first, second):
        files.publish(spark.createDataFrame(rows, schema), uri)
        assert sorted(map(tuple, files.read_published(spark, uri, spark.createDataFrame([], schema).schema).collect())) == rows
    broken = spark.createDataFrame(first, schema).selectExpr("asin", "IF(asin = 'P7', raise_error('stop'), price) AS price", "category_id")
    with pytest.raises(Exception, match="stop"):
        files.publish(broken, uri)
    assert files.read_published(spark, uri, spark.createDataFrame([], schema).schema).count() == len(second)
    files.publish(spark.createDataFrame(first, schema), uri)
    assert files.read_published(spark, uri, spark.createDataFrame([], schema).schema).count() == len(first)


def test_reading_a_table_that_was_never_written_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.current_version(spark, f"{tmp_path}/nothing")


def test_csv_table_is_replaced(spark, tmp_path):
    schema = spark.createDataFrame([], "asin string, title string").schema
    for rows in ([("1", ' "a", b '), ("2", None)], [("3", "c\nd")]):
        files.write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/csv")
        assert sorted(map(tuple, files.read_csv(spark, f"{tmp_path}/csv", schema).collect())) == rows
