"""Listing-line validation against a plain-Python check of every distinct line, on the odd and sf0.01 tables."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pandas as pd
import pytest

from pricewise.plans import listings
from pricewise.schema import LISTING_FIELDS, NUMERIC_FIELDS
from tests.rules import double_ref, whole_ref

WHOLE_RANGE = {"sales_volume": 2 ** 63, "product_num_offers": 2 ** 31}


def blank(text):
    return text is None or text.strip(" \t\n\r\f\v") == ""


def issues_of(line) -> list[str]:
    found = []
    if blank(line["asin"]):
        found.append("missing_asin")
    if line["product_title"] is None:
        found.append("missing_title")
    for name in NUMERIC_FIELDS:
        raw = line[name]
        if raw is None or raw == "":
            found.append(f"null_{name}")
            continue
        if name in WHOLE_RANGE:
            value = whole_ref(raw)
            ok = value is not None and -WHOLE_RANGE[name] <= value < WHOLE_RANGE[name]
        else:
            ok = double_ref(raw) is not None
        if not ok:
            found.append(f"bad_{name}")
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_validation_matches_line_by_line_check(spark, data_root, scratch, scale):
    tables = f"{data_root}/{scale}"
    raw = pd.read_parquet(f"{tables}/listing_rows.parquet").drop_duplicates(["source_file", "line_no"])
    raw = raw.astype(object).where(raw.notna(), None)
    expected = {(r["source_file"], r["line_no"]): issues_of(r) for r in raw.to_dict("records")}
    got = {(r["source_file"], r["line_no"]): (r["valid"], list(r["issues"]))
           for r in listings.listing_validation(spark, tables, f"{scratch}/checked").collect()}
    assert set(got) == set(expected)
    for key, issues in expected.items():
        assert got[key] == (not issues, issues), key
    clean = {(r["source_file"], r["line_no"]) for r in spark.read.parquet(f"{scratch}/checked/clean").collect()}
    quarantine = {(r["source_file"], r["line_no"]): r["issues"] for r in spark.read.parquet(f"{scratch}/checked/quarantine").collect()}
    assert clean == {key for key, issues in expected.items() if not issues}
    assert quarantine == {key: issues for key, issues in expected.items() if issues}
    if scale == "odd":
        assert any(issues for issues in expected.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_stay_within_their_error(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = listings.listing_rows(spark, tables).toPandas()
    products = rows[rows["asin"].fillna("").str.strip() != ""]
    exact = products.groupby(["category_id", products["captured_at"].dt.date])["asin"].agg(["size", "nunique"])
    found = listings.approx_distinct_products(spark, tables).collect()
    assert len(found) == len(exact)
    for r in found:
        size, distinct = exact.loc[(r["category_id"], r["day"])]
        assert r["rows"] == size and abs(r["distinct_products"] - distinct) <= max(2, 0.05 * distinct)

    lines = rows.drop_duplicates(["source_file", "line_no"])
    prices = lines["product_price"].map(double_ref)
    groups = {name: sorted(values) for name, values in prices[prices > 0].groupby(lines["category_id"])}
    found = {r["category_id"]: r for r in listings.approx_price_quantiles(spark, tables).collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        assert found[name]["n"] == len(values)
        for share in (25, 50, 75, 90, 99):
            value, rank = found[name][f"q{share}"], math.ceil(share / 100 * len(values))
            first, last = bisect_left(values, value) + 1, bisect_right(values, value)
            assert first <= last and first - 0.01 * len(values) <= rank <= last + 0.01 * len(values)


def test_preview_compares_only_the_lines_of_the_first_products(spark, scratch):
    rows = [(asin, f"{asin} of day {day}", *["1"] * 6, "c1", datetime(2024, 1, day), f"listings/dt=2024-01-0{day}/part-0.csv", 2)
            for asin in ("C3", "A1", " ", "B2", None) for day in (2, 1)]
    fields = ", ".join(f"{name} string" for name in LISTING_FIELDS)
    table = spark.createDataFrame(rows, f"{fields}, category_id string, captured_at timestamp_ntz, source_file string, line_no int")
    table.write.parquet(f"{scratch}/listing_rows.parquet")
    first = listings.preview_listings(spark, scratch, n=2)
    assert [tuple(r)[:2] for r in first.collect()] == [("A1", "A1 of day 2"), ("B2", "B2 of day 2")]
    assert "LeftSemi" in first._jdf.queryExecution().optimizedPlan().toString()
