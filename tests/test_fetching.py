"""The next fetch plan and the comparison of fetched with published listings, against brute force over the same tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewise.operators.numbering import numbered
from pricewise.plans import fetching, listings, replies
from tests.compare import assert_same_rows, spark_rows
from tests.rules import double_ref

PARAMETERS = ["category_id", "page", "country", "sort_by", "product_condition", "is_prime", "deals_and_discounts"]
BLANK = " \t\n\r\f\v"


def table(data_root, scale, name):
    rows = pq.read_table(f"{data_root}/{scale}/{name}.parquet").to_pylist()
    return [dict(row) for row in {tuple(row.items()) for row in rows}]


def clean(request):
    values = {name: None if request[name] is None else request[name].strip(BLANK) for name in PARAMETERS}
    if values["page"] and values["page"].isdigit():
        values["page"] = values["page"].lstrip("0") or "0"
    return tuple(values.values())


def product_keys(body):
    try:
        products = json.loads(body, parse_constant=lambda name: 1 / 0)["data"]["products"]
        return [p.get("asin") for p in products if isinstance(p, dict)] if isinstance(products, list) else []
    except (ValueError, TypeError, KeyError, ZeroDivisionError):
        return []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_counts_what_needs_each_request(spark, data_root, scratch, scale):
    tables = f"{data_root}/{scale}"
    requests = {r["request_id"]: r for r in table(data_root, scale, "catalog_requests")}
    last = {}
    for r in table(data_root, scale, "catalog_responses"):
        if r["status_code"] == 200:
            for asin in product_keys(r["body"]):
                last[asin] = max(last.get(asin, (datetime.min, -1, None)), (r["fetched_at"], r["response_id"], r["request_id"]), key=lambda s: s[:2])
    needs = defaultdict(Counter)
    for row in listings.stale_listings(spark, tables).collect():
        request = requests.get(last.get(row["asin"], (0, 0, None))[2])
        first_page = dict(zip(PARAMETERS, (row["category_id"], "1", "US", "RELEVANCE", "ALL", "false", "NONE")))
        needs[clean(request or first_page)]["stale"] += 1
    for row in replies.unfetched_requests(spark, tables).collect():
        needs[clean(requests[row["request_id"]])]["failed"] += 1
    order = sorted(needs, key=lambda p: (-needs[p]["stale"], -needs[p]["failed"], [(v is not None, (v or "").encode()) for v in p]))
    want = [(k, *p, needs[p]["stale"], needs[p]["failed"]) for k, p in enumerate(order, 1)]
    # The reported columns stand in the order in which ties are broken.
    plan = fetching.next_fetch_plan(spark, tables, f"{scratch}/plan")
    assert plan.columns == ["priority", *PARAMETERS, "stale_products", "failed_requests"]
    assert sorted(map(tuple, plan.collect())) == want and want
    assert {"request_id", *PARAMETERS} <= set(spark.read.parquet(f"{scratch}/plan").columns)


def test_numbers_follow_the_order_over_many_tasks(spark):
    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(rows, [F.desc("value")], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.select(F.spark_partition_id()).distinct().count() > 1
    assert all(r["place"] == 5000 - r["value"] for r in found.collect()) and found.count() == 5000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_product_of_either_side_is_checked_once(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    fetched = {r["asin"]: (r["product_price"], r["fetched_at"]) for r in replies.ingest_catalog_responses(spark, tables).collect()}
    published = {}
    for r in table(data_root, scale, "listing_rows"):
        if r["asin"] and r["asin"].strip(BLANK):
            order = (r["captured_at"], r["source_file"], r["line_no"])
            if r["asin"] not in published or order > published[r["asin"]][0]:
                published[r["asin"]] = (order, double_ref(r["product_price"]))
    want = []
    for asin in fetched.keys() | published.keys():
        price, at = fetched.get(asin, (None, None))
        (captured, *_), shown = published.get(asin, ((None,), None))
        status = ("unpublished" if captured is None else "unseen" if at is None
                  else "outdated" if at > captured and (price or 0) != (shown or 0) else "current")
        want.append((asin, status, price, shown, at, captured))
    assert_same_rows(spark_rows(fetching.publication_check(spark, tables)), want)
    assert len({row[1] for row in want}) > 1
