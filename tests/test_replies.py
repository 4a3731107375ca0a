"""Reply jobs against brute-force Python over made-up catalog replies.

The replies cover the awkward cases: a reply delivered twice, a body that is
cut off, a body without a product list, failed fetches, blank and missing
product keys, numbers given as JSON numbers or text, ties on fetch time, and
sightings spread over several hours with empty hours between them.
"""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import types as T

from pricewise.plans import replies
from tests.rules import double_ref, money_ref, sales_ref, whole_ref

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("sort_by", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])


def product(asin, price, rating=None, offers=None, sales=None, original=None, minimum=None, title="Item"):
    p = {"asin": asin, "product_title": title, "product_price": price}
    for key, value in [("product_star_rating", rating), ("product_num_offers", offers), ("sales_volume", sales),
                       ("product_original_price", original), ("product_minimum_offer_price", minimum)]:
        if value is not None:
            p[key] = value
    p["product_url"] = "https://shop.invalid/" + str(asin)
    return p


def body(*products):
    return json.dumps({"status": "OK", "data": {"total_products": len(products), "products": list(products)}})


def at(hour, minute=0, day=1):
    return datetime(2024, 3, day, hour, minute)


# Made-up catalog replies for the tests.
REPLIES = [
    (1, 11, "c1", 1, 200, at(8), body(product("A", "$10.00", 4.5, 3, "1K+ bought in past month", "$12.00", "$9.00"),
                                      product("B", None, None, "2", "50+ bought"),
                                      product("  ", "$1.00"),
                                      product(None, "$2.00"))),
    (2, 12, "c1", 2, 200, at(9), body(product("A", "$12.50", "4.4", "n/a", "1.5K", "$13"),
                                      product("C", "$1,299.99", "", 7))),
    (3, 13, "c2", 1, 429, at(9, 5), None),
    (4, 14, "c2", 1, 200, at(9, 6), '{"status": "OK", "data": {"products": [{"asin": "D", "product_pr'),
    (5, 15, "c2", 2, 200, at(9, 7), json.dumps({"status": "OK", "data": {"total_products": 0}})),
    (6, 16, "c1", 1, 200, at(9), body(product("A", "$11.00", 4.0, 2), product("B", "$5.00"))),
    (7, 17, "c2", 3, 500, at(10), "upstream error"),
    (8, 11, "c1", 1, 200, at(13), body(product("B", "$5.00"), product("A", "$11.00"))),
    (9, 12, "c1", 2, 200, at(13, 30), body(product("B", "$4.00"), product("A", "$11.00"), product("A", "$9.00"))),
    (10, 11, "c1", 1, 200, at(8, day=2), body(product("A", "$9.00"), product("C", "$1,100.00"))),
]
REQUESTS = [
    (11, "c1", "1", "US", "RELEVANCE", at(7)),
    (12, "c1", "2", "US", "RELEVANCE", at(7)),
    (13, "c2", "1", "US", "RELEVANCE", at(7)),
    (14, "c2", "1", "US", "LOWEST_PRICE", at(7)),
    (15, "c2", "2", "US", "RELEVANCE", at(7)),
    (16, "c1", "1", "US", "LOWEST_PRICE", at(7)),
    (17, "c2", "3", "US", "RELEVANCE", at(7)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reply-tables"))
    rows = [(*r[:6], r[5], r[6]) for r in REPLIES]
    rows.append(rows[0])
    rows.append(rows[5])
    spark.createDataFrame(rows, RESPONSE_SCHEMA).repartition(3).write.parquet(f"{folder}/catalog_responses.parquet")
    spark.createDataFrame(REQUESTS, REQUEST_SCHEMA).write.parquet(f"{folder}/catalog_requests.parquet")
    return folder


def parsed_products():
    """Brute force: (response, page, fetched_at, category, request, position, raw product) of successful replies."""
    out = []
    for rid, req, cat, page, status, fetched, text in REPLIES:
        if status != 200 or text is None:
            continue
        try:
            doc = json.loads(text)
        except json.JSONDecodeError:
            continue
        for pos, p in enumerate(((doc.get("data") or {}).get("products")) or []):
            out.append((rid, page, fetched, cat, req, pos, p))
    return out


def raw(p, key):
    value = p.get(key)
    return None if value is None else str(value)


def blank(asin):
    return asin is None or asin.strip() == ""


def test_ingest_keeps_latest_typed_observation(spark, tables, tmp_path):
    got = replies.ingest_catalog_responses(spark, tables, str(tmp_path / "ingest"))
    best = {}
    for rid, page, fetched, _, _, pos, p in parsed_products():
        if blank(raw(p, "asin")):
            continue
        order = (fetched, -page, -pos, -rid)
        if p["asin"] not in best or order > best[p["asin"]][0]:
            best[p["asin"]] = (order, p, fetched)
    expected = {}
    for asin, (_, p, fetched) in best.items():
        rating, offers = double_ref(raw(p, "product_star_rating")), whole_ref(raw(p, "product_num_offers"))
        expected[asin] = (raw(p, "product_title"), money_ref(raw(p, "product_price")), rating or 0.0,
                          sales_ref(raw(p, "sales_volume")), offers or 0, money_ref(raw(p, "product_original_price")),
                          money_ref(raw(p, "product_minimum_offer_price")), fetched)
    rows = {r["asin"]: (r["product_title"], r["product_price"], r["product_star_rating"], r["sales_volume"],
                        r["product_num_offers"], r["product_original_price"], r["product_minimum_offer_price"],
                        r["fetched_at"]) for r in got.collect()}
    assert rows == expected
    assert rows["A"][1] == 9.0


def test_ingest_writes_failures_and_quarantine(spark, tables, tmp_path):
    from pricewise.sources.tables import catalog_responses
    written = replies.run_ingest(catalog_responses(spark, tables), str(tmp_path / "ingest-parts"))
    failures = sorted(r["response_id"] for r in spark.read.parquet(written["failures"]).collect())
    quarantine = sorted(r["response_id"] for r in spark.read.parquet(written["quarantine"]).collect())
    assert failures == [3, 7]
    assert quarantine == [4, 5]
    assert written["products_without_asin"] == 2


def sightings():
    return [(rid, fetched, cat, req, page, pos, p["asin"], money_ref(raw(p, "product_price")))
            for rid, page, fetched, cat, req, pos, p in parsed_products() if not blank(raw(p, "asin"))]


def test_price_history_is_every_change_in_time_order(spark, tables):
    by_asin = {}
    for rid, fetched, _, _, _, pos, asin, price in sightings():
        by_asin.setdefault(asin, []).append(((fetched, rid, pos), price))
    expected = set()
    for asin, seen in by_asin.items():
        seen.sort()
        for (prev_key, prev), (key, price) in zip(seen, seen[1:]):
            if price != prev:
                change = (price - prev) / prev * 100.0 if prev != 0 else None
                expected.add((asin, key[0], key[1], key[2], prev, price,
                              None if change is None else round(change, 9)))
    got = set()
    for r in replies.price_history(spark, tables).collect():
        change = None if r["change_pct"] is None else round(r["change_pct"], 9)
        got.add((r["asin"], r["fetched_at"], r["response_id"], r["position"], r["old_price"], r["new_price"], change))
    assert got == expected
    assert any(row[0] == "A" and row[4] == 11.0 and row[5] == 9.0 for row in got)


def test_most_seen_products(spark, tables):
    counts, seen_in = {}, {}
    for rid, _, _, _, _, _, asin, _ in sightings():
        counts[asin] = counts.get(asin, 0) + 1
        seen_in.setdefault(asin, set()).add(rid)
    order = sorted(counts, key=lambda a: (-counts[a], a))[:20]
    expected = [(i + 1, a, counts[a], len(seen_in[a])) for i, a in enumerate(order)]
    got = [(r["rank"], r["asin"], r["sightings"], r["replies"])
           for r in replies.most_seen_products(spark, tables).orderBy("rank").collect()]
    assert got == expected


def test_most_seen_products_keeps_top_k_only(spark, tables):
    got = replies.most_seen_products(spark, tables, k=2).collect()
    assert sorted(r["rank"] for r in got) == [1, 2]


def test_rank_history_uses_relevance_pages_only(spark, tables):
    relevance = {r[0] for r in REQUESTS if r[4] == "RELEVANCE"}
    best = {}
    for rid, fetched, cat, req, page, pos, asin, _ in sightings():
        if req not in relevance:
            continue
        key = (asin, cat, fetched.date())
        cur = best.get(key)
        best[key] = (min(cur[0], (page, pos)) if cur else (page, pos), (cur[1] if cur else 0) + 1)
    expected = {(k[0], k[1], k[2], v[0][0], v[0][1], v[1]) for k, v in best.items()}
    got = {(r["asin"], r["category_id"], r["day"], r["best_page"], r["best_position"], r["sightings"])
           for r in replies.product_rank_history(spark, tables).collect()}
    assert got == expected


def test_parse_money_and_sales_tables(spark, tables):
    money = {r["money_text"]: r["amount"] for r in replies.parse_money(spark, tables).collect()}
    for text, amount in money.items():
        assert amount == money_ref(text)
    assert money["$1,299.99"] == 1299.99
    texts = {raw(p, k) for *_, p in parsed_products()
             for k in ("product_price", "product_original_price", "product_minimum_offer_price")} - {None}
    assert set(money) == texts
    sales = {r["sales_text"]: r["units"] for r in replies.parse_sales_volume(spark, tables).collect()}
    assert sales == {"1K+ bought in past month": 1000, "50+ bought": 50, "1.5K": 1500}


def test_numeric_defaults(spark, tables):
    got = {(r["response_id"], r["position"]): (r["rating"], r["offers"])
           for r in replies.numeric_defaults(spark, tables).collect()}
    expected = {}
    for rid, _, _, _, _, pos, p in parsed_products():
        rating, offers = double_ref(raw(p, "product_star_rating")), whole_ref(raw(p, "product_num_offers"))
        expected[(rid, pos)] = (rating if rating is not None else 0.0, offers if offers is not None else 0)
    assert got == expected
    assert all(not math.isnan(r) for r, _ in got.values())


def test_only_whole_json_and_object_elements_count(spark):
    # Made-up bodies: text after the JSON, single quotes, numbers JSON lacks, and elements that are no objects but may look like one.
    from pricewise.operators.replies import explode_products
    good = '{"data":{"products":[{"asin":"A"},"text",7,null,{"asin":"B","product_price":"$1.50"}]}}'
    texts = r'{"data":{"products":["{\"asin\":\"no\"}","\u007b\"asin\":1}",{"asin":"C","product_title":"{red}, \"{blue}"}]}}'
    bodies = [good, good + " trailing", good.replace('"', "'"), good + good, "oops", "{}", None, good[:40], texts, good + "]} junk", good + "],[1",
              "1],[" + good, good.replace("7", "NaN"), good.replace("7", "07"), good.replace('{"data"', '{1:2,"data"')]
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    found = [(r["response_id"], r["position"], r["asin"], r["product_title"]) for r in explode_products(rows, ["response_id"]).collect()]
    assert sorted(found, key=str) == [(0, 0, "A", None), (0, 4, "B", None), (8, 2, "C", '{red}, "{blue}')]


def test_numbers_come_out_as_written(spark):
    # Made-up numbers that lose digits or change their form when read as doubles, and text that only looks like them.
    from pricewise.operators.replies import explode_products
    written = ["1.50", "-0.10e5", "12345678901234567890.5", "0.00010", "7", "-0", "true", '"a: 1.50, \\" [2.0]"']
    body = '{"n":[1.0, 2],"data":{"products":[' + ",".join('{"asin" : %s}' % text for text in written) + "]}}"
    found = explode_products(spark.createDataFrame([(1, body)], "response_id long, body string"), ["response_id"]).orderBy("position").collect()
    assert [r["asin"] for r in found] == [*written[:-1], 'a: 1.50, " [2.0]']


def test_elasticity_is_the_slope_of_logs(spark, data_root):
    import numpy as np
    from pricewise.plans import replies
    tables = f"{data_root}/sf0.01"
    seen = replies.normalize_listings(spark, tables).filter("trim(asin) <> '' AND product_price > 0 AND sales_volume > 0").toPandas()
    found = {r["asin"]: r for r in replies.product_price_elasticity(spark, tables).collect()}
    assert set(found) == set(seen["asin"])
    for asin, rows in seen.groupby("asin"):
        row, prices = found[asin], rows["product_price"].nunique()
        assert (row["sightings"], row["prices"]) == (len(rows), prices)
        if prices == 1:
            assert row["elasticity"] is None and row["intercept"] is None
        else:
            slope, level = np.polyfit(np.log(rows["product_price"].astype(float)), np.log(rows["sales_volume"].astype(float)), 1)
            assert np.allclose([row["elasticity"], row["intercept"]], [slope, level], rtol=1e-6, atol=1e-6)
