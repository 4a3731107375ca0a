"""The paged catalog source with a made-up service."""

from __future__ import annotations

import uuid

from pricewise.plans.replies import unfetched_requests
from pricewise.sources.catalog import fetch_pages


def busy_service():
    """Page 1 is found, page 2 forbidden and page 3 always busy; every reply has a body of its own."""
    def send(params):
        return {"1": 200, "2": 403}.get(params["page"], 429), uuid.uuid4().hex
    return send


def test_requests_are_spread_and_sent_once_however_often_the_replies_are_used(spark):
    requests = spark.createDataFrame([(k, "c", str(k % 3 + 1)) for k in range(60)], "request_id long, category_id string, page string")
    replies = fetch_pages(requests, busy_service(), max_attempts=3, backoff_s=0)
    assert len(replies.inputFiles()) > 1
    first, again = (sorted(map(tuple, replies.collect())) for _ in range(2))
    assert first == again
    assert [(r[0], r[1], r[4]) for r in first] == [
        (k, attempt, (200, 403, 429)[k % 3]) for k in range(60) for attempt in range(1, 4 if k % 3 == 2 else 2)]


def test_the_retry_backlog_is_a_request_table(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    backlog = unfetched_requests(spark, tables, f"{scratch}/backlog")
    written, requests = spark.read.parquet(f"{scratch}/backlog"), spark.read.parquet(f"{tables}/catalog_requests.parquet")
    assert written.schema == requests.schema
    assert sorted(map(str, written.select("request_id").collect())) == sorted(map(str, backlog.select("request_id").collect()))
    assert written.exceptAll(requests).count() == 0 < written.count()
