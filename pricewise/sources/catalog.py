"""Paged catalog source: a table of page requests in, a table of replies out.

Requests are spread over the executors and each task sends its requests
with ``mapInPandas``; the transport is a caller-supplied function so the
service client, credentials and rate limits stay with the caller. Rate-limit
(429) and server (5xx) replies are retried with exponential back-off; 403 and
other client errors are not. Every attempt becomes one reply row.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricewise.session import new_work_dir

REQUEST_PARAMETERS = ["category_id", "page", "country", "sort_by", "product_condition", "is_prime",
                      "deals_and_discounts"]

REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A transport takes the request parameters and returns (status_code, body).
Transport = Callable[[dict], tuple[int, str | None]]


def http_transport(url: str, headers: dict[str, str], timeout_s: float = 30.0) -> Transport:
    """A transport sending a GET with the parameters as the query string (standard library only)."""
    def send(params: dict) -> tuple[int, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        req = urllib.request.Request(f"{url}?{query}", headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except OSError:
            return 503, None
    return send


def fetch_pages(requests: DataFrame, transport: Transport, max_attempts: int = 3, backoff_s: float = 1.0,
                tasks: int | None = None, out_uri: str | None = None) -> DataFrame:
    """Send every request through ``transport`` and store one reply row per attempt.

    ``requests`` needs ``request_id`` and the request parameters. Filter it
    before calling: nothing can be pushed through the remote call. ``tasks``
    sets how many tasks share the requests, by default as many as a shuffle
    has. The replies are written to the new folder ``out_uri`` and returned as
    read back, so using the result sends nothing again.
    """
    import pandas as pd

    names = REPLY_SCHEMA.names  # held by the task's function, so that executors need no import of this package
    parameters = REQUEST_PARAMETERS

    def should_retry(status: int) -> bool:
        """Retry rate limits and server errors; never client errors such as 403."""
        return status == 429 or 500 <= status <= 599

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rec in batch.to_dict("records"):
                params = {k: rec.get(k) for k in parameters}
                for attempt in range(1, max_attempts + 1):
                    status, body = transport(params)
                    yield pd.DataFrame([(rec["request_id"], attempt, rec.get("category_id"), rec.get("page"), int(status),
                                         pd.Timestamp.now("UTC").tz_localize(None), body)], columns=names)
                    if not should_retry(int(status)) or attempt == max_attempts:
                        break
                    time.sleep(backoff_s * (2 ** (attempt - 1)))

    spark = requests.sparkSession
    uri = out_uri or new_work_dir(spark, "replies")
    cols = ["request_id"] + [c for c in REQUEST_PARAMETERS if c in requests.columns]
    (requests.select(*cols).repartition(tasks or int(spark.conf.get("spark.sql.shuffle.partitions")), "request_id")
     .mapInPandas(run, REPLY_SCHEMA).write.parquet(uri))
    return spark.read.schema(REPLY_SCHEMA).parquet(uri)
