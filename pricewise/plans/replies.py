"""Jobs over catalog requests and replies: ingest, failures, retry backlog, sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise import functions as fx
from pricewise.operators import replies as rp
from pricewise.operators.quantiles import exact_percentiles
from pricewise.schema import LISTING_FIELDS
from pricewise.session import materialize, new_work_dir
from pricewise.sources.tables import catalog_requests, catalog_responses

MONEY_FIELDS = ["product_price", "product_original_price", "product_minimum_offer_price"]
TYPED_FIELDS = LISTING_FIELDS[1:]


def _seconds_between(start, end):
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))).cast("double") / F.lit(1e6)


# ---------------------------------------------------------------------------
# Filter, failures, unnest
# ---------------------------------------------------------------------------

def response_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful replies, each once, body untouched."""
    return rp.successful_replies(catalog_responses(spark, tables_dir),
                                 ["response_id", "request_id", "category_id", "page", "fetched_at", "body"])


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed replies per status code: counts, requests and categories affected, first and last time."""
    failed = rp.failed_replies(catalog_responses(spark, tables_dir),
                               ["response_id", "request_id", "category_id", "status_code", "fetched_at"])
    return failed.groupBy("status_code").agg(
        F.count("*").alias("replies"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("category_id").alias("categories"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def unnest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product object of a successful reply, the eight fields as raw text."""
    return rp.reply_products(catalog_responses(spark, tables_dir), ["response_id"])


def normalize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product object typed onto the listing shape with the ingest defaults."""
    products = rp.reply_products(catalog_responses(spark, tables_dir), ["response_id", "category_id", "fetched_at"])
    return rp.normalize_products(products).select(
        "response_id", "position", "category_id", "fetched_at", *LISTING_FIELDS)


def parse_sales_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sales text mapped to units under the default and the literal rule."""
    texts = unnest_products(spark, tables_dir).select(F.col("sales_volume").alias("sales_text"))
    texts = texts.filter(F.col("sales_text").isNotNull()).distinct()
    return texts.select("sales_text", fx.sales_units(F.col("sales_text")).alias("units"),
                        fx.sales_units_literal(F.col("sales_text")).alias("units_literal"))


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct money text of the three money fields mapped to a dollar amount."""
    products = unnest_products(spark, tables_dir)
    texts = products.select(F.explode(F.array(*[F.col(c) for c in MONEY_FIELDS])).alias("money_text"))
    texts = texts.filter(F.col("money_text").isNotNull()).distinct()
    return texts.select("money_text", fx.money_amount(F.col("money_text")).alias("amount"))


def numeric_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and offer count of every product object, 0 when missing or unreadable."""
    products = unnest_products(spark, tables_dir)
    return products.select("response_id", "position",
                           fx.numeric_default(F.col("product_star_rating")).alias("rating"),
                           fx.whole_default(F.col("product_num_offers"), "int").alias("offers"))


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

def latest_listings(responses: DataFrame) -> DataFrame:
    """Listings table from raw replies: per product its latest typed observation."""
    products = rp.reply_products(responses, ["response_id", "page", "fetched_at"])
    typed = rp.normalize_products(products)
    return rp.latest_observations(typed, TYPED_FIELDS + ["fetched_at"])


def run_ingest(responses: DataFrame, out_uri: str) -> dict:
    """The ingest job: listings, failures and quarantine tables written below ``out_uri``.

    Every reply body is parsed once: the de-duplicated replies are
    checkpointed with their parsed product array (the body kept only where it
    did not parse), and the three outputs and the missing-key count all read
    that checkpoint. Returns the written locations and the number of products
    dropped for lacking a product key.
    """
    uri = out_uri.rstrip("/")
    replies = rp.unique_replies(responses, ["response_id", "request_id", "category_id", "page", "status_code",
                                            "fetched_at", "body"])
    is_ok = F.col("status_code") == rp.OK
    parsed = replies.withColumn("_products", F.when(is_ok, rp.products_array(F.col("body"))))
    parsed = materialize(parsed.withColumn("body", F.when(is_ok & F.col("_products").isNull(), F.col("body"))))
    failures = parsed.filter(~is_ok).select(
        "response_id", "request_id", "category_id", "page", "status_code", "fetched_at")
    ok = parsed.filter(is_ok)
    quarantine = ok.filter(F.col("_products").isNull()).drop("_products")
    products = ok.select("response_id", "page", "fetched_at",
                         F.posexplode("_products").alias("position", "_p")).filter(F.col("_p").isNotNull())
    products = products.select("response_id", "page", "fetched_at", F.col("position").cast("int").alias("position"),
                               *[F.col(f"_p.{c}").alias(c) for c in LISTING_FIELDS])
    listings = rp.latest_observations(rp.normalize_products(products), TYPED_FIELDS + ["fetched_at"])
    dropped = products.filter(fx.is_blank(F.col("asin"))).count()
    listings.write.parquet(f"{uri}/listings")
    failures.write.parquet(f"{uri}/failures")
    quarantine.write.parquet(f"{uri}/quarantine")
    return {"listings": f"{uri}/listings", "failures": f"{uri}/failures", "quarantine": f"{uri}/quarantine",
            "products_without_asin": dropped}


def ingest_catalog_responses(spark: SparkSession, tables_dir: str, out_uri: str | None = None) -> DataFrame:
    """Run the ingest job and return the listings table as written."""
    target = out_uri or new_work_dir(spark, "ingest")
    written = run_ingest(catalog_responses(spark, tables_dir), target)
    return spark.read.parquet(written["listings"]).select("asin", *TYPED_FIELDS, "fetched_at")


# ---------------------------------------------------------------------------
# Requests and retries
# ---------------------------------------------------------------------------

def _matched_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = rp.unique_replies(catalog_responses(spark, tables_dir),
                                ["response_id", "request_id", "status_code", "fetched_at"])
    return replies.filter(F.col("request_id").isNotNull())


def retry_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with no successful reply, with their ``attempts`` and ``_last`` reply."""
    per_request = _matched_replies(spark, tables_dir).groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.max((F.col("status_code") == rp.OK).cast("int")).alias("_ok"),
        F.max(F.struct("fetched_at", "response_id", "status_code")).alias("_last"),
    )
    requests = catalog_requests(spark, tables_dir)
    return requests.join(per_request, "request_id", "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)


def unfetched_requests(spark: SparkSession, tables_dir: str, backlog_uri: str | None = None) -> DataFrame:
    """Requests with no successful reply, with their attempts and last outcome: the retry backlog.

    The backlog is also written to the new folder ``backlog_uri`` in the request
    table's own shape, as the input of the next fetch run.
    """
    backlog = materialize(retry_backlog(spark, tables_dir))
    (backlog.select(*catalog_requests(spark, tables_dir).columns)
     .write.parquet(backlog_uri or new_work_dir(spark, "retry-backlog")))
    return backlog.select("request_id", "category_id", "page", "country",
                          F.coalesce(F.col("attempts"), F.lit(0).cast("bigint")).alias("attempts"),
                          F.col("_last.status_code").alias("last_status"),
                          F.col("_last.fetched_at").alias("last_fetched_at"))


def fetch_latency_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from request to first successful reply, per request category: count, median, p95, max."""
    first_ok = (_matched_replies(spark, tables_dir).filter(F.col("status_code") == rp.OK)
                .groupBy("request_id").agg(F.min("fetched_at").alias("_first")))
    requests = catalog_requests(spark, tables_dir).select("request_id", "category_id", "requested_at")
    latency = materialize(requests.join(first_ok, "request_id").select(
        "category_id", _seconds_between(F.col("requested_at"), F.col("_first")).alias("latency_s")))
    basic = latency.groupBy("category_id").agg(F.count("*").alias("requests"), F.max("latency_s").alias("max_s"))
    pct = exact_percentiles(latency, ["category_id"], "latency_s", {"median_s": 0.5, "p95_s": 0.95})
    return basic.join(pct.drop("n"), basic["category_id"].eqNullSafe(pct["category_id"])).select(
        basic["category_id"], "requests", "median_s", "p95_s", "max_s")


# ---------------------------------------------------------------------------
# Sightings
# ---------------------------------------------------------------------------

def sightings(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Product objects with a non-blank key in valid successful replies, one copy per reply."""
    return rp.reply_products(responses, keep).filter(~fx.is_blank(F.col("asin")))


def product_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best page and position per product, category and day in relevance-sorted pages."""
    relevance = catalog_requests(spark, tables_dir).filter(F.col("sort_by") == "RELEVANCE").select("request_id")
    replies = catalog_responses(spark, tables_dir).join(relevance, "request_id", "left_semi")
    seen = sightings(replies, ["response_id", "category_id", "page", "fetched_at"])
    per_day = seen.groupBy("asin", "category_id", F.to_date("fetched_at").alias("day")).agg(
        F.min(F.struct("page", "position")).alias("_best"), F.count("*").alias("sightings"))
    return per_day.select("asin", "category_id", "day", F.col("_best.page").alias("best_page"),
                          F.col("_best.position").alias("best_position"), "sightings")


def most_seen_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most sightings across all replies (a top-k report)."""
    seen = sightings(catalog_responses(spark, tables_dir), ["response_id"])
    counts = seen.groupBy("asin").agg(F.count("*").alias("sightings"),
                                      F.count_distinct("response_id").alias("replies"))
    top = counts.orderBy(F.col("sightings").desc(), F.col("asin").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("sightings").desc(), F.col("asin").asc())).cast("int"))
    return ranked.select("rank", "asin", "sightings", "replies")


def price_changes(observations: DataFrame, bucket: str = "hour") -> DataFrame:
    """Observations whose price differs from the same product's previous one, in time order.

    A product seen on most pages would put all its sightings in one task if
    the ordering ran over the whole product. Instead the order is split into
    time buckets: the previous price is found inside each (product, bucket),
    and the first row of a bucket takes the last price of the product's
    previous non-empty bucket from a small per-bucket summary.
    """
    order = ["fetched_at", "response_id", "position"]
    obs = observations.withColumn("_b", F.date_trunc(bucket, F.col("fetched_at").cast("timestamp")))
    w = Window.partitionBy("asin", "_b").orderBy(*order)
    obs = obs.withColumns({"_prev": F.lag("price").over(w), "_rn": F.row_number().over(w)})
    last = observations.withColumn("_b", F.date_trunc(bucket, F.col("fetched_at").cast("timestamp"))).groupBy(
        "asin", "_b").agg(F.max(F.struct(*order, "price")).alias("_last"))
    last = last.withColumn("_prev_bucket_price", F.lag(F.col("_last.price")).over(
        Window.partitionBy("asin").orderBy("_b"))).select("asin", "_b", "_prev_bucket_price")
    joined = obs.join(last, ["asin", "_b"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_bucket_price")).otherwise(F.col("_prev"))
    changed = joined.withColumn("old_price", prev).filter(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    return changed.drop("_b", "_prev", "_rn", "_prev_bucket_price")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change of every product seen in replies, with the change in percent."""
    seen = sightings(catalog_responses(spark, tables_dir), ["response_id", "fetched_at"])
    # The previous price and the summary per time bucket both read the sightings: parse the bodies once.
    obs = materialize(seen.select("asin", "fetched_at", "response_id", "position",
                                  fx.money_amount(F.col("product_price")).alias("price")))
    changes = price_changes(obs)
    return changes.select(
        "asin", "fetched_at", "response_id", "position", "old_price", F.col("price").alias("new_price"),
        F.when(F.col("old_price") != 0, (F.col("price") - F.col("old_price")) / F.col("old_price") * F.lit(100.0))
        .alias("change_pct"))


def product_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the least-squares slope of log sales on log price over its sightings."""
    products = rp.normalize_products(rp.reply_products(catalog_responses(spark, tables_dir),
                                                       ["response_id", "category_id", "fetched_at"]))
    seen = products.filter(~fx.is_blank(F.col("asin")) & (F.col("product_price") > 0) & (F.col("sales_volume") > 0))
    x, y = F.ln("product_price"), F.ln("sales_volume")
    fitted = seen.groupBy("asin").agg(
        F.max_by("category_id", F.struct("fetched_at", "response_id")).alias("category_id"), F.count("*").alias("sightings"),
        F.count_distinct("product_price").alias("prices"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("level"))
    several = F.col("prices") > 1
    return fitted.select("asin", "category_id", "sightings", "prices", F.when(several, F.col("slope")).alias("elasticity"),
                         F.when(several, F.col("level")).alias("intercept"))
