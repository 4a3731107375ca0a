"""Planning the next fetch run, and comparing what was fetched with what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import functions as fx
from pricewise.operators.listings import current_listings
from pricewise.operators.numbering import numbered
from pricewise.plans.listings import stale_listings
from pricewise.plans.replies import latest_listings, retry_backlog, sightings
from pricewise.session import new_work_dir
from pricewise.sources.catalog import REQUEST_PARAMETERS
from pricewise.sources.tables import catalog_requests, catalog_responses, listing_rows

#: The first page of a category, for products that no known request has shown.
FIRST_PAGE = {"page": "1", "country": "US", "sort_by": "RELEVANCE", "product_condition": "ALL", "is_prime": "false",
              "deals_and_discounts": "NONE"}


def cleaned_parameters(requests: DataFrame) -> DataFrame:
    """Request parameters without outer white space, and page numbers without leading zeros."""
    clean = {name: fx.trim_space(F.col(name)) for name in REQUEST_PARAMETERS}
    return requests.withColumns(clean | {"page": F.regexp_replace(clean["page"], r"^0+(?=\d+$)", "")})


def next_fetch_plan(spark: SparkSession, tables_dir: str, plan_uri: str | None = None) -> DataFrame:
    """The requests of the next fetch run: first those that refresh most stale products, then failed ones.

    A stale product is looked for where it was last seen, or else on the first
    page of its category. The plan is also written to the new folder
    ``plan_uri`` as a request table, with the priority as ``request_id``.
    """
    requests = catalog_requests(spark, tables_dir).select("request_id", *REQUEST_PARAMETERS)
    stale = stale_listings(spark, tables_dir).select("asin", F.col("category_id").alias("_category"))
    seen = sightings(catalog_responses(spark, tables_dir), ["response_id", "request_id", "fetched_at"])
    last_seen = (seen.join(stale.select("asin"), "asin", "left_semi").groupBy("asin")
                 .agg(F.max(F.struct("fetched_at", "response_id", "request_id"))["request_id"].alias("request_id")))
    wanted = stale.join(last_seen, "asin", "left").join(requests.withColumn("_known", F.lit(True)), "request_id", "left")
    first_page = {name: F.when(F.col("_known"), F.col(name)).otherwise(F.lit(value)) for name, value in FIRST_PAGE.items()}
    wanted = wanted.withColumns(first_page | {"category_id": F.when(F.col("_known"), F.col("category_id")).otherwise(F.col("_category"))})
    needed = [df.select(*REQUEST_PARAMETERS, F.lit(products).alias("stale"), F.lit(1 - products).alias("failed"))
              for df, products in ((wanted, 1), (retry_backlog(spark, tables_dir), 0))]
    plan = cleaned_parameters(needed[0].unionByName(needed[1])).groupBy(*REQUEST_PARAMETERS).agg(
        F.sum("stale").alias("stale_products"), F.sum("failed").alias("failed_requests"))
    uri = plan_uri or new_work_dir(spark, "fetch-plan")
    order = [F.desc("stale_products"), F.desc("failed_requests"), *[F.asc_nulls_first(name) for name in REQUEST_PARAMETERS]]
    ranked = numbered(plan, order, "priority")
    ranked.withColumn("request_id", F.col("priority")).write.parquet(uri)
    return spark.read.parquet(uri).select("priority", *REQUEST_PARAMETERS, "stale_products", "failed_requests")


def publication_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product fetched or published, and whether its published price is missing, unseen or outdated."""
    fetched = latest_listings(catalog_responses(spark, tables_dir)).select(
        "asin", F.col("product_price").alias("fetched_price"), "fetched_at", F.lit(True).alias("_fetched"))
    published = current_listings(listing_rows(spark, tables_dir), ["captured_at"]).select(
        "asin", F.col("product_price").alias("published_price"), "captured_at", F.lit(True).alias("_published"))
    price_moved = F.coalesce("fetched_price", F.lit(0.0)) != F.coalesce("published_price", F.lit(0.0))
    status = (F.when(F.col("_published").isNull(), "unpublished").when(F.col("_fetched").isNull(), "unseen")
              .when((F.col("fetched_at") > F.col("captured_at")) & price_moved, "outdated").otherwise("current"))
    return fetched.join(published, "asin", "full").select(
        "asin", status.alias("status"), "fetched_price", "published_price", "fetched_at", "captured_at")
