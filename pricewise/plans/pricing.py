"""Price-search jobs under the linear discount demand.

Demand is fitted once as a least-squares line of sales on the current
discount over all eligible listings (one global aggregate), rounded to four
places, and every eligible listing is then searched over 30 candidate prices.
The search runs inside each listing's row, so after the current-listing
aggregate these jobs add no shuffle whatever the catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions import decode_entities, round_half_away
from pricewise.operators import optimize as opt
from pricewise.operators.listings import current_listings, keyed_rows, typed_lines
from pricewise.session import materialize
from pricewise.sources.tables import catalog_categories, listing_rows

RECOMMENDATION_COLUMNS = [
    "current_price",
    "optimal_price",
    "price_change_percentage",
    "current_profit_estimate",
    "optimal_profit_estimate",
    "profit_improvement_percentage",
    "projected_sales",
]


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(listing_rows(spark, tables_dir))


def _current_for_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current listings, checkpointed: the demand fit and the search both read them."""
    return materialize(_current(spark, tables_dir))


def _searched(spark: SparkSession, tables_dir: str, policy: opt.PricePolicy = opt.DEFAULT_POLICY):
    ok = opt.eligible(_current_for_fit(spark, tables_dir), policy)
    demand = opt.fit_linear_demand(ok)
    return opt.search_in_row(ok, demand, policy), demand


def unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assumed unit cost of every current listing with a known list price."""
    cur = _current(spark, tables_dir).filter(F.col(opt.LIST).isNotNull())
    return cur.select("asin", F.col(opt.LIST).alias("list_price"),
                      opt.unit_cost(F.col(opt.LIST)).alias("cost"))


def price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search range and eligibility status of every current listing."""
    return opt.with_bounds(_current(spark, tables_dir)).select("asin", "status", "lo", "hi")


def optimization_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings per eligibility status and their share of the catalog."""
    counts = opt.with_bounds(_current(spark, tables_dir)).groupBy("status").agg(F.count("*").alias("listings"))
    total = counts.agg(F.sum("listings").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
                  .select("status", "listings", (F.col("listings") / F.col("total")).alias("share")))


def price_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty candidate prices per eligible listing, one row per step."""
    ok = opt.eligible(_current(spark, tables_dir))
    return opt.explode_grid(ok).select("asin", F.col("step").cast("int").alias("step"), "candidate_price")


def what_if_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-dependent features recomputed at every candidate price; the others held fixed."""
    ok = opt.eligible(_current(spark, tables_dir))
    grid = opt.explode_grid(ok)
    p = F.col("candidate_price")
    return grid.select(
        "asin", F.col("step").cast("int").alias("step"), "candidate_price",
        opt.discount_at(p, F.col(opt.LIST)).alias("discount_percentage"),
        opt.competitiveness_at(p, F.col(opt.MIN_OFFER)).alias("price_competitiveness"),
        F.try_divide(F.col("product_num_offers").cast("double"), F.col(opt.MIN_OFFER) + 1.0).alias("offer_intensity"),
        (F.col("product_star_rating") * F.col("sales_volume").cast("double")).alias("weighted_rating"),
    )


def _scored_grid(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, opt.LinearDemand]:
    ok = opt.eligible(_current_for_fit(spark, tables_dir))
    demand = opt.fit_linear_demand(ok)
    grid = opt.explode_grid(ok)
    sales = demand.at(F.col("candidate_price"), F.col(opt.LIST))
    grid = grid.withColumn("projected_sales", sales)
    grid = grid.withColumn("profit", (F.col("candidate_price") - opt.unit_cost(F.col(opt.LIST))) * F.col("projected_sales"))
    return grid, demand


def projected_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected unit sales at every candidate price, with the rounded demand coefficients."""
    grid, demand = _scored_grid(spark, tables_dir)
    return grid.select("asin", F.col("step").cast("int").alias("step"), "candidate_price", "projected_sales",
                       F.lit(demand.intercept).alias("a"), F.lit(demand.slope).alias("b"))


def estimate_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated profit at every candidate price after the assumed unit cost."""
    grid, _ = _scored_grid(spark, tables_dir)
    return grid.select("asin", F.col("step").cast("int").alias("step"), "candidate_price", "projected_sales", "profit")


def current_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit at the current price: exactly, and by matching a grid step within one cent."""
    searched, _ = _searched(spark, tables_dir)
    return searched.select("asin", F.col(opt.PRICE).alias("current_price"),
                           F.col("current_profit").alias("profit_exact"),
                           F.col("grid_profit").alias("profit_grid"))


def optimal_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most profitable candidate of every eligible listing (earliest step on ties)."""
    searched, _ = _searched(spark, tables_dir)
    return searched.select("asin", "best_step", "optimal_price", "projected_sales", "optimal_profit")


def profit_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best candidate against the current price: price change and profit improvement in percent."""
    searched, _ = _searched(spark, tables_dir)
    return searched.select("asin", "price_change_percentage", "current_profit", "optimal_profit",
                           "profit_improvement_percentage")


def price_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, profit and sales over the 30 steps of every eligible listing."""
    searched, _ = _searched(spark, tables_dir)
    return searched.select("asin", "prices", "profits", "sales",
                           F.col(opt.PRICE).alias("current_price"), "optimal_price")


def linear_demand_price_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit-maximising price for every current listing under the linear discount demand.

    The search projection runs on every row and its results are kept only
    where the status is ``ok``; other listings keep NULL recommendations. One
    pass, no union and no join.
    """
    cur = opt.with_bounds(_current_for_fit(spark, tables_dir))
    demand = opt.fit_linear_demand(cur.filter(F.col("status") == opt.STATUS_OK))
    searched = opt.search_in_row(cur, demand)
    ok = F.col("status") == opt.STATUS_OK
    rec = {
        "current_price": F.col(opt.PRICE),
        "optimal_price": F.col("optimal_price"),
        "price_change_percentage": F.col("price_change_percentage"),
        "current_profit_estimate": F.col("current_profit"),
        "optimal_profit_estimate": F.col("optimal_profit"),
        "profit_improvement_percentage": F.col("profit_improvement_percentage"),
        "projected_sales": F.col("projected_sales"),
    }
    return searched.select("asin", "status", *[F.when(ok, v).alias(k) for k, v in rec.items()])


def segment_price_optimization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit-maximising price for every current listing from the price elasticity of its category.

    Elasticities come from products whose published price changed. Listings in
    categories without such products, or without sales, get no recommendation.
    """
    lines = typed_lines(keyed_rows(listing_rows(spark, tables_dir)), ["category_id"])
    elasticity = opt.fit_elasticity(lines.filter((F.col(opt.PRICE) > 0) & (F.col("sales_volume") > 0)), "category_id")
    # One row per category, a table that does not grow with the listings.
    cur = opt.with_bounds(_current(spark, tables_dir)).join(F.broadcast(elasticity), "category_id", "left")
    sales = F.col("sales_volume").cast("double")
    known = F.coalesce(F.col("elasticity").isNotNull() & (sales > 0), F.lit(False))
    cur = cur.withColumn("status", F.when((F.col("status") == opt.STATUS_OK) & ~known, "no_demand").otherwise(F.col("status")))
    searched = opt.search_in_row(cur, opt.PowerDemand(sales, F.col(opt.PRICE), F.col("elasticity")))
    found = {"current_profit_estimate": "current_profit", "optimal_profit_estimate": "optimal_profit"}
    return searched.select(
        "asin", "status", "category_id", "elasticity", F.col(opt.PRICE).alias("current_price"),
        *[F.when(F.col("status") == opt.STATUS_OK, F.col(found.get(c, c))).alias(c) for c in RECOMMENDATION_COLUMNS[1:]])


def recommendation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines for eligible listings: short decoded title, rounded prices, percentages and units."""
    searched, _ = _searched(spark, tables_dir)
    title = F.coalesce(decode_entities(F.col("product_title")), F.lit("Unknown Product"))
    return searched.select(
        "asin",
        F.concat(F.substring(title, 1, 50), F.lit("...")).alias("title_label"),
        round_half_away(F.col(opt.PRICE), 2).alias("current_price"),
        round_half_away(F.col("optimal_price"), 2).alias("recommended_price"),
        round_half_away(F.col("price_change_percentage"), 1).alias("price_change_pct"),
        round_half_away(F.col("profit_improvement_percentage"), 1).alias("profit_increase_pct"),
        round_half_away(F.col("projected_sales"), 0).cast("bigint").alias("projected_units"),
    )


def price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and recommended price per eligible listing, long form, for a grouped bar chart."""
    searched, _ = _searched(spark, tables_dir)
    label = F.concat(F.substring(F.coalesce(F.col("product_title"), F.lit("Unknown Product")), 1, 20), F.lit("..."))
    wide = searched.select("asin", label.alias("label"),
                           F.col(opt.PRICE).alias("current"), F.col("optimal_price").alias("optimal"))
    return wide.unpivot(["asin", "label"], ["current", "optimal"], "series", "price").select(
        "asin", "series", "label", "price")


def category_uplift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended price changes and profit gains per category, with its department."""
    searched, _ = _searched(spark, tables_dir)
    per_cat = searched.groupBy("category_id").agg(
        F.count("*").alias("ok_listings"),
        F.avg("price_change_percentage").alias("mean_price_change_pct"),
        F.sum(F.col("optimal_profit") - F.col("current_profit")).alias("total_gain"),
        F.count(F.when(F.col("optimal_price") > F.col(opt.PRICE), 1)).alias("raised"),
    )
    cats = catalog_categories(spark, tables_dir)
    parents = cats.select(F.col("category_id").alias("parent_category_id"), F.col("category_name").alias("department"))
    named = cats.join(parents, "parent_category_id", "left").select("category_id", "category_name", "department")
    # The category table is a fixed-size dimension (tens of rows): broadcast it.
    return per_cat.join(F.broadcast(named), "category_id", "left").select(
        "category_id", "category_name", "department", "ok_listings", "mean_price_change_pct", "total_gain", "raised")


def demand_slope_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of sales on discount, fitted separately per category."""
    ok = opt.eligible(_current(spark, tables_dir)).filter(F.col("sales_volume").isNotNull())
    disc = opt.discount_at(F.col(opt.PRICE), F.col(opt.LIST))
    sales = F.col("sales_volume").cast("double")
    fitted = ok.groupBy("category_id").agg(
        F.count("*").alias("n"),
        F.regr_intercept(sales, disc).alias("intercept"),
        F.regr_slope(sales, disc).alias("slope"),
        F.avg(sales).alias("_mean"),
    ).filter(F.col("n") >= 2)
    return fitted.select("category_id", "n",
                         F.coalesce(F.col("intercept"), F.col("_mean")).alias("intercept"), "slope")
