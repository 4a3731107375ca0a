"""Jobs over what was sold and what it cost: demand per week, margins earned, and prices chosen from both.

A sale sent twice counts once. Sales of a product are summed per day or week
before anything else is looked up for them, so a product with a large share of
all sales is a few rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.operators import modeling as md
from pricewise.operators import optimize as opt
from pricewise.operators.diagnostics import regression_errors
from pricewise.operators.listings import current_listings, current_rows, keyed_rows, type_numbers
from pricewise.plans.modeling import model_price_search
from pricewise.schema import DEMAND_FEATURES
from pricewise.session import materialize, new_work_dir
from pricewise.sources.tables import listing_rows, read_table

LISTING_ORDER = ["captured_at", "source_file", "line_no"]
KNOWN_FIELDS = ["category_id", "product_price", "product_original_price", "product_minimum_offer_price", "product_star_rating",
                "sales_volume", "product_num_offers"]


def week_of(time: Column) -> Column:
    """The Monday on or before a moment."""
    return F.to_date(F.date_trunc("week", time))


def unique_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_sales").distinct()


# ---------------------------------------------------------------------------
# Unit costs
# ---------------------------------------------------------------------------

def usable_cost(cost: Column) -> Column:
    """A unit cost, NULL unless it is positive."""
    return F.when(cost > 0, cost)


def cost_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit costs with the time in which they hold: ``asin, valid_from, valid_to, unit_cost``; NULL ends are open.

    Of costs that begin together, the one with the greatest id holds. An unusable
    cost makes the product's cost unknown until the next one.
    """
    costs = (read_table(spark, tables_dir, "product_costs").filter("asin IS NOT NULL AND valid_from IS NOT NULL")
             .groupBy("asin", "valid_from").agg(F.max(F.struct("cost_id", "unit_cost"))["unit_cost"].alias("unit_cost")))
    ends = F.lead("valid_from").over(Window.partitionBy("asin").orderBy("valid_from"))
    return costs.select("asin", "valid_from", ends.alias("valid_to"), usable_cost(F.col("unit_cost")).alias("unit_cost"))


def with_cost_at(df: DataFrame, time: str, costs: DataFrame) -> DataFrame:
    """Add the ``unit_cost`` in force at ``time``, NULL if unknown."""
    costs = costs.withColumnRenamed("asin", "_asin")
    in_force = (F.col("valid_from") <= F.col(time)) & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    return df.join(costs, (F.col("asin") == F.col("_asin")) & in_force, "left").drop("_asin", "valid_from", "valid_to")


def realized_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and profit per category and week, each sale charged with the unit cost in force when it was sold."""
    sales = with_cost_at(unique_sales(spark, tables_dir), "sold_at", cost_periods(spark, tables_dir))
    revenue = F.col("units") * F.col("unit_price")
    costed = F.col("unit_cost").isNotNull()
    per_product = sales.groupBy("asin", week_of(F.col("sold_at")).alias("week_start")).agg(
        F.sum("units").alias("units"), F.sum(revenue).alias("revenue"), F.sum(F.when(costed, revenue)).alias("costed_revenue"),
        F.sum(F.col("units") * (F.col("unit_price") - F.col("unit_cost"))).alias("profit"))
    categories = current_rows(listing_rows(spark, tables_dir), ["category_id"]).select("asin", "category_id")
    sums = per_product.join(categories, "asin", "left").groupBy("category_id", "week_start").agg(
        F.sum("units").alias("units"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("revenue", "costed_revenue", "profit")])
    return sums.withColumn("margin_percentage", F.when(
        F.col("costed_revenue") >= 0.01, F.col("profit") / F.col("costed_revenue") * 100))


# ---------------------------------------------------------------------------
# Demand
# ---------------------------------------------------------------------------

def observed_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product and week, beside the product's listing as it was known when the week began.

    A product has a row for each week with a sale, and for each week of the sales
    table after its first listing, with 0 units if none were sold.
    """
    sales = unique_sales(spark, tables_dir)
    span = sales.agg(F.to_date(F.min("sold_at")).alias("first_day"), F.to_date(F.max("sold_at")).alias("last_day"))
    span = F.broadcast(span.withColumns({"first_week": week_of(F.col("first_day")), "last_week": week_of(F.col("last_day"))}))
    sold = keyed_rows(sales).groupBy("asin", week_of(F.col("sold_at")).alias("week_start")).agg(F.sum("units").alias("units"))
    # A listing is known from the next week on; of those that become known together, the latest counts.
    lines = keyed_rows(listing_rows(spark, tables_dir)).crossJoin(span.select("first_week", "last_week"))
    known_from = F.greatest(F.date_add(week_of(F.col("captured_at")), 7), F.col("first_week"))
    known = (lines.withColumn("week_start", known_from).filter(F.col("week_start") <= F.col("last_week"))
             .groupBy("asin", "week_start", "last_week").agg(F.max(F.struct(*LISTING_ORDER, *KNOWN_FIELDS)).alias("listing")))
    known = known.select("asin", "week_start", "last_week", *[F.col(f"listing.{c}").alias(c) for c in KNOWN_FIELDS],
                         F.lead("week_start").over(Window.partitionBy("asin").orderBy("week_start")).alias("next"))
    until = F.coalesce(F.date_sub("next", 7), "last_week")
    later = F.explode(F.sequence(F.lit(0), F.date_diff(until, "week_start"), F.lit(7)))
    weekly = known.withColumn("later", later).select("asin", F.date_add("week_start", F.col("later")).alias("week_start"), *KNOWN_FIELDS)
    rows = type_numbers(weekly.join(sold, ["asin", "week_start"], "full").select(
        "asin", "week_start", F.coalesce("units", F.lit(0).cast("bigint")).alias("units"), *KNOWN_FIELDS))
    days = F.date_diff(F.least(F.date_add("week_start", 6), "last_day"), F.greatest("week_start", "first_day")) + 1
    return rows.crossJoin(span).select("asin", "week_start", "units", days.alias("days"), *KNOWN_FIELDS)


def daily_demand_frame(observed: DataFrame) -> DataFrame:
    """Demand-model examples from observed weeks with a listing: the features, and units a day as ``label``, at least 0."""
    frame = md.feature_frame(observed.filter("category_id IS NOT NULL"), "demand", keep=["week_start", "units", "days"])
    return frame.withColumn("label", F.greatest(F.col("units") / F.col("days"), F.lit(0.0))).drop("units", "days")


def fit_daily_demand(frame: DataFrame) -> md.FittedRegressor:
    """The boosted demand model on weekly examples; a product's weeks with the same listing values are one weighted example."""
    return md.fit_regressor(frame, DEMAND_FEATURES, md.boosted_trees(), merge=True)


def actual_profit_optimization(spark: SparkSession, tables_dir: str, out_uri: str | None = None) -> DataFrame:
    """The most profitable grid price for every current listing, from its real unit cost and from demand learned on actual sales.

    Writes, below ``out_uri``: the demand model, its MAE and RMSE over the test
    split in units a day, and the recommendation table, which is returned as written.
    """
    uri = out_uri or new_work_dir(spark, "profit-optimization")
    frame = materialize(daily_demand_frame(observed_demand(spark, tables_dir)))
    fitted = fit_daily_demand(frame)
    fitted.save(f"{uri}/demand_model")
    tested = fitted.transform(frame.filter("split = 'test'")).withColumnRenamed("label", "actual")
    regression_errors(tested).write.parquet(f"{uri}/demand_metrics")

    latest = cost_periods(spark, tables_dir).filter("valid_to IS NULL").select("asin", "unit_cost")
    bounded = opt.with_bounds(current_listings(listing_rows(spark, tables_dir))).join(latest, "asin", "left")
    status = F.when((F.col("status") == opt.STATUS_OK) & F.col("unit_cost").isNull(), "no_cost").otherwise(F.col("status"))
    listings = materialize(bounded.withColumn("status", status))
    found = model_price_search(listings.filter(F.col("status") == opt.STATUS_OK).drop("lo", "hi", "status"), fitted, cost="unit_cost")
    (listings.select("asin", "status", F.col(opt.PRICE).alias("current_price"), "unit_cost").join(found.select(
        "asin", "optimal_price", "price_change_percentage", F.col("current_profit").alias("current_profit_estimate"),
        F.col("optimal_profit").alias("optimal_profit_estimate"), "profit_improvement_percentage", "projected_sales"), "asin", "left")
     .write.parquet(f"{uri}/recommendations"))
    return spark.read.parquet(f"{uri}/recommendations")


def demand_backtest(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Errors of forecasting each of the last ``weeks`` weeks from the weeks before it, beside repeating the week before."""
    observed = materialize(observed_demand(spark, tables_dir))
    label = F.greatest(F.col("units") / F.col("days"), F.lit(0.0))
    before = observed.select("asin", F.date_add("week_start", 7).alias("week_start"), label.alias("naive"))
    frame = materialize(daily_demand_frame(observed).join(before, ["asin", "week_start"], "left").fillna(0.0, ["naive"]))

    def replay(week):
        train, test = frame.filter(F.col("week_start") < F.lit(week)), frame.filter(F.col("week_start") == F.lit(week))
        n_train, n_test = train.count(), test.count()
        if not (n_train and n_test):
            return []
        fitted = fit_daily_demand(train.withColumn("split", F.lit("train")))
        scored = fitted.transform(test).withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
        model, naive = (regression_errors(scored, actual="label", prediction=c).first() for c in ("prediction", "naive"))
        return [(week, n_train, n_test, model["mae"], model["rmse"], naive["mae"], naive["rmse"])]

    # The replayed weeks are a few dates.
    last = observed.select("week_start").distinct().orderBy(F.desc("week_start")).limit(weeks).collect()
    rows = sum(md.side_by_side(spark, [partial(replay, week) for (week,) in last], frame.count()), [])
    return spark.createDataFrame(rows, "week_start date, n_train bigint, n_test bigint, mae double, rmse double, "
                                       "naive_mae double, naive_rmse double")


# ---------------------------------------------------------------------------
# Price changes
# ---------------------------------------------------------------------------

def price_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and profit per day before and after every change of a product's published price.

    A price holds from the date on which it was first published up to the next
    change. Only dates within the sales table count.
    """
    lines = type_numbers(keyed_rows(listing_rows(spark, tables_dir)).select("asin", *LISTING_ORDER, opt.PRICE)).filter(F.col(opt.PRICE) > 0)
    daily = lines.groupBy("asin", F.to_date("captured_at").alias("date")).agg(
        F.max(F.struct(*LISTING_ORDER, opt.PRICE))[opt.PRICE].alias("price"))
    in_order = Window.partitionBy("asin").orderBy("date")
    starts = (daily.withColumn("old_price", F.lag("price").over(in_order))
              .filter(F.col("old_price").isNull() | (F.col("old_price") != F.col("price"))))

    sales = unique_sales(spark, tables_dir)
    limits = F.broadcast(sales.agg(F.to_date(F.min("sold_at")).alias("first_day"), F.to_date(F.max("sold_at")).alias("last_day")))
    sold = keyed_rows(sales).groupBy("asin", F.to_date("sold_at").alias("date")).agg(F.sum("units").alias("units"))
    # Each day with sales belongs to the last price that began on or before it.
    days = starts.select("asin", "date", F.col("date").alias("start"), F.lit(0).cast("bigint").alias("units")).unionByName(
        sold.withColumn("start", F.lit(None).cast("date")))
    days = days.withColumn("start", F.max("start").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    units = days.filter("start IS NOT NULL").groupBy("asin", F.col("start").alias("date")).agg(F.sum("units").alias("units"))

    spans = starts.join(units, ["asin", "date"]).crossJoin(limits).withColumn("next", F.lead("date").over(in_order))
    last = F.least(F.coalesce(F.date_sub("next", 1), "last_day"), "last_day")
    length = F.date_diff(last, F.greatest("date", "first_day")) + 1
    spans = spans.withColumn("after", F.when(length > 0, F.col("units") / length)).withColumn("before", F.lag("after").over(in_order))
    changes = spans.filter("old_price IS NOT NULL").withColumn("moment", F.col("date").cast("timestamp_ntz"))
    costed = with_cost_at(changes, "moment", cost_periods(spark, tables_dir))
    return costed.select(
        "asin", F.col("date").alias("changed_on"), "old_price", F.col("price").alias("new_price"), "unit_cost",
        F.col("before").alias("units_per_day_before"), F.col("after").alias("units_per_day_after"),
        (F.col("before") * (F.col("old_price") - F.col("unit_cost"))).alias("profit_per_day_before"),
        (F.col("after") * (F.col("price") - F.col("unit_cost"))).alias("profit_per_day_after"))
