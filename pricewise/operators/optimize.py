"""Price optimization: bounds, candidate grid, demand, profit and the best candidate.

Every product is searched independently over a grid of candidate prices
between its bounds. Two forms are provided:

- *in-row*: when demand is a closed-form expression (the linear discount
  demand), the whole grid lives in array columns of the product's own row, so
  the search is a single projection with no explode and no shuffle;
- *exploded*: when demand comes from a fitted model, the grid is exploded to
  one row per candidate, scored by one ``transform`` and folded back per
  product with one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import round_half_away

PRICE = "product_price"
LIST = "product_original_price"
MIN_OFFER = "product_minimum_offer_price"

STATUS_OK = "ok"
STATUSES = ("no_price", "no_list_price", "empty_range", STATUS_OK)


@dataclass(frozen=True)
class PricePolicy:
    """Search and cost rules. Defaults: cost 60% of list, range 60%-130% of price within 40%-120% of list, 30 steps."""

    floor_of_price: float = 0.6
    floor_of_list: float = 0.4
    cap_of_price: float = 1.3
    cap_of_list: float = 1.2
    cost_of_list: float = 0.6
    steps: int = 30
    baseline_tolerance: float = 0.01


DEFAULT_POLICY = PricePolicy()


def unit_cost(list_price: Column, policy: PricePolicy = DEFAULT_POLICY) -> Column:
    """Assumed unit cost: a share of the list price."""
    return F.lit(policy.cost_of_list) * list_price


def lower_bound(price: Column, list_price: Column, policy: PricePolicy = DEFAULT_POLICY) -> Column:
    return F.greatest(F.lit(policy.floor_of_price) * price, F.lit(policy.floor_of_list) * list_price)


def upper_bound(price: Column, list_price: Column, policy: PricePolicy = DEFAULT_POLICY) -> Column:
    return F.least(F.lit(policy.cap_of_price) * price, F.lit(policy.cap_of_list) * list_price)


def with_bounds(df: DataFrame, policy: PricePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``lo``, ``hi`` (NULL unless price and list are known) and the eligibility ``status``.

    The status is the first that applies: ``no_price`` (price NULL or 0),
    ``no_list_price`` (list NULL or 0), ``empty_range`` (lo > hi), else ``ok``.
    """
    price, list_price = F.col(PRICE), F.col(LIST)
    known = price.isNotNull() & list_price.isNotNull()
    lo = F.when(known, lower_bound(price, list_price, policy))
    hi = F.when(known, upper_bound(price, list_price, policy))
    status = (F.when(price.isNull() | (price == 0), F.lit("no_price"))
              .when(list_price.isNull() | (list_price == 0), F.lit("no_list_price"))
              .when(lo > hi, F.lit("empty_range"))
              .otherwise(F.lit(STATUS_OK)))
    return df.withColumns({"lo": lo, "hi": hi}).withColumn("status", status)


def eligible(df: DataFrame, policy: PricePolicy = DEFAULT_POLICY) -> DataFrame:
    """Listings whose status is ``ok``, with their bounds."""
    return with_bounds(df, policy).filter(F.col("status") == STATUS_OK)


def candidate_price(lo: Column, hi: Column, step: Column, policy: PricePolicy = DEFAULT_POLICY) -> Column:
    """Candidate ``k`` of an evenly spaced grid from ``lo`` to ``hi``, the last one exactly ``hi``."""
    last = policy.steps - 1
    return F.when(step == F.lit(last), hi).otherwise(lo + step.cast("double") * ((hi - lo) / F.lit(float(last))))


def step_numbers(policy: PricePolicy = DEFAULT_POLICY) -> Column:
    return F.sequence(F.lit(0), F.lit(policy.steps - 1))


def explode_grid(ok: DataFrame, policy: PricePolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per eligible listing and step with ``candidate_price``."""
    return (ok.withColumn("step", F.explode(step_numbers(policy)))
              .withColumn("candidate_price", candidate_price(F.col("lo"), F.col("hi"), F.col("step"), policy)))


def discount_at(p: Column, list_price: Column) -> Column:
    """Discount from list in percent at price ``p``; NULL when the list price is 0."""
    return F.try_divide(list_price - p, list_price) * F.lit(100.0)


def competitiveness_at(p: Column, min_offer: Column) -> Column:
    return F.try_divide(p, min_offer + F.lit(1.0))


# ---------------------------------------------------------------------------
# Linear discount demand
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class LinearDemand:
    """``sales = max(0, intercept + slope * discount_percentage)``."""

    intercept: float
    slope: float

    def at(self, p: Column, list_price: Column) -> Column:
        return F.greatest(F.lit(0.0), F.lit(self.intercept) + F.lit(self.slope) * discount_at(p, list_price))


@dataclass(frozen=True)
class PowerDemand:
    """``sales * (p / price) ** elasticity``, with each listing's own current sales, price and elasticity."""

    sales: Column
    price: Column
    elasticity: Column

    def at(self, p: Column, list_price: Column) -> Column:
        return self.sales * F.pow(F.try_divide(p, self.price), self.elasticity)


def fit_elasticity(lines: DataFrame, segment: str, digits: int = 4) -> DataFrame:
    """Per ``segment``, how strongly sales answer to price: the slope of log sales on log price within products.

    Only changes within a product count, so dear and cheap products may sell
    differently for other reasons. Products are summed up first and shuffle one
    row per task. NULL where no product of the segment had two prices.
    """
    x, y = F.ln(PRICE), F.ln("sales_volume")
    products = lines.groupBy(segment, "asin").agg(
        (F.covar_pop(y, x) * F.count("*")).alias("xy"), (F.var_pop(x) * F.count("*")).alias("xx"),
        (F.min(PRICE) < F.max(PRICE)).alias("moved")).filter("moved")
    return products.groupBy(segment).agg(round_half_away(F.sum("xy") / F.sum("xx"), digits).alias("elasticity"))


def fit_linear_demand(ok: DataFrame, digits: int | None = 4) -> LinearDemand:
    """Least-squares intercept and slope of sales on the current discount over eligible listings.

    One global aggregate; only the two fitted numbers reach the driver. They
    are rounded half away from zero to ``digits`` places so that reruns and
    other engines search with identical coefficients. A constant discount
    gives slope 0 and the mean sales as intercept.
    """
    disc = discount_at(F.col(PRICE), F.col(LIST))
    sales = F.col("sales_volume").cast("double")
    fit = ok.filter(F.col("sales_volume").isNotNull()).agg(
        F.regr_intercept(sales, disc).alias("a"),
        F.regr_slope(sales, disc).alias("b"),
        F.avg(sales).alias("mean"))
    if digits is not None:
        fit = fit.select(round_half_away(F.col("a"), digits).alias("a"),
                         round_half_away(F.col("b"), digits).alias("b"),
                         round_half_away(F.col("mean"), digits).alias("mean"))
    row = fit.first()
    if row is None or row["b"] is None:
        mean = 0.0 if row is None or row["mean"] is None else float(row["mean"])
        return LinearDemand(mean, 0.0)
    return LinearDemand(float(row["a"]), float(row["b"]))


def search_in_row(ok: DataFrame, demand: LinearDemand | PowerDemand, policy: PricePolicy = DEFAULT_POLICY) -> DataFrame:
    """Score the whole grid inside each eligible row with array columns.

    Adds ``prices``, ``sales``, ``profits`` (arrays in step order), ``best_step``
    (earliest step of highest profit), ``optimal_price``, ``projected_sales``,
    ``optimal_profit``, ``current_profit`` (profit at the current price),
    ``grid_profit`` (profit of the last step within the tolerance of the current
    price, else 0), ``price_change_percentage`` and
    ``profit_improvement_percentage``.
    """
    lo, hi, list_price, price = F.col("lo"), F.col("hi"), F.col(LIST), F.col(PRICE)
    cost = unit_cost(list_price, policy)
    steps = step_numbers(policy)
    with_grid = ok.withColumn("prices", F.transform(steps, lambda k: candidate_price(lo, hi, k, policy)))
    with_grid = with_grid.withColumn("sales", F.transform("prices", lambda p: demand.at(p, list_price)))
    with_grid = with_grid.withColumn(
        "profits", F.zip_with("prices", "sales", lambda p, s: (p - cost) * s))
    best = F.array_position(F.col("profits"), F.array_max("profits")).cast("int")
    near = F.array_max(F.transform(
        steps, lambda k: F.when(F.abs(candidate_price(lo, hi, k, policy) - price) < F.lit(policy.baseline_tolerance), k)))
    scored = with_grid.withColumns({
        "best_step": best - F.lit(1),
        "optimal_price": F.element_at("prices", best),
        "projected_sales": F.element_at("sales", best),
        "optimal_profit": F.element_at("profits", best),
        "current_profit": (price - cost) * demand.at(price, list_price),
        "grid_profit": F.coalesce(F.element_at("profits", near + F.lit(1)), F.lit(0.0)),
    })
    return with_uplift(scored, "current_profit")


def with_uplift(df: DataFrame, current: str) -> DataFrame:
    """Price change and profit improvement in percent against the ``current`` profit column."""
    cur = F.col(current)
    return df.withColumns({
        "price_change_percentage": (F.col("optimal_price") - F.col(PRICE)) / F.col(PRICE) * F.lit(100.0),
        "profit_improvement_percentage": F.when(
            cur > 0, (F.col("optimal_profit") - cur) / cur * F.lit(100.0)).otherwise(F.lit(0.0)),
    })


# ---------------------------------------------------------------------------
# Model-scored demand
# ---------------------------------------------------------------------------

BASELINE_STEP = -1


def exploded_candidates(ok: DataFrame, policy: PricePolicy = DEFAULT_POLICY,
                        with_baseline: bool = True) -> DataFrame:
    """Grid rows plus, optionally, one baseline row (``step = -1``) at the current price.

    The baseline row is scored like any candidate but kept out of the argmax
    and the curves; it gives the exact current profit.
    """
    steps = step_numbers(policy)
    if with_baseline:
        steps = F.concat(F.array(F.lit(BASELINE_STEP)), steps)
    return (ok.withColumn("step", F.explode(steps))
              .withColumn("candidate_price",
                          F.when(F.col("step") == BASELINE_STEP, F.col(PRICE))
                           .otherwise(candidate_price(F.col("lo"), F.col("hi"), F.col("step"), policy))))


def fold_candidates(scored: DataFrame, keep: list[str], policy: PricePolicy = DEFAULT_POLICY,
                    curves: bool = False) -> DataFrame:
    """Per product: best candidate (earliest step on ties), current profit, uplift and optional curves.

    ``scored`` carries ``step``, ``candidate_price``, ``projected_sales`` and
    ``profit`` per candidate. Each task keeps one best candidate per product
    before the shuffle, unless ``curves`` asks for all of them.
    """
    grid = F.col("step") >= 0
    cand = F.struct(F.col("step"), F.col("candidate_price"), F.col("projected_sales"), F.col("profit"))
    aggs = [
        F.max_by(F.when(grid, cand), F.when(grid, F.struct(F.col("profit"), -F.col("step")))).alias("_best"),
        F.max(F.when(F.col("step") == BASELINE_STEP, F.col("profit"))).alias("current_profit"),
        *[F.first(c).alias(c) for c in keep if c != "asin"],
    ]
    if curves:
        aggs.append(F.array_sort(F.collect_list(F.when(grid, cand))).alias("_curve"))
    folded = scored.groupBy("asin").agg(*aggs)
    folded = folded.withColumns({
        "best_step": F.col("_best.step"),
        "optimal_price": F.col("_best.candidate_price"),
        "projected_sales": F.col("_best.projected_sales"),
        "optimal_profit": F.col("_best.profit"),
    })
    if curves:
        folded = folded.withColumns({
            "prices": F.transform("_curve", lambda s: s["candidate_price"]),
            "profits": F.transform("_curve", lambda s: s["profit"]),
            "sales": F.transform("_curve", lambda s: s["projected_sales"]),
        }).drop("_curve")
    return with_uplift(folded.drop("_best"), "current_profit")
