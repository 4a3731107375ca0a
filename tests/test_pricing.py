"""Price search: the in-row search against the exploded grid, and the grid against its bounds, on the sf0.01 and odd tables."""

from __future__ import annotations

import math

import pytest

from pricewise.operators import optimize as opt
from pricewise.plans import listings, pricing

SCALES = ["sf0.01", "odd"]


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("scale", SCALES)
def test_in_row_search_equals_grid_argmax(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    grid = {}
    for r in pricing.estimate_profit(spark, tables).collect():
        grid.setdefault(r["asin"], []).append((r["step"], r["candidate_price"], r["profit"], r["projected_sales"]))
    best = {r["asin"]: r for r in pricing.optimal_price(spark, tables).collect()}
    assert set(best) == set(grid)
    for asin, steps in grid.items():
        steps.sort()
        assert [s[0] for s in steps] == list(range(len(steps)))
        top = max(s[2] for s in steps)
        first = next(s for s in steps if s[2] == top)
        row = best[asin]
        assert close(row["optimal_profit"], top), asin
        assert close(row["optimal_price"], first[1]), asin
        assert close(row["projected_sales"], first[3]), asin


@pytest.mark.parametrize("scale", SCALES)
def test_grid_spans_bounds_evenly(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    bounds = {r["asin"]: (r["lo"], r["hi"]) for r in pricing.price_bounds(spark, tables).collect()
              if r["status"] == opt.STATUS_OK}
    grid = {}
    for r in pricing.price_grid(spark, tables).collect():
        grid.setdefault(r["asin"], {})[r["step"]] = r["candidate_price"]
    assert set(grid) == set(bounds)
    steps = opt.DEFAULT_POLICY.steps
    for asin, (lo, hi) in bounds.items():
        prices = grid[asin]
        assert sorted(prices) == list(range(steps))
        for i, p in prices.items():
            assert close(p, lo + (hi - lo) * i / (steps - 1), 1e-9), (asin, i)


@pytest.mark.parametrize("scale", SCALES)
def test_uplift_and_current_profit_agree_with_search(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    best = {r["asin"]: r for r in pricing.optimal_price(spark, tables).collect()}
    current = {r["asin"]: r for r in pricing.current_profit(spark, tables).collect()}
    uplift = {r["asin"]: r for r in pricing.profit_uplift(spark, tables).collect()}
    sales = {r["asin"]: r for r in pricing.projected_sales(spark, tables).filter("step = 0").collect()}
    costs = {r["asin"]: (r["list_price"], r["cost"]) for r in pricing.unit_cost(spark, tables).collect()}
    assert set(best) == set(current) == set(uplift)
    for asin, u in uplift.items():
        b, c = best[asin], current[asin]
        assert close(u["optimal_profit"], b["optimal_profit"])
        assert close(u["current_profit"], c["profit_exact"])
        price = c["current_price"]
        assert close(u["price_change_percentage"], (b["optimal_price"] - price) / price * 100.0, 1e-7)
        # The exact current profit is the demand line at the current price, less the assumed cost.
        a, slope = sales[asin]["a"], sales[asin]["b"]
        list_price, cost = costs[asin]
        demand = max(0.0, a + slope * (list_price - price) / list_price * 100.0)
        assert close(c["profit_exact"], (price - cost) * demand, 1e-6)


def test_status_counts_cover_every_listing(spark, data_root):
    tables = f"{data_root}/odd"
    counts = {r["status"]: r["listings"] for r in pricing.optimization_status_counts(spark, tables).collect()}
    bounds = pricing.price_bounds(spark, tables).collect()
    assert sum(counts.values()) == len(bounds)
    for status in counts:
        assert status in opt.STATUSES


def rounded(x, digits):
    return math.copysign(math.floor(abs(x) * 10**digits + 0.5) / 10**digits, x) if x else 0.0


@pytest.mark.parametrize("scale", SCALES)
def test_reports_restate_the_recommendations(spark, data_root, scale):
    """The search itself equals its reference SQL; what is told about it must follow from it."""
    tables = f"{data_root}/{scale}"
    current = {r["asin"]: r for r in pricing.current_listings(listings.listing_rows(spark, tables)).collect()}
    found = {r["asin"]: r for r in pricing.linear_demand_price_search(spark, tables).collect() if r["status"] == "ok"}

    report = {r["asin"]: tuple(r)[1:] for r in pricing.recommendation_report(spark, tables).collect()}
    entities = [("&#x27;", "'"), ("&#39;", "'"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]
    for asin, r in found.items():
        title = current[asin]["product_title"]
        for entity, char in entities if title is not None else []:
            title = title.replace(entity, char)
        assert report[asin] == (("Unknown Product" if title is None else title)[:50] + "...", *[rounded(r[c], digits) for c, digits in (
            ("current_price", 2), ("optimal_price", 2), ("price_change_percentage", 1), ("profit_improvement_percentage", 1), ("projected_sales", 0))])

    bars = {(r["asin"], r["series"]): (r["label"], r["price"]) for r in pricing.price_comparison(spark, tables).collect()}
    labels = {asin: ("Unknown Product" if current[asin]["product_title"] is None else current[asin]["product_title"])[:20] + "..." for asin in found}
    assert bars == {(asin, series): (labels[asin], r[f"{series}_price"]) for asin, r in found.items() for series in ("current", "optimal")}

    curves = {r["asin"]: r for r in pricing.price_curves(spark, tables).collect()}
    grid = {}
    for r in pricing.estimate_profit(spark, tables).orderBy("step").collect():
        grid.setdefault(r["asin"], []).append((r["candidate_price"], r["profit"], r["projected_sales"]))
    assert set(curves) == set(grid) == set(found) == set(report)
    for asin, steps in grid.items():
        assert list(zip(*(curves[asin][c] for c in ("prices", "profits", "sales")))) == [pytest.approx(step) for step in steps]
        assert (curves[asin]["current_price"], curves[asin]["optimal_price"]) == (found[asin]["current_price"], found[asin]["optimal_price"])

    names = {r["category_id"]: r for r in pricing.catalog_categories(spark, tables).collect()}
    groups = {}
    for asin, r in found.items():
        groups.setdefault(current[asin]["category_id"], []).append(r)
    want = {}
    for category, rows in groups.items():
        parent = names[category]["parent_category_id"] if category in names else None
        want[category] = (names[category]["category_name"] if category in names else None, names[parent]["category_name"] if parent in names else None,
                          len(rows), pytest.approx(sum(r["price_change_percentage"] for r in rows) / len(rows)),
                          pytest.approx(sum(r["optimal_profit_estimate"] - r["current_profit_estimate"] for r in rows)),
                          sum(r["optimal_price"] > r["current_price"] for r in rows))
    assert {r["category_id"]: tuple(r)[1:] for r in pricing.category_uplift_summary(spark, tables).collect()} == want


def test_elasticity_comes_from_changes_within_products(spark):
    # Made-up lines: each product halves its sales when its price doubles, though the dearer product sells more.
    rows = [("cheap", "c", 1.0, 40), ("cheap", "c", 2.0, 20), ("dear", "c", 50.0, 4000), ("dear", "c", 100.0, 2000), ("one price", "d", 3.0, 5),
            ("one price", "d", 3.0, 50)]
    lines = spark.createDataFrame(rows, "asin string, category_id string, product_price double, sales_volume long")
    assert [tuple(r) for r in opt.fit_elasticity(lines, "category_id").collect()] == [("c", -1.0)]
