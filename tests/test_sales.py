"""Prices and forecasts from actual sales, worked out again from the models and tables that the jobs keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.operators import diagnostics as dg
from pricewise.operators import modeling as md
from pricewise.plans import pricing, sales
from pricewise.schema import DEMAND_FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def few_trees(monkeypatch):
    boosted = md.boosted_trees
    monkeypatch.setattr(md, "boosted_trees", lambda: boosted(rounds=5))


def test_recommended_prices_earn_most_at_real_costs(spark, tables, few_trees, tmp_path):
    found = {r["asin"]: r for r in sales.actual_profit_optimization(spark, tables, f"{tmp_path}/out").collect()}
    newest = {}
    for r in spark.read.parquet(f"{tables}/product_costs.parquet").collect():
        newest[r["asin"]] = max(newest.get(r["asin"], r), r, key=lambda c: (c["valid_from"], c["cost_id"]))
    costs = {asin: r["unit_cost"] for asin, r in newest.items() if (r["unit_cost"] or 0) > 0}
    bounds = {r["asin"]: r for r in pricing.price_bounds(spark, tables).collect()}
    assert {asin: (r["status"], r["unit_cost"]) for asin, r in found.items()} == {
        asin: ("no_cost" if r["status"] == "ok" and asin not in costs else r["status"], costs.get(asin)) for asin, r in bounds.items()}

    model = md.load_regressor(spark, f"{tmp_path}/out/demand_model")
    ok = pricing._current(spark, tables).filter(F.col("asin").isin([asin for asin, r in found.items() if r["status"] == "ok"]))
    steps = spark.range(-1, 30).withColumnRenamed("id", "step")
    grid = spark.createDataFrame([(asin, r["lo"], r["hi"]) for asin, r in bounds.items() if r["lo"] is not None], "asin string, lo double, hi double")
    price = F.when(F.col("step") < 0, F.col("product_price")).otherwise(F.col("lo") + F.col("step") * (F.col("hi") - F.col("lo")) / 29)
    features = md.feature_columns(price=F.col("p"))
    rows = ok.join(grid, "asin").crossJoin(steps).withColumn("p", price).select("asin", "step", "p", *[features[n].alias(n) for n in DEMAND_FEATURES])
    profits = {}
    for r in model.transform(rows).select("asin", "step", "p", "prediction").orderBy("step").collect():
        profits.setdefault(r["asin"], []).append((r["p"], (r["p"] - costs[r["asin"]]) * max(0.0, r["prediction"])))
    assert len(profits) == sum(r["status"] == "ok" for r in found.values()) > 20
    for asin, scored in profits.items():
        best = max(profit for _, profit in scored[1:])
        assert found[asin]["optimal_profit_estimate"] == pytest.approx(best, abs=1e-9)
        assert any(profit == pytest.approx(best, abs=1e-9) and p == pytest.approx(found[asin]["optimal_price"]) for p, profit in scored[1:])
        assert found[asin]["current_profit_estimate"] == pytest.approx(scored[0][1], abs=1e-9)


def test_backtest_learns_from_earlier_weeks_only(spark, tables, few_trees):
    observed = sales.observed_demand(spark, tables).toPandas()
    observed["rate"] = np.maximum(observed["units"] / observed["days"], 0)
    rates = {(r.asin, r.week_start): r.rate for r in observed.itertuples()}
    examples = observed[observed["category_id"].notna()]
    found = {r["week_start"]: r for r in sales.demand_backtest(spark, tables).collect()}
    weeks = sorted(observed["week_start"].unique())
    assert sorted(found) == weeks[-4:]
    for week, row in found.items():
        test = examples[examples["week_start"] == week]
        before = weeks[weeks.index(week) - 1]
        error = np.array([rates.get((r.asin, before), 0.0) - r.rate for r in test.itertuples()])
        assert (row["n_train"], row["n_test"]) == ((examples["week_start"] < week).sum(), len(test))
        assert row["naive_mae"] == pytest.approx(abs(error).mean()) and row["naive_rmse"] == pytest.approx(np.sqrt((error**2).mean()))
        assert row["rmse"] >= row["mae"] > 0
    # The errors of one week are those of a model fitted on the weeks before it.
    week = weeks[-3]
    frame = sales.daily_demand_frame(sales.observed_demand(spark, tables)).withColumn("split", F.lit("train"))
    model = md.fit_regressor(frame.filter(F.col("week_start") < F.lit(week)), DEMAND_FEATURES, md.boosted_trees())
    scored = model.transform(frame.filter(F.col("week_start") == F.lit(week))).toPandas()
    assert found[week]["mae"] == pytest.approx((np.maximum(scored["prediction"], 0) - scored["label"]).abs().mean(), rel=0.05)


def test_weeks_with_the_same_listing_are_fitted_as_one_weighted_example(spark, monkeypatch, tmp_path):
    # Made up for the test: 25 products with six weeks each, the first four of them under one listing.
    rows = [(f"P{p:02}", "train", *[float((p * (k + 3) + (week > 3)) % 25) for k in range(len(DEMAND_FEATURES))], float(p * week % 7))
            for p in range(25) for week in range(6)]
    frame = spark.createDataFrame(rows, ["asin", "split", *DEMAND_FEATURES, "label"])
    trees = md.boosted_trees(rounds=4, depth=3, sampling=1.0)
    monkeypatch.setattr(md, "boosted_trees", lambda: trees)
    merged, single = sales.fit_daily_demand(frame), md.fit_regressor(frame, DEMAND_FEATURES, trees)
    merged.save(f"{tmp_path}/model")
    tops = dg.tree_nodes(spark, f"{tmp_path}/model/model").filter("nodeData.id = 0").select("nodeData.rawCount").collect()
    assert {count for (count,) in tops} == {50}
    found, wanted = ([r["prediction"] for r in m.transform(frame).orderBy(*frame.columns).collect()] for m in (merged, single))
    assert len(set(np.round(wanted, 6))) > 5
    np.testing.assert_allclose(found, wanted, rtol=1e-9)
