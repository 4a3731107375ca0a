"""Values of the model and optimization jobs: inputs, errors and searches worked out again from what each job kept."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewise.operators import modeling as md
from pricewise.plans import listings, modeling, pricing
from pricewise.schema import DEMAND_FEATURES, LISTING_FIELDS, PRICE_FEATURES
from pricewise.sources.files import find_paths

NAMES = dict(price="product_price", rating="product_star_rating", sales="sales_volume", offers="product_num_offers",
             list="product_original_price", min_offer="product_minimum_offer_price")


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def current(spark, tables):
    """Current listings with every model feature, worked out by pandas."""
    rows = modeling._listings(spark, tables).toPandas().set_index("asin").sort_index()
    for short, name in NAMES.items():
        rows[short] = rows[name].astype(float)
    return with_features(rows)


def with_features(rows):
    rows = rows.copy()
    with np.errstate(divide="ignore", invalid="ignore"):
        discount = (rows["list"] - rows["price"]) / rows["list"] * 100
    rows["discount_percentage"] = discount.where(np.isfinite(discount), 0.0)
    rows["offer_intensity"] = rows["offers"] / (rows["min_offer"] + 1)
    rows["weighted_rating"] = rows["rating"] * rows["sales"]
    rows["price_competitiveness"] = rows["price"] / (rows["min_offer"] + 1)
    return rows


def is_test(asin):
    return int(hashlib.md5(f"42:{asin}".encode()).hexdigest()[:8], 16) % 10000 < 2000


@pytest.fixture(scope="module")
def comparison(spark, tables, tmp_path_factory):
    uri = str(tmp_path_factory.mktemp("models"))
    return uri, {r["model"]: r for r in modeling.price_model_comparison(spark, tables, uri).collect()}


@pytest.fixture(scope="module")
def catalog(spark, tables, tmp_path_factory):
    uri = str(tmp_path_factory.mktemp("catalog"))
    return uri, {r["asin"]: r for r in modeling.catalog_price_optimization(spark, tables, uri).collect()}


def test_inputs_are_the_features_in_order(spark, tables, current):
    rows = modeling.model_inputs(spark, tables).collect()
    assert len(rows) == 2 * len(current)
    for row in rows:
        names, label = (PRICE_FEATURES, "price") if row["model_set"] == "price" else (DEMAND_FEATURES, "sales")
        listing = current.loc[row["asin"]]
        got = [math.nan if v is None else v for v in [*row["features"], row["label"]]]
        np.testing.assert_allclose(got, [listing[n] for n in [*names, label]], rtol=1e-12)
        assert row["split"] == ("test" if is_test(row["asin"]) else "train")


def test_gaps_are_filled_with_train_means(spark, tables, current):
    features = current[PRICE_FEATURES]
    train = np.array([not is_test(asin) for asin in current.index]) & current["price"].notna()
    want = features.fillna(features[train].mean())
    got = {r["asin"]: r["features"] for r in modeling.assemble_features(spark, tables).collect()}
    np.testing.assert_allclose([got[asin] for asin in want.index], want.to_numpy(), rtol=1e-9)


def test_reports_of_the_holdout_come_from_its_scores(spark, tables, current):
    scores = modeling.score_holdout(spark, tables).toPandas().set_index("asin")
    pairs = modeling.predicted_vs_actual(spark, tables).toPandas().set_index("asin")
    assert set(pairs.index) == {asin for asin in current.index if is_test(asin) and current["price"].notna()[asin]}
    np.testing.assert_allclose(pairs.loc[scores.index, ["actual", "prediction"]], scores, rtol=1e-9)
    assert set(pairs["line_min"]) == {scores["actual"].min()} and set(pairs["line_max"]) == {scores["actual"].max()}

    errors = (scores["actual"] - scores["prediction"]).groupby(current["category_id"].reindex(scores.index))
    got = {r["category_id"]: (r["n"], r["mae"], r["rmse"]) for r in modeling.model_error_by_category(spark, tables).collect()}
    assert got == {name: (len(e), pytest.approx(e.abs().mean()), pytest.approx(math.sqrt((e**2).mean()))) for name, e in errors}

    series = {"actual": scores["actual"], "predicted": scores["prediction"]}
    bins = modeling.price_histogram(spark, tables).toPandas().sort_values("bin").groupby("series")
    density = modeling.price_density(spark, tables).toPandas().sort_values("point").groupby("series")
    for name, values in series.items():
        found = bins.get_group(name)
        edges = [*found["lower"], found["upper"].iloc[-1]]
        assert list(np.histogram(values, len(found), (values.min(), values.max()))[0]) == list(found["count"])
        assert np.allclose(edges, np.linspace(values.min(), values.max(), len(edges)))
        width, grid = values.std(ddof=1) * len(values) ** -0.2, density.get_group(name)
        kernel = np.exp(-(((grid["x"].to_numpy()[:, None] - values.to_numpy()) / width) ** 2) / 2).sum(axis=1)
        np.testing.assert_allclose(grid["density"], kernel / (math.sqrt(2 * math.pi) * len(values) * width), rtol=1e-6)


def boosted_predictions(spark, uri, rows, names):
    """Walk all rows down the trees of a kept boosted model, level by level."""
    scaling = md.FeatureScaling.from_json(spark.read.json(f"{uri}/scaling").first()["scaling"])
    x = (rows[names].fillna(dict(zip(scaling.names, scaling.means))) - scaling.means) / scaling.deviations
    x, total = x.to_numpy(), np.zeros(len(rows))
    node = F.col("nodeData")
    nodes = spark.read.parquet(f"{uri}/model/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["prediction"].alias("prediction"),
        node["split"]["featureIndex"].alias("feature"), F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold")).toPandas()
    weights = {tree: weight for tree, _, weight in spark.read.parquet(f"{uri}/model/treesMetadata").collect()}
    for tree, own in nodes.groupby("treeID"):
        own, at = own.set_index("id").sort_index(), np.zeros(len(rows), int)
        while (inner := own["left"].to_numpy()[at] >= 0).any():
            here = own.iloc[at]
            below = np.where(x[np.arange(len(x)), here["feature"].clip(0)] <= here["threshold"], here["left"], here["right"])
            at = np.where(inner, below, at)
        total += weights[tree] * own["prediction"].to_numpy()[at]
    return total


def test_demand_predictions_come_from_the_kept_trees(spark, tables, current, tmp_path):
    got = modeling.demand_model(spark, tables, f"{tmp_path}/demand").toPandas().set_index("asin")
    assert set(got.index) == {asin for asin, sales in current["sales"].dropna().items() if is_test(asin)}
    want = boosted_predictions(spark, f"{tmp_path}/demand", current.loc[got.index], DEMAND_FEATURES)
    np.testing.assert_allclose(got["prediction"], want, rtol=1e-6, atol=1e-9)


def test_catalog_recommendations_are_the_best_of_all_candidates(spark, tables, current, catalog):
    uri, found = catalog
    assert set(found) == set(current.index)
    ok = [asin for asin, row in found.items() if row["status"] == "ok"]
    assert set(ok) == {r["asin"] for r in pricing.price_bounds(spark, tables).filter("status = 'ok'").collect()}
    listing = current.loc[ok]
    lo, hi = np.maximum(0.6 * listing["price"], 0.4 * listing["list"]), np.minimum(1.3 * listing["price"], 1.2 * listing["list"])
    prices = np.column_stack([listing["price"], np.linspace(lo, hi, 30).T])
    candidates = with_features(listing.loc[listing.index.repeat(31)].assign(price=prices.ravel()))
    sales = np.maximum(0, boosted_predictions(spark, f"{uri}/demand_model", candidates, DEMAND_FEATURES)).reshape(prices.shape)
    profit = (prices - 0.6 * listing[["list"]].to_numpy()) * sales
    curves = spark.read.parquet(f"{uri}/response_curves").toPandas().pivot(index="asin", columns="step", values="profit")
    np.testing.assert_allclose(curves.loc[ok, range(30)], profit[:, 1:], rtol=1e-6, atol=1e-9)
    assert len(curves) == len(ok)
    for asin, price, gain in zip(ok, prices, profit):
        row, best = found[asin], gain[1:].max()
        assert row["optimal_profit_estimate"] == pytest.approx(best, rel=1e-6)
        assert np.isclose(price[1:][np.isclose(gain[1:], best, rtol=1e-6)], row["optimal_price"]).any()
        assert row["current_profit_estimate"] == pytest.approx(gain[0], rel=1e-6)
        assert row["price_change_percentage"] == pytest.approx((row["optimal_price"] - price[0]) / price[0] * 100)


def test_sampled_products_get_the_catalog_recommendations(spark, tables, current, catalog, tmp_path):
    lowest = sorted(current.index, key=lambda asin: hashlib.md5(f"42:{asin}".encode()).hexdigest())[:5]
    rows = modeling.optimize_sampled_products(spark, tables, out_uri=f"{tmp_path}/sampled").collect()
    assert sorted(r["asin"] for r in rows) == sorted(lowest)
    for row in rows:
        same = catalog[1][row["asin"]]
        assert row["status"] == same["status"]
        assert [row[c] for c in modeling.RECOMMENDATION_COLUMNS] == [v if v is None else pytest.approx(v) for v in
                                                                     (same[c] for c in modeling.RECOMMENDATION_COLUMNS)]
    assert len(spark.read.text(f"{tmp_path}/sampled/report").collect()) == 5


def test_features_never_use_their_own_label(current):
    names = {label: md.leak_free(features, label) for features, label in md.FEATURE_SETS.values()}
    for label, free in names.items():
        changed = with_features(current.assign(**{label: current[label] * 3 + 1}))
        pd.testing.assert_frame_equal(changed[free], current[free])
        leaking = [n for n in dict((label, f) for f, label in md.FEATURE_SETS.values())[label] if n not in free]
        assert leaking and all(not changed[n].equals(current[n]) for n in leaking)


@pytest.fixture()
def small_trees(monkeypatch):
    """Few trees, for tests of what lies around the tree models."""
    boosted, forest = md.boosted_trees, md.random_forest
    monkeypatch.setattr(md, "boosted_trees", lambda: boosted(rounds=3))
    monkeypatch.setattr(md, "random_forest", lambda: forest(trees=3))


def test_leak_free_errors_equal_least_squares(spark, tables, current, small_trees):
    rows = {(r["label"], r["model"]): r for r in modeling.leak_free_models(spark, tables).collect()}
    assert set(rows) == {("price", "linear"), ("price", "forest"), ("price", "boosted"), ("sales", "boosted")}
    assert all(r["rmse"] >= r["mae"] > 0 for r in rows.values())
    known = current[current["price"].notna()]
    test = np.array([is_test(asin) for asin in known.index])
    x = known[md.leak_free(PRICE_FEATURES, "price")]
    x = np.column_stack([np.ones(len(x)), x.fillna(x[~test].mean())])
    solution = np.linalg.lstsq(x[~test], known["price"][~test], rcond=None)[0]
    error = known["price"][test] - x[test] @ solution
    row = rows["price", "linear"]
    assert (row["n_train"], row["n_test"]) == ((~test).sum(), test.sum())
    assert row["mae"] == pytest.approx(error.abs().mean(), rel=1e-6) and row["rmse"] == pytest.approx(math.sqrt((error**2).mean()), rel=1e-6)


def test_new_listings_are_scored_by_the_model_kept_before_them(spark, tables, tmp_path):
    uri = f"{tmp_path}/models"
    first = {r["asin"]: r for r in modeling.score_new_listings(spark, tables, uri).collect()}
    kept = find_paths(spark, f"{uri}/before=*/*")
    assert {r["asin"]: r for r in modeling.score_new_listings(spark, tables, uri).collect()} == first
    assert find_paths(spark, f"{uri}/before=*/*") == kept and len(kept) == 1
    lines = listings.listing_rows(spark, tables)
    day = lines.agg(F.to_date(F.max("captured_at"))).first()[0]
    new = modeling.current_listings(lines.filter(F.to_date("captured_at") == F.lit(day)), []).toPandas().set_index("asin")
    assert set(first) == set(new.index) and f"before={day}" in kept[0]
    for short, name in NAMES.items():
        new[short] = new[name].astype(float)
    want = boosted_predictions(spark, kept[0], with_features(new), DEMAND_FEATURES)
    np.testing.assert_allclose([first[asin]["predicted_sales"] for asin in new.index], np.maximum(0, want), rtol=1e-6, atol=1e-9)


def test_jobs_start_from_a_loaded_table(spark, tables, comparison, catalog, small_trees, tmp_path):
    loaded = modeling._listings(spark, tables).drop("captured_at").withColumn("file_day", F.lit(None).cast("date"))
    again = {r["model"]: r for r in modeling.price_model_comparison(spark, "", f"{tmp_path}/models", listings=loaded).collect()}
    assert again["linear"]["rmse"] == pytest.approx(comparison[1]["linear"]["rmse"])
    assert spark.read.parquet(f"{tmp_path}/models/preview").columns == LISTING_FIELDS
    found = {r["asin"]: r for r in modeling.catalog_price_optimization(spark, "", f"{tmp_path}/catalog", listings=loaded).collect()}
    assert {asin: row["status"] for asin, row in found.items()} == {asin: row["status"] for asin, row in catalog[1].items()}
