"""Model inputs and diagnostics against numpy: the seeded split, least squares, errors, histograms, densities."""

from __future__ import annotations

import math
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.operators import diagnostics as dg
from pricewise.operators import modeling as md
from pricewise.plans import modeling
from pricewise.schema import PRICE_FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_split_is_seeded_and_about_a_fifth(spark, tables):
    first = {r["asin"]: r["split"] for r in modeling.train_test_split(spark, tables).collect()}
    again = {r["asin"]: r["split"] for r in modeling.train_test_split(spark, tables).collect()}
    assert first == again
    assert set(first.values()) == {"train", "test"}
    share = sum(v == "test" for v in first.values()) / len(first)
    assert 0.15 < share < 0.25


def test_linear_model_is_least_squares_on_scaled_train_rows(spark, tables):
    scaled = modeling.standardize(spark, tables)
    labels = modeling.price_frame(spark, tables).select("asin", "label")
    train = (scaled.join(labels, "asin").filter((F.col("split") == "train") & F.col("label").isNotNull())
             .orderBy("asin").collect())
    x = np.array([r["scaled"] for r in train], dtype=float)
    y = np.array([r["label"] for r in train], dtype=float)
    design = np.column_stack([np.ones(len(x)), x])
    solution, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in modeling.price_linear(spark, tables).collect()}
    assert list(got) == ["intercept", *PRICE_FEATURES]
    fitted_y = design @ np.array(list(got.values()))
    best_y = design @ solution
    # Same fit: equal residual sums of squares (coefficients may differ only along flat directions).
    assert math.isclose(float(((y - fitted_y) ** 2).sum()), float(((y - best_y) ** 2).sum()), rel_tol=1e-6)


def test_errors_match_scored_holdout(spark, tables):
    scored = modeling.score_holdout(spark, tables).toPandas()
    err = scored["actual"] - scored["prediction"]
    (mae,) = modeling.regression_mae(spark, tables).collect()
    (rmse,) = modeling.regression_rmse(spark, tables).collect()
    assert mae["n"] == rmse["n"] == len(scored)
    assert math.isclose(mae["mae"], float(err.abs().mean()), rel_tol=1e-9)
    assert math.isclose(rmse["rmse"], float(np.sqrt((err ** 2).mean())), rel_tol=1e-9)


def series_rows():
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.gamma(2.0, 15.0, size=500)]
    rows += [("b", float(v)) for v in rng.integers(1, 9, size=60)]
    rows += [("flat", 5.0)] * 4 + [("a", None)]
    return rows


def test_histogram_counts_every_value_once(spark):
    rows = series_rows()
    df = spark.createDataFrame(rows, "series string, value double")
    hist = dg.auto_histogram(df).toPandas()
    for name in {"a", "b", "flat"}:
        values = np.array([v for s, v in rows if s == name and v is not None])
        h = hist[hist["series"] == name].sort_values("bin")
        assert list(h["bin"]) == list(range(len(h)))
        assert int(h["count"].sum()) == len(values)
        assert h["lower"].iloc[0] == values.min() and h["upper"].iloc[-1] == values.max()
        for rec in h.itertuples():
            last = rec.bin == len(h) - 1
            inside = (values >= rec.lower) & ((values <= rec.upper) if last else (values < rec.upper))
            assert int(inside.sum()) == rec.count or math.isclose(rec.lower, rec.upper)


def test_density_matches_brute_force_kernel_sum(spark):
    rows = series_rows()
    df = spark.createDataFrame(rows, "series string, value double")
    dens = dg.gaussian_density(df, points=50).toPandas()
    assert set(dens["series"]) == {"a", "b"}
    for name in ("a", "b"):
        values = np.array([v for s, v in rows if s == name and v is not None])
        h = values.std(ddof=1) * len(values) ** -0.2
        d = dens[dens["series"] == name].sort_values("point")
        for rec in d.itertuples():
            z = (rec.x - values) / h
            ref = float(np.exp(-z * z / 2).sum() / (math.sqrt(2 * math.pi) * len(values) * h))
            assert math.isclose(rec.density, ref, rel_tol=1e-9)


def test_boosted_importance_shares_sum_to_one(spark, data_root):
    tables = f"{data_root}/sf0.001"
    shares = {r["feature"]: r["importance"] for r in modeling.feature_importance(spark, tables).collect()}
    assert set(shares) == set(PRICE_FEATURES)
    assert math.isclose(sum(shares.values()), 1.0, rel_tol=1e-9)
    assert all(v >= 0 for v in shares.values())
    counts = modeling.feature_split_counts(spark, tables).orderBy("rank").collect()
    splits = [r["splits"] for r in counts]
    assert splits == sorted(splits, reverse=True)
    # A feature with a share of the gain splits at least once.
    assert {f for f, v in shares.items() if v > 0} <= {r["feature"] for r in counts}


def test_scaling_uses_the_means_and_deviations_of_known_train_rows(spark, tables):
    frame = modeling.price_frame(spark, tables).toPandas().set_index("asin").sort_index()
    known = frame[(frame["split"] == "train") & frame["label"].notna()]
    x = frame[PRICE_FEATURES].astype(float).fillna(known[PRICE_FEATURES].astype(float).mean())
    train = x.loc[known.index]
    expected = (x - train.mean()) / train.std(ddof=0).replace(0, 1)
    got = modeling.standardize(spark, tables).toPandas().set_index("asin").sort_index()
    assert list(got.index) == list(frame.index)
    np.testing.assert_allclose(np.stack(got["scaled"]).astype(float), expected.to_numpy(), rtol=1e-6, atol=1e-8)


def test_holdout_scores_are_the_features_times_the_coefficients(spark, tables):
    terms = {r["term"]: r["coefficient"] for r in modeling.price_linear(spark, tables).collect()}
    scaled = {r["asin"]: r["scaled"] for r in modeling.standardize(spark, tables).collect()}
    scores = modeling.score_holdout(spark, tables).collect()
    assert scores
    for r in scores:
        expected = terms["intercept"] + sum(terms[name] * float(x) for name, x in zip(PRICE_FEATURES, scaled[r["asin"]]))
        assert math.isclose(r["prediction"], expected, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("estimator", ["linear", "forest", "boosted"])
def test_a_kept_model_scores_as_before(spark, tables, scratch, estimator):
    estimators = {"linear": md.linear_regression, "forest": lambda: md.random_forest(trees=3, depth=3),
                  "boosted": lambda: md.boosted_trees(rounds=2, depth=2)}
    frame = modeling.demand_frame(spark, tables)
    fitted = modeling.fit_demand_model(frame, estimators[estimator]())
    fitted.save(f"{scratch}/kept")
    expected = {r["asin"]: max(0.0, r["prediction"]) for r in fitted.transform(frame).collect()}
    got = {r["asin"]: r["predicted_sales"] for r in modeling.score_catalog_demand(spark, tables, f"{scratch}/kept").collect()}
    assert got == pytest.approx(expected)


def test_small_fits_run_at_the_same_time_and_large_ones_in_turn(spark):
    both = Barrier(2, timeout=20)
    assert sorted(md.side_by_side(spark, [both.wait, both.wait], rows=1000)) == [0, 1]
    running, most = [], []

    def fit():
        running.append(1)
        most.append(len(running))
        running.pop()

    md.side_by_side(spark, [fit, fit], rows=10**9)
    assert most == [1, 1]


def test_fits_take_a_partition_a_core_at_any_number_of_shuffle_partitions():
    assert [md.fit_partitions(rows, cores=12) for rows in (0, 45_000, 300_000, 12_000_000, 30_000_000)] == [1, 4, 12, 12, 36]
