"""Price and demand model jobs over current listings.

Every job builds the same feature frame from the current listings (one row
per product, split by a seeded hash of the key), fits on train rows only and
scores held-out rows with one ``transform``. The frame is checkpointed once
so the statistics pass, the fit and the scoring read a small table instead
of re-aggregating the raw listing rows.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import diagnostics as dg
from pricewise.operators import modeling as md
from pricewise.operators.listings import current_listings
from pricewise.plans.listings import _category_names, preview_listings
from pricewise.schema import DEMAND_FEATURES, LISTING_FIELDS, PRICE_FEATURES
from pricewise.session import materialize, new_work_dir
from pricewise.sources.files import find_paths
from pricewise.sources.tables import listing_rows


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_listings(listing_rows(spark, tables_dir))


def price_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpointed price-model frame: asin, split, seven features, label price."""
    return materialize(md.feature_frame(_listings(spark, tables_dir), "price"))


def demand_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpointed demand-model frame: asin, split, nine features, label sales."""
    return materialize(md.feature_frame(_listings(spark, tables_dir), "demand"))


def _holdout(frame: DataFrame) -> DataFrame:
    return frame.filter((F.col("split") == "test") & F.col("label").isNotNull())


def _predict_holdout(frame: DataFrame, fitted: md.FittedRegressor) -> DataFrame:
    scored = fitted.transform(_holdout(frame))
    return scored.select("asin", F.col("label").alias("actual"), F.col("prediction"))


# ---------------------------------------------------------------------------
# Inputs, split, assembly, scaling
# ---------------------------------------------------------------------------

def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test per current listing from a seeded hash of its key (about a fifth to test)."""
    from pricewise.functions import split_label
    from pricewise.operators.listings import current_rows
    cur = current_rows(listing_rows(spark, tables_dir), [])
    return cur.select("asin", split_label(F.col("asin")).alias("split"))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current listing projected onto both feature lists, with labels and split; NULLs kept."""
    cur = _listings(spark, tables_dir)
    parts = []
    for model_set, names in (("price", PRICE_FEATURES), ("demand", DEMAND_FEATURES)):
        frame = md.feature_frame(cur, model_set)
        parts.append(frame.select("asin", F.lit(model_set).alias("model_set"), "split",
                                  F.array(*[F.col(n) for n in names]).alias("features"),
                                  F.col("label").cast("double").alias("label")))
    return parts[0].unionByName(parts[1])


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven price features of every current listing in order, NULLs filled with train means."""
    frame = price_frame(spark, tables_dir)
    scaling = md.FeatureScaling.fit(frame.filter(F.col("split") == "train"), PRICE_FEATURES)
    return frame.select("asin", "split", F.array(*scaling.imputed()).alias("features"))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assembled price features centred and scaled with train statistics."""
    frame = price_frame(spark, tables_dir)
    scaling = md.FeatureScaling.fit(frame.filter(F.col("split") == "train"), PRICE_FEATURES)
    return frame.select("asin", "split", F.array(*scaling.scaled()).alias("scaled"))


# ---------------------------------------------------------------------------
# Linear price model and its diagnostics
# ---------------------------------------------------------------------------

def fit_price_model(frame: DataFrame, estimator) -> md.FittedRegressor:
    return md.fit_regressor(frame, PRICE_FEATURES, estimator)


def price_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares price model on scaled train features."""
    fitted = fit_price_model(price_frame(spark, tables_dir), md.linear_regression())
    terms = [("intercept", float(fitted.model.intercept))]
    terms += [(n, float(c)) for n, c in zip(PRICE_FEATURES, fitted.model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def _linear_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = price_frame(spark, tables_dir)
    return _predict_holdout(frame, fit_price_model(frame, md.linear_regression()))


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out current listings scored with the fitted linear price model."""
    return _linear_holdout(spark, tables_dir)


def regression_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the linear price model on held-out listings."""
    return dg.regression_errors(_linear_holdout(spark, tables_dir)).select("n", "mae")


def regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the linear price model on held-out listings."""
    return dg.regression_errors(_linear_holdout(spark, tables_dir)).select("n", "rmse")


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out actual and predicted prices with the identity line's end points."""
    pred = _linear_holdout(spark, tables_dir)
    return _with_identity_line(pred)


def _with_identity_line(pred: DataFrame) -> DataFrame:
    ends = pred.agg(F.min("actual").alias("line_min"), F.max("actual").alias("line_max"))
    return pred.crossJoin(F.broadcast(ends)).select("asin", "actual", "prediction", "line_min", "line_max")


def _series(pred: DataFrame) -> DataFrame:
    return pred.select(F.explode(F.array(
        F.struct(F.lit("actual").alias("series"), F.col("actual").alias("value")),
        F.struct(F.lit("predicted").alias("series"), F.col("prediction").alias("value")))).alias("s")).select("s.*")


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic equal-width histograms of held-out actual and predicted prices."""
    return dg.auto_histogram(_series(_linear_holdout(spark, tables_dir)))


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel densities of held-out actual and predicted prices on a 200-point grid."""
    return dg.gaussian_density(_series(_linear_holdout(spark, tables_dir)))


def model_price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel densities of held-out actual and predicted prices for each of the compared price models."""
    frame, found = price_frame(spark, tables_dir), None
    for name, fitted in fit_price_models(frame, sum(_split_sizes(frame))).items():
        pred = materialize(_predict_holdout(frame, fitted))
        density = dg.gaussian_density(_series(pred)).select(F.lit(name).alias("model"), "series", "point", "x", "density")
        found = density if found is None else found.unionByName(density)
    return found


def model_error_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the linear price model per listing category."""
    cur = _listings(spark, tables_dir)
    frame = materialize(md.feature_frame(cur, "price", keep=["category_id"]))
    fitted = md.fit_regressor(frame, PRICE_FEATURES, md.linear_regression())
    scored = fitted.transform(_holdout(frame)).select(
        "category_id", F.col("label").alias("actual"), "prediction")
    errors = dg.regression_errors(scored, ["category_id"])
    names = _category_names(spark, tables_dir).select("category_id", "category_name")
    return errors.join(names, "category_id", "left").select("category_id", "category_name", "n", "mae", "rmse")


# ---------------------------------------------------------------------------
# Tree models
# ---------------------------------------------------------------------------

def price_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a 100-tree random-forest price model."""
    frame = price_frame(spark, tables_dir)
    return _predict_holdout(frame, fit_price_model(frame, md.random_forest()))


def price_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the boosted-tree price model."""
    frame = price_frame(spark, tables_dir)
    return _predict_holdout(frame, fit_price_model(frame, md.boosted_trees()))


def _saved_boosted_price_model(spark: SparkSession, tables_dir: str) -> str:
    frame = price_frame(spark, tables_dir)
    fitted = fit_price_model(frame, md.boosted_trees())
    uri = new_work_dir(spark, "boosted-price-model")
    fitted.save(uri)
    return f"{uri}/model"


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price feature's share of the boosted price model's total split gain."""
    nodes = dg.tree_nodes(spark, _saved_boosted_price_model(spark, tables_dir))
    return dg.split_gain_shares(nodes, PRICE_FEATURES)


def feature_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each price feature splits a node of the boosted price model, ranked."""
    nodes = dg.tree_nodes(spark, _saved_boosted_price_model(spark, tables_dir))
    return dg.split_counts(nodes, PRICE_FEATURES)


def fit_demand_model(frame: DataFrame, estimator=None) -> md.FittedRegressor:
    """The boosted demand model fitted on train rows with known sales."""
    return md.fit_regressor(frame, DEMAND_FEATURES, estimator or md.boosted_trees())


def demand_model(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Fit the boosted demand model, keep it with its train statistics, and predict held-out listings."""
    frame = demand_frame(spark, tables_dir)
    fitted = fit_demand_model(frame)
    fitted.save(model_uri or new_work_dir(spark, "demand-model"))
    return _predict_holdout(frame, fitted).withColumn("actual", F.col("actual").cast("double"))


def score_catalog_demand(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Every current listing scored at its current price with the boosted demand model.

    The model that ``demand_model`` kept at ``model_uri`` is used if given; otherwise one is fitted.
    """
    frame = demand_frame(spark, tables_dir)
    return _demand_scores(frame, md.load_regressor(spark, model_uri) if model_uri else fit_demand_model(frame))


def _demand_scores(frame: DataFrame, fitted: md.FittedRegressor) -> DataFrame:
    return fitted.transform(frame).select(
        "asin", F.col("label").cast("bigint").alias("actual_sales"),
        F.greatest(F.lit(0.0), F.nanvl(F.col("prediction"), F.lit(0.0))).alias("predicted_sales"))


def _split_sizes(frame: DataFrame) -> tuple[int, int]:
    """How many listings with a known label are in the train and in the test split."""
    known = frame.filter(F.col("label").isNotNull())
    return tuple(known.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test")).first())


def price_estimators() -> dict:
    """The compared price models by name."""
    return {"linear": md.linear_regression(), "forest": md.random_forest(), "boosted": md.boosted_trees()}


def fit_price_models(frame: DataFrame, rows: int) -> dict[str, md.FittedRegressor]:
    """The compared price models by name, fitted on a frame of ``rows`` listings."""
    models = price_estimators()
    fits = [partial(fit_price_model, frame, estimator) for estimator in models.values()]
    return dict(zip(models, md.side_by_side(frame.sparkSession, fits, rows)))


def price_model_comparison(spark: SparkSession, tables_dir: str, report_uri: str | None = None,
                           listings: DataFrame | None = None) -> DataFrame:
    """Linear, forest and boosted price models on one split: hold-out MAE and RMSE per model.

    ``listings`` takes a typed listings table, such as that of
    ``load_listing_files``, in place of the current listings of ``tables_dir``.
    Also writes, below ``report_uri``, the boosted model's feature
    importances, predicted-versus-actual, histogram and density tables per
    model and the preview of the first 20 current listings.
    """
    frame = price_frame(spark, tables_dir) if listings is None else materialize(md.feature_frame(listings, "price"))
    sizes = _split_sizes(frame)
    uri = (report_uri or new_work_dir(spark, "price-models")).rstrip("/")
    rows = []
    for name, fitted in fit_price_models(frame, sum(sizes)).items():
        pred = materialize(_predict_holdout(frame, fitted))
        err = dg.regression_errors(pred).first()
        rows.append((name, *sizes, err["mae"], err["rmse"]))
        _with_identity_line(pred).write.parquet(f"{uri}/predicted_vs_actual/model={name}")
        dg.auto_histogram(_series(pred)).write.parquet(f"{uri}/histogram/model={name}")
        dg.gaussian_density(_series(pred)).write.parquet(f"{uri}/density/model={name}")
        if name == "boosted":
            fitted.save(f"{uri}/boosted")
            dg.split_gain_shares(dg.tree_nodes(spark, f"{uri}/boosted/model"), PRICE_FEATURES) \
                .write.parquet(f"{uri}/feature_importance")
    preview = preview_listings(spark, tables_dir) if listings is None else listings.select(*LISTING_FIELDS).orderBy("asin").limit(20)
    preview.write.parquet(f"{uri}/preview")
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, mae double, rmse double")


def leak_free_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out errors of the price and demand models without features computed from their own label.

    Such features give the label away in training and are unknown in use, so
    only these errors say how well a price or a demand can be predicted.
    """
    cur, fits = materialize(_listings(spark, tables_dir)), []

    def errors(frame, sizes, names, label, name, estimator):
        found = _holdout_errors(frame, md.fit_regressor(frame, md.leak_free(names, label), estimator)).first()
        return label, name, *sizes, found["mae"], found["rmse"]

    for model_set, estimators in (("price", price_estimators()), ("demand", {"boosted": md.boosted_trees()})):
        frame = materialize(md.feature_frame(cur, model_set))
        sizes = _split_sizes(frame)
        fits += [partial(errors, frame, sizes, *md.FEATURE_SETS[model_set], *model) for model in estimators.items()]
    rows = md.side_by_side(spark, fits, cur.count())
    return spark.createDataFrame(rows, "label string, model string, n_train bigint, n_test bigint, mae double, rmse double")


# ---------------------------------------------------------------------------
# Fitting in one run, scoring in later ones
# ---------------------------------------------------------------------------

def keep_demand_model(lines: DataFrame, before: date, models_uri: str) -> bool:
    """Fit the demand model on listing lines captured before a day and keep it below ``models_uri``.

    False, and nothing kept, where no such line has a known sales volume.
    """
    known = current_listings(lines.filter(F.col("captured_at") < F.lit(before)), [])
    frame = materialize(md.feature_frame(known, "demand"))
    if _split_sizes(frame)[0] == 0:
        return False
    fit_demand_model(frame).save(f"{models_uri}/before={before}/{uuid.uuid4().hex}")
    return True


def kept_demand_model(spark: SparkSession, day: date, models_uri: str) -> md.FittedRegressor | None:
    """The newest model below ``models_uri`` that saw nothing captured on ``day`` or later; None without one."""
    # The scaling is written last, so a model without it was never finished.
    kept = [path for path in find_paths(spark, f"{models_uri}/before=*/*/scaling/_SUCCESS")
            if path.rpartition("/before=")[2][:10] <= day.isoformat()]
    return md.load_regressor(spark, kept[-1].removesuffix("/scaling/_SUCCESS")) if kept else None


def score_new_listings(spark: SparkSession, tables_dir: str, models_uri: str | None = None) -> DataFrame:
    """Score the listings of the last captured day with a demand model kept from the days before.

    The model is fitted only where ``models_uri`` holds none for that day yet,
    so further runs on that day score without fitting.
    """
    lines, uri = listing_rows(spark, tables_dir), models_uri or new_work_dir(spark, "demand-models")
    day = lines.agg(F.to_date(F.max("captured_at"))).first()[0]
    fitted = None
    if day is not None and (find_paths(spark, f"{uri}/before={day}/*/scaling/_SUCCESS") or keep_demand_model(lines, day, uri)):
        fitted = kept_demand_model(spark, day, uri)
    if fitted is None:
        return spark.createDataFrame([], "asin string, actual_sales bigint, predicted_sales double")
    new = current_listings(lines.filter(F.to_date("captured_at") == F.lit(day)), [])
    return _demand_scores(md.feature_frame(new, "demand"), fitted)


# ---------------------------------------------------------------------------
# Price optimization with the boosted demand model
# ---------------------------------------------------------------------------

RECOMMENDATION_COLUMNS = [
    "current_price",
    "optimal_price",
    "price_change_percentage",
    "current_profit_estimate",
    "optimal_profit_estimate",
    "profit_improvement_percentage",
    "projected_sales",
]


def model_price_search(listings: DataFrame, fitted: md.FittedRegressor, policy=None, curves: bool = False,
                       cost: str | None = None, curves_uri: str | None = None) -> DataFrame:
    """Search the candidate grid of every listing with a fitted demand model.

    Candidates (plus one baseline row at the current price) are exploded,
    their price-dependent features recomputed, all scored in one
    ``transform`` and folded back per product. ``cost`` names a column of unit
    costs; without it they are the policy's share of the list price.
    ``curves`` adds every product's response curve as arrays. For whole catalogs,
    ``curves_uri`` names a new folder for the curves, one row per candidate:
    these rows are not shuffled, and the search reads the scores again from disk.
    """
    from pricewise.operators import optimize as opt
    policy = policy or opt.DEFAULT_POLICY
    unit_cost = F.col(cost) if cost else opt.unit_cost(F.col(opt.LIST), policy)
    bounded = opt.with_bounds(listings, policy)
    ok = bounded.filter(F.col("status") == opt.STATUS_OK)
    cand = opt.exploded_candidates(ok, policy)
    cols = md.feature_columns(price=F.col("candidate_price"))
    feats = cand.select("asin", "step", "candidate_price", opt.PRICE, unit_cost.alias("_cost"),
                        *[cols[n].alias(n) for n in DEMAND_FEATURES])
    scored = fitted.transform(feats)
    sales = F.greatest(F.lit(0.0), F.nanvl(F.col("prediction"), F.lit(0.0)))
    scored = scored.withColumn("projected_sales", sales).withColumn(
        "profit", (F.col("candidate_price") - F.col("_cost")) * F.col("projected_sales"))
    if curves_uri:
        scored = materialize(scored.select("asin", "step", "candidate_price", opt.PRICE, "projected_sales", "profit"))
        (scored.filter("step >= 0").select("asin", F.col("step").cast("int").alias("step"), "candidate_price", "profit", "projected_sales")
         .write.parquet(curves_uri))
    return opt.fold_candidates(scored, [opt.PRICE], policy, curves=curves)


def _recommendation_table(listings: DataFrame, fitted: md.FittedRegressor, title, curves: bool = False,
                          curves_uri: str | None = None) -> DataFrame:
    from pricewise.operators import optimize as opt
    bounded = opt.with_bounds(listings).select("asin", "status", title.alias("product_title"), opt.PRICE)
    searched = model_price_search(listings, fitted, curves=curves, curves_uri=curves_uri)
    rec = searched.select(
        "asin", "optimal_price", "price_change_percentage",
        F.col("current_profit").alias("current_profit_estimate"),
        F.col("optimal_profit").alias("optimal_profit_estimate"),
        "profit_improvement_percentage", "projected_sales",
        *(["best_step", "prices", "profits", "sales"] if curves else []))
    out = bounded.join(rec, "asin", "left").withColumn(
        "current_price", F.when(F.col("status") == opt.STATUS_OK, F.col(opt.PRICE)))
    return out


def _holdout_errors(frame: DataFrame, fitted: md.FittedRegressor) -> DataFrame:
    pred = _predict_holdout(frame, fitted)
    return dg.regression_errors(pred.withColumn("actual", F.col("actual").cast("double")))


def catalog_price_optimization(spark: SparkSession, tables_dir: str, out_uri: str | None = None,
                               listings: DataFrame | None = None) -> DataFrame:
    """Fit the boosted demand model and recommend the most profitable grid price for every current listing.

    ``listings`` takes a typed listings table, such as that of
    ``load_listing_files``, in place of the current listings of ``tables_dir``.
    Writes, below ``out_uri``: the demand model, its hold-out MAE and RMSE, the
    recommendation table and the 30-step response curve of every eligible
    product. Returns the recommendation table as written.
    """
    cur = materialize(_listings(spark, tables_dir) if listings is None else listings)
    frame = materialize(md.feature_frame(cur, "demand"))
    fitted = fit_demand_model(frame)
    uri = (out_uri or new_work_dir(spark, "price-optimization")).rstrip("/")
    fitted.save(f"{uri}/demand_model")
    _holdout_errors(frame, fitted).write.parquet(f"{uri}/demand_metrics")
    table = _recommendation_table(cur, fitted, F.col("product_title"), curves_uri=f"{uri}/response_curves")
    recs = table.select("asin", "status", "product_title", *RECOMMENDATION_COLUMNS)
    recs.write.parquet(f"{uri}/recommendations")
    return spark.read.parquet(f"{uri}/recommendations")


def optimize_sampled_products(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42,
                              out_uri: str | None = None) -> DataFrame:
    """The quick run: five sampled products searched with the boosted demand model fitted on all train rows.

    Stores a five-line text report and the response curve of each sampled
    product below ``out_uri``.
    """
    from pricewise.functions import decode_entities, round_half_away, sample_hash
    cur = materialize(_listings(spark, tables_dir))
    frame = materialize(md.feature_frame(cur, "demand"))
    fitted = fit_demand_model(frame)
    sample = cur.withColumn("_h", sample_hash(F.col("asin"), seed)).orderBy("_h", "asin").limit(n).drop("_h")
    title = F.coalesce(decode_entities(F.col("product_title")), F.lit("Unknown Product"))
    table = materialize(_recommendation_table(sample, fitted, title, curves=True))
    uri = (out_uri or new_work_dir(spark, "sampled-optimization")).rstrip("/")
    table.filter(F.col("prices").isNotNull()).select("asin", "prices", "profits", "sales") \
        .write.parquet(f"{uri}/response_curves")
    line = F.concat_ws(
        " | ", F.concat(F.substring(F.col("product_title"), 1, 50), F.lit("...")),
        F.concat(F.lit("current $"), F.format_number(round_half_away(F.col("current_price"), 2), 2)),
        F.concat(F.lit("optimal $"), F.format_number(round_half_away(F.col("optimal_price"), 2), 2)),
        F.concat(F.lit("change "), F.format_number(round_half_away(F.col("price_change_percentage"), 1), 1), F.lit("%")),
        F.concat(F.lit("profit +"), F.format_number(round_half_away(F.col("profit_improvement_percentage"), 1), 1),
                 F.lit("%")),
        F.concat(F.lit("units "), F.format_number(round_half_away(F.col("projected_sales"), 0), 0)))
    # At most ``n`` lines: one small text file.
    report = table.select(F.when(F.col("status") == "ok", line).otherwise(
        F.concat(F.col("product_title"), F.lit(" | "), F.col("status"))).alias("value"))
    report.coalesce(1).write.text(f"{uri}/report")
    return table.select("asin", "status", "product_title", *RECOMMENDATION_COLUMNS)
