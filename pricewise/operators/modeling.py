"""Model inputs, train-only imputation and scaling, and MLlib regressors.

The feature table has one row per current listing: its key, the ``split``
(a seeded hash of the key), the model's features as double columns and the
label. Imputation means and scaling deviations are fitted on train rows with
a known label in one global aggregate; only those few numbers reach the
driver. Fitting is MLlib's (normal-equation least squares, random forest,
gradient-boosted trees); scoring is one ``transform`` over any number of rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from pricewise import functions as fx
from pricewise.schema import DEMAND_FEATURES, DEMAND_LABEL, PRICE_FEATURES, PRICE_LABEL, SHORT_NAMES

FEATURE_SETS = {"price": (PRICE_FEATURES, PRICE_LABEL), "demand": (DEMAND_FEATURES, DEMAND_LABEL)}

MODEL_KINDS = {kind.__name__: kind for kind in (LinearRegressionModel, RandomForestRegressionModel, GBTRegressionModel)}

# Every tree takes a job per level over all partitions. Below the first number of rows, starting
# a task takes longer than its work; the second keeps a partition's cached rows small.
LEAST_ROWS, MOST_ROWS = 10_000, 1_000_000

#: Each derived feature, and the listing values that it is computed from.
DERIVED_FEATURES = {
    "discount_percentage": (fx.discount_percentage, ("price", "list")),
    "offer_intensity": (fx.offer_intensity, ("offers", "min_offer")),
    "weighted_rating": (fx.weighted_rating, ("rating", "sales")),
    "price_competitiveness": (fx.price_competitiveness, ("price", "min_offer")),
}


def leak_free(names: list[str], label: str) -> list[str]:
    """The features among ``names`` that are not computed from ``label``."""
    return [n for n in names if label not in (DERIVED_FEATURES[n][1] if n in DERIVED_FEATURES else (n,))]


def feature_columns(price: Column | None = None) -> dict[str, Column]:
    """Every model feature as a double column over a typed listing; ``price`` overrides the price."""
    c = {short: F.col(name).cast("double") for short, name in SHORT_NAMES.items()}
    if price is not None:
        c["price"] = price
    return c | {name: feature(*[c[value] for value in values]) for name, (feature, values) in DERIVED_FEATURES.items()}


def feature_frame(listings: DataFrame, model_set: str, keep: list[str] = (), seed: int = 42,
                  test_share: float = 0.2) -> DataFrame:
    """``asin``, ``split``, the model set's features (in order), ``label`` and any ``keep`` columns."""
    names, label = FEATURE_SETS[model_set]
    cols = feature_columns()
    return listings.select(
        "asin", *keep, fx.split_label(F.col("asin"), seed, test_share).alias("split"),
        *[cols[n].alias(n) for n in names], cols[label].alias("label"))


@dataclass
class FeatureScaling:
    """Train means (for NULLs) and population deviations (0 replaced by 1) per feature."""

    names: list[str]
    means: list[float | None]
    deviations: list[float]
    rows: int = 0

    @classmethod
    def fit(cls, train: DataFrame, names: list[str]) -> "FeatureScaling":
        """One aggregate over train rows with a known label.

        The deviation is that of the imputed column: imputed values sit at the
        mean, so ``var_pop(imputed) = var_pop(known) * known / rows``.
        """
        rows = train.filter(F.col("label").isNotNull())
        aggs = [F.count("*").alias("_rows")]
        for n in names:
            aggs += [F.avg(n).alias(f"m_{n}"), F.var_pop(n).alias(f"v_{n}"), F.count(n).alias(f"c_{n}")]
        r = rows.agg(*aggs).first()
        means, devs = [], []
        for n in names:
            m, v, c = r[f"m_{n}"], r[f"v_{n}"], r[f"c_{n}"]
            means.append(None if m is None else float(m))
            sd = 0.0 if v is None or not r["_rows"] else math.sqrt(float(v) * c / r["_rows"])
            devs.append(sd if sd > 0 else 1.0)
        return cls(list(names), means, devs, r["_rows"])

    def imputed(self) -> list[Column]:
        return [F.coalesce(F.col(n), F.lit(m).cast("double")) if m is not None else F.col(n)
                for n, m in zip(self.names, self.means)]

    def scaled(self) -> list[Column]:
        return [(c - F.lit(m if m is not None else 0.0)) / F.lit(d)
                for c, m, d in zip(self.imputed(), self.means, self.deviations)]

    def to_json(self) -> str:
        return json.dumps({"names": self.names, "means": self.means, "deviations": self.deviations})

    @classmethod
    def from_json(cls, text: str) -> "FeatureScaling":
        d = json.loads(text)
        return cls(d["names"], d["means"], d["deviations"])


def linear_regression() -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True)


def random_forest(seed: int = 42, trees: int = 100, depth: int = 10) -> RandomForestRegressor:
    """Bootstrap forest considering every feature at each split."""
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", bootstrap=True,
                                 subsamplingRate=1.0, seed=seed)


def boosted_trees(seed: int = 42, rounds: int = 100, depth: int = 6, step: float = 0.1,
                  sampling: float = 0.8) -> GBTRegressor:
    """Squared-error gradient boosting with row and feature sampling."""
    return GBTRegressor(maxIter=rounds, maxDepth=depth, stepSize=step, subsamplingRate=sampling,
                        featureSubsetStrategy=str(sampling), lossType="squared", seed=seed)


@dataclass
class FittedRegressor:
    """A fitted MLlib model together with the train statistics used to prepare its inputs."""

    scaling: FeatureScaling
    model: object
    extra: dict = field(default_factory=dict)

    def vectors(self, df: DataFrame) -> DataFrame:
        # A feature without any known train value has no mean: its NULLs become 0.
        return df.withColumn("features", array_to_vector(F.array(*[F.coalesce(c, F.lit(0.0)) for c in self.scaling.scaled()])))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows carrying the feature columns (NULLs allowed)."""
        return self.model.transform(self.vectors(df)).drop("features")

    def save(self, uri: str) -> None:
        """Keep the model and its train statistics in the new folder ``uri``."""
        self.model.save(f"{uri}/model")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(self.scaling.to_json(), type(self.model).__name__)], "scaling string, kind string") \
            .coalesce(1).write.json(f"{uri}/scaling")


def load_regressor(spark: SparkSession, uri: str) -> FittedRegressor:
    """The model kept at ``uri`` by ``FittedRegressor.save``, ready to score without fitting again."""
    kept = spark.read.schema("scaling string, kind string").json(f"{uri}/scaling").first()
    return FittedRegressor(FeatureScaling.from_json(kept["scaling"]), MODEL_KINDS[kept["kind"]].load(f"{uri}/model"))


def fit_partitions(rows: int, cores: int) -> int:
    """Partitions to fit ``rows`` on: one a core, fewer for a small table, and a multiple of the cores for a very large one."""
    return max(1, min(rows // LEAST_ROWS, cores * math.ceil(rows / (cores * MOST_ROWS))))


def side_by_side(spark: SparkSession, fits: list[Callable], rows: int) -> list:
    """The results of independent fits on about ``rows`` rows each, in order.

    The short stages of one small fit leave most cores idle, so several run at
    a time. Large ones fill the cluster and its memory alone and take turns.
    """
    at_once = min(len(fits), spark.sparkContext.defaultParallelism * MOST_ROWS // max(rows, 1))
    if at_once <= 1:
        return [fit() for fit in fits]
    with ThreadPool(at_once) as pool:
        return pool.map(lambda fit: fit(), map(inheritable_thread_target(spark), fits), chunksize=1)


def merge_equal_rows(train: DataFrame, names: list[str]) -> DataFrame:
    """One row for all rows of a product with equal features: their mean ``label``, and their number as ``weight``.

    For squared error a model fits these rows exactly as it fits the single
    ones, since no split can part rows with equal features.
    """
    return train.groupBy("asin", *names).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))


def fit_regressor(frame: DataFrame, names: list[str], estimator, partitions: int | None = None,
                  merge: bool = False) -> FittedRegressor:
    """Fit ``estimator`` on the train rows of a feature frame with a known label.

    Rows are placed by a hash of the key and sorted, so a rerun with the same
    seed and partition count sees the same rows in the same order and draws
    the same samples. ``merge`` is for frames with many rows a product: rows
    with equal features are fitted, and sampled, as one weighted row.
    """
    train = frame.filter((F.col("split") == "train") & F.col("label").isNotNull())
    scaling = FeatureScaling.fit(train, names)
    spark = frame.sparkSession
    n = partitions or fit_partitions(scaling.rows, spark.sparkContext.defaultParallelism)
    fitted = FittedRegressor(scaling, None)
    placed, columns, order = train.repartition(n, "asin"), ["features", "label"], ["asin"]
    if merge:
        placed, columns, order = merge_equal_rows(placed, names), [*columns, "weight"], ["asin", *names]
        estimator = estimator.copy().setWeightCol("weight")
    data = fitted.vectors(placed.sortWithinPartitions(*order)).select(*columns).persist()
    try:
        fitted.model = estimator.fit(data)
    finally:
        data.unpersist()
    return fitted

