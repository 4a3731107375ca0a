"""Model diagnostics as tables: errors, histograms, densities and tree statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.quantiles import exact_percentiles


def regression_errors(pred: DataFrame, keys: list[str] = (), actual: str = "actual",
                      prediction: str = "prediction") -> DataFrame:
    """``n``, mean absolute error and root mean squared error, per group of ``keys`` (or overall)."""
    err = F.col(actual) - F.col(prediction)
    aggs = [F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")]
    return pred.groupBy(*keys).agg(*aggs) if keys else pred.agg(*aggs)


def auto_histogram(values: DataFrame, series: str = "series", value: str = "value") -> DataFrame:
    """Equal-width histogram per series with an automatic bin count; empty bins included.

    Width ``w = min(R / (log2 n + 1), max(2 IQR / n^(1/3), R / (2 sqrt n)))``
    with ``R`` the range and the IQR from exact interpolated quartiles; bins
    ``k = ceil(R / w)`` (1 when ``R`` is 0). Bins are closed below and open
    above, except the last, which holds the maximum. Only per-series
    statistics and bin counts are shuffled.
    """
    v = values.select(F.col(series).alias("series"), F.col(value).cast("double").alias("v")).filter(
        F.col("v").isNotNull())
    basic = v.groupBy("series").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    quart = exact_percentiles(v, ["series"], "v", {"q1": 0.25, "q3": 0.75}).drop("n")
    stats = basic.join(quart, "series")
    n = F.col("n").cast("double")
    r = F.col("hi") - F.col("lo")
    sturges = r / (F.log2(n) + F.lit(1.0))
    fd = F.greatest(F.lit(2.0) * (F.col("q3") - F.col("q1")) / F.pow(n, F.lit(1.0 / 3.0)), r / (F.lit(2.0) * F.sqrt(n)))
    width = F.least(sturges, fd)
    bins = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width).cast("int"))
    stats = stats.withColumn("k", bins).select("series", "lo", "hi", "k")
    # Statistics are one row per series: broadcast them to the value scan.
    binned = v.join(F.broadcast(stats), "series").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / F.col("k"))).cast("int"),
                    F.col("k") - 1)))
    counts = binned.groupBy("series", "bin").agg(F.count("*").alias("count"))
    all_bins = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    edges = all_bins.select(
        "series", "bin",
        (F.col("lo") + F.col("bin") * step).alias("lower"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * step)
        .alias("upper"))
    return edges.join(counts, ["series", "bin"], "left").select(
        "series", F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"))


def gaussian_density(values: DataFrame, series: str = "series", value: str = "value", points: int = 200) -> DataFrame:
    """Gaussian kernel density per series on ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule ``stddev_samp * n^(-1/5)``. Each value meets the
    (broadcast, fixed-size) grid of its series and the kernel sums are
    combined map-side, so only ``points`` partial sums per task are shuffled.
    Series with fewer than two values or no spread give no rows.
    """
    v = values.select(F.col(series).alias("series"), F.col(value).cast("double").alias("v")).filter(
        F.col("v").isNotNull())
    stats = v.groupBy("series").agg(F.count("*").alias("n"), F.stddev_samp("v").alias("sd"),
                                    F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
            F.col("lo") + F.col("point") * ((F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))))
    grid = grid.select("series", "point", "x", "n", "h")
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    summed = v.join(F.broadcast(grid), "series").groupBy("series", "point").agg(
        F.first("x").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"), F.sum(kernel).alias("_s"))
    return summed.select("series", F.col("point").cast("int").alias("point"), "x",
                         (F.col("_s") / (F.col("n").cast("double") * F.col("h"))).alias("density"))


def tree_nodes(spark, model_uri: str) -> DataFrame:
    """Nodes of a saved tree-ensemble model as a table (``treeID`` and ``nodeData``)."""
    return spark.read.parquet(f"{model_uri}/data")


def split_gain_shares(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Each feature's share of the total loss reduction over all internal nodes (0 when unused)."""
    internal = nodes.filter(F.col("nodeData.leftChild") >= 0)
    gain = internal.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(
        F.sum(F.col("nodeData.gain") * F.col("nodeData.rawCount").cast("double")).alias("g"))
    spark = nodes.sparkSession
    names = spark.createDataFrame(list(enumerate(feature_names)), "idx int, feature string")
    joined = names.join(gain, "idx", "left").withColumn("g", F.coalesce(F.col("g"), F.lit(0.0)))
    total = joined.agg(F.sum("g").alias("t"))
    return joined.crossJoin(F.broadcast(total)).select(
        "feature", F.when(F.col("t") > 0, F.col("g") / F.col("t")).otherwise(F.lit(0.0)).alias("importance"))


def split_counts(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Internal nodes per feature, ranked from most to least used; unused features absent."""
    internal = nodes.filter(F.col("nodeData.leftChild") >= 0)
    counts = internal.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(F.count("*").alias("splits"))
    spark = nodes.sparkSession
    names = spark.createDataFrame(list(enumerate(feature_names)), "idx int, feature string")
    joined = counts.join(names, "idx")
    ranked = joined.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("splits").desc(), F.col("feature").asc())))
    return ranked.select("feature", "splits", F.col("rank").cast("int").alias("rank"))
