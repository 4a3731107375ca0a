"""Exact percentiles with linear interpolation, without pulling a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one category holds a large share of the
rows. This operator reaches the same exact answer in three aggregate passes:

1. per group, the count and approximate quantiles just below and above each
   wanted rank (bounded-memory sketches with map-side merging);
2. per group, how many values fall below each bracket and inside it, which
   proves the bracket holds the wanted ranks (a group whose sketch missed is
   widened to its whole range);
3. only the values inside the brackets (a tiny fraction of each group) are
   counted, once per distinct value. Running sums over these counts tell which
   values stand at the two neighbours of each wanted position, and these are
   interpolated. So a value that a large share of the rows holds is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _on(keys: list[str], left: DataFrame, right: DataFrame):
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      accuracy: int = 10000, count_name: str = "n") -> DataFrame:
    """Per group of ``keys``: the count of non-NULL ``value`` and one column per named probability.

    The percentile at ``p`` is the value at 0-based position ``p * (n - 1)`` of
    the sorted group, interpolated linearly between its two neighbours.
    """
    names = list(probs)
    margin = 3.0 / accuracy
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())

    lows = [max(0.0, probs[n] - margin) for n in names]
    highs = [min(1.0, probs[n] + margin) for n in names]
    stats = vals.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
    )
    # One row per group and wanted probability.
    stats = stats.select(
        *keys, "_n",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(probs[n]) for n in names]).alias("p"),
                                  F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("_i", "_b"))
    stats = stats.select(*keys, "_n", "_i", F.col("_b.p").alias("_p"), F.col("_b.lo").alias("_L"),
                         F.col("_b.hi").alias("_U"))
    pos = F.col("_p") * (F.col("_n") - 1).cast("double")
    stats = stats.withColumns({"_pos": pos, "_r0": F.floor(pos), "_r1": F.ceil(pos)})

    s = stats.alias("s")
    v = vals.alias("v")
    joined = v.join(s, _on(keys, v, s)).select(
        *[F.col(f"s.{k}").alias(k) for k in keys], "_i", "_v", "_L", "_U")
    counts = joined.groupBy(*keys, "_i").agg(
        F.count(F.when(F.col("_v") < F.col("_L"), 1)).alias("_below"),
        F.count(F.when((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U")), 1)).alias("_inside"),
    )
    c = counts.alias("c")
    checked = s.join(c, _on(keys + ["_i"], s, c)).select(
        *[F.col(f"s.{k}").alias(k) for k in keys], "s._i", "_n", "_pos", "_r0", "_r1", "_L", "_U", "_below", "_inside")
    holds = (F.col("_below") <= F.col("_r0")) & (F.col("_below") + F.col("_inside") > F.col("_r1"))
    brackets = checked.withColumns({
        "_L": F.when(holds, F.col("_L")).otherwise(F.lit(float("-inf"))),
        "_U": F.when(holds, F.col("_U")).otherwise(F.lit(float("inf"))),
        "_below": F.when(holds, F.col("_below")).otherwise(F.lit(0).cast("bigint")),
    })

    b = brackets.alias("b")
    v2 = vals.alias("v2")
    inside = v2.join(b, _on(keys, v2, b)).filter((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U"))).select(
        *[F.col(f"b.{k}").alias(k) for k in keys], "_i", "_v", "_n", "_pos", "_r0", "_r1", "_below")
    group = [*keys, "_i", "_n", "_pos", "_r0", "_r1", "_below"]
    counted = inside.groupBy(*group, "_v").agg(F.count("*").alias("_copies"))
    # Positions of a value are those from the end of the last smaller value up to its own end.
    upto = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("_end", F.col("_below") + F.sum("_copies").over(upto))
    holds_position = [(F.col(r) >= F.col("_end") - F.col("_copies")) & (F.col(r) < F.col("_end")) for r in ("_r0", "_r1")]
    picked = placed.groupBy(*group).agg(*[F.max(F.when(held, F.col("_v"))).alias(v) for held, v in zip(holds_position, ("_v0", "_v1"))])
    interpolated = picked.withColumn(
        "_q", F.col("_v0") + (F.col("_pos") - F.col("_r0").cast("double")) * (F.col("_v1") - F.col("_v0")))
    wide = interpolated.groupBy(*keys).agg(
        F.first("_n").alias(count_name),
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)])
    return wide
