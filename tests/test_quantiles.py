"""Exact percentiles against numpy's linear interpolation, including a hot group, ties, NULLs and tiny groups."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricewise.operators.quantiles import exact_percentiles

PROBS = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def build_rows(seed: int = 7) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    # A hot group holding most rows, with heavy ties.
    rows += [("hot", float(v)) for v in rng.integers(0, 50, size=6000)]
    rows += [("wide", float(v)) for v in rng.normal(100.0, 30.0, size=900)]
    rows += [("one", 4.25)]
    rows += [("two", 1.0), ("two", 3.0)]
    rows += [("same", 7.0)] * 11
    rows += [("nulls", None), ("nulls", 2.0), ("nulls", None), ("nulls", -5.0)]
    rows += [("only_null", None)]
    rows += [(None, 10.0), (None, 20.0), (None, 40.0)]
    return rows


def expected(rows):
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    return {k: (len(v), {n: float(np.percentile(np.array(v), p * 100)) for n, p in PROBS.items()})
            for k, v in groups.items()}


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_matches_numpy(spark, accuracy):
    rows = build_rows()
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", PROBS, accuracy=accuracy).collect()}
    want = expected(rows)
    assert set(got) == set(want)
    for key, (n, pcts) in want.items():
        assert got[key]["n"] == n
        for name, value in pcts.items():
            assert math.isclose(got[key][name], value, rel_tol=1e-9, abs_tol=1e-9), (key, name)


def test_no_keys_gives_one_row(spark):
    values = [float(v) for v in range(101)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    (row,) = exact_percentiles(df, [], "v", {"median": 0.5, "p90": 0.9}).collect()
    assert row["n"] == 101
    assert row["median"] == 50.0
    assert math.isclose(row["p90"], 90.0)
