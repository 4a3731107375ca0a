"""Each query with reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import pricewise.plans as plans
from pricewise.plans import listings, modeling, pricing, publishing, replies, sales
from tests.compare import assert_same_rows, duckdb_result, spark_rows

SQL_DIR = Path(plans.__file__).parent
MODULES = (listings, replies, pricing, modeling, publishing, sales)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    got = job(name)(spark, tables)
    cols, want = duckdb_result(tables, (SQL_DIR / f"{name}.sql").read_text())
    assert got.columns == cols
    assert_same_rows(spark_rows(got), want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    tables = f"{data_root}/odd"
    got = job(name)(spark, tables)
    _, want = duckdb_result(tables, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(spark_rows(got), want)
