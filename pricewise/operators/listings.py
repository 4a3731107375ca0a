"""Listing-line operators: distinct lines, typing, the current listing per product.

``listing_rows`` holds the rows of published CSV files. A file published twice
repeats its rows exactly, so a line is identified by ``(source_file, line_no)``.
The current listing of a product is its line with the latest ``captured_at``,
ties broken by the greatest ``source_file`` and then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import is_blank, text_to_double, text_to_whole
from pricewise.schema import DOUBLE_FIELDS, LISTING_FIELDS, NUMERIC_FIELDS, WHOLE_FIELDS

LINE_KEY = ["source_file", "line_no"]
CONTEXT_FIELDS = ["category_id", "captured_at"]


def distinct_lines(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    Copies of a line are identical in every column, so a plain ``distinct`` over
    the projected columns is exact; it plans as a hash aggregate with a
    map-side partial step, so repeated files are collapsed before the shuffle.
    """
    cols = columns if columns is not None else rows.columns
    keep = list(dict.fromkeys(LINE_KEY + [c for c in cols if c not in LINE_KEY]))
    return rows.select(*keep).distinct()


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Rows with a usable product key (``asin`` not NULL and not blank)."""
    return rows.filter(~is_blank(F.col("asin")))


def current_rows(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per ``asin``, the line with the latest ``captured_at`` (ties: greatest source_file, line_no).

    A grouped ``max`` over a struct led by the ordering fields: the partial
    aggregate keeps one row per product per input partition, so a product
    that appears in a third of all files still shuffles one row per task.
    """
    wanted = columns if columns is not None else [c for c in rows.columns if c != "asin"]
    order = ["captured_at", "source_file", "line_no"]
    rest = [c for c in wanted if c not in order and c != "asin"]
    latest = (keyed_rows(rows)
              .groupBy("asin")
              .agg(F.max(F.struct(*order, *rest)).alias("_row")))
    return latest.select("asin", *[F.col(f"_row.{c}").alias(c) for c in order + rest])


def type_numbers(df: DataFrame) -> DataFrame:
    """Type the six numeric listing fields: trimmed decimal text, else NULL; counts must be whole."""
    typed = {name: text_to_double(F.col(name)) for name in DOUBLE_FIELDS if name in df.columns}
    typed.update({name: text_to_whole(F.col(name), t) for name, t in WHOLE_FIELDS.items() if name in df.columns})
    return df.withColumns(typed)


def zeros_to_null(df: DataFrame, columns: list[str] = NUMERIC_FIELDS) -> DataFrame:
    """Treat a zero (including -0.0) as unknown."""
    return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in columns})


def current_listings(rows: DataFrame, extra: list[str] = CONTEXT_FIELDS) -> DataFrame:
    """Typed current listings: one row per product with the eight fields plus ``extra``."""
    cur = current_rows(rows, [c for c in LISTING_FIELDS if c != "asin"] + list(extra))
    return type_numbers(cur).select(*LISTING_FIELDS, *extra)


def typed_lines(rows: DataFrame, extra: list[str] = CONTEXT_FIELDS) -> DataFrame:
    """Typed distinct lines: key, the eight fields and ``extra`` columns."""
    lines = distinct_lines(rows, LINE_KEY + LISTING_FIELDS + list(extra))
    return type_numbers(lines)
