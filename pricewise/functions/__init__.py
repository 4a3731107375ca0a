"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from pricewise.functions.features import (
    discount_percentage,
    finite_or_zero,
    has_reviews,
    offer_intensity,
    price_competitiveness,
    weighted_rating,
)
from pricewise.functions.hashing import sample_hash, split_label
from pricewise.functions.parsing import (
    is_blank,
    money_amount,
    numeric_default,
    sales_units,
    sales_units_literal,
    text_to_double,
    text_to_whole,
    trim_space,
    whole_default,
)

__all__ = [
    "discount_percentage",
    "finite_or_zero",
    "has_reviews",
    "is_blank",
    "money_amount",
    "numeric_default",
    "offer_intensity",
    "price_competitiveness",
    "sales_units",
    "sales_units_literal",
    "sample_hash",
    "split_label",
    "text_to_double",
    "text_to_whole",
    "trim_space",
    "weighted_rating",
    "whole_default",
]
