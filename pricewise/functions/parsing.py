"""Reading numbers out of listing and reply text.

Published listing files carry numbers as text; catalog replies carry money as
``"$1,299.00"`` and sales as free text such as ``"1K+ bought in past month"``.
These expressions turn such text into typed values without raising, which
matters because Spark runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction, optionally followed by an exponent. White space around it is
# matched here, as casts to double ignore it: one match reads a value.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# First number of a sales text: digits, optional thousands groups, optional
# decimals, then an optional K/M multiplier letter directly after.
SALES_NUMBER = r"(\d+(?:,\d{3})*(?:\.\d+)?)([KkMm]?)"
# The literal rule takes the first run of digits only.
SALES_DIGITS = r"(\d+)([KkMm]?)"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (any kind, not just blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is NULL or only white space."""
    return c.isNull() | ~c.rlike(r"\S")


def text_to_double(c: Column) -> Column:
    """Trimmed decimal text as a double; anything else (``n/a``, ``1,299``, empty) is NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def text_to_whole(c: Column, type_name: str = "bigint") -> Column:
    """Trimmed decimal text that is a whole number (``'4.0'`` is 4), else NULL."""
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & ((d % F.lit(1.0)) == F.lit(0.0)), d.try_cast(type_name))


def money_amount(c: Column) -> Column:
    """Dollar amount of a money text: drop ``$`` and ``,``, trim, read; 0.0 when unreadable."""
    return F.coalesce(text_to_double(F.regexp_replace(c, r"[$,]", "")), F.lit(0.0))


def numeric_default(c: Column) -> Column:
    """A decimal value given as JSON number or string, 0.0 when missing or unreadable."""
    return F.coalesce(text_to_double(c), F.lit(0.0))


def whole_default(c: Column, type_name: str = "int") -> Column:
    """A whole number given as JSON number or digit string, 0 when missing or unreadable."""
    return F.coalesce(text_to_whole(c, type_name), F.lit(0).cast(type_name))


def _multiplier(letter: Column) -> Column:
    lower = F.lower(letter)
    return (F.when(lower == "k", F.lit(1000))
            .when(lower == "m", F.lit(1000000))
            .otherwise(F.lit(1)))


def sales_units(c: Column) -> Column:
    """Unit count of a sales text, reading decimals and thousands separators.

    ``'10K+ sold'`` gives 10000, ``'1.5K'`` 1500, ``'1,200 sold'`` 1200 and
    ``'3 K'`` 3 (the letter must follow directly). No digit gives 0. The
    product is computed in decimal so ``'2.3K'`` is exactly 2300.
    """
    number = F.regexp_extract(c, SALES_NUMBER, 1)
    letter = F.regexp_extract(c, SALES_NUMBER, 2)
    value = F.regexp_replace(number, ",", "").try_cast("decimal(38,6)")
    units = F.floor(value * _multiplier(letter).cast("decimal(38,6)")).try_cast("bigint")
    return F.coalesce(F.when(number != "", units), F.lit(0).cast("bigint"))


def sales_units_literal(c: Column) -> Column:
    """Unit count under the literal rule: first run of digits only, so ``'1.5K'`` gives 1."""
    number = F.regexp_extract(c, SALES_DIGITS, 1)
    letter = F.regexp_extract(c, SALES_DIGITS, 2)
    units = (number.try_cast("decimal(38,0)") * _multiplier(letter).cast("decimal(38,0)")).try_cast("bigint")
    return F.coalesce(F.when(number != "", units), F.lit(0).cast("bigint"))
