"""Pricing features of a listing, as column expressions over typed values.

Every division uses ``try_divide`` so a zero divisor gives NULL instead of an
ANSI error; the discount is then guarded to 0 when it is not finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_zero(c: Column) -> Column:
    """0 when the value is NULL, NaN or infinite, else the value."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def discount_percentage(price: Column, list_price: Column) -> Column:
    """``(list - price) / list * 100``, 0 when not finite; negative for a markup."""
    raw = F.try_divide(list_price.cast("double") - price.cast("double"), list_price.cast("double")) * F.lit(100.0)
    return finite_or_zero(raw)


def offer_intensity(offers: Column, min_offer: Column) -> Column:
    """Offers per dollar of the lowest offer: ``offers / (min_offer + 1)``."""
    return F.try_divide(offers.cast("double"), min_offer.cast("double") + F.lit(1.0))


def has_reviews(rating: Column) -> Column:
    """1 when the star rating is positive, else 0 (also for NULL)."""
    return F.when(rating > 0, F.lit(1)).otherwise(F.lit(0))


def weighted_rating(rating: Column, sales: Column) -> Column:
    """Star rating weighted by sales volume: ``rating * sales``."""
    return rating.cast("double") * sales.cast("double")


def price_competitiveness(price: Column, min_offer: Column) -> Column:
    """Price relative to the lowest competing offer: ``price / (min_offer + 1)``."""
    return F.try_divide(price.cast("double"), min_offer.cast("double") + F.lit(1.0))
