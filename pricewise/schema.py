"""Schemas, field names and feature lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight listing fields, in published column order.
LISTING_FIELDS = [
    "asin",
    "product_title",
    "product_price",
    "product_star_rating",
    "sales_volume",
    "product_num_offers",
    "product_original_price",
    "product_minimum_offer_price",
]

DOUBLE_FIELDS = [
    "product_price",
    "product_star_rating",
    "product_original_price",
    "product_minimum_offer_price",
]
WHOLE_FIELDS = {"sales_volume": "bigint", "product_num_offers": "int"}
NUMERIC_FIELDS = [
    "product_price",
    "product_star_rating",
    "sales_volume",
    "product_num_offers",
    "product_original_price",
    "product_minimum_offer_price",
]

# Typed listing shape: text key and title, six numbers.
TYPED_LISTING_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("product_star_rating", T.DoubleType()),
    T.StructField("sales_volume", T.LongType()),
    T.StructField("product_num_offers", T.IntegerType()),
    T.StructField("product_original_price", T.DoubleType()),
    T.StructField("product_minimum_offer_price", T.DoubleType()),
])

# Short names used in feature formulas.
SHORT_NAMES = {
    "price": "product_price",
    "rating": "product_star_rating",
    "sales": "sales_volume",
    "offers": "product_num_offers",
    "list": "product_original_price",
    "min_offer": "product_minimum_offer_price",
}

# Price model: label price, seven features in this order.
PRICE_FEATURES = [
    "rating",
    "sales",
    "offers",
    "discount_percentage",
    "offer_intensity",
    "weighted_rating",
    "price_competitiveness",
]
PRICE_LABEL = "price"

# Demand model: label sales, nine features in this order.
DEMAND_FEATURES = [
    "price",
    "list",
    "min_offer",
    "rating",
    "offers",
    "discount_percentage",
    "offer_intensity",
    "weighted_rating",
    "price_competitiveness",
]
DEMAND_LABEL = "sales"

# The product object of a catalog reply, reduced to the listing fields; every
# leaf is read as text so numbers and strings both come through as written.
PRODUCT_STRUCT = T.StructType([T.StructField(name, T.StringType()) for name in LISTING_FIELDS])
