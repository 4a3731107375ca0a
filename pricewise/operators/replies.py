"""Catalog-reply operators: de-duplication, the status filter, JSON unnest and typing.

``catalog_responses`` holds one row per reply received; a reply delivered
twice appears as two identical rows. Bodies of successful replies are JSON
with ``data.products`` holding product objects. Parsing uses ``from_json``
with a declared schema of only the eight listing fields (every leaf as text),
so the JVM parser skips everything else and malformed or truncated bodies
simply yield no products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise import functions as fx
from pricewise.schema import LISTING_FIELDS, PRODUCT_STRUCT

OK = 200


def unique_replies(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``response_id``: redelivered copies are identical, so ``distinct`` is exact."""
    cols = columns if columns is not None else responses.columns
    return responses.select(*cols).distinct()


def successful_replies(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Status-200 replies, each once; the body is not inspected."""
    return unique_replies(responses.filter(F.col("status_code") == OK), columns)


def failed_replies(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replies with any other status, each once."""
    return unique_replies(responses.filter(F.col("status_code") != OK), columns)


# What comes before the next number outside of strings, and the number. Object keys and malformed numbers are none.
NUMBER = (r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d-]++)*+)'
          r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?![\w.+-]|\s*:)')
# The opening quote of a string that begins with a brace.
BRACED_STRING = r'(?<!\\)"(?=\{|\\u007[bB])'
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _product_texts(body):
    """The elements of ``data.products`` as text, NULL unless the whole body is valid JSON with such an array.

    The parser stops at the end of the first value and would not see text after
    it. So the body is read as the first of two array elements. The second holds
    the body's hash, which no text inside the body can stand in for.
    """
    mark = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')),
                       "array<struct<data:struct<products:array<string>>,end:string>>", STRICT_JSON)
    # Passing the parsed pair through a function keeps it from being parsed again at each mention.
    return F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & (p[1]["end"] == mark), p[0]["data"]["products"]))[0]


def products_array(body):
    """The ``data.products`` array of a body, NULL when the whole body is not valid JSON with such an array.

    Elements that are not objects become NULL and leave the others. Numbers are
    put in quotes first, so that they come out as written (``1.50``).
    """
    def product(text, kind):
        return F.when(kind.startswith("{"), F.from_json(text, PRODUCT_STRUCT, STRICT_JSON))

    quoted = F.regexp_replace(body, NUMBER, '$1"$2"')
    # A string may itself look like an object: where that can be, strings are told apart by a blank put before the brace.
    marked = _product_texts(F.regexp_replace(quoted, BRACED_STRING, '" '))
    braced = F.contains(body, F.lit('"{')) | F.contains(F.lower(body), F.lit('"\\u007b'))
    return (F.when(braced, F.zip_with(_product_texts(quoted), marked, product))
            .otherwise(F.transform(_product_texts(quoted), lambda text: product(text, text))))


def explode_products(replies: DataFrame, keep: list[str]) -> DataFrame:
    """One row per product object with its 0-based ``position`` and the eight fields as raw text."""
    exploded = replies.select(*keep, F.posexplode(products_array(F.col("body"))).alias("position", "_p"))
    return exploded.filter(F.col("_p").isNotNull()).select(
        *keep, F.col("position").cast("int").alias("position"), *[F.col(f"_p.{c}").alias(c) for c in LISTING_FIELDS])


def reply_products(responses: DataFrame, keep: list[str] = ("response_id",)) -> DataFrame:
    """Products of successful replies, one copy per reply."""
    keep = list(keep)
    replies = successful_replies(responses, list(dict.fromkeys(keep + ["response_id", "body"])))
    return explode_products(replies, keep)


def normalize_products(products: DataFrame) -> DataFrame:
    """Type the raw product fields with the ingest defaults: money/rating 0.0, offers/sales 0."""
    return products.withColumns({
        "product_price": fx.money_amount(F.col("product_price")),
        "product_original_price": fx.money_amount(F.col("product_original_price")),
        "product_minimum_offer_price": fx.money_amount(F.col("product_minimum_offer_price")),
        "product_star_rating": fx.numeric_default(F.col("product_star_rating")),
        "product_num_offers": fx.whole_default(F.col("product_num_offers"), "int"),
        "sales_volume": fx.sales_units(F.col("sales_volume")),
    })


def latest_observations(observed: DataFrame, fields: list[str]) -> DataFrame:
    """Per non-blank ``asin``, the observation with the latest ``fetched_at``.

    Ties go to the lowest page, then position, then response_id. A grouped
    ``max`` over a struct led by the ordering keys (lower-is-better keys
    negated), combined map-side, so a product seen on most pages still
    shuffles one row per task.
    """
    keyed = observed.filter(~fx.is_blank(F.col("asin")))
    order = F.struct(F.col("fetched_at").alias("o1"), (-F.col("page")).alias("o2"), (-F.col("position")).alias("o3"),
                     (-F.col("response_id")).alias("o4"))
    best = keyed.groupBy("asin").agg(F.max(F.struct(order.alias("_o"), *[F.col(c) for c in fields])).alias("_b"))
    return best.select("asin", *[F.col(f"_b.{c}").alias(c) for c in fields])
