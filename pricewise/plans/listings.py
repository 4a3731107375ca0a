"""Jobs over published listing lines and current listings.

A *line* is one ``(source_file, line_no)`` of ``listing_rows``; files
published twice repeat their lines exactly and count once. The *current
listing* of a product is its latest line (see ``operators.listings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise import functions as fx
from pricewise.operators.listings import (
    LINE_KEY,
    current_listings,
    current_rows,
    distinct_lines,
    keyed_rows,
    type_numbers,
    zeros_to_null as null_zeros,
)
from pricewise.operators.quantiles import exact_percentiles
from pricewise.schema import LISTING_FIELDS, NUMERIC_FIELDS, WHOLE_FIELDS
from pricewise.session import materialize, new_work_dir
from pricewise.sources.tables import catalog_categories, listing_rows

PRICE, LIST = "product_price", "product_original_price"


def _category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category id, its name and its department's name. A fixed-size dimension (tens of rows)."""
    cats = catalog_categories(spark, tables_dir)
    parents = cats.select(F.col("category_id").alias("parent_category_id"),
                          F.col("category_name").alias("department"))
    return F.broadcast(cats.join(parents, "parent_category_id", "left").select(
        "category_id", "category_name", "parent_category_id", "department"))


# ---------------------------------------------------------------------------
# Current-listing summaries
# ---------------------------------------------------------------------------

def category_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: listings, priced listings, mean/median/min/max price and the share sold below list."""
    # The exact median passes over its input three times: checkpoint the current
    # listings once so the raw listing lines are scanned and aggregated only once.
    # Only the columns the summary uses travel through the shuffle and the checkpoint.
    latest = current_rows(listing_rows(spark, tables_dir), [PRICE, LIST, "category_id"])
    cur = materialize(type_numbers(latest).select("asin", "category_id", PRICE, LIST))
    price, list_price = F.col(PRICE), F.col(LIST)
    priced = price > 0
    both = priced & (list_price > 0)
    summary = cur.groupBy("category_id").agg(
        F.count("*").alias("listings"),
        F.count(F.when(priced, 1)).alias("priced"),
        F.avg(F.when(priced, price)).alias("mean_price"),
        F.min(F.when(priced, price)).alias("min_price"),
        F.max(F.when(priced, price)).alias("max_price"),
        F.try_divide(F.count(F.when(both & (price < list_price), 1)).cast("double"),
                     F.count(F.when(both, 1)).cast("double")).alias("discounted_share"),
    )
    medians = exact_percentiles(cur.filter(priced), ["category_id"], PRICE, {"median_price": 0.5})
    names = _category_names(spark, tables_dir).select("category_id", "category_name")
    return (summary.join(medians.drop("n"), "category_id", "left")
                   .join(names, "category_id", "left")
                   .select("category_id", "category_name", "listings", "priced", "mean_price", "median_price",
                           "min_price", "max_price", "discounted_share"))


def top_discounted_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most deeply discounted current listings of each category.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so a hot category sends at most ``k`` rows per
    task to the final ranking.
    """
    cur = current_listings(listing_rows(spark, tables_dir))
    eligible = cur.filter((F.col(PRICE) > 0) & (F.col(LIST) > 0)).withColumn(
        "discount_percentage", (F.col(LIST) - F.col(PRICE)) / F.col(LIST) * F.lit(100.0))
    w = Window.partitionBy("category_id").orderBy(F.col("discount_percentage").desc(), F.col("asin").asc())
    ranked = eligible.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category_id", F.col("rank").cast("int").alias("rank"), "asin",
                         F.col(PRICE).alias("price"), F.col(LIST).alias("list_price"), "discount_percentage")


def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean price rolled up from category to department to the whole catalog.

    Each category is aggregated first; the rollup then runs on that tiny
    table of sums and counts.
    """
    cur = current_listings(listing_rows(spark, tables_dir))
    per_cat = cur.groupBy("category_id").agg(
        F.count("*").alias("listings"),
        F.sum(F.when(F.col(PRICE) > 0, F.col(PRICE))).alias("_sum"),
        F.count(F.when(F.col(PRICE) > 0, 1)).alias("_priced"),
    )
    names = _category_names(spark, tables_dir)
    dept = (F.when(F.col("n.category_id").isNull(), F.lit("unknown"))
             .when(F.col("n.parent_category_id").isNull(), F.col("n.category_name"))
             .otherwise(F.col("n.department")))
    tagged = per_cat.alias("c").join(names.alias("n"), F.col("c.category_id") == F.col("n.category_id"), "left").select(
        dept.alias("department"), F.col("c.category_id").alias("category_id"), "listings", "_sum", "_priced")
    rolled = tagged.rollup("department", "category_id").agg(
        F.sum("listings").alias("listings"), F.sum("_sum").alias("_sum"), F.sum("_priced").alias("_priced"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "department").otherwise("all")
    return rolled.select(
        level.alias("level"), "department", "category_id", F.col("listings").cast("bigint").alias("listings"),
        F.try_divide(F.col("_sum"), F.col("_priced").cast("double")).alias("mean_price"))


def preview_listings(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` current listings in key order, raw fields as published.

    The first keys are found alone, so only the lines of these products are compared.
    """
    rows = listing_rows(spark, tables_dir)
    first = keyed_rows(rows).select("asin").distinct().orderBy("asin").limit(n)
    cur = current_rows(rows.join(first, "asin", "left_semi"), LISTING_FIELDS[1:])
    return cur.select(*LISTING_FIELDS).orderBy("asin").limit(n)


def sample_products(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample: the ``n`` current listings whose seeded key hash sorts lowest."""
    cur = current_rows(listing_rows(spark, tables_dir), ["product_title"])
    return (cur.select("asin", "product_title", fx.sample_hash(F.col("asin"), seed).alias("hash"))
               .orderBy("hash", "asin").limit(n))


def listing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows, distinct lines, distinct products and lines without a product key."""
    rows = listing_rows(spark, tables_dir).select("source_file", "line_no", "asin")
    blank = fx.is_blank(F.col("asin"))
    # Copies of a line agree on every column, so grouping by the key and asin is a plain hash aggregate.
    per_line = rows.groupBy(*LINE_KEY, "asin").agg(F.count("*").alias("_copies"))
    return per_line.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count("*").alias("lines"),
        F.count_distinct(F.when(~blank, F.col("asin"))).alias("products"),
        F.count(F.when(blank, 1)).alias("missing_asin"),
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles per category over all distinct lines (bounded-memory sketches)."""
    lines = type_numbers(distinct_lines(listing_rows(spark, tables_dir), LINE_KEY + [PRICE, "category_id"]))
    values = lines.filter(F.col(PRICE) > 0)
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = values.groupBy("category_id").agg(
        F.count("*").alias("n"), F.percentile_approx(PRICE, probs, accuracy).alias("_q"))
    return q.select("category_id", "n", *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)])


def approx_distinct_products(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per category and capture day (HyperLogLog++), with exact row counts."""
    rows = keyed_rows(listing_rows(spark, tables_dir))
    return rows.groupBy("category_id", F.to_date("captured_at").alias("day")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("asin", rsd).alias("distinct_products"))


def conflicting_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products published with more than one price on the same capture day."""
    lines = type_numbers(distinct_lines(listing_rows(spark, tables_dir), LINE_KEY + ["asin", PRICE, "captured_at"]))
    usable = keyed_rows(lines).filter(F.col(PRICE).isNotNull())
    grouped = usable.groupBy("asin", F.to_date("captured_at").alias("day")).agg(
        F.count("*").alias("lines"), F.count_distinct(PRICE).alias("prices"),
        F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price"))
    return grouped.filter(F.col("prices") >= 2)


def daily_discount_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean discount from list price per category and capture day over all distinct lines."""
    lines = type_numbers(distinct_lines(listing_rows(spark, tables_dir),
                                        LINE_KEY + [PRICE, LIST, "category_id", "captured_at"]))
    eligible = lines.filter((F.col(PRICE) > 0) & (F.col(LIST) > 0))
    disc = (F.col(LIST) - F.col(PRICE)) / F.col(LIST) * F.lit(100.0)
    return eligible.groupBy("category_id", F.to_date("captured_at").alias("day")).agg(
        F.count("*").alias("lines"), F.avg(disc).alias("mean_discount"))


# ---------------------------------------------------------------------------
# Line-level cleaning and features
# ---------------------------------------------------------------------------

def dedupe_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line with the number of copies published (hash aggregate over all columns)."""
    rows = listing_rows(spark, tables_dir)
    cols = ["source_file", "line_no", *LISTING_FIELDS, "category_id", "captured_at"]
    return rows.groupBy(*cols).agg(F.count("*").alias("copies"))


def _lines(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return distinct_lines(listing_rows(spark, tables_dir), LINE_KEY + columns)


def cast_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six numeric fields of every line typed; unreadable text is NULL."""
    return type_numbers(_lines(spark, tables_dir, NUMERIC_FIELDS)).select(*LINE_KEY, *NUMERIC_FIELDS)


def zeros_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed numeric fields with every zero treated as unknown."""
    return null_zeros(cast_listings(spark, tables_dir))


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with HTML entities decoded once, next to the literal character-stripping result."""
    lines = _lines(spark, tables_dir, ["product_title"])
    title = F.col("product_title")
    return lines.select(*LINE_KEY, fx.decode_entities(title).alias("title"),
                        fx.strip_entity_chars(title).alias("title_literal"))


def _feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_numbers(_lines(spark, tables_dir, NUMERIC_FIELDS))


def discount_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount from list price in percent per line, 0 when not finite."""
    return _feature_lines(spark, tables_dir).select(
        *LINE_KEY, fx.discount_percentage(F.col(PRICE), F.col(LIST)).alias("discount_percentage"))


def offer_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per dollar of the lowest offer per line."""
    return _feature_lines(spark, tables_dir).select(
        *LINE_KEY, fx.offer_intensity(F.col("product_num_offers"), F.col("product_minimum_offer_price"))
        .alias("offer_intensity"))


def has_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for lines with a positive star rating, else 0."""
    return _feature_lines(spark, tables_dir).select(
        *LINE_KEY, fx.has_reviews(F.col("product_star_rating")).alias("has_reviews"))


def weighted_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rating times sales volume per line."""
    return _feature_lines(spark, tables_dir).select(
        *LINE_KEY, fx.weighted_rating(F.col("product_star_rating"), F.col("sales_volume")).alias("weighted_rating"))


def price_competitiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price relative to the lowest competing offer per line."""
    return _feature_lines(spark, tables_dir).select(
        *LINE_KEY, fx.price_competitiveness(F.col(PRICE), F.col("product_minimum_offer_price"))
        .alias("price_competitiveness"))


def _with_means(lines: DataFrame) -> DataFrame:
    """Add the mean of each numeric field as ``_m_<field>``: one global aggregate of one row, sent to every task."""
    means = lines.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in NUMERIC_FIELDS])
    return lines.crossJoin(F.broadcast(means))


def _filled(name: str):
    return F.coalesce(F.col(name).cast("double"), F.col(f"_m_{name}"))


def impute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown (NULL or zero) numeric values filled with the column mean into ``<field>_imputed``."""
    filled = _with_means(null_zeros(cast_listings(spark, tables_dir)))
    return filled.select(*LINE_KEY, *[_filled(c).alias(f"{c}_imputed") for c in NUMERIC_FIELDS])


def _features(rating) -> list:
    """The five pricing features and the review flag, which is set where ``rating`` is known and positive."""
    price, list_price, min_offer = F.col(PRICE), F.col(LIST), F.col("product_minimum_offer_price")
    return [
        fx.discount_percentage(price, list_price).alias("discount_percentage"),
        fx.offer_intensity(F.col("product_num_offers"), min_offer).alias("offer_intensity"),
        fx.has_reviews(rating).alias("has_reviews"),
        fx.weighted_rating(F.col("product_star_rating"), F.col("sales_volume")).alias("weighted_rating"),
        fx.price_competitiveness(price, min_offer).alias("price_competitiveness"),
    ]


def prepare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line typed, its title decoded, with the five pricing features and the review flag."""
    lines = type_numbers(_lines(spark, tables_dir, LISTING_FIELDS))
    return lines.select(*LINE_KEY, "asin", fx.decode_entities(F.col("product_title")).alias("product_title"),
                        *NUMERIC_FIELDS, *_features(F.col("product_star_rating")))


def prepare_imputed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``prepare_listings``, but zeros count as unknown, and the features use column means in place of unknown values."""
    lines = _with_means(null_zeros(type_numbers(_lines(spark, tables_dir, LISTING_FIELDS))))
    lines = lines.withColumn("_rating", F.col("product_star_rating")).withColumns({c: _filled(c) for c in NUMERIC_FIELDS})
    return lines.select(*LINE_KEY, "asin", fx.decode_entities(F.col("product_title")).alias("product_title"),
                        *NUMERIC_FIELDS, *_features(F.col("_rating")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``issues`` (codes in field order) and ``valid`` to raw listing lines."""
    checks = [
        F.when(fx.is_blank(F.col("asin")), F.lit("missing_asin")),
        F.when(F.col("product_title").isNull(), F.lit("missing_title")),
    ]
    for name in NUMERIC_FIELDS:
        raw = F.col(name)
        parsed = (fx.text_to_whole(raw, WHOLE_FIELDS[name]) if name in WHOLE_FIELDS else fx.text_to_double(raw))
        checks.append(F.when(raw.isNull() | (raw == ""), F.lit(f"null_{name}"))
                       .when(parsed.isNull(), F.lit(f"bad_{name}")))
    issues = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return lines.withColumn("issues", issues).withColumn("valid", F.size("issues") == 0)


def listing_validation(spark: SparkSession, tables_dir: str, out_uri: str | None = None) -> DataFrame:
    """Every distinct line with its validity and the reasons for its quarantine.

    Valid lines are written to the new table ``clean`` below ``out_uri``, the
    others with their issues to ``quarantine``.
    """
    checked = materialize(validate_lines(_lines(spark, tables_dir, LISTING_FIELDS)))
    uri = out_uri or new_work_dir(spark, "validated-listings")
    checked.filter("valid").drop("valid", "issues").write.parquet(f"{uri}/clean")
    checked.filter("NOT valid").drop("valid").write.parquet(f"{uri}/quarantine")
    return checked.select(*LINE_KEY, "asin", "valid", "issues")


def stale_listings(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Products last captured more than ``days`` days before the newest capture of their category."""
    rows = listing_rows(spark, tables_dir)
    newest = rows.groupBy("category_id").agg(F.max("captured_at").alias("newest_captured_at"))
    last = keyed_rows(rows).groupBy("asin").agg(
        F.max(F.struct("captured_at", "source_file", "line_no", "category_id")).alias("_r"))
    return (last.select("asin", "_r.category_id", F.col("_r.captured_at").alias("last_captured_at"))
            .join(newest, "category_id")
            .filter(F.col("newest_captured_at") > F.col("last_captured_at") + F.expr(f"INTERVAL {24 * days} HOURS"))
            .select("asin", "category_id", "last_captured_at", "newest_captured_at",
                    F.timestamp_diff("DAY", "last_captured_at", "newest_captured_at").cast("int").alias("days_behind")))


def competitor_undercut_report(spark: SparkSession, tables_dir: str, undercut_uri: str | None = None) -> DataFrame:
    """Per category and day, how many listings have a lower competing offer, and by how much.

    The undercut listings themselves are written to ``undercut_uri``.
    """
    latest = (keyed_rows(listing_rows(spark, tables_dir)).groupBy("asin", F.to_date("captured_at").alias("day"))
              .agg(F.max(F.struct("captured_at", "source_file", "line_no", "category_id", "product_price",
                                  "product_minimum_offer_price")).alias("_r")))
    compared = F.coalesce((F.col("price") > 0) & (F.col("lowest_offer") > 0), F.lit(False))
    listings = materialize(latest.select(
        "asin", "day", "_r.category_id", fx.text_to_double(F.col("_r.product_price")).alias("price"),
        fx.text_to_double(F.col("_r.product_minimum_offer_price")).alias("lowest_offer"))
        .withColumn("compared", compared)
        .withColumn("undercut", F.col("compared") & (F.col("lowest_offer") < F.col("price"))))
    (listings.filter("undercut").select("asin", "day", "price", "lowest_offer")
     .write.parquet(undercut_uri or new_work_dir(spark, "undercut-listings")))
    gap = F.when(F.col("undercut"), F.col("price") - F.col("lowest_offer"))
    return listings.groupBy("category_id", "day").agg(
        F.count("*").alias("listings"), F.count_if("compared").alias("compared"), F.count_if("undercut").alias("undercut"),
        F.try_divide(F.count_if("undercut"), F.count_if("compared")).alias("undercut_share"),
        F.avg(gap).alias("mean_gap"), F.avg(gap / F.col("price") * 100).alias("mean_gap_percentage"))
