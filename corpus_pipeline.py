"""From raw documents to packed training sequences.

``run`` applies the stages in order; each works on the documents that the one
before it kept. A stage takes ``(spark, docs, tables_dir)``. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import jobs
from pricewise.llm.exact_dedup import exact_duplicates
from pricewise.llm.packing import pack_documents
from pricewise.llm.quality import good_texts
from pricewise.llm.simhash import simhash_groups
from pricewise.llm.storage import stored
from pricewise.sources.tables import read_table


def with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, as ids may be repeated or missing, and the name of its column."""
    row = "_row".ljust(max(map(len, docs.columns)) + 1, "_")  # unlike any other
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "document-rows"), row


def first_of_each(docs: DataFrame, groups: DataFrame, group: str, row: str) -> DataFrame:
    """Of the rows in each group, the one with the smallest id; rows without an id come last."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", row)
    first = groups.select(row, group).join(docs.select(row, "doc_id"), row).groupBy(group).agg(F.min(order).alias("first"))
    # The rows that stay grow with the corpus: never send them to every task.
    return docs.join(first.select(f"first.{row}").hint("merge"), row, "left_semi").drop(row)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; without labels to learn from, all stay."""
    model = jobs.quality_model(spark, tables_dir)
    return docs if model is None else good_texts(docs, model, jobs.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    rows, row = with_rows(docs)
    return first_of_each(rows, exact_duplicates(rows, id_col=row), "text_sha256", row).select(*docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    rows, row = with_rows(docs)
    return first_of_each(rows, simhash_groups(rows, words=3, bits=2, id_col=row), "component_id", row).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, tables_dir)
