"""The training-data jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.byte_codec import coding_digests
from pricewise.llm.contamination import benchmark_passages
from pricewise.llm.exact_dedup import exact_duplicates
from pricewise.llm.packing import pack_documents
from pricewise.llm.pages import extract_text
from pricewise.llm.quality import NeighbourVote, fit_quality, score_quality
from pricewise.llm.search import ranked_search
from pricewise.llm.simhash import simhash_groups
from pricewise.llm.storage import stored
from pricewise.llm.token_counts import count_tokens
from pricewise.llm.token_files import read_token_files, write_token_files
from pricewise.llm.vectors import near_vectors
from pricewise.session import new_work_dir
from pricewise.sources.tables import read_table

#: Documents whose score reaches this are kept.
GOOD = 0.7


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id="doc_id"):
    """A fixed quarter of the ids, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> NeighbourVote | None:
    """Learn quality from the labelled documents that are not held out; None without any."""
    return fit_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").filter(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document from the labelled ones that are not held out."""
    return (score_quality(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD).cast("int").alias("predicted")))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text that is equal up to white space."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), words=3, bits=2)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in a training sequence of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                          capacity=1024, end_id=2).drop("token_ids")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, whether they pass 1024, and the characters that fit into 1024."""
    return (count_tokens(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), budget=1024)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fitting_chars"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return coding_digests(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, and return where each lies, with a checksum of its ids as read back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=0)
    return stored(read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")), "token-index", 16)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page with its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and of how many items."""
    found = benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
