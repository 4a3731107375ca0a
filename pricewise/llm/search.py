"""Ranked lexical search: the best documents for every item of a query set, scored in whole numbers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import slices, stored
from pricewise.llm.words import numbered_words, vocabulary_of, words_of

#: Stands for a missing document id, which comes after all others.
NO_ID = 2**63 - 1


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its id, its number of words ``n``, and the vocabulary's terms in it with their counts."""
    base = len(vocabulary) + 1

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            numbers, n = numbered_words(texts, vocabulary)
            keys = np.repeat(np.arange(len(n)) * base, n + 1) + numbers
            keys, counts = np.unique(keys[numbers > 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * base), pa.int32())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "n": pa.array(n),
                                   "terms": pa.ListArray.from_arrays(ends, pa.array(keys % base, pa.int32())),
                                   "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})

    return docs.mapInArrow(count_terms, "id long, n long, terms array<int>, counts array<int>")


class Lists:
    """The posting lists of one batch of documents: per term the documents in order, with their share of the score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, words: int):
        column = dict(zip(batch.schema.names, batch.columns))
        self.ids = column["id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
        n = column["n"].to_numpy()
        terms, counts = (column[c].flatten().to_numpy().astype("int64") for c in ("terms", "counts"))
        docs = np.repeat(np.arange(len(n)), column["terms"].value_lengths().to_numpy())
        length = 10 + 90 * n * documents // words
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[order], scores[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.docs[part], self.scores[part]

    def candidates(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more with the given terms, and their exact scores.

        Short lists are summed first. Their sums then act as one more list,
        whose bound is their highest sum instead of the sum of all bounds.
        Lists with low bounds that together stay below ``least`` cannot bring
        in a document: they are only searched for the documents of the others,
        and not even for those that can no longer reach ``least``.
        """
        lists = sorted((found for found in map(self.of, terms) if len(found[0])), key=lambda found: len(found[0]))
        sizes = np.cumsum([len(docs) for docs, _ in lists])
        short = int(np.searchsorted(sizes, len(self.ids) // 4, "right"))
        total = np.zeros(len(self.ids), "int64")
        for docs, scores in lists[:short]:
            total[docs] += scores
        summed = np.flatnonzero(total)
        lists = [*lists[short:], *([(summed, total[summed])] if len(summed) else [])]
        lists = sorted(((int(scores.max()), docs, scores) for docs, scores in lists), key=lambda found: found[0])
        bounds = np.cumsum([bound for bound, _, _ in lists])
        optional = int(np.searchsorted(bounds, least, "left"))
        total[:] = 0
        for _, docs, scores in lists[optional:]:
            total[docs] += scores
        open_docs = np.flatnonzero(total)
        for rest, (_, docs, scores) in zip(bounds[:optional][::-1], lists[:optional][::-1]):
            open_docs = open_docs[total[open_docs] + rest >= least]
            at = np.minimum(np.searchsorted(docs, open_docs), len(docs) - 1)
            held = docs[at] == open_docs
            total[open_docs[held]] += scores[at[held]]
        open_docs = open_docs[total[open_docs] >= least]
        return open_docs, total[open_docs]


def best_of_block(index: DataFrame, queries: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, words: int,
                  k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for each query, as ``query, id, score``."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "int64"), np.zeros(0, "int64"))] * len(queries)
        for batch in batches:
            lists = Lists(batch, weights, documents, words)
            for q, (_, terms) in enumerate(queries):
                ids, scores = best[q]
                docs, new = lists.candidates(terms, max(1, int(scores[k - 1])) if len(scores) == k else 1)
                ids, scores = np.append(ids, lists.ids[docs]), np.append(scores, new)
                top = np.lexsort((ids, -scores))[:k]
                best[q] = ids[top], scores[top]
        for (query, _), (ids, scores) in zip(queries, best):
            yield pa.record_batch({"query": pa.array(np.full(len(ids), query)), "id": pa.array(ids), "score": pa.array(scores)})

    return index.mapInArrow(search, "query long, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_col: str = "item_id", query_text_col: str = "text", block: int = 1000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    A term is a run of letters, digits and non-ASCII characters, with A-Z in
    lower case. Rare terms weigh more, and repeats and long documents count
    less, as in BM25, but in 64-bit whole numbers: a term of a query adds
    ``w * (1000000000 * tf div (1000 * tf + 8 * m))`` for ``tf`` occurrences,
    with ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))`` and
    ``m = 10 + 90 * n * N div L``. N documents have terms, L in all; ``df`` of
    them hold the term, and the document has ``n``.

    Queries are searched in blocks of ``block``, so that only one block's terms
    are in memory. Each task reads its documents in batches, keeps its ``k``
    best for each query, and skips documents that cannot come among them.

    A query is all rows with its id, also where the id is NULL. NULL and empty
    texts hold no terms, and neither match nor count. ``id_col`` holds whole
    numbers; equal scores are ordered by it, and NULL ids come last. Documents
    that share an id are ranked each for itself.

    Returns ``query_col, rank, id_col, score``.
    """
    named = stored(queries.groupBy(F.col(query_col).alias("name")).agg(F.collect_list(query_text_col).alias("texts"))
                   .withColumn("query", F.monotonically_increasing_id()), "search-queries")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = None
    for rows in batched(named.select("query", "texts").toLocalIterator(), block):
        vocabulary = vocabulary_of(text for row in rows for text in row["texts"])
        index = stored(postings(texts, vocabulary), "postings")
        documents, words = index.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary) + 1, "int64")
        # At most one row for each term of the block.
        for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        terms = [(row["query"], sorted({vocabulary[word] for text in row["texts"] for word in words_of(text)})) for row in rows]
        best = stored(best_of_block(index, terms, weights, documents, max(words, 1), k), "search-results", 5000)
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    rank = F.row_number()
    # Tasks by the thousand each bring k rows for a query: rank those of a part of the documents first.
    for part in ([F.col("query"), F.pmod("id", F.lit(64))], [F.col("query")]):
        found = (found.withColumn("rank", rank.over(Window.partitionBy(*part).orderBy(F.desc("score"), "id")))
                 .filter(F.col("rank") <= k))
    return found.join(named, "query").select(
        F.col("name").alias(query_col), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")
