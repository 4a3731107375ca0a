"""Exact duplicates of texts, with the frequent texts kept out of the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import partitions, stored


def normalised(text: Column) -> Column:
    """NULL as empty, and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent(digests: DataFrame, counters: int) -> DataFrame:
    """Digests that may hold more than ``3 / counters`` of all rows, at most ``counters`` of them.

    Each task keeps a Misra-Gries summary: a new digest beyond the last free
    counter lowers all counters instead. A summary undercounts a digest by at
    most ``rows / counters``, and leaving out counters below that costs as
    much again, so such a digest still sums to over ``1 / counters`` of all rows.
    """
    column = digests.columns[0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            seen = seen.add(batch[column].value_counts(), fill_value=0)
            if len(seen) > counters:
                seen = seen - seen.nlargest(counters + 1).iloc[-1]
                seen = seen[seen > 0]
        seen = seen[seen > rows / counters]
        yield pd.DataFrame({column: seen.index.astype(str), "seen": seen.to_numpy("int64")})

    total = digests.count()
    return (digests.mapInPandas(summarise, f"{column} string, seen long")
            .groupBy(column).agg(F.sum("seen").alias("seen"))
            .filter(F.col("seen") > total / counters).select(column))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when their normalised forms have the same SHA-256; of
    equal texts the smallest id stays. Digests of frequent texts are found by
    Misra-Gries summaries; their exact sizes and winners are combined map-side
    and broadcast, at most four rows for each shuffle task. Only rows of other
    texts are shuffled, so none of their groups outgrows a task.

    NULL and empty texts are equal to each other. Rows that share an id count
    each in ``group_size`` and stay or go together. A NULL id never wins over
    another id; if a group has only such rows, ``keep_id`` is NULL and all stay.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256")),
                     "text-digests")
    counters = 4 * partitions(docs)
    candidates = frequent(digests.select("text_sha256"), counters)
    winner = (F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = stored(digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*winner),
                     "frequent-texts")
    own = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumns({"keep_id": F.min("id").over(own), "group_size": F.count("*").over(own)}))
    return (digests.join(F.broadcast(winners), "text_sha256").unionByName(rest)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
