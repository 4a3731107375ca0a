"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.byte_pairs import text_encoder
from pricewise.llm.storage import partitions, slices, stored

#: Pieces ``first`` to ``first + n - 1`` of one length lie at ``offset`` of ``n`` sequences from ``sequence`` on.
PLACE = ["length", "first", "n", "sequence", "offset"]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in as few sequences as the method finds.

    Pieces above a third of the capacity fit at most twice into a sequence:
    the longest left opens sequences, and each takes the longest partner that
    still fits. The shorter ones follow, longest first, each into the smallest
    gap that holds it. Equal pieces and equal gaps are placed together, so the
    work depends on the number of lengths, not of documents.
    """
    left, used, places = dict(counts), dict.fromkeys(counts, 0), []
    gaps: list[tuple[int, int, int]] = []  # room, first sequence, sequences; sorted
    opened = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n

    def keep(room: int, sequence: int, n: int) -> None:
        if room and n:
            insort(gaps, (room, sequence, n))

    large = sorted(k for k in counts if 3 * k > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and left[large[at]] <= (large[at] == length):
            at -= 1
        if at < 0:
            n = left[length]
            put(length, n, opened, 0)
            keep(capacity - length, opened, n)
        else:
            partner = large[at]
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, n, opened, 0)
            put(partner, n, opened, length)
            keep(capacity - length - partner, opened, n)
        opened += n
    for length in sorted((k for k in counts if 3 * k <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                gaps.append((capacity, opened, n))
                opened += n
            room, sequence, sequences = gaps.pop(at)
            each = min(room // length, left[length])
            n = min(sequences, left[length] // each)
            for k in range(each):
                put(length, n, sequence, capacity - room + k * length)
            keep(room - each * length, sequence, n)
            keep(room, sequence + n, sequences - n)
    return places


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise each document, add the end id, and cut it into pieces of at most ``capacity`` ids.

    Only longer documents are cut; their first piece takes the remainder.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for ids, texts in slices(batches):
            rows = []
            for doc, text in zip(ids, texts):
                tokens = encoder.encode(text) + end
                n = len(tokens) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                rows += [(doc, k, a, b - a, tokens[4 * a:4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])],
                ["id", "piece", "start", "length", "token_ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), text_col)
            .mapInArrow(cut, "id long, piece int, start long, length long, token_ids binary"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    The driver plans from the number of pieces of each length, at most
    ``capacity`` numbers. Pieces of one length are then numbered in as many
    hashed groups as the shuffle has tasks, so a common length does not gather
    in one, and each number has its place in the plan.

    NULL and empty texts are a piece with only the end id. Rows that repeat an
    id or have none are packed as documents of their own.

    Returns ``id_col, piece, start, length, ids_crc32, token_ids`` (little-endian
    unsigned 32-bit) ``, sequence_id, offset``; offsets are gapless from 0.
    """
    cut = stored(pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
                 .withColumn("ids_crc32", F.crc32("token_ids")), "token-pieces")
    salted = cut.withColumn("salt", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(partitions(docs))))
    sizes = stored(salted.groupBy("length", "salt").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = np.array(sorted(plan(counts, capacity)), "i8").reshape(-1, len(PLACE))
    starts = (sizes.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)))
        .select("length", "salt", F.coalesce("before", F.lit(0)).alias("before")))
    numbered = (salted.withColumn("n", F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece")))
                .join(starts, ["length", "salt"]).withColumn("number", F.col("before") + F.col("n") - 1))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # One sorted key for length and number; a length has fewer than 2 ** 48 pieces.
        at = np.searchsorted((places[:, 0] << 48) + places[:, 1], (length.to_numpy() << 48) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 3] + number.to_numpy() - places[at, 1], "offset": places[at, 4]})

    return (numbered.withColumn("at", place("length", "number"))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "token_ids",
                    "at.sequence_id", "at.offset"))
