"""Token ids in files of fixed-width bits that can be read from any document on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.byte_pairs import text_encoder
from pricewise.llm.storage import BATCH_ROWS, slices

BLOCKS = ("shard int, block int, low long, high long, first long, n long, bits int, ids array<long>, lengths array<long>, payload binary")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits(np.unpackbits(ids.astype("<u4").view("u1").reshape(-1, 4), axis=1, bitorder="little")[:, :bits],
                       bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, n: int) -> np.ndarray:
    """``n`` ids from number ``start`` on, without reading those before."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", n, start * bits // 8).astype("<u4")
    first = start * bits // 8
    raw = np.frombuffer(payload, "u1")[first:-(-(start + n) * bits // 8)]
    found = np.unpackbits(raw, bitorder="little")[start * bits - 8 * first:][:n * bits].reshape(n, bits)
    return np.packbits(np.pad(found, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, block_ids: int = 1 << 16,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents in ascending order of ``id_col`` to a new folder ``path``.

    Each file is one shard of the sorted documents, made of blocks of whole
    documents. A block has the fewest bits per id that the vocabulary needs,
    its documents' ids and lengths, the lowest and highest of these ids, its
    number of token ids, and that of the shard before it. A block ends at
    ``block_ids`` ids or more. The files are Parquet, so Spark commits them and
    finds blocks by the statistics of these numbers.

    NULL and empty texts are written as the end id. Rows without an id come
    first; rows with equal ids follow each other in any order.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        shard, block, first, held, waiting = TaskContext.get().partitionId(), 0, 0, 0, []

        def made() -> pa.RecordBatch:
            payload = pack_bits(np.frombuffer(b"".join(tokens for _, tokens in waiting), "<u4"), bits)
            known = [doc for doc, _ in waiting if doc is not None]
            row = {"shard": shard, "block": block, "low": known[0] if known else None, "high": known[-1] if known else None,
                   "first": first, "n": held, "bits": bits, "ids": [doc for doc, _ in waiting],
                   "lengths": [len(tokens) // 4 for _, tokens in waiting], "payload": payload}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("low", pa.int64()), ("high", pa.int64()), ("first", pa.int64()),
                ("n", pa.int64()), ("bits", pa.int32()),
                ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))

        for ids, texts in slices(batches):
            for doc, text in zip(ids, texts):
                waiting.append((doc, encoder.encode(text) + end))
                held += len(waiting[-1][1]) // 4
                if held >= block_ids:
                    yield made()
                    block, first, held, waiting = block + 1, first + held, 0, []
        if waiting:
            yield made()

    spark = docs.sparkSession
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "500")
    try:
        docs.select(F.col(id_col).cast("long").alias("id"), text_col).orderBy("id").mapInArrow(write, BLOCKS).write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)


def shard_starts(blocks: DataFrame) -> dict[int, int]:
    """For each shard the number of token ids in those before it: one number per file."""
    totals = blocks.groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect()
    return dict(zip([r["shard"] for r in totals], np.cumsum([0] + [r["n"] for r in totals]).tolist()))


def read_token_files(spark: SparkSession, path: str, ids: tuple[int, int] | None = None) -> DataFrame:
    """Read token files back as ``id, start, n_tokens, token_ids`` (little-endian unsigned 32-bit integers).

    ``start`` is the number of token ids of all documents before. With ``ids``, only
    documents from the first to the second of these ids are returned, and only
    blocks that can hold them are read.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    starts = shard_starts(blocks)
    low, high = ids or (None, None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, first, bits, docs, lengths, payload in (x for part in slices(batches, 1) for x in zip(*part)):
            ends = np.cumsum([0, *lengths])
            a, b = 0, len(docs)
            if low is not None:
                known = np.array([np.iinfo("i8").min if doc is None else doc for doc in docs])
                a, b = int(np.searchsorted(known, low)), int(np.searchsorted(known, high, "right"))
                a += sum(doc is None for doc in docs[a:b])
            tokens = unpack_bits(payload, bits, int(ends[a]), int(ends[b] - ends[a]))
            yield pa.record_batch([
                pa.array(docs[a:b], pa.int64()), pa.array(starts[shard] + first + ends[a:b]), pa.array(lengths[a:b], pa.int64()),
                pa.array([tokens[x - ends[a]:y - ends[a]].tobytes() for x, y in zip(ends[a:b], ends[a + 1:b + 1])], pa.binary())],
                ["id", "start", "n_tokens", "token_ids"])

    wanted = blocks if ids is None else blocks.filter((F.col("high") >= low) & (F.col("low") <= high))
    return (wanted.select("shard", "first", "bits", "ids", "lengths", "payload")
            .mapInArrow(read, "id long, start long, n_tokens long, token_ids binary"))


def read_tokens(spark: SparkSession, path: str, start: int, n: int) -> np.ndarray:
    """The ``n`` token ids from position ``start`` of the whole corpus on, or fewer at its end, whatever document they are in.

    Only blocks that hold some of them are read, and of these only that part is unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    starts, end = shard_starts(blocks), start + n
    inside = F.lit(False)
    for (shard, begin), after in zip(starts.items(), [*list(starts.values())[1:], None]):
        if begin < end and (after is None or after > start):
            inside |= (F.col("shard") == shard) & (F.col("first") < end - begin) & (F.col("first") + F.col("n") > start - begin)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, first, held, bits, payload in (x for part in slices(batches, 1) for x in zip(*part)):
            begin = starts[shard] + first
            a, b = max(start - begin, 0), min(end - begin, held)
            yield pa.record_batch({"at": [begin + a], "tokens": [unpack_bits(payload, bits, a, b - a).tobytes()]})

    parts = blocks.filter(inside).select("shard", "first", "n", "bits", "payload").mapInArrow(read, "at long, tokens binary")
    return np.frombuffer(b"".join(r["tokens"] for r in parts.orderBy("at").collect()), "<u4")
