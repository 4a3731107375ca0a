"""Near-duplicate vectors by cosine, found through randomly rotated binary codes."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components, local_roots
from pricewise.llm.storage import slices, stored


@lru_cache(64)
def rotation(size: int, number: int = 0) -> np.ndarray:
    """One of many random rotations of ``size`` dimensions, the same in every task."""
    return np.linalg.qr(np.random.default_rng((size, number)).normal(size=(size, size)))[0]


def unit(raw: list[bytes]) -> np.ndarray:
    """Vectors from their stored bytes, in double precision and of length 1."""
    vectors = np.stack([np.frombuffer(value, "f8") for value in raw])
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of extreme values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of rotated unit vectors, and each vector's inner product with its sign vector of length 1."""
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turned.shape[1])


def tables_needed(bits: int, threshold: float, missed: float) -> int:
    """In how many tables of ``bits`` signs a pair at ``threshold`` shares a cell at least once, but for a share ``missed``.

    A random coordinate has another sign in two vectors as often as their angle is a part of a half turn.
    """
    alike = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return 1 if alike == 1 else math.ceil(math.log(missed) / math.log(1 - alike))


def cells(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each unit vector its cell in every table: the signs of the next ``bits`` coordinates of its random rotations."""
    size, found = vectors.shape[1], np.zeros((len(vectors), tables), "i4")
    signs = [vectors @ rotation(size, k) > 0 for k in range(-(-bits * tables // size))]
    for k in range(bits * tables):
        found[:, k // bits] = 2 * found[:, k // bits] + signs[k // size][:, k % size]
    return found


def close_pairs(left: pd.DataFrame, right: pd.DataFrame, threshold: float, block: int = 1024) -> Iterator[tuple]:
    """Positions of pairs whose cosine reaches ``threshold``, a block of ``left`` at a time.

    A code times a rotated vector, divided by the code's correction factor,
    estimates the inner product without bias. For a pair at the threshold the
    error is at most the part of either vector that the other, or the code,
    leaves out. Only pairs whose estimate comes that close are computed exactly.
    """
    a, b = unit(left["vector"]), unit(right["vector"])
    size = a.shape[1]
    signs = np.unpackbits(np.stack([np.frombuffer(c, "u1") for c in left["code"]]), axis=1)[:, :size] * 2.0 - 1
    factor = left["factor"].to_numpy()
    error = np.sqrt(max(0, 1 - threshold ** 2)) * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor
    turned = (b @ rotation(size)).T.astype("f4")
    for start in range(0, len(a), block):
        part = slice(start, start + block)
        estimate = signs[part].astype("f4") @ turned / np.sqrt(size) / factor[part, None]
        i, j = np.nonzero(estimate >= (threshold - error[part] - 1e-5)[:, None])
        for k in range(0, len(i), 1 << 18):
            p, q = i[k:k + (1 << 18)] + start, j[k:k + (1 << 18)]
            near = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            yield p[near], q[near]


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cell_rows: int = 4096, missed: float = 1e-4) -> DataFrame:
    """Link the vectors of one label whose cosine is at least ``threshold``.

    Equal vectors are compared once. Labels with more than ``cell_rows`` vectors
    are cut into cells by the signs of a few rotated coordinates, several times
    over, and vectors that share a cell are compared. Of pairs exactly at the
    threshold, a share of ``missed`` is expected to share none; closer pairs are
    missed far less often. With ``missed=0`` every pair of a label is compared.
    A vector is copied once per table: 8 times among 100,000 vectors, 11 times
    among a million, 16 times among ten million.

    A cell with more than ``cell_rows`` rows is dealt into parts that are compared
    two at a time. A pair counts in the first table where it shares a cell. A task
    returns each vector's number of links and one link towards the others.

    Vectors that are NULL, zero, empty or hold NULL or non-finite numbers, and
    those without a label, link with nothing. Vectors of different length are
    not compared. Each row is a vector of its own, also with a repeated or NULL id.

    Returns ``id_col, n_links, component_id`` (smallest id reachable) ``, kept``; one
    row of each component is kept.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, values in slices(batches):
            raw = []
            for label, value in zip(labels, values):
                value = np.array([np.nan if x is None else x for x in value or ()], "f8") + 0.0  # no negative zero
                raw.append(value.tobytes() if label is not None and value.any() and np.isfinite(value).all() else None)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(raw, pa.binary()),
                                   pa.array([v and hashlib.sha256(v).digest() for v in raw], pa.binary())],
                                  ["id", "label", "vector", "digest"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, copies, raw, bits in slices(batches):
            kinds = np.array([(len(value) // 8, b) for value, b in zip(raw, bits)])
            for size, b in np.unique(kinds, axis=0).tolist():
                chosen = np.flatnonzero((kinds == (size, b)).all(1))
                vectors = unit([raw[k] for k in chosen])
                code, factor = codes(vectors @ rotation(size))
                cell = cells(vectors, b, tables_needed(b, threshold, missed)) if b else np.zeros((len(chosen), 1), "i4")
                for table in range(cell.shape[1]):
                    yield pa.record_batch([
                        pa.array([labels[k] for k in chosen]), pa.array(np.full(len(chosen), size)), pa.array(np.full(len(chosen), table)),
                        pa.array(cell[:, table].astype("i8")), pa.array([c[:table].tobytes() for c in cell]),
                        *(pa.array([column[k] for k in chosen]) for column in (ids, copies, raw)),
                        pa.array([c.tobytes() for c in code]), pa.array(factor)], names)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        left, right = (group[group["part"] == part] for part in (i, j))
        earlier = np.stack([np.frombuffer(cells, "i4") for cells in group["earlier"]])
        found = [(np.array([], int),) * 2]
        for p, q in close_pairs(left, right, threshold) if len(left) and len(right) else ():
            p, q = left.index.to_numpy()[p], right.index.to_numpy()[q]
            new = ~(earlier[p] == earlier[q]).any(1) & ((p < q) | (i != j))
            found.append((p[new], q[new]))
        p, q = (np.concatenate(side) for side in zip(*found))
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links = np.bincount(p, copies[q], len(group)) + np.bincount(q, copies[p], len(group))
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype("i8"), "root": ids[local_roots(len(group), p, q)][some]})

    rows = stored(vectors.select(F.col(id_col).cast("long"), F.col(label_col).cast("string"), vector_col)
                  .mapInArrow(clean, "id long, label string, vector binary, digest binary")
                  .withColumn("row", F.monotonically_increasing_id()), "clean-vectors")
    classes = stored(rows.filter("digest IS NOT NULL").groupBy("label", "digest")
                     .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("least"), F.count("*").alias("copies"))
                     .withColumn("first", F.col("least.row")), "distinct-vectors")
    # Each bit halves the cells, until they hold about ``cell_rows`` vectors.
    halvings = F.ceil(F.log2(F.count("*") / cell_rows)) if missed else F.lit(0)
    labels = classes.groupBy("label").agg(F.greatest(halvings, F.lit(0)).cast("int").alias("bits"))
    single = (rows.join(classes.select(F.col("first").alias("row"), "copies"), "row").join(labels, "label")
              .select(F.col("row").alias("id"), "label", "copies", "vector", "bits"))
    names = ["label", "size", "table", "cell", "earlier", "id", "copies", "vector", "code", "factor"]
    placed = stored(single.mapInArrow(place, "label string, size long, table long, cell long, earlier binary, id long, copies long, "
                                             "vector binary, code binary, factor double"), "placed-vectors")
    cell = ["label", "size", "table", "cell"]
    crowded = (placed.groupBy(*cell).count().filter(F.col("count") > cell_rows)
               .select(*cell, F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    dealt = (placed.join(crowded, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}))
    found = stored(dealt.groupBy(*cell, "i", "j").applyInPandas(link, "id long, links long, root long"), "vector-links", 10_000)
    roots = connected_components(found.select("id", "root"))
    linked = stored(classes.join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
                    .join(roots.select(F.col("node").alias("first"), "root"), "first", "left")
                    .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("root", "first").alias("root"), "least"), "vector-classes")
    lowest = linked.groupBy("root").agg(F.min("least").alias("lowest"))
    return (rows.join(linked.join(lowest, "root").select("label", "digest", "n_links", "lowest"), ["label", "digest"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("lowest").isNull(), F.col("id")).otherwise(F.col("lowest.id")).alias("component_id"),
                    F.coalesce(F.col("row") == F.col("lowest.row"), F.lit(True)).alias("kept")))
