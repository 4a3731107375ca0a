"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components, local_roots
from pricewise.llm.storage import partitions, slices, stored

TOP = np.uint64(1 << 63)
#: Fingerprints of one range, which a task holds in memory.
RANGE = 500_000


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each set if set in over half of the XXH64 values (seed 42) of the text's word shingles."""
    from xxhash import xxh64_intdigest
    found = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) > words else [b" ".join(found)]
    total, ones = 0, np.zeros(64, "int64")
    hashes = (xxh64_intdigest(shingle, 42) for shingle in shingles)
    while len(block := np.fromiter(islice(hashes, 65536), "u8").astype(">u8")):
        total += len(block)
        ones += np.unpackbits(block.view("u1").reshape(-1, 8), axis=1).sum(0, dtype="int64")
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def near_pairs(left: np.ndarray, right: np.ndarray, bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values in two sorted uint64 arrays that differ in at most ``bits`` bits.

    The binary tries over both arrays are walked together: a pair of nodes
    carries the number of bits its prefixes differ in and is dropped beyond
    the budget. Nodes are ranges of the sorted arrays, and all pairs of a level
    are split at once. With ``same`` both arrays are one, and each pair comes once.
    """
    waiting = [(63, np.array([[0, len(left), 0, len(right), 0]]))] if len(left) and len(right) else []
    while waiting:
        bit, nodes = waiting.pop()
        if len(nodes) > 1 << 20:
            half = len(nodes) // 2
            waiting += [(bit, nodes[:half]), (bit, nodes[half:])]
            continue
        a0, a1, b0, b1, gone = nodes.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(left[i] ^ right[j]) <= bits
        if same:
            near &= i != j
        if near.any():
            yield i[near], j[near]
        a0, a1, b0, b1, gone = nodes[~single].T
        if not len(a0) or bit < 0:
            continue
        middle = np.uint64(1 << bit)
        above = ~np.uint64((1 << bit + 1) - 1)
        a = np.searchsorted(left, left[a0] & above | middle)
        b = np.searchsorted(right, right[b0] & above | middle)
        parts = [(a0, a, b0, b, gone), (a, a1, b, b1, gone), (a0, a, b, b1, gone + 1)]
        mirrored = (a, a1, b0, b, gone + 1)
        if same:
            mirrored = tuple(x[a0 != b0] for x in mirrored)
        below = np.concatenate([np.stack(p, 1) for p in (*parts, mirrored)])
        waiting.append((bit - 1, below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= bits)]))


def reachable(values: np.ndarray, bounds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ranges between sorted ``bounds`` can hold a value within ``bits`` bits of each value.

    Walks the trie of all 64-bit numbers down to nodes that lie in one range.
    Returns positions in ``values`` with range numbers.
    """
    item, low, gone = np.arange(len(values)), np.zeros(len(values), "u8"), np.zeros(len(values), "i8")
    found = []
    for bit in range(63, -2, -1):
        width = np.uint64((1 << bit + 1) - 1)
        first, last = np.searchsorted(bounds, low, "right"), np.searchsorted(bounds, low | width, "right")
        whole = first == last
        found.append(np.stack([item[whole], first[whole]], 1))
        item, low, gone = item[~whole], low[~whole], gone[~whole]
        if not len(item):
            break
        own = values[item] & np.uint64(1 << bit)
        item, low, gone = np.tile(item, 2), np.concatenate([low | own, low | own ^ np.uint64(1 << bit)]), np.concatenate([gone, gone + 1])
        item, low, gone = item[gone <= bits], low[gone <= bits], gone[gone <= bits]
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that join all ids whose distinct fingerprints differ in at most ``bits`` bits.

    ``prints`` has one row ``id, print`` per distinct fingerprint. Quantiles cut
    the sorted fingerprints into ranges of about ``RANGE``, or one per task, however alike they are. A
    fingerprint goes to its own range and to each higher one where the trie
    walk still has budget; each range then joins its trie with itself and with
    that of its visitors. A range returns one link per item, not all pairs.
    """
    n = max(partitions(prints), -(-prints.count() // RANGE))
    cuts = prints.agg(F.percentile_approx("print", [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0]
    bounds = np.unique(np.array(cuts or [], "i8")).view("u8") ^ TOP  # signed order as unsigned order

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.iloc[start:start + 4096]
                values = part["print"].to_numpy("i8").view("u8") ^ TOP
                home = np.searchsorted(bounds, values, "right")
                item, place = reachable(values, bounds, bits)
                up = place >= home[item]
                item, place = item[up], place[up]
                yield pd.DataFrame({"place": place, "id": part["id"].to_numpy()[item],
                                    "print": part["print"].to_numpy()[item], "home": place == home[item]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("print", ignore_index=True)
        values, ids = group["print"].to_numpy("i8").view("u8") ^ TOP, group["id"].to_numpy()
        home, visit = np.flatnonzero(group["home"]), np.flatnonzero(~group["home"])
        pairs = [(home[i], home[j]) for i, j in near_pairs(values[home], values[home], bits, True)]
        pairs += [(home[i], visit[j]) for i, j in near_pairs(values[home], values[visit], bits, False)]
        if not pairs:
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        root = local_roots(len(ids), *(np.concatenate(side) for side in zip(*pairs)))
        moved = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return (prints.mapInPandas(spread, "place long, id long, print long, home boolean")
            .groupBy("place").applyInPandas(link, "a long, b long"))


def simhash_groups(docs: DataFrame, words: int = 3, bits: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document with its fingerprint and the smallest id reachable over near fingerprints.

    ``words`` is the shingle length and ``bits`` the most bits in which linked
    fingerprints differ. A text with fewer words is one shingle; texts without
    words, NULL included, have fingerprint zero. Documents with equal
    fingerprints are one node, so copies are never compared with each other.
    Rows that share an id or have a NULL id each get a row; a NULL id is never
    a ``component_id`` unless its fingerprint has no other id.

    Returns ``id_col, fingerprint`` (16 hexadecimal digits) ``, component_id``.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            marks = np.array([fingerprint(text, words) for text in texts], "u8").view("i8")
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(marks)], ["id", "print"])

    marked = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
                    .mapInArrow(mark, "id long, print long"), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints.filter("id IS NOT NULL"), bits))
    classes = stored(prints.join(roots, F.col("id") == F.col("node"), "left")
                     .select("print", F.coalesce("root", "id").alias("component_id")), "fingerprint-classes")
    return (marked.join(classes, "print")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
