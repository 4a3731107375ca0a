"""Passages of benchmark items in documents, by a join on each passage's rarest shingle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import slices
from pricewise.llm.words import numbered_words, vocabulary_of, words_of

HITS = "spans array<struct<start:int,end:int>>, items array<string>"


def item_blocks(items: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """Items as ``(id as text, text)`` in blocks of at most ``limit`` characters, or one item if it is longer."""
    block, size = [], 0
    named = items.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")) for column in (item_col, text_col)])
    for name, text in named.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def shingle_keys(numbers: np.ndarray, size: int, base: int) -> np.ndarray:
    """One number for the ``size`` words that start at each place, or -1 if one of them is 0."""
    starts = max(len(numbers) - size + 1, 0)
    keys, known = np.zeros(starts, "int64"), np.ones(starts, bool)
    for j in range(size):
        keys = keys * base + numbers[j:starts + j]
        known &= numbers[j:starts + j] > 0
    return np.where(known, keys, -1)


def places(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` holds one of ``sorted_keys``, and which one."""
    at = np.flatnonzero(keys >= 0)
    found = np.minimum(np.searchsorted(sorted_keys, keys[at]), len(sorted_keys) - 1)
    same = sorted_keys[found] == keys[at]
    return at[same], found[same]


@dataclass
class Passages:
    """The distinct windows of a block of items.

    ``words`` has a row for each window, padded with -1. ``owners`` lists the
    items of each window one after the other, up to its entry in ``ends``.
    """

    vocabulary: dict[bytes, int]
    words: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    ends: np.ndarray
    names: list[str]
    shingle: int

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int, shingle: int) -> "Passages":
        vocabulary, owners = vocabulary_of(text for _, text in items), {}
        names = sorted({name for name, _ in items})
        numbers = {name: i for i, name in enumerate(names)}
        for name, text in items:
            words = [vocabulary[word] for word in words_of(text)]
            for start in range(max(len(words) - window, 0) + 1 if words else 0):
                owners.setdefault(tuple(words[start:start + window]), set()).add(numbers[name])
        padded = np.full((len(owners), window), -1, "int32")
        for row, words in enumerate(owners):
            padded[row, :len(words)] = words
        return cls(vocabulary, padded, (padded > 0).sum(axis=1), np.array([i for own in owners.values() for i in sorted(own)], "int64"),
                   np.cumsum([0, *map(len, owners.values())]), names, shingle)

    def sizes(self) -> list[int]:
        """The shingle lengths in use: windows that are shorter than a shingle are one themselves."""
        return np.unique(np.minimum(self.lengths, self.shingle)).tolist()

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The windows whose shingles have ``size`` words, and a row of shingles for each."""
        rows = np.flatnonzero(np.minimum(self.lengths, self.shingle) == size)
        columns = self.words.shape[1] - size + 1
        keys = [shingle_keys(np.maximum(self.words[rows, c:c + size], 0).ravel(), size, len(self.vocabulary) + 1)[::size]
                for c in range(columns)]
        return rows, np.stack(keys, axis=1)


@dataclass
class Prefixes:
    """For shingles of one size: the rarest of each window, where in the window it stands, all sorted by shingle."""

    size: int
    keys: np.ndarray
    ends: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def shingle_counts(texts: DataFrame, passages: Passages) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each shingle size, the shingles of all windows and how often each occurs in the texts."""
    known = {size: np.unique(passages.shingles(size)[1]) for size in passages.sizes()}
    known = {size: keys[keys >= 0] for size, keys in known.items()}
    base, vocabulary = len(passages.vocabulary) + 1, passages.vocabulary

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {size: np.zeros(len(keys), "int64") for size, keys in known.items()}
        for (column,) in slices(batches):
            numbers, _ = numbered_words(column, vocabulary)
            for size, keys in known.items():
                seen[size] += np.bincount(places(keys, shingle_keys(numbers, size, base))[1], minlength=len(keys))
        for size, counts in seen.items():
            held = np.flatnonzero(counts)
            yield pa.record_batch({"size": pa.array(np.full(len(held), size), pa.int32()), "shingle": pa.array(held),
                                   "seen": pa.array(counts[held])})

    totals = {size: np.zeros(len(keys), "int64") for size, keys in known.items()}
    # At most one row for each shingle of the block of items.
    for size, shingle, seen in (texts.select("text").mapInArrow(count, "size int, shingle long, seen long")
                                .groupBy("size", "shingle").agg(F.sum("seen")).collect()):
        totals[size][shingle] = seen
    return {size: (known[size], totals[size]) for size in known}


def rarest(passages: Passages, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Prefixes]:
    """The necessary prefix of each window with its shingles ordered by rarity.

    A document passage must hold all shingles of a window, so the prefix is a
    single shingle. Windows whose rarest shingle occurs nowhere are left out.
    """
    found = []
    for size, (keys, seen) in counts.items():
        rows, shingles = passages.shingles(size)
        often = np.where(shingles >= 0, seen[np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)], np.iinfo("int64").max)
        offsets = often.argmin(axis=1)
        order = np.argsort(shingles[np.arange(len(rows)), offsets], kind="stable")
        order = order[often[order, offsets[order]] > 0]
        own, starts = np.unique(shingles[order, offsets[order]], return_index=True)
        if len(own):
            found.append(Prefixes(size, own, np.append(starts, len(order)), rows[order], offsets[order]))
    return found


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the given ranges in one array, and the range that each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def occurrences(numbers: np.ndarray, passages: Passages, prefixes: list[Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window occurs word for word, and the window."""
    starts, windows = [np.zeros(0, "int64")], [np.zeros(0, "int64")]
    for prefix in prefixes:
        at, key = places(prefix.keys, shingle_keys(numbers, prefix.size, len(passages.vocabulary) + 1))
        entry, owner = spread(prefix.ends[key], prefix.ends[key + 1])
        window = prefix.windows[entry]
        start = at[owner] - prefix.offsets[entry]
        # The shingle's place in the window says where the passage starts and ends; it must lie inside the texts.
        whole = (start >= 0) & (start + passages.lengths[window] <= len(numbers))
        start, window = start[whole], window[whole]
        for j in range(passages.words.shape[1]):
            wanted = passages.words[window, j]
            same = (wanted < 0) | (numbers[np.minimum(start + j, len(numbers) - 1)] == wanted)
            start, window = start[same], window[same]
        starts.append(start)
        windows.append(window)
    return np.concatenate(starts), np.concatenate(windows)


def with_hits(texts: DataFrame, passages: Passages, prefixes: list[Prefixes], last: bool) -> DataFrame:
    """Add one block's passages to ``spans`` and its items to ``items``; the last block gives the texts up."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, column, spans, items in slices(batches):
            numbers, n = numbered_words(column, passages.vocabulary)
            first = np.cumsum(n + 1) - (n + 1)
            start, window = occurrences(numbers, passages, prefixes)
            depth = np.zeros(len(numbers) + 1, "int64")
            np.add.at(depth, start, 1)
            np.add.at(depth, start + passages.lengths[window], -1)
            for doc, earlier in enumerate(spans):
                for span in earlier:
                    depth[first[doc] + span["start"]] += 1
                    depth[first[doc] + span["end"]] -= 1
            edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False)).reshape(-1, 2)
            found = [[] for _ in ids]
            for doc, (a, b) in zip(np.searchsorted(first, edges[:, 0], "right") - 1, edges):
                found[doc].append({"start": a - first[doc], "end": b - first[doc]})
            entry, owner = spread(passages.ends[window], passages.ends[window + 1])
            doc = np.searchsorted(first, start[owner], "right") - 1
            pairs = np.unique(doc * len(passages.names) + passages.owners[entry])
            names = [set(own) for own in items]
            for pair in pairs.tolist():
                names[pair // len(passages.names)].add(passages.names[pair % len(passages.names)])
            yield pa.record_batch([
                pa.array(ids, pa.int64()), pa.array([None] * len(ids) if last else column, pa.binary()), pa.array(n),
                pa.array(found, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                pa.array([sorted(own) for own in names], pa.list_(pa.string()))], ["id", "text", "n_words", "spans", "items"])

    return texts.select("id", "text", "spans", "items").mapInArrow(search, f"id long, text binary, n_words long, {HITS}")


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       block: int = 5_000_000) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. An item with fewer words than ``window`` must occur as a
    whole. A first pass over the documents counts the shingles of the items'
    windows. Each window is then looked for only where its rarest shingle
    stands, and compared there word by word.

    Items are used in blocks of ``block`` characters, one pass each, so no
    table of passages outgrows a task. NULL texts have no words, and items
    without words are found nowhere. Rows that share a document id are judged
    each for itself; rows that share an item id are one item. A NULL item id
    is reported as an empty text. ``id_col`` holds whole numbers.

    Returns ``id_col, n_words, spans, items``: the hit words as ranges of word
    positions from 0, without the end and not touching each other, and the
    sorted ids of the items found, as text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = texts.withColumns({"spans": F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>"),
                               "items": F.array().cast("array<string>")})
    blocks = [Passages.of(rows, window, shingle) for rows in item_blocks(items, item_col, item_text_col, block)]
    for number, passages in enumerate(blocks, 1):
        found = with_hits(found, passages, rarest(passages, shingle_counts(texts, passages)), number == len(blocks))
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")
