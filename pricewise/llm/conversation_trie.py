"""The trie of conversation openings: every distinct run of first turns, with the conversations that share it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import partitions, stored

#: Bytes of a turn's digest, turns of a range shard, columns of a matrix, and ids of one row that go to a digest.
DIGEST, SHARD, COLUMNS, PIECE = 16, 250_000, 64, 10_000

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = pa.schema([
    ("key", pa.string()), ("parent_key", pa.string()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("ends_sha256", pa.string()),
    ("ends", pa.list_(pa.int64())),
    ("edge", pa.struct([("path", pa.binary()), ("id", pa.int64()), ("keys", pa.list_(pa.string())),
                        ("words", pa.list_(pa.int64())), ("last_keys", pa.list_(pa.string()))])),
])
PARTS_DDL = ("key string, parent_key string, depth long, conv_id long, parent_conv_id long, "
             + ", ".join(f"{name} long" for name in COUNTS) + ", ends_sha256 string, ends array<long>, "
             "edge struct<path:binary,id:long,keys:array<string>,words:array<long>,last_keys:array<string>>")


def turn_paths(turns: DataFrame, conversations: DataFrame | None, id_col: str) -> DataFrame:
    """Per conversation its ``path``, the digests of its turns in order, and the number of ``words`` in each turn."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    paths = (turns.select(F.col(id_col).cast("long").alias("id"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("turn"))
             .filter("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        every = conversations.select(F.col(id_col).cast("long").alias("id")).filter("id is not null").distinct()
        paths = every.join(paths, "id", "full")
    return paths.select("id", F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
                        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


class Nodes:
    """The trie of one shard's conversations: arrays with an entry for each node, the root first, ordered by depth."""

    def __init__(self, ids: np.ndarray, turns: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.end = np.zeros(len(ids), "int64")
        parts = [(np.zeros(1, "int64"), np.array([-1]), np.array([ids.min()]), np.array([len(ids)]), np.zeros(1, "int64"))]
        count = 1
        for first in range(0, int(lengths.max()), COLUMNS):
            rows = np.flatnonzero(lengths > first)
            width = min(COLUMNS, int(lengths.max()) - first)
            column = np.arange(first, first + width)
            matrix = np.where(column < lengths[rows, None], turns[np.minimum(starts[rows, None] + column, len(turns) - 1)], -1)
            order = np.lexsort((ids[rows], *matrix.T[::-1], self.end[rows]))
            rows, matrix = rows[order], matrix[order]
            change = np.ones(matrix.shape, bool)
            change[1:] = matrix[1:] != matrix[:-1]
            change[1:, 0] |= np.diff(self.end[rows]) != 0
            change = np.logical_or.accumulate(change, axis=1)
            for j in range(width):
                held = np.flatnonzero(matrix[:, j] >= 0)
                new = change[held, j]
                starting = np.flatnonzero(new)
                top = rows[held[starting]]
                parts.append((np.full(len(top), first + j + 1), self.end[top], np.minimum.reduceat(ids[rows[held]], starting),
                              np.add.reduceat(np.ones(len(held), "int64"), starting), words[starts[top] + first + j]))
                self.end[rows[held]] = count - 1 + np.cumsum(new)
                count += len(top)
        self.depth, self.parent, self.conv, self.convs, self.words = map(np.concatenate, zip(*parts))
        self.children = np.bincount(self.parent[1:], minlength=count)
        self.leaves = (self.children == 0).astype("int64")
        self.saved = (self.convs - 1) * self.words
        levels = np.searchsorted(self.depth, np.arange(self.depth[-1] + 2))
        for level in range(self.depth[-1], 0, -1):
            own = slice(levels[level], levels[level + 1])
            for total in (self.leaves, self.saved):
                np.add.at(total, self.parent[own], total[own])

    def line(self, row: int) -> list[int]:
        """The nodes from the root to the end of a conversation."""
        nodes = [int(self.end[row])]
        while nodes[-1]:
            nodes.append(int(self.parent[nodes[-1]]))
        return nodes[::-1]


def prefix_keys(path: bytes) -> list[str]:
    """A digest of each prefix of a path, from the empty one on."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.hexdigest()]
    for start in range(0, len(path), DIGEST):
        digest.update(path[start:start + DIGEST])
        keys.append(digest.hexdigest())
    return keys


def joined_digest(ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def shard_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range shard, finished but for those on the paths of its first and last conversation."""
    table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("path", pa.binary()), ("words", pa.list_(pa.int32()))]))
    if not len(table):
        return
    ids, paths = table["id"].to_numpy(), table["path"].to_pylist()
    digests = np.frombuffer(b"".join(paths), f"S{DIGEST}")
    lengths = np.fromiter(map(len, paths), "int64", len(paths)) // DIGEST
    starts = np.cumsum(lengths) - lengths
    words = table["words"].combine_chunks().flatten().to_numpy().astype("int64")
    nodes = Nodes(ids, np.unique(digests, return_inverse=True)[1], words, starts, lengths)

    rank = range(len(ids))
    low, high = min(rank, key=lambda r: (paths[r], ids[r])), max(rank, key=lambda r: (paths[r], ids[r]))
    keys = np.full(len(nodes.conv), None, object)
    for row in (low, high):
        keys[nodes.line(row)] = prefix_keys(paths[row])
    shared = np.array([key is not None for key in keys])

    order = np.lexsort((ids, nodes.end))
    ended, begins = np.unique(nodes.end[order], return_index=True)
    digest = np.full(len(keys), joined_digest([]), object)
    digest[shared] = None
    pieces = []
    for node, own in zip(ended.tolist(), np.split(ids[order], begins[1:])):
        if shared[node]:
            pieces += [{"key": keys[node], "ends": own[at:at + PIECE]} for at in range(0, len(own), PIECE)]
        else:
            digest[node] = joined_digest(own.tolist())
    parent_keys = np.where(nodes.parent < 0, None, keys[nodes.parent])
    own_parent = (nodes.parent < 0) | shared[nodes.parent]
    columns = [pa.array(keys, pa.string()), pa.array(parent_keys, pa.string()), nodes.depth, nodes.conv,
               pa.array(nodes.conv[nodes.parent], mask=own_parent), nodes.convs, nodes.children, nodes.leaves, nodes.saved,
               pa.array(digest, pa.string()), *[pa.nulls(len(keys), field.type) for field in list(PARTS)[-2:]]]
    yield from pa.Table.from_arrays([pa.array(c) for c in columns], schema=PARTS).to_batches(max_chunksize=10_000)
    edge = {"path": paths[low], "id": ids[low], "keys": prefix_keys(paths[low]), "last_keys": prefix_keys(paths[high]),
            "words": np.cumsum([0, *words[starts[low]:starts[low] + lengths[low]]])}
    for piece in [*pieces, {"edge": edge}]:
        yield pa.RecordBatch.from_pylist([piece], PARTS)


def double_counts(parts: DataFrame) -> DataFrame:
    """What neighbouring shards count twice below the nodes that they share, as negative counts by node.

    Where a shard starts on the path on which the one before it ended, the
    shared nodes were counted as new children and with their own words again.
    If the earlier shard ended at the last shared node, it took that for a leaf.
    """
    before = F.lag("last_keys").over(Window.orderBy("path", "id"))
    edges = parts.filter("edge is not null").select("edge.*").withColumn("before", before).filter("before is not null")
    last = F.size(F.array_intersect("keys", "before")) - 1
    twice = edges.withColumn("last", last).select(
        "last", "words", (F.size("before") - 1 == F.col("last")).cast("long").alias("leaf"),
        F.posexplode(F.slice("keys", 1, F.col("last") + 1)).alias("depth", "key"))
    child = (F.col("depth") < F.col("last")).cast("long")
    return twice.select("key", F.lit(0).cast("long").alias("n_convs"), (-child).alias("n_children"), (-F.col("leaf")).alias("n_leaves"),
                        (F.get("words", F.col("last")) - F.get("words", F.greatest(F.col("depth"), F.lit(1)) - 1)).alias("saved_tokens"))


def ends_digests(parts: DataFrame) -> DataFrame:
    """For nodes found in several shards, the digest of the ids that end there, read in order piece by piece."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            for key, ends in zip(batch["key"].to_pylist(), batch["ends"]):
                if key != current:
                    if state:
                        yield pa.record_batch({"key": [current], "ends_sha256": [state.hexdigest()]})
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ends.values.to_pylist())).encode())
        if state:
            yield pa.record_batch({"key": [current], "ends_sha256": [state.hexdigest()]})

    return (parts.filter("ends is not null").select("key", "ends").repartition("key")
            .sortWithinPartitions("key", F.get("ends", F.lit(0))).mapInArrow(digest, "key string, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` holds ``id_col, turn, role, text``. Turns are ordered by
    ``turn``, NULL first, and equal numbers by a digest of the turn; a NULL
    role or text is empty. ``conversations`` may name all ids, so that those
    without turns are members of the root too. Rows without an id belong to no
    conversation and are ignored. Without any conversation there is no node.

    Conversations are split into ranges of their turn sequences, so copies of
    one conversation spread over many tasks, and each task builds the trie of
    its range. Only nodes on the first and last path of a range can lie in
    several; their counts are added up, less what neighbours counted twice. A
    single conversation must fit into a task, at 20 bytes a turn.

    Returns for each node ``id_col``, its smallest member; ``depth``;
    ``parent_conv_id``, the smallest member of its parent; ``n_convs``,
    ``n_children`` and ``n_leaves`` (childless nodes from here down);
    ``saved_tokens``, the words that need not be read again below and at this
    node if shared turns are read once; and ``ends_sha256`` over the sorted
    ids of the members that end here, joined by commas.
    """
    paths = stored(turn_paths(turns, conversations, id_col), "turn-paths", 10_000)
    size = paths.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    shards = max(partitions(turns), size // SHARD)
    parts = stored(paths.repartitionByRange(shards, "path", "id").mapInArrow(shard_parts, PARTS_DDL), "trie-parts", 10_000)

    shared = parts.filter("key is not null and depth is not null").select("key", "parent_key", "depth", "conv_id", *COUNTS)
    shared = (shared.unionByName(double_counts(parts), allowMissingColumns=True).groupBy("key")
              .agg(F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                   *[F.sum(name).alias(name) for name in COUNTS]))
    shared = stored(shared.join(ends_digests(parts), "key", "left"), "shared-nodes", 10)

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    own = parts.filter("key is null and depth is not null")
    root = shared.filter("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = (own.drop("parent_conv_id").select("parent_key", *[c for c in columns if c != "parent_conv_id"])
             .unionByName(shared.drop("key")).join(parents, "parent_key"))
    nodes = own.filter("parent_key is null").select(*columns).unionByName(root.select(*columns)).unionByName(below.select(*columns))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).withColumnRenamed("conv_id", id_col)
