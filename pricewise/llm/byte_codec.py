"""Byte-level BPE as a finite-state transducer, and decoding of a stream of ids."""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.byte_pairs import WORD, MergeOrder, known_words
from pricewise.llm.storage import slices, stored


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The rank of each token's bytes: lines of base64 and a number."""
    with open(ranks_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class State:
    """Where the next token can start: bytes read since, the token before, and ids not yet emitted."""

    __slots__ = ("starts", "edges")

    def __init__(self, starts: tuple):
        self.starts, self.edges = starts, {}


class Transducer:
    """Reads bytes and emits the ids of tokens as soon as no later byte can change them.

    A state keeps each place from which a token may still grow. A byte
    completes exactly one token that can stand after the one before it, drops
    the places from which no token grows on, and emits the ids that all
    remaining ones share. That is after one token's length at most. States and
    their edges are made when first met, and anew when there are ``size``.
    """

    def __init__(self, ranks: dict[bytes, int], size: int = 200_000):
        self.ranks, self.order, self.size = ranks, MergeOrder(ranks), size
        self.growing = {token[:k] for token in ranks for k in range(1, len(token))}
        self.letters = [bytes([byte]) for byte in range(256)]
        self.reset()

    def reset(self) -> None:
        self.first = State(((b"", b"", ()),))
        self.states = {self.first.starts: self.first}

    def edge(self, state: State, byte: int) -> tuple[State, tuple]:
        letter, ranks, growing, apart = self.letters[byte], self.ranks, self.growing, self.order.apart
        starts, last = [], None
        for read, before, kept in state.starts:
            read += letter
            if last is None and read in ranks and (not before or apart(before, read)):
                last = b"", read, (*kept, ranks[read])
            if read in growing:
                starts.append((read, before, kept))
        starts.append(last)
        shared, sure = starts[0][2], 0
        while sure < len(shared) and all(kept[sure:sure + 1] == shared[sure:sure + 1] for _, _, kept in starts):
            sure += 1
        if sure:
            starts = [(read, before, kept[sure:]) for read, before, kept in starts]
        if len(self.states) >= self.size:
            self.reset()
        places = tuple(starts)
        target = self.states.get(places)
        if target is None:
            target = self.states[places] = State(places)
        found = state.edges[byte] = target, shared[:sure]
        return found

    def ids(self, piece: bytes) -> list[int]:
        """The ids of a piece that is merged on its own."""
        state, out = self.first, []
        for byte in piece:
            state, emitted = state.edges.get(byte) or self.edge(state, byte)
            if emitted:
                out += emitted
        out += state.starts[-1][2]
        return out


class Codec:
    """Ids of whole texts by a rank file, and texts of ids."""

    def __init__(self, ranks_file: str):
        self.ranks = read_ranks(ranks_file)
        self.transducer = Transducer(self.ranks)
        self.bytes = {rank: token for token, rank in self.ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.bytes}
        self.known = known_words(lambda piece: np.array(self.transducer.ids(piece.encode()), "<u4").tobytes())

    def encode(self, text: str | None) -> np.ndarray:
        """Each piece of the split pattern on its own; strings of special tokens are ordinary text."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, WORD.findall(text or ""))), "<u4")

    def decode(self, ids: np.ndarray, block: int = 4096) -> Iterator[str]:
        """Text as the ids come: a character cut by a block waits for its other bytes.

        Bytes that are not UTF-8 become U+FFFD.
        """
        state, ids = codecs.getincrementaldecoder("utf-8")("replace"), ids.tolist()
        for start in range(0, len(ids), block):
            yield state.decode(b"".join(map(self.bytes.__getitem__, ids[start:start + block])))
        yield state.decode(b"", True)


@lru_cache(1)
def codec_of(ranks_file: str) -> Codec:
    """One codec for all tasks of a Python process, which so keeps its states and the words it knows."""
    return Codec(ranks_file)


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of each whole text, as ``id_col, token_ids`` (little-endian unsigned 32-bit integers).

    NULL and empty texts have no ids. Each row is encoded, also with a repeated or NULL id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks_file)
        for keys, texts in slices(batches):
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(
                [codec.encode(text).tobytes() for text in texts], pa.binary())], ["id", "token_ids"])

    return (stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "id long, token_ids binary"),
                   "encoded-documents").withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id") -> DataFrame:
    """The text of each row of ``encode_documents``, as ``id_col, text``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks_file)
        for keys, ids in slices(batches):
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(
                ["".join(codec.decode(np.frombuffer(raw or b"", "<u4"))) for raw in ids], pa.string())], ["id", "text"])

    return (stored(encoded.select(F.col(id_col).cast("long"), "token_ids").mapInArrow(decode, "id long, text string"),
                   "decoded-documents").withColumnRenamed("id", id_col))


def coding_digests(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode each whole text and return digests of both, to compare runs or vocabularies.

    ``ids_sha256`` is over the decimal ids joined by spaces, ``decoded_sha256``
    over the decoded text in UTF-8. NULL counts as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks_file)
        for keys, texts in slices(batches):
            rows = []
            for text in texts:
                ids, decoded = codec.encode(text), hashlib.sha256()
                for part in codec.decode(ids):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(" ".join(map(codec.decimals.__getitem__, ids.tolist())).encode()).hexdigest(), decoded.hexdigest()))
            yield pa.record_batch([pa.array(keys, pa.int64()), *map(pa.array, zip(*rows))],
                                  ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (stored(docs.select(F.col(id_col).cast("long"), text_col)
                   .mapInArrow(digest, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"),
                   "coding-digests").withColumnRenamed("id", id_col))
