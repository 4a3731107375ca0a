"""Quality scores of texts by a vote of the most similar labelled texts."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import slices, stored

#: A term is two neighbouring characters by kind: capital, other letter, digit, white space or the sign itself.
SIGNS = string.punctuation + " \n0A"
KINDS = bytes(SIGNS.find(chr(b)) + 1 if chr(b) in SIGNS else SIGNS.find(" ") + 1 if chr(b) in string.whitespace
              else SIGNS.find("0") + 1 if chr(b) in string.digits else SIGNS.find("A") + 1 if chr(b) in string.ascii_uppercase
              else 0 for b in range(256))
SIGN_TERMS, WORD_TERMS = 64 * 64 + 1, 2048
TERMS = SIGN_TERMS + WORD_TERMS


class WordTerms(dict):
    """The term of each word met so far: words without their outer signs, hashed to ``WORD_TERMS`` numbers."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = term = zlib.crc32(word.strip(string.punctuation.encode()).lower()) % WORD_TERMS
        return term


WORDS = WordTerms()


def term_weights(text: str | None) -> np.ndarray:
    """Square roots of the shares of each term in the whole text: pairs of signs, a word repeated at once, and words."""
    raw = (text or "").encode()
    kinds = np.frombuffer(raw.translate(KINDS), "u1").astype("u2")
    counts = np.bincount(kinds[:-1] << 6 | kinds[1:], minlength=SIGN_TERMS).astype("f4")
    words = raw.split()
    counts[-1] = 5 * sum(map(eq, words, words[1:]))  # about the characters that a word has
    found = np.bincount(np.fromiter(map(WORDS.__getitem__, words), "i8", len(words)), minlength=WORD_TERMS).astype("f4")
    return np.sqrt(np.concatenate([counts / max(counts.sum(), 1), found / max(len(words), 1)]))


class NeighbourVote:
    """Labelled texts as unit vectors in a latent semantic space, and the vote of the nearest ones."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15):
        rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(0))) + 1
        rarity[SIGN_TERMS:] = 1  # common words tell more about a text than rare ones, as noise has only those
        scaled = weights * rarity
        directions = np.random.default_rng(0).normal(size=(weights.shape[1], dimensions + 16))
        for _ in range(6):  # subspace iteration towards the leading right singular vectors
            directions, _ = np.linalg.qr(scaled.T @ (scaled @ directions))
        turn = np.linalg.svd(scaled @ directions, full_matrices=False)[2]
        self.projection = (directions @ turn[:dimensions].T * rarity[:, None]).astype("f4")
        self.neighbours, self.labels = min(neighbours, len(labels)), labels.astype("f4")
        self.examples = self.place(weights)

    def place(self, weights: np.ndarray) -> np.ndarray:
        vectors = weights.astype("f4") @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest examples, weighted by cosine; 0 for texts without any term.

        Examples as near as the last of the neighbours vote as well.
        """
        cosine = self.place(weights) @ self.examples.T
        last = np.partition(cosine, -self.neighbours, axis=1)[:, -self.neighbours]
        votes = np.where(cosine >= last[:, None], np.maximum(cosine, 0), 0)
        return np.clip(votes @ self.labels / np.maximum(votes.sum(1), 1e-9), 0, 1).astype("f8")


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = 3000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> NeighbourVote | None:
    """Learn from at most ``examples`` labelled documents, drawn by a hash of their ids.

    The driver receives the term weights of these texts, not the texts. Rows
    with a NULL label, id or text are left out. Without any labelled document
    there is no model, and None is returned.
    """
    drawn = (labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
             .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(examples))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks, texts in slices(batches):
            yield pa.record_batch([pa.array(marks, pa.int32()), pa.array([term_weights(t).astype("f2").tobytes() for t in texts])],
                                  ["label", "weights"])

    rows = stored(docs.select(id_col, text_col).filter(F.col(text_col).isNotNull())
                  .join(F.broadcast(drawn), id_col).select("label", text_col)
                  .mapInArrow(weigh, "label int, weights binary"), "quality-examples").collect()
    if not rows:
        return None
    weights = np.stack([np.frombuffer(r["weights"], "f2") for r in rows]).astype("f4")
    return NeighbourVote(weights, np.array([r["label"] for r in rows]))


def good_texts(docs: DataFrame, model: NeighbourVote, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                weights = np.stack([term_weights(text) for text in part[text_col].to_pylist()])
                yield part.filter(pa.array(shared.value.score(weights) >= least))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, model: NeighbourVote | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1, as ``id_col, score``.

    The labelled vectors are broadcast once, and blocks of documents are
    multiplied with all of them. NULL and empty texts score 0, and without a
    model every text scores 0.5. Each row is scored, also with a repeated or NULL id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            scores = (np.full(len(ids), 0.5) if shared.value is None
                      else shared.value.score(np.stack([term_weights(text) for text in texts])))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(scores)], ["id", "score"])

    return stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "id long, score double"),
                  "quality-scores").withColumnRenamed("id", id_col)
