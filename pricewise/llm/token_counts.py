"""Exact token counts of every prefix of a text."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.byte_pairs import WHITE, WORD, MergeOrder, byte_letters, known_words
from pricewise.llm.storage import slices, stored

RUN = re.compile(f"[{WHITE}]{{2,}}(?=[^{WHITE}])")


class PrefixCounter:
    """Counts tokens at every prefix by dynamic programming over a byte-level BPE file.

    The ids of a prefix are those of a shorter prefix and one more token. So
    the count at each byte follows from the longest token that ends there and
    can stand after the token before it; nothing is encoded again.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        letters = {letter: bytes([b]) for b, letter in byte_letters().items()}
        self.special = [token["content"] for token in described["added_tokens"]]
        self.ranks = {b"".join(map(letters.__getitem__, token)): rank for token, rank in described["model"]["vocab"].items()
                      if token not in self.special}
        self.longest, self.order = max(map(len, self.ranks)), MergeOrder(self.ranks)
        self.known = known_words(self.piece_steps)

    def piece_counts(self, piece: bytes) -> list[int]:
        """The number of tokens of the first 0, 1, 2 ... bytes of a piece that is merged on its own."""
        counts, last, ranks, apart = [0], [b""], self.ranks, self.order.apart
        for end in range(1, len(piece) + 1):
            start = max(0, end - self.longest)
            while (token := piece[start:end]) not in ranks or start and not apart(last[start], token):
                start += 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def piece_steps(self, piece: str) -> bytes:
        """By how much each character of a piece changes the count, as 16-bit integers."""
        counts = self.piece_counts(piece.encode())
        if piece in ("'re", "'ve", "'ll"):
            counts[2] = 2  # without its last letter it is no contraction but a sign and a letter
        if not piece.isascii():
            counts = [0, *map(counts.__getitem__, accumulate(len(c.encode()) for c in piece))]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def plain_steps(self, text: str) -> np.ndarray:
        steps = np.frombuffer(b"".join(map(self.known.__getitem__, WORD.findall(text))), "i2")
        for run in RUN.finditer(text):  # its last character belongs to it until the next one comes
            if steps.base is not None:
                steps = steps.copy()
            last = run.end() - 1
            alone = self.plain_steps(run[0]).sum() - self.plain_steps(run[0][:-1]).sum()
            steps[last + 1] += steps[last] - alone
            steps[last] = alone
        return steps

    def steps(self, text: str | None) -> np.ndarray:
        """By how much each character changes the count; summed up, the count of every prefix.

        The string of a special token counts as one token from its last character on.
        """
        text = text or ""
        if not any(token in text for token in self.special):
            return self.plain_steps(text)
        found, start = [], 0
        for special in re.finditer("|".join(map(re.escape, self.special)), text):
            part = self.plain_steps(text[start:special.end()]).copy()
            part[-1] += self.plain_steps(text[start:special.start()]).sum() + 1 - part.sum()
            found.append(part)
            start = special.end()
        return np.concatenate([*found, self.plain_steps(text[start:])])


@lru_cache(1)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """One counter for all tasks of a Python process, which so keeps the words it knows."""
    return PrefixCounter(tokenizer_file)


def longest_prefix(steps: np.ndarray, budget: int) -> int:
    """The most characters from the start of a text that have at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(steps, dtype="i8") <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_within(budget: int):
    """A function of the column ``steps``: how many characters fit into another budget."""
    @F.pandas_udf("long")
    def fitting(steps: pd.Series) -> pd.Series:
        return steps.map(lambda raw: longest_prefix(np.frombuffer(raw, "<i2"), budget))
    return fitting


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 1024, keep_steps: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of each whole text, and the characters of it that fit into ``budget`` tokens.

    With ``keep_steps`` the change of the count at each character is kept as
    16-bit integers in ``steps``, from which ``prefix_within`` answers for any
    other budget. NULL and empty texts have no tokens. Each row is counted,
    also with a repeated or NULL id.

    Returns ``id_col, n_bytes, n_tokens, fitting_chars`` and perhaps ``steps``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_file)
        for ids, texts in slices(batches):
            steps = [counter.steps(text) for text in texts]
            totals = [int(s.sum(dtype="i8")) for s in steps]
            columns = [pa.array(ids, pa.int64()), pa.array([len((text or "").encode()) for text in texts], pa.int64()),
                       pa.array(totals, pa.int64()),
                       pa.array([len(s) if n <= budget else longest_prefix(s, budget) for s, n in zip(steps, totals)], pa.int64())]
            if keep_steps:
                columns.append(pa.array([s.astype("<i2").tobytes() for s in steps], pa.binary()))
            yield pa.record_batch(columns, names)

    names = ["id", "n_bytes", "n_tokens", "fitting_chars"] + ["steps"] * keep_steps
    schema = "id long, n_bytes long, n_tokens long, fitting_chars long" + ", steps binary" * keep_steps
    return (stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, schema), "token-counts")
            .withColumnRenamed("id", id_col))
