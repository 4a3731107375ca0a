"""Words of ASCII-separated text, and their numbers in a vocabulary, many texts at a time."""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np

#: A-Z become lower case, and every other ASCII character but a-z and 0-9 a space; other bytes stay.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text; none for NULL."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(FOLDED).split()


def numbered_words(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words as numbers from the vocabulary, all in one array, and how many words each text has.

    A 0 stands for a word outside the vocabulary, and one more follows every text to part it from the next.
    """
    words = [[*words_of(text), b""] for text in texts]
    counts = np.fromiter(map(len, words), "int64", len(words)) - 1
    numbers = np.fromiter(map(vocabulary.get, chain.from_iterable(words), repeat(0)), "int32", int(counts.sum()) + len(words))
    return numbers, counts


def vocabulary_of(texts) -> dict[bytes, int]:
    """The words of some texts, numbered from 1 in order."""
    return {word: number for number, word in enumerate(sorted({word for text in texts for word in words_of(text)}), 1)}
