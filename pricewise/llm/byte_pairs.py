"""Token ids of whole texts by a byte-level BPE file, as the tokenizers library gives them."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex

#: Unicode white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where byte-level BPE of this family splits a text before merging.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: The same for tiktoken, whose white space is that of Unicode.
FAST_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: tiktoken fails at about a million white-space characters in a row, so longer texts do not go there.
FAST_CHARS = 500_000
#: Longer stretches that end where pieces of SPLIT end, whatever surrounds them.
WORD = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


class Known(dict):
    """What ``find`` gives for each word seen so far; starts anew when ``size`` words are known."""

    def __init__(self, find, size: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.find, self.size, self.longest = find, size, longest

    def __missing__(self, word: str):
        found = self.find(word)
        if len(word) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[word] = found
        return found


def known_words(find) -> Known:
    """For each word, the joined bytes that ``find`` gives for its pieces; many words share a piece."""
    pieces = Known(find)
    return Known(lambda word: b"".join(map(pieces.__getitem__, SPLIT.findall(word))))


class TextEncoder:
    """Encodes texts with a tokenizers file, without begin or end tokens.

    Where ids follow the order of merges, as in files of this family, tiktoken
    gives the same ids in half the time. Texts that hold a special
    token's string go through the tokenizers library, which gives them its
    default treatment, and so do very long texts.
    """

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {tokenizer_file} do not follow the order of its merges")
        byte_of = {letter: b for b, letter in byte_letters().items()}
        self.fast = Encoding("texts", pat_str=FAST_SPLIT, special_tokens={}, mergeable_ranks={
            bytes(map(byte_of.__getitem__, token)): k for token, k in model["vocab"].items() if token not in self.special})

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for an empty text or NULL."""
        text = text or ""
        if len(text) > FAST_CHARS or any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()


@lru_cache(1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks of a Python process, which so reads the file once."""
    return TextEncoder(tokenizer_file)


class MergeOrder:
    """Which tokens can stand side by side, from the rank of every token's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.apart = lru_cache(200_000)(self._apart)
        self.edge = lru_cache(None)(self._edge)

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            _, k = min((self.ranks.get(a + b, len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stood at one edge of ``token`` while it was merged, with the rank that ended each."""
        found = [(token, len(self.ranks))]
        if len(token) > 1:
            (inner, _), *rest = self.edge(self.halves(token)[side], side)
            found += [(inner, self.ranks[token]), *rest]
        return found

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves a boundary between the two tokens.

        Merges happen in the order of ranks, from the left where ranks are
        equal. Two neighbours across the boundary merge if their joint rank
        comes before the merge that takes either of them away.
        """
        rank_of, others = self.ranks.get, self.edge(right, 0)
        for a, a_until in self.edge(left, 1):
            for b, b_until in others:
                rank = rank_of(a + b, a_until)
                if rank < a_until and rank <= b_until:
                    return False
        return True
