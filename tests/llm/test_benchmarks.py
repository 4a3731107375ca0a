"""Search for benchmark items, and for their passages in documents, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pricewise.llm.contamination import benchmark_passages
from pricewise.llm.search import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def texts(seed, n, longest):
    """Made-up texts of few words, so that passages recur, with odd separators and letters."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "ÄB", "äb", "x1", "日本", "it", "É", "z z", "rare%d" % seed]
    return ["".join(rng.choice(vocabulary) + rng.choice([" ", "_", "\n", ", "]) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k // 2 if k % 7 == 0 else k, text, "x") for k, text in enumerate([None, "", "...", *texts(1, 150, 60), *texts(2, 20, 3)])]
    rows += [(None, rows[9][1], "x"), (900, "a b " * 3000, "x"), rows[5], rows[5]]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(k, text, 1) for k, text in enumerate([None, "", "a", "a b", "unseen words", *texts(1, 8, 60), *texts(3, 8, 9)])]
    rows += [(None, "É it x1 it", 1), (5, "a second text of item five: a b a b", 1)]
    return rows, spark.createDataFrame(rows, "item_id long, text string, terms int")


def scores(rows, texts_of_item):
    counted = [(doc_id, Counter(words(text))) for doc_id, text, _ in rows]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    n, total = len(counted), sum(sum(terms.values()) for _, terms in counted)
    df = Counter(term for _, terms in counted for term in terms)
    for doc_id, terms in counted:
        m = 10 + 90 * sum(terms.values()) * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                    for t in {t for text in texts_of_item for t in words(text)} if t in terms)
        if score > 0:
            yield -score, math.inf if doc_id is None else doc_id


@pytest.mark.parametrize("block", [4, 1000])
def test_best_documents_equal_those_of_a_full_scan(docs, items, block):
    got = {}
    for item, rank, doc_id, score in ranked_search(docs[1], items[1], block=block).orderBy("rank").collect():
        got.setdefault(item, []).append((rank, -score, math.inf if doc_id is None else doc_id))
    want = {}
    for item in {row[0] for row in items[0]}:
        best = sorted(scores(docs[0], [text for name, text, _ in items[0] if name == item]))[:10]
        if best:
            want[item] = [(rank, *entry) for rank, entry in enumerate(best, 1)]
    assert got == want


def test_search_without_documents_or_items_finds_nothing(docs, items):
    assert ranked_search(docs[1].limit(0), items[1]).collect() == []
    assert ranked_search(docs[1], items[1].limit(0)).collect() == []


@pytest.mark.parametrize("block", [60, 5_000_000])
def test_passages_equal_those_of_a_full_scan(docs, items, block):
    windows = {}
    for item, text, _ in items[0]:
        own = words(text)
        for start in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows.setdefault(tuple(own[start:start + 10]), set()).add("" if item is None else str(item))
    want = []
    for doc_id, text, _ in docs[0]:
        own, hit, found = words(text), set(), set()
        for start in range(len(own)):
            for end in range(start + 1, min(start + 10, len(own)) + 1):
                if tuple(own[start:end]) in windows:
                    hit.update(range(start, end))
                    found |= windows[tuple(own[start:end])]
        want.append((str(doc_id), len(own), sorted(hit), sorted(found)))
    got = [(str(row.doc_id), row.n_words, [k for span in row.spans for k in range(span.start, span.end)], row["items"])
           for row in benchmark_passages(docs[1], items[1], block=block).collect()]
    assert sorted(got) == sorted(want)
    assert any(hit for _, _, hit, _ in want) and not all(hit for _, _, hit, _ in want)


def test_documents_are_clean_without_items(docs, items):
    rows = benchmark_passages(docs[1], items[1].limit(0)).collect()
    assert len(rows) == len(docs[0]) and not any(row.spans or row["items"] for row in rows)
    assert benchmark_passages(docs[1].limit(0), items[1]).collect() == []
