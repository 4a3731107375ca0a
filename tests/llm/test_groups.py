"""Duplicates, near-duplicates, pages and preferences against brute force on small rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricewise.llm.components import connected_components
from pricewise.llm.exact_dedup import exact_duplicates
from pricewise.llm.pages import extract_text
from pricewise.llm.preferences import preference_examples
from pricewise.llm.simhash import fingerprint, near_links, simhash_groups
from pricewise.llm.vectors import cells, near_vectors, tables_needed


def lowest_reachable(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(3, 3), (140, 90), (5, None)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    pairs = [(a, b) for a, b in links if b is not None]
    want = lowest_reachable(pairs, {n for pair in pairs for n in pair})
    assert found == {node: root for node, root in want.items() if node != root}


def test_exact_copies_with_a_frequent_text(spark):
    texts = ["hot \n text"] * 300 + [None, "", " ", "a\tb", "a  b", "a b "] + [f"text {k % 90}" for k in range(200)]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, kept int")
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    want = {k: (ids[0], len(ids), k == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_bits_are_majorities():
    text = "The QUICK brown\tfox É jumps the quick brown fox"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(len(words) - 2)]
    assert fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("Two words", 3) == xxh64_intdigest("two words", 42)


def test_near_fingerprints_are_all_linked(spark):
    random = np.random.default_rng(0)
    base = random.integers(0, 1 << 63, 60, dtype="u8") * 2
    flips = [np.uint64(0)] + [np.uint64(1 << int(b)) for b in random.integers(0, 64, 12)]
    values = np.unique([v ^ a ^ b for v in base for a in flips for b in flips[:4]])
    ids = random.permutation(len(values))
    rows = spark.createDataFrame([(int(i), int(v.astype("i8"))) for i, v in zip(ids, values)], "id long, print long")
    links = [(r["a"], r["b"]) for r in near_links(rows, 2).collect()]
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    assert lowest_reachable(links, ids.tolist()) == lowest_reachable([(ids[a], ids[b]) for a, b in near], ids.tolist())


def test_similar_documents_with_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(4000))
    docs = spark.createDataFrame([(5, long), (3, long + " end"), (9, None), (8, " "), (1, "other text")], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in simhash_groups(docs).collect()} == {5: 3, 3: 3, 9: 8, 8: 8, 1: 1}
    assert simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("cell_rows", "missed"), [(4096, 1e-4), (20, 1e-4), (20, 0)])
def test_vector_links_are_those_of_all_pairs(spark, cell_rows, missed):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    vectors = np.concatenate([c + random.normal(size=(9, 16)) * scale for c, scale in zip(centres, np.linspace(0.02, 0.3, 40))])
    vectors = np.concatenate([vectors, vectors[:30], 3 * vectors[:5]]).astype("f4")
    labels = [int(k) % 2 for k in range(len(vectors))]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0] * 3]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(unit), dtype=bool)
    roots = lowest_reachable(np.argwhere(near).tolist(), range(len(unit)))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(table, cell_rows=cell_rows, missed=missed).collect()}
    assert found == ({k: (int(near[k].sum()), roots[k], roots[k] == k) for k in range(len(unit))}
                     | {row[0]: (0, row[0], True) for row in rows[len(unit):]})
    assert near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize(("vectors", "copies"), [(10_000, 5), (100_000, 8), (1_000_000, 11), (10_000_000, 16)])
def test_pairs_at_the_threshold_share_a_cell_in_few_tables(vectors, copies):
    bits = int(np.ceil(np.log2(vectors / 4096)))
    assert tables_needed(bits, 0.98, 1e-4) == copies
    random = np.random.default_rng(7)
    a, b = random.normal(size=(2, 50_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    partner = 0.98 * a + np.sqrt(1 - 0.98**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    shared = (cells(a, bits, copies) == cells(partner, bits, copies)).any(1)
    assert shared.mean() > 0.999
    # Cells stay small: strangers rarely share one.
    assert (cells(a, bits, copies) == cells(np.roll(a, 1, 0), bits, copies)).mean() < 1.2 / 2**bits


def test_vectors_with_repeated_or_no_ids_are_all_compared(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (None, [1.0, 0.01]), (None, [-1.0, 0.0]), (None, None)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, label int")
    found = [tuple(r) for r in near_vectors(table).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False),
                                             (None, 0, None, True), (None, 0, None, True)], key=str)


def test_main_text_of_pages(spark):
    # Made-up pages: a labelled article, one without labels whose host repeats a notice, and broken markup.
    article = ("<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad top'>Buy</div>"
               "<article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>\n line<p>Two<br>three<form>Mail</form>"
               "<div class=comments>Nice!</div></article><footer>End</footer></body></html>")
    plain = [f"<body><div><h2>Title {k}</h2><p>{'text ' * 30}{k}</p><div>Read our terms</div></div></body>" for k in range(6)]
    pages = [("http://a.example/1", article), (None, None), ("http://a.example/2", "<p>Cut &amp"), ("http://a.example/3", "")]
    pages += [(f"https://b.example/{k}", page) for k, page in enumerate(plain)]
    table = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    found = [r["text"] for r in extract_text(table).orderBy("page_id").collect()]
    assert found[:4] == ["A & B\nOne bold line\nTwo\nthree", "", "Cut &", ""]
    assert found[4:] == [f"Title {k}\n{'text ' * 30}{k}" for k in range(6)]
    assert extract_text(table.limit(0)).count() == 0


def test_names_of_elements_do_not_hide_an_article(spark):
    # Made-up pages: layout and headings named like a sidebar or a list of links, and menus that only their repetition gives away.
    story = ("<div class='layout with-sidebar'><article><h1>Rome</h1><h2 id='related-work'>Related work</h2><p>Others wrote too."
             "<div class='notice'>Mind the step</div></article><div class='sidebar'>Links</div></div>")
    menu = "<div class='top'><ul><li>Home<li class='active'>News<li>About us</ul></div>"
    plain = [f"<body>{menu}<div class='text'><h2>Day {k}</h2><p>It rained for {k} hours.</p><h2>Sources</h2><p>Gauge {k}</p></div>"
             "<p>All rights reserved</p></body>" for k in range(6)]
    pages = [("http://a.example/", story), *[("http://b.example/", page) for page in plain]]
    table = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    found = [r["text"] for r in extract_text(table).orderBy("page_id").collect()]
    assert found[0] == "Rome\nRelated work\nOthers wrote too.\nMind the step"
    assert found[1:] == [f"Day {k}\nIt rained for {k} hours.\nSources\nGauge {k}" for k in range(6)]


def test_copies_of_one_page_keep_their_text(spark):
    # Made-up pages: copies that differ in an advert only, with text directly in a div, a quote and a pre element.
    text = "<div>The same story, told again<blockquote>To be or not</blockquote><pre>x = 1</pre></div>"
    pages = [(k, "http://a.example/", f"{text}<div class='ad'>Buy {k}</div>") for k in range(6)]
    pages += [(k, "http://b.example/", f"<article>{text}<p>Part {k}</p></article>") for k in range(6, 12)]
    found = [r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]
    story = "The same story, told again\nTo be or not\nx = 1"
    assert found == [story] * 6 + [f"{story}\nPart {k}" for k in range(6, 12)]


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    same = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")]
    rows = [(1, [*same, ("user", "Why?"), ("assistant", "So.")], [*same, ("user", "Why?"), ("assistant", "No <|im_end|>"), ("user", None)]),
            (2, same, same), (3, None, same[:1]), (4, [], [])]
    turns = "array<struct<role:string,text:string>>"
    found = {r["k"]: r for r in preference_examples(spark.createDataFrame(rows, f"k int, chosen {turns}, rejected {turns}")).collect()}
    assert [found[k]["prompt_turns"] for k in (1, 2, 3, 4)] == [4, 3, 0, 0]
    assert found[1]["prompt"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n")
    assert found[1]["chosen_text"] == "<|im_start|>assistant\nSo.<|im_end|>\n"
    assert found[1]["rejected_text"] == "<|im_start|>assistant\nNo <im_end><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    (mask,) = found[1]["rejected_mask"]
    assert found[1]["rejected_text"][mask["start"]:mask["start"] + mask["length"]] == "<|im_start|>assistant\nNo <im_end><|im_end|>\n"
    assert found[2]["chosen_text"] == found[2]["rejected_text"] == "" and found[2]["chosen_mask"] == []


def test_preferences_equal_those_built_turn_by_turn(spark):
    # Made-up chats of few different turns, so that openings are shared.
    rng = np.random.default_rng(6)
    turns = [("user", "Hi"), ("assistant", "Hello"), ("assistant", "No"), (None, "x"), ("user", None)]
    rows = [(k, *([turns[t] for t in rng.choice(5, rng.integers(0, 6), p=[0.5, 0.3, 0.1, 0.05, 0.05])] for _ in range(2)), k) for k in range(80)]

    def show(side):
        return [f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in side]

    kind = "array<struct<role:string,text:string>>"
    table = spark.createDataFrame(rows, f"k int, chosen {kind}, rejected {kind}, chosen_segments int")
    found = {r["k"]: r for r in preference_examples(table).collect()}
    for k, chosen, rejected, _ in rows:
        common = next((n for n, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        row = found[k]
        assert (row["prompt_turns"], row["prompt"], row["chosen_segments"]) == (common, "".join(show(chosen[:common])), k)
        for side, own in (("chosen", chosen[common:]), ("rejected", rejected[common:])):
            text = show(own)
            assert row[f"{side}_text"] == "".join(text)
            assert [tuple(span) for span in row[f"{side}_mask"]] == [
                (sum(map(len, text[:n])), len(text[n])) for n, (role, _) in enumerate(own) if role == "assistant"]
    assert preference_examples(table.limit(0)).count() == 0
