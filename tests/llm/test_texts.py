"""Tokenising, packing and scoring of texts against the libraries and brute force."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewise.llm import byte_codec, packing, quality, token_counts, token_files
from pricewise.llm.byte_pairs import TextEncoder

# Made-up texts for the tests: odd white space, contractions, special strings, several scripts and cut words.
ODD = ["", " ", "a  b", "a   b \n\n c\n\nd  ", "\n 's it's x'real 've we'll", "<|endoftext|> a  <|endoftext|>b <|endoftext", "\t\x1c x\x1f\x85 q",
       "é¡½ß ²½ 12३४५ 日本語  テスト 😀😀", "I'LL I'll !'s''s\r\n\r\n", "=" * 90 + "a" * 50]
RANDOM = random.Random(0)
ODD += ["".join(RANDOM.choice("ab th e'sveld\n  \t1.=é<|") for _ in range(50)) for _ in range(60)]


@pytest.fixture(scope="module")
def json_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents(spark, texts):
    """Rows with a NULL text, an empty one and repeats, and a column named like an operator's own."""
    return spark.createDataFrame([(k, text, "x") for k, text in enumerate([None, *texts, *texts[:5]])], "doc_id long, text string, id string")


def test_every_prefix_has_the_count_of_the_library(json_file):
    library, counter = Tokenizer.from_file(json_file), token_counts.PrefixCounter(json_file)
    for text in ODD:
        counts = np.cumsum(counter.steps(text)).tolist()
        assert counts == [len(library.encode(text[:k + 1], add_special_tokens=False).ids) for k in range(len(text))]


def test_texts_are_encoded_as_the_library_does(json_file):
    library, encoder = Tokenizer.from_file(json_file), TextEncoder(json_file)
    for text in [*ODD, " " * 1_200_000 + "b", "a \n" * 100_000]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_transducer_agrees_with_the_rank_library_and_decodes_in_any_blocks(rank_file):
    codec = byte_codec.Codec(rank_file)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    for text in ODD:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join(codec.decode(ids, 2)) == text


def test_budget_questions_are_answered_from_the_stored_counts(spark, json_file):
    library = Tokenizer.from_file(json_file)
    rows = (token_counts.count_tokens(documents(spark, ODD), json_file, budget=7, keep_steps=True)
            .withColumn("three", token_counts.prefix_within(3)("steps")).collect())
    texts = dict(enumerate([None, *ODD, *ODD[:5]]))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        sizes = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert row["n_tokens"] == sizes[-1] and row["n_bytes"] == len(text.encode())
        assert row["three"] == max(k for k, n in enumerate(sizes) if n <= 3)
        assert row["fitting_chars"] == max(k for k, n in enumerate(sizes) if n <= 7)


def test_documents_survive_encoding_and_decoding(spark, rank_file):
    docs = documents(spark, ODD)
    back = byte_codec.decode_documents(byte_codec.encode_documents(docs, rank_file), rank_file).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packed_bits_can_be_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_bits(packed, bits, 37, 200) == ids[37:237]).all()


def test_token_files_hold_all_documents_in_order(spark, scratch, json_file):
    library, docs = Tokenizer.from_file(json_file), documents(spark, ODD)
    token_files.write_token_files(docs, f"{scratch}/files", json_file, block_ids=50)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect())
    start = 0
    for row, doc in zip(rows, sorted(docs.collect(), key=lambda d: d["doc_id"]), strict=True):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids + [0]
        assert (row["id"], row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (doc["doc_id"], start, ids)
        start += len(ids)


def test_documents_and_positions_are_read_from_the_middle(spark, scratch, json_file):
    docs = documents(spark, ODD)
    token_files.write_token_files(docs.unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))), f"{scratch}/whole", json_file, block_ids=50)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/whole").collect(), key=lambda r: r["start"])
    corpus = np.frombuffer(b"".join(r["token_ids"] for r in rows), "<u4")
    # Blocks that are not asked for are damaged on purpose: reading them would fail.
    blocks = spark.read.schema(token_files.BLOCKS).parquet(f"{scratch}/whole")
    wanted = blocks.filter("low <= 22 AND high >= 20")
    assert 0 < wanted.count() < blocks.count() / 3
    blocks.withColumn("payload", F.when(F.expr("low <= 22 AND high >= 20"), F.col("payload"))).write.parquet(f"{scratch}/damaged")
    assert sorted(token_files.read_token_files(spark, f"{scratch}/damaged", (20, 22)).collect()) == sorted(r for r in rows if r["id"] in (20, 21, 22))
    (middle,) = (r for r in rows if r["id"] == 21)
    found = token_files.read_tokens(spark, f"{scratch}/damaged", middle["start"] + 1, middle["n_tokens"] - 1)
    assert found.tolist() == np.frombuffer(middle["token_ids"], "<u4")[1:].tolist()
    for start, n in ((0, 7), (40, 300), (len(corpus) - 5, 50), (len(corpus), 3)):
        assert token_files.read_tokens(spark, f"{scratch}/whole", start, n).tolist() == corpus[start:start + n].tolist()


def test_empty_tables_give_empty_results(spark, scratch, json_file, rank_file):
    none = documents(spark, []).limit(0)
    token_files.write_token_files(none, f"{scratch}/none", json_file)
    for result in (token_counts.count_tokens(none, json_file), byte_codec.coding_digests(none, rank_file),
                   packing.pack_documents(none, json_file), token_files.read_token_files(spark, f"{scratch}/none"),
                   quality.score_quality(none, None)):
        assert result.count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once_without_gaps(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 3000) if seed else np.full(500, 34)
    counts, seen, room = Counter(lengths.tolist()), Counter(), {}
    for length, first, n, sequence, offset in packing.plan(dict(counts), 100):
        for k in range(n):
            seen[length, first + k] += 1
            room.setdefault(sequence + k, []).append((offset, length))
    assert seen == Counter({(length, k): 1 for length, n in counts.items() for k in range(n)})
    for parts in room.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    if seed:
        assert len(room) <= 1.02 * max(lengths.sum() / 100, (lengths > 50).sum()) + 1


def test_packed_pieces_are_the_documents(spark, json_file):
    library, docs = Tokenizer.from_file(json_file), documents(spark, ODD)
    rows = packing.pack_documents(docs, json_file, capacity=16, end_id=2).collect()
    for doc in docs.collect():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        parts = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        assert [t for r in parts for t in np.frombuffer(r["token_ids"], "<u4")] == ids
        assert all(r["ids_crc32"] == zlib.crc32(r["token_ids"]) and r["length"] <= 16 for r in parts)
        assert all(r["length"] == 16 for r in parts[1:])


def test_votes_are_those_of_the_most_similar_examples():
    random = np.random.default_rng(4)
    weights = random.random((60, quality.TERMS)).astype("f4") * (random.random((60, quality.TERMS)) < 0.05)
    labels = random.integers(0, 2, 60)
    weights[1], labels[:2] = weights[0], (0, 1)  # a tie between different labels
    model = quality.NeighbourVote(weights, labels, dimensions=20, neighbours=7)
    for text, score in zip(weights, model.score(weights)):
        place = text @ model.projection
        cosine = [float(place @ other / np.linalg.norm(place)) for other in model.examples]
        last = sorted(cosine)[-7]
        votes = [(max(c, 0), label) for c, label in zip(cosine, labels) if c >= last - 1e-6]
        assert score == pytest.approx(sum(c * label for c, label in votes) / sum(c for c, _ in votes), abs=1e-4)


def test_words_tell_sentences_from_noise_with_the_same_signs(spark):
    # Made-up sentences, and the same ones with every letter replaced at random.
    rng = random.Random(2)
    parts = ["the river", "a quiet town", "our old teacher", "the late train", "a small boat"], ["crossed", "left", "found", "forgot"], ["the bridge", "its name", "a letter", "the way home"]
    good = [". ".join(" ".join(rng.choice(part) for part in parts).capitalize() for _ in range(6)) + "." for _ in range(160)]
    noise = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") if c.islower() else c for c in text) for text in good]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate([*good, *noise])], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(good)}) AS quality")
    model = quality.fit_quality(docs, labels.filter("doc_id % 4 != 0"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.filter("doc_id % 4 = 0"), model).collect()}
    assert np.mean([(score >= 0.7) == (k < len(good)) for k, score in scores.items()]) > 0.95
    kept = quality.good_texts(docs.withColumn("score", F.lit("x")), model, 0.7)
    assert kept.columns == ["doc_id", "text", "score"] and {r["doc_id"] for r in kept.collect()} & scores.keys() == {k for k, s in scores.items() if s >= 0.7}


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held = labels.filter("crc32(string(doc_id)) % 4 = 2")
    model = quality.fit_quality(docs, labels.join(held, "doc_id", "left_anti"))
    rows = quality.score_quality(docs.join(held.select("doc_id"), "doc_id"), model).join(held, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.7) == r["quality"] for r in rows]) > 0.98
    odd = {r["doc_id"]: r["score"] for r in quality.score_quality(documents(spark, ["", "Some words."]), model).collect()}
    assert odd[0] == odd[1] == 0 and 0 <= odd[2] <= 1
    assert quality.fit_quality(docs, labels.limit(0)) is None
