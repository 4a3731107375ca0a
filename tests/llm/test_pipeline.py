"""Stages of the corpus pipeline on documents with repeated and missing ids, and without labels."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pricewise.llm.jobs import tokenizer
from pricewise.llm.simhash import simhash_groups

SCHEMA = "doc_id long, text string"


def test_one_row_stays_for_each_text(spark):
    texts = ["The river rose over night and took the old bridge with it.", "Bread needs flour, water, salt and a long rest before the oven."]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (None, texts[0]), (1, texts[1]), (None, texts[1])], SCHEMA)
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.dissimilar_documents):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == sorted((1, text) for text in texts)


def test_all_documents_stay_without_labels(spark, scratch):
    docs = spark.createDataFrame([(1, "Some words."), (2, "More words.")], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.good_documents(spark, docs, scratch).count() == 2


def test_the_whole_run_packs_one_good_document_of_each_kind(spark, scratch):
    # Made-up documents: good prose, shouted junk, exact copies with other white space, and copies with one word more.
    rng = random.Random(3)
    words = "river bridge town teacher letter train winter garden music stone window market road story lamp".split()
    good = [". ".join(" ".join(rng.choice(words) for _ in range(9)).capitalize() for _ in range(60)) + "." for _ in range(40)]
    junk = [" ".join(rng.choice(words).upper() + rng.choice(["!!!", "$$$", "###"]) for _ in range(200)) for _ in range(40)]
    rows = list(enumerate([*good, *junk]))
    rows += [(100 + k, text.replace(" ", "\n ")) for k, text in enumerate(good[:10])] + [(200 + k, f"{text} End") for k, text in enumerate(good[10:20])]
    docs = spark.createDataFrame([(k, text, "x") for k, text in rows], f"{SCHEMA}, _row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 40) AS quality").filter("doc_id < 80").write.parquet(f"{scratch}/labels.parquet")

    near = {r["component_id"] for r in simhash_groups(docs.filter("doc_id < 40 OR doc_id >= 100"), words=3, bits=2).collect()}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == near and near <= set(range(40)) | set(range(200, 210))
    library, texts = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), dict(rows)
    for doc in near:
        ids = b"".join(r["token_ids"] for r in sorted(packed, key=lambda r: r["piece"]) if r["doc_id"] == doc)
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(texts[doc], add_special_tokens=False).ids, 2]
