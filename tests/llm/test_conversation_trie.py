"""The trie of conversation openings against one built turn by turn, with few and many range shards."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pricewise.llm import conversation_trie


def trie(conversations):
    """Brute force: a dictionary of prefixes with their members."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + ((len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("turns_of_a_shard", [40, 250_000])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, turns_of_a_shard):
    monkeypatch.setattr(conversation_trie, "SHARD", turns_of_a_shard)
    # Made-up chats: few different turns, one chat that a third of all repeat, a very long one, and some without turns.
    rng = random.Random(5)
    turns = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "hi\u00a0you  and\tme")]
    chats = {k * 3 - 20: [rng.choice(turns) for _ in range(rng.randrange(7))] for k in range(60)}
    chats |= {1000 + k: turns[:3] for k in range(40)} | {2000: turns * 60, 2001: turns * 60 + turns[:1], 2002: []}
    rows = [(i, None if k == 0 else k, role or None, text or None, "x") for i, chat in chats.items() for k, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "belongs nowhere", "x")], "conv_id long, turn long, role string, text string, key string")
    every = spark.createDataFrame([(i,) for i in [*chats, None]], "conv_id long")
    got = sorted(map(tuple, conversation_trie.conversation_trie(table, every).collect()), key=str)
    assert got == sorted(trie(chats), key=str)


def test_no_conversations_make_no_nodes(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
