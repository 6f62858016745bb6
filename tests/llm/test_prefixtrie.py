"""The prefix trie against a brute-force one.  All conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from cdnpulse.llm import prefixtrie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"


def brute_force(conversations):
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    rows = set()
    for node, found in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:len(m)] == m and len(o) > len(m) for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(c for c, n in found if n == len(node)))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        rows.add((min(c for c, _ in found), len(node), parent, len(found), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_trie_equals_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(prefixtrie, "RUN_IDS", 7)
    random.seed(parts)
    conversations = [(k, [("user", random.choice(["", "é", "hi", "long text"])) for _ in range(random.randrange(7))]) for k in range(150)]
    conversations += [(1000 + k, [("user", "hi"), ("assistant", "a copy")]) for k in range(60)]
    conversations += [(5000, [("user", "hi")] * 300), (5001, [("user", "hi")] * 299 + [("assistant", "hi")])]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        rows = prefixtrie.build_trie(spark.createDataFrame(conversations, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = brute_force(conversations)
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_rows_are_gathered_in_order_with_nulls_first(spark):
    rows = [(1, 2, "user", "c", "x"), (1, None, None, "a", "x"), (1, 1, "user", None, "x"), (1, 1, "user", None, "x"), (None, 1, "user", "lost", "x")]
    found = prefixtrie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [(1, [("", "a"), ("user", ""), ("user", ""), ("user", "c")])]


def test_empty_tables_and_conversations_without_turns(spark):
    assert prefixtrie.build_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    [root] = prefixtrie.build_trie(spark.createDataFrame([(4, []), (3, [])], SCHEMA)).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())
