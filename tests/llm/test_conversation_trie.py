"""The prefix trie against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from driftwood.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, `a.owner` string"


def plain_trie(conversations):
    """The rows expected for {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie(spark):
    rng, rows, expected = np.random.default_rng(2), [], {}
    for c in range(80):
        turns = [(r or "", "text" * int(k)) for r, k in zip(("user", "bot", None) * 2, rng.integers(0, 2, rng.integers(1, 7)))]
        expected[c * 7001] = turns
        # Turn numbers far apart, and the first one null: several parts of one conversation.
        rows += [(c * 7001, None if k == 0 else k * 6000, r or None, t or None, "x", "y") for k, (r, t) in enumerate(turns)]
    expected |= {5: [], 6: []}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x", "y")], SCHEMA).repartition(5)
    named = spark.createDataFrame([(5,), (6,), (6,), (0,), (None,)], "conv_id long")
    found = conversation_trie.prefix_trie(turns, named).collect()
    assert len(found) == len(plain_trie(expected)) and {tuple(r) for r in found} == plain_trie(expected)


def test_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "same", "x", "y")] * 3, SCHEMA)
    assert {tuple(r) for r in conversation_trie.prefix_trie(turns).collect()} == plain_trie({1: [("user", "same")] * 3})
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
