"""Runs of repeating words against a search that tries every period at every place."""

from __future__ import annotations

import numpy as np

from driftwood.llm import periodic_runs


def plain_runs(words):
    """(start, length, period) of each run, by comparing every word with the one a period on."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((*run, q) for run, q in found.items())


def test_runs_equal_those_of_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(150):
        texts = []
        for _ in range(rng.integers(1, 6)):
            parts = [np.tile(rng.integers(0, rng.integers(1, 7), rng.integers(1, 30)), rng.integers(1, 7)) for _ in range(rng.integers(0, 5))]
            texts.append(np.concatenate([np.zeros(0, np.int64), *parts]))
        expected = [(k, *run) for k, text in enumerate(texts) for run in plain_runs(text.tolist())]
        assert [tuple(r) for r in periodic_runs.find_runs(texts).tolist()] == expected


def test_common_prefixes():
    codes = np.random.default_rng(1).integers(0, 2, 300)
    shared = periodic_runs.CommonPrefixes(codes)
    a, b = np.nonzero(~np.eye(300, dtype=bool))
    expected = [next((k for k in range(300 - max(x, y)) if codes[x + k] != codes[y + k]), 300 - max(x, y)) for x, y in zip(a, b)]
    assert shared(a, b).tolist() == expected


def test_documents(spark):
    chorus = "la li lu " * 12
    texts = [f"so she sang {chorus}and left", chorus * 500, "", None, "one word", "x " * 30, "x " * 30]
    rows = [(k, text, "r", "c") for k, text in enumerate(texts)] + [(None, chorus, "r", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.collapsed` string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[0].runs] == [(3, 36, 3)] and found[0].collapsed == "so she sang la li lu and left"
    assert found[1].collapsed == found[None].collapsed == "la li lu" and found[5].collapsed == found[6].collapsed == "x"
    assert [(found[k].n_words, found[k].runs, found[k].collapsed) for k in (2, 3, 4)] == [(0, [], ""), (0, [], ""), (2, [], "one word")]
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 3, 36, 3, 12_000) and tuple(report[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
