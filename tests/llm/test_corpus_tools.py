"""The corpus tools against plain versions of themselves, on small tables with odd rows.

All texts here, the passwords and keys among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftwood.llm import (
    decontaminate,
    language_id,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    secrets,
    sharding,
    token_counts,
    tokens,
)

PROSE = " ".join(f"word{k % 37} and{k % 11}, then some{k % 53} more." for k in range(120))
TEXTS = [
    None, "", " \n\t", "a", "Short text.", PROSE, PROSE, PROSE + " End", "x" + PROSE[50:900], "aaaa" * 200,
    "\n".join(["the same line again and again"] * 9), "Œuvre ﬁn — ÀÉ Ünï ß, don't <|endoftext|> ١٢٣ 漢字 🙂" * 5, PROSE * 30,
]
SCHEMA = "doc_id long, text string, code string, start string, group string, runs string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with a null id, a repeated row, and further columns named like those of the tools."""
    rows = [(k, text) for k, text in enumerate(TEXTS)] + [(None, "no id, but a text"), (5, PROSE)]
    return spark.createDataFrame([(*r, "x", "x", "x", "x", "x") for r in rows], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_ids_equal_those_of_whole_texts():
    own = tokens.WordTokenizer(tokens.tokenizer_path(), keep=20)
    for text in filter(None, TEXTS):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_prefixes(docs, empty):
    own = tokens.WordTokenizer(tokens.tokenizer_path()).tokenizer
    rows = token_counts.token_prefixes(docs).collect()
    assert len(rows) == docs.count() and token_counts.token_prefixes(empty).count() == 0
    for r in (r for r in rows if r.doc_id in (5, 11)):
        for end, n in list(zip(r.prefix_ends, r.prefix_tokens))[::17]:
            assert n == len(own.encode(TEXTS[r.doc_id][:end], add_special_tokens=False))
    cut = token_counts.token_prefixes(docs.where("doc_id = 6")).select(token_counts.budget_end(F.col("prefix_ends"), F.col("prefix_tokens"), 50)).first()[0]
    assert len(own.encode(PROSE[:cut], add_special_tokens=False)) <= 50 < len(own.encode(PROSE[: cut + 12], add_special_tokens=False))


def test_packing(docs, empty):
    packed = packing.pack_documents(docs, 64).toPandas()
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 64
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) + 1
    assert packing.pack_documents(empty).count() == 0
    pieces = packing.token_pieces(docs.where("doc_id = 12"), 64).orderBy("piece").collect()
    ids = b"".join(bytes(p.ids) for p in pieces)
    assert ids == tokens.WordTokenizer(tokens.tokenizer_path()).encode(TEXTS[12]) + (1).to_bytes(4, "little")


def test_fullest_filling_is_found():
    for counts, room in (({7: 2, 5: 3, 3: 1}, 16), ({9: 1, 4: 5}, 10), ({20: 1}, 10)):
        uses = packing.fullest(counts, room)
        sums = {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(n + 1)}
        assert sum(k * n for k, n in uses.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in uses.items())


def test_shards(docs, empty):
    rows = sharding.balanced_shards(docs, 3).toPandas()
    assert len(rows) == docs.count() and sharding.balanced_shards(empty).count() == 0
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in rows.groupby("shard"))
    assert (rows[rows.text_crc32 == zlib.crc32(PROSE.encode())].shard.nunique()) == 1
    sizes = np.zeros((300, 4), np.int64)
    sizes[:, 0] = np.random.default_rng(1).integers(1, 10_000, 300)
    totals = np.bincount(sharding.difference(sizes)[:, 0], sizes[:, 0], 4)
    assert totals.sum() == sizes.sum() and np.ptp(totals) < 100


def test_secrets(spark, empty):
    key, digest = "AKIA" + "Q7" * 8, hashlib.md5(b"x").hexdigest()
    text = f'token = "ab" Password: hunter-22 {key} {digest} q7Zk2pXv9TbLw3Rj8Nf5 snake_case_name_12 2024-01-01/report'
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [("assign", "Password: hunter-22"), ("access", key), ("hex", digest), ("random", "q7Zk2pXv9TbLw3Rj8Nf5")], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[1].count("[secret]") == 4 and key not in masked[1] and masked[2] is None
    assert secrets.find_secrets(empty).count() == 0


@pytest.mark.parametrize("text, random", [
    ("qzvkxwpjhtrbmfgd", True), ("XqZvKwPjHtRbMfGd", True), ("xqzvkwpjhtrbmf27", True), ("xqzv-kwpj-htrb-mfgd", True),
    ("home/user/xqzvkwpjhtrbmfgd/report", True), ("internationalization", False), ("Rechtsschutzversicherungsgesellschaften", False),
    ("getElementByIdFromDocument2", False), ("jdbc_conn_str_cfg_tmp", False), ("MAX_CONNECTION_TIMEOUT_MS", False),
    ("usr/local/lib/python3/dist-packages", False), ("2024-01-01/a1/b2/utf8", False), ("4952935900253052", False),
    ("0b8f2c1e-77aa-4c3d-9e21-5f6a7b8c9d0e", False),
])
def test_letters_are_secret_if_they_need_many_tokens(spark, text, random):
    found = secrets.find_secrets(spark.createDataFrame([(1, f"see {text} here")], "doc_id long, text string")).first().spans
    assert [(s.kind, s.start, s.end) for s in found] == [("random", 4, 4 + len(text))] * random


def test_languages(spark, docs, empty):
    words = {"en": "the and with that this", "de": "der und mit nicht einen", "fr": "les avec pour dans être", "es": "los con para está niño"}
    rows = [(k, " ".join(np.random.default_rng(k).permutation(words[c].split() * 4)), c) for k, c in enumerate([*words] * 10)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(model.predict(text)[0] == c for text, c in ((v, k) for k, v in words.items()))
    found = language_id.predict_languages(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2}
    nothing = language_id.learn_languages(empty.withColumn("lang", F.lit("en")))
    assert nothing.predict("some text") == ("und", 0.0)


def test_documents_in_other_languages_are_dropped(spark):
    words = {"en": "the and with that this", "de": "der und mit nicht einen"}
    rows = [(k, " ".join(np.random.default_rng(k).permutation(words[c].split() * 4)), c) for k, c in enumerate([*words] * 10)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = learned.withColumn("lang", F.when(F.col("doc_id") > 1, F.lit(None)).otherwise("xx"))
    model = language_id.learn_languages(learned)
    english = language_id.keep_known(docs, model, frozenset({"en"})).collect()
    assert {r.doc_id: r.lang for r in english} == {k: "en" if k > 1 else "xx" for k, _, c in rows if c == "en"}
    assert language_id.keep_known(docs, model).count() == len(rows)


def test_unlabelled_documents_with_letters_are_kept(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_known(unlabelled, language_id.learn_languages(unlabelled))
    assert kept.columns == unlabelled.columns
    assert {r.doc_id for r in kept.collect()} == {None, *range(3, len(TEXTS))}


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [near_duplicates.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    assert [near_duplicates.fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]
    groups = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == groups[5] == 5 and groups[3] == 3
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect() if r.doc_id in (0, 1, 5, 6)) == [0, 5]
    assert near_duplicates.duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("top", [(0, 64), (2, 1)])
def test_trie_join_finds_every_link(top):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    near = [codes ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, 400), dtype=np.uint64)) for k in (1, 3, 5)]
    codes = np.unique(np.concatenate([codes, *near]))
    root = np.arange(len(codes))
    for allowed, turned in zip(top, (False, True)):
        own = codes << np.uint64(32) | codes >> np.uint64(32) if turned else codes
        order = np.argsort(own)
        found = near_duplicates.join_tries(own[order], 0, allowed, 4)
        root = near_duplicates.merge_roots(root, order, order[found])
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4)
    assert (root == near_duplicates.merge_roots(np.arange(len(codes)), a, b)).all()


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 2, 1])
def test_repeated_passages(docs, empty, crowd):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeats(unique, crowd=crowd).collect()}
    seen = set()
    for k, text in enumerate(TEXTS):
        codes = (text or "").encode()
        cut = bytearray(len(codes))
        for i in range(len(codes) - 99):
            if codes[i : i + 100] in seen:
                cut[i : i + 100] = b"x" * 100
            seen.add(codes[i : i + 100])
        assert found[k] == bytes(c for c, gone in zip(codes, cut) if not gone)
    assert repeated_passages.without_repeats(docs).count() == docs.count()
    assert repeated_passages.without_repeats(empty).count() == 0


def test_benchmark_texts(spark, empty):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "Seven eight nine ten eleven TWELVE, and then: one two three four five six"
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, moved), (3, "one two three four five only"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "!"), (None, item)], "item_id long, text string")
    found = decontaminate.find_benchmark_texts(docs, items, items_per_block=1)
    assert Counter((r.doc_id, r.item_id, r.cover) for r in found.collect()) == Counter((d, i, 1.0) for d in (1, 2) for i in (7, None))
    assert sorted(r.doc_id for r in decontaminate.without_benchmark_texts(docs, items).collect()) == [3, 4, 5]
    unnamed = items.where("item_id is null")
    assert sorted(r.doc_id for r in decontaminate.without_benchmark_texts(docs, unnamed).collect()) == [3, 4, 5]
    assert decontaminate.find_benchmark_texts(empty, items).count() == 0


def plain_figures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_rules(docs, empty):
    rows = quality.judge(docs, docs.where("doc_id = 5")).collect()
    assert len(rows) == docs.count() and quality.judge(empty, empty).count() == 0
    for r in (r for r in rows if r.doc_id is not None):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_figures(TEXTS[r.doc_id])
    assert {r.kept for r in rows if r.base_failed} == {False}


def test_licence_notices(spark, docs):
    notices = {1: "gpl", 2: "apache", 3: None, 4: None}
    texts = ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the Apache License, Version 2.0.", PROSE, None]
    marked = spark.createDataFrame(list(zip(notices, [f"{PROSE}\n{t}" if t else t for t in texts])), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.find_notices(marked, *licenses.learn_notices(docs)).collect()}
    assert found == {k: v for k, v in notices.items() if v}


def test_licence_notices_with_free_words(spark, docs):
    grant = next(t for t in licenses.NOTICES["mit"] if "to deal in the Software" in t)
    texts = {
        "Copyright 2024 Example Ltd. All rights reserved.": "proprietary", "Copyright (c) 2019-2021 Jane Doe": "proprietary", grant: "mit",
        f"{PROSE} Licensed under the Apache License, Version 2.0. {PROSE}": "apache", "The Copyright Act of 1976 was long.": None, PROSE: None,
    }
    marked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.find_notices(marked, *licenses.learn_notices(docs)).collect()}
    assert found == {k: family for k, family in enumerate(texts.values()) if family}


def test_notices_do_not_raise_the_least_probability(spark, docs):
    lines = [f"Copyright {1990 + k % 30} Example {k} Ltd. All rights reserved." for k in range(60)]
    marked = spark.createDataFrame([(k, f"{PROSE}\n{line}") for k, line in enumerate(lines)], "doc_id long, text string")
    model, least = licenses.learn_notices(docs.select("doc_id", "text").union(marked))
    assert least < 0.9 and licenses.find_notices(marked, model, least).count() == len(lines)


def test_pipeline_keeps_the_columns_of_documents(spark, tmp_path):
    rows = [(k, text, "en", "s", len(text or "")) for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "Short text.")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 5 in kept and not kept & {0, 1, 2, 4, 6}
