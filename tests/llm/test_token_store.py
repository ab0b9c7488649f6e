"""Token ids written and read back, against the tokenizer on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from driftwood.llm import token_store

TEXTS = [
    None, "", " ", "a", "Two words, then  two blanks\n \nand\tmore \n lines .", "it's 12:30 — don't <|endoftext|> stop<|endoftext|> ",
    "Œuvre ﬁn ÀÉ Ünï ß ١٢٣ 漢字 🙂 x  y \x1c z " * 9, "word, " * 3000, "x" * 5000, "word, " * 3000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY)


def test_cut_texts_have_the_ids_of_whole_ones(path):
    own = token_store.BytePairTokenizer(path, keep=20)
    for text in filter(None, TEXTS):
        assert own.encode(text) == own.whole(text)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_round_trip(plane_bits):
    rng = np.random.default_rng(0)
    for n in (1, 7, token_store.BLOCK_IDS, token_store.BLOCK_IDS + 3):
        ids = rng.integers(0, 1 << 32, n, np.uint32)
        assert (token_store.unpack_ids(token_store.pack_ids(ids, plane_bits), n) == ids).all()


@pytest.mark.parametrize("chunk_ids", [1, 5000])
def test_documents_round_trip(spark, tmp_path, path, chunk_ids):
    rows = [(k, text, "x", "y") for k, text in enumerate(TEXTS)] + [(None, "no id", "x", "y"), (3, "a", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, `a.ids` string").repartition(4)
    token_store.write_tokens(docs, str(tmp_path), path, chunk_ids=chunk_ids)
    found = sorted(token_store.read_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    own = token_store.BytePairTokenizer(path)
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 3, *range(3, len(TEXTS))]
    assert [bytes(r.ids) for r in found] == [own.whole(t or "") + bytes(4) for t in ["no id", *TEXTS[:4], *TEXTS[3:]]]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    some = token_store.read_tokens(spark, str(tmp_path), found[5].start + 1, found[7].start + 1).collect()
    assert sorted(r.start for r in some) == [r.start for r in found[5:8] if r.start + r.n_tokens > found[5].start + 1]


def test_no_documents(spark, tmp_path, path):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), path)
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0
