"""Token counts and packing against whole-text encoding, over small rows."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parlour.llm import queries
from parlour.llm.packing import best_fit, pack_documents
from parlour.llm.subwords import Subwords, tokenizer_path
from parlour.llm.token_counts import count_tokens
from parlour.session import work_root
from tests.llm.rows import odd_texts, table

VOCABULARY = tokenizer_path("word_bpe_49k.json")
TEXTS = odd_texts() + [
    "it's WE'LL don't 'tis o'clock 12,345 a_b", "<|endoftext|> and<|startoftext|>x <|ENDOFTEXT|>",
    "H̱ é É İ", "a b c ​d", "ΣΊΣΥΦΟΣ ǅ ﬁ", "日本語 テスト, ok", "emoji 👩‍👩‍👧 x"]


def plain_ids(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_whole_text_encoding(name):
    path = tokenizer_path(name)
    full, own = Tokenizer.from_file(path), Subwords(open(path, encoding="utf-8").read())
    assert own.by_word == name.startswith("word")
    for text in TEXTS:
        want = full.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text), "<u4").tolist() == want, text


def test_counts_come_from_the_cache(spark, tmp_path):
    cache = str(tmp_path / "cache")
    for texts in (TEXTS[:20], TEXTS):
        got = {r["doc_id"]: r for r in count_tokens(table(spark, texts), VOCABULARY, cache).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            n = len(plain_ids(text))
            assert got[i]["n_tokens"] == n and got[i]["over_limit"] == (n > 2048)
            assert got[i]["n_bytes"] == len((text or "").encode())
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert stored.count() <= len({(t or "").strip() for t in TEXTS})
    assert count_tokens(table(spark, []), VOCABULARY, cache).count() == 0


def test_packing_is_whole_and_tight(spark):
    texts, limit = TEXTS * 3, 256
    rows = pack_documents(table(spark, texts), VOCABULARY, tokens=limit).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        bins[r["sequence_id"]].append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = plain_ids(text) + [1]
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["length"] for r in own] == [len(ids[a:a + limit]) for a in range(0, len(ids), limit)]
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    for held in bins.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= limit
    assert len(bins) <= math.ceil(total / limit) * 1.03 + 1
    assert pack_documents(table(spark, []), VOCABULARY).count() == 0


@pytest.mark.parametrize("by", ["norm", "product"])
def test_every_capacity_holds(by):
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 2000))[::-1]
    sequence, offset = best_fit(lengths, np.array([100.0, 3.0, 5000.0]), by)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3
        assert (own.astype(float) ** 2).sum() <= 5000 or len(own) == 1
        assert sorted(offset[sequence == s]) == np.cumsum([0, *own[:-1]]).tolist()


def test_a_second_run_encodes_nothing(spark, small_dir):
    first = queries.token_counts(spark, small_dir).collect()
    cache = f"{work_root(spark)}/token-cache"
    held = spark.read.parquet(cache).count()
    assert held > 0 and sorted(queries.token_counts(spark, small_dir).collect()) == sorted(first)
    assert spark.read.parquet(cache).count() == held
