"""The n-gram join against comparing all pairs, over small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from parlour.llm import ngram_join
from parlour.llm.ngram_join import ngram_components
from tests.llm.rows import odd_texts, table


def plain_set(text, n):
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[i:i + n]) for i in range(max(1, len(ws) - n + 1))} if ws else set()


def plain_components(ids, texts, n, percent):
    sets = [plain_set(t, n) for t in texts]
    group, links = list(range(len(ids))), [0] * len(ids)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(x for x, h in zip(ids, group) if h == g) for g in group}
    return sorted((i, len(s), low[g], k) for i, s, g, k in zip(ids, sets, group, links))


def near_copies(seed, families=5, copies=16):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choice(vocabulary) for _ in range(20))
    texts = []
    for _ in range(families):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(copies):
            ws = list(base)
            for _ in range(rng.randint(0, 4)):
                ws[rng.randrange(len(ws))] = rng.choice(vocabulary)
            texts.append(" ".join(ws) + ("\n" + common if rng.random() < 0.3 else ""))
    return texts


@pytest.mark.parametrize("n, percent, per_task", [(3, 90, 2000), (5, 80, 2000), (3, 90, 9)])
def test_components_equal_all_pairs(spark, monkeypatch, n, percent, per_task):
    monkeypatch.setattr(ngram_join, "SETS_PER_TASK", per_task)
    texts = odd_texts() + near_copies(n) + ["a B c d", "A b C d", "É b c", "é b c"]
    ids = [3 * i % 1009 for i in range(len(texts))]
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["n_links"])
                 for r in ngram_components(table(spark, texts, ids), n, percent).collect())
    assert got == plain_components(ids, texts, n, percent)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert ngram_components(table(spark, [])).count() == 0
    rows = ngram_components(table(spark, ["a b c d"] * 3 + [None], [None, 4, 4, None])).collect()
    assert sorted((r["component_id"] or -1, r["n_links"]) for r in rows) == [(-1, 0)] + [(4, 2)] * 3


def test_answers_are_derived_exactly():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 200).astype("u8")
    sets = [np.unique(np.append(rng.choice(base, 190, replace=False),
                                rng.integers(0, 2**63, rng.integers(0, 9)).astype("u8")))
            for _ in range(40)]
    found = {int(x): set(y.tolist()) for x, y in ngram_join.Answers(sets, 90).links()}
    for i, a in enumerate(sets):
        want = {j for j, b in enumerate(sets) if j != i and 100 * len(np.intersect1d(a, b))
                >= 90 * len(np.union1d(a, b))}
        assert found.get(i, set()) == want


@pytest.mark.parametrize("percent", [80, 90, 100])
def test_linked_sets_share_an_index_list(percent):
    rng, names = np.random.default_rng(percent), ngram_join.ListNames(percent)
    for size in [1, 2, 3, 5, 9, 10, 19, 20, 40, 200]:
        for _ in range(60):
            a = np.unique(rng.integers(0, 2**63, size).astype("u8"))
            drop, add = rng.integers(0, 1 + size // 4, 2)
            b = np.unique(np.append(a[drop:], rng.integers(0, 2**63, add).astype("u8")))
            if len(b) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert len(np.intersect1d(names(a), names(b)))
