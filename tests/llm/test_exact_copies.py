"""Exact copies against a dictionary of normalised texts; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from parlour.llm.exact_copies import BASES, CHUNK, MODULUS, Powers, exact_copies
from tests.llm.rows import odd_texts, table


def test_chunk_hashes_compose():
    data = np.random.default_rng(1).integers(0, 256, 3 * CHUNK + 77).astype("u1")
    powers = Powers(MODULUS)
    shares = [powers.share(data[i:i + CHUNK], i // CHUNK) for i in range(0, len(data), CHUNK)]
    for j, base in enumerate(BASES):
        whole = 0
        for byte in reversed(data.tolist()):
            whole = (whole * base + byte) % MODULUS
        assert sum(s[j] for s in shares) % MODULUS == whole


# With a modulus of 3 most texts of one length share a fingerprint.
@pytest.mark.parametrize("modulus", [MODULUS, 3])
def test_groups_match_normalised_texts(spark, modulus):
    rng = random.Random(2)
    texts = odd_texts()
    long = " ".join(rng.choice(["stone", "river"]) for _ in range(8000))
    texts += [long, long.replace(" ", "\n\t"), long[:-1] + "x", "x" + long[1:], "ab", "ba", " ab", "\tab"]
    texts += ["copied line"] * 300
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[3] = None
    ids[-1] = ids[-2]  # the same row twice
    norm = [re.sub("[ \t-\r]+", " ", t or "") for t in texts]
    groups: dict[str, list] = {}
    for i, t in zip(ids, norm):
        groups.setdefault(t, []).append(i)
    expected = sorted(
        ((i, min((x for x in groups[t] if x is not None), default=None), len(groups[t]),
          hashlib.sha256(t.encode()).hexdigest()) for i, t in zip(ids, norm)), key=str)
    got = exact_copies(table(spark, texts, ids).repartition(7), modulus=modulus).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got),
                  key=str) == expected
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_empty_table(spark):
    assert exact_copies(table(spark, [])).count() == 0
