"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, word long"


def table(spark, texts, ids=None, sources=None, langs=None):
    """Documents from texts, with two extra columns whose names clash with
    common helper names."""
    n = len(texts)
    ids = list(range(n)) if ids is None else ids
    sources = ["web"] * n if sources is None else sources
    langs = ["en"] * n if langs is None else langs
    return spark.createDataFrame(
        [(i, t, lang, s, len(t or ""), "x", 1) for i, t, lang, s in zip(ids, texts, langs, sources)],
        SCHEMA)


def odd_texts(seed: int = 3) -> list:
    """Null, empty, blank, repeated, symbol-only, very long and random texts."""
    rng = random.Random(seed)
    vocabulary = ["stone", "river", "Éclat", "the", "of", "a", "x1", "b-c", "#tag", "|", "über", "İx"]
    texts = [None, "", " \t\n ", "one", "one two", "###", "the the the the the the the the the the",
             "line a\nline a\n\nline b\r\nline a", " ".join(vocabulary * 3000)]
    for _ in range(40):
        texts.append("\n".join(" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 14)))
                               for _ in range(rng.randint(1, 6))))
    return texts + texts[-3:]
