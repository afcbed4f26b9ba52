"""Language and quality models on made-up texts: accuracy on held-out rows,
gradients, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlour.llm import language_id, quality_classifier
from tests.llm.rows import odd_texts, table

SYLLABLES = {"aa": ["ka", "to", "mi", "ran", "el"], "bb": ["sch", "über", "ung", "ein", "tz"],
             "cc": ["eau", "ille", "ré", "ou", "que"]}


def made_up(lang, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
                    for _ in range(words)) + "."


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(240)]
    texts = [made_up(x, rng, rng.randint(8, 60)) for x in langs]
    model = language_id.train(table(spark, texts[:160], langs=langs[:159] + [None]))
    rows = table(spark, texts[160:] + odd_texts() + ["12 34 !?"], langs=[None] * (81 + len(odd_texts())))
    got = {r["doc_id"]: r for r in language_id.predicted_language(rows, model, ["doc_id"]).collect()}
    right = [got[i]["lang_pred"] == langs[160 + i] for i in range(80)]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got.values())
    for i in (80, 81, 82, 85, len(got) - 1):  # null, empty, blank, symbols, digits
        assert got[i]["lang_pred"] == "und"
    copies = table(spark, texts[:40] + texts[:1] * 500, langs=langs[:40] + langs[:1] * 500)
    few, once = language_id.train(copies, per_language=9), language_id.train(
        table(spark, texts[:40], langs=langs[:40]), per_language=9)
    assert all(np.array_equal(few.weights[k], once.weights[k]) for k in once.weights)
    assert language_id.train(table(spark, [])) is None
    assert language_id.predicted_language(table(spark, []), None, ["doc_id"]).count() == 0


def test_network_gradients():
    net = language_id.GatedNetwork(["a", "b"], hidden=3)
    net.weights = {k: v.astype("f8") for k, v in net.weights.items()}
    rows = np.stack([language_id.windows("some words here", 12)[0], language_id.windows("été", 12)[0]])
    label = np.array([0, 1])

    def loss():
        p = net.positions(rows)[:, np.arange(2), label]
        return -(np.log(p) * (rows.T != 0)).sum() / rows.size

    grads = net.gradients(rows, label)
    for name in ("out", "fzh", "brh", "bch", "fcx", "brx"):
        w = net.weights[name]
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        kept, step = w[at], 1e-2
        w[at] = kept + step
        up = loss()
        w[at] = kept - step
        down = loss()
        w[at] = kept
        assert (up - down) / (2 * step) == pytest.approx(grads[name][at], rel=0.1, abs=1e-4)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    texts, quality = [], []
    for _ in range(300):
        lines = [made_up("aa", rng, rng.randint(5, 20)) for _ in range(rng.randint(1, 5))]
        good = rng.random() < 0.7
        if not good:
            bad = rng.choice([str.upper, lambda s: s.replace(" ", "$$ "), lambda s: s.replace(" ", " | ")])
            lines = lines[:1] + [bad(x) for x in lines] + [bad(made_up("aa", rng))]
        texts.append("\n".join(lines))
        quality.append(int(good))
    docs = table(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality[:200])] + [(201, None)],
                                   "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    scored = quality_classifier.score_quality(docs, model, [F.col("doc_id")])
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == quality[i] for i in range(200, 300)]) > 0.93
    assert quality_classifier.train(docs, labels.limit(0)) is None
    assert quality_classifier.score_quality(table(spark, []), None, ["doc_id"]).count() == 0


def test_line_marginals_equal_all_labellings():
    rng = np.random.default_rng(3)
    emission, move = rng.normal(size=7), rng.normal(size=(2, 2))
    first = np.array([0, 4, 5])
    good, pairs = quality_classifier.marginals(emission, move, first)
    want, want_pairs = np.zeros(7), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 5), (5, 7)):
        weights, marks, joint = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for code in range(2 ** (b - a)):
            y = np.array([code >> k & 1 for k in range(b - a)])
            w = np.exp((emission[a:b] * y).sum() + sum(move[i, j] for i, j in zip(y, y[1:])))
            weights += w
            marks += w * y
            for i, j in zip(y, y[1:]):
                joint[i, j] += w
        want[a:b], want_pairs = marks / weights, want_pairs + joint / weights
    assert np.allclose(good, want) and np.allclose(pairs, want_pairs)


def test_numbers_are_not_letters():
    model = language_id.GatedNetwork(["de", "en"])
    names, score = model.predict(["²", "½ 3", "①", "Ⅷ", "", None, "_", "3 ö"])
    assert names[:7] == ["und"] * 7 and names[7] != "und"
    assert (score[:7] == 0).all()
