"""Licence scan, quality rules, fingerprints and source mixing against plain
Python versions over small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parlour.llm.fingerprints import combine, fingerprint_edits, likeness, paragraph_vector
from parlour.llm.license_scan import PHRASES, scan_licenses
from parlour.llm.mixing import mix_sources
from parlour.llm.quality_rules import quality_rules
from tests.llm.rows import odd_texts, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df):
    return [r.asDict() for r in df.collect()]


# -- licence scan

def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def places(text):
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    found = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(ws)) if ws[i:i + len(p)] == p]
    return len(ws), sorted(found)


def test_licence_places_match_a_plain_search(spark):
    texts = odd_texts() + [
        "Released under the MIT License. Under the MIT license, again under the mit-license",
        "Apache License, Version 2.0 and apache license version 2 apache license version 2",
        "CC BY-NC 4.0\ncc by cc by nc", "cc by", "mit license under the", "version 2 apache license",
        "Licensed under the GNU General Public License, version 3."]
    got = {r["doc_id"]: r for r in rows_of(scan_licenses(table(spark, texts)))}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, found = places(text)
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (n, len(found)), text
        assert r["first_word"] == (found[0][0] if found else None)
        assert r["last_word"] == (found[-1][0] if found else None)
        assert r["base_labels"] == ",".join(sorted({x[1] for x in found}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1
    assert got[len(texts) - 1]["labels"] == "gpl-3"


def test_gpl_headers_and_titles_are_found(spark):
    header = ("This program is free software{} you can redistribute it and/or modify it under the "
              "terms of the GNU {}General Public License as published by the Free Software "
              "Foundation{} either version {} of the License, or (at your option) any later version.")
    passing = ("\n13. Use with the GNU Affero General Public License.\nNotwithstanding any other "
               "provision of this License, you may combine it with a work licensed under version 3 of "
               "the GNU Affero General Public License into a single combined work, but the special "
               "requirements of the GNU Affero General Public License, section 13, concerning "
               "interaction apply.")
    instead = "\n(Some other software is covered by the GNU Lesser General Public License " \
              "instead.)  You can apply it to your programs, too.\nuse the GNU Lesser General Public License instead of this License."
    texts = {header.format(":", "", ",", 3): "gpl-3", header.format(";", "", ";", 2): "gpl-2",
             header.format(":", "Lesser ", ",", 3): "lgpl",
             header.format(":", "Affero ", ",", 3): "agpl-3",
             "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n" + passing + instead: "gpl-3",
             "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n" + instead: "gpl-2",
             "GNU General Public License, version 3": "gpl-3",
             "GNU Lesser General Public License": "lgpl"}
    got = {r["doc_id"]: r["labels"] for r in rows_of(scan_licenses(table(spark, list(texts))))}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


# -- quality rules

def counts(text):
    text = text or ""
    ws = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(ws[i:i + 5]) for i in range(len(ws) - 4))
    covered = {k for i in range(len(ws) - 4) if runs[tuple(ws[i:i + 5])] > 1
               for k in range(i, i + 5)}
    return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_count(spark):
    texts = odd_texts()
    got = {r["doc_id"]: r for r in rows_of(quality_rules(table(spark, texts)))}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        n, *_, repeated = want = counts(text)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words")) == want, text
        assert r["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (r["base_failed"] and r["kept"])


def test_frequent_lines_are_removed_and_depleted_documents_rejected(spark):
    body = "every page has its own eleven words number {} and then some"
    notice = "accept all cookies to go on reading this page of our site today"
    texts = [body.format(i) + "\n" + notice.upper() for i in range(30)]
    texts += [notice + "\nshort end", body.format(99)]
    got = {r["doc_id"]: r for r in rows_of(quality_rules(table(spark, texts), min_docs=20))}
    assert got[0]["kept"] and got[0]["clean_text"] == body.format(0)
    assert got[0]["boilerplate_words"] == 13
    assert not got[30]["kept"] and not got[30]["base_failed"]
    assert got[31]["kept"] and got[31]["boilerplate_words"] == 0
    other = {r["doc_id"]: r for r in rows_of(quality_rules(
        table(spark, texts, sources=[f"s{i % 8}" for i in range(32)]), min_docs=20))}
    assert other[30]["kept"]  # no host has the line often enough


def test_removed_lines_match_a_plain_count_with_repeated_rows(spark):
    rng = random.Random(9)
    notice = [f"notice {i} stands in many documents of this host" for i in range(4)]
    texts = ["\n".join(rng.choice([*notice, f"own line {rng.random()} of this document", " "])
                       for _ in range(rng.randint(0, 12))) for _ in range(60)]
    ids = [*range(60), *[7] * 25]  # one row 26 times
    texts += [texts[7]] * 25
    lines = [[line.strip().lower() for line in t.split("\n") if line.strip()] for t in texts]
    stands = Counter(line for found in lines for line in set(found))
    got = {r["doc_id"]: r for r in rows_of(quality_rules(table(spark, texts, ids), min_docs=20))}
    for i, found in zip(ids, lines):
        n = sum(len(line.split()) for line in found)
        gone = sum(len(line.split()) for line in found if stands[line] > 20)
        assert got[i]["boilerplate_words"] == gone
        assert got[i]["kept"] == (not got[i]["base_failed"] and n - gone >= 0.3 * n)


def test_the_limit_on_lines_does_not_rise_with_the_host(spark):
    body = "every page has its own eleven words number {} and then some"
    notice = "accept all cookies to go on reading this page of our site today"
    texts = [notice + "\nshort end"] * 21 + [body.format(i) for i in range(400)]
    got = {r["doc_id"]: r for r in rows_of(quality_rules(table(spark, texts), min_docs=20))}
    assert not any(got[i]["kept"] for i in range(21))
    assert all(got[i]["kept"] for i in range(21, 421))


# -- fingerprints

def test_edits_match_and_equal_texts_have_equal_fingerprints(spark):
    texts = odd_texts()
    ids = [7 * i - 50 for i in range(len(texts))]
    got = {r["doc_id"]: r for r in rows_of(fingerprint_edits(table(spark, texts, ids)))}
    assert len(got) == len(texts)
    order = sorted(zip(ids, texts), reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        k = len(text) // 3
        edited = text[:len(text) - k] + after[:k]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        if edited == text:
            assert got[i]["near_edited"] == 1.0
    prints = {(t or ""): set() for t in texts}
    for i, t in zip(ids, texts):
        prints[t or ""].add(got[i]["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert len({next(iter(p)) for p in prints.values()}) == len(prints)


def test_ranges_of_ids_are_joined_end_to_end(spark):
    ids = [None, None, 5, 5] + [10 ** 12 + i for i in range(5000)] + [-9]
    texts = [f"text {i} " * 3 for i in range(len(ids))]
    got = rows_of(fingerprint_edits(table(spark, texts, ids)))
    assert len(got) == len(ids)
    by_id = {r["doc_id"]: r for r in got}
    text = dict(zip(ids, texts))
    for i in (10 ** 12 + 4999, 10 ** 12 + 2500, 10 ** 12 + 1):
        k = len(text[i]) // 3
        edited = text[i][:len(text[i]) - k] + text[i - 1][:k]
        assert by_id[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_an_inserted_word_leaves_texts_alike(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    texts = [" ".join(words), " ".join(["new", *words]), " ".join([*words[:90], "new", *words[90:]]),
             " ".join(rng.sample(words, 600))]
    vectors = table(spark, texts).select("doc_id", paragraph_vector(F.col("text")).alias("v"))
    first = vectors.filter("doc_id = 0").select(F.col("v").alias("first"))
    near = {r["doc_id"]: r["near"] for r in rows_of(vectors.crossJoin(first).select(
        "doc_id", likeness(F.col("v"), F.col("first")).alias("near")))}
    assert near[0] == 1 and near[1] > 0.9 and near[2] > 0.9 and near[3] < 0.5


def test_vectors_add_up(spark):
    a, b = "first part\nsecond part", "third part"
    df = spark.createDataFrame([(a, b, b + "\n" + a)], "a string, b string, both string")
    va, vb, both = (paragraph_vector(F.col(c)) for c in ("a", "b", "both"))
    r = df.select(combine(va, vb).alias("sum"), combine(both, vb, -1).alias("less"),
                  both.alias("both"), va.alias("a")).first()
    assert r["sum"] == r["both"] and r["less"] == r["a"]


# -- mixing

def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8"))
    names += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("hot", [1, 60])
def test_sources_come_near_their_targets(spark, hot):
    texts = odd_texts() * 8
    sources = [None if i % 11 == 0 else ["a", "b", "é", "d", "e"][min(4, i % (5 * hot))]
               for i in range(len(texts))]
    docs = table(spark, texts, sources=sources)
    got = rows_of(mix_sources(docs).select("doc.*", "mix"))
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in got:
        m = r["mix"]
        assert m["size"] == len(WORD.findall(r["text"] or ""))
        assert 0 <= m["copies"] <= 2 and (m["size"] or not m["copies"])
        sizes[r["source"]] += m["size"]
        taken[r["source"]] += m["size"] * m["copies"]
        largest[r["source"]] = max(largest[r["source"]], m["size"])
    target = plain_targets(sizes)
    for r in got:
        assert r["mix"]["source_size"] == sizes[r["source"]]
        assert r["mix"]["target"] == pytest.approx(target[r["source"]])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] + 1e-6
    again = {r["doc"]["doc_id"]: r["mix"]["copies"]
             for r in rows_of(mix_sources(docs.repartition(5)))}
    assert again == {r["doc_id"]: r["mix"]["copies"] for r in got}


@pytest.mark.parametrize("operator", [scan_licenses, quality_rules, fingerprint_edits, mix_sources])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0
    twice = table(spark, ["same words here", "same words here", None, None], ids=[1, 1, None, None])
    assert operator(twice).count() == 4
