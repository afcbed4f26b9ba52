"""Licence scan over whole texts through a positional rare-word index.

Short licence notices are kept as templates. The index holds, for the rarest
words of each template's key phrases (by inverse document frequency over all
templates),
the template and the word's place in it. A text's words are looked up there;
the difference of the two places says where the template would start in the
text. Starts that the template's rare words agree on are kept when every
mandatory key phrase of the template stands at its place.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.llm.columns import let, words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEX_WORDS = 3


class Template(NamedTuple):
    """A notice, the label it gives and the phrases that must stand in it.
    Where one of ``mentions`` stands at the notice's start, the text only
    speaks of the licence."""
    label: str
    notice: str
    key_phrases: tuple[str, ...]
    mentions: tuple[str, ...] = ()


# Places of these phrases are counted one by one (n_base and its places).
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _whole(label: str, notice: str) -> Template:
    return Template(label, notice, (notice,))


# Opening words of public licences' own notices. The mentions are passages in
# which the GNU licences name each other.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
             "of this software", ("permission is hereby granted", "copy of this software")),
    Template("gpl-3", "under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    Template("gpl-2", "under the gnu general public license version 2",
             ("gnu general public license version 2",),
             ("the ordinary gnu general public license version 2 instead of",)),
    *[_whole(f"gpl-{n}", f"gnu general public license as published by the free software "
             f"foundation {either}version {n}") for n in (3, 2) for either in ("either ", "")],
    _whole("gpl-3", "gnu general public license version 3 29 june 2007"),
    _whole("gpl-2", "gnu general public license version 2 june 1991"),
    Template("lgpl", "under the gnu lesser general public license",
             ("gnu lesser general public license",),
             ("use the gnu lesser general public license instead of this license",
              "by the gnu lesser general public license instead you can apply it")),
    Template("agpl-3", "under the gnu affero general public license",
             ("gnu affero general public license",),
             ("with the gnu affero general public license notwithstanding",
              "of the gnu affero general public license into a single combined work",
              "of the gnu affero general public license section 13 concerning")),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license v 2",)),
    Template("bsd", "redistribution and use in source and binary forms with or without "
             "modification are permitted", ("source and binary forms", "are permitted")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             ("permission to use copy modify", "for any purpose")),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Template("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Template("cc0", "dedicated to the public domain under cc0 1 0", ("under cc0",)),
)


def templates(phrases: dict[str, str], notices: tuple[Template, ...]) -> list[Template]:
    return [Template(label, p, (p,)) for p, label in phrases.items()] + list(notices)


def rare_word_index(known: list[Template], per_template: int = INDEX_WORDS
                    ) -> dict[str, list[tuple[int, int]]]:
    """Word -> (template, place) for the rarest words of each template's key
    phrases, which stand in every find."""
    held = Counter(w for t in known for w in set(t.notice.split()))
    idf = {w: math.log(len(known) / n) for w, n in held.items()}
    index: dict[str, list[tuple[int, int]]] = {}
    for number, t in enumerate(known):
        ws = t.notice.split()
        needed = set(" ".join(t.key_phrases).split())
        rarest = sorted(needed, key=lambda w: (-idf[w], -len(w), w))[:per_template]
        for place, w in enumerate(ws):
            if w in rarest:
                index.setdefault(w, []).append((number, place))
    return index


def _strings(items) -> Column:
    return F.array(*[F.lit(x) for x in items])


def _found(w: Column, known: list[Template], base: int) -> Column:
    """Array of (template, start, score): each template found, with the share
    of its words that stand at their places."""
    index = rare_word_index(known)
    postings = F.create_map(*[x for word, places in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(t).alias("t"), F.lit(at).alias("at"))
                               for t, at in places]))])
    rare = {t: len({w for w, ps in index.items() if any(p[0] == t for p in ps)})
            for t in range(len(known))}
    notice = F.array(*[_strings(t.notice.split()) for t in known])
    phrases = F.array(*[F.array(*[F.struct(
        F.lit(_place(t.notice, p)).alias("at"), _strings(p.split()).alias("words"))
        for p in t.key_phrases]) for t in known])
    needed = F.array(*[F.lit(min(2, rare[t])) for t in range(len(known))])
    # A text may begin with the key phrases, after the notice's first words.
    earliest = F.array(*[F.lit(-min(_place(t.notice, p) for p in t.key_phrases)) for t in known])
    mentions = F.array(*[F.array(*map(_strings, [p.split() for p in t.mentions]))
                         .cast("array<array<string>>") for t in known])

    hits = F.filter(F.transform(w, lambda x, i: F.when(
        x.isin(list(index)), F.struct(x.alias("word"), i.alias("i")))), lambda x: x.isNotNull())
    starts = F.flatten(F.transform(hits, lambda h: F.transform(
        F.element_at(postings, h["word"]),
        lambda p: F.struct(p["t"].alias("t"), (h["i"] - p["at"]).alias("start")))))

    def agreed(s: Column) -> Column:
        # Sorted, so starts that several rare words agree on stand together.
        return F.filter(F.transform(s, lambda x, k: F.when(
            ~F.get(s, k - 1).eqNullSafe(x) & (x["start"] >= F.get(earliest, x["t"])) & (
                (F.get(needed, x["t"]) == 1) | F.get(s, k + 1).eqNullSafe(x)), x)),
            lambda x: x.isNotNull())

    def verified(x: Column) -> Column:
        return F.forall(F.get(phrases, x["t"]), lambda p: F.slice(
            w, x["start"] + p["at"] + 1, F.size(p["words"])) == p["words"]) \
            & ~F.exists(F.get(mentions, x["t"]), lambda p: F.slice(
                w, F.greatest(x["start"] + 1, F.lit(1)), F.size(p)) == p)

    def score(x: Column) -> Column:
        own = F.get(notice, x["t"])
        same = F.filter(own, lambda word, k: F.get(w, x["start"] + k).eqNullSafe(word))
        return F.size(same) / F.size(own)

    return F.transform(F.filter(let(F.sort_array(starts), agreed), verified), lambda x: F.struct(
        x["t"].alias("t"), x["start"].alias("start"), score(x).alias("score"),
        (x["t"] < base).alias("base")))


def _place(notice: str, phrase: str) -> int:
    ws, p = notice.split(), phrase.split()
    return next(i for i in range(len(ws)) if ws[i:i + len(p)] == p)


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  phrases: dict[str, str] | None = None,
                  notices: tuple[Template, ...] = NOTICES, min_score: float = 0.7) -> DataFrame:
    """Find licence notices in every document; one row per input row.

    Returns the document id, ``n_words`` (runs of digits, letters and
    non-ASCII characters), ``n_base`` (places where one of ``phrases``
    stands), ``first_word`` and ``last_word`` (smallest and largest such
    place, words counted from 0), ``base_labels`` (labels of those phrases),
    ``labels`` (also those of ``notices`` of which ``min_score`` of the words
    stand at their places), ``score`` (best such share, 0 without a find) and
    ``notices_found`` (label, start, score and base of every find; the start
    is below 0 where the text lacks the notice's first words).

    Null and empty texts have no words, no labels and score 0. Repeated rows
    get equal results; an empty table gives an empty result; other columns
    are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    known = templates(phrases, notices)
    labels = _strings([t.label for t in known])
    scanned = docs.select(
        F.col(doc_id).alias("doc_id"),
        let(words(F.lower(F.col(text)), SEPARATORS), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.when(F.arrays_overlap(w, _strings(rare_word_index(known))),
                   _found(w, known, len(phrases))).alias("found"))).alias("s"))

    def listed(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(
            found, lambda x: F.get(labels, x["t"])))), ",")

    found = F.coalesce(F.filter("s.found", lambda x: x["base"] | (x["score"] >= min_score)),
                       F.filter(F.array(F.struct(
                           F.lit(0).alias("t"), F.lit(0).alias("start"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("base"))), lambda x: F.lit(False)))
    kept = scanned.select("doc_id", "s.n_words", found.alias("found"))
    base = F.filter("found", lambda x: x["base"])
    places = F.transform(base, lambda x: x["start"].cast("long"))
    return kept.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0))
        .alias("score"),
        F.transform("found", lambda x: F.struct(
            F.get(labels, x["t"]).alias("label"), x["start"].cast("long").alias("start"),
            x["score"].alias("score"), x["base"].alias("base"))).alias("notices_found"))
