"""Exact Jaccard self-join of documents on word n-grams.

Documents with the same set are joined by its hash first; what follows sees
each different set once.

Candidates. Index lists are named by the smallest of a set's tokens under several
hash functions. As many lists are kept as it takes for linked sets to share one
but for a chance of 1e-12 a link, so their number depends on the similarity asked
and not on the length of a text. Sets that share a list form families.

Answers. A task takes whole small families, or two blocks of a large one, with
an inverted index that keeps each token's place in its sets. Its lists are in
order of set size: blocks of other sizes are skipped, then entries whose places
rule a link out. The overlaps of one set with all
others are counted from the lists; those of a set linked to it are derived from
these counts by looking up only the tokens in which the two sets differ.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlour.llm.columns import stored
from parlour.llm.components import connected_components
from parlour.llm.subwords import ship_package

SETS_PER_TASK = 2000
TOKENS_PER_TASK = 4_000_000
SIEVE_BITS = 1 << 26
MISSED = 1e-12  # chance that two sets just alike enough share no list
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _scatter(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-word runs of a text (A-Z lower-cased,
    words between ASCII white space); a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, "u8")
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    width = min(n, len(h))
    runs = np.full(len(h) - width + 1, width, "u8")
    for k in range(width):
        runs = _scatter(runs * _ODD + h[k:len(h) - width + 1 + k])
    return np.unique(runs)


class ListNames:
    """Names of the index lists that a set belongs to."""

    def __init__(self, percent: int):
        likeness = min(percent, 99) / 100
        self.width = math.ceil(math.log(2) / -math.log(likeness))
        shared = likeness ** self.width
        self.lists = math.ceil(math.log(MISSED) / math.log(1 - shared))
        factors = np.random.default_rng(1).integers(0, 1 << 31, self.width * self.lists)
        self.factors = (2 * factors + 1).astype("u4")[:, None]

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        if not len(tokens):
            return np.zeros(0, "u8")
        short = (_scatter(tokens) >> np.uint64(32)).astype("u4")
        low = np.full(len(self.factors), 0xFFFFFFFF, "u4")
        for at in range(0, len(short), 512):  # a piece stays in the processor's cache
            np.minimum(low, (short[at:at + 512] * self.factors).min(axis=1), out=low)
        names = np.arange(self.lists, dtype="u8")
        for column in low.reshape(self.lists, self.width).T:
            names = _scatter(names * _ODD + column)
        return names


class Answers:
    """Links between the sets of one task."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        joined = np.concatenate(sets)
        names, token, counts = np.unique(joined, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        # Each set in the common order, rare tokens first; its places follow.
        order = np.lexsort((joined, counts[token], owner))
        token = token[order]
        ends = np.cumsum(self.sizes)
        self.sets = np.split(token, ends[:-1])
        place = np.arange(len(token)) - np.repeat(ends - self.sizes, self.sizes)
        by_token = np.lexsort((self.sizes[owner], token))
        self.owner, self.place = owner[by_token], place[by_token]
        self.start = np.searchsorted(token[by_token], np.arange(len(names) + 1))
        # Lists in blocks of one set size.
        self.span = self.sizes.max() + 1
        self.block = token[by_token] * self.span + self.sizes[self.owner]

    @staticmethod
    def _entries(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Numbers of the index entries in several ranges."""
        length = high - low
        ends = np.cumsum(length)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + length, length)

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        entries = self._entries(self.start[tokens], self.start[tokens + 1])
        return np.bincount(self.owner[entries], minlength=len(self.sizes))

    def _any_candidate(self, x: int) -> bool:
        """Whether sizes and places leave a link possible in the lists."""
        own, p = self.sets[x], self.percent
        first = own[:len(own) - -(-len(own) * p // 100) + 1]
        least, largest = -(-len(own) * p // 100), min(len(own) * 100 // p, self.span - 1)
        low = np.searchsorted(self.block, first * self.span + least)
        high = np.searchsorted(self.block, first * self.span + largest, "right")
        at = self._entries(low, high)
        other, n = self.owner[at], self.sizes[self.owner[at]]
        mine = np.repeat(np.arange(len(first)), high - low)
        most = 1 + np.minimum(len(own) - mine - 1, n - self.place[at] - 1)
        # Earlier tokens may be shared too: add the places before, at most.
        most = most + np.minimum(mine, self.place[at])
        return bool(((other != x) & (100 * most >= p * (len(own) + n - most))).any())

    def links(self):
        """(set, linked sets) for every set that has links."""
        done = np.zeros(len(self.sizes), bool)
        for x in np.argsort(-self.sizes, kind="stable"):
            if done[x]:
                continue
            done[x] = True
            if not self._any_candidate(x):
                continue
            base = self._overlaps(self.sets[x])
            linked = self._linked(x, base)
            if len(linked):
                yield x, linked
            for y in linked[~done[linked]]:
                more = np.setdiff1d(self.sets[y], self.sets[x], assume_unique=True)
                less = np.setdiff1d(self.sets[x], self.sets[y], assume_unique=True)
                done[y] = True
                yield y, self._linked(y, base + self._overlaps(more) - self._overlaps(less))

    def _linked(self, x: int, overlap: np.ndarray) -> np.ndarray:
        union = self.sizes + self.sizes[x] - overlap
        near = 100 * overlap >= self.percent * union
        near[x] = False
        return np.flatnonzero(near)


def _sieve(member: DataFrame) -> np.ndarray:
    """A bit set of fixed size (8 MB) in which every member's ``row`` is marked.
    What it lets through is joined to the members in full."""
    bit = F.pmod("row", F.lit(SIEVE_BITS))
    marked = member.select((bit / 64).cast("long").alias("at"), (bit % 64).cast("int").alias("k")) \
        .groupBy("at").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("k")))
                           .alias("bits")).toPandas()
    bits = np.zeros(SIEVE_BITS // 64, "u8")
    bits[marked["at"].to_numpy("i8")] = marked["bits"].to_numpy("i8").view("u8")
    return bits


def _may_hold(sieve: np.ndarray, rows: np.ndarray) -> np.ndarray:
    bit = rows % SIEVE_BITS
    return sieve[bit // 64] >> (bit % 64).astype("u8") & np.uint64(1) == 1


def _answer(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Smallest linked group and number of links of every set of a task. If
    the task has two blocks (``side`` 0 and 1), only links across them count."""
    rows = rows.drop_duplicates(["set_id", "side"]).sort_values("set_id", ignore_index=True)
    side, copies = rows["side"].to_numpy(), rows["copies"].to_numpy()
    across = side.min() != side.max()
    group, links = np.arange(len(rows)), np.zeros(len(rows), "i8")
    answers = Answers([np.asarray(s, "i8").view("u8") for s in rows["tokens"]], percent)
    for x, linked in answers.links():
        if across:
            linked = linked[side[linked] != side[x]]
        links[x] = copies[linked].sum()
        met = group[np.append(linked, x)]
        if (met != met[0]).any():
            group[np.isin(group, met)] = met.min()
    ids = rows["set_id"].to_numpy()
    return pd.DataFrame({"set_id": ids, "near": ids[group], "links": links})


def ngram_components(docs: DataFrame, n: int = 3, percent: int = 90, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """Link documents whose sets of n-word runs are alike; one row per input row.

    Two documents link when ``100 * |intersection| >= percent * |union|``.
    Returns ``doc_id``, ``row`` (a hash of id and text), ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, the own included) and
    ``n_links`` (rows linked directly, copies included).

    Texts without words (null, empty, blank) have the empty set, link with
    nothing and keep their own id. Repeated rows link like any copies. Null ids
    are larger than all others. An empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = own.withColumn("row", F.xxhash64("doc_id", "text"))

    def name(batches):
        for batch in batches:
            sets = [shingles(t, n) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "row": batch["row"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64())})

    seen = stored(keyed.mapInArrow(
        name, "doc_id bigint, row bigint, n_shingles bigint, set_id bigint"), "ngram-join")
    sets = seen.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("low_id"), F.min("row").alias("row"), F.max("n_shingles").alias("n"),
        F.count(F.lit(1)).alias("copies"))

    names = ListNames(percent)

    def index(batches):
        indexed: set[int] = set()  # copies of a set are indexed once by a task
        for batch in batches:
            ids, lists = [], []
            for text in batch["text"].to_pylist():
                tokens = shingles(text, n)
                number = _set_id(tokens)
                if number not in indexed:
                    indexed.add(number)
                    lists.append(names(tokens))
                    ids.append(np.full(len(lists[-1]), number, "i8"))
            if ids:
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array(np.concatenate(ids)),
                    "list": pa.array(np.concatenate(lists).view("i8"))})

    # Each list ties its sets to its smallest.
    entries = own.select("text").mapInArrow(index, "set_id bigint, list bigint")
    ties = entries.select(F.col("set_id").alias("a"),
                          F.min("set_id").over(Window.partitionBy("list")).alias("b")) \
        .filter("a <> b").distinct()
    families = connected_components(ties)

    # Tasks: small families together, large ones as pairs of blocks.
    member = stored(families.join(sets, F.col("node") == F.col("set_id"))
                    .select("root", "set_id", "row", "n", "copies"), "ngram-join")
    sized = member.groupBy("root").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / SETS_PER_TASK), F.ceil(F.sum("n") / TOKENS_PER_TASK))
        .cast("int").alias("blocks"))
    large = sized.filter("blocks > 1").select(F.col("root").alias("r"), "blocks")
    n_sets, n_tokens = member.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tasks = max(1, 2 * n_sets // SETS_PER_TASK, 2 * n_tokens // TOKENS_PER_TASK)
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("root", F.least(mine, other), F.greatest(mine, other)).alias("task"),
        (mine > other).cast("int").alias("side")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(tasks)).alias("task"),
                             F.lit(0).alias("side")))
    dealt = member.join(large, F.col("root") == F.col("r"), "left").select(
        F.col("row").alias("m_row"), "set_id", "copies",
        F.when(F.col("blocks").isNull(), alone).otherwise(pair).alias("tasks"))

    sieve = spark.sparkContext.broadcast(_sieve(member))

    def tokens(batches):
        for batch in batches:
            rows = batch["row"].to_numpy()
            at = np.flatnonzero(_may_hold(sieve.value, rows))
            found = [shingles(t, n).view("i8") for t in batch["text"].take(pa.array(at)).to_pylist()]
            yield pa.RecordBatch.from_pydict({"row": pa.array(rows[at]),
                                              "tokens": pa.array(found, pa.list_(pa.int64()))})

    contents = keyed.select("row", "text").mapInArrow(tokens, "row bigint, tokens array<bigint>") \
        .join(dealt, F.col("row") == F.col("m_row"))
    answers = stored(
        contents.select("set_id", "copies", "tokens", F.explode("tasks").alias("t"))
        .select("t.task", "t.side", "set_id", "copies", "tokens").groupBy("task")
        .applyInPandas(lambda rows: _answer(rows, percent),
                       "set_id bigint, near bigint, links bigint"), "ngram-join")
    linked = connected_components(answers.filter("set_id <> near")
                                  .select(F.col("set_id").alias("a"), F.col("near").alias("b")))
    links = answers.groupBy(F.col("set_id").alias("l_set")).agg(F.sum("links").alias("links"))

    placed = sets.join(linked, F.col("set_id") == F.col("node"), "left") \
        .join(links, F.col("set_id") == F.col("l_set"), "left") \
        .select("set_id", "low_id", F.coalesce("root", "set_id").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    lowest = placed.groupBy(F.col("root").alias("c_root")).agg(F.min("low_id").alias("component_id"))
    classes = placed.join(lowest, F.col("root") == F.col("c_root")) \
        .select(F.col("set_id").alias("s_set"), "component_id", "n_links")
    # Wordless texts share a set but no link; the rest find their set's class.
    return seen.filter("n_shingles > 0") \
        .join(classes, F.col("set_id") == F.col("s_set")) \
        .select("doc_id", "row", "n_shingles", "component_id", "n_links") \
        .union(seen.filter("n_shingles = 0").select(
            "doc_id", "row", "n_shingles", F.col("doc_id").alias("component_id"),
            F.lit(0).cast("long").alias("n_links")))


def _set_id(tokens: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).view("i8")))
