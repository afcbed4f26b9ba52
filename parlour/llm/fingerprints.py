"""Homomorphic multiset fingerprints of documents.

A text is a multiset of paragraphs. Each paragraph is hashed to a wide vector
and the vectors are summed, so the order of paragraphs does not matter,
inserting or deleting one adds or subtracts its vector, and texts with the
same paragraphs have the same sum. The vector has two parts:

* words 0 to 4: the number of paragraphs and four 32-bit hashes of the whole
  paragraph, summed modulo 2**32, which decide equality;
* words 5 to 26: the number of runs and 63 one-bit hashes of each run, three
  counters of 21 bits to a word. The difference of two such counters is a
  random walk over the runs that only one text has, so its mean square
  estimates their number, and with it how alike the texts are.

Runs cover the whole text and are eight words long on average. A run begins
where the hash of two neighbouring words says so, so an edit changes the runs
that it touches and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlour.llm.columns import let, total

RUN = 8
LOW = (1 << 32) - 1
LANE = 21
LANES = 1 | 1 << LANE | 1 << 2 * LANE
ROWS_PER_RANGE = 2000


def paragraph_vector(text: Column) -> Column:
    """The vector (array of longs) of a text; null counts as empty."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n", -1)

    def runs(p: Column) -> Column:
        return let(F.split(p, " ", -1), lambda w: let(
            F.filter(F.sequence(F.lit(1), F.size(w)), lambda i: (i == 1) | (F.pmod(
                F.xxhash64(F.get(w, i - 2), F.get(w, i - 1)), F.lit(RUN)) == 0)),
            lambda starts: F.transform(starts, lambda i, k: F.xxhash64(F.slice(
                w, i, F.coalesce(F.get(starts, k + 1), F.size(w) + 1) - i)))))

    def halves(hashes: Column) -> list[Column]:
        return [total(hashes, lambda h: h.bitwiseAND(F.lit(LOW))).bitwiseAND(F.lit(LOW)),
                total(hashes, lambda h: F.shiftrightunsigned(h, 32)).bitwiseAND(F.lit(LOW))]

    whole = let(paragraphs, lambda ps: F.array(
        F.size(ps).cast("long"),
        *halves(F.transform(ps, lambda p: F.xxhash64(p))),
        *halves(F.transform(ps, lambda p: F.xxhash64(F.lit(1), p)))))
    counters = let(F.flatten(F.transform(paragraphs, runs)), lambda hs: F.array(
        F.size(hs).cast("long"),
        *[total(hs, lambda h, j=j: F.shiftrightunsigned(h, j).bitwiseAND(F.lit(LANES)))
          for j in range(LANE)]))
    return F.concat(whole, counters)


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The vector after inserting (``sign`` 1) or deleting (-1) the
    paragraphs of ``b``: equality words modulo 2**32, counters as they are."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(
        i.between(1, 4), (x["a"] + sign * x["b"]).bitwiseAND(F.lit(LOW)))
        .otherwise(x["a"] + sign * x["b"]))


def fingerprint(vector: Column) -> Column:
    """The vector as text, for storing and comparing."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), "-")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of runs that two texts have in common, from 0 to 1;
    equal vectors give 1."""
    runs_a, runs_b = F.element_at(a, 6), F.element_at(b, 6)

    def squares(x: Column) -> Column:
        out = F.lit(0).cast("long")
        for k in range(3):
            lane = [F.shiftrightunsigned(x[s], LANE * k).bitwiseAND(F.lit((1 << LANE) - 1))
                    for s in ("a", "b")]
            step = 2 * (lane[0] - lane[1]) - (runs_a - runs_b)
            out = out + step * step
        return out

    pairs = F.arrays_zip(F.slice(a, 7, LANE).alias("a"), F.slice(b, 7, LANE).alias("b"))
    apart = total(pairs, squares) / F.lit(3.0 * LANE)
    near = F.lit(1.0) - apart / (runs_a + runs_b)
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))


def with_next(rows: DataFrame, order: str, tie: str, values: list[str]) -> DataFrame:
    """Each row with the ``values`` (never null) of the row that follows it in
    descending ``order`` (a long; nulls last, equal values by ``tie``, never null), as
    ``next_...``; the first row follows the last.

    The ids are cut into ranges of about 2000 rows, each sorted by one task;
    only the first and last row of each range cross to the next range.
    """
    low, high, n = rows.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    width = max(1.0, (high - low + 1) * ROWS_PER_RANGE / n) if n and low is not None else 1.0
    spread = F.pmod(F.col(tie), F.lit(max(1, n // ROWS_PER_RANGE)))
    range_of = F.coalesce(F.floor(F.col(order) / F.lit(width)), spread - F.lit(1 << 62))
    # All branches below read one exchange: same filter, same window input.
    ranged = rows.withColumn("_range", range_of).filter(F.col("_range").isNotNull())
    inside = Window.partitionBy("_range").orderBy(F.col(order).desc_nulls_last(), tie)
    seen = ranged.select("*", F.lag(tie).over(inside).isNull().alias("_first"),
                         *[F.lead(v).over(inside).alias(f"next_{v}") for v in values])
    kept = [*rows.columns, *[f"next_{v}" for v in values]]
    open_end = F.col(f"next_{values[0]}").isNull()
    # One narrow row for each range: which range comes after it.
    ranges = rows.select(range_of.alias("_range")).distinct()
    down = Window.orderBy(F.col("_range").desc())
    follows = ranges.select(F.col("_range").alias("f_range"), F.coalesce(
        F.lead("_range").over(down), F.first("_range").over(down)).alias("f_next"))
    firsts = seen.filter("_first").select(F.col("_range").alias("n_range"),
                                           *[F.col(v).alias(f"n_{v}") for v in values])
    ends = seen.filter(open_end).drop(*[f"next_{v}" for v in values]) \
        .join(follows, F.col("_range") == F.col("f_range")) \
        .join(firsts, F.col("f_next") == F.col("n_range")) \
        .select(*rows.columns, *[F.col(f"n_{v}").alias(f"next_{v}") for v in values])
    return seen.filter(~open_end).select(*kept).unionByName(ends)


def fingerprint_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint every document and an edited form of it.

    The edited text has its last third (``floor(n_chars / 3)`` code points)
    replaced by as many code points from the start of the next document in
    descending id order; the last document takes from the first. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document).

    Null texts count as empty, a single document follows itself, repeated ids
    are ordered by a hash of their text, null ids come last. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.withColumns({"tie": F.xxhash64("body"), "vector": paragraph_vector(F.col("body"))})
    n = F.char_length("body")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substr("body", F.lit(1), n - cut), F.substr("next_body", F.lit(1), cut))
    pairs = with_next(rows, "doc_id", "tie", ["body", "vector"])
    made = pairs.select(
        "doc_id", "vector", "next_vector", n.cast("long").alias("n_chars"),
        let(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha"),
                                       paragraph_vector(e).alias("vector"))).alias("edited"))
    return made.select(
        "doc_id", "n_chars", F.col("edited.sha").alias("edited_sha256"),
        fingerprint(F.col("vector")).alias("fingerprint"),
        fingerprint(F.col("edited.vector")).alias("edited_fingerprint"),
        let(F.col("edited.vector"), lambda v: likeness(F.col("vector"), v)).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
