"""Mix sources to target weights by dependent pivotal rounding.

Every source has a target number of words. Its documents are copied a whole
number of times; what the target leaves over is a fraction that all documents
of the source share. Pivotal rounding makes these fractions whole: two
documents meet, and words move from one to the other until one of them is at
0 or 1, in the direction drawn so that neither's expected copies change. The
words of the two stay the same, so a source misses its target by less than one
document. The other document of the pair goes on to the next.

The pairs form a tree: documents are dealt into blocks of about 128 by a hash,
each block is one fold over an array, and the one fraction that a block leaves
goes on to a block of the next level.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlour.llm.columns import stored, words

BLOCK_BITS = 7
ITEM = "struct<h:bigint,key:bigint,size:double,p:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float,
                   most: float) -> DataFrame:
    """Target words of every source, from (``source``, ``source_size``).

    Sources by code point, nulls last, weigh ``weights`` in turn and share
    ``total_share`` of all words. A target stops at ``most`` times its
    source's size; the excess goes to the others by weight until none is
    above. In order of size by weight, the sources that stop come first, so
    the level of the others follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(
        cycle, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))) \
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * F.lit(float(total_share))
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level).withColumn("open", F.when(
        F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    # The first source that stays below its cap sets the level for all.
    return levelled.withColumn("level", F.min(F.struct(
        F.col("open").isNull(), F.col("cap") / F.col("weight"), "open")).over(every)["open"]) \
        .select("source", "source_size", F.coalesce(
            F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def _meet(acc: Column, b: Column, seed: int) -> Column:
    """One pivotal step between the block's open document and the next one."""
    a = acc["open"]
    draw = F.pmod(F.xxhash64(a["key"], b["key"], F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    in_a, in_b = a["p"] * a["size"], b["p"] * b["size"]
    room_a, room_b = a["size"] - in_a, b["size"] - in_b
    to_a, to_b = F.least(room_a, in_b), F.least(in_a, room_b)
    rise = draw * (to_a + to_b) < to_b

    def left(x: Column, mass: Column) -> Column:
        return F.struct(x["h"].alias("h"), x["key"].alias("key"), x["size"].alias("size"),
                        F.greatest(F.lit(0.0), mass / x["size"]).alias("p"))

    fills_a, fills_b = rise & (room_a <= in_b), ~rise & (room_b <= in_a)
    still_open = F.when(fills_a, left(b, in_b - room_a)).when(rise, left(a, in_a + in_b)) \
        .when(fills_b, left(a, in_a - room_b)).otherwise(left(b, in_a + in_b))
    full = F.when(fills_a, F.array(a["key"])).when(fills_b, F.array(b["key"])) \
        .otherwise(F.array().cast("array<bigint>"))
    return F.struct(still_open.cast(ITEM).alias("open"),
                    F.concat(acc["taken"], full).alias("taken"))


def pivotal_rounding(items: DataFrame, seed: int = 1) -> DataFrame:
    """Round the fractions of ``items`` (``source``, ``key`` long, ``size``
    > 0, ``p`` from 0 to 1) to 0 or 1; returns the (``source``, ``key``) that got 1.

    Within a source the words ``sum(size * p)`` change by less than one
    item. The result depends only on the items and the seed.
    """
    rest = items.select("source", F.xxhash64("key", F.lit(seed)).alias("h"), "key",
                        F.col("size").cast("double").alias("size"), "p")
    bits = max(0, math.ceil(math.log2(max(1, rest.count()))) - BLOCK_BITS)
    taken = []
    while True:
        blocks = rest.groupBy("source", F.col("h").bitwiseAND(F.lit((1 << bits) - 1)).alias("b")) \
            .agg(F.sort_array(F.collect_list(F.struct("h", "key", "size", "p"))).alias("items"))
        first = F.struct(F.get("items", 0).cast(ITEM).alias("open"),
                         F.array().cast("array<bigint>").alias("taken"))
        folded = stored(blocks.select("source", F.aggregate(
            F.slice("items", 2, F.greatest(F.lit(0), F.size("items") - 1)), first,
            lambda acc, b: _meet(acc, b, seed)).alias("x")), "mixing")
        taken.append(folded.select("source", F.explode("x.taken").alias("key")))
        rest = folded.select("source", "x.open.*")
        if bits == 0:
            break
        bits = max(0, bits - BLOCK_BITS)
    # One fraction is left in each source; a draw decides it.
    draw = F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.lit(1 << 30)) / F.lit(1 << 30)
    taken.append(rest.filter(draw < F.col("p")).select("source", "key"))
    return reduce(DataFrame.unionByName, taken)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source",
                doc_id: str = "doc_id", weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                total_share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """Decide how often the mix takes every document; one row per input row.

    Returns two structs, so that no column name can clash: ``doc``, the input
    row, and ``mix`` with ``size`` (words of the text), ``source_size``,
    ``target`` (both of its source, see ``source_targets``) and ``copies`` (0
    up to ``most``).

    Null and empty texts have size 0 and are never taken. Rows without a
    source form one source. Rows equal in id, text and source are decided
    together. Reruns agree. An empty table gives an empty result.
    """
    own = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col(source).alias("source"),
        F.xxhash64(F.col(doc_id), F.col(source), F.col(text)).alias("key"),
        F.size(words(F.col(text))).cast("long").alias("size"))
    narrow = stored(own.select("source", "key", "size"), "mixing")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, most), "mixing")
    items = narrow.filter("size > 0").groupBy("source", "key").agg(F.sum("size").alias("size"))
    shares = targets.filter("source_size > 0").select(
        F.col("source").alias("t_source"), (F.col("target") / F.col("source_size")).alias("rate"))
    open_items = items.join(shares, F.col("source").eqNullSafe(F.col("t_source"))) \
        .select("source", "key", "size", (F.col("rate") - F.floor("rate")).alias("p")) \
        .filter("p > 0")
    extra = pivotal_rounding(open_items, seed).select(F.col("key").alias("x_key")).distinct()
    plan = targets.select(F.col("source").alias("t_source"), "source_size", "target")
    copies = F.when(F.col("size") == 0, 0).otherwise(
        F.floor(F.col("target") / F.col("source_size"))
        + F.when(F.col("x_key").isNotNull(), 1).otherwise(0))
    return own.join(plan, F.col("source").eqNullSafe(F.col("t_source"))) \
        .join(extra, F.col("key") == F.col("x_key"), "left") \
        .select("doc", F.struct("size", "source_size", "target",
                                copies.cast("long").alias("copies")).alias("mix"))


def copied(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its ``mix.copies`` says."""
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies")))
    return mixed.filter("mix.copies > 0").select("doc", times.alias("copy")).select("doc.*")
