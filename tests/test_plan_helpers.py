"""Distributed numbering, id assignment, copy removal and sized broadcasts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parlour.functions import plan as P


def test_rank_within_numbers_each_key_across_ranges(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(1, 5000), 400)
    rows = [(s, rng.choice(["hot", "hot", "hot", "a", "b"])) for s in seqs]
    df = spark.createDataFrame(rows, "seq bigint, k string")
    got = {(r.k, r.seq): r._pos for r in P.rank_within(df, ["k"], "seq", width=37).collect()}
    want = {}
    for k in {"hot", "a", "b"}:
        for pos, s in enumerate(sorted(s for s, kk in rows if kk == k), start=1):
            want[(k, s)] = pos
    assert got == want


def test_sparse_order_values_are_numbered_in_bundles(spark):
    """One far-off value, negative ones and a range for almost every row."""
    rng = random.Random(5)
    seqs = [rng.randrange(-10**6, 10**6) for _ in range(300)] + [1 << 40, -(1 << 40), 0]
    df = spark.createDataFrame([(s,) for s in set(seqs)], "seq bigint")
    got = {r.seq: r._pos for r in P.rank_within(df, [], "seq", width=16).collect()}
    assert got == {s: pos for pos, s in enumerate(sorted(set(seqs)), start=1)}


def test_assign_ids_continue_after_the_largest(spark):
    table = spark.createDataFrame([(7,), (41,)], "id bigint")
    new = spark.createDataFrame([(s,) for s in (900, 3, 55, 10_000, 56)], "seq bigint")
    got = {r.seq: r.id for r in P.assign_ids(new, "seq", P.next_id(table), width=10).collect()}
    assert got == {3: 42, 55: 43, 56: 44, 900: 45, 10_000: 46}
    empty = spark.createDataFrame([], "id bigint")
    assert P.next_id(empty).first().start == 0


def test_one_per_key_keeps_one_whole_copy(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "b", None), (3, "c", 5), (3, "c", 5), (3, "c", 5)]
    df = spark.createDataFrame(rows, "seq bigint, v string, n int")
    got = sorted(tuple(r) for r in P.one_per_key(df, "seq").collect())
    assert got == [(1, "a", 10), (2, "b", None), (3, "c", 5)]
    assert P.one_per_key(df, "seq").columns == ["seq", "v", "n"]


def test_small_hints_only_under_the_limit(spark, small_dir):
    branches = spark.read.parquet(f"{small_dir}/branches.parquet")
    assert P.estimated_bytes(branches) is not None
    hinted = P.small(branches).join(branches.select("id"), "id")
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    unhinted = P.small(branches, limit=1)
    assert unhinted is branches
    assert unhinted.agg(F.count(F.lit(1))).first()[0] == 12
