"""Each stream, drained over several micro-batches with a stop and a restart
from its checkpoint, equals its batch twin."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from parlour.operators import reports as R
from parlour.operators import intake as intake_rules
from parlour.operators.changes import receipts_frame
from parlour.plans.config import READ_RECEIPTS
from parlour.sources.tables import Tables
from parlour.streaming import candles, stock, unread
from tests.oracle import rows_of_spark


def slices(df, order, n=4, bounds=None):
    lo, hi = bounds or df.agg(F.min(order), F.max(order)).first()
    span = (hi - lo) / n
    cuts = [lo + span * i for i in range(1, n)]
    parts, prev = [], None
    for cut in cuts + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col(order) >= F.lit(prev))
        if cut is not None:
            cond = cond & (F.col(order) < F.lit(cut))
        parts.append(df.filter(cond))
        prev = cut
    return parts


def drain_twice(start, inputs):
    """Land half of each input, drain, stop; land the rest and restart."""
    for folder, parts in inputs.items():
        for part in parts[: len(parts) // 2]:
            part.write.mode("append").parquet(folder)
    start().awaitTermination()
    for folder, parts in inputs.items():
        for part in parts[len(parts) // 2:]:
            part.write.mode("append").parquet(folder)
    start().awaitTermination()


def same(a, b):
    assert sorted(rows_of_spark(a)) == sorted(rows_of_spark(b))


def test_candle_stream_equals_batch(spark, mid_dir):
    t = Tables(spark, mid_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = (os.path.join(run, p) for p in ("src", "sink", "ckpt"))
    drain_twice(lambda: candles.candle_totals_stream(spark, src, sink, ckpt, 1),
                {src: slices(t["candle_events"], "received_at")})
    same(candles.current_counters(spark, sink, t["memorials"]),
         R.candle_totals(t["memorials"], t["candle_events"]))


def test_candles_count_once_however_late_they_come(spark, mid_dir):
    """Made-up events: one redelivered days later, one that arrives out of
    order, and an id that names two memorials."""
    t = Tables(spark, mid_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = (os.path.join(run, p) for p in ("src", "sink", "ckpt"))
    one = t["candle_events"].limit(1)

    def event(key, memorial, day):
        at = F.lit(f"2022-03-{day} 10:00:00").cast("timestamp_ntz")
        return one.withColumns({"event_id": F.lit(key).cast(one.schema["event_id"].dataType),
                                "memorial_id": F.lit(memorial).cast("bigint"), "received_at": at})

    parts = [event(1, 1, 10), event(2, 1, 20), event(1, 1, 19), event(3, 1, 11), event(1, 2, 21),
             event(2, 1, 29)]
    drain_twice(lambda: candles.candle_totals_stream(spark, src, sink, ckpt, 1,
                                                     state_partitions=2), {src: parts})
    memorials = t["memorials"].filter("id IN (1, 2)").withColumn("candles", F.lit(0))
    assert {tuple(r) for r in candles.current_counters(spark, sink, memorials).collect()} \
        == {(1, 3), (2, 1)}


def test_stock_stream_equals_batch(spark, mid_dir):
    t = Tables(spark, mid_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    b, tr, sink, ckpt = (os.path.join(run, p) for p in ("b", "t", "sink", "ckpt"))
    # Both inputs are cut at the same instants, so every micro-batch holds
    # later movements than the one before and nothing arrives late.
    both = t["booking_requests"].select("ts").unionByName(t["transfer_requests"].select("ts"))
    bounds = both.agg(F.min("ts"), F.max("ts")).first()
    drain_twice(lambda: stock.stock_levels_stream(spark, b, tr, t["caskets"], sink, ckpt, 1),
                {b: slices(t["booking_requests"], "ts", bounds=bounds),
                 tr: slices(t["transfer_requests"], "ts", bounds=bounds)})
    streamed = stock.current_levels(spark, sink, t["caskets"])
    assert streamed.agg(F.sum("late")).first()[0] == 0
    batch = stock.stock_levels(t["booking_requests"], t["transfer_requests"], t["caskets"])
    same(streamed, batch)


@pytest.mark.parametrize("lateness", [60, 10_000])
def test_stock_does_not_depend_on_the_cut(lateness):
    """Made-up movements that arrive up to an hour late, in batches of any size."""
    rng = random.Random(lateness)
    for _ in range(200):
        moves = []
        for seq in range(rng.randint(1, 40)):
            at = rng.randrange(600)
            moves.append((at, 0, 0, 0, 1) if rng.random() < 0.5
                         else (at, 1, at * 60 + rng.randrange(60), seq, rng.randint(1, 5)))
        stored = (rng.choice([None, 0, 6, 25]), "limited", 0, 0)
        expected = stock.fold(sorted(moves), stored)
        moves.sort(key=lambda m: m[0] + rng.randrange(60))
        state = (stored, -1, 0, [])
        while moves:
            n = rng.randint(1, 12)
            state, moves = stock.advance(state, moves[:n], lateness), moves[n:]
        level, _, late, held = state
        assert (stock.fold(held, level), late) == (expected, 0)


def test_refused_requests_keep_the_status_and_late_bookings_take_stock(spark, mid_dir):
    """Made-up requests: item 1 is only asked for more than it has; item 2 gets
    a booking that is older than one already applied."""
    t = Tables(spark, mid_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    b, tr, sink, ckpt = (os.path.join(run, p) for p in ("b", "t", "sink", "ckpt"))
    items = t["caskets"].filter("id IN (1, 2)").withColumns({
        "branch_id": F.lit(1).cast("bigint"), "stock": F.lit(5), "status": F.lit("reserved")})
    asked = t["transfer_requests"].limit(1).withColumns({
        "casket_id": F.lit(1).cast("bigint"), "from_branch_id": F.lit(1).cast("bigint"),
        "to_branch_id": F.lit(2).cast("bigint"), "quantity": F.lit(99),
        "actor_role": F.lit("superadmin")})
    accepted = intake_rules.booking_intake(t["booking_requests"]).filter(
        "reject_reason IS NULL AND r_casket_id IS NOT NULL").select("seq").limit(2)
    pair = t["booking_requests"].dropDuplicates(["seq"]).join(accepted, "seq") \
        .select(*t["booking_requests"].columns).withColumn("casket_id", F.lit("2")
                .cast(t["booking_requests"].schema["casket_id"].dataType)).orderBy("ts").collect()
    earlier, later = (spark.createDataFrame([r], t["booking_requests"].schema) for r in pair)
    drain_twice(lambda: stock.stock_levels_stream(spark, b, tr, items, sink, ckpt, 1,
                                                  lateness_minutes=0),
                {b: [later, earlier], tr: [asked, asked.limit(0)]})
    got = {r["casket_id"]: tuple(r)[1:] for r in stock.current_levels(spark, sink, items).collect()}
    assert got == {1: (5, "reserved", 0, 1, 0), 2: (3, "available", 2, 0, 1)}


def test_unread_stream_equals_batch(spark, mid_dir):
    t = Tables(spark, mid_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    m, r, sink, ckpt = (os.path.join(run, p) for p in ("m", "r", "sink", "ckpt"))
    receipts = receipts_frame(spark, READ_RECEIPTS)
    drain_twice(lambda: unread.unread_counts_stream(spark, m, r, t["branches"], sink, ckpt, 1),
                {m: slices(t["inventory_messages"], "created_at"),
                 r: [receipts.limit(0), receipts]})
    same(unread.current_counts(spark, sink, t["branches"]),
         unread.unread_counts(t["inventory_messages"], receipts, t["branches"]))


def test_a_busy_branch_is_spread_over_shards(spark, mid_dir):
    """Made-up messages: all to one branch, the earlier half read by a receipt
    that comes between them or after them."""
    t = Tables(spark, mid_dir)
    run = tempfile.mkdtemp(prefix="stream-")
    m, r, sink, ckpt = (os.path.join(run, p) for p in ("m", "r", "sink", "ckpt"))
    sent = t["inventory_messages"].limit(1) \
        .withColumn("id", F.explode(F.expr("sequence(0L, 399L)"))) \
        .withColumns({"branch_id": F.lit(3).cast("bigint"), "sender_role": F.lit("superadmin"),
                      "status": F.lit("unread"), "created_at": F.expr(
                          "timestamp_ntz'2024-05-01 00:00:00' + make_dt_interval(0, 0, id)")}) \
        .select(*t["inventory_messages"].columns)
    receipt = spark.sql("SELECT 'admin' AS side, 3L AS branch_id, "
                        "timestamp_ntz'2024-05-01 03:19:30' AS ts")
    drain_twice(lambda: unread.unread_counts_stream(spark, m, r, t["branches"], sink, ckpt, 1),
                {m: [sent.filter("id % 3 = 0"), sent.filter("id % 3 > 0")],
                 r: [receipt, receipt.limit(0)]})
    counts = {c["branch_id"]: c["unread"] for c in
              unread.current_counts(spark, sink, t["branches"]).filter("viewer = 'admin'").collect()}
    assert counts.pop(3) == 200 and not any(counts.values())
    largest = spark.read.parquet(sink).agg(F.max("unread"), F.countDistinct("shard")).first()
    assert largest[0] < 50 and largest[1] == unread.SHARDS
