"""Stock depletion and transfer admission against a one-request-at-a-time model."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parlour.operators import inventory as V
from parlour.sources.schemas import SCHEMAS
from parlour.sources.tables import Tables

TS = dt.datetime(2026, 1, 1)


def caskets_frame(spark, rows):
    """rows: (id, branch_id, stock)."""
    schema = SCHEMAS["caskets"]
    full = []
    for cid, branch, stock in rows:
        full.append({"id": cid, "branch_id": branch, "name": f"Item {cid}", "category": "wood",
                     "price": None, "stock": stock, "status": "available"})
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in full], schema)


def requests_frame(spark, rows):
    """rows: (seq, casket_id, from, to, quantity[, role])."""
    schema = SCHEMAS["transfer_requests"]
    full = [(seq, TS + dt.timedelta(minutes=seq), 1, "admin1", *(role or ["superadmin"]), None,
             "10.0.0.1", cid, src, dst, q, None) for seq, cid, src, dst, q, *role in rows]
    return spark.createDataFrame(full, schema)


def model(requests: pd.DataFrame, caskets: pd.DataFrame):
    """Admit requests one at a time, as the route does."""
    items = {r.id: (r.branch_id, r.stock) for r in caskets.itertuples()}
    stock = {k: v[1] for k, v in items.items()}
    out = {}
    for r in requests.drop_duplicates("seq").sort_values("seq").itertuples():
        known = not pd.isna(r.casket_id) and r.casket_id in items
        if r.actor_role != "superadmin":
            reason = "not_allowed"
        elif pd.isna(r.casket_id) or pd.isna(r.from_branch_id) or pd.isna(r.to_branch_id) \
                or pd.isna(r.quantity) or r.quantity == 0:
            reason = "missing_field"
        elif r.quantity < 0:
            reason = "bad_quantity"
        elif r.from_branch_id not in (1, 2) or r.to_branch_id not in (1, 2):
            reason = "bad_branch"
        elif r.from_branch_id == r.to_branch_id:
            reason = "same_branch"
        elif not known or pd.isna(items[r.casket_id][0]) or items[r.casket_id][0] != r.from_branch_id:
            reason = "not_at_source"
        elif pd.isna(stock[r.casket_id]) or stock[r.casket_id] < r.quantity:
            reason = "insufficient_stock"
        else:
            reason = None
            stock[r.casket_id] -= r.quantity
        after = None if not known or pd.isna(stock[r.casket_id]) else int(stock[r.casket_id])
        out[r.seq] = (reason, after)
    return out


def admitted(spark, requests, caskets, chunk_size):
    judged = V.transfer_admission(requests, caskets, chunk_size=chunk_size)
    return {r.seq: (r.reject_reason, r.stock_after)
            for r in V.transfer_result(judged).collect()}


def test_refused_request_takes_nothing(spark):
    caskets = caskets_frame(spark, [(1, 1, 5)])
    requests = requests_frame(spark, [(1, 1, 1, 2, 3), (2, 1, 1, 2, 4), (3, 1, 1, 2, 2),
                                      (4, 1, 1, 2, 1)])
    got = admitted(spark, requests, caskets, chunk_size=100)
    assert got == {1: (None, 2), 2: ("insufficient_stock", 2), 3: (None, 0),
                   4: ("insufficient_stock", 0)}


def test_only_head_office_moves_stock(spark):
    caskets = caskets_frame(spark, [(1, 1, 5)])
    requests = requests_frame(spark, [(1, 1, 1, 2, 3, "admin"), (2, 1, 1, 2, 4), (3, 1, 1, 2, 1, "staff"),
                                      (4, None, 1, 2, 1, "staff"), (5, 1, 1, 2, 1)])
    assert admitted(spark, requests, caskets, chunk_size=2) == {
        1: ("not_allowed", 5), 2: (None, 1), 3: ("not_allowed", 1), 4: ("not_allowed", None),
        5: (None, 0)}


def test_negative_and_zero_quantities_are_refused(spark):
    caskets = caskets_frame(spark, [(1, 1, 5)])
    requests = requests_frame(spark, [(1, 1, 1, 2, -1), (2, 1, 1, 2, 0), (3, 1, 2, 1, 1),
                                      (4, 9, 1, 2, 1), (5, 1, 1, 3, 1), (6, 1, 1, 1, 1)])
    got = admitted(spark, requests, caskets, chunk_size=100)
    assert got == {1: ("bad_quantity", 5), 2: ("missing_field", 5), 3: ("not_at_source", 5),
                   4: ("not_at_source", None), 5: ("bad_branch", 5), 6: ("same_branch", 5)}


@pytest.mark.parametrize("chunk_size", [1, 3, 1000])
def test_hot_item_matches_model_for_any_chunking(spark, chunk_size):
    rng = random.Random(7)
    items = [(1, 1, 40), (2, 2, 3), (3, 1, None), (4, 1, 0)]
    reqs = []
    for seq in range(1, 301):
        cid = 1 if rng.random() < 0.6 else rng.choice([2, 3, 4, 5])
        src = rng.choice([1, 1, 1, 2])
        reqs.append((seq, cid, src, 3 - src, rng.choice([1, 1, 2, 3, 5, -1]),
                     rng.choice(["superadmin"] * 6 + ["admin", "staff", "Superadmin"])))
    reqs += reqs[:10]  # redelivered copies
    caskets = caskets_frame(spark, items)
    requests = requests_frame(spark, reqs)
    want = model(requests.toPandas(), caskets.toPandas())
    assert admitted(spark, requests, caskets, chunk_size) == want


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_stored_requests_match_model(spark, request, scale):
    t = Tables(spark, request.getfixturevalue(scale))
    want = model(t["transfer_requests"].toPandas(), t["caskets"].toPandas())
    assert admitted(spark, t["transfer_requests"], t["caskets"], chunk_size=5) == want


def test_transfers_conserve_stock(spark, mid_dir):
    t = Tables(spark, mid_dir)
    judged = V.transfer_admission(t["transfer_requests"], t["caskets"])
    after = V.caskets_after_transfers(t["caskets"], judged)
    before_total = t["caskets"].agg(F.sum("stock")).first()[0]
    after_total = after.agg(F.sum("stock")).first()[0]
    assert before_total == after_total
    assert after.count() == t["caskets"].count() + V.transfer_ledger(judged).count()


def test_depletion_examples(spark):
    caskets = caskets_frame(spark, [(1, 1, 4), (2, 1, 3), (3, 1, 2), (4, 1, 0), (5, 1, None),
                                    (6, 1, 7)])
    booked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None, 99)], "casket_id bigint")
    got = {r.id: (r.stock, r.status) for r in V.stock_depletion(caskets, booked).collect()}
    assert got == {1: (3, "available"), 2: (2, "limited"), 3: (1, "reserved"),
                   4: (0, "reserved"), 5: (None, "available"), 6: (7, "available")}


def test_depletion_of_many_bookings_floors_at_zero(spark):
    caskets = caskets_frame(spark, [(1, 1, 5)])
    booked = spark.createDataFrame([(1,)] * 9, "casket_id bigint")
    row = V.stock_depletion(caskets, booked).first()
    assert (row.stock, row.status) == (0, "reserved")


def test_admission_property_any_requests_any_chunking(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    request = st.tuples(st.integers(1, 3), st.sampled_from([1, 2]), st.integers(-1, 6))

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(request, min_size=1, max_size=25), st.integers(0, 9), st.integers(1, 4))
    def check(rows, stock, chunk):
        caskets = caskets_frame(spark, [(1, 1, stock), (2, 2, stock // 2), (3, 1, None)])
        reqs = [(i + 1, cid, src, 3 - src, q) for i, (cid, src, q) in enumerate(rows)]
        requests = requests_frame(spark, reqs)
        want = model(requests.toPandas(), caskets.toPandas())
        assert admitted(spark, requests, caskets, chunk) == want

    check()
