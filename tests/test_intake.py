"""Intake rules on hand-made submissions and against sequential models."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parlour.functions.text import fold_value
from parlour.operators import intake as I
from parlour.sources.schemas import SCHEMAS
from parlour.sources.tables import Tables


def bookings(spark, rows):
    """rows: dicts of submitted fields; everything else null."""
    schema = SCHEMAS["booking_requests"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_booking_rules_in_order(spark):
    ts = dt.datetime(2026, 1, 1)
    # Made-up contact details for the test.
    base = dict(ts=ts, fname="Ana", lname="Cruz", email="ana@mail.example.com",
                phone="0917 123 4567", payment_method="bank", payment_reference="REF123")
    rows = [
        dict(base, seq=1),
        dict(base, seq=2, fname=""),
        dict(base, seq=3, email=" ana@mail.example.com"),
        dict(base, seq=4, phone="12345"),
        dict(base, seq=5, payment_method=""),
        dict(base, seq=6, payment_reference=" ab "),
        dict(base, seq=7, payment_method="walkin", payment_reference=None),
        dict(base, seq=8, fname="<b>O'Neil</b>;", email="ANA@MAIL.EXAMPLE.COM", branch_id=0,
             auth_client_id=5, client_id=9),
        dict(base, seq=8, fname="<b>O'Neil</b>;", email="ANA@MAIL.EXAMPLE.COM", branch_id=0,
             auth_client_id=5, client_id=9),
        dict(base, seq=9, fname="<b>", deceased_age="72 yrs"),
    ]
    judged = I.booking_intake(bookings(spark, rows))
    got = {r.seq: r for r in judged.collect()}
    assert len(got) == 9
    assert [got[s].reject_reason for s in range(1, 10)] == [
        None, "missing_required", "bad_email", "bad_phone", "missing_payment_method",
        "bad_reference", None, None, None]
    assert got[7].payment_reference == "WALK-IN"
    assert (got[8].fname, got[8].email, got[8].branch_id, got[8].client_id) == \
        ("ONeil", "ana@mail.example.com", 1, 5)
    assert got[9].fname == "" and got[9].r_deceased_age == 72
    assert got[2].fname is None and got[2].price_total is None
    assert got[1].price_total == 0 and got[1].phone == "09171234567"


def staff_model(requests: pd.DataFrame, taken: set[str]):
    """First claim wins on both keys, one request at a time."""
    used = set(taken)
    out = {}
    for r in requests.sort_values("seq").itertuples():
        if not r.fname or not r.username or not r.email:
            out[r.seq] = "missing_required"
            continue
        keys = {("u", fold_value(r.username).rstrip(" ")), ("e", fold_value(r.email).rstrip(" "))}
        if keys & used:
            out[r.seq] = "taken"
        else:
            used |= keys
            out[r.seq] = None
    return out


def test_staff_intake_first_claim_on_both_keys(spark):
    staff = spark.createDataFrame([(1, "taken", "held@x.example.com")],
                                  "id bigint, username string, email string")
    rows = [(1, "F", "a", "x"), (2, "F", "a", "y"), (3, "F", "b", "y"), (4, "F", "c", "z"),
            (5, "F", "TAKEN ", "w"), (6, "F", "d", "HELD@x.example.com"), (7, "", "e", "v")]
    requests = spark.createDataFrame(rows, "seq bigint, fname string, username string, "
                                           "email string").withColumn("lname", F.lit(None))
    got = {r.seq: r.reject_reason for r in I.staff_intake(requests, staff).collect()}
    assert got == {1: None, 2: "taken", 3: None, 4: None, 5: "taken", 6: "taken",
                   7: "missing_required"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_staff_intake_matches_model_on_collision_chains(spark, seed):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(12)]
    mails = [f"m{i}@x.example.com" for i in range(12)]
    rows = [(seq, "F", rng.choice(names), rng.choice(mails)) for seq in range(1, 80)]
    requests = spark.createDataFrame(rows, "seq bigint, fname string, username string, "
                                           "email string")
    staff = spark.createDataFrame([(1, "n0", "m0@x.example.com")],
                                  "id bigint, username string, email string")
    want = staff_model(requests.toPandas(), {("u", "n0"), ("e", "m0@x.example.com")})
    got = {r.seq: r.reject_reason for r in I.staff_intake(requests, staff).collect()}
    assert got == want


def test_client_intake_against_model(spark, odd_dir):
    t = Tables(spark, odd_dir)
    regs = t["reservations"].selectExpr("id AS seq", "fname", "lname", "email", "phone",
                                        "client_address AS address")
    stored = {fold_value(e).rstrip(" ") for e in t["client_accounts"].toPandas()["email"] if e}
    want, used = {}, set(stored)
    for r in regs.toPandas().sort_values("seq").itertuples():
        if not r.fname or not r.lname or not r.email or not r.phone:
            want[r.seq] = "missing_required"
            continue
        key = fold_value(r.email).rstrip(" ")
        want[r.seq] = "email_taken" if key in used else None
        used.add(key)
    got = {r.seq: r.reject_reason for r in I.client_intake(regs, t["client_accounts"]).collect()}
    assert got == want


def test_message_rules(spark):
    staff = spark.createDataFrame([(1, "superadmin", None), (2, "admin", 2), (3, "staff", 1)],
                                  "id bigint, role string, branch_id bigint")
    rows = [(1, 1, "  restock  ", "request", 1), (2, 1, "x", "other", 5), (3, 2, "hi", "reply", 1),
            (4, 3, "hi", "info", 1), (5, 2, "   ", "info", 2), (6, 9, "hi", "info", 1)]
    requests = spark.createDataFrame(rows, "seq bigint, sender_id bigint, message string, "
                                           "msg_type string, target_branch_id bigint")
    got = {r.seq: (r.reject_reason, r.branch_id, r.message, r.msg_type)
           for r in I.message_intake(requests, staff).collect()}
    assert got == {1: (None, 1, "restock", "request"), 2: ("bad_target", None, None, None),
                   3: (None, 2, "hi", "reply"), 4: ("not_allowed", None, None, None),
                   5: ("empty_message", None, None, None), 6: ("not_allowed", None, None, None)}


def test_catalog_defaults(spark):
    rows = [(1, "Oak", "wood", None, Decimal(100), 0, "", "", None, 0),
            (2, "", "wood", None, Decimal(100), 1, None, None, None, None),
            (3, "Pine", "wood", "pine", Decimal(0), 2, None, None, None, None),
            (4, "Elm", "metal", "steel", Decimal(5), None, "limited", "d", '{"a": [1, 2]}', 2)]
    requests = spark.createDataFrame(rows, "seq bigint, name string, category string, "
                                           "material string, price decimal(12,2), stock int, "
                                           "status string, description string, features string, "
                                           "branch_id bigint")
    got = {r.seq: tuple(r)[1:8] for r in I.catalog_intake(requests).select(*I.CATALOG_RESULT)
           .collect()}
    assert got[1] == (None, None, 1, "available", None, None, "[]")
    assert got[2][0] == "missing_required" and got[3][0] == "missing_required"
    assert got[4] == (None, 2, 1, "limited", "steel", "d", '{"a":[1,2]}')
