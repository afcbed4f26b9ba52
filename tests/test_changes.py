"""Keyed overwrites, deletes, upserts and inclusion lists on hand-made rows,
and invariants on the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parlour.operators import changes as C
from parlour.sources.tables import Tables

TS = dt.datetime(2026, 12, 1)


def test_review_overwrites_omitted_fields_with_null(spark, small_dir):
    t = Tables(spark, small_dir)
    target = t["reservations"].agg(F.min("id")).first()[0]
    changes = spark.createDataFrame([(1, TS, target, "confirmed")],
                                    "seq bigint, ts timestamp_ntz, id bigint, status string")
    out = C.apply_updates(t["reservations"], changes, C.UPDATE_SPECS["reservation_review"])
    row = out.filter(F.col("id") == target).first()
    assert (row.status, row.payment_status, row.notes, row.updated_at) == \
        ("confirmed", None, None, TS)
    assert out.count() == t["reservations"].count()
    untouched = out.filter(F.col("id") != target).exceptAll(
        t["reservations"].filter(F.col("id") != target))
    assert untouched.count() == 0


def test_last_change_per_key_wins_and_invalid_ones_are_ignored(spark, small_dir):
    t = Tables(spark, small_dir)
    staff = t["staff_accounts"]
    one = staff.agg(F.min("id")).first()[0]
    changes = spark.createDataFrame(
        [(1, TS, one, "inactive"), (3, TS, one, "bogus"), (2, TS, one, "active")],
        "seq bigint, ts timestamp_ntz, id bigint, status string")
    out = C.apply_updates(staff, changes, C.UPDATE_SPECS["staff_status"])
    assert out.filter(F.col("id") == one).first().status == "active"


def test_branch_contact_only_for_operating_branches(spark, small_dir):
    t = Tables(spark, small_dir)
    changes = spark.createDataFrame(
        [(1, TS, 1, "New St.", "", "", ""), (2, TS, 5, "Other St.", "1", "a@b.c", "M")],
        "seq bigint, ts timestamp_ntz, id bigint, address string, phone string, email string, "
        "manager_name string")
    out = C.apply_updates(t["branches"], changes, C.UPDATE_SPECS["branch_contact"])
    one = out.filter(F.col("id") == 1).first()
    assert (one.address, one.phone, one.email, one.manager_name) == ("New St.", None, None, None)
    five = out.filter(F.col("id") == 5).first()
    assert five.address != "Other St."


def test_staff_deletion_rules(spark, small_dir):
    t = Tables(spark, small_dir)
    staff = t["staff_accounts"].toPandas()
    boss = int(staff[staff.role == "superadmin"].id.min())
    other_boss = staff[(staff.role == "superadmin") & (staff.id != boss)]
    plain = int(staff[staff.role != "superadmin"].id.min())
    rows = [(1, plain), (2, boss), (3, 10_000)]
    if len(other_boss):
        rows.append((4, int(other_boss.id.iloc[0])))
    requests = spark.createDataFrame(
        [(s, TS, boss, "boss", "10.0.0.1", target) for s, target in rows],
        "seq bigint, ts timestamp_ntz, actor_id bigint, actor_name string, ip string, "
        "target_id bigint")
    result, tables = C.delete_staff(t, requests)
    got = {r.seq: r.reject_reason for r in result.collect()}
    assert got[1] is None and got[2] == "self_delete" and got[3] == "unknown_user"
    if len(other_boss):
        assert got[4] == "superadmin_target"
    assert tables["staff_accounts"].filter(F.col("id") == plain).count() == 0
    assert tables["inventory_messages"].filter(F.col("sender_id") == plain).count() == 0
    assert tables["audit_events"].count() == 1


def test_upsert_refuses_unknown_branch_and_continues(spark, small_dir):
    t = Tables(spark, small_dir)
    first = t["staff_accounts"].orderBy("id").first()
    rows = [(1, TS, "A", "B", "fresh.one", "fresh1@x.example.com", "staff", 999),
            (2, TS, "A", "B", first.username.upper(), "other@x.example.com", "admin", 2),
            (3, TS, "A", "B", "fresh.two", "fresh2@x.example.com", None, None)]
    seed = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, fname string, lname string, "
                                       "username string, email string, role string, "
                                       "branch_id bigint")
    result, staff = C.upsert_staff(t, seed)
    got = {r.seq: (r.reject_reason, r.action) for r in result.collect()}
    assert got == {1: ("unknown_branch", "refused"), 2: (None, "updated"), 3: (None, "inserted")}
    updated = staff.filter(F.col("id") == first.id).first()
    assert (updated.role, updated.branch_id, updated.email) == ("admin", 2, first.email)
    assert staff.count() == t["staff_accounts"].count() + 1


def test_inclusion_lists_replace_whole_bundles(spark, small_dir):
    t = Tables(spark, small_dir)
    items = [r.casket_id for r in t["casket_inclusions"].select("casket_id").distinct()
             .orderBy("casket_id").limit(3).collect()]
    lists = "array<struct<item_name:string,quantity:int,unit:string>>"
    requests = spark.createDataFrame(
        [(1, TS, items[0], [("Pillow", 0, ""), ("Veil", 2, "pc")]), (2, TS, items[1], []),
         (3, TS, items[2], None)],
        f"seq bigint, ts timestamp_ntz, casket_id bigint, inclusions {lists}")
    result, incl = C.replace_inclusions(t, requests)
    got = {r.seq: (r.reject_reason, r.applied) for r in result.collect()}
    assert got == {1: (None, True), 2: (None, True), 3: ("missing_list", None)}
    first = incl.filter(F.col("casket_id") == items[0]).orderBy("id").collect()
    assert [(r.item_name, r.quantity, r.unit) for r in first] == [("Pillow", 1, None),
                                                                  ("Veil", 2, "pc")]
    assert incl.filter(F.col("casket_id") == items[1]).count() == 0
    before = t["casket_inclusions"].filter(F.col("casket_id") == items[2]).count()
    assert incl.filter(F.col("casket_id") == items[2]).count() == before
    assert incl.select("id").distinct().count() == incl.count()


def test_receipts_never_unread(spark):
    messages = spark.createDataFrame(
        [(1, "admin", 1, "unread", dt.datetime(2026, 1, 1)),
         (2, "admin", None, "unread", dt.datetime(2026, 7, 1)),
         (3, "superadmin", 2, "read", dt.datetime(2026, 10, 1)),
         (4, "superadmin", 2, "unread", dt.datetime(2026, 8, 1)),
         (5, "superadmin", 1, "unread", dt.datetime(2026, 8, 1))],
        "id bigint, sender_role string, branch_id bigint, status string, created_at timestamp_ntz")
    receipts = C.receipts_frame(spark, [("superadmin", None, dt.datetime(2026, 6, 1)),
                                        ("admin", 2, dt.datetime(2026, 9, 1))])
    got = {r.id: r.status for r in C.mark_read(messages, receipts).collect()}
    assert got == {1: "read", 2: "unread", 3: "read", 4: "read", 5: "unread"}


def test_memorial_delete_takes_photos_and_tributes(spark, small_dir):
    t = Tables(spark, small_dir)
    pages = t["memorials"].orderBy("id").limit(2).collect()
    gone, kept = pages[0].id, pages[1].id
    photos = spark.createDataFrame([(1, gone, "/m/1.jpg", None, "Anonymous", TS),
                                    (2, kept, "/m/2.jpg", None, "Anonymous", TS)],
                                   "id bigint, memorial_id bigint, photo_url string, caption string, "
                                   "uploaded_by string, created_at timestamp_ntz")
    tributes = spark.createDataFrame([(5, gone, "A", None, "m", None, TS)],
                                     "id bigint, memorial_id bigint, author_name string, "
                                     "relation string, message string, photo_url string, "
                                     "created_at timestamp_ntz")
    keys = spark.createDataFrame([(gone,)], "id bigint")
    affected, tables = C.cascade_delete(
        t.with_tables(memorial_photos=photos, memorial_tributes=tributes), "memorials", keys)
    got = sorted(tuple(r) for r in affected.collect())
    assert got == [("memorial_photos", 1, "deleted"), ("memorial_tributes", 5, "deleted"),
                   ("memorials", gone, "deleted")]
    assert [r.id for r in tables["memorial_photos"].collect()] == [2]
    assert tables["memorial_tributes"].count() == 0
