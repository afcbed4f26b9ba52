"""Change rules over small made-up tables: unique keys, unknown targets,
defaults, and long JSON."""

from __future__ import annotations

from pyspark.sql import functions as F

from parlour.functions.values import compact_json
from parlour.operators import changes
from parlour.operators.intake import staff_intake
from parlour.sources.tables import Tables


def test_a_long_json_string_is_compacted(spark):
    text = '[ "' + 'a\\" b ' * 200_000 + '" , 1 ]'
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(compact_json("j")).first()[0] == text.replace('[ "', '["').replace('" , 1 ]', '",1]')


def test_usernames_and_emails_are_separate_keys(spark):
    staff = spark.createDataFrame([("ann", "ann@example.org")], "username string, email string")
    asked = spark.createDataFrame(
        [(1, "F", "ann@example.org", "new@example.org"), (2, "F", "ann", "x@example.org"),
         (3, "F", "bob", "NEW@example.org")], "seq long, fname string, username string, email string")
    got = {r["seq"]: r["reject_reason"] for r in staff_intake(asked, staff).collect()}
    assert got == {1: None, 2: "taken", 3: "taken"}


def test_a_deleted_account_is_unknown_to_later_requests(spark, small_dir):
    t = Tables(spark, small_dir)
    target = t["staff_accounts"].filter("role = 'staff'").first()["id"]
    asked = spark.createDataFrame(
        [(s, -1, "head", None, None, target) for s in (5, 6)],
        "seq long, actor_id long, actor_name string, actor_branch_id long, ip string, target_id long") \
        .withColumn("ts", F.lit("2026-01-01").cast("timestamp_ntz"))
    result, _ = changes.delete_staff(t, asked)
    assert {r["seq"]: r["reject_reason"] for r in result.collect()} == {5: None, 6: "unknown_user"}


def test_seeded_accounts_keep_emails_unique(spark, small_dir):
    asked = spark.createDataFrame(
        [(1, "A", "A", "new-one", "same@example.org", "staff", None),
         (2, "B", "B", "new-two", "same@example.org", "staff", None)],
        "seq long, fname string, lname string, username string, email string, role string, "
        "branch_id long").withColumn("ts", F.lit("2026-01-01").cast("timestamp_ntz"))
    result, staff = changes.upsert_staff(Tables(spark, small_dir), asked)
    assert {r["seq"]: r["action"] for r in result.collect()} == {1: "inserted", 2: "merged"}
    assert staff.filter("email = 'same@example.org'").count() == 1


def test_unknown_items_get_no_inclusions(spark, small_dir):
    asked = spark.sql("SELECT 1L AS seq, TIMESTAMP_NTZ'2026-01-01' AS ts, -5L AS casket_id, "
                      "array(named_struct('item_name', 'candle', 'quantity', 1, 'unit', 'pc')) AS inclusions")
    result, table = changes.replace_inclusions(Tables(spark, small_dir), asked)
    assert result.first()["reject_reason"] == "unknown_item"
    assert table.filter("casket_id = -5").isEmpty()
