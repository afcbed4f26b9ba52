"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parlour.functions import text as X
from parlour.functions import values as V


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_fold_ignores_case_accents_and_trailing_spaces(spark):
    df = one_column(spark, ["Peña", "PENA ", "pena", " pena", None])
    got = [r[0] for r in df.select(X.fold("v")).collect()]
    assert got == ["pena", "pena", "pena", " pena", None]


def test_search_matches_accents_and_wildcards(spark):
    df = one_column(spark, ["Peña", "Pedro", "P_N", None])

    def hits(term):
        return [r[0] for r in df.filter(X.text_search(["v"], term)).collect()]

    assert hits("pen") == ["Peña"]
    assert hits("P_N") == ["Peña", "P_N"]
    assert hits("p%o") == ["Pedro"]
    assert hits("trailing\\") == []
    assert hits(None) == ["Peña", "Pedro", "P_N", None]


def test_sanitize_drops_tags_quotes_and_trims(spark):
    df = one_column(spark, ["<b>O'Neil</b>;", "<b>", "  a ", "x" * 600, None])
    got = [r[0] for r in df.select(X.sanitize_text("v")).collect()]
    assert got[:3] == ["ONeil", "", "a"]
    assert len(got[3]) == 500
    assert got[4] is None


def test_email_rule_checks_raw_text(spark):
    # Made-up addresses for the test.
    cases = {
        "ana@mail.example.com": True,
        " ana@mail.example.com": False,
        "ana@mail.example.com\n": False,
        "ana@example": False,
        "ana@@example.com": False,
        "an a@example.com": False,
        "ana@sub.example.com": True,
        "ANA@EXAMPLE.COM": True,
        "ana @example.com": False,
    }
    df = one_column(spark, list(cases))
    got = {r[0]: r[1] for r in df.select("v", X.is_valid_email("v")).collect()}
    assert got == cases


def test_phone_keeps_digits_and_checks_length(spark):
    df = one_column(spark, ["+63 917 123 4567", "(02) 123-4567", "0917123456", "", None])
    got = [(r[0], r[1]) for r in df.select(X.phone_digits("v"), X.is_valid_phone("v")).collect()]
    assert got == [("639171234567", True), ("021234567", False), ("0917123456", True),
                   ("", False), (None, False)]


def test_age_reads_leading_integer(spark):
    df = one_column(spark, ["72", "72 yrs", "0", "abc", "", " 65", "300", None])
    got = [r[0] for r in df.select(X.parse_age("v")).collect()]
    assert got == [72, 72, None, None, None, 65, None, None]


def test_initials_use_first_two_words(spark):
    df = one_column(spark, ["ana  de la paz", "  Ana", "josé rizal", "x"])
    got = [r[0] for r in df.select(X.initials("v")).collect()]
    assert got == ["AD", "A", "JR", "X"]


def test_stock_status_thresholds(spark):
    df = one_column(spark, [-1, 0, 1, 2, None], "int")
    got = [r[0] for r in df.select(V.stock_status(F.col("v"))).collect()]
    assert got == ["reserved", "reserved", "limited", "available", "available"]


def test_features_decode_and_compact(spark):
    df = one_column(spark, ['["a", "b c"]', "[]", '{"k": 1}', None, "not json"])
    decoded = [r[0] for r in df.select(V.decode_features("v")).collect()]
    assert decoded == [["a", "b c"], [], None, None, None]
    empty = [r[0] for r in df.select(V.decode_features("v", null_as_empty=True)).collect()]
    assert empty[3] == []
    compact = [r[0] for r in df.select(V.compact_json("v")).collect()]
    assert compact[:4] == ['["a","b c"]', "[]", '{"k":1}', "[]"]


def test_month_arithmetic_clamps_days():
    assert V.months_before(dt.datetime(2024, 8, 31, 10), 6) == dt.datetime(2024, 2, 29, 10)
    assert V.months_before(dt.datetime(2026, 12, 1), 6) == dt.datetime(2026, 6, 1)
    assert V.year_before(dt.date(2024, 2, 29)) == dt.date(2023, 3, 1)


def test_load_fails_on_missing_or_retyped_column(spark, tmp_path, small_dir):
    import pytest

    from parlour.sources.tables import SchemaMismatch, read_table, table_load_check

    good = table_load_check(spark, small_dir, ["branches", "caskets"]).collect()
    assert {r.table_name for r in good} == {"branches", "caskets"}
    bad = tmp_path / "tables"
    branches = spark.read.parquet(f"{small_dir}/branches.parquet")
    branches.withColumn("id", F.col("id").cast("int")).write.parquet(str(bad / "branches.parquet"))
    branches.drop("status").write.parquet(str(bad / "caskets.parquet"))
    with pytest.raises(SchemaMismatch, match="id is int"):
        read_table(spark, str(bad), "branches")
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, str(bad), "caskets")


def test_load_fails_if_one_part_file_lacks_a_column(spark, tmp_path, small_dir):
    import pytest

    from parlour.sources.tables import SchemaMismatch, table_load_check

    rows = spark.read.parquet(f"{small_dir}/reservations.parquet").coalesce(1)
    whole = tmp_path / "whole"
    rows.write.parquet(str(whole / "reservations.parquet"))
    # A column that is null throughout a file is no missing one.
    rows.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in rows.columns}) \
        .write.mode("append").parquet(str(whole / "reservations.parquet"))
    assert table_load_check(spark, str(whole), ["reservations"]).first().row_count \
        == 2 * rows.count()
    for column in rows.columns:
        folder = tmp_path / column
        rows.write.parquet(str(folder / "reservations.parquet"))
        # The first file's footer gives the schema, so the short file sorts last.
        short = tmp_path / "short" / column
        rows.drop(column).write.parquet(str(short))
        part = next(short.glob("part-*"))
        part.rename(folder / "reservations.parquet" / f"part-99999-{part.name[11:]}")
        with pytest.raises(SchemaMismatch, match=column):
            table_load_check(spark, str(folder), ["reservations"])


def test_scope_policies(spark):
    from parlour.functions.scope import Scope

    df = one_column(spark, [1, 2, 3, None], "bigint").withColumnRenamed("v", "branch_id")

    def seen(scope, policy):
        return sorted((r[0] for r in df.filter(scope.filter(policy=policy)).collect()),
                      key=lambda v: (v is None, v))

    boss = Scope("superadmin", None)
    assert seen(boss, "operating") == [1, 2]
    assert seen(boss, "operating_or_null") == [1, 2, None]
    assert seen(boss, "all") == [1, 2, 3, None]
    assert seen(Scope("admin", 3), "all") == [3]
    assert seen(Scope("staff", None), "operating") == []
