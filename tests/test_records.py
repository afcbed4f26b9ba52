"""Lookups, memorial pages and deletions against their reference SQL."""

from __future__ import annotations

import pytest

from parlour.operators import records_sql
from parlour.plans import records
from tests.oracle import assert_same_rows, duck

CASES = [
    ("record_lookup", records_sql.RECORD_LOOKUP_SQL),
    ("memorial_pages", records_sql.MEMORIAL_PAGES_SQL),
    ("booking_deletion", records_sql.BOOKING_DELETION_SQL),
    ("memorial_deletion", records_sql.MEMORIAL_DELETION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, sql, scale):
    tables_dir = request.getfixturevalue(scale)
    df = getattr(records, name)(spark, tables_dir)
    assert df.count() > 0
    assert_same_rows(df, duck(tables_dir), sql)
