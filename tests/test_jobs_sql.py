"""Intake, stock, transfer, counter and check jobs against their reference SQL."""

from __future__ import annotations

import pytest

from parlour.operators import changes_sql, intake_sql
from parlour.plans import changes
from tests.oracle import assert_same_rows, duck

CASES = [
    ("booking_intake", intake_sql.BOOKING_INTAKE_SQL, False),
    ("stock_depletion", intake_sql.STOCK_DEPLETION_SQL, False),
    ("depletion_after_intake", intake_sql.DEPLETION_AFTER_INTAKE_SQL, False),
    ("revenue_after_intake", intake_sql.REVENUE_AFTER_INTAKE_SQL, True),
    ("transfer_admission", intake_sql.TRANSFER_ADMISSION_SQL, False),
    ("audit_events", intake_sql.AUDIT_EVENTS_SQL, False),
    ("transfer_history", intake_sql.TRANSFER_HISTORY_SQL, True),
    ("candle_totals", changes_sql.CANDLE_TOTALS_SQL, False),
    ("mark_read", changes_sql.MARK_READ_SQL, False),
    ("last_login_refresh", changes_sql.LAST_LOGIN_REFRESH_SQL, False),
    ("key_and_reference_check", changes_sql.KEY_AND_REFERENCE_CHECK_SQL, False),
    ("table_load_check", changes_sql.TABLE_LOAD_CHECK_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, sql, ordered, scale):
    tables_dir = request.getfixturevalue(scale)
    df = getattr(changes, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), sql, ordered=ordered)
