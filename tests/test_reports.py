"""Reports against their reference SQL on the mid-size tables."""

from __future__ import annotations

import pytest

from parlour.operators import reports_sql
from parlour.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = [
    ("revenue_by_branch_category", True),
    ("monthly_revenue_by_branch", True),
    ("stock_by_branch_category", True),
    ("dashboard_counts", False),
    ("verified_revenue", False),
    ("monthly_trend", True),
    ("stock_by_status", False),
    ("stock_by_category", True),
    ("branch_summary", True),
    ("monthly_collections", True),
    ("count_by_service_type", True),
    ("count_by_payment_method", True),
    ("count_by_status", False),
    ("reservation_totals", False),
    ("branch_revenue_ranking", True),
    ("branch_stats", True),
    ("unread_count", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_report_matches_sql(spark, request, name, ordered, scale):
    tables_dir = request.getfixturevalue(scale)
    df = getattr(reports, name)(spark, tables_dir)
    sql = getattr(reports_sql, name.upper() + "_SQL")
    assert_same_rows(df, duck(tables_dir), sql, ordered=ordered)
