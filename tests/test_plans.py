"""Plan shape: filters and columns reach the scan, batch reports stay in the
JVM, feeds cut per branch before shuffling, facts meet dimensions after
aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from parlour.plans import listings, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", [
    "revenue_by_branch_category", "monthly_revenue_by_branch", "dashboard_counts",
    "monthly_collections", "count_by_service_type", "branch_summary", "unread_count",
])
def test_reports_have_no_python_in_plan(spark, mid_dir, name):
    plan = plan_of(getattr(reports, name)(spark, mid_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_period_report_pushes_filters_and_prunes_columns(spark, mid_dir):
    df = reports.revenue_by_branch_category(spark, mid_dir)
    plan = plan_of(df)
    scan = [block for block in plan.split("\n\n") if "reservations.parquet" in block][0]
    assert "In(branch_id, [1,2])" in scan
    assert "GreaterThanOrEqual(created_at,2025-12-01T00:00)" in scan
    assert "LessThan(created_at,2026-12-02T00:00)" in scan
    assert "ReadSchema: struct<branch_id:bigint,casket_id:bigint,price_advance" in scan
    assert "notes" not in scan


def test_period_report_aggregates_before_the_item_join(spark, mid_dir):
    optimized = optimized_of(reports.revenue_by_branch_category(spark, mid_dir))
    join_at = optimized.find("Join")
    first_agg = optimized.rfind("Aggregate")
    assert join_at != -1 and first_agg > join_at


def test_branch_feeds_limit_before_shuffle(spark, mid_dir):
    plan = plan_of(listings.branch_recent_reservations(spark, mid_dir))
    assert "WindowGroupLimit" in plan


def test_recent_audit_is_a_top_k(spark, mid_dir):
    plan = plan_of(listings.recent_audit(spark, mid_dir))
    assert "TakeOrderedAndProject" in plan
