"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from parlour.__main__ import find_job
from parlour.plans import changes, reports


def test_finds_jobs_in_every_plan_module():
    assert find_job("revenue_by_branch_category") is reports.revenue_by_branch_category
    assert find_job("booking_intake") is changes.booking_intake
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job(spark, small_dir):
    rows = find_job("branch_list")(spark, small_dir).collect()
    assert [r.id for r in rows] == [1, 2]
