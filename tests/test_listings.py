"""Listings against their reference SQL on the mid-size and odd tables."""

from __future__ import annotations

import pytest

from parlour.operators import listings_sql
from parlour.plans import listings
from tests.oracle import assert_same_rows, duck

CASES = [
    ("catalog_search", True),
    ("reservation_search", True),
    ("memorial_search", True),
    ("scoped_reservations", False),
    ("scoped_reservations_branch_admin", False),
    ("client_profiles_for_bookings", False),
    ("client_history", True),
    ("casket_inclusion_list", True),
    ("branch_list", True),
    ("inventory_listing", True),
    ("catalog_with_inclusions", True),
    ("photo_moderation_feed", True),
    ("message_thread", True),
    ("staff_directory", True),
    ("resolve_accounts", False),
    ("recent_audit", True),
    ("branch_audit", True),
    ("branch_recent_reservations", True),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_listing_matches_sql(spark, request, name, ordered, scale):
    tables_dir = request.getfixturevalue(scale)
    df = getattr(listings, name)(spark, tables_dir)
    sql = getattr(listings_sql, name.upper() + "_SQL")
    assert_same_rows(df, duck(tables_dir), sql, ordered=ordered)
