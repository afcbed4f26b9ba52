"""Parameters of the scheduled jobs.

Operators never read the wall clock: every job runs "as of" an explicit
instant. The scheduled configuration reports as of the close of the latest
booking month, 1 December 2026 00:00; period reports then default to the
year before that day, and the head-office and branch read receipts below
are the ones the message jobs apply.
"""

from __future__ import annotations

import datetime as dt

from parlour.functions.scope import Scope

AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0)

# Where the second of two successive refreshes takes over.
SECOND_NIGHT = dt.datetime(2022, 4, 1, 0, 0, 0)

SUPERADMIN = Scope("superadmin", None)
BRANCH_2_ADMIN = Scope("admin", 2)

# Catalog search form.
CATALOG_SEARCH = dict(branch=1, category="wood", status=None, term="narra", sort="price-asc")
# Booking search form.
RESERVATION_SEARCH = dict(status="confirmed", term="peña")
# Memorial search form.
MEMORIAL_SEARCH = dict(branch=1, term="ana")

# Read receipts: (side, branch or None for all branches, instant).
READ_RECEIPTS = [
    ("superadmin", None, dt.datetime(2026, 6, 1, 0, 0, 0)),
    ("admin", 2, dt.datetime(2026, 9, 1, 0, 0, 0)),
]
