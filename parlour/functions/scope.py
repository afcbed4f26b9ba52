"""Who is looking: the viewer's role and branch decide which rows count.

Anyone but a superadmin sees their own branch, and nothing without one.
What a superadmin sees depends on the report:

* ``operating``          only the operating branches (dashboards, reports)
* ``operating_or_null``  the operating branches and branchless rows (staff counts)
* ``all``                every row, any branch or none (analytics, feeds)

This is a row filter for reports, not a security boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERATING_BRANCHES = (1, 2)


@dataclass(frozen=True)
class Scope:
    role: str = "superadmin"
    branch_id: int | None = None
    operating: tuple[int, ...] = OPERATING_BRANCHES

    @property
    def is_superadmin(self) -> bool:
        return self.role == "superadmin"

    def branches(self) -> tuple[int, ...]:
        """Branches whose rows the viewer's dashboards count."""
        if self.is_superadmin:
            return tuple(self.operating)
        return () if self.branch_id is None else (self.branch_id,)

    def filter(self, column: str = "branch_id", policy: str = "operating") -> Column:
        """Row filter for ``column`` under ``policy`` (see module docstring).

        Meant for ``filter``: a null branch fails the comparison, and the
        plain comparison is pushed down to the Parquet scan.
        """
        col = F.col(column)
        if not self.is_superadmin:
            if self.branch_id is None:
                return F.lit(False)
            return col == F.lit(self.branch_id)
        if policy == "all":
            return F.lit(True)
        within = col.isin(*self.operating)
        if policy == "operating_or_null":
            return within | col.isNull()
        if policy == "operating":
            return within
        raise ValueError(f"unknown scope policy {policy!r}")


SUPERADMIN = Scope("superadmin", None)
