"""Branch-scoped reports: headline counts, revenue, collections and stock.

Every report aggregates the fact table *before* it meets a dimension, so
the join sees one row per group instead of one per booking, and Spark's
partial (map-side) aggregation absorbs hot keys such as a best-selling item.
Branches are a bounded dimension (one row per business location) and are
broadcast behind a size check.

"Revenue" has three meanings and they are kept apart: payment-verified
bookings (``verified_revenue``, ``branch_summary``), confirmed or completed
bookings (``branch_stats``) and every booking (all other reports).

``t`` is a mapping from table name to DataFrame (see ``sources.tables``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlour.functions.plan import small
from parlour.functions.scope import SUPERADMIN, Scope
from parlour.functions.text import fold
from parlour.functions.values import (
    category_rank, date_between, month_key, month_label, months_before, on_or_after,
    year_before, zero, zero_money,
)
from parlour.sources.schemas import CATEGORY_ORDER

Tables = Mapping[str, DataFrame]

MONEY_SUM = "decimal(22,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _branch_names(t: Tables) -> DataFrame:
    return small(t["branches"].select(F.col("id").alias("branch_id"),
                                      F.col("name").alias("branch_name")))


def report_branches(scope: Scope, branch: int | None = None) -> tuple[int, ...]:
    """Branches a period report covers: a superadmin may pick one operating
    branch, and any other choice falls back to all operating branches."""
    if scope.is_superadmin:
        if branch is not None and branch in scope.operating:
            return (branch,)
        return tuple(scope.operating)
    return scope.branches()


def _in_branches(branches: Sequence[int], column: str = "branch_id") -> F.Column:
    if not branches:
        return F.lit(False)
    # A row filter: a null branch fails it, and the plain IN reaches the scan.
    return F.col(column).isin(*branches)


def report_dates(as_of: dt.datetime, date_from: dt.date | None = None,
                 date_to: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Period report dates; each defaults on its own, to a year ago and today."""
    today = as_of.date()
    return (date_from or year_before(today), date_to or today)


def one_row(*frames: DataFrame) -> DataFrame:
    """Side by side columns of several one-row aggregates, as one row.

    The rows are stacked (each frame fills only its own columns) and folded
    with one global aggregate, so no join is needed.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = [c for frame in frames for c in frame.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


# ---- dashboard ------------------------------------------------------------------

def dashboard_counts(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """One row of headline counts; a superadmin's staff count includes branchless staff."""
    caskets = t["caskets"].filter(scope.filter()).agg(
        F.count(F.lit(1)).alias("totalCaskets"),
        zero(F.sum("stock").cast("bigint")).alias("totalStock"))
    bookings = t["reservations"].filter(scope.filter()).agg(
        F.count(F.lit(1)).alias("totalReservations"),
        F.count_if(F.col("status") == "pending").alias("pendingReservations"))
    memorials = t["memorials"].filter(scope.filter()).agg(
        F.count(F.lit(1)).alias("totalMemorials"))
    staff = t["staff_accounts"].filter(scope.filter(policy="operating_or_null")).agg(
        F.count(F.lit(1)).alias("totalUsers"))
    return one_row(caskets, bookings, memorials, staff)


def verified_revenue(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Sums over payment-verified bookings, whatever their booking status."""
    rows = t["reservations"].filter(scope.filter() & (F.col("payment_status") == "verified"))
    return rows.agg(
        zero_money(F.sum("price_total")).alias("totalRevenue"),
        zero_money(F.sum("price_advance")).alias("totalCollected"),
        zero_money(F.sum("price_balance")).alias("totalOutstanding"))


def monthly_trend(t: Tables, as_of: dt.datetime, scope: Scope = SUPERADMIN) -> DataFrame:
    """Bookings and revenue per month since six months before ``as_of``, labelled 'Sep 2024'."""
    rows = t["reservations"].filter(
        scope.filter() & on_or_after("created_at", months_before(as_of, 6)))
    out = rows.groupBy(month_key("created_at").alias("_key")).agg(
        month_label(F.min("created_at")).alias("month"),
        F.count(F.lit(1)).alias("count"),
        _money_sum("price_total").alias("revenue"))
    return out.orderBy("_key").select("month", "count", "revenue")


def stock_by_status(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Item rows and stock per stored status."""
    return t["caskets"].filter(scope.filter()).groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        zero(F.sum("stock").cast("bigint")).alias("totalStock"))


def stock_by_category(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Item rows, stock and plain mean price per category, wood first."""
    rows = t["caskets"].filter(scope.filter() & F.col("category").isin(*CATEGORY_ORDER))
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("casket_types"),
        zero(F.sum("stock").cast("bigint")).alias("total_stock"),
        F.avg("price").cast("decimal(16,6)").alias("avg_price"))
    return out.orderBy(category_rank()).select("category", "casket_types", "total_stock",
                                               "avg_price")


def branch_summary(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Per operating branch, eight measures; empty for anyone but a superadmin."""
    branches = t["branches"].filter(
        _in_branches(scope.operating if scope.is_superadmin else (), "id"))
    inside = _in_branches(scope.operating)
    bookings = t["reservations"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.sum(F.when(F.col("payment_status") == "verified", F.col("price_total")))
        .alias("revenue"))
    items = t["caskets"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("caskets"),
        F.sum("stock").cast("bigint").alias("totalStock"),
        F.count_if(F.col("category") == "wood").alias("wood_count"),
        F.count_if(F.col("category") == "metal").alias("metal_count"))
    pages = t["memorials"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("memorials"))
    out = (branches.select("id", "name", "status")
           .join(bookings, F.col("id") == bookings.branch_id, "left").drop("branch_id")
           .join(items, F.col("id") == items.branch_id, "left").drop("branch_id")
           .join(pages, F.col("id") == pages.branch_id, "left").drop("branch_id"))
    return out.select(
        "id", "name", "status",
        zero(F.col("reservations")).alias("reservations"),
        zero(F.col("pending")).alias("pending"),
        zero(F.col("caskets")).alias("caskets"),
        zero(F.col("totalStock")).alias("totalStock"),
        zero(F.col("memorials")).alias("memorials"),
        zero_money(F.col("revenue")).alias("revenue"),
        zero(F.col("wood_count")).alias("wood_count"),
        zero(F.col("metal_count")).alias("metal_count"),
    ).orderBy("id")


# ---- period report ----------------------------------------------------------------

def revenue_by_branch_category(t: Tables, as_of: dt.datetime, scope: Scope = SUPERADMIN,
                               date_from: dt.date | None = None,
                               date_to: dt.date | None = None,
                               branch: int | None = None) -> DataFrame:
    """Bookings, revenue and collections per (branch, category) over a date range.

    The booking's own branch counts. Bookings without an existing wood or
    metal item drop out (the category filter makes the item join inner).
    """
    start, end = report_dates(as_of, date_from, date_to)
    branches = report_branches(scope, branch)
    rows = t["reservations"].filter(
        _in_branches(branches) & date_between("created_at", start, end)
        & F.col("casket_id").isNotNull())
    # One row per (branch, item) before the item join.
    per_item = rows.groupBy("branch_id", "casket_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price_total").alias("revenue"),
        F.sum("price_advance").alias("collected"))
    items = t["caskets"].filter(F.col("category").isin(*CATEGORY_ORDER)) \
        .select(F.col("id").alias("casket_id"), "category")
    joined = per_item.join(small(items), "casket_id").join(_branch_names(t), "branch_id")
    out = joined.groupBy("branch_id", "branch_name", "category").agg(
        F.sum("n").alias("total_reservations"),
        _money_sum("revenue").alias("revenue"),
        _money_sum("collected").alias("collected"))
    return out.orderBy("branch_id", category_rank()).select(
        "branch_name", "branch_id", "category", "total_reservations", "revenue", "collected")


def monthly_revenue_by_branch(t: Tables, as_of: dt.datetime, scope: Scope = SUPERADMIN,
                              date_from: dt.date | None = None,
                              date_to: dt.date | None = None,
                              branch: int | None = None) -> DataFrame:
    """Bookings and revenue per (month, branch), with or without an item."""
    start, end = report_dates(as_of, date_from, date_to)
    rows = t["reservations"].filter(
        _in_branches(report_branches(scope, branch)) & date_between("created_at", start, end))
    per_month = rows.groupBy(month_key("created_at").alias("month"), "branch_id").agg(
        F.count(F.lit(1)).alias("count"),
        _money_sum("price_total").alias("revenue"))
    out = per_month.join(_branch_names(t), "branch_id")
    return out.orderBy("month", "branch_id").select(
        "month", "branch_name", "branch_id", "count", "revenue")


def stock_by_branch_category(t: Tables, scope: Scope = SUPERADMIN,
                             branch: int | None = None) -> DataFrame:
    """Item rows, stock and price range per (branch, category); no date filter."""
    rows = t["caskets"].filter(_in_branches(report_branches(scope, branch))
                               & F.col("category").isin(*CATEGORY_ORDER))
    per_group = rows.groupBy("branch_id", "category").agg(
        F.count(F.lit(1)).alias("casket_types"),
        zero(F.sum("stock").cast("bigint")).alias("total_stock"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    out = per_group.join(_branch_names(t), "branch_id")
    return out.orderBy("branch_id", category_rank()).select(
        "branch_name", "branch_id", "category", "casket_types", "total_stock",
        "min_price", "max_price")


# ---- analytics --------------------------------------------------------------------

def monthly_collections(t: Tables, as_of: dt.datetime, scope: Scope = SUPERADMIN) -> DataFrame:
    """Bookings, revenue and collections per month over the last six months."""
    rows = t["reservations"].filter(
        scope.filter(policy="all") & on_or_after("created_at", months_before(as_of, 6)))
    out = rows.groupBy(month_key("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("count"),
        _money_sum("price_total").alias("revenue"),
        _money_sum("price_advance").alias("collected"))
    return out.orderBy("month")


def count_by_folded(t: Tables, column: str, scope: Scope = SUPERADMIN) -> DataFrame:
    """Bookings per value of a free-text column, variants folded into one group.

    A group is labelled by its smallest original spelling; null is a group.
    """
    rows = t["reservations"].filter(scope.filter(policy="all"))
    out = rows.groupBy(fold(column).alias("_key")).agg(
        F.min(column).alias(column), F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), F.asc_nulls_last(column)).select(column, "count")


def count_by_service_type(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    return count_by_folded(t, "service_type", scope)


def count_by_payment_method(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    return count_by_folded(t, "payment_method", scope)


def count_by_status(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    return t["reservations"].filter(scope.filter(policy="all")).groupBy("status").agg(
        F.count(F.lit(1)).alias("count"))


def reservation_totals(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """One row over every booking of every status; stored balances are summed."""
    return t["reservations"].filter(scope.filter(policy="all")).agg(
        zero_money(F.sum("price_total")).alias("total_revenue"),
        zero_money(F.sum("price_advance")).alias("total_collected"),
        zero_money(F.sum("price_balance")).alias("total_outstanding"),
        F.count(F.lit(1)).alias("total_reservations"))


def branch_revenue_ranking(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Every branch, idle ones at zero, by revenue; empty unless superadmin."""
    per_branch = t["reservations"].filter(F.col("branch_id").isNotNull()) \
        .groupBy("branch_id").agg(
            F.count(F.lit(1)).alias("reservations"),
            F.sum("price_total").alias("revenue"),
            F.sum("price_advance").alias("collected"))
    branches = t["branches"].filter(F.lit(scope.is_superadmin)).select(
        F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    out = branches.join(per_branch, "branch_id", "left").select(
        "branch_name", "branch_id",
        zero(F.col("reservations")).alias("reservations"),
        zero_money(F.col("revenue")).alias("revenue"),
        zero_money(F.col("collected")).alias("collected"))
    return out.orderBy(F.desc("revenue"), "branch_id")


def branch_stats(t: Tables, branches: Sequence[int] = (1, 2),
                 operating: Sequence[int] = (1, 2)) -> DataFrame:
    """Per requested operating branch: items, bookings, pending, memorials,
    staff and revenue of confirmed or completed bookings (paid or not)."""
    wanted = [b for b in dict.fromkeys(branches) if b in operating]
    spark = t["reservations"].sparkSession
    requested = spark.createDataFrame([(b,) for b in wanted], "branch_id bigint")
    inside = _in_branches(wanted)
    items = t["caskets"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("totalCaskets"))
    bookings = t["reservations"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("totalReservations"),
        F.count_if(F.col("status") == "pending").alias("pendingReservations"),
        F.sum(F.when(F.col("status").isin("confirmed", "completed"), F.col("price_total")))
        .alias("totalRevenue"))
    pages = t["memorials"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("totalMemorials"))
    staff = t["staff_accounts"].filter(inside).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("totalUsers"))
    out = requested
    for frame in (items, bookings, pages, staff):
        out = out.join(frame, "branch_id", "left")
    return out.select(
        "branch_id",
        zero(F.col("totalCaskets")).alias("totalCaskets"),
        zero(F.col("totalReservations")).alias("totalReservations"),
        zero(F.col("pendingReservations")).alias("pendingReservations"),
        zero(F.col("totalMemorials")).alias("totalMemorials"),
        zero(F.col("totalUsers")).alias("totalUsers"),
        zero_money(F.col("totalRevenue")).alias("totalRevenue"),
    ).orderBy("branch_id")


def unread_count(t: Tables) -> DataFrame:
    """Unread messages from the other side: head office reads what admins
    sent (any branch), a branch admin reads what head office sent to it."""
    messages = t["inventory_messages"].filter(F.col("status") == "unread")
    head_office = messages.agg(
        F.count_if(F.col("sender_role") == "admin").alias("unread")).select(
        F.lit("superadmin").alias("viewer"), F.lit(None).cast("bigint").alias("branch_id"),
        "unread")
    to_branch = messages.filter(F.col("sender_role") == "superadmin") \
        .groupBy("branch_id").agg(F.count(F.lit(1)).alias("unread"))
    admins = t["branches"].select(F.col("id").alias("branch_id")) \
        .join(to_branch, "branch_id", "left") \
        .select(F.lit("admin").alias("viewer"), "branch_id", zero(F.col("unread")).alias("unread"))
    return head_office.unionByName(admins)


def candle_totals(memorials: DataFrame, candle_events: DataFrame) -> DataFrame:
    """Stored counter plus one per distinct candle event; unknown memorials ignored.

    Events are de-duplicated on (memorial, event) first, which spreads a
    popular memorial's events over many partitions, then counted per
    memorial with a partial aggregate.
    """
    lit = candle_events.select("memorial_id", "event_id").distinct() \
        .groupBy("memorial_id").agg(F.count(F.lit(1)).alias("lit"))
    return memorials.select(F.col("id").alias("memorial_id"), "candles") \
        .join(lit, "memorial_id", "left") \
        .select("memorial_id",
                (F.col("candles").cast("bigint") + F.coalesce(F.col("lit"), F.lit(0)))
                .alias("candles"))
