"""Report documents: several reports bundled into one nested row.

A document is one row whose columns are the headline figures and, per
section, the section's rows as an ordered array of structs. Every section
is an aggregate with a handful of groups (months, statuses, categories,
branches), so gathering a section into one array is bounded by the
report's design, not by the data. Sections are stacked and folded into the
single row by one global aggregate, without joins. ``to_json`` of the row
gives the document as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.functions.scope import Scope
from parlour.operators import reports as R
from parlour.plans.config import AS_OF, SUPERADMIN
from parlour.sources.tables import Tables


def section(df: DataFrame, name: str, order: list[Column] | None = None) -> DataFrame:
    """One-row frame holding ``df``'s rows as an array, in ``order``."""
    fields = [F.col(c) for c in df.columns]
    if not order:
        return df.agg(F.collect_list(F.struct(*fields)).alias(name))
    keyed = df.select(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)]).alias("_k"),
                      F.struct(*fields).alias("_v"))
    gathered = keyed.agg(F.sort_array(F.collect_list(F.struct("_k", "_v"))).alias("_s"))
    return gathered.select(F.transform("_s", lambda e: e["_v"]).alias(name))


def document(*parts: DataFrame) -> DataFrame:
    """Fold one-row parts into one row (each part fills only its own columns)."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = [c for part in parts for c in part.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def dashboard_document_of(t: Tables, as_of: dt.datetime, scope: Scope) -> DataFrame:
    month_start = F.to_date(F.concat(F.lit("01 "), F.col("month")), "dd MMM yyyy")
    return document(
        R.dashboard_counts(t, scope),
        R.verified_revenue(t, scope),
        section(R.monthly_trend(t, as_of, scope), "monthly", [month_start]),
        section(R.stock_by_status(t, scope), "inventory", [F.col("status")]),
        section(R.stock_by_category(t, scope), "byCategory",
                [F.array_position(F.array(F.lit("wood"), F.lit("metal")), F.col("category"))]),
        section(R.branch_summary(t, scope), "branchSummary", [F.col("id")]),
    )


def period_report_document_of(t: Tables, as_of: dt.datetime, scope: Scope,
                              date_from: dt.date | None = None, date_to: dt.date | None = None,
                              branch: int | None = None) -> DataFrame:
    start, end = R.report_dates(as_of, date_from, date_to)
    spark = t["branches"].sparkSession
    rank = F.array_position(F.array(F.lit("wood"), F.lit("metal")), F.col("category"))
    header = spark.range(1).select(
        F.lit(start).alias("dateFrom"), F.lit(end).alias("dateTo"),
        F.array(*[F.lit(b).cast("bigint") for b in R.report_branches(scope, branch)])
        .alias("branches"))
    return document(
        section(R.revenue_by_branch_category(t, as_of, scope, start, end, branch), "byCatBranch",
                [F.col("branch_id"), rank]),
        section(R.monthly_revenue_by_branch(t, as_of, scope, start, end, branch),
                "monthlyPerBranch", [F.col("month"), F.col("branch_id")]),
        section(R.stock_by_branch_category(t, scope, branch), "stockSummary",
                [F.col("branch_id"), rank]),
        header,
    )


def analytics_document_of(t: Tables, as_of: dt.datetime, scope: Scope) -> DataFrame:
    return document(
        section(R.monthly_collections(t, as_of, scope), "monthly", [F.col("month")]),
        section(R.count_by_service_type(t, scope), "byServiceType",
                [-F.col("count"), F.col("service_type")]),
        section(R.count_by_payment_method(t, scope), "byPaymentMethod",
                [-F.col("count"), F.col("payment_method")]),
        section(R.count_by_status(t, scope), "byStatus", [F.col("status")]),
        R.reservation_totals(t, scope),
        section(R.branch_revenue_ranking(t, scope), "branchRanking",
                [-F.col("revenue"), F.col("branch_id")]),
    )


def dashboard_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_document_of(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def period_report_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_report_document_of(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def analytics_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics_document_of(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def as_json(doc: DataFrame) -> DataFrame:
    """The document row as one JSON text column ``document``."""
    return doc.select(F.to_json(F.struct(*[F.col(c) for c in doc.columns])).alias("document"))
