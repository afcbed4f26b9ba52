"""Report jobs over a folder of stored tables, with the scheduled parameters.

Each job takes a session and the folder holding the tables and returns the
report DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlour.operators import reports as R
from parlour.plans.config import AS_OF, SUPERADMIN
from parlour.sources.tables import Tables


def revenue_by_branch_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_branch_category(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def monthly_revenue_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_revenue_by_branch(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def stock_by_branch_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_by_branch_category(Tables(spark, tables_dir), SUPERADMIN)


def dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_counts(Tables(spark, tables_dir), SUPERADMIN)


def verified_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.verified_revenue(Tables(spark, tables_dir), SUPERADMIN)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_trend(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def stock_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_by_status(Tables(spark, tables_dir), SUPERADMIN)


def stock_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_by_category(Tables(spark, tables_dir), SUPERADMIN)


def branch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.branch_summary(Tables(spark, tables_dir), SUPERADMIN)


def monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_collections(Tables(spark, tables_dir), AS_OF, SUPERADMIN)


def count_by_service_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by_service_type(Tables(spark, tables_dir), SUPERADMIN)


def count_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by_payment_method(Tables(spark, tables_dir), SUPERADMIN)


def count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by_status(Tables(spark, tables_dir), SUPERADMIN)


def reservation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reservation_totals(Tables(spark, tables_dir), SUPERADMIN)


def branch_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.branch_revenue_ranking(Tables(spark, tables_dir), SUPERADMIN)


def branch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.branch_stats(Tables(spark, tables_dir), branches=(1, 2))


def unread_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unread_count(Tables(spark, tables_dir))
