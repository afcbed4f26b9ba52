"""Listing jobs over a folder of stored tables, with the scheduled parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlour.operators import listings as L
from parlour.plans.config import (
    BRANCH_2_ADMIN, CATALOG_SEARCH, MEMORIAL_SEARCH, RESERVATION_SEARCH, SUPERADMIN,
)
from parlour.sources.tables import Tables


def catalog_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.catalog_search(Tables(spark, tables_dir)["caskets"], **CATALOG_SEARCH)


def reservation_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.reservation_search(Tables(spark, tables_dir)["reservations"], SUPERADMIN,
                                **RESERVATION_SEARCH)


def memorial_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.memorial_search(Tables(spark, tables_dir)["memorials"], **MEMORIAL_SEARCH)


def scoped_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard rows of a superadmin (branches 1 and 2)."""
    return L.scoped_reservations(Tables(spark, tables_dir)["reservations"], SUPERADMIN)


def scoped_reservations_branch_admin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard rows of the admin of branch 2."""
    return L.scoped_reservations(Tables(spark, tables_dir)["reservations"], BRANCH_2_ADMIN)


def client_profiles_for_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.client_profiles_for_bookings(Tables(spark, tables_dir))


def client_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.client_history(Tables(spark, tables_dir))


def casket_inclusion_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.casket_inclusion_list(Tables(spark, tables_dir), branch=1)


def branch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.branch_list(Tables(spark, tables_dir))


def inventory_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.inventory_listing(Tables(spark, tables_dir), SUPERADMIN)


def catalog_with_inclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.catalog_with_inclusions(Tables(spark, tables_dir), branch=1)


def message_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.message_thread(Tables(spark, tables_dir), SUPERADMIN, branch=2)


def staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.staff_directory(Tables(spark, tables_dir), SUPERADMIN)


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.resolve_accounts(L.login_identifiers(t["audit_log"]), t)


def recent_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of the admin of branch 2."""
    return L.recent_audit(Tables(spark, tables_dir)["audit_log"], BRANCH_2_ADMIN, k=50)


def branch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.branch_audit(Tables(spark, tables_dir)["audit_log"], (1, 2), k=30)


def branch_recent_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.branch_recent_reservations(Tables(spark, tables_dir)["reservations"], (1, 2), k=20)


def photo_moderation_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All memorial photos with their page's name and branch, newest first."""
    t = Tables(spark, tables_dir)
    return L.photo_moderation_feed(t["memorial_photos"], t["memorials"])
