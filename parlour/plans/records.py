"""Jobs on single records: lookups, memorial pages and requested deletions.

A deletion writes every table it changes as one new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlour.operators import records as R
from parlour.sources.snapshot import Snapshot
from parlour.sources.tables import Tables


def record_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record that each staff request names, as far as its sender may see it."""
    return R.record_lookup(Tables(spark, tables_dir))


def memorial_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every memorial page as one document."""
    return R.memorial_pages(Tables(spark, tables_dir))


def _deletion(spark: SparkSession, tables_dir: str, name: str, delete) -> DataFrame:
    deleted, tables = delete(Tables(spark, tables_dir))
    snap = Snapshot(spark, tables_dir)
    for table, rows in tables.items():
        snap.replace(table, rows)
    result = snap.output(name, deleted)
    snap.commit()
    return result


def booking_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete bookings on request and unlink the registry records that named them."""
    return _deletion(spark, tables_dir, "booking_deletion", R.booking_deletion)


def memorial_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete memorial pages on request and list the image files this frees."""
    return _deletion(spark, tables_dir, "memorial_deletion", R.memorial_deletion)
