"""Copy the live business tables from the source database into cluster tables.

Each table is read over JDBC in parallel slices of its integer primary key
(``partitionColumn`` = id, bounds read from the database first), cast to
its declared schema and written as Parquet into one snapshot, committed
only when every table has been copied. Zoneless datetimes stay zoneless
(``preferTimestampNTZ``). The source database's own table names differ for
two tables (``SOURCE_NAMES``).

This needs a reachable database and its JDBC driver on the classpath; it
is not exercised by the test suite.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.sources.schemas import BUSINESS_TABLES, SCHEMAS
from parlour.sources.snapshot import Snapshot

# Business table -> table name in the source database.
SOURCE_NAMES = {"staff_accounts": "users", "client_accounts": "clients"}

ROWS_PER_SLICE = 1_000_000


def _bounds(spark: SparkSession, url: str, source: str, props: Mapping[str, str]):
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi, COUNT(*) AS n FROM {source}) AS b"
    row = spark.read.jdbc(url, query, properties=dict(props)).first()
    return row["lo"], row["hi"], row["n"]


def read_source_table(spark: SparkSession, url: str, name: str,
                      props: Mapping[str, str]) -> DataFrame:
    """One business table from the database, sliced on id, in its declared schema."""
    source = SOURCE_NAMES.get(name, name)
    options = {**props, "preferTimestampNTZ": "true", "fetchsize": "10000"}
    lo, hi, n = _bounds(spark, url, source, options)
    if lo is None:
        df = spark.read.jdbc(url, source, properties=options)
    else:
        slices = max(1, min(10_000, -(-int(n) // ROWS_PER_SLICE)))
        df = spark.read.jdbc(url, source, column="id", lowerBound=int(lo),
                             upperBound=int(hi) + 1, numPartitions=slices, properties=options)
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def database_import(spark: SparkSession, url: str, properties: Mapping[str, str],
                    target_location: str, tables: Iterable[str] = BUSINESS_TABLES) -> DataFrame:
    """Copy ``tables``; returns (table_name, row_count) of what was written."""
    snap = Snapshot(spark, target_location)
    counts = []
    for name in tables:
        path = snap.replace(name, read_source_table(spark, url, name, properties))
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    snap.commit()
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out
