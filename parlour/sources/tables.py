"""Typed reads of the business tables.

``read_table`` checks the file's own schema against the declared one before
reading, so a missing or retyped column fails the load instead of turning
into nulls or a silently widened type; extra columns in the file are not
read. The check reads one Parquet footer; ``check_parts`` covers all files of
a table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlour.sources.part_files import lacking_columns
from parlour.sources.schemas import ALL_TABLES, DERIVED_SCHEMAS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def declared_schema(name: str) -> T.StructType:
    if name in SCHEMAS:
        return SCHEMAS[name]
    return DERIVED_SCHEMAS[name]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"{field.name} is missing")
        elif by_name[field.name] != field.dataType:
            problems.append(f"{field.name} is {by_name[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def check_parts(spark: SparkSession, location: str, names: Iterable[str]) -> None:
    """Raise SchemaMismatch if any part file of the tables lacks a declared column."""
    found = [lacking_columns(spark, table_path(location, name), declared_schema(name))
             .select(F.lit(name).alias("table_name"), "column_name") for name in names]
    problems = sorted(reduce(DataFrame.unionByName, found).collect()) if found else []
    if problems:
        raise SchemaMismatch("missing from a part file: " + ", ".join(
            f"{r['table_name']}.{r['column_name']}" for r in problems))


def read_table(spark: SparkSession, location: str, name: str, check: bool = True) -> DataFrame:
    """Read one table from ``location`` with its declared schema."""
    path = table_path(location, name)
    schema = declared_schema(name)
    if check:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


class Tables(Mapping):
    """The business tables of one location, read lazily and at most once.

    ``overrides`` replaces stored tables by DataFrames (for example the
    tables of a newer snapshot), so a job can run over changed data.
    """

    def __init__(self, spark: SparkSession, location: str,
                 overrides: Mapping[str, DataFrame] | None = None, check: bool = True):
        self.spark = spark
        self.location = location
        self.check = check
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.location, name, self.check)
        return self._frames[name]

    def __contains__(self, name) -> bool:
        return name in self._frames or name in ALL_TABLES

    def __iter__(self):
        return iter(ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, merged, self.check)


def table_load_check(spark: SparkSession, location: str,
                     names: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Load every table with its declared schema and count its rows.

    Fails with SchemaMismatch on a mistyped column and on one that is missing
    from any part file. The counts are one aggregate per table, combined into
    one result.
    """
    names = list(names)
    frames = []
    for name in names:
        df = read_table(spark, location, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    check_parts(spark, location, names)
    return reduce(DataFrame.unionByName, frames)
