"""Columns that some part files of a table lack.

A table's own schema comes from one of its files. Another file without one of
the columns reads as nulls there, which nothing tells from stored nulls. So the
table is read with a value for lacking columns that no stored row holds, and
searched for it. That value sorts before all others: the statistics in a file's
footer rule out its row groups, unless it does lack the column.

Booleans and arrays have no such value. They are counted twice, once with a
value for lacking columns and once without; the counts differ if a file lacks one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per type: the smallest value, as text.
LOWEST = {
    T.LongType: "-9223372036854775808",
    T.IntegerType: "-2147483648",
    T.ShortType: "-32768",
    T.DoubleType: "-1.7976931348623157E308",
    T.StringType: "\x01",
    T.DateType: "0001-01-01",
    T.TimestampType: "0001-01-01 00:00:00",
    T.TimestampNTZType: "0001-01-01 00:00:00",
}


def _lowest(kind: T.DataType) -> str | None:
    if isinstance(kind, T.DecimalType):
        return "-" + "9" * (kind.precision - kind.scale) + "." + "9" * kind.scale
    return LOWEST.get(type(kind))


def _filled(field: T.StructField) -> T.StructField:
    """The column with a value for files that lack it."""
    kind, lowest = field.dataType, _lowest(field.dataType)
    value = "true" if isinstance(kind, T.BooleanType) else "array()"
    if lowest is not None:
        value = f"CAST('{lowest}' AS {kind.simpleString()})"
    return T.StructField(field.name, kind, True, {"EXISTS_DEFAULT": value})


def lacking_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` (``column_name``) that at least one part file
    with rows under ``path`` lacks."""
    marked = [f for f in schema.fields if _lowest(f.dataType) is not None]
    counted = [f for f in schema.fields if _lowest(f.dataType) is None]

    def is_mark(field: T.StructField) -> Column:
        return F.col(field.name) == F.lit(_lowest(field.dataType)).cast(field.dataType)

    found = spark.read.schema(T.StructType([_filled(f) for f in marked])).parquet(path) \
        .filter(reduce(or_, map(is_mark, marked), F.lit(False))) \
        .select(F.explode(F.array_compact(F.array(
            *[F.when(is_mark(f), F.lit(f.name)) for f in marked],
            F.lit(None).cast("string")))).alias("column_name")).distinct()
    if not counted:
        return found

    def counts(fields: list[T.StructField]) -> DataFrame:
        rows = spark.read.schema(T.StructType(fields)).parquet(path)
        return rows.agg(*[F.count(f.name).alias(f.name) for f in fields]).select(F.explode(F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n"))
              for f in fields])).alias("c")).select("c.*")

    differ = counts([_filled(f) for f in counted]).exceptAll(counts(counted))
    return found.unionByName(differ.select("column_name"))
