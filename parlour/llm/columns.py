"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.session import new_run_dir

WHITE_SPACE = r"[\x09-\x0D\x20]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often
    ``body`` names it, also from inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """The non-empty strings between separators; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def total(items: Column, value: Callable[[Column], Column]) -> Column:
    """Sum of ``value`` over an array, as a long."""
    return F.aggregate(items, F.lit(0).cast("long"),
                       lambda acc, x: acc + value(x).cast("long"))


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written under the shared work folder and read back, so later
    steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = new_run_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
