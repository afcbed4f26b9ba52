"""Plan helpers: size-checked broadcasts, id assignment and lineage cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, by the optimizer's size estimate, that is shipped whole to
# every task instead of being shuffled.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes), or None."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size.toString() if hasattr(size, "toString") else size)
    except Exception:
        return None


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only when its estimated size is under ``limit``.

    Larger or unknown sides are left to the planner and to adaptive
    execution, which shuffle them (and split skewed partitions).
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def _sum_before(keys: list[str], order: str) -> Column:
    """Sum of ``_n`` over the rows that come earlier in their group."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(earlier), F.lit(0))


def rank_within(df: DataFrame, keys: list[str], order_col: str, rank_col: str = "_pos",
                width: int = 1 << 20) -> DataFrame:
    """Number rows 1, 2, ... within each ``keys`` group in ``order_col`` order.

    ``order_col`` must be a long, unique within a group. Each group is split
    into ranges of ``width`` order values: a range is numbered by a window
    partitioned on (keys, range), so no task holds more than ``width`` rows
    of one group however large the group is, and then offset by the row
    counts of the group's earlier ranges. These are added up in two levels,
    within bundles of ``width`` neighbouring ranges and over the bundles, so
    sparse order values, with a range for almost every row, meet in no task.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(width)))
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_bundle", F.floor(F.col("_range") / F.lit(width)))
    bundles = counts.groupBy(*keys, "_bundle").agg(F.sum("_n").alias("_n")) \
        .select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_bundle").alias("_b"),
                _sum_before(keys, "_bundle").alias("_earlier"))
    same = [F.col(k) == F.col(f"_b_{k}") for k in keys] + [F.col("_bundle") == F.col("_b")]
    offsets = counts.withColumn("_within", _sum_before([*keys, "_bundle"], "_range")) \
        .join(bundles, same).select(
            *keys, "_range", (F.col("_earlier") + F.col("_within")).alias("_before"))
    numbered = ranged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order_col)))
    joined = numbered.join(small(offsets) if not keys else offsets, [*keys, "_range"])
    return joined.withColumn(rank_col, F.col("_before") + F.col("_rank")) \
        .drop("_range", "_rank", "_before")


def assign_ids(df: DataFrame, order_col: str, start: DataFrame | int,
               id_col: str = "id", width: int = 1 << 20) -> DataFrame:
    """Give each row a distinct id above ``start``, increasing with ``order_col``.

    ``order_col`` must be a unique long; numbering is ``rank_within`` with no
    group key. ``start`` is a number or a one-row DataFrame whose first
    column holds the largest id in use (read as a scalar subquery).
    """
    if isinstance(start, int):
        base = F.lit(start).cast("long")
    else:
        base = start.select(F.col(start.columns[0]).cast("long")).scalar()
    ranked = rank_within(df, [], order_col, "_pos", width)
    return ranked.withColumn(id_col, base + F.col("_pos")).drop("_pos")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing a key are copies of each other
    (a redelivered request). One aggregate keeps any copy whole; its
    partial step drops copies before the shuffle."""
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.any_value(F.struct(*others)).alias("_row"))
    return kept.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def next_id(table: DataFrame, id_col: str = "id") -> DataFrame:
    """One-row frame ``start`` = the table's largest id (0 when empty)."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("start"))


