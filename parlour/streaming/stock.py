"""Item stock kept current as bookings and transfer requests arrive.

Both request streams are turned into stock movements: an accepted booking
naming an item takes one unit; a superadmin's transfer request that passes the
order-free rules (fields, branches, item at source) asks for its quantity.

Movements apply in the order in which they happened, minute by minute: the
bookings of a minute first, then its transfers. As they arrive in another
order, an item's state holds those of its last ``LATENESS_MINUTES`` beside the
stock that all older ones left; the current level is that stock with the held
movements applied in order. So the result doesn't depend on how the input is cut
into micro-batches. A movement older than what is held can't be ordered any
more: it is applied to the stock left by then, and counted as late.

Bookings of one item and minute are one movement with a count. Each task adds
them up before the shuffle, so an item that most bookings name sends a few rows
from each task. Items that never move keep no state and report their stored
level.

``stock_levels`` is the batch twin: the same fold over a whole table of
movements, one group per item.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parlour.functions.plan import small
from parlour.operators import intake as I
from parlour.operators.inventory import may_transfer
from parlour.sources.schemas import SCHEMAS
from parlour.streaming.state import start_with_partitions

# The pandas functions below run in Python workers, which may not have this
# package installed; ship them (and this module's helpers) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL = ("casket_id bigint, stock int, status string, applied bigint, refused bigint, "
         "late bigint")
STATE = ("stock int, status string, settled bigint, applied bigint, refused bigint, late bigint, "
         "held string")
LATENESS_MINUTES = 7 * 24 * 60
MOVEMENT = ("casket_id bigint, minute bigint, kind int, at bigint, seq bigint, quantity bigint, "
            "stock0 int, status0 string")
BOOKING, TRANSFER = 0, 1
# (minute, kind, at, seq): bookings of a minute come first and are one movement.
ORDER = ["minute", "kind", "at", "seq"]


def _status(level) -> str:
    if level is None:
        return "available"
    if level <= 0:
        return "reserved"
    if level == 1:
        return "limited"
    return "available"


def fold(movements, level: tuple) -> tuple:
    """(stock, status, applied, refused) after movements in order, each
    (minute, kind, at, seq, quantity). Refused ones leave stock and status alone."""
    stock, status, applied, refused = level
    for _, kind, _, _, quantity in movements:
        if kind == BOOKING:
            stock = None if stock is None else max(stock - quantity, 0)
            status = _status(None if stock is None else stock - 1)
            applied += quantity
        elif stock is not None and quantity <= stock:
            stock -= quantity
            status = _status(stock - quantity)
            applied += 1
        else:
            refused += 1
    return stock, status, applied, refused


def advance(state: tuple, movements: list[tuple], lateness: int) -> tuple:
    """An item's state after new movements, in any order.

    The state is (level, settled minute, late, held movements): ``level`` is
    what all movements before the settled minute left."""
    level, settled, late, held = state
    counts: dict[tuple, int] = {}
    for *key, quantity in [*held, *movements]:
        key = tuple(key)
        counts[key] = counts.get(key, 0) + quantity if key[1] == BOOKING else quantity
    ordered = [(*key, counts[key]) for key in sorted(counts)]
    late += sum(m[4] if m[1] == BOOKING else 1 for m in ordered if m[0] < settled)
    settled = max(settled, ordered[-1][0] - lateness)
    return (fold([m for m in ordered if m[0] < settled], level), settled, late,
            [m for m in ordered if m[0] >= settled])


def _known(value, kind):
    return None if pd.isna(value) else kind(value)


def _stored_level(rows: pd.DataFrame) -> tuple:
    """The item's stored stock and status, which every movement carries."""
    return _known(rows["stock0"].iloc[0], int), _known(rows["status0"].iloc[0], str), 0, 0


def _movements(rows: pd.DataFrame) -> list[tuple]:
    return [tuple(map(int, m)) for m in zip(*(rows[c] for c in [*ORDER, "quantity"]))]


def _timed(kind: int, ts: Column) -> list[Column]:
    """A movement's place in the order; a minute's bookings share one."""
    micros = F.unix_micros(ts.cast("timestamp"))
    own = kind == TRANSFER
    return [F.floor(micros / 60_000_000).alias("minute"), F.lit(kind).alias("kind"),
            (micros if own else F.lit(0)).cast("bigint").alias("at"),
            (F.col("seq") if own else F.lit(0)).cast("bigint").alias("seq")]


def _added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bookings of one item and minute as one row."""
    for rows in batches:
        keys = [c for c in rows.columns if c != "quantity"]
        yield rows.groupby(keys, dropna=False, as_index=False)["quantity"].sum()[list(rows.columns)]


def booking_movements(bookings: DataFrame) -> DataFrame:
    """Accepted bookings naming an item (``bookings`` holds one row per seq)."""
    judged = I.booking_intake(bookings, deduplicated=True).filter(
        F.col("reject_reason").isNull() & F.col("r_casket_id").isNotNull())
    return judged.select(F.col("r_casket_id").alias("casket_id"),
                         *_timed(BOOKING, F.col("r_created_at")),
                         F.lit(1).cast("bigint").alias("quantity"))


def transfer_movements(transfers: DataFrame, caskets: DataFrame,
                       operating: Sequence[int] = (1, 2)) -> DataFrame:
    items = small(caskets.select(F.col("id").alias("casket_id"),
                                 F.col("branch_id").alias("_item_branch")))
    rows = transfers.join(items, "casket_id", "left")
    qty = F.col("quantity")
    src, dst = F.col("from_branch_id"), F.col("to_branch_id")
    ok = (may_transfer() & F.col("casket_id").isNotNull() & src.isNotNull() & dst.isNotNull()
          & (qty > 0) & src.isin(*operating) & dst.isin(*operating) & (src != dst)
          & F.coalesce(F.col("_item_branch") == src, F.lit(False)))
    return rows.filter(ok).select("casket_id", *_timed(TRANSFER, F.col("ts")),
                                  qty.cast("bigint").alias("quantity"))


def with_initial_stock(movements: DataFrame, caskets: DataFrame) -> DataFrame:
    """Movements of known items with the stored stock and status, added up."""
    stock = small(caskets.select(F.col("id").alias("casket_id"), F.col("stock").alias("stock0"),
                                 F.col("status").alias("status0")))
    return movements.join(stock, "casket_id").mapInPandas(_added_up, MOVEMENT)


def _stream_step(lateness: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState):
        rows = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            stock, status, settled, applied, refused, late, held = state.get
            before = ((_known(stock, int), status, applied, refused), settled, late,
                      [tuple(m) for m in json.loads(held)])
        else:
            before = _stored_level(rows), -2**62, 0, []
        (stock, status, applied, refused), settled, late, held = after = advance(
            before, _movements(rows), lateness)
        state.update((stock, status, settled, applied, refused, late, json.dumps(held)))
        stock, status, applied, refused = fold(held, after[0])
        yield pd.DataFrame({"casket_id": [key[0]], "stock": pd.array([stock], dtype="Int32"),
                            "status": [status], "applied": [applied], "refused": [refused],
                            "late": [late]})
    return step


def stock_levels_stream(spark: SparkSession, bookings_dir: str, transfers_dir: str,
                        caskets: DataFrame, sink_dir: str, checkpoint_dir: str,
                        max_files_per_batch: int | None = None,
                        available_now: bool = True,
                        state_partitions: int | None = None,
                        lateness_minutes: int = LATENESS_MINUTES) -> StreamingQuery:
    """Start the stream. Movements up to ``lateness_minutes`` older than an
    item's newest one are applied in order, and held in its state so long."""
    def read(kind: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[kind])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
        return reader.parquet(path).dropDuplicates(["seq"])

    moves = booking_movements(read("booking_requests", bookings_dir)).unionByName(
        transfer_movements(read("transfer_requests", transfers_dir), caskets))
    levels = with_initial_stock(moves, caskets).groupBy("casket_id").applyInPandasWithState(
        _stream_step(lateness_minutes), LEVEL, STATE, "Update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    writer = levels.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(spark, writer, state_partitions)


def current_levels(spark: SparkSession, sink_dir: str, caskets: DataFrame) -> DataFrame:
    """Every item's current level: the latest written by the stream, or the
    stored stock and status for items nothing has moved."""
    latest = spark.read.parquet(sink_dir).groupBy("casket_id").agg(
        F.max_by(F.struct("stock", "status", "applied", "refused", "late"), "batch_id").alias("s"))
    return with_stored_levels(latest.select("casket_id", "s.*"), caskets)


def with_stored_levels(levels: DataFrame, caskets: DataFrame) -> DataFrame:
    stored = caskets.select(F.col("id").alias("casket_id"), F.col("stock").alias("_stock"),
                            F.col("status").alias("_status"))
    joined = stored.join(levels, "casket_id", "left")
    moved = F.col("applied").isNotNull()
    return joined.select(
        "casket_id",
        F.when(moved, F.col("stock")).otherwise(F.col("_stock")).cast("int").alias("stock"),
        F.when(moved, F.col("status")).otherwise(F.col("_status")).alias("status"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("applied", "refused", "late")])


def _batch_fold(rows: pd.DataFrame) -> pd.DataFrame:
    # Nothing is settled before all movements are there.
    level, _, _, held = advance((_stored_level(rows), -2**62, 0, []), _movements(rows), 2**62)
    stock, status, applied, refused = fold(held, level)
    return pd.DataFrame({"casket_id": [rows["casket_id"].iloc[0]],
                         "stock": pd.array([stock], dtype="Int32"),
                         "status": [status], "applied": [applied],
                         "refused": [refused], "late": [0]})


def stock_levels(bookings: DataFrame, transfers: DataFrame, caskets: DataFrame) -> DataFrame:
    """Batch twin of the stream over whole request tables."""
    moves = booking_movements(bookings.dropDuplicates(["seq"])).unionByName(
        transfer_movements(transfers.dropDuplicates(["seq"]), caskets))
    levels = with_initial_stock(moves, caskets).groupBy("casket_id").applyInPandas(
        _batch_fold, LEVEL)
    return with_stored_levels(levels, caskets)
