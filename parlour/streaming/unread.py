"""Unread stock-message counts kept current as messages and receipts arrive.

Messages are keyed by (reader side, branch): head office reads what
admins send, a branch admin reads what head office sends to its branch.
A read receipt marks the reader's messages created at or before it; a
head-office receipt for all branches fans out to every branch key and the
branchless key. Per key, ``applyInPandasWithState`` keeps the creation
times of the messages still unread and the latest receipt seen, so a
message that arrives after a receipt covering it is born read, and a
receipt removes exactly the messages it covers in any arrival order. The
state of a key holds only its currently unread messages.

A busy branch is spread over ``SHARDS`` keys by message id. Each gets every
receipt of the branch; the counts are added up when they are read.

``unread_counts`` is the batch twin: ``unread_count`` over the messages
after ``mark_read``.
"""

from __future__ import annotations

import sys
import os
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parlour.operators.changes import mark_read
from parlour.operators.reports import unread_count
from parlour.sources.schemas import SCHEMAS
from parlour.streaming.state import start_with_partitions

# The pandas functions below run in Python workers, which may not have this
# package installed; ship them (and this module's helpers) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT = "reader string, branch_id bigint, shard int, unread bigint"
STATE = "unread array<timestamp>, last_receipt timestamp"
SHARDS = 16  # part of the state's key: a restart from a checkpoint needs the same number


def message_events(messages: DataFrame) -> DataFrame:
    reader = F.when(F.col("sender_role") == "admin", F.lit("superadmin")) \
        .when(F.col("sender_role") == "superadmin", F.lit("admin"))
    shard = F.pmod(F.xxhash64("id"), F.lit(SHARDS)).cast("int")
    return messages.select(reader.alias("reader"), "branch_id", shard.alias("shard"),
                           F.col("created_at").cast("timestamp").alias("at"),
                           F.lit("message").alias("kind"), F.col("status").alias("stored")) \
        .filter(F.col("reader").isNotNull())


def receipt_events(receipts: DataFrame, branches: DataFrame) -> DataFrame:
    """Receipts (side, branch_id or null for all, ts) as one event per key
    and shard."""
    keys = branches.select(F.col("id").alias("_b"))
    one = receipts.filter(F.col("branch_id").isNotNull()).select(
        F.col("side").alias("reader"), "branch_id", F.col("ts").cast("timestamp").alias("at"))
    every = receipts.filter(F.col("branch_id").isNull())
    # Fan a receipt for all branches out to the branchless key and every branch.
    all_keys = keys.agg(F.collect_list("_b").alias("_ids")).select(
        F.concat(F.array(F.lit(None).cast("bigint")), "_ids").alias("_ids"))
    spread = every.withColumn("_ids", all_keys.select("_ids").scalar()).select(
        F.col("side").alias("reader"), F.explode("_ids").alias("branch_id"),
        F.col("ts").cast("timestamp").alias("at"))
    return one.unionByName(spread).withColumns(
        {"kind": F.lit("receipt"), "stored": F.lit(None).cast("string"),
         "shard": F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1)))})


def _apply(rows: pd.DataFrame, unread: list, last_receipt):
    rows = rows.sort_values(["at", "kind"], kind="mergesort")
    for at, kind, stored in zip(rows["at"], rows["kind"], rows["stored"]):
        if kind == "receipt":
            unread = [u for u in unread if u > at]
            last_receipt = at if last_receipt is None or at > last_receipt else last_receipt
        elif stored == "unread" and (last_receipt is None or at > last_receipt):
            unread.append(at)
    return unread, last_receipt


def _stream_step(key, batches: Iterator[pd.DataFrame], state: GroupState):
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        unread, last_receipt = state.get
        unread = [pd.Timestamp(u) for u in (unread or [])]
        last_receipt = None if last_receipt is None else pd.Timestamp(last_receipt)
    else:
        unread, last_receipt = [], None
    unread, last_receipt = _apply(rows, unread, last_receipt)
    state.update(([u.to_pydatetime() for u in unread],
                  None if last_receipt is None else last_receipt.to_pydatetime()))
    yield pd.DataFrame({"reader": [key[0]], "branch_id": pd.array([key[1]], dtype="Int64"),
                        "shard": [key[2]], "unread": [len(unread)]})


def unread_counts_stream(spark: SparkSession, messages_dir: str, receipts_dir: str,
                         branches: DataFrame, sink_dir: str, checkpoint_dir: str,
                         max_files_per_batch: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    messages = reader.schema(SCHEMAS["inventory_messages"]).parquet(messages_dir) \
        .dropDuplicates(["id"])
    receipts = spark.readStream.schema("side string, branch_id bigint, ts timestamp_ntz") \
        .parquet(receipts_dir)
    events = message_events(messages).unionByName(receipt_events(receipts, branches))
    counts = events.groupBy("reader", "branch_id", "shard").applyInPandasWithState(
        _stream_step, COUNT, STATE, "Update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(spark, writer, state_partitions)


def current_counts(spark: SparkSession, sink_dir: str, branches: DataFrame) -> DataFrame:
    """Unread per viewer as ``unread_count`` reports it, from the stream's sink."""
    latest = spark.read.parquet(sink_dir).groupBy("reader", "branch_id", "shard").agg(
        F.max_by("unread", "batch_id").alias("unread")) \
        .groupBy("reader", "branch_id").agg(F.sum("unread").alias("unread"))
    head = latest.filter(F.col("reader") == "superadmin").agg(
        F.coalesce(F.sum("unread"), F.lit(0)).cast("bigint").alias("unread")).select(
        F.lit("superadmin").alias("viewer"), F.lit(None).cast("bigint").alias("branch_id"),
        "unread")
    admins = branches.select(F.col("id").alias("branch_id")).join(
        latest.filter(F.col("reader") == "admin"), "branch_id", "left").select(
        F.lit("admin").alias("viewer"), "branch_id",
        F.coalesce(F.col("unread"), F.lit(0)).cast("bigint").alias("unread"))
    return head.unionByName(admins)


def unread_counts(messages: DataFrame, receipts: DataFrame, branches: DataFrame) -> DataFrame:
    """Batch twin: unread counts after applying the receipts."""
    read = mark_read(messages, receipts)
    return unread_count({"inventory_messages": read, "branches": branches})
