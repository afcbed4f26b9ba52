"""Memorial candle counters as a stream.

A redelivered event (same memorial_id and event_id) may arrive at any time
after its first copy and counts once. The stream therefore keeps every pair
it has seen, in the session's state store (RocksDB with the session defaults),
and a running count per memorial. It has no watermark, so no event is too late
to count and the order of arrival does not matter.

Each micro-batch writes the counts it changed into a folder named by its
batch id (overwrite, so a replayed batch replaces itself); the current
counter of a memorial is its count from the latest batch that changed it,
added to the stored counter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlour.sources.schemas import SCHEMAS
from parlour.streaming.state import start_with_partitions


def candle_totals_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, max_files_per_batch: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["candle_events"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    events = reader.parquet(source_dir)
    distinct = events.dropDuplicates(["memorial_id", "event_id"])
    counts = distinct.groupBy("memorial_id").agg(F.count(F.lit(1)).alias("lit"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(spark, writer, state_partitions)


def current_counters(spark: SparkSession, sink_dir: str, memorials: DataFrame) -> DataFrame:
    """Stored counter plus the latest streamed count per memorial; unknown
    memorials are ignored and a null stored counter stays null."""
    latest = spark.read.parquet(sink_dir).groupBy("memorial_id").agg(
        F.max_by("lit", "batch_id").alias("lit"))
    return memorials.select(F.col("id").alias("memorial_id"), "candles") \
        .join(latest, "memorial_id", "left") \
        .select("memorial_id",
                (F.col("candles").cast("bigint") + F.coalesce(F.col("lit"), F.lit(0)))
                .alias("candles"))
