"""Start a stateful stream with a chosen number of state partitions.

A stateful stream fixes its number of state partitions (the shuffle
partitions of its session) when it first starts, and its checkpoint keeps
that number across restarts. ``start_with_partitions`` starts a stream with
``partitions`` without changing the session: the stream runs on a copy of
the session's settings taken at start, and the setting is restored
afterwards.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_partitions(spark: SparkSession, writer: DataStreamWriter,
                          partitions: int | None) -> StreamingQuery:
    if not partitions:
        return writer.start()
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
