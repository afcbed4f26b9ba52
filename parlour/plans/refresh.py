"""The nightly refresh: booking intake, stock depletion, transfer admission
and candle counting in turn, committed as one snapshot.

Each step reads the tables as the previous step left them: transfers are
admitted against the catalog after the night's bookings took their stock.
Every intermediate result that a later step reads is written once into
the snapshot and read back, so no step recomputes another and the plan
never grows across steps. Nothing becomes visible until the final commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.functions.plan import assign_ids, next_id
from parlour.operators import intake as I
from parlour.operators import inventory as V
from parlour.operators import reports as R
from parlour.operators.changes import memorials_with_candles
from parlour.plans.config import SECOND_NIGHT
from parlour.session import new_run_dir
from parlour.sources.snapshot import Snapshot, committed_tables, latest_snapshot
from parlour.sources.tables import Tables


def refresh(t: Tables, snap: Snapshot) -> list[tuple[str, str, str]]:
    """Run the four steps over ``t`` and commit ``snap``; returns the step,
    table and path of every write."""
    written = []

    judged = snap.output("booking_judged", I.booking_intake(t["booking_requests"]))
    new_bookings = I.accepted_reservations(judged, next_id(t["reservations"]))
    path = snap.append("reservations", new_bookings)
    written.append(("booking_intake", "reservations", path))
    booked = judged.filter(F.col("reject_reason").isNull()) \
        .select(F.col("r_casket_id").alias("casket_id"))
    depleted = snap.output("caskets_after_bookings", V.stock_depletion(t["caskets"], booked))
    written.append(("stock_depletion", "caskets", snap.output_path("caskets_after_bookings")))

    transfers = snap.output("transfer_judged",
                            V.transfer_admission(t["transfer_requests"], depleted))
    path = snap.replace("caskets", V.caskets_after_transfers(depleted, transfers))
    written.append(("transfer_admission", "caskets", path))
    path = snap.append("inventory_transfers", V.transfer_ledger(transfers))
    written.append(("transfer_admission", "inventory_transfers", path))
    audit = assign_ids(V.transfer_audit(transfers), "seq", next_id(t["audit_log"]))
    path = snap.append("audit_log", audit)
    written.append(("transfer_admission", "audit_log", path))

    totals = R.candle_totals(t["memorials"], t["candle_events"])
    path = snap.replace("memorials", memorials_with_candles(t["memorials"], totals))
    written.append(("candle_totals", "memorials", path))
    snap.commit()
    return written


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored tables; returns one row per step and table with the
    number of rows written."""
    snap = Snapshot(spark, tables_dir)
    parts = []
    for step, table, location in refresh(Tables(spark, tables_dir), snap):
        frame = spark.read.parquet(location)
        parts.append(frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(table).alias("table_name"), "rows",
            F.lit(snap.snapshot_id).alias("snapshot")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def successive_refresh(spark: SparkSession, tables_dir: str,
                       cut: dt.datetime = SECOND_NIGHT) -> DataFrame:
    """Refresh on two nights: requests and candles that arrived before ``cut``,
    then the rest on the tables that the first night committed.

    Returns the final stock and status of every item stored at the start, and
    the final candles of every memorial.
    """
    stored = Tables(spark, tables_dir)
    root = new_run_dir(spark, "successive-refresh")
    for night in (1, 2):
        latest = latest_snapshot(spark, root)
        t = committed_tables(spark, latest) if latest else stored

        def arrived(table: str, at: str, first: bool = night == 1) -> DataFrame:
            early = F.coalesce(F.col(at) < F.lit(cut).cast("timestamp_ntz"), F.lit(False))
            return stored[table].filter(early if first else ~early)

        candles = arrived("candle_events", "received_at")
        if night == 2:  # events delivered again were counted on the first night
            candles = candles.join(arrived("candle_events", "received_at", True),
                                   ["memorial_id", "event_id"], "left_anti")
        refresh(t.with_tables(booking_requests=arrived("booking_requests", "ts"),
                              transfer_requests=arrived("transfer_requests", "ts"),
                              candle_events=candles),
                Snapshot(spark, latest or tables_dir, root))
    final = committed_tables(spark, latest_snapshot(spark, root))
    items = final["caskets"].join(stored["caskets"].select("id").distinct(), "id", "left_semi")
    return items.select(
        F.lit("caskets").alias("table_name"), F.col("id").alias("row_id"),
        F.col("stock").cast("bigint").alias("amount"), "status",
    ).unionByName(final["memorials"].select(
        F.lit("memorials").alias("table_name"), F.col("id").alias("row_id"),
        F.col("candles").cast("bigint").alias("amount"),
        F.lit(None).cast("string").alias("status")))
