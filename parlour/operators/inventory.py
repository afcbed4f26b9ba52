"""Stock changes: depletion by bookings and admission of transfers.

Depletion is order-free (one unit per booking, floored at zero), so it is a
count per item joined back to the catalog.

Transfer admission is sequential per item: a request is admitted only if
the stock left by the earlier *admitted* requests covers it, and a refused
request takes nothing (stock 5, requests 3, 4, 2, 1: admit, refuse, admit,
refuse), so a running sum is not enough. Requests are numbered within
their item (``rank_within``) and cut into chunks of at most ``chunk_size``.
An item with one chunk is replayed in one group. For an item with more,
every chunk first computes, in parallel, its transition table: the stock
it ends with for every stock it could start with below the chunk's total
demand (from any higher start every request is admitted). The tables of one item are composed in order, which gives each
chunk its starting stock, and every chunk then replays its own requests.
No group ever holds more than one chunk of requests, so an item that takes
a third of all requests is still spread over many tasks. A transition table
has one entry per start below the smaller of the stored stock and the
chunk's total demand, so it is bounded by the chunk, not by the item.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.functions.plan import assign_ids, next_id, one_per_key, rank_within, small
from parlour.functions.values import stock_status
from parlour.operators.audit import audit_rows
from parlour.session import work_root
from parlour.operators.intake import first_failure

# The pandas functions below run in Python workers, which may not have this
# package installed; ship them (and this module's helpers) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_SIZE = 100_000


# ---- depletion ----------------------------------------------------------------------------

def stock_depletion(caskets: DataFrame, booked: DataFrame) -> DataFrame:
    """The catalog after one unit per booking (``booked`` has casket_id).

    n bookings on an item give stock max(stock - n, 0); the status is then
    written from the new stock s as the source's update does, with s - 1:
    'reserved' if s - 1 <= 0, 'limited' if s - 1 = 1, else 'available'.
    A null stock stays null and reads 'available'. Items nobody booked keep
    stock and status.
    """
    counts = booked.filter(F.col("casket_id").isNotNull()) \
        .groupBy("casket_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = caskets.join(counts, caskets.id == counts.casket_id, "left")
    new_stock = F.when(F.col("stock").isNull(), F.lit(None)) \
        .otherwise(F.greatest(F.col("stock") - F.col("_n"), F.lit(0)))
    booked_now = F.col("_n").isNotNull()
    stock = F.when(booked_now, new_stock).otherwise(F.col("stock")).cast("int")
    status = F.when(booked_now, stock_status(new_stock - 1)).otherwise(F.col("status"))
    return joined.select(*[
        stock.alias("stock") if c == "stock" else status.alias("status") if c == "status"
        else F.col(c) for c in caskets.columns])


# ---- transfers ------------------------------------------------------------------------------

TRANSFER_RESULT = ["seq", "casket_id", "reject_reason", "stock_after"]


def _table_of_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Transition table of one chunk: end stock for each start stock.

    From a start at or above the chunk's total live demand every live
    request is admitted, so the end is start - demand; the table only needs
    the starts below that (and never above the stored stock).
    """
    pdf = pdf.sort_values("seq")
    live = pdf["_live"].to_numpy()
    quantities = pdf["quantity"].to_numpy()[live].astype(np.int64)
    demand = int(quantities.sum())
    top = min(int(pdf["_stock0"].iloc[0]), demand)
    state = np.arange(top + 1, dtype=np.int64)
    for q in quantities:
        state = np.where(state >= q, state - q, state)
    return pd.DataFrame({"casket_id": [pdf["casket_id"].iloc[0]],
                         "_chunk": [pdf["_chunk"].iloc[0]],
                         "_table": [state.tolist()], "_demand": [demand]})


def _compose_item(pdf: pd.DataFrame) -> pd.DataFrame:
    """Starting stock of every chunk of one item, from the chunk tables."""
    pdf = pdf.sort_values("_chunk")
    stock = int(pdf["_stock0"].iloc[0])
    starts = []
    for table, demand in zip(pdf["_table"], pdf["_demand"]):
        starts.append(stock)
        stock = int(table[stock]) if stock < len(table) else stock - int(demand)
    return pd.DataFrame({"casket_id": pdf["casket_id"].to_numpy(),
                         "_chunk": pdf["_chunk"].to_numpy(),
                         "_start": np.asarray(starts, dtype=np.int64)})


def _replay_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Admit the chunk's requests in seq order from its starting stock."""
    pdf = pdf.sort_values("seq")
    start = pdf["_start"].iloc[0]
    known = not pd.isna(start)
    stock = int(start) if known else 0
    admitted, after = [], []
    for q, live in zip(pdf["quantity"].to_numpy(), pdf["_live"].to_numpy()):
        ok = bool(live) and known and int(q) <= stock
        if ok:
            stock -= int(q)
        admitted.append(ok)
        after.append(stock if known else None)
    return pd.DataFrame({"seq": pdf["seq"].to_numpy(), "_admitted": admitted,
                         "_after": pd.array(after, dtype="Int64")})


def _chunked(known: DataFrame, hot: DataFrame, chunk_size: int) -> DataFrame:
    """Requests with their chunk and the chunk's starting stock, for items
    with more than one chunk of requests (see the module docstring)."""
    cool = known.join(hot, "casket_id", "left_anti").withColumns(
        {"_chunk": F.lit(0).cast("bigint"), "_start": F.col("_stock0").cast("bigint")})
    busy = known.join(hot, "casket_id", "left_semi")
    busy = rank_within(busy, ["casket_id"], "seq", "_pos") \
        .withColumn("_chunk", F.floor((F.col("_pos") - 1) / F.lit(chunk_size))).drop("_pos")
    stock0 = busy.select("casket_id", "_stock0").dropDuplicates(["casket_id"])
    movable = F.coalesce(F.col("_stock0") > 0, F.lit(False))
    tables = busy.filter(movable).groupBy("casket_id", "_chunk").applyInPandas(
        _table_of_chunk,
        "casket_id bigint, _chunk bigint, _table array<bigint>, _demand bigint")
    starts = tables.join(stock0, "casket_id").groupBy("casket_id").applyInPandas(
        _compose_item, "casket_id bigint, _chunk bigint, _start bigint")
    # A stock that cannot move (null or nothing left) is every chunk's start.
    fixed = busy.filter(~movable).withColumn("_start", F.col("_stock0").cast("bigint"))
    moving = busy.filter(movable).join(starts, ["casket_id", "_chunk"], "left")
    return cool.unionByName(moving).unionByName(fixed)


def may_transfer() -> Column:
    """Only head office moves stock between branches."""
    return F.coalesce(F.col("actor_role") == "superadmin", F.lit(False))


def transfer_admission(requests: DataFrame, caskets: DataFrame,
                       operating: Sequence[int] = (1, 2),
                       chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Admit or refuse transfer requests in seq order; one row per distinct seq.

    Returns the request's fields, ``reject_reason`` and ``stock_after`` (the
    item's stock after the request; null for an unknown item), plus the
    source item's name at the time (``item_name``).
    """
    rows = one_per_key(requests, "seq")
    items = small(caskets.select(
        F.col("id").alias("casket_id"), F.col("branch_id").alias("_item_branch"),
        F.col("stock").alias("_stock0"), F.col("name").alias("item_name"),
        F.lit(True).alias("_known")))
    rows = rows.join(items, "casket_id", "left")
    qty = F.col("quantity")
    src, dst = F.col("from_branch_id"), F.col("to_branch_id")
    rules = [
        (~may_transfer(), "not_allowed"),
        (F.col("casket_id").isNull() | src.isNull() | dst.isNull() | qty.isNull() | (qty == 0),
         "missing_field"),
        (qty < 0, "bad_quantity"),
        (~(src.isin(*operating) & dst.isin(*operating)), "bad_branch"),
        (src == dst, "same_branch"),
        (F.col("_known").isNull() | ~F.coalesce(F.col("_item_branch") == src, F.lit(False)),
         "not_at_source"),
    ]
    rows = rows.withColumn("_static", first_failure(rules))
    rows = rows.withColumn(
        "_live", F.col("_static").isNull() & F.col("_stock0").isNotNull() & (qty <= F.col("_stock0")))

    known = rows.filter(F.col("_known").isNotNull()) \
        .select("seq", "casket_id", "quantity", "_live", "_stock0")
    sizes = known.groupBy("casket_id").agg(F.count(F.lit(1)).alias("_n"))
    # The hot items (one row each) are written once to the checkpoint folder,
    # so deciding the plan and running it do not compute them twice.
    work_root(requests.sparkSession)
    hot = sizes.filter(F.col("_n") > chunk_size).select("casket_id").checkpoint(eager=True)
    if hot.isEmpty():
        # Every item fits in one chunk: one ordered replay per item.
        replay_in = known.withColumns({"_chunk": F.lit(0).cast("bigint"),
                                       "_start": F.col("_stock0").cast("bigint")})
    else:
        replay_in = _chunked(known, hot, chunk_size)
    decided = replay_in.select("seq", "casket_id", "_chunk", "quantity", "_live", "_start") \
        .groupBy("casket_id", "_chunk").applyInPandas(
            _replay_chunk, "seq bigint, _admitted boolean, _after bigint")

    out = rows.join(decided, "seq", "left")
    reason = F.coalesce(
        F.col("_static"),
        F.when(~F.coalesce(F.col("_admitted"), F.lit(False)), F.lit("insufficient_stock")))
    return out.withColumn("reject_reason", reason) \
        .withColumn("stock_after", F.col("_after").cast("int")) \
        .drop("_static", "_live", "_admitted", "_after", "_known", "_item_branch", "_stock0")


def transfer_result(judged: DataFrame) -> DataFrame:
    return judged.select(*TRANSFER_RESULT)


def transfer_ledger(judged: DataFrame) -> DataFrame:
    """One inventory_transfers row per admitted request (id = seq)."""
    return judged.filter(F.col("reject_reason").isNull()).select(
        F.col("seq").alias("id"), "casket_id", "from_branch_id", "to_branch_id", "quantity",
        "notes", F.col("actor_name").alias("transferred_by"), F.col("ts").alias("created_at"))


def transfer_audit(judged: DataFrame) -> DataFrame:
    """One global INVENTORY_TRANSFER audit row per admitted request."""
    return audit_rows(judged.filter(F.col("reject_reason").isNull()), "INVENTORY_TRANSFER",
                      fields={"name": F.col("item_name")})


# Sizes a destination row takes when the copy does not carry them.
DEFAULT_SIZE = {"size_length": 76, "size_width": 26, "size_height": 23}


def caskets_after_transfers(caskets: DataFrame, judged: DataFrame) -> DataFrame:
    """The catalog after admitted transfers: each source item debited, its
    status written from (stock after - quantity) of its last admitted
    request, and one new 'available' row per admitted transfer at the
    destination, copying name, category, material, price, description and
    features (not size, image or inclusions)."""
    admitted = judged.filter(F.col("reject_reason").isNull())
    last = admitted.groupBy("casket_id").agg(
        F.max_by(F.struct("stock_after", "quantity"), "seq").alias("_last"))
    joined = caskets.join(last, caskets.id == last.casket_id, "left")
    changed = F.col("_last").isNotNull()
    stock = F.when(changed, F.col("_last.stock_after")).otherwise(F.col("stock")).cast("int")
    status = F.when(changed, stock_status(F.col("_last.stock_after") - F.col("_last.quantity"))) \
        .otherwise(F.col("status"))
    sources = joined.select(*[
        stock.alias(c) if c == "stock" else status.alias(c) if c == "status"
        else F.col(c) for c in caskets.columns])
    copied = admitted.join(
        small(caskets.select(F.col("id").alias("casket_id"), "category", "material", "price",
                             "description", "features")), "casket_id")
    new_rows = assign_ids(copied, "seq", next_id(caskets)).select(
        "id", F.col("to_branch_id").alias("branch_id"), F.col("item_name").alias("name"),
        "category", "material", "price", F.col("quantity").alias("stock"),
        F.lit("available").alias("status"), "description", "features",
        *[F.lit(v).cast("decimal(6,2)").alias(k) for k, v in DEFAULT_SIZE.items()],
        F.lit(None).cast("string").alias("image_url"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    return sources.unionByName(new_rows.select(*caskets.columns))
