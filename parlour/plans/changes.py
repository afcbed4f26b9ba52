"""Jobs that change stored tables: intake, stock, counters, checks.

Each job reads the stored tables of a folder, computes its changes, writes
every changed table into one new snapshot (see ``sources.snapshot``) and
commits it, then returns its result read back from what was written. The
returned frame therefore does not recompute the job, and a lost executor
after the commit cannot lose the result.

Jobs whose requests come from another system take those requests as a
DataFrame argument (``run_*``); the rest read everything from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.functions.plan import assign_ids, next_id, one_per_key
from parlour.operators import audit as A
from parlour.operators import changes as C
from parlour.operators import edits as E
from parlour.operators import intake as I
from parlour.operators import inventory as V
from parlour.operators import listings as L
from parlour.operators import media as MD
from parlour.operators import quality as Q
from parlour.operators import reports as R
from parlour.plans.config import AS_OF, READ_RECEIPTS, SUPERADMIN
from parlour.sources.snapshot import Snapshot
from parlour.sources.tables import Tables, table_load_check as load_check


# ---- bookings ------------------------------------------------------------------------------

def booking_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge raw booking submissions; append accepted ones as reservations
    (new ids above the current maximum, pending, awaiting verification),
    quarantine the rejected ones with their reason, and take one unit of
    stock per accepted booking that names an item."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("booking_judged", I.booking_intake(t["booking_requests"]))
    snap.output("booking_quarantine", I.quarantined(judged))
    snap.append("reservations", I.accepted_reservations(judged, next_id(t["reservations"])))
    new_items = judged.filter(F.col("reject_reason").isNull()).select(
        F.col("r_casket_id").alias("casket_id"))
    snap.replace("caskets", V.stock_depletion(t["caskets"], new_items))
    snap.commit()
    return I.booking_result(judged)


def stock_depletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take one unit per stored booking from the catalog; write the new catalog."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    path = snap.replace("caskets", V.stock_depletion(t["caskets"], I.booked_items(t["reservations"])))
    snap.commit()
    return spark.read.parquet(path).select("id", "stock", "status")


def depletion_after_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog stock after every stored and every newly accepted booking."""
    t = Tables(spark, tables_dir)
    judged = I.booking_intake(t["booking_requests"])
    return V.stock_depletion(t["caskets"], I.booked_items(t["reservations"], judged)) \
        .select("id", "stock", "status")


def bookings_with_intake(t: Tables) -> DataFrame:
    """Stored reservations plus accepted submissions, in reservation columns
    used by the period report."""
    judged = I.booking_intake(t["booking_requests"]).filter(F.col("reject_reason").isNull())
    new = judged.select(
        "branch_id", F.col("r_casket_id").alias("casket_id"), "price_total",
        F.col("r_price_advance").alias("price_advance"),
        F.col("r_created_at").alias("created_at"))
    stored = t["reservations"].select("branch_id", "casket_id", "price_total", "price_advance",
                                      "created_at")
    return stored.unionByName(new)


def revenue_after_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    merged = t.with_tables(reservations=bookings_with_intake(t))
    return R.revenue_by_branch_category(merged, AS_OF, SUPERADMIN)


# ---- transfers ------------------------------------------------------------------------------

def transfer_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admit transfers in order; debit sources, create destination rows,
    append ledger and audit rows, quarantine refusals; one snapshot."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("transfer_judged",
                         V.transfer_admission(t["transfer_requests"], t["caskets"]))
    snap.output("transfer_quarantine", judged.filter(F.col("reject_reason").isNotNull()))
    snap.replace("caskets", V.caskets_after_transfers(t["caskets"], judged))
    snap.append("inventory_transfers", V.transfer_ledger(judged))
    snap.append("audit_log", assign_audit_ids(V.transfer_audit(judged), t["audit_log"]))
    snap.commit()
    return V.transfer_result(judged)


def assign_audit_ids(rows: DataFrame, audit_log: DataFrame) -> DataFrame:
    return assign_ids(rows, "seq", next_id(audit_log))


def audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The INVENTORY_TRANSFER audit rows of admitted transfers, appended to the log."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    rows = snap.output("transfer_audit",
                       V.transfer_audit(V.transfer_admission(t["transfer_requests"],
                                                             t["caskets"])))
    snap.append("audit_log", assign_audit_ids(rows, t["audit_log"]))
    snap.commit()
    return rows.select("seq", "branch_id", "user", "action", "details", "ip", "created_at")


def transfer_history(spark: SparkSession, tables_dir: str, branch: int | None = 1,
                     k: int = 100, operating=(1, 2)) -> DataFrame:
    """The k newest admitted transfers touching a branch, with names.

    A branch outside the operating ones is ignored (all transfers touching
    an operating branch). The ledger is cut to k before the name joins.
    """
    t = Tables(spark, tables_dir)
    ledger = V.transfer_ledger(V.transfer_admission(t["transfer_requests"], t["caskets"]))
    touches = F.col("from_branch_id").isin(*operating) | F.col("to_branch_id").isin(*operating)
    if branch in operating:
        touches = (F.col("from_branch_id") == branch) | (F.col("to_branch_id") == branch)
    newest = ledger.filter(touches).orderBy(F.col("created_at").desc(), F.col("id").desc()) \
        .limit(k).drop("notes")
    names = t["branches"].select("id", "name")
    items = t["caskets"].select(F.col("id").alias("casket_id"), F.col("name").alias("casket_name"))
    out = newest.join(items, "casket_id", "left") \
        .join(names.select(F.col("id").alias("from_branch_id"), F.col("name").alias("from_branch")),
              "from_branch_id", "left") \
        .join(names.select(F.col("id").alias("to_branch_id"), F.col("name").alias("to_branch")),
              "to_branch_id", "left")
    return out.select("id", "casket_id", "from_branch_id", "to_branch_id", "quantity",
                      "transferred_by", "created_at", "casket_name", "from_branch", "to_branch") \
        .orderBy(F.col("created_at").desc(), F.col("id").desc())


# ---- counters, receipts, logins ----------------------------------------------------------------

def candle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add lit candles to memorial counters; write the updated memorials."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    totals = snap.output("candle_totals", R.candle_totals(t["memorials"], t["candle_events"]))
    snap.replace("memorials", C.memorials_with_candles(t["memorials"], totals))
    snap.commit()
    return totals


def mark_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the scheduled read receipts; write the updated messages."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    receipts = C.receipts_frame(spark, READ_RECEIPTS)
    path = snap.replace("inventory_messages", C.mark_read(t["inventory_messages"], receipts))
    snap.commit()
    return spark.read.parquet(path).select("id", "status")


def last_login_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set last_login from the audit trail's logins; write the staff accounts."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    path = snap.replace("staff_accounts",
                        C.last_login_refresh(t["staff_accounts"], t["audit_log"]))
    snap.commit()
    return spark.read.parquet(path).select("id", "last_login")


# ---- checks ------------------------------------------------------------------------------------

def key_and_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    found = snap.output("key_violations", Q.key_and_reference_check(t))
    snap.commit()
    return found


def domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    found = snap.output("domain_violations", Q.domain_check(t))
    snap.commit()
    return found


def table_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_check(spark, tables_dir)


# ---- jobs over submitted change sets -------------------------------------------------------------

def run_catalog_intake(spark: SparkSession, tables_dir: str, requests: DataFrame,
                       actor_name: str = "system") -> DataFrame:
    """New items: append accepted ones with new ids and one CASKET_ADD audit row each."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("catalog_judged", I.catalog_intake(requests))
    accepted = judged.filter(F.col("reject_reason").isNull())
    items = assign_ids(accepted, "seq", next_id(t["caskets"]))
    snap.append("caskets", items.withColumns({
        "size_length": F.lit(76), "size_width": F.lit(26), "size_height": F.lit(23),
        "image_url": F.lit(None), "created_at": F.lit(AS_OF), "updated_at": F.lit(AS_OF)}))
    audit = A.audit_rows(accepted, "CASKET_ADD", user=F.lit(actor_name), ip=F.lit(None),
                         at=F.lit(AS_OF))
    snap.append("audit_log", assign_audit_ids(audit, t["audit_log"]))
    snap.commit()
    return judged.select(*I.CATALOG_RESULT)


def run_memorial_intake(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """New memorial pages: append accepted ones with candles 0."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("memorial_judged", I.memorial_intake(requests))
    pages = assign_ids(judged.filter(F.col("reject_reason").isNull()), "seq",
                       next_id(t["memorials"]))
    snap.append("memorials", pages.withColumns({
        "candles": F.lit(0), "photo_url": F.lit(None), "created_at": F.lit(AS_OF)}))
    snap.commit()
    return judged.select("seq", "reject_reason", "initials", "quote", "branch_id")


def run_message_intake(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Messages: append accepted ones as unread."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("message_judged", I.message_intake(requests, t["staff_accounts"]))
    rows = assign_ids(judged.filter(F.col("reject_reason").isNull()), "seq",
                      next_id(t["inventory_messages"]))
    snap.append("inventory_messages", rows.withColumns({
        "status": F.lit("unread"), "created_at": F.lit(AS_OF)}))
    snap.commit()
    return judged.select("seq", "reject_reason", "sender_role", "branch_id", "message", "msg_type")


def run_client_intake(spark: SparkSession, tables_dir: str, registrations: DataFrame) -> DataFrame:
    """Client registrations: append accepted accounts as active, without credentials."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("client_judged", I.client_intake(registrations, t["client_accounts"]))
    rows = assign_ids(judged.filter(F.col("reject_reason").isNull()), "seq",
                      next_id(t["client_accounts"]))
    snap.append("client_accounts", rows.withColumns({
        "status": F.lit("active"), "last_login": F.lit(None), "created_at": F.lit(AS_OF)}))
    snap.commit()
    return judged.select("seq", "reject_reason", "email")


def run_staff_intake(spark: SparkSession, tables_dir: str, requests: DataFrame,
                     actor_name: str = "system") -> DataFrame:
    """Staff accounts: append accepted ones as active, with a USER_CREATE audit row each."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("staff_judged", I.staff_intake(requests, t["staff_accounts"]))
    accepted = judged.filter(F.col("reject_reason").isNull())
    rows = assign_ids(accepted, "seq", next_id(t["staff_accounts"]))
    snap.append("staff_accounts", rows.withColumns({
        "branch_id": F.lit(None), "status": F.lit("active"), "last_login": F.lit(None),
        "created_at": F.lit(AS_OF)}))
    audit = A.audit_rows(accepted, "USER_CREATE", user=F.lit(actor_name), ip=F.lit(None),
                         at=F.lit(AS_OF), fields={"branch": F.lit("none")})
    snap.append("audit_log", assign_audit_ids(audit, t["audit_log"]))
    snap.commit()
    return judged.select("seq", "reject_reason", "username", "email")


def run_cascade_delete(spark: SparkSession, tables_dir: str, keys: DataFrame,
                       actor_name: str = "system") -> DataFrame:
    """Delete items with their cascades; caskets, inclusions and bookings in one snapshot."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    affected, tables = C.cascade_delete_caskets(t, keys)
    result = snap.output("cascade_affected", affected)
    for name, frame in tables.items():
        snap.replace(name, frame)
    deleted = result.filter(F.col("table_name") == "caskets").select(
        F.col("row_id").alias("seq"), F.col("row_id").alias("id"))
    snap.append("audit_log", assign_audit_ids(
        A.audit_rows(deleted, "CASKET_DELETE", user=F.lit(actor_name), ip=F.lit(None),
                     at=F.lit(AS_OF)), t["audit_log"]))
    snap.commit()
    return result


def released_by_deletion(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Image files freed by deleting the items in ``keys``."""
    t = Tables(spark, tables_dir)
    deleted = t["caskets"].join(keys.select("id").distinct(), "id", "left_semi")
    return MD.released_media(deleted_caskets=deleted.select("id", "image_url"))


def run_staff_deletion(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    result, tables = C.delete_staff(t, requests)
    result = snap.output("staff_deletion", result)
    snap.replace("staff_accounts", tables["staff_accounts"])
    snap.replace("inventory_messages", tables["inventory_messages"])
    snap.append("audit_log", assign_audit_ids(tables["audit_events"], t["audit_log"]))
    snap.commit()
    return result


def run_staff_upsert(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    result, staff = C.upsert_staff(t, rows)
    result = snap.output("staff_upsert", result)
    snap.replace("staff_accounts", staff)
    snap.commit()
    return result


def run_inclusion_replacement(spark: SparkSession, tables_dir: str,
                              requests: DataFrame) -> DataFrame:
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    result, inclusions = C.replace_inclusions(t, requests)
    result = snap.output("inclusion_replacement", result)
    snap.replace("casket_inclusions", inclusions)
    applied = result.filter(F.col("applied")).join(
        requests.select("seq", "ts", *_actor(requests)), "seq").withColumn("id", F.col("casket_id"))
    snap.append("audit_log", assign_audit_ids(
        A.audit_rows(applied, "CASKET_INCLUSIONS_UPDATE"), t["audit_log"]))
    snap.commit()
    return result


def apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all edits in the request log; write every edited table and the
    audit rows as one snapshot. Returns each request with its verdict."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    judged = snap.output("judged_edits", E.judge_edits(t))
    for name in E.EDITED_TABLES:
        snap.replace(name, E.edited_table(t[name], name, judged))
    snap.append("audit_log", assign_audit_ids(E.edit_audit(judged), t["audit_log"]))
    snap.commit()
    return judged.select("seq", "kind", "table_name", "row_id", "reject_reason")


def change_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append an audit row for every accepted edit of an item, its image, its
    inclusion list or a branch's contacts, and for every deleted staff account."""
    t = Tables(spark, tables_dir)
    snap = Snapshot(spark, tables_dir)
    log = one_per_key(t["change_requests"], "seq")
    lists = log.filter(F.col("kind") == "inclusion_list")
    done = C.replace_inclusions(t, lists)[0].filter(F.col("reject_reason").isNull())
    lists = lists.join(done.select("seq"), "seq", "left_semi").withColumn("id", F.col("casket_id"))
    # Only head office deletes accounts.
    deletions = log.filter((F.col("kind") == "staff_deletion") & (F.col("actor_role") == "superadmin")) \
        .withColumn("target_id", F.col("staff_id"))
    rows = E.edit_audit(E.judge_edits(t)) \
        .unionByName(A.audit_rows(lists, "CASKET_INCLUSIONS_UPDATE")) \
        .unionByName(C.delete_staff(t, deletions)[1]["audit_events"])
    written = snap.output("audit_events", rows)
    snap.append("audit_log", assign_audit_ids(written, t["audit_log"]))
    snap.commit()
    return written


def _actor(changes: DataFrame) -> list:
    """The acting account's columns of a change set, or placeholders."""
    cols = []
    for name, default in (("actor_name", "system"), ("actor_branch_id", None), ("ip", None)):
        if name in changes.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(default).cast("bigint" if name == "actor_branch_id" else "string")
                        .alias(name))
    return cols


def run_email_conflicts(spark: SparkSession, tables_dir: str, changes: DataFrame) -> DataFrame:
    t = Tables(spark, tables_dir)
    return L.email_conflicts(changes, t["client_accounts"])
