"""State changes applied to stored tables as whole-table jobs.

Each operator takes the stored table(s) plus a table of changes and returns
the new version of the table (and, where useful, what it did). Changes are
keyed; when several target one key, the last valid one by ``seq`` wins,
found with ``max_by`` in a partial aggregate, never by collecting a key's
changes. Updates overwrite the listed columns, they do not patch: an
omitted value is written as null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.functions.plan import assign_ids, next_id, small
from parlour.functions.text import blank, clean_email, empty_to_null, fold
from parlour.operators.audit import audit_rows
from parlour.operators.intake import first_claims, first_failure
from parlour.sources.schemas import CASCADES

Tables = Mapping[str, DataFrame]


# ---- read receipts -------------------------------------------------------------------------

def mark_read(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Apply read receipts (side, branch_id or null for all, ts) to messages.

    Head office ('superadmin') reads what admins sent; a branch admin reads
    what head office sent to that branch. A receipt marks every message of
    the other side created at or before it; read never becomes unread.
    """
    per_branch = receipts.filter(F.col("branch_id").isNotNull()) \
        .groupBy(F.col("side").alias("_reader"), "branch_id").agg(F.max("ts").alias("_cut"))
    everywhere = receipts.filter(F.col("branch_id").isNull()) \
        .groupBy(F.col("side").alias("_reader")).agg(F.max("ts").alias("_cut_all"))
    reader = F.when(F.col("sender_role") == "admin", F.lit("superadmin")) \
        .when(F.col("sender_role") == "superadmin", F.lit("admin"))
    rows = messages.withColumn("_reader", reader)
    joined = rows.join(small(per_branch), ["_reader", "branch_id"], "left") \
        .join(small(everywhere.filter(F.col("_reader") == "superadmin")), "_reader", "left")
    cutoff = F.greatest(F.col("_cut"), F.col("_cut_all"))
    status = F.when(F.coalesce(F.col("created_at") <= cutoff, F.lit(False)), F.lit("read")) \
        .otherwise(F.col("status"))
    return joined.select(*[status.alias(c) if c == "status" else F.col(c)
                           for c in messages.columns])


def receipts_frame(spark, receipts: Sequence[tuple[str, int | None, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(list(receipts), "side string, branch_id bigint, ts timestamp_ntz")


# ---- counters and logins -------------------------------------------------------------------------

def memorials_with_candles(memorials: DataFrame, totals: DataFrame) -> DataFrame:
    """Memorials with their counters replaced by ``totals`` (memorial_id, candles)."""
    joined = memorials.join(totals.withColumnRenamed("candles", "_total"),
                            memorials.id == totals.memorial_id, "left")
    return joined.select(*[F.coalesce(F.col("_total").cast("int"), F.col("candles")).alias(c)
                           if c == "candles" else F.col(c) for c in memorials.columns])


def login_times(audit_log: DataFrame) -> DataFrame:
    """(identifier, at) of every successful login recorded in the audit trail."""
    return audit_log.filter((F.col("action") == "LOGIN") & F.col("user").isNotNull()) \
        .select(F.col("user").alias("identifier"), F.col("created_at").alias("at"))


def apply_last_login(accounts: DataFrame, logins: DataFrame, key: str = "username") -> DataFrame:
    """Accounts with last_login set to the later of the stored value and the
    latest login whose identifier matches ``key`` (folded); null only if
    both are missing. Logins are reduced to one row per folded identifier
    before the join."""
    latest = logins.groupBy(fold("identifier").alias("_key")).agg(F.max("at").alias("_latest"))
    joined = accounts.withColumn("_key", fold(key)).join(small(latest), "_key", "left")
    value = F.greatest(F.col("last_login"), F.col("_latest"))
    return joined.select(*[value.alias(c) if c == "last_login" else F.col(c)
                           for c in accounts.columns])


def last_login_refresh(staff: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Staff accounts with last_login from the audit trail's LOGIN entries."""
    return apply_last_login(staff, login_times(audit_log), "username")


# ---- keyed overwrites ---------------------------------------------------------------------------

@dataclass(frozen=True)
class UpdateSpec:
    """One kind of keyed overwrite.

    ``columns`` are overwritten from the change row; ``required`` must be
    non-blank or the change is refused; ``blank_to_null`` columns store null
    for an empty value; ``lower`` columns are trimmed and lower-cased;
    ``allowed`` restricts values; ``stamp`` names a column set to the
    change's ``ts``; ``keys`` are the columns matched (default the id).
    """
    table: str
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    blank_to_null: tuple[str, ...] = ()
    lower: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    stamp: str | None = None
    keys: tuple[str, ...] = ("id",)
    only_ids: tuple[int, ...] | None = None


UPDATE_SPECS: dict[str, UpdateSpec] = {
    "reservation_review": UpdateSpec(
        "reservations", ("status", "payment_status", "notes"), stamp="updated_at"),
    "item_edit": UpdateSpec(
        "caskets", ("name", "category", "material", "price", "stock", "status", "description",
                    "features"), defaults={"features": "[]"}, stamp="updated_at"),
    "item_image": UpdateSpec("caskets", ("image_url",), stamp="updated_at"),
    "branch_contact": UpdateSpec(
        "branches", ("address", "phone", "email", "manager_name"),
        blank_to_null=("address", "phone", "email", "manager_name"), only_ids=(1, 2)),
    "client_profile": UpdateSpec(
        "client_accounts", ("fname", "lname", "email", "phone", "address"),
        required=("fname", "lname", "email", "phone"), lower=("email",)),
    "staff_edit": UpdateSpec(
        "staff_accounts", ("fname", "lname", "email", "role", "branch_id", "status"),
        defaults={"status": "active"}),
    "staff_status": UpdateSpec(
        "staff_accounts", ("status",), allowed={"status": ("active", "inactive")}),
    "photo_caption": UpdateSpec(
        "memorial_photos", ("caption",), blank_to_null=("caption",),
        keys=("id", "memorial_id")),
}


def update_reason(changes: DataFrame, spec: UpdateSpec) -> Column:
    """Why a change breaks the spec's rules, or null."""
    rules: list[tuple[Column, str]] = []
    if spec.required:
        missing = None
        for c in spec.required:
            miss = blank(c) if c in changes.columns else F.lit(True)
            missing = miss if missing is None else (missing | miss)
        rules.append((missing, "missing_required"))
    for c, values in spec.allowed.items():
        rules.append((F.coalesce(~F.col(c).isin(*values), F.lit(True)), "bad_value"))
    if spec.only_ids is not None:
        rules.append((F.coalesce(~F.col("id").isin(*spec.only_ids), F.lit(True)), "not_allowed"))
    return first_failure(rules) if rules else F.lit(None).cast("string")


def judge_updates(changes: DataFrame, spec: UpdateSpec) -> DataFrame:
    """Changes with ``reject_reason`` under the spec's rules."""
    return changes.withColumn("reject_reason", update_reason(changes, spec))


def new_values(changes: DataFrame, spec: UpdateSpec, table: DataFrame) -> list[Column]:
    """What the spec's columns of ``table`` become, named after them."""
    values = []
    for c in spec.columns:
        v = F.col(c) if c in changes.columns else F.lit(None)
        if c in spec.lower:
            v = clean_email(v)
        if c in spec.blank_to_null:
            v = empty_to_null(v)
        if c in spec.defaults:
            v = F.coalesce(empty_to_null(v), F.lit(spec.defaults[c]))
        values.append(v.cast(table.schema[c].dataType).alias(c))
    return values


def apply_updates(table: DataFrame, changes: DataFrame, spec: UpdateSpec) -> DataFrame:
    """The table after the spec's valid changes, the last per key winning.

    ``changes`` has seq, ts, the key columns and the spec's columns. Rows
    without a change keep every value.
    """
    valid = judge_updates(changes, spec).filter(F.col("reject_reason").isNull())
    payload = [*new_values(valid, spec, table), F.col("ts").alias("_ts")]
    last = valid.groupBy(*spec.keys).agg(F.max_by(F.struct(*payload), "seq").alias("_new"))
    joined = table.join(last, list(spec.keys), "left")
    matched = F.col("_new").isNotNull()
    out = []
    for c in table.columns:
        if c in spec.columns:
            out.append(F.when(matched, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        elif spec.stamp and c == spec.stamp:
            out.append(F.when(matched, F.col("_new._ts")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# ---- deletes -------------------------------------------------------------------------------

def cascade_delete(t: Tables, table: str, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete rows of ``table`` (``keys`` has id) and apply the schema's rules
    (``schemas.CASCADES``) to the children present in ``t``: a 'delete'
    child goes with its parent, an 'unlink' child keeps its row with the
    reference set null. Every child is a leaf, so one pass is enough.

    Returns the affected rows (table_name, row_id, action) and the new
    versions of the changed tables.
    """
    doomed = keys.select("id").distinct()
    parent = t[table]
    affected = [parent.join(doomed, "id", "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
        F.lit("deleted").alias("action"))]
    tables = {table: parent.join(doomed, "id", "left_anti")}
    for child, column, action in CASCADES.get(table, []):
        if child not in t:
            continue
        rows = t[child]
        gone = doomed.select(F.col("id").alias(column))
        if action == "delete":
            hit = rows.join(gone, column, "left_semi")
            tables[child] = rows.join(gone, column, "left_anti")
            verb = "deleted"
        else:
            flagged = rows.join(gone.withColumn("_gone", F.lit(True)), column, "left")
            hit = flagged.filter(F.col("_gone").isNotNull())
            tables[child] = flagged.select(*[
                F.when(F.col("_gone").isNotNull(), F.lit(None).cast(rows.schema[c].dataType))
                .otherwise(F.col(c)).alias(c) if c == column else F.col(c)
                for c in rows.columns])
            verb = "unlinked"
        affected.append(hit.select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                                   F.lit(verb).alias("action")))
    out = affected[0]
    for part in affected[1:]:
        out = out.unionByName(part)
    return out, tables


def cascade_delete_caskets(t: Tables, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete catalog items: inclusions and ledger rows go, bookings are unlinked."""
    return cascade_delete(t, "caskets", keys)


def delete_staff(t: Tables, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Staff deletions (seq, ts, actor_id, actor_name, ip, target_id) in order:
    self-deletion, an unknown target and a superadmin target are refused;
    the rest are deleted with the messages they sent, and each writes a
    USER_DELETE audit row."""
    staff = t["staff_accounts"]
    targets = small(staff.select(F.col("id").alias("target_id"),
                                 F.col("role").alias("_role"), F.col("username").alias("_name"),
                                 F.lit(True).alias("_exists")))
    rows = requests.dropDuplicates(["seq"]).join(targets, "target_id", "left")
    rules = [
        (F.coalesce(F.col("actor_id") == F.col("target_id"), F.lit(False)), "self_delete"),
        (F.col("_exists").isNull(), "unknown_user"),
        (F.col("_role") == "superadmin", "superadmin_target"),
    ]
    judged = rows.withColumn("reject_reason", first_failure(rules))
    # Once deleted, an account is unknown to every later request.
    first = judged.filter(F.col("reject_reason").isNull()).groupBy("target_id") \
        .agg(F.min("seq").alias("_first"))
    judged = judged.join(first, "target_id", "left").withColumn("reject_reason", F.when(
        F.col("reject_reason").isNull() & (F.col("seq") > F.col("_first")), "unknown_user")
        .otherwise(F.col("reject_reason")))
    doomed = judged.filter(F.col("reject_reason").isNull()).select(
        F.col("target_id").alias("id"))
    _, tables = cascade_delete(t, "staff_accounts", doomed)
    staff_new, messages_new = tables["staff_accounts"], tables["inventory_messages"]
    deleted = judged.filter(F.col("reject_reason").isNull())
    audit = audit_rows(deleted, "USER_DELETE", fields={"username": F.col("_name")})
    result = judged.select("seq", "target_id", "reject_reason")
    return result, {"staff_accounts": staff_new, "inventory_messages": messages_new,
                    "audit_events": audit}


# ---- seed upsert -----------------------------------------------------------------------------

def upsert_staff(t: Tables, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a seed list (seq, fname, lname, username, email, role, branch_id).

    A row naming a branch that does not exist is refused ('unknown_branch').
    Otherwise it matches an existing account, any status, by username or
    else by email (folded): a match updates role and branch only. Unmatched
    rows are inserted as active accounts with new ids; within the list a
    row is inserted only if no earlier inserted row has its username or
    email. Returns (result per row, new staff table).
    """
    staff = t["staff_accounts"]
    branches = t["branches"].select(F.col("id").alias("branch_id"), F.lit(True).alias("_branch"))
    rows = rows.join(small(branches), "branch_id", "left")
    rows = rows.withColumn("reject_reason", first_failure([
        (F.col("branch_id").isNotNull() & F.col("_branch").isNull(), "unknown_branch"),
        (blank("username") | blank("email"), "missing_required"),
    ]))
    by_user = staff.groupBy(fold("username").alias("_ku")).agg(F.min("id").alias("_uid"))
    by_mail = staff.groupBy(fold("email").alias("_ke")).agg(F.min("id").alias("_eid"))
    judged = rows.withColumn("_ku", fold("username")).withColumn("_ke", fold("email")) \
        .join(small(by_user), "_ku", "left").join(small(by_mail), "_ke", "left") \
        .withColumn("match_id", F.coalesce("_uid", "_eid"))
    valid = judged.filter(F.col("reject_reason").isNull())
    updates = valid.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.max_by(F.struct("role", "branch_id"), "seq").alias("_new"))
    updated = staff.join(updates, staff.id == updates.match_id, "left")
    staff_new = updated.select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        if c in ("role", "branch_id") else F.col(c) for c in staff.columns])
    inserts = valid.filter(F.col("match_id").isNull())
    first = first_claims(inserts.select("seq", F.col("_ku").alias("_u"), F.col("_ke").alias("_e")))
    new_rows = inserts.join(first, "seq", "left_semi")
    new_rows = assign_ids(new_rows, "seq", next_id(staff))
    inserted = new_rows.select(
        "id", "branch_id", "fname", F.coalesce("lname", F.lit("")).alias("lname"), "username",
        "email", F.coalesce("role", F.lit("staff")).alias("role"), F.lit("active").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("ts").alias("created_at"))
    staff_new = staff_new.unionByName(inserted.select(*staff.columns))
    result = judged.join(new_rows.select("seq", F.col("id").alias("_new_id")), "seq", "left") \
        .select("seq", "reject_reason",
                F.when(F.col("reject_reason").isNotNull(), F.lit("refused"))
                .when(F.col("match_id").isNotNull(), F.lit("updated"))
                .when(F.col("_new_id").isNotNull(), F.lit("inserted"))
                .otherwise(F.lit("merged")).alias("action"),
                F.coalesce("match_id", "_new_id").alias("id"))
    return result, staff_new


# ---- inclusion lists ---------------------------------------------------------------------------

def replace_inclusions(t: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each item's whole inclusion list (seq, casket_id, inclusions).

    A missing list (null) and an unknown item are refused; an empty list
    clears the item. The
    last valid request per item wins. Quantity 0 or null becomes 1 and a
    blank unit null. Returns (result per request, new casket_inclusions).
    """
    known = t["caskets"].select(F.col("id").alias("_item_id"))
    rows = requests.join(known, F.col("casket_id") == F.col("_item_id"), "left")
    judged = rows.withColumn("reject_reason", first_failure([
        (F.col("casket_id").isNull(), "missing_item"),
        (F.col("_item_id").isNull(), "unknown_item"),
        (F.col("inclusions").isNull(), "missing_list"),
    ]))
    valid = judged.filter(F.col("reject_reason").isNull())
    winners = valid.groupBy("casket_id").agg(
        F.max_by(F.struct("seq", "ts", "inclusions"), "seq").alias("_w"))
    incl = t["casket_inclusions"]
    kept = incl.join(winners.select("casket_id"), "casket_id", "left_anti")
    items = winners.select("casket_id", F.col("_w.seq").alias("seq"), F.col("_w.ts").alias("ts"),
                           F.posexplode("_w.inclusions").alias("_pos", "_item"))
    longest = winners.agg(F.coalesce(F.max(F.size("_w.inclusions")), F.lit(0)) + 1).scalar()
    items = items.withColumn("_order", F.col("seq") * longest + F.col("_pos"))
    new_rows = assign_ids(items, "_order", next_id(incl)).select(
        "id", "casket_id", F.col("_item.item_name").alias("item_name"),
        F.when(F.coalesce(F.col("_item.quantity"), F.lit(0)) == 0, F.lit(1))
        .otherwise(F.col("_item.quantity")).cast("int").alias("quantity"),
        empty_to_null(F.col("_item.unit")).alias("unit"), F.col("ts").alias("created_at"))
    result = judged.join(winners.select("casket_id", F.col("_w.seq").alias("_winner")),
                         "casket_id", "left").select(
        "seq", "casket_id", "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("seq") == F.col("_winner")).alias("applied"))
    return result, kept.unionByName(new_rows.select(*incl.columns))
