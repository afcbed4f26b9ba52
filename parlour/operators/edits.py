"""Edits of stored rows from the log of requests.

A request names its row and the new values. Each is judged once; then every
column of a row takes its value from the last accepted request that sets it,
whatever the request's kind, so a status change and a profile edit of one
account apply in the order in which they came.

Emails are unique among clients and among staff. An email is taken while another
account holds it, and free again once that one has moved to another, so requests
have to be judged in order. Only accounts that want or hold an email that another
one wants or holds too matter for this: they are grouped by such emails, and each
group is settled by itself. All other requests are free to go.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.functions.groups import linked_groups
from parlour.functions.plan import one_per_key
from parlour.functions.text import fold
from parlour.operators.audit import audit_rows
from parlour.operators.changes import UPDATE_SPECS, new_values, update_reason

# The pandas function below runs in Python workers, which may not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kind of request: its update spec and the column that names the row.
EDITS = {
    "booking_review": ("reservation_review", "reservation_id"),
    "item_edit": ("item_edit", "casket_id"),
    "item_image": ("item_image", "casket_id"),
    "branch_contact": ("branch_contact", "target_branch_id"),
    "client_profile": ("client_profile", "client_id"),
    "staff_edit": ("staff_edit", "staff_id"),
    "staff_status": ("staff_status", "staff_id"),
    "photo_caption": ("photo_caption", "photo_id"),
}
EDITED_TABLES = sorted({UPDATE_SPECS[spec].table for spec, _ in EDITS.values()})
SETS_EMAIL = {"client_profile": "client_accounts", "staff_edit": "staff_accounts"}


def _per_kind(value) -> Column:
    """``value(kind)`` for rows of each kind of edit."""
    return F.coalesce(*[F.when(F.col("kind") == kind, value(kind)) for kind in EDITS])


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Refused requests of one group. Rows without a ``seq`` are stored emails."""
    rows = rows.sort_values("seq", na_position="first", kind="stable")
    held: dict[int, str] = {}
    holders: dict[str, set[int]] = {}
    refused = []
    for seq, member, email in zip(rows["seq"], rows["member"], rows["email"]):
        if pd.isna(seq) or not holders.get(email, set()) - {member}:
            if member in held:
                holders[held[member]].discard(member)
            held[member] = email
            holders.setdefault(email, set()).add(member)
        else:
            refused.append(int(seq))
    return pd.DataFrame({"seq": pd.Series(refused, dtype="int64")})


def taken_emails(claims: DataFrame, stored: DataFrame) -> DataFrame:
    """``seq`` of the claims (``seq``, ``member``, ``email``) that come while
    another member holds the email; ``stored`` (``member``, ``email``) is what
    members hold at first. Emails are compared without case and accents.

    A group is as large as the members that contend for emails, directly or
    through others; those with emails of their own are in none.
    """
    every = claims.unionByName(stored, allowMissingColumns=True) \
        .withColumn("email", fold("email")).filter("email IS NOT NULL")
    contested = every.groupBy("email").agg(F.min("member").alias("a"), F.max("member").alias("b")) \
        .filter("a <> b").select("email")
    groups = linked_groups(every.join(contested, "email").select("member", F.col("email").alias("key")))
    return every.join(groups, "member").groupBy("group").applyInPandas(_settle, "seq bigint")


def judge_edits(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every edit in the log once, with ``table_name``, ``row_id`` and
    ``reject_reason`` (null: accepted) beside what was sent.

    A request is refused if it breaks a rule of its kind, if its row is unknown
    (``unknown_row``; also a photo of another page than the named one) or if it
    asks for an email that another account holds then (``email_taken``).
    """
    log = one_per_key(t["change_requests"].filter(F.col("kind").isin(*EDITS)), "seq")
    log = log.withColumns({
        "id": _per_kind(lambda k: F.col(EDITS[k][1])),
        "table_name": _per_kind(lambda k: F.lit(UPDATE_SPECS[EDITS[k][0]].table))})
    known = None
    for name in EDITED_TABLES:
        page = F.col("memorial_id") if name == "memorial_photos" else F.lit(None).cast("bigint")
        rows = t[name].select(F.lit(name).alias("table_name"), "id", page.alias("page"),
                              F.lit(True).alias("known"))
        known = rows if known is None else known.unionByName(rows)
    wrong_page = (F.col("kind") == "photo_caption") & ~F.col("page").eqNullSafe(F.col("memorial_id"))
    judged = log.join(known, ["table_name", "id"], "left").withColumn("reject_reason", F.coalesce(
        _per_kind(lambda k: update_reason(log, UPDATE_SPECS[EDITS[k][0]])),
        F.when(F.col("known").isNull() | wrong_page, "unknown_row"))).drop("known", "page")
    taken = None
    for kind, name in SETS_EMAIL.items():
        claims = judged.filter((F.col("kind") == kind) & F.col("reject_reason").isNull()) \
            .select("seq", F.col("id").alias("member"), "email")
        found = taken_emails(claims, t[name].select(F.col("id").alias("member"), "email"))
        taken = found if taken is None else taken.unionByName(found)
    return judged.join(taken.withColumn("taken", F.lit("email_taken")), "seq", "left") \
        .withColumn("reject_reason", F.coalesce("reject_reason", "taken")) \
        .drop("taken").withColumnRenamed("id", "row_id")


def edited_table(table: DataFrame, name: str, judged: DataFrame) -> DataFrame:
    """``table`` with each column as the last accepted edit that sets it left it."""
    parts = None
    columns: dict[str, None] = {}
    for kind, (spec_name, _) in EDITS.items():
        spec = UPDATE_SPECS[spec_name]
        if spec.table != name:
            continue
        rows = judged.filter((F.col("kind") == kind) & F.col("reject_reason").isNull())
        values = dict(zip(spec.columns, new_values(rows, spec, table)))
        if spec.stamp:
            values[spec.stamp] = F.col("ts")
        columns |= dict.fromkeys(values)
        # A struct tells a column that is set to null from one that isn't set.
        part = rows.select(F.col("row_id").alias("id"), "seq", *[
            F.struct(v.alias("v")).alias(f"new_{c}") for c, v in values.items()])
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    last = parts.groupBy("id").agg(*[
        F.max_by(f"new_{c}", F.when(F.col(f"new_{c}").isNotNull(), F.col("seq"))).alias(f"new_{c}")
        for c in columns])
    return table.join(last, "id", "left").select(*[
        F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.v")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in table.columns])


def edit_audit(judged: DataFrame) -> DataFrame:
    """Audit rows of accepted edits of items, their images and branch contacts."""
    done = judged.filter(F.col("reject_reason").isNull()).withColumn("id", F.col("row_id"))
    cleared = F.col("image_url").isNull()
    image = done.filter(F.col("kind") == "item_image")
    return audit_rows(done.filter(F.col("kind") == "item_edit"), "CASKET_EDIT") \
        .unionByName(audit_rows(image.filter(~cleared), "CASKET_PHOTO")) \
        .unionByName(audit_rows(image.filter(cleared), "CASKET_PHOTO_REMOVE")) \
        .unionByName(audit_rows(done.filter(F.col("kind") == "branch_contact"), "BRANCH_UPDATE"))
