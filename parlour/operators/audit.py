"""Audit trail rows for accepted changes.

One row per accepted change: (branch_id, user, action, details, ip,
created_at). Which branch a row carries depends on the action: the
actor's branch, the new item's branch, or none for global actions. The
details text is each action's template with the change's fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Action -> (branch the row carries, details template). Branch is "actor"
# (the acting account's branch), "row" (the changed row's branch_id) or
# "none" (a global action).
AUDIT_ACTIONS: dict[str, tuple[str, str]] = {
    "LOGIN": ("actor", "Successful login"),
    "CASKET_ADD": ("row", "Added casket: {name}"),
    "CASKET_EDIT": ("actor", "Updated casket #{id}"),
    "CASKET_PHOTO": ("actor", "Uploaded photo for casket #{id}"),
    "CASKET_PHOTO_REMOVE": ("actor", "Removed photo from casket #{id}"),
    "CASKET_DELETE": ("none", "Deleted casket #{id}"),
    "CASKET_INCLUSIONS_UPDATE": ("actor", "Updated inclusions for casket #{id}"),
    "INVENTORY_TRANSFER": ("none", "Transferred {quantity}x {name} from branch "
                                   "#{from_branch_id} to #{to_branch_id}"),
    "BRANCH_UPDATE": ("none", "Updated branch #{id}"),
    "USER_CREATE": ("none", "Created user: @{username} ({role}) branch#{branch}"),
    "PASSWORD_RESET": ("none", "Reset password for user #{id}"),
    "USER_DELETE": ("none", "Deleted user: @{username}"),
}

_FIELD = re.compile(r"\{(\w+)\}")


def details(template: str, fields: dict[str, Column] | None = None) -> Column:
    """The template with each {field} replaced by that column's text."""
    fields = fields or {}
    names = _FIELD.findall(template)
    if not names:
        return F.lit(template)
    pattern = _FIELD.sub("%s", template.replace("%", "%%"))
    return F.format_string(pattern, *[fields.get(n, F.col(n)) for n in names])


def audit_rows(changes: DataFrame, action: str, user: Column | str = "actor_name",
               actor_branch: Column | str | None = "actor_branch_id", ip: Column | str = "ip",
               at: Column | str = "ts", fields: dict[str, Column] | None = None,
               order: str = "seq") -> DataFrame:
    """One audit row per change row, with ``order`` kept for id assignment."""
    where, template = AUDIT_ACTIONS[action]

    def col(c):
        return F.col(c) if isinstance(c, str) else c

    if where == "actor" and actor_branch is not None:
        branch = col(actor_branch)
    elif where == "row":
        branch = F.col("branch_id")
    else:
        branch = F.lit(None)
    return changes.select(
        F.col(order).alias("seq"), branch.cast("bigint").alias("branch_id"),
        col(user).cast("string").alias("user"), F.lit(action).alias("action"),
        details(template, fields).alias("details"), col(ip).cast("string").alias("ip"),
        col(at).cast("timestamp_ntz").alias("created_at"))
