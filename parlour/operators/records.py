"""Single records: staff lookups, memorial pages, and deletion on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.functions.plan import small
from parlour.functions.values import decode_features
from parlour.operators.changes import cascade_delete
from parlour.sources.tables import Tables

# Request kind, the table it names a row of, the column with the row's id and
# the column that titles the row.
LOOKUPS = (
    ("reservation_deletion", "reservations", "reservation_id", "deceased_name"),
    ("memorial_deletion", "memorials", "memorial_id", "name"),
    ("inclusion_list", "caskets", "casket_id", "name"),
)
DELETING_ROLES = ("admin", "superadmin")


def record_lookup(t: Tables) -> DataFrame:
    """The booking, memorial or item that each request names, if its sender may
    see it: bookings are open to head office and their own branch only."""
    found = None
    for kind, table, key, title in LOOKUPS:
        asked = t["change_requests"].filter(F.col("kind") == kind).dropDuplicates(["seq"]) \
            .select("seq", F.col(key).alias("row_id"), "actor_role", "actor_branch_id")
        features = decode_features("features") if table == "caskets" \
            else F.lit(None).cast("array<string>")
        rows = t[table].select(F.col("id").alias("row_id"), "branch_id",
                               F.col(title).alias("title"), features.alias("features"))
        seen = rows.join(small(asked), "row_id")
        if table == "reservations":
            seen = seen.filter((F.col("actor_role") == "superadmin")
                               | (F.col("branch_id") == F.col("actor_branch_id")))
        seen = seen.dropDuplicates(["seq"]).select(
            "seq", F.lit(True).alias("found"), "branch_id", "title", "features")
        out = asked.join(seen, "seq", "left").select(
            F.lit(table).alias("table_name"), "seq", "row_id",
            F.coalesce("found", F.lit(False)).alias("found"), "branch_id", "title", "features")
        found = out if found is None else found.unionByName(out)
    return found


def _page_entries(rows: DataFrame, name: str, newest_first: bool) -> DataFrame:
    """Every page's rows as one list, by time and then id. Missing times are oldest."""
    fields = [c for c in rows.columns if c != "memorial_id"]
    entry = F.struct("created_at", "id", *[c for c in fields if c not in ("created_at", "id")])
    ordered = F.sort_array(F.collect_list(entry), asc=not newest_first)

    def stored_order(e: Column) -> Column:
        return F.struct(*[e[c].alias(c) for c in fields])

    return rows.groupBy(F.col("memorial_id").alias("id")) \
        .agg(F.transform(ordered, stored_order).alias(name))


def memorial_pages(t: Tables) -> DataFrame:
    """Every memorial with its photos, oldest first, and tributes, newest first."""
    pages = t["memorials"].select("id", "branch_id", "name", "born", "died", "quote", "initials",
                                  "candles")
    for table, name, newest_first in (("memorial_photos", "photos", False),
                                      ("memorial_tributes", "tributes", True)):
        entries = _page_entries(t[table], name, newest_first)
        none = F.array().cast(entries.schema[name].dataType)
        pages = pages.join(entries, "id", "left").withColumn(name, F.coalesce(name, none))
    return pages


def _named_rows(t: Tables, kind: str, table: str, key: str) -> DataFrame:
    """Ids of the stored rows whose deletion an entitled sender asked for."""
    asked = t["change_requests"].filter(
        (F.col("kind") == kind) & F.col("actor_role").isin(*DELETING_ROLES)) \
        .select(F.col(key).alias("id")).distinct()
    return t[table].select("id").join(small(asked), "id", "left_semi").distinct()


def booking_deletion(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the bookings asked for; registry records that named them stay,
    without the reference. Returns the affected rows and the new tables."""
    t = t.with_tables(deceased_records=t["deceased_records"])
    affected, tables = cascade_delete(
        t, "reservations", _named_rows(t, "reservation_deletion", "reservations", "reservation_id"))
    return affected.distinct(), tables


def memorial_deletion(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the memorial pages asked for with their photos and tributes.

    Returns the deleted rows, each with the image file it frees (a page's own
    picture stays), and the new tables.
    """
    children = ("memorial_photos", "memorial_tributes")
    t = t.with_tables(**{c: t[c] for c in children})
    gone = _named_rows(t, "memorial_deletion", "memorials", "memorial_id")
    _, tables = cascade_delete(t, "memorials", gone)
    deleted = gone.select(F.lit("memorials").alias("table_name"), F.col("id").alias("row_id"),
                          F.col("id").alias("memorial_id"),
                          F.lit(None).cast("string").alias("freed_url"))
    pages = small(gone.withColumnRenamed("id", "memorial_id"))
    for child in children:
        deleted = deleted.unionByName(t[child].join(pages, "memorial_id", "left_semi").select(
            F.lit(child).alias("table_name"), F.col("id").alias("row_id"), "memorial_id",
            F.nullif("photo_url", F.lit("")).alias("freed_url")))
    return deleted.distinct(), tables
