"""Scoped listings: searches, lookups, enrichment joins and newest-first feeds.

Ties in every ordering are broken by id in the same direction, so results
are deterministic. Top-k feeds use ``orderBy().limit()`` (planned as a
per-partition top-k followed by a merge) or a ``row_number`` window over a
partitioned key, which Spark plans with a partial group limit before the
shuffle; no feed sorts a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlour.functions.plan import small
from parlour.functions.scope import SUPERADMIN, Scope
from parlour.functions.text import fold, text_search
from parlour.functions.values import category_rank, decode_features
from parlour.sources.schemas import CATEGORY_ORDER

Tables = Mapping[str, DataFrame]


def _branch_names(t: Tables, key: str = "branch_id", name: str = "branch_name") -> DataFrame:
    return small(t["branches"].select(F.col("id").alias(key), F.col("name").alias(name)))


def _newest_first(df: DataFrame, ts: str = "created_at") -> DataFrame:
    return df.orderBy(F.col(ts).desc_nulls_last(), F.col("id").desc())


# ---- searches ------------------------------------------------------------------------

def catalog_search(caskets: DataFrame, branch: int | None = None, category: str | None = None,
                   status: str | None = None, term: str | None = None,
                   sort: str | None = None) -> DataFrame:
    """Catalog items by optional branch (unassigned items always match),
    category ('all' is no filter), status and free text over name, material
    and description, in the chosen order."""
    rows = caskets
    if branch is not None:
        rows = rows.filter((F.col("branch_id") == F.lit(branch)) | F.col("branch_id").isNull())
    if category and category != "all":
        rows = rows.filter(F.col("category") == F.lit(category))
    if status:
        rows = rows.filter(F.col("status") == F.lit(status))
    rows = rows.filter(text_search(["name", "material", "description"], term))
    out = rows.select("id", "branch_id", "name", "category", "material", "price", "stock",
                      "status", decode_features("features").alias("features"))
    if sort == "price-asc":
        return out.orderBy(F.col("price").asc(), F.col("id").asc())
    if sort == "price-desc":
        return out.orderBy(F.col("price").desc(), F.col("id").asc())
    if sort == "name":
        return out.orderBy(fold("name"), F.col("id").asc())
    return out.orderBy("id")


def reservation_search(reservations: DataFrame, scope: Scope = SUPERADMIN,
                       status: str | None = None, term: str | None = None) -> DataFrame:
    """Bookings by status and free text over names, email and phone, newest first."""
    rows = reservations.filter(scope.filter(policy="all"))
    if status:
        rows = rows.filter(F.col("status") == F.lit(status))
    rows = rows.filter(text_search(["fname", "lname", "email", "phone"], term))
    return _newest_first(rows.select("id", "branch_id", "fname", "lname", "email", "phone",
                                     "status", "created_at"))


def memorial_search(memorials: DataFrame, branch: int | None = None,
                    term: str | None = None) -> DataFrame:
    """Memorial pages of exactly one branch (unassigned pages never match) by name."""
    rows = memorials
    if branch is not None:
        rows = rows.filter(F.col("branch_id") == F.lit(branch))
    rows = rows.filter(text_search(["name"], term))
    return _newest_first(rows.select("id", "branch_id", "name", "created_at"))


def scoped_reservations(reservations: DataFrame, scope: Scope = SUPERADMIN) -> DataFrame:
    """The bookings a viewer's dashboards count (operating-branch policy)."""
    return reservations.filter(scope.filter(policy="operating")).select("id", "branch_id")


# ---- lookups ---------------------------------------------------------------------------

def lookup_by_keys(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``table`` whose ``key`` appears in ``keys`` (de-duplicated first,
    so a key named by many rows is shuffled once)."""
    return table.join(keys.select(F.col(key)).distinct(), key, "left_semi")


CLIENT_PROFILE = ["id", "fname", "lname", "email", "phone", "address", "created_at"]


def client_profiles(clients: DataFrame, keys: DataFrame) -> DataFrame:
    """Public profile of each client named in ``keys`` (column ``id``)."""
    return lookup_by_keys(clients, keys.filter(F.col("id").isNotNull())).select(*CLIENT_PROFILE)


def client_profiles_for_bookings(t: Tables) -> DataFrame:
    keys = t["reservations"].select(F.col("client_id").alias("id"))
    return client_profiles(t["client_accounts"], keys)


HISTORY_COLUMNS = [
    "client_id", "id", "casket_name", "service_date", "service_type", "deceased_name",
    "payment_method", "payment_reference", "payment_status", "status", "price_total",
    "price_advance", "price_balance", "installment_plan", "installment_months",
    "installment_monthly", "created_at", "branch_id",
]


def client_history(t: Tables, clients: DataFrame | None = None) -> DataFrame:
    """Each client's bookings with service, payment and installment details,
    newest first within a client; guests (no client) are absent."""
    clients = t["client_accounts"] if clients is None else clients
    rows = t["reservations"].join(
        small(clients.select(F.col("id").alias("client_id"))), "client_id", "left_semi")
    return rows.select(*HISTORY_COLUMNS).orderBy(
        "client_id", F.col("created_at").desc_nulls_last(), F.col("id").desc())


def child_rows(children: DataFrame, parents: DataFrame, parent_key: str,
               order: Sequence = ("id",)) -> DataFrame:
    """Children whose ``parent_key`` names a row of ``parents`` (column ``id``)."""
    keys = parents.select(F.col("id").alias(parent_key)).distinct()
    return children.join(keys, parent_key, "left_semi").orderBy(parent_key, *order)


def casket_inclusion_list(t: Tables, branch: int = 1) -> DataFrame:
    parents = t["caskets"].filter(F.col("branch_id") == F.lit(branch))
    return child_rows(t["casket_inclusions"], parents, "casket_id").select(
        "id", "casket_id", "item_name", "quantity", "unit")


def branch_list(t: Tables, operating: Sequence[int] = (1, 2)) -> DataFrame:
    """The operating branches, whatever their status."""
    return t["branches"].filter(F.col("id").isin(*operating)).select(
        "id", "name", "address", "phone", "email", "manager_name", "status").orderBy("id")


# ---- enrichment joins ---------------------------------------------------------------------

def inventory_listing(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Scoped stock list of the operating branches, with branch name, decoded
    features and inclusion count."""
    operating = F.col("branch_id").isin(*scope.operating)
    items = t["caskets"].filter(scope.filter() & operating & F.col("category").isin(*CATEGORY_ORDER))
    counts = t["casket_inclusions"].groupBy("casket_id").agg(
        F.count(F.lit(1)).alias("inclusions_count"))
    out = (items.join(_branch_names(t), "branch_id", "left")
           .join(counts, items.id == counts.casket_id, "left"))
    return out.select(
        "id", "branch_id", "branch_name", "name", "category", "price", "stock", "status",
        decode_features("features", null_as_empty=True).alias("features"),
        F.coalesce(F.col("inclusions_count"), F.lit(0)).cast("bigint").alias("inclusions_count"),
    ).orderBy("branch_id", category_rank(), fold("name"), "id")


INCLUSION_STRUCT = "array<struct<id:bigint,item_name:string,quantity:int,unit:string>>"


def catalog_with_inclusions(t: Tables, branch: int = 1,
                            operating: Sequence[int] = (1, 2)) -> DataFrame:
    """A branch's items, each with its inclusion rows ordered by id.

    An item's inclusions are its bundle (a handful of rows), so gathering
    them into one array per item is bounded by the catalog's design.
    """
    allowed = branch in operating
    items = t["caskets"].filter(F.lit(allowed) & (F.col("branch_id") == F.lit(branch)))
    bundles = t["casket_inclusions"].join(
        items.select(F.col("id").alias("casket_id")), "casket_id", "left_semi") \
        .groupBy("casket_id").agg(F.sort_array(F.collect_list(
            F.struct("id", "item_name", "quantity", "unit"))).alias("inclusions"))
    out = items.join(bundles, items.id == bundles.casket_id, "left")
    return out.select(
        "id", "name", "category", "price", "stock",
        decode_features("features", null_as_empty=True).alias("features"),
        F.coalesce(F.col("inclusions"), F.array().cast(INCLUSION_STRUCT)).alias("inclusions"),
    ).orderBy("id")


def photo_moderation_feed(photos: DataFrame, memorials: DataFrame,
                          scope: Scope = SUPERADMIN) -> DataFrame:
    """Memorial photos with the memorial's name and branch, newest first;
    a branch viewer sees photos of their branch's memorials."""
    pages = memorials.select(F.col("id").alias("memorial_id"),
                             F.col("name").alias("memorial_name"), "branch_id")
    out = photos.join(pages, "memorial_id").filter(scope.filter(policy="all"))
    return _newest_first(out.select("id", "memorial_id", "photo_url", "caption", "uploaded_by",
                                    "created_at", "memorial_name", "branch_id"))


def message_thread(t: Tables, scope: Scope = SUPERADMIN, branch: int | None = None) -> DataFrame:
    """Messages of one branch with the sender's names and current role, oldest
    first. An admin always reads their own branch; a superadmin picks one or
    reads all. Messages whose sender no longer exists are dropped."""
    messages = t["inventory_messages"]
    if scope.is_superadmin:
        if branch is not None:
            messages = messages.filter(F.col("branch_id") == F.lit(branch))
    else:
        messages = messages.filter(scope.filter())
    senders = small(t["staff_accounts"].select(
        F.col("id").alias("sender_id"), "fname", "lname", "username",
        F.col("role").alias("user_role")))
    out = messages.join(senders, "sender_id").join(_branch_names(t), "branch_id", "left")
    return out.select(
        "id", "sender_id", "sender_role", "branch_id", "message", "status", "msg_type",
        "created_at", "fname", "lname", "username", "user_role", "branch_name",
    ).orderBy(F.col("created_at").asc_nulls_last(), "id")


def staff_directory(t: Tables, scope: Scope = SUPERADMIN) -> DataFrame:
    """Staff accounts without credentials, with their branch name, by id."""
    staff = t["staff_accounts"].filter(scope.filter(policy="all"))
    return staff.join(_branch_names(t), "branch_id", "left").select(
        "id", "fname", "lname", "username", "email", "role", "branch_id", "branch_name",
        "status", "last_login", "created_at").orderBy("id")


def account_keys(staff: DataFrame, active_only: bool = True) -> DataFrame:
    """(folded key, smallest id) for every username and email of the staff.

    Turning "username = x OR email = x" into one equi-join on a key column.
    """
    rows = staff.filter(F.col("status") == "active") if active_only else staff
    keys = rows.select(fold("username").alias("key"), "id").unionByName(
        rows.select(fold("email").alias("key"), "id"))
    return keys.filter(F.col("key").isNotNull()).groupBy("key").agg(F.min("id").alias("id"))


def resolve_accounts(identifiers: DataFrame, t: Tables) -> DataFrame:
    """Match each identifier (column ``identifier``) to one active staff account
    by username or email, ignoring case, accents and trailing spaces; the
    smallest id wins. Unmatched identifiers keep null id and branch name."""
    keys = account_keys(t["staff_accounts"])
    branch_of = t["staff_accounts"].select("id", "branch_id")
    matched = identifiers.select("identifier").distinct() \
        .withColumn("key", fold("identifier")) \
        .join(keys, "key", "left") \
        .join(branch_of, "id", "left") \
        .join(_branch_names(t), "branch_id", "left")
    return matched.select("identifier", "id", "branch_name")


def login_identifiers(audit_log: DataFrame) -> DataFrame:
    """The distinct users named by LOGIN entries of the audit trail."""
    return audit_log.filter((F.col("action") == "LOGIN") & F.col("user").isNotNull()) \
        .select(F.col("user").alias("identifier")).distinct()


def email_conflicts(changes: DataFrame, clients: DataFrame) -> DataFrame:
    """Flag profile changes (seq, client_id, email) whose email, folded, is
    held by a different client, judged against the stored table."""
    holders = clients.groupBy(fold("email").alias("key")).agg(
        F.count(F.lit(1)).alias("holders"), F.min("id").alias("holder_id"))
    out = changes.withColumn("key", fold("email")).join(small(holders), "key", "left")
    conflict = F.coalesce(
        (F.col("holders") > 1) | (F.col("holder_id") != F.col("client_id")), F.lit(False))
    return out.select("seq", "client_id", "email", conflict.alias("conflict"))


# ---- feeds ---------------------------------------------------------------------------------

AUDIT_COLUMNS = ["id", "branch_id", "user", "action", "details", "ip", "created_at"]


def _newest_order() -> list:
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def recent_audit(audit_log: DataFrame, scope: Scope = SUPERADMIN, k: int = 50) -> DataFrame:
    """Newest audit entries; a branch viewer never sees global (branchless) rows."""
    rows = audit_log.filter(scope.filter(policy="all"))
    return rows.select(*AUDIT_COLUMNS).orderBy(*_newest_order()).limit(k)


def branch_audit(audit_log: DataFrame, branches: Sequence[int] = (1, 2),
                 k: int = 30) -> DataFrame:
    """Per branch, its newest entries including global ones.

    Each branch's own rows are cut to k with a partitioned window (a partial
    group limit runs before the shuffle); the k newest global rows are taken
    once and copied to every requested branch; a final window keeps k per
    branch.
    """
    wanted = F.array(*[F.lit(b).cast("bigint") for b in dict.fromkeys(branches)])
    w = Window.partitionBy("branch").orderBy(*_newest_order())
    own = audit_log.filter(F.col("branch_id").isin(*branches)) \
        .select(F.col("branch_id").alias("branch"), *AUDIT_COLUMNS) \
        .withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")
    global_top = audit_log.filter(F.col("branch_id").isNull()).select(*AUDIT_COLUMNS) \
        .orderBy(*_newest_order()).limit(k)
    shared = global_top.select(F.explode(wanted).alias("branch"), *AUDIT_COLUMNS)
    both = own.unionByName(shared)
    return both.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k) \
        .drop("_rank").orderBy("branch", *_newest_order())


def branch_recent_reservations(reservations: DataFrame, branches: Sequence[int] = (1, 2),
                               k: int = 20) -> DataFrame:
    """Per branch, its k newest bookings."""
    w = Window.partitionBy("branch_id").orderBy(*_newest_order())
    rows = reservations.filter(F.col("branch_id").isin(*branches))
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k) \
        .select("id", "branch_id", "created_at", "fname", "lname", "status", "payment_status",
                "price_total").orderBy("branch_id", *_newest_order())
