"""Batch intake: validate, clean and default submitted records.

Every intake takes a table of requests with a unique ``seq`` (arrival
order) and returns one row per request with ``reject_reason`` (the first
rule that failed, else null) and the cleaned values of accepted rows
(null for rejected ones). The rules run on the raw submitted values,
before cleaning, as the booking form does.

Stateless intakes are a single projection (no shuffle). Intakes with
uniqueness rules ("first claim wins") aggregate per folded key, which Spark
pre-aggregates map-side, and join the winners back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.functions.plan import assign_ids, one_per_key, small
from parlour.functions.text import (
    blank, clean_email, empty_to_null, fold, initials, is_valid_email, is_valid_phone,
    js_trim, parse_age, phone_digits, sanitize_text,
)
from parlour.functions.values import compact_json, falsy_to
from parlour.sources.schemas import MONEY_COLUMNS, SCHEMAS


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose failure condition holds, else null."""
    out = None
    for failed, reason in reversed(rules):
        out = F.when(failed, F.lit(reason)).otherwise(out if out is not None else F.lit(None))
    return out.cast("string")


def only_accepted(value: Column, reason: str = "reject_reason") -> Column:
    return F.when(F.col(reason).isNull(), value)


# ---- bookings ----------------------------------------------------------------------------

BOOKING_RESULT = ["seq", "reject_reason", "branch_id", "client_id", "fname", "lname",
                  "email", "phone", "payment_reference", "price_total"]


def booking_rules() -> list[tuple[Column, str]]:
    method = F.col("payment_method")
    reference = F.col("payment_reference")
    return [
        (blank("fname") | blank("lname") | blank("email") | blank("phone"), "missing_required"),
        (~is_valid_email("email"), "bad_email"),
        (~is_valid_phone("phone"), "bad_phone"),
        (blank(method), "missing_payment_method"),
        ((method != "walkin") & (reference.isNull() | (F.length(js_trim(reference)) < 4)),
         "bad_reference"),
    ]


def _optional_text(name: str) -> Column:
    return empty_to_null(sanitize_text(name))


def booking_intake(requests: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Judge and clean booking submissions; one row per distinct ``seq``.

    Returns the result columns plus every cleaned reservation field
    (prefixed ``r_``) for ``accepted_reservations``. ``deduplicated`` says
    copies were already removed (as a stream does with its own state).
    """
    rows = requests if deduplicated else one_per_key(requests, "seq")
    judged = rows.withColumn("reject_reason", first_failure(booking_rules()))
    walkin = F.col("payment_method") == "walkin"
    cleaned = {
        "branch_id": falsy_to("branch_id", 1).cast("bigint"),
        "client_id": F.coalesce(F.nullif(F.col("auth_client_id"), F.lit(0)),
                                F.nullif(F.col("client_id"), F.lit(0))).cast("bigint"),
        "fname": sanitize_text("fname"),
        "lname": sanitize_text("lname"),
        "email": clean_email("email"),
        "phone": phone_digits("phone"),
        "payment_reference": F.when(walkin, F.lit("WALK-IN"))
        .otherwise(js_trim(F.coalesce(F.col("payment_reference"), F.lit("")))),
        "price_total": F.coalesce(F.col("price_total"), F.lit(0)).cast("decimal(12,2)"),
    }
    extra = {
        "client_address": _optional_text("client_address"),
        "deceased_name": _optional_text("deceased_name"),
        "deceased_age": parse_age("deceased_age"),
        "deceased_address": _optional_text("deceased_address"),
        "burial_time": empty_to_null(F.col("burial_time")),
        "burial_place": _optional_text("burial_place"),
        "casket_id": F.nullif(F.col("casket_id"), F.lit(0)).cast("bigint"),
        "casket_name": _optional_text("casket_name"),
        "service_date": F.col("service_date"),
        "service_type": empty_to_null(F.col("service_type")),
        "notes": _optional_text("notes"),
        "payment_method": F.col("payment_method"),
        **{c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(12,2)")
           for c in MONEY_COLUMNS if c != "price_total"},
        "installment_plan": F.coalesce(F.col("installment_plan"), F.lit(False)),
        "installment_months": F.nullif(F.col("installment_months"), F.lit(0)).cast("int"),
        "installment_monthly": F.nullif(F.col("installment_monthly"), F.lit(0))
        .cast("decimal(12,2)"),
        "created_at": F.col("ts"),
    }
    return judged.select(
        "seq", "reject_reason",
        *[only_accepted(v).alias(k) for k, v in cleaned.items()],
        *[only_accepted(v).alias("r_" + k) for k, v in extra.items()],
        F.when(F.col("reject_reason").isNotNull(),
               F.struct(*[c for c in requests.columns if c != "seq"])).alias("submitted"))


def quarantined(judged: DataFrame) -> DataFrame:
    """Rejected submissions as sent, with the rule they failed."""
    return judged.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "submitted.*", "reject_reason")


def booking_result(judged: DataFrame) -> DataFrame:
    return judged.select(*BOOKING_RESULT)


def accepted_reservations(judged: DataFrame, start_id: DataFrame | int) -> DataFrame:
    """Accepted bookings as reservation rows with ids above ``start_id``,
    pending and awaiting payment verification."""
    accepted = judged.filter(F.col("reject_reason").isNull())
    renamed = accepted.select(
        "seq", *BOOKING_RESULT[2:],
        *[F.col(c).alias(c[2:]) for c in judged.columns if c.startswith("r_")])
    with_ids = assign_ids(renamed, "seq", start_id)
    filled = with_ids.withColumns({
        "balance_paid": F.lit(False),
        "payment_status": F.lit("pending_verification"),
        "status": F.lit("pending"),
        "updated_at": F.col("created_at"),
    })
    schema = SCHEMAS["reservations"]
    return filled.select(*[
        (F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def booked_items(reservations: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """casket_id of every stored booking plus every accepted submission."""
    stored = reservations.select("casket_id")
    if judged is None:
        return stored
    new = judged.filter(F.col("reject_reason").isNull()).select(
        F.col("r_casket_id").alias("casket_id"))
    return stored.unionByName(new)


# ---- catalog items -------------------------------------------------------------------------

CATALOG_RESULT = ["seq", "reject_reason", "branch_id", "stock", "status", "material",
                  "description", "features"]


def catalog_intake(requests: DataFrame, actor_role: str = "superadmin",
                   actor_branch_id: int | None = None) -> DataFrame:
    """New catalog items: name, category and a non-zero price are required.

    A superadmin picks the branch (or none); anyone else gets their own.
    Defaults: stock 1, status 'available', features '[]'.
    """
    failed = blank("name") | blank("category") | F.col("price").isNull() | (F.col("price") == 0)
    judged = requests.withColumn("reject_reason", first_failure([(failed, "missing_required")]))
    if actor_role == "superadmin":
        branch = F.nullif(F.col("branch_id"), F.lit(0))
    else:
        branch = F.lit(actor_branch_id)
    return judged.select(
        "seq", "reject_reason",
        only_accepted(branch.cast("bigint")).alias("branch_id"),
        only_accepted(falsy_to("stock", 1).cast("int")).alias("stock"),
        only_accepted(F.when(blank("status"), F.lit("available")).otherwise(F.col("status")))
        .alias("status"),
        only_accepted(empty_to_null(F.col("material"))).alias("material"),
        only_accepted(empty_to_null(F.col("description"))).alias("description"),
        only_accepted(compact_json("features")).alias("features"),
        only_accepted(F.col("name")).alias("name"),
        only_accepted(F.col("category")).alias("category"),
        only_accepted(F.col("price")).alias("price"),
    )


# ---- memorial pages --------------------------------------------------------------------------

DEFAULT_QUOTE = "Forever in our hearts."


def memorial_intake(requests: DataFrame) -> DataFrame:
    """New memorial pages: a name is required; initials are derived and the
    default quote supplied; birth and death dates are not compared."""
    judged = requests.withColumn("reject_reason",
                                 first_failure([(blank("name"), "missing_name")]))
    return judged.select(
        "seq", "reject_reason",
        only_accepted(initials("name")).alias("initials"),
        only_accepted(F.when(blank("quote"), F.lit(DEFAULT_QUOTE)).otherwise(F.col("quote")))
        .alias("quote"),
        only_accepted(F.nullif(F.col("branch_id"), F.lit(0)).cast("bigint")).alias("branch_id"),
        only_accepted(F.col("name")).alias("name"),
        only_accepted(F.col("born")).alias("born"),
        only_accepted(F.col("died")).alias("died"),
    )


# ---- stock messages --------------------------------------------------------------------------

MESSAGE_TYPES = ["request", "reply", "info"]


def message_intake(requests: DataFrame, staff: DataFrame,
                   operating: Sequence[int] = (1, 2)) -> DataFrame:
    """Messages between branch admins and head office.

    ``requests`` has seq, sender_id, message, msg_type and target_branch_id.
    The sender's current role decides: only admins and superadmins may send;
    a superadmin must target an operating branch; an admin writes to their
    own branch.
    """
    senders = small(staff.select(F.col("id").alias("sender_id"), F.col("role").alias("_role"),
                                 F.col("branch_id").alias("_own_branch")))
    rows = requests.join(senders, "sender_id", "left")
    role = F.col("_role")
    text = js_trim(F.col("message"))
    superadmin = role == "superadmin"
    rules = [
        (F.coalesce(~role.isin("admin", "superadmin"), F.lit(True)), "not_allowed"),
        (F.coalesce(text == "", F.lit(True)), "empty_message"),
        (superadmin & F.coalesce(~F.col("target_branch_id").isin(*operating), F.lit(True)),
         "bad_target"),
    ]
    judged = rows.withColumn("reject_reason", first_failure(rules))
    return judged.select(
        "seq", "reject_reason",
        only_accepted(role).alias("sender_role"),
        only_accepted(F.when(superadmin, F.col("target_branch_id"))
                      .otherwise(F.col("_own_branch")).cast("bigint")).alias("branch_id"),
        only_accepted(text).alias("message"),
        only_accepted(F.when(F.col("msg_type").isin(*MESSAGE_TYPES), F.col("msg_type"))
                      .otherwise(F.lit("info"))).alias("msg_type"),
        only_accepted(F.col("sender_id")).alias("sender_id"),
    )


# ---- accounts --------------------------------------------------------------------------------

def client_intake(registrations: DataFrame, clients: DataFrame) -> DataFrame:
    """Client registrations in seq order; an email (folded) already held by a
    stored client or by an earlier accepted registration is refused.

    A registration missing a field reserves nothing, so among complete
    registrations whose email is not stored, exactly the first per email
    is accepted.
    """
    missing = blank("fname") | blank("lname") | blank("email") | blank("phone")
    rows = registrations.withColumn("_missing", missing).withColumn("_key", fold("email"))
    stored = clients.select(fold("email").alias("_key")).distinct()
    contenders = rows.filter(~F.col("_missing")).join(stored, "_key", "left_anti")
    winners = contenders.groupBy("_key").agg(F.min("seq").alias("_first"))
    out = rows.join(winners, "_key", "left")
    reason = F.when(F.col("_missing"), F.lit("missing_required")) \
        .when(F.col("_first").isNull() | (F.col("_first") != F.col("seq")), F.lit("email_taken"))
    judged = out.withColumn("reject_reason", reason.cast("string"))
    return judged.select(
        "seq", "reject_reason", only_accepted(F.col("email")).alias("email"),
        *[only_accepted(F.col(c)).alias(c) for c in ("fname", "lname", "phone", "address")])


def _optional(df: DataFrame, name: str) -> Column:
    """A submitted field, or null when the submission form lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def first_claims(live: DataFrame) -> DataFrame:
    """The ``seq`` of requests (``seq``, ``_u``, ``_e``) that, taken in order,
    find both of their values free.

    Solved in rounds: a contender that is first on both of its keys is
    accepted; contenders sharing a key with an accepted one are refused;
    repeat until no contenders remain. Each round is two partial aggregations
    and joins; the longest chain of collisions bounds their number.
    """
    spark = live.sparkSession
    accepted = spark.createDataFrame([], "seq bigint, _u string, _e string")
    while True:
        live = live.checkpoint(eager=True)
        if live.isEmpty():
            break
        by_u = live.groupBy("_u").agg(F.min("seq").alias("_fu"))
        by_e = live.groupBy("_e").agg(F.min("seq").alias("_fe"))
        ranked = live.join(by_u, "_u").join(by_e, "_e")
        winners = ranked.filter((F.col("seq") == F.col("_fu")) & (F.col("seq") == F.col("_fe"))) \
            .select("seq", "_u", "_e").checkpoint(eager=True)
        accepted = accepted.unionByName(winners)
        won_u = winners.select("_u")
        won_e = winners.select("_e")
        live = live.join(winners.select("seq"), "seq", "left_anti") \
            .join(won_u, "_u", "left_anti").join(won_e, "_e", "left_anti")
    return accepted.select("seq")


def staff_intake(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff accounts whose username and email must each be free.

    Requests are taken in seq order; one refused for a taken key reserves
    neither of its values. See ``first_claims``.
    """
    missing = blank("fname") | blank("username") | blank("email")
    rows = requests.withColumn("_u", fold("username")).withColumn("_e", fold("email")) \
        .withColumn("_missing", missing)
    live = rows.filter(~F.col("_missing")) \
        .join(staff.select(fold("username").alias("_u")), "_u", "left_anti") \
        .join(staff.select(fold("email").alias("_e")), "_e", "left_anti") \
        .select("seq", "_u", "_e")
    accepted_seq = first_claims(live).select("seq", F.lit(True).alias("_ok"))
    out = rows.join(accepted_seq, "seq", "left")
    reason = F.when(F.col("_missing"), F.lit("missing_required")) \
        .when(F.col("_ok").isNull(), F.lit("taken"))
    judged = out.withColumn("reject_reason", reason.cast("string"))
    return judged.select(
        "seq", "reject_reason",
        only_accepted(F.col("username")).alias("username"),
        only_accepted(F.col("email")).alias("email"),
        only_accepted(F.col("fname")).alias("fname"),
        only_accepted(F.coalesce(_optional(requests, "lname"), F.lit(""))).alias("lname"),
        only_accepted(F.coalesce(_optional(requests, "role"), F.lit("staff"))).alias("role"),
    )


# ---- memorial photos and tributes -----------------------------------------------------------

def tribute_intake(requests: DataFrame, memorials: DataFrame) -> DataFrame:
    """Visitor tributes: author and message required, memorial must exist;
    relation and photo optional (blank becomes null)."""
    pages = memorials.select(F.col("id").alias("memorial_id"), F.lit(True).alias("_exists"))
    rows = requests.join(small(pages), "memorial_id", "left")
    rules = [
        (blank("author_name") | blank("message"), "missing_required"),
        (F.col("_exists").isNull(), "unknown_memorial"),
    ]
    judged = rows.withColumn("reject_reason", first_failure(rules))
    return judged.select(
        "seq", "reject_reason",
        only_accepted(F.col("memorial_id")).alias("memorial_id"),
        only_accepted(F.col("author_name")).alias("author_name"),
        only_accepted(empty_to_null(F.col("relation"))).alias("relation"),
        only_accepted(F.col("message")).alias("message"),
        only_accepted(empty_to_null(F.col("photo_url"))).alias("photo_url"),
    )

