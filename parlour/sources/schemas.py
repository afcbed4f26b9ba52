"""Declared schemas of the business tables, and the schema's row rules.

Every table is read with one of these StructTypes; nothing is inferred.
Ids are longs, money is decimal(12,2) and every timestamp is a zoneless
wall clock (timestamp_ntz).
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
SIZE = T.DecimalType(6, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY_COLUMNS = [
    "price_coffin", "price_funeral_car", "price_funeral_services", "price_embalming",
    "price_other", "price_advance", "price_total", "price_balance",
]

SCHEMAS: dict[str, T.StructType] = {
    "branches": _struct(
        ("id", ID), ("name", STR), ("address", STR), ("phone", STR), ("email", STR),
        ("manager_name", STR), ("status", STR), ("created_at", TS)),
    "staff_accounts": _struct(
        ("id", ID), ("branch_id", ID), ("fname", STR), ("lname", STR), ("username", STR),
        ("email", STR), ("role", STR), ("status", STR), ("last_login", TS), ("created_at", TS)),
    "client_accounts": _struct(
        ("id", ID), ("fname", STR), ("lname", STR), ("email", STR), ("phone", STR),
        ("address", STR), ("status", STR), ("last_login", TS), ("created_at", TS)),
    "caskets": _struct(
        ("id", ID), ("branch_id", ID), ("name", STR), ("category", STR), ("material", STR),
        ("price", MONEY), ("stock", INT), ("status", STR), ("description", STR),
        ("features", STR), ("size_length", SIZE), ("size_width", SIZE), ("size_height", SIZE),
        ("image_url", STR), ("created_at", TS), ("updated_at", TS)),
    "casket_inclusions": _struct(
        ("id", ID), ("casket_id", ID), ("item_name", STR), ("quantity", INT), ("unit", STR),
        ("created_at", TS)),
    "reservations": _struct(
        ("id", ID), ("branch_id", ID), ("client_id", ID), ("fname", STR), ("lname", STR),
        ("email", STR), ("phone", STR), ("client_address", STR), ("deceased_name", STR),
        ("deceased_age", T.ShortType()), ("deceased_address", STR),
        ("retrieval_location", STR), ("retrieval_datetime", TS), ("burial_time", STR),
        ("burial_place", STR), ("burial_schedule", TS), ("casket_id", ID),
        ("casket_name", STR), ("service_date", T.DateType()), ("service_type", STR),
        ("notes", STR),
        *[(c, MONEY) for c in MONEY_COLUMNS],
        ("balance_paid", T.BooleanType()), ("balance_paid_at", TS),
        ("balance_payment_method", STR), ("payment_method", STR),
        ("payment_reference", STR), ("payment_status", STR), ("status", STR),
        ("installment_plan", T.BooleanType()), ("installment_months", INT),
        ("installment_monthly", MONEY), ("created_at", TS), ("updated_at", TS)),
    "booking_requests": _struct(
        ("seq", ID), ("ts", TS), ("auth_client_id", ID), ("fname", STR), ("lname", STR),
        ("email", STR), ("phone", STR), ("client_address", STR), ("deceased_name", STR),
        ("deceased_age", STR), ("deceased_address", STR), ("burial_time", STR),
        ("burial_place", STR), ("casket_id", ID), ("casket_name", STR),
        ("service_date", T.DateType()), ("service_type", STR), ("notes", STR),
        ("payment_method", STR), ("payment_reference", STR), ("branch_id", ID),
        ("client_id", ID),
        *[(c, MONEY) for c in MONEY_COLUMNS],
        ("installment_plan", T.BooleanType()), ("installment_months", INT),
        ("installment_monthly", MONEY)),
    "transfer_requests": _struct(
        ("seq", ID), ("ts", TS), ("actor_id", ID), ("actor_name", STR), ("actor_role", STR),
        ("actor_branch_id", ID), ("ip", STR), ("casket_id", ID), ("from_branch_id", ID),
        ("to_branch_id", ID), ("quantity", INT), ("notes", STR)),
    "inventory_messages": _struct(
        ("id", ID), ("sender_id", ID), ("sender_role", STR), ("branch_id", ID),
        ("message", STR), ("status", STR), ("msg_type", STR), ("created_at", TS)),
    "memorials": _struct(
        ("id", ID), ("branch_id", ID), ("name", STR), ("born", T.DateType()),
        ("died", T.DateType()), ("quote", STR), ("initials", STR), ("candles", INT),
        ("photo_url", STR), ("created_at", TS)),
    "candle_events": _struct(
        ("event_id", ID), ("memorial_id", ID), ("ts", TS), ("received_at", TS)),
    "audit_log": _struct(
        ("id", ID), ("branch_id", ID), ("user", STR), ("action", STR), ("details", STR),
        ("ip", STR), ("created_at", TS)),
}

# Further tables, which only the jobs that need them load.
DERIVED_SCHEMAS: dict[str, T.StructType] = {
    "inventory_transfers": _struct(
        ("id", ID), ("casket_id", ID), ("from_branch_id", ID), ("to_branch_id", ID),
        ("quantity", INT), ("notes", STR), ("transferred_by", STR), ("created_at", TS)),
    "memorial_photos": _struct(
        ("id", ID), ("memorial_id", ID), ("photo_url", STR), ("caption", STR),
        ("uploaded_by", STR), ("created_at", TS)),
    "memorial_tributes": _struct(
        ("id", ID), ("memorial_id", ID), ("author_name", STR), ("relation", STR),
        ("message", STR), ("photo_url", STR), ("created_at", TS)),
    "deceased_records": _struct(
        ("id", ID), ("branch_id", ID), ("reservation_id", ID), ("full_name", STR),
        ("date_of_birth", T.DateType()), ("date_of_death", T.DateType()),
        ("cause_of_death", STR), ("address", STR), ("notes", STR), ("created_at", TS)),
    # The columns that lookups, deletions and edits need.
    "change_requests": _struct(
        ("seq", ID), ("ts", TS), ("kind", STR), ("casket_id", ID), ("memorial_id", ID),
        ("reservation_id", ID), ("staff_id", ID), ("client_id", ID), ("photo_id", ID),
        ("target_branch_id", ID), ("actor_id", ID), ("actor_name", STR), ("actor_role", STR),
        ("actor_branch_id", ID), ("ip", STR), ("fname", STR), ("lname", STR), ("email", STR),
        ("phone", STR), ("address", STR), ("role", STR), ("branch_id", ID), ("status", STR),
        ("payment_status", STR), ("notes", STR), ("name", STR), ("category", STR),
        ("material", STR), ("price", MONEY), ("stock", INT), ("description", STR),
        ("features", STR), ("image_url", STR), ("manager_name", STR), ("caption", STR),
        ("inclusions", T.ArrayType(_struct(("item_name", STR), ("quantity", INT), ("unit", STR))))),
}

BUSINESS_TABLES = [
    "branches", "staff_accounts", "client_accounts", "caskets", "casket_inclusions",
    "reservations", "inventory_messages", "memorials", "audit_log",
]

ALL_TABLES = BUSINESS_TABLES[:6] + ["booking_requests", "transfer_requests"] + \
    BUSINESS_TABLES[6:8] + ["candle_events", "audit_log"]

# Allowed values of the enumerated columns, in their declared (sort) order.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("branches", "status"): ["active", "inactive"],
    ("client_accounts", "status"): ["active", "inactive"],
    ("caskets", "category"): ["wood", "metal"],
    ("caskets", "status"): ["available", "reserved", "limited"],
    ("staff_accounts", "role"): ["admin", "staff", "superadmin"],
    ("staff_accounts", "status"): ["active", "inactive"],
    ("inventory_messages", "sender_role"): ["admin", "superadmin"],
    ("inventory_messages", "status"): ["unread", "read"],
    ("inventory_messages", "msg_type"): ["request", "reply", "info"],
    ("reservations", "payment_status"): ["pending_verification", "verified", "rejected"],
    ("reservations", "status"): ["pending", "confirmed", "completed", "cancelled"],
}

CATEGORY_ORDER = ENUMS[("caskets", "category")]

# Columns declared NOT NULL (the primary key id included).
REQUIRED: dict[str, list[str]] = {
    "branches": ["id", "name"],
    "staff_accounts": ["id", "fname", "lname", "username", "email"],
    "client_accounts": ["id", "fname", "lname", "email", "phone"],
    "caskets": ["id", "name", "category", "price", "size_length", "size_width", "size_height"],
    "casket_inclusions": ["id", "casket_id", "item_name"],
    "reservations": ["id", "fname", "lname", "email", "phone", *MONEY_COLUMNS, "balance_paid"],
    "inventory_messages": ["id", "sender_id", "sender_role", "message"],
    "memorials": ["id", "name"],
    "audit_log": ["id"],
}

# Declared maximum text lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "branches": {"name": 150, "address": 255, "phone": 30, "email": 180, "manager_name": 200},
    "staff_accounts": {"fname": 100, "lname": 100, "username": 80, "email": 180},
    "client_accounts": {"fname": 100, "lname": 100, "email": 180, "phone": 30, "address": 255},
    "caskets": {"name": 150, "material": 120, "image_url": 255},
    "casket_inclusions": {"item_name": 150, "unit": 50},
    "reservations": {
        "fname": 100, "lname": 100, "email": 180, "phone": 30, "client_address": 255,
        "deceased_name": 150, "deceased_address": 255, "retrieval_location": 255,
        "burial_place": 255, "casket_name": 150, "service_type": 100,
        "balance_payment_method": 30, "payment_method": 80, "payment_reference": 120},
    "memorials": {"name": 200, "initials": 4, "photo_url": 255},
    "audit_log": {"user": 80, "action": 100, "ip": 45},
}

# Primary keys and the unique keys that compare folded text.
UNIQUE_TEXT_KEYS: dict[str, list[str]] = {
    "staff_accounts": ["username", "email"],
    "client_accounts": ["email"],
}

# Foreign keys: (table, column) -> parent table (always keyed on id).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("staff_accounts", "branch_id", "branches"),
    ("caskets", "branch_id", "branches"),
    ("casket_inclusions", "casket_id", "caskets"),
    ("reservations", "branch_id", "branches"),
    ("reservations", "client_id", "client_accounts"),
    ("reservations", "casket_id", "caskets"),
    ("inventory_messages", "sender_id", "staff_accounts"),
    ("inventory_messages", "branch_id", "branches"),
    ("memorials", "branch_id", "branches"),
    ("audit_log", "branch_id", "branches"),
]

# What deleting a parent row does to its children: (child, column, action),
# action 'delete' (the child goes too) or 'unlink' (the column is set null).
CASCADES: dict[str, list[tuple[str, str, str]]] = {
    "caskets": [("casket_inclusions", "casket_id", "delete"),
                ("inventory_transfers", "casket_id", "delete"),
                ("reservations", "casket_id", "unlink")],
    "memorials": [("memorial_photos", "memorial_id", "delete"),
                  ("memorial_tributes", "memorial_id", "delete")],
    "reservations": [("deceased_records", "reservation_id", "unlink")],
    "staff_accounts": [("inventory_messages", "sender_id", "delete")],
}
