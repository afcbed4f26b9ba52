"""Dates, stock status, JSON features and null handling.

All are Column expressions that stay inside Spark's generated code.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlour.sources.schemas import CATEGORY_ORDER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- dates -----------------------------------------------------------------

def months_before(instant: dt.datetime, months: int) -> dt.datetime:
    """``instant`` minus whole calendar months, same time of day, day clamped."""
    total = instant.year * 12 + (instant.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(instant.day, calendar.monthrange(year, month)[1])
    return instant.replace(year=year, month=month, day=day)


def year_before(day: dt.date) -> dt.date:
    """The same calendar date a year earlier; 29 February becomes 1 March."""
    try:
        return day.replace(year=day.year - 1)
    except ValueError:
        return dt.date(day.year - 1, 3, 1)


def month_key(c: Column | str) -> Column:
    """Sortable month key, 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def month_label(c: Column | str) -> Column:
    """Display month, English three-letter month and year: 'Sep 2024'."""
    return F.date_format(_col(c), "MMM yyyy")


def on_or_after(c: Column | str, instant: dt.datetime) -> Column:
    return _col(c) >= F.lit(instant).cast("timestamp_ntz")


def date_between(c: Column | str, date_from: dt.date, date_to: dt.date) -> Column:
    """The timestamp's date lies in [date_from, date_to], written as a range on
    the timestamp itself so that it reaches the Parquet scan."""
    start = dt.datetime.combine(date_from, dt.time())
    end = dt.datetime.combine(date_to + dt.timedelta(days=1), dt.time())
    col = _col(c)
    return (col >= F.lit(start).cast("timestamp_ntz")) & (col < F.lit(end).cast("timestamp_ntz"))


# ---- stock -----------------------------------------------------------------

def stock_status(level: Column) -> Column:
    """At most 0 is 'reserved', 1 is 'limited', anything else (null too) 'available'."""
    return (F.when(level <= 0, F.lit("reserved"))
            .when(level == 1, F.lit("limited"))
            .otherwise(F.lit("available")))


def category_rank(c: Column | str = "category") -> Column:
    """Position of a category in its declared order: wood before metal."""
    return F.array_position(F.array(*[F.lit(v) for v in CATEGORY_ORDER]), _col(c))


# ---- JSON features -----------------------------------------------------------

def decode_features(c: Column | str, null_as_empty: bool = False) -> Column:
    """The stored JSON array as array<string>; an object or bad JSON gives null.

    A stored null stays null, or becomes an empty list with ``null_as_empty``.
    """
    col = _col(c)
    decoded = F.from_json(col, "array<string>")
    if null_as_empty:
        return F.when(col.isNull(), F.array().cast("array<string>")).otherwise(decoded)
    return decoded


# JSON text with white space removed outside string literals.
# Possessive, so a long string takes no stack.
_JSON_TOKENS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]++'


def compact_json(c: Column | str, default: str = "[]") -> Column:
    """Re-encode JSON text without white space outside strings; null or empty is ``default``."""
    col = _col(c)
    return F.when(col.isNull() | (col == ""), F.lit(default)) \
        .otherwise(F.regexp_replace(col, _JSON_TOKENS, "$1"))


def is_valid_json(c: Column | str) -> Column:
    return F.try_parse_json(_col(c)).isNotNull()


# ---- nulls -------------------------------------------------------------------

def zero(c: Column) -> Column:
    """A missing measure reads as 0, keeping the measure's type."""
    return F.coalesce(c, F.lit(0).cast("bigint"))


def zero_money(c: Column, scale: int = 22) -> Column:
    return F.coalesce(c, F.lit(0).cast(f"decimal({scale},2)")).cast(f"decimal({scale},2)")


def falsy_to(c: Column | str, default, blank_value=0) -> Column:
    """Form default: null or the type's blank value (0, '', false) takes ``default``."""
    col = _col(c)
    return F.when(col.isNull() | (col == F.lit(blank_value)), F.lit(default)).otherwise(col)
