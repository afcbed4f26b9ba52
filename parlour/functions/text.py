"""Text expressions: folded comparison keys, search, cleaning and checks.

The business tables compare text the way a case- and accent-insensitive
collation with padded trailing spaces does. Spark compares bytes, so every
equality, grouping or uniqueness test on free text goes through ``fold``:
lower-case, Latin accents removed, trailing spaces dropped. Searches use
``fold_search``, which keeps trailing spaces.

Submitted text is validated and cleaned with the rules of a browser form
handler, whose notion of white space is Unicode's; Java regular
expressions need the class spelled out (``WS`` below) and ``\\z`` instead of
``$`` so that a final newline is not ignored.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Lower-case accented letters of Latin-1 Supplement and Latin Extended-A
    (U+00C0..U+017F) and the plain ASCII letter each decomposes to."""
    accented, plain = [], []
    for code in range(0xC0, 0x180):
        ch = chr(code)
        if ch.lower() != ch:
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accent_table()

# White space as a browser's regular expressions and trim() define it:
# ASCII white space, every Unicode space separator, line and paragraph
# separators, and the byte-order mark.
WS = r"[\s\p{Z}\x{FEFF}]"
_TRIM = f"^{WS}+|{WS}+\\z"
_TAGS = r"<[^>]*>"
_QUOTES = "['\"`;]"
_EMAIL = rf"^[^\s\p{{Z}}\x{{FEFF}}@]+@[^\s\p{{Z}}\x{{FEFF}}@]+\.[^\s\p{{Z}}\x{{FEFF}}@]+\z"

_PY_FOLD = str.maketrans(ACCENTED, PLAIN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison key ignoring case, Latin accents and trailing spaces."""
    return F.translate(F.lower(F.rtrim(_col(c))), ACCENTED, PLAIN)


def fold_search(c: Column | str) -> Column:
    """Search key ignoring case and Latin accents."""
    return F.translate(F.lower(_col(c)), ACCENTED, PLAIN)


def fold_value(value: str) -> str:
    """``fold_search`` for a Python string (a search term)."""
    return value.lower().translate(_PY_FOLD)


def like_pattern(term: str) -> str:
    """A LIKE pattern matching ``term`` anywhere, its % and _ kept as wildcards.

    A backslash escapes the next character, as in the source's LIKE; a lone
    trailing backslash is taken literally instead of failing the query.
    """
    folded = fold_value(term)
    if folded.endswith("\\") and not folded.endswith("\\\\"):
        folded += "\\"
    return f"%{folded}%"


def text_search(columns: list[str], term: str | None) -> Column:
    """True where any of ``columns`` contains ``term`` (folded); no term is true."""
    if term is None or term == "":
        return F.lit(True)
    pattern = like_pattern(term)
    cond = None
    for name in columns:
        hit = F.coalesce(fold_search(name).like(pattern), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return cond


def js_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _TRIM, "")


def sanitize_text(c: Column | str) -> Column:
    """Drop <...> tags, then quotes, backticks and semicolons; trim; keep 500 characters."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(c), _TAGS, ""), _QUOTES, "")
    return F.substring(js_trim(cleaned), 1, 500)


def blank(c: Column | str) -> Column:
    """True for null or the empty string (a falsy form value)."""
    c = _col(c)
    return c.isNull() | (c == "")


def non_blank(c: Column | str) -> Column:
    return ~blank(c)


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_valid_email(c: Column | str) -> Column:
    """One '@' with text before it, no white space, and a dot inside the domain."""
    return F.coalesce(_col(c).rlike(_EMAIL), F.lit(False))


def clean_email(c: Column | str) -> Column:
    return F.lower(js_trim(c))


def phone_digits(c: Column | str) -> Column:
    """The ASCII digits of a phone number."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def is_valid_phone(c: Column | str) -> Column:
    return F.coalesce(F.length(phone_digits(c)).between(10, 12), F.lit(False))


def parse_age(c: Column | str) -> Column:
    """Leading integer of a text ('72 yrs' is 72); 0, no digits or out of 0..255 is null."""
    digits = F.regexp_extract(_col(c), f"^{WS}*([+-]?[0-9]+)", 1)
    value = F.when(digits == "", F.lit(None)).otherwise(digits).try_cast("int")
    return F.when((value > 0) & (value <= 255), value.cast("short"))


def initials(c: Column | str) -> Column:
    """Upper-cased first characters of the first two non-empty words."""
    words = F.filter(F.split(_col(c), " "), lambda w: w != "")
    firsts = F.transform(F.slice(words, 1, 2), lambda w: F.substring(w, 1, 1))
    return F.upper(F.array_join(firsts, ""))
