"""Text column builders: white-space trim, phone rule, names, short-link codes, lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing blanks, tabs and line breaks (Java regex \s).
_OUTER_WS = r"^\s+|\s+$"

# A valid customer phone: ten ASCII digits, the first one 5 to 9.
PHONE_PATTERN = r"^[5-9][0-9]{9}\z"

# Short link urls look like scheme://host/<code>[?query][#fragment][/...].
_CODE_AFTER_THIRD_SLASH = r"^[^/]*/[^/]*/[^/]*/([^?#/]*)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove all leading and trailing white space; NULL stays NULL.

    Spark's ``trim`` removes blanks only, customer files also carry tabs and line breaks.
    """
    return F.regexp_replace(_c(col), _OUTER_WS, "")


def phone_valid(col: Column | str) -> Column:
    """True when the trimmed phone is ten digits starting with 5-9; never NULL."""
    return F.coalesce(strip_ws(col).rlike(PHONE_PATTERN), F.lit(False))


def phone_reject_reason(col: Column | str) -> Column:
    """Why a phone fails the rule: blank, non_digit, length, first_digit; NULL when valid."""
    t = strip_ws(col)
    return (
        F.when(t.isNull() | (t == ""), F.lit("blank"))
        .when(t.rlike(r"[^0-9]"), F.lit("non_digit"))
        .when(F.length(t) != 10, F.lit("length"))
        .when(t.rlike(r"^[0-4]"), F.lit("first_digit"))
    )


def join_name(first: Column | str, last: Column | str) -> Column:
    """First name, one blank, last name; a NULL part counts as ''."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def clean_name(col: Column | str) -> Column:
    """Keep ASCII letters, digits, underscore and white space, then trim the outer white space."""
    return strip_ws(F.regexp_replace(_c(col), r"[^A-Za-z0-9_\s]", ""))


def link_code(url: Column | str) -> Column:
    """Short-link code of a click url: text after the third '/', cut at '?', '#' or '/'.

    NULL when that text is empty or the url has fewer than four '/'-separated parts.
    """
    return F.nullif(F.regexp_extract(_c(url), _CODE_AFTER_THIRD_SLASH, 1), F.lit(""))


def split_list(col: Column | str) -> Column:
    """Comma list text to an array: parts trimmed, empty parts dropped, order and repeats kept.

    NULL or '' gives an empty array.
    """
    parts = F.split(F.coalesce(_c(col), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda p: strip_ws(p)), lambda p: p != F.lit(""))


def normalize_code(col: Column | str) -> Column:
    """Dealer code compared loosely: outer white space removed, upper case."""
    return F.upper(strip_ws(col))


def shorter_than_bytes(col: Column | str, limit: int) -> Column:
    """Text whose UTF-8 length is under ``limit`` bytes (byte length, as a database LENGTH counts)."""
    return F.octet_length(_c(col)) < F.lit(limit)
