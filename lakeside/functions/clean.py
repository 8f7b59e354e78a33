"""Normalising dirty text and date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_label(c, empty_as_null: bool = False) -> Column:
    """Trim and upper-case a label such as a segment or ship mode; null stays null.

    With ``empty_as_null`` an empty (or all-space) label also becomes null."""
    v = F.upper(F.trim(_col(c)))
    if empty_as_null:
        v = F.when(v == "", F.lit(None).cast("string")).otherwise(v)
    return v


def flag_true(c) -> Column:
    """A text flag as a boolean: trimmed, lower-cased text equal to 'true'.  Null is false."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("true"), F.lit(False))


def parse_order_date(c) -> Column:
    """Parse 'YYYY-MM-DD' or 'DD/MM/YYYY' text to a date.

    Anything else - empty text, other layouts, impossible days such as 31/02 - gives null
    instead of an error, so dirty rows can be counted or quarantined."""
    s = F.trim(_col(c))
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dmy = F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def utc_ts(text: str) -> Column:
    """A timestamp literal from ISO-8601 text with an explicit offset (e.g. ``...Z``).

    The offset makes the instant independent of the session time zone."""
    return F.to_timestamp(F.lit(text))
