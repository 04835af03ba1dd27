"""General column expressions: text, dates, arrays and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming text: the same set a
# Python ``str.strip()`` removes (ASCII space and controls, NEL, no-break
# space and the Unicode space separators).
_WS = (
    "\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), f"^[{_WS}]+|[{_WS}]+$", "")


def bool_text(c: Column | str) -> Column:
    """Write a nullable boolean as ``True``, ``False`` or ``None``."""
    c = _col(c)
    return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit("None"))


def outcome_label(landing_success: Column | str, landing_type: Column | str) -> Column:
    """Landing outcome text such as ``True ASDS`` or ``None None``."""
    return F.concat(
        bool_text(landing_success),
        F.lit(" "),
        F.coalesce(_col(landing_type), F.lit("None")),
    )


def instant_from_iso(c: Column | str) -> Column:
    """Parse ISO 8601 text with date and time, applying any offset; other text gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"), F.try_to_timestamp(c))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def first_element(arr: Column | str) -> Column:
    """First element of an array; null for a null or empty array."""
    return F.get(_col(arr), 0)


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def marker_color(label: Column | str) -> Column:
    """``green`` for a landed booster (label 1), ``red`` for anything else."""
    c = _col(label)
    return F.when(c == 1, F.lit("green")).otherwise(F.lit("red"))


def round_metric(value: Column | str, places: int = 5) -> Column:
    """Rounded to ``places`` decimals, halves to the even digit, as reports of accuracy show them."""
    return F.bround(value, places)
