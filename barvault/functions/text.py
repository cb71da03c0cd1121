"""Parsing of raw vendor text lines into typed fields.

ANSI mode is assumed on, so every conversion is a ``try_*`` form guarded by a
pattern: a value either matches its pattern and converts exactly, or the line
is reported as damaged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stamp is exactly "YYYY-MM-DD HH:MM:SS"; the calendar check is separate.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# An ISO calendar date, "YYYY-MM-DD".
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A price: an optionally signed decimal number.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A split ratio or dividend: a decimal number, optionally with an exponent.
DOUBLE_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A volume or open interest: a whole number, optionally written with ".0".
WHOLE_PATTERN = r"^[+-]?\d+(\.0+)?$"


def line_pattern(width: int) -> str:
    """Whole-line pattern of a sound bar line with ``width`` fields: stamp, 4 prices, whole numbers."""
    decimal = DECIMAL_PATTERN[1:-1]
    whole = WHOLE_PATTERN[1:-1]
    tail = "".join(f",{whole}" for _ in range(max(width - 5, 0)))
    return rf"^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(,{decimal}){{4}}{tail}$"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (lines may end in CRLF or LF)."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a line, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def stamp_to_naive(stamp: Column) -> Column:
    """Naive ``TIMESTAMP_NTZ`` of a "YYYY-MM-DD HH:MM:SS" stamp; null if not a real time."""
    shaped = stamp.rlike(STAMP_PATTERN)
    value = F.try_make_timestamp_ntz(
        F.substring(stamp, 1, 4).try_cast("int"),
        F.substring(stamp, 6, 2).try_cast("int"),
        F.substring(stamp, 9, 2).try_cast("int"),
        F.substring(stamp, 12, 2).try_cast("int"),
        F.substring(stamp, 15, 2).try_cast("int"),
        F.substring(stamp, 18, 2).try_cast("int"),
    )
    return F.when(shaped, value)


def iso_to_date(text: Column) -> Column:
    """``DATE`` of an ISO "YYYY-MM-DD" text; null unless it names a real day."""
    shaped = text.rlike(DATE_PATTERN)
    value = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).try_cast("int"),
        F.substring(text, 6, 2).try_cast("int"),
        F.substring(text, 9, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(shaped, F.to_date(value))


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_whole(text: Column) -> Column:
    return F.coalesce(text.rlike(WHOLE_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """BIGINT of a whole number such as "123" or "123.0" (through a decimal)."""
    return F.when(is_whole(text), text.try_cast("decimal(38,6)").try_cast("bigint"))
