"""Wall clocks and instants, independent of the session time zone.

Bars arrive as naive wall-clock stamps. Every conversion here goes through
``TIMESTAMP_NTZ`` values and explicit zone names, so the result never depends
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.model import NEW_YORK, UTC, UTC_STAMPED_ASSET_TYPES

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def zone_of(asset_type: Column) -> Column:
    """Zone an asset type's stamps are written in: UTC for crypto, else New York."""
    return F.when(asset_type.isin(*UTC_STAMPED_ASSET_TYPES), F.lit(UTC)).otherwise(F.lit(NEW_YORK))


def utc_ntz_to_instant(utc_wall: Column) -> Column:
    """Turn a naive UTC wall-clock value into a ``TIMESTAMP`` instant.

    The naive value is written as text with an explicit "Z" offset and parsed
    back, which never consults the session zone and references its input once.
    """
    return F.to_timestamp(F.concat(utc_wall.cast("string"), F.lit("Z")))


def instant_to_utc_ntz(ts: Column) -> Column:
    """Naive UTC wall clock of an instant, by pure arithmetic on epoch micros."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def wall_to_instant(naive: Column, zone: Column | str) -> Column:
    """Instant of a naive wall-clock stamp read in ``zone``.

    In the repeated autumn hour both readings are possible; the standard-time
    (later) one is taken. A stamp in the spring gap also takes the standard-time
    offset, so 02:30 on the spring-forward day in New York is 07:30 UTC.
    """
    zone = F.lit(zone) if isinstance(zone, str) else zone
    first = F.convert_timezone(zone, F.lit(UTC), naive)
    later = first + F.expr("INTERVAL 1 HOUR")
    later_reads_back = F.convert_timezone(F.lit(UTC), zone, later) == naive
    return utc_ntz_to_instant(F.when(later_reads_back, later).otherwise(first))


def with_instant(df: DataFrame, naive: str, zone: Column | str, out: str) -> DataFrame:
    """Add column ``out``: the instant of naive column ``naive`` read in ``zone``.

    The same rule as :func:`wall_to_instant`, staged over three projections so
    each conversion is computed once per row and the generated code stays small.
    """
    zone = F.lit(zone) if isinstance(zone, str) else zone
    staged = df.withColumn("_utc_first", F.convert_timezone(zone, F.lit(UTC), F.col(naive)))
    later = F.col("_utc_first") + F.expr("INTERVAL 1 HOUR")
    reads_back = F.convert_timezone(F.lit(UTC), zone, later) == F.col(naive)
    staged = staged.withColumn("_utc_wall", F.when(reads_back, later).otherwise(F.col("_utc_first")))
    return staged.withColumn(out, utc_ntz_to_instant(F.col("_utc_wall"))).drop("_utc_first", "_utc_wall")


def instant_to_wall(ts: Column, zone: Column | str) -> Column:
    """Naive wall clock of an instant in ``zone``."""
    zone = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit(UTC), zone, instant_to_utc_ntz(ts))


def new_york_wall(ts: Column) -> Column:
    """New York wall clock of an instant."""
    return instant_to_wall(ts, NEW_YORK)


def new_york_date(ts: Column) -> Column:
    """New York calendar date of an instant."""
    return F.to_date(new_york_wall(ts))


def local_wall(ts: Column, asset_type: Column) -> Column:
    """Wall clock of an instant in the zone its asset type is stamped in."""
    return instant_to_wall(ts, zone_of(asset_type))


def local_date(ts: Column, asset_type: Column) -> Column:
    """Calendar date of an instant in the zone its asset type is stamped in."""
    return F.to_date(local_wall(ts, asset_type))


def minute_of_day(wall: Column) -> Column:
    """Minutes since midnight of a wall-clock value."""
    return F.hour(wall) * 60 + F.minute(wall)


def day_start(day: dt.date, zone: str = NEW_YORK) -> dt.datetime:
    """Aware UTC datetime of local midnight starting ``day`` in ``zone``."""
    local = dt.datetime.combine(day, dt.time(0, 0), tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc)


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)

