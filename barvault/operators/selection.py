"""Selecting bars: by series, tickers, whole New York days and trading session.

Series and ticker selectors are equalities on partition columns, so a read of
the store prunes directories; day bounds compare the bare ``ts`` column with
instant literals, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.functions.clock import as_date, day_start, minute_of_day, new_york_date, new_york_wall
from barvault.functions.frames import broadcast_if_small
from barvault.model import NEW_YORK, SESSION_ASSET_TYPES, SESSION_CLOSE_MINUTE, SESSION_OPEN_MINUTE

# Ticker sets larger than this are matched by a semi-join instead of IN.
TICKER_LIST_INLINE_LIMIT = 1000

HOURS = ("all", "regular")


def select_series(bars: DataFrame, asset_type=None, adjustment=None, timeframe=None) -> DataFrame:
    """Equality on any stated series level; an omitted level spans all values."""
    for column, value in (("asset_type", asset_type), ("adjustment", adjustment), ("timeframe", timeframe)):
        if value is not None:
            bars = bars.filter(F.col(column) == value)
    return bars


def select_tickers(bars: DataFrame, tickers: str | Iterable[str] | None) -> DataFrame:
    """Bars of one ticker or a set of literal tickers; an empty set gives no rows."""
    if tickers is None:
        return bars
    wanted = sorted({tickers} if isinstance(tickers, str) else set(tickers))
    if not wanted:
        return bars.filter(F.lit(False))
    if len(wanted) <= TICKER_LIST_INLINE_LIMIT:
        return bars.filter(F.col("ticker").isin(wanted))
    spark = bars.sparkSession
    keys = spark.createDataFrame([(t,) for t in wanted], "ticker string")
    return bars.join(broadcast_if_small(keys), "ticker", "left_semi")


def day_bounds(start=None, end=None, zone: str = NEW_YORK) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Instants bounding whole days ``start`` to ``end`` (both kept) in ``zone``."""
    start, end = as_date(start), as_date(end)
    low = day_start(start, zone) if start is not None else None
    high = day_start(end + dt.timedelta(days=1), zone) if end is not None else None
    return low, high


def date_range(bars: DataFrame, start=None, end=None, zone: str = NEW_YORK) -> DataFrame:
    """Bars within whole calendar days of ``zone``, both ends kept; either end may be open.

    ``ts >= start 00:00`` and ``ts < (end + 1 day) 00:00`` against instant
    literals, whatever the asset type and the session time zone.
    """
    low, high = day_bounds(start, end, zone)
    if low is not None:
        bars = bars.filter(F.col("ts") >= F.lit(low))
    if high is not None:
        bars = bars.filter(F.col("ts") < F.lit(high))
    return bars


def check_session(asset_types: str | Iterable[str] | None) -> list[str]:
    """The asset types of a regular-session read; raise unless all have a session."""
    if asset_types is None:
        raise ValueError("a regular-session read must name stock, etf or index as its asset type")
    wanted = [asset_types] if isinstance(asset_types, str) else list(asset_types)
    if not wanted or any(a not in SESSION_ASSET_TYPES for a in wanted):
        raise ValueError(
            f"{wanted} has no exchange session; regular hours exist only for {list(SESSION_ASSET_TYPES)}"
        )
    return wanted


def in_regular_session(ts) -> F.Column:
    """New York wall-clock time of day in [09:30, 16:00); no holiday calendar."""
    minute = minute_of_day(new_york_wall(ts))
    return (minute >= SESSION_OPEN_MINUTE) & (minute < SESSION_CLOSE_MINUTE)


def regular_hours(bars: DataFrame, asset_types: str | Iterable[str] | None) -> DataFrame:
    """Regular-session bars of stock, ETF or index series, whatever the timeframe."""
    wanted = check_session(asset_types)
    return bars.filter(F.col("asset_type").isin(wanted) & in_regular_session(F.col("ts")))


def read_bars(
    bars: DataFrame,
    asset_type=None,
    adjustment=None,
    timeframe=None,
    tickers=None,
    start=None,
    end=None,
    hours: str = "all",
) -> DataFrame:
    """Select bars by series, tickers, whole New York days and session, in that order."""
    if hours not in HOURS:
        raise ValueError(f"hours must be one of {HOURS}, not {hours!r}")
    if hours == "regular":
        check_session(asset_type)
    selected = select_series(bars, asset_type, adjustment, timeframe)
    selected = select_tickers(selected, tickers)
    selected = date_range(selected, start, end)
    if hours == "regular":
        selected = regular_hours(selected, asset_type)
    return selected


PERIODS = ("full", "month", "week", "day")


def period_slice(bars: DataFrame, period: str, as_of, letter: str | None = None) -> DataFrame:
    """Bars of one period ending ``as_of`` (New York days), optionally one first letter.

    ``week`` runs from the Monday of as_of's week, ``month`` from the first of
    its month, ``full`` keeps everything up to as_of, and ``day`` keeps only
    the latest day up to as_of on which the bar's asset type has any bar.
    Day bounds become instant literals, so they push down to the scan.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    as_of = as_date(as_of)
    if letter is not None:
        bars = bars.filter(F.col("ticker").startswith(letter.upper()))
    if period == "week":
        return date_range(bars, as_of - dt.timedelta(days=as_of.weekday()), as_of)
    if period == "month":
        return date_range(bars, as_of.replace(day=1), as_of)
    upto = date_range(bars, None, as_of)
    if period == "full":
        return upto
    day = new_york_date(F.col("ts"))
    latest = upto.groupBy("asset_type").agg(F.max(day).alias("_latest"))
    # One latest day per asset type: bounded by the asset-type domain.
    keyed = upto.withColumn("_day", day).join(F.broadcast(latest), "asset_type")
    return keyed.filter(F.col("_day") == F.col("_latest")).select(*bars.columns)
