"""Derived series on small made-up inputs with hand-computed answers."""

import datetime as dt
import math

import pytest

from barvault.model import BARS_SCHEMA
from barvault.operators.futures import continuous_futures, roll_schedule

UTC = dt.timezone.utc
DAY0 = dt.date(2024, 1, 1)


def bar(ticker, day, close, asset_type="stock", volume=100, timeframe="1day", hour=21, minute=0):
    ts = dt.datetime.combine(DAY0 + dt.timedelta(days=day), dt.time(hour, minute), tzinfo=UTC)
    return (ts, close, close, close, close, volume, 5 if asset_type == "futures" else None, asset_type, "UNADJUSTED", timeframe, ticker)


@pytest.fixture(scope="module")
def futures_bars(spark):
    # Made-up contracts of one root: the March contract trades days 0-11, June days 5-20.
    rows = [bar("ZZH24", d, 100.0, "futures") for d in range(0, 12)] + [bar("ZZM24", d, 110.0, "futures") for d in range(5, 21)]
    rolls = spark.createDataFrame(
        [("ZZ", DAY0, "ZZH24"), ("ZZ", DAY0 + dt.timedelta(days=10), "ZZM24")], "ticker string, date date, contract string"
    )
    return spark.createDataFrame(rows, BARS_SCHEMA), rolls


def closes(df):
    return {(r.ts.astimezone(UTC).date() - DAY0).days: (r.contract, r.close) for r in df.collect()}


def test_roll_schedule(futures_bars):
    _, rolls = futures_bars
    got = sorted((r.contract, r.start_date, r.end_date) for r in roll_schedule(rolls).collect())
    assert got == [("ZZH24", DAY0, DAY0 + dt.timedelta(days=9)), ("ZZM24", DAY0 + dt.timedelta(days=10), None)]


def test_continuous_futures_modes(futures_bars):
    bars, rolls = futures_bars
    unadjusted = closes(continuous_futures(bars, rolls, "unadjusted"))
    assert unadjusted == {d: ("ZZH24", 100.0) if d < 10 else ("ZZM24", 110.0) for d in range(0, 21)}
    ratio = closes(continuous_futures(bars, rolls, "ratio"))
    assert all(math.isclose(c, 110.0) for _, c in ratio.values())
    absolute = closes(continuous_futures(bars, rolls, "absolute"))
    assert all(math.isclose(c, 110.0) for _, c in absolute.values())
    assert {r.adjustment for r in continuous_futures(bars, rolls, "ratio").collect()} == {"contin_adj_ratio"}
