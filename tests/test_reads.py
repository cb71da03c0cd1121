"""Reading a store: selectors, sessions, slices, and what reaches the files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barvault.functions.clock import new_york_date
from barvault.functions.frames import work_folder
from barvault.model import BAR_COLUMNS, BARS_SCHEMA
from barvault.operators.selection import period_slice, regular_hours
from barvault.operators.spans import due_slices
from barvault.sources import tables
from barvault.store import BarStore
from tests.builders import MANIFEST_SCHEMA, UTC, archive

# Made-up hourly bars from 14:00 to 21:00 UTC, for OMBRIX on three days and for TELVANT on one.
HOURS = range(14, 22)
DAYS = {"OMBRIX": (4, 5, 6), "TELVANT": (5,)}


def bar(ticker, ts, asset_type="etf", timeframe="1hour"):
    return (ts, 12.5, 13.0, 12.0, 12.75, 640, None, asset_type, "UNADJUSTED", timeframe, ticker)


@pytest.fixture(scope="module")
def store(spark):
    store = BarStore(spark, work_folder(spark, "test-reads"))
    bars = [bar(t, dt.datetime(2032, 8, day, hour, tzinfo=UTC)) for t, days in DAYS.items() for day in days for hour in HOURS]
    store.copy_in(spark.createDataFrame(bars, BARS_SCHEMA))
    return store


@pytest.mark.parametrize(
    "selection, rows",
    [
        ({}, 32),
        ({"tickers": "TELVANT"}, 8),
        ({"tickers": {"TELVANT", "OMBRIX", "ombrix"}}, 32),
        ({"tickers": []}, 0),
        ({"asset_type": "etf", "timeframe": "1hour"}, 32),
        ({"asset_type": "etf", "adjustment": "adj_split"}, 0),
        ({"start": "2032-08-05", "end": "2032-08-05"}, 16),
        ({"tickers": "OMBRIX", "start": "2032-08-06"}, 8),
        # 14:00 UTC is 10:00 in New York, and 20:00 UTC is the close.
        ({"asset_type": "etf", "hours": "regular", "end": "2032-08-04"}, 6),
    ],
)
def test_selections(store, selection, rows):
    found = store.bars(**selection)
    assert (found.columns, found.count()) == (BAR_COLUMNS, rows)


@pytest.mark.parametrize("asset_type", [None, "fx", ["etf", "futures"]])
def test_a_session_needs_types_that_have_one(store, asset_type):
    with pytest.raises(ValueError):
        store.bars(asset_type=asset_type, hours="regular")


def test_session_includes_its_first_minute_only(spark):
    minutes = [(13, 29), (13, 30), (19, 59), (20, 0)]
    bars = spark.createDataFrame([bar("OMBRIX", dt.datetime(2032, 8, 4, h, m, tzinfo=UTC)) for h, m in minutes], BARS_SCHEMA)
    kept = regular_hours(bars, "etf").select(F.unix_seconds("ts") % 86400).collect()
    assert sorted(r[0] for r in kept) == [13 * 3600 + 30 * 60, 19 * 3600 + 59 * 60]


def test_an_empty_store_is_typed(spark):
    empty = BarStore(spark, work_folder(spark, "test-empty"))
    assert (empty.bars(asset_type="etf").columns, empty.bars().count(), empty.last_bar()) == (BAR_COLUMNS, 0, None)


@pytest.mark.parametrize("key, day", [({}, 6), ({"ticker_prefix": "t"}, 5), ({"ticker_prefix": "X"}, None), ({"timeframe": "1day"}, None)])
def test_last_bar(store, key, day):
    found = store.last_bar(**key)
    assert (found and found.astimezone(UTC)) == (day and dt.datetime(2032, 8, day, 21, tzinfo=UTC))


def test_selections_reach_folders_and_files(store, capsys):
    store.bars(asset_type="etf", tickers="OMBRIX", start="2032-08-05").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "GreaterThanOrEqual(ts" in plan


def test_slices_are_due_until_the_last_update(spark, store):
    wanted = [
        archive(1, asset_type="etf", timeframe="1hour", letter="O"),
        archive(2, asset_type="etf", timeframe="1hour", letter="T"),
        archive(3, asset_type="etf", timeframe="1hour", letter="P"),
        archive(4, asset_type="etf", timeframe="1hour"),
        archive(5, asset_type="etf", timeframe="1hour", letter="O", delisted=True),
        archive(6, "dividends", "etf"),
    ]
    manifest = spark.createDataFrame(wanted, MANIFEST_SCHEMA)
    updates = spark.sql("SELECT 'etf' AS asset_type, DATE'2032-08-06' AS last_update")
    status = {r.archive_id: r.status for r in due_slices(manifest, store.catalog(), updates).collect()}
    assert status == {1: "current", 2: "stale", 3: "missing", 4: "current", 5: "due", 6: "due"}
    assert {r.status for r in due_slices(manifest, store.catalog(), updates, refresh=True).collect()} == {"due"}


def test_period_slices(spark, odd):
    bars, as_of = tables.stored_bars(spark, odd), dt.date(2024, 10, 16)
    days = bars.withColumn("day", new_york_date(F.col("ts"))).filter(F.col("day") <= as_of)
    first = {"full": dt.date(1990, 1, 1), "month": dt.date(2024, 10, 1), "week": dt.date(2024, 10, 14)}
    for period, start in first.items():
        assert period_slice(bars, period, as_of).count() == days.filter(F.col("day") >= start).count()
    latest = days.groupBy("asset_type").agg(F.max("day").alias("day"))
    assert period_slice(bars, "day", as_of).count() == days.join(latest, ["asset_type", "day"]).count()
    with pytest.raises(ValueError):
        period_slice(bars, "quarter", as_of)
