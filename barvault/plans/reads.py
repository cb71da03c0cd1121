"""Reads and summaries of a held bar table, with their documented defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barvault.functions.frames import work_folder
from barvault.operators import selection, spans, summary
from barvault.sources import tables
from barvault.store import BarStore

# Defaults of the documented read: regular-session one-minute stock bars of
# two tickers, one of them unknown, for one week of New York days.
READ_DEFAULTS = dict(
    asset_type="stock",
    adjustment=None,
    timeframe="1min",
    tickers={"KRVX", "NOPE"},
    start=dt.date(2024, 1, 8),
    end=dt.date(2024, 1, 12),
    hours="regular",
)


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars selected by series, tickers, New York days and session."""
    return selection.read_bars(tables.stored_bars(spark, folder), **READ_DEFAULTS)


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """All daily stock bars across every adjustment."""
    return selection.select_series(tables.stored_bars(spark, folder), asset_type="stock", timeframe="1day")


def select_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of a ticker list with a repeat, a wrong case and an unknown symbol."""
    return selection.select_tickers(tables.stored_bars(spark, folder), ["KRVX", "krvx", "ZZZZZ9", "KRVX"])


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the New York days 2024-03-08 to 2024-03-11, across the spring clock change."""
    return selection.date_range(tables.stored_bars(spark, folder), dt.date(2024, 3, 8), dt.date(2024, 3, 11))


def regular_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-session bars of stock, ETF and index series."""
    return selection.regular_hours(tables.stored_bars(spark, folder), ["stock", "etf", "index"])


def last_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Newest one-minute stock bar among tickers starting with "K"."""
    catalog = spans.rebuild_catalog(tables.stored_bars(spark, folder))
    return spans.last_bar(catalog, asset_type="stock", timeframe="1min", ticker_prefix="k")


def bars_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.bars_summary(tables.stored_bars(spark, folder))


def bar_counts_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    return summary.bar_counts_by_kind(tables.stored_bars(spark, folder))


def bar_count_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return summary.bar_count_rollup(tables.stored_bars(spark, folder))


def duplicate_bars(spark: SparkSession, folder: str) -> DataFrame:
    return summary.duplicate_bars(tables.stored_bars(spark, folder))


def bar_sanity(spark: SparkSession, folder: str) -> DataFrame:
    return summary.bar_sanity(tables.stored_bars(spark, folder))


def rebuild_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalog of the held bars as a store's catalog and read it back."""
    store = BarStore(spark, work_folder(spark, "rebuild-catalog"))
    store.publish_catalog(spans.rebuild_catalog(tables.stored_bars(spark, folder)))
    return store.catalog()


def bars_export(spark: SparkSession, folder: str) -> DataFrame:
    """A store read handed over as a temporary view, queried back with ``spark.sql``.

    The held bars are filed into a store, its tables are registered as views,
    and the per-series export is the SQL answer; ``toPandas``/``toArrow`` of
    any store read work the same way.
    """
    store = BarStore(spark, work_folder(spark, "export"))
    store.seed(tables.stored_bars(spark, folder))
    store.register_views(prefix="barvault_")
    return spark.sql(
        """
        SELECT b.asset_type, b.adjustment, b.timeframe, b.ticker,
               count(*) AS rows, min(b.ts) AS first_ts, max(b.ts) AS last_ts,
               c.rows = count(*) AS catalog_agrees
        FROM barvault_bars b
        JOIN barvault_catalog c USING (asset_type, adjustment, timeframe, ticker)
        GROUP BY b.asset_type, b.adjustment, b.timeframe, b.ticker, c.rows
        """
    )


def backtest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-session stock bars as one CSV file per series; the manifest of the files."""
    store = BarStore(spark, work_folder(spark, "backtest"), base=tables.stored_bars(spark, folder))
    out = work_folder(spark, "backtest-files").removeprefix("file:")
    return store.export(out, asset_type="stock", hours="regular").drop("asset_type")
