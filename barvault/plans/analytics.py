"""Analytics and derived series over the held bars and loaded side tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.model import BAR_COLUMNS
from barvault.operators import adjust, analytics, backtests, events, forecasts, futures, listings, peers, resample, selection, spans
from barvault.plans.side_tables import ACTIONS, metafile_rows
from barvault.sources import listing, tables


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stored_bars(spark, folder)


def _metafile(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return metafile_rows(tables.archives(spark, folder), tables.metafile_lines(spark, folder), kind)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_returns(_bars(spark, folder)).drop("ts")


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_volatility(analytics.daily_returns(_bars(spark, folder)))


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_vwap(_bars(spark, folder))


def top_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_volume_by_day(_bars(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.series_gaps(_bars(spark, folder))


def session_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.session_volume_profile(_bars(spark, folder))


def open_interest_leader(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.open_interest_leader(_bars(spark, folder))


def asof_index_join(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.asof_index_join(_bars(spark, folder))


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_tickers(_bars(spark, folder))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_volume_quantiles(_bars(spark, folder))


def approx_price_range_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_price_range_percentiles(_bars(spark, folder))


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Minute, five-minute and half-hour series folded to hourly bars."""
    return resample.resample(_bars(spark, folder), "1hour", sources=("1min", "5min", "30min"))


def resample_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    return resample.resample_to_daily(_bars(spark, folder))


def timeframe_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return resample.timeframe_consistency(_bars(spark, folder))


def period_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Week-to-date bars as of 2024-12-31 for tickers starting with "K"."""
    return selection.period_slice(_bars(spark, folder), "week", dt.date(2024, 12, 31), "k").select(*BAR_COLUMNS)


def adjust_splits(spark: SparkSession, folder: str) -> DataFrame:
    return adjust.adjust_splits(_bars(spark, folder), _metafile(spark, folder, "splits"))


def adjust_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return adjust.adjust_dividends(
        _bars(spark, folder), _metafile(spark, folder, "splits"), _metafile(spark, folder, "dividends")
    )


def _continuous(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    return futures.continuous_futures(_bars(spark, folder), _metafile(spark, folder, "contract_dates"), mode)


def continuous_futures_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _continuous(spark, folder, "ratio")


def continuous_futures_absolute(spark: SparkSession, folder: str) -> DataFrame:
    return _continuous(spark, folder, "absolute")


def continuous_futures_unadjusted(spark: SparkSession, folder: str) -> DataFrame:
    return _continuous(spark, folder, "unadjusted")


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return listing.valid_listing(tables.listing_lines(spark, folder))


def attribute_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.attribute_listing(_bars(spark, folder), _listing(spark, folder))


def reused_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return listings.reused_symbols(_listing(spark, folder))


def reused_symbol_groups(spark: SparkSession, folder: str) -> DataFrame:
    return listings.reused_symbol_groups(_listing(spark, folder))


def unlisted_series(spark: SparkSession, folder: str) -> DataFrame:
    return listings.unlisted_series(_bars(spark, folder), _listing(spark, folder))


def listed_without_bars(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listed_without_bars(_bars(spark, folder), _listing(spark, folder))


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series, how many bars a listed holder covers and how many have several."""
    return listings.listing_coverage(_bars(spark, folder), _listing(spark, folder))


def series_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series, how far its newest bar lags the vendor's last update."""
    return spans.series_staleness(_bars(spark, folder), tables.source_updates(spark, folder))


def _stock_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Split-adjusted daily returns of stocks."""
    stocks = adjust_splits(spark, folder).filter((F.col("asset_type") == "stock") & (F.col("timeframe") == "1day"))
    return analytics.daily_returns(stocks)


def closest_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's five closest peers by correlation of split-adjusted daily returns."""
    return peers.closest_peers(_stock_returns(spark, folder))


def event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Average abnormal returns of stocks on the trading days around their splits and ex-dividend dates."""
    actions = [_metafile(spark, folder, kind).select(F.lit(action).alias("action"), "ticker", "date") for kind, action in ACTIONS.items()]
    return events.event_study(_stock_returns(spark, folder), actions[0].unionByName(actions[1]))


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns of stocks and ETFs by their momentum, on total-return prices."""
    return backtests.momentum_backtest(adjust_dividends(spark, folder))


def opening_range_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of an opening-range breakout on unadjusted one-minute stock bars."""
    minutes = _bars(spark, folder).filter((F.col("adjustment") == "UNADJUSTED") & (F.col("timeframe") == "1min"))
    return backtests.opening_range_backtest(selection.regular_hours(minutes, "stock"))


def trend_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly profit of trend following per asset type: total-return equities, continuous futures, and the rest as stored."""
    plain = _bars(spark, folder).filter((F.col("adjustment") == "UNADJUSTED") & F.col("asset_type").isin("index", "fx", "crypto"))
    columns = ["asset_type", "ticker", "timeframe", "ts", "close"]
    series = adjust_dividends(spark, folder).select(*columns).unionByName(plain.select(*columns)).filter(F.col("timeframe") == "1day")
    return backtests.trend_walk_forward(series.unionByName(continuous_futures_ratio(spark, folder).select(*columns)))


def range_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily bar's trading range beside its forecast and the mean of the bars before."""
    return forecasts.range_forecast(_bars(spark, folder))
