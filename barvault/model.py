"""Schemas, series keys and the value domains of the bar store."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four columns that name a series, in store (and directory) order.
KEY = ["asset_type", "adjustment", "timeframe", "ticker"]

PRICE_COLUMNS = ["open", "high", "low", "close"]

BAR_COLUMNS = ["ts", *PRICE_COLUMNS, "volume", "open_interest", *KEY]

BARS_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("open_interest", LongType()),
        StructField("asset_type", StringType()),
        StructField("adjustment", StringType()),
        StructField("timeframe", StringType()),
        StructField("ticker", StringType()),
    ]
)

CATALOG_COLUMNS = [*KEY, "first_ts", "last_ts", "rows"]

CATALOG_SCHEMA = StructType(
    [
        StructField("asset_type", StringType()),
        StructField("adjustment", StringType()),
        StructField("timeframe", StringType()),
        StructField("ticker", StringType()),
        StructField("first_ts", TimestampType()),
        StructField("last_ts", TimestampType()),
        StructField("rows", LongType()),
    ]
)

LISTING_COLUMNS = ["asset_type", "ticker", "full_name", "start_date", "end_date", "is_delisted"]

LISTING_SCHEMA = StructType(
    [
        StructField("asset_type", StringType()),
        StructField("ticker", StringType()),
        StructField("full_name", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("is_delisted", BooleanType()),
    ]
)

SERVED_LISTING_SCHEMA = StructType([*LISTING_SCHEMA, StructField("served_at", TimestampType())])

SPLITS_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("ratio", DoubleType()),
        StructField("asset_type", StringType()),
    ]
)

DIVIDENDS_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("amount", DoubleType()),
        StructField("asset_type", StringType()),
    ]
)

CONTRACT_DATES_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("contract", StringType()),
        StructField("asset_type", StringType()),
    ]
)

# Asset types the vendor serves.
ASSET_TYPES = ("stock", "etf", "index", "futures", "crypto", "fx", "options")

# Bars arrive stamped with the New York wall clock, except crypto, stamped in UTC.
NEW_YORK = "America/New_York"
UTC = "UTC"
UTC_STAMPED_ASSET_TYPES = ("crypto",)

# Asset types with an exchange session, and that session as minutes of the
# New York day: 09:30 inclusive to 16:00 exclusive.
SESSION_ASSET_TYPES = ("stock", "etf", "index")
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60

# Adjustments whose history the vendor rewrites; only full-history archives of
# these may be filed (delisted archives excepted).
RESTATED_ADJUSTMENTS = ("adj_split", "adj_splitdiv", "contin_adj_ratio", "contin_adj_absolute")

# Timeframes, finest first, with their length in minutes.
TIMEFRAME_MINUTES = {"1min": 1, "5min": 5, "30min": 30, "1hour": 60, "1day": 1440}
INTRADAY_TIMEFRAMES = ("1min", "5min", "30min", "1hour")

# Futures month codes in calendar order, January to December.
FUTURES_MONTH_CODES = "FGHJKMNQUVXZ"

DELISTED_SUFFIX = "-DELISTED"

ARCHIVE_KINDS = ("bars", "splits", "dividends", "contract_dates")
