"""barvault: a Spark-native store and toolkit for historical OHLCV market data.

Vendor archives of headerless CSV price bars are parsed into one typed,
time-zone-correct bar table, filed into a Parquet store partitioned by series
key, checked against a catalog of per-series spans, and served back as
DataFrames selected by asset type, adjustment, timeframe, ticker, calendar days
and trading session. Side tables (splits, dividends, futures roll dates, ticker
listings) are loaded the same way, and derived series (resampled, adjusted,
continuous futures) are built with DataFrame operations.
"""

from barvault.model import BAR_COLUMNS, BARS_SCHEMA, CATALOG_SCHEMA, KEY

__all__ = ["BAR_COLUMNS", "BARS_SCHEMA", "CATALOG_SCHEMA", "KEY"]
