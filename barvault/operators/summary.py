"""Whole-store summaries: spans, counts per kind, rollups and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.model import BAR_COLUMNS, KEY


def bars_summary(bars: DataFrame) -> DataFrame:
    """First bar, last bar and row count over all bars."""
    return bars.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows")
    )


def _series_counts(bars: DataFrame) -> DataFrame:
    """Rows per series: a partial aggregate that shrinks bars to one row per series."""
    return bars.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))


def bar_counts_by_kind(bars: DataFrame) -> DataFrame:
    """Rows (repeats counted) and distinct tickers per asset type and adjustment."""
    return (
        _series_counts(bars)
        .groupBy("asset_type", "adjustment")
        .agg(F.sum("n").alias("rows"), F.count_distinct("ticker").alias("tickers"))
    )


def bar_count_rollup(bars: DataFrame) -> DataFrame:
    """Rows and tickers at every level of asset type, adjustment and timeframe.

    Bars are folded to one row per series before the rollup expands rows
    fourfold, so the expansion costs series, not bars.
    """
    rolled = (
        _series_counts(bars)
        .rollup("asset_type", "adjustment", "timeframe")
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct("ticker").alias("tickers"),
            F.grouping_id().alias("gid"),
        )
    )
    level = (3 - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(
        "asset_type", "adjustment", "timeframe", level.alias("level"), F.col("rows").cast("long"), "tickers"
    )


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Series instants stored more than once, and whether all copies agree (nulls equal)."""
    values = F.struct("open", "high", "low", "close", "volume", "open_interest")
    grouped = bars.groupBy(*KEY, "ts").agg(
        F.count(F.lit(1)).alias("copies"), F.min(values).alias("lo"), F.max(values).alias("hi")
    )
    return grouped.filter(F.col("copies") > 1).select(
        *KEY, "ts", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def bar_sanity(bars: DataFrame) -> DataFrame:
    """Bars breaking a price or volume rule, each with the first rule it breaks."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rule = (
        F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("nonpositive_price"))
        .when(h < lo, F.lit("high_below_low"))
        .when((o > h) | (o < lo), F.lit("open_outside"))
        .when((c > h) | (c < lo), F.lit("close_outside"))
        .when(F.coalesce(v < 0, F.lit(False)), F.lit("negative_volume"))
    )
    return bars.select(*BAR_COLUMNS, rule.alias("rule")).filter(F.col("rule").isNotNull())
