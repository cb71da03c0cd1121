"""Listings against bars: attribution, reused symbols and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.clock import new_york_date
from barvault.functions.frames import broadcast_if_small
from barvault.functions.names import bare_symbol
from barvault.model import BAR_COLUMNS, KEY, LISTING_COLUMNS


def attribute_listing(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Each bar with the holder(s) of its symbol on its New York date; no holder gives nulls.

    An equi-join on asset type and bare symbol with the tenure as a range
    condition; the listing side is broadcast after a size check, so the bars
    are never shuffled and a hot symbol costs nothing extra.
    """
    holders = broadcast_if_small(
        listing.select(
            F.col("asset_type").alias("l_asset_type"),
            F.col("ticker").alias("l_ticker"),
            "full_name",
            "start_date",
            "end_date",
            "is_delisted",
        ).distinct()
    )
    keyed = bars.withColumn("_symbol", bare_symbol(F.col("ticker"))).withColumn("_day", new_york_date(F.col("ts")))
    condition = (
        (keyed.asset_type == holders.l_asset_type)
        & (keyed._symbol == holders.l_ticker)
        & (keyed._day >= holders.start_date)
        & (keyed._day <= holders.end_date)
    )
    return keyed.join(holders, condition, "left").select(
        *BAR_COLUMNS, "full_name", "start_date", "end_date", "is_delisted"
    )


def reused_symbols(listing: DataFrame) -> DataFrame:
    """Every pair of distinct listing rows sharing asset type and symbol, with days of overlap.

    The output is the pairs themselves, so its size is the number of holders
    squared per symbol, which listings keep to a handful.
    """
    rows = listing.select(*LISTING_COLUMNS).distinct()
    a = rows.select(
        "asset_type",
        "ticker",
        F.col("full_name").alias("a_name"),
        F.col("start_date").alias("a_start"),
        F.col("end_date").alias("a_end"),
        F.col("is_delisted").alias("a_delisted"),
    )
    b = rows.select(
        "asset_type",
        "ticker",
        F.col("full_name").alias("b_name"),
        F.col("start_date").alias("b_start"),
        F.col("end_date").alias("b_end"),
        F.col("is_delisted").alias("b_delisted"),
    )
    pairs = a.join(b, ["asset_type", "ticker"]).filter(_sort_key("a") < _sort_key("b"))
    overlap = F.datediff(F.least("a_end", "b_end"), F.greatest("a_start", "b_start")) + 1
    return pairs.select(
        "asset_type",
        "ticker",
        "a_name",
        "a_start",
        "a_end",
        "a_delisted",
        "b_name",
        "b_start",
        "b_end",
        "b_delisted",
        F.greatest(overlap, F.lit(0)).cast("int").alias("overlap_days"),
    )


def _sort_key(side: str) -> F.Column:
    """Order of listing rows within a symbol: start, end, delisted, name."""
    return F.struct(
        F.col(f"{side}_start"), F.col(f"{side}_end"), F.col(f"{side}_delisted"), F.col(f"{side}_name")
    )


def reused_symbol_groups(listing: DataFrame) -> DataFrame:
    """Chains of holders of one symbol linked by overlapping tenure (connected components).

    Intervals sorted by start form a new chain whenever a start falls after
    every earlier end; a running maximum finds those breaks. A tenure that ends
    before it starts holds no day and stays alone.
    """
    every = listing.select(*LISTING_COLUMNS).distinct()
    rows, empty = every.filter("end_date >= start_date"), every.filter("end_date < start_date")
    symbol = ["asset_type", "ticker"]
    by_start = Window.partitionBy(*symbol).orderBy("start_date", "end_date", "is_delisted", "full_name")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end_date").over(earlier)
    starts_chain = F.when(reach.isNull() | (F.col("start_date") > reach), 1).otherwise(0)
    chained = rows.withColumn("_new", starts_chain).withColumn(
        "_chain", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    chain = Window.partitionBy(*symbol, "_chain")
    groups = chained.select(
        *LISTING_COLUMNS,
        F.min("start_date").over(chain).alias("group_start"),
        F.count(F.lit(1)).over(chain).cast("int").alias("group_size"),
    )
    return groups.unionByName(empty.select("*", F.col("start_date").alias("group_start"), F.lit(1).alias("group_size")))


def stored_symbols(bars: DataFrame) -> DataFrame:
    """Distinct series keys of the bars with their bare symbol (a partial aggregate)."""
    return bars.select(*KEY).distinct().withColumn("symbol", bare_symbol(F.col("ticker")))


def unlisted_series(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored series whose bare symbol no listing of the same asset type names."""
    listed = listing.select("asset_type", F.col("ticker").alias("symbol")).distinct()
    return stored_symbols(bars).join(listed, ["asset_type", "symbol"], "left_anti").select(*KEY)


def listed_without_bars(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed symbols of an asset type with no stored series under that bare symbol."""
    held = stored_symbols(bars).select("asset_type", F.col("symbol").alias("ticker")).distinct()
    return listing.select("asset_type", "ticker").distinct().join(held, ["asset_type", "ticker"], "left_anti")


def listing_coverage(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Per stored series: bars, bars some listed holder covers, and bars with several holders.

    Bars are first counted per series and New York date (a partial
    aggregate), holders are counted per symbol and date on those days only,
    and the two meet on an equi-join, so no bar is paired with a holder.
    """
    per_day = bars.groupBy(*KEY, new_york_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = per_day.select("asset_type", bare_symbol(F.col("ticker")).alias("symbol"), "day").distinct()
    holders = broadcast_if_small(
        listing.select(*LISTING_COLUMNS).distinct().select(
            F.col("asset_type").alias("l_type"), F.col("ticker").alias("l_symbol"), "start_date", "end_date"
        )
    )
    held = days.join(
        holders,
        (days.asset_type == holders.l_type)
        & (days.symbol == holders.l_symbol)
        & (days.day >= holders.start_date)
        & (days.day <= holders.end_date),
    ).groupBy("asset_type", "symbol", "day").agg(F.count(F.lit(1)).alias("holders"))
    keyed = per_day.withColumn("symbol", bare_symbol(F.col("ticker")))
    joined = keyed.join(held, ["asset_type", "symbol", "day"], "left")
    holders_n = F.coalesce(F.col("holders"), F.lit(0))
    return joined.groupBy(*KEY).agg(
        F.sum("n").alias("bars"),
        F.sum(F.when(holders_n >= 1, F.col("n")).otherwise(0)).alias("covered"),
        F.sum(F.when(holders_n > 1, F.col("n")).otherwise(0)).alias("ambiguous"),
    ).withColumn("covered_share", F.col("covered") / F.col("bars"))
