"""Spans and the catalog: measuring, looking up, judging and upserting series spans.

A span is the first bar, last bar and row count of a series. The catalog holds
one span per series key; arriving archives are judged against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.clock import new_york_date
from barvault.functions.frames import broadcast_if_small
from barvault.model import CATALOG_COLUMNS, KEY, RESTATED_ADJUSTMENTS
from barvault.sources.tables import bar_archives

VERDICTS = ("new", "refile", "extend", "conflict_shorter", "conflict_start")


def series_spans(bars: DataFrame, by: list[str] | None = None) -> DataFrame:
    """First ts, last ts and row count per series (and any extra grouping columns).

    A partial aggregate: each task folds its own rows before the shuffle, so a
    hot series costs one row per task, not one task.
    """
    keys = [*(by or []), *KEY]
    return bars.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
    )


def rebuild_catalog(bars: DataFrame) -> DataFrame:
    """The catalog a bar table implies, in catalog column order."""
    return series_spans(bars).select(*CATALOG_COLUMNS)


def arriving_spans(parsed: DataFrame) -> DataFrame:
    """Span of each series each archive carries, from parsed bars with ``archive_id``."""
    return series_spans(parsed, by=["archive_id"]).select("archive_id", *CATALOG_COLUMNS)


def named_series(named: DataFrame, manifest: DataFrame) -> DataFrame:
    """Series keys each bar archive names: its tags with each named ticker."""
    tags = broadcast_if_small(bar_archives(manifest).select("archive_id", "asset_type", "adjustment", "timeframe"))
    return named.join(tags, "archive_id").select("archive_id", *KEY)


def held_spans(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Held span of every named series the catalog has; others give no row."""
    return series.join(catalog, KEY, "inner").select("archive_id", *CATALOG_COLUMNS)


def verdict(first_ts, last_ts, held_first, held_last):
    """The reconcile rule as a column: how an arriving span relates to the held one."""
    return (
        F.when(held_first.isNull(), F.lit("new"))
        .when(first_ts != held_first, F.lit("conflict_start"))
        .when(last_ts == held_last, F.lit("refile"))
        .when(last_ts > held_last, F.lit("extend"))
        .otherwise(F.lit("conflict_shorter"))
    )


def judge_against_catalog(arriving: DataFrame, catalog: DataFrame) -> DataFrame:
    """Arriving spans with the span the catalog holds of the same series, and the verdict."""
    held = catalog.select(
        *(F.col(k).alias(f"_{k}") for k in KEY), F.col("first_ts").alias("held_first"), F.col("last_ts").alias("held_last")
    )
    # Null key values match each other, as they do when a series is replaced.
    joined = arriving.join(held, [arriving[k].eqNullSafe(held[f"_{k}"]) for k in KEY], "left")
    return joined.drop(*(f"_{k}" for k in KEY)).withColumn(
        "verdict", verdict(F.col("first_ts"), F.col("last_ts"), F.col("held_first"), F.col("held_last"))
    )


def filed_before(*columns: str) -> list[F.Column]:
    """``columns`` of the filing of the same series that came just before in ``turn``; null for its first."""
    order = Window.partitionBy(*KEY).orderBy("turn")
    return [F.lag(c).over(order) for c in columns]


def first_conflict(arriving: DataFrame, catalog: DataFrame) -> int | None:
    """The first ``turn`` whose spans contradict the store, if all archives before it are filed in turn."""
    first, last = filed_before("first_ts", "last_ts")
    chained = arriving.withColumn("_first", first).withColumn("_last", last)
    judged = judge_against_catalog(chained, catalog)
    held_first = F.coalesce("_first", "held_first")
    held_last = F.when(F.col("_first").isNotNull(), F.col("_last")).otherwise(F.col("held_last"))
    conflicts = judged.filter(verdict(F.col("first_ts"), F.col("last_ts"), held_first, held_last).startswith("conflict"))
    return conflicts.agg(F.min("turn")).first()[0]


def span_reconcile(arriving: DataFrame, catalog: DataFrame) -> DataFrame:
    """The verdict on each series of each archive, from ``arriving_spans`` and a catalog."""
    return judge_against_catalog(arriving, catalog).select(
        "archive_id", *KEY, "first_ts", "last_ts", "held_first", "held_last", "verdict"
    )


def conflict_report(reconciled: DataFrame) -> DataFrame:
    """Conflicting tickers per archive, numbered in byte order of ticker."""
    conflicts = reconciled.filter(F.col("verdict").startswith("conflict"))
    order = Window.partitionBy("archive_id").orderBy("ticker", *KEY)
    return conflicts.select(
        "archive_id",
        F.row_number().over(order).alias("position"),
        "ticker",
        "verdict",
        "held_first",
        "held_last",
        "first_ts",
        "last_ts",
    )


def catalog_upsert(catalog: DataFrame, arriving: DataFrame) -> DataFrame:
    """Replace catalog rows whose key (null-safe) arrives again; keep the rest."""
    arriving = arriving.select(*CATALOG_COLUMNS)
    keys = arriving.select(*[F.col(k).alias(f"_{k}") for k in KEY])
    condition = [catalog[k].eqNullSafe(keys[f"_{k}"]) for k in KEY]
    kept = catalog.join(keys, condition, "left_anti")
    return kept.select(*CATALOG_COLUMNS).unionByName(arriving)


def ingest_summary(named: DataFrame, parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per bar archive: distinct tickers named (empty members too) and bar rows carried."""
    tickers = named.groupBy("archive_id").agg(F.count_distinct("ticker").alias("tickers"))
    rows = parsed.groupBy("archive_id").agg(F.count(F.lit(1)).alias("rows"))
    every = bar_archives(manifest).select("archive_id")
    return (
        every.join(tickers, "archive_id", "left")
        .join(rows, "archive_id", "left")
        .select(
            "archive_id",
            F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def is_restated_partial(manifest: DataFrame) -> F.Column:
    """A restated series offered as less than its full history, outside a delisted archive."""
    return (
        F.col("adjustment").isin(*RESTATED_ADJUSTMENTS)
        & ~F.coalesce(F.col("period") == "full", F.lit(False))
        & ~F.col("is_delisted")
    )


def restated_guard(manifest: DataFrame) -> DataFrame:
    """Bar archives refused before parsing: a restated series as a partial period."""
    return bar_archives(manifest).filter(is_restated_partial(manifest)).select(
        "archive_id", "adjustment", "period"
    )


def last_bar(catalog: DataFrame, asset_type=None, adjustment=None, timeframe=None, ticker_prefix=None) -> DataFrame:
    """Newest ``last_ts`` over catalog rows matching a partial key and a ticker prefix.

    The prefix is upper-cased. One row; ``last_ts`` is null when nothing matches.
    """
    selected = catalog
    for column, value in (("asset_type", asset_type), ("adjustment", adjustment), ("timeframe", timeframe)):
        if value is not None:
            selected = selected.filter(F.col(column) == value)
    if ticker_prefix is not None:
        selected = selected.filter(F.col("ticker").startswith(ticker_prefix.upper()))
    return selected.agg(F.max("last_ts").alias("last_ts"))


def due_slices(manifest: DataFrame, catalog: DataFrame, updates: DataFrame, refresh: bool = False) -> DataFrame:
    """Which requested archive slices are due, and which the held series already cover.

    A bar archive's slice is its series tags and a ticker prefix (its letter;
    null: all tickers). The catalog gives the newest instant of each series, and
    slices pick their series by tags and ``startswith``.
    """
    held = broadcast_if_small(catalog.select(*KEY, F.col("last_ts").alias("newest")))
    slices = manifest.select(
        "archive_id", "kind", "asset_type", "adjustment", "timeframe", "letter", "is_delisted"
    )
    matched = slices.join(
        held,
        (slices.kind == "bars")
        & (slices.asset_type == held.asset_type)
        & (slices.adjustment == held.adjustment)
        & (slices.timeframe == held.timeframe)
        & (slices.letter.isNull() | held.ticker.startswith(slices.letter)),
        "left",
    )
    newest = matched.groupBy(
        slices.archive_id, slices.kind, slices.asset_type, slices.is_delisted
    ).agg(F.max("newest").alias("newest_ts"))
    # One update per asset type: bounded by the asset-type domain.
    dated = newest.join(F.broadcast(updates.select("asset_type", "last_update")), "asset_type", "left")
    is_bars = F.col("kind") == "bars"
    status = (
        F.when(~is_bars | F.col("is_delisted") | F.lit(refresh), F.lit("due"))
        .when(F.col("newest_ts").isNull(), F.lit("missing"))
        .when(new_york_date(F.col("newest_ts")) >= F.col("last_update"), F.lit("current"))
        .otherwise(F.lit("stale"))
    )
    return dated.select(
        "archive_id", status.alias("status"), F.when(is_bars, F.col("newest_ts")).alias("newest_ts")
    )


def series_staleness(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Per stored series: New York date of its newest bar, the vendor's last update, days behind.

    ``status`` is ``current`` when the newest bar's date reaches the update,
    ``stale`` when it does not, and ``unknown`` when the vendor states no date.
    """
    newest = bars.groupBy(*KEY).agg(F.max("ts").alias("last_ts"))
    # One update per asset type: bounded by the asset-type domain.
    dated = newest.join(F.broadcast(updates.select("asset_type", "last_update")), "asset_type", "left").withColumn(
        "last_date", new_york_date(F.col("last_ts"))
    )
    behind = F.greatest(F.datediff(F.col("last_update"), F.col("last_date")), F.lit(0))
    status = (
        F.when(F.col("last_update").isNull(), F.lit("unknown"))
        .when(F.col("last_date") >= F.col("last_update"), F.lit("current"))
        .otherwise(F.lit("stale"))
    )
    return dated.select(*KEY, "last_ts", "last_date", "last_update", behind.alias("days_behind"), status.alias("status"))
