"""Approximate aggregates against exact ones, exports, inferred scans and restarts."""

from pyspark.sql import functions as F

from barvault.plans import analytics, reads, side_tables
from barvault.sources import tables


def test_approx_distinct_tickers_within_bounds(spark, odd):
    exact = tables.stored_bars(spark, odd).groupBy("asset_type", "timeframe").agg(F.count_distinct("ticker").alias("n"))
    got = analytics.approx_distinct_tickers(spark, odd).join(exact, ["asset_type", "timeframe"])
    for r in got.collect():
        assert 1 <= r.approx_tickers <= r.n * 1.05 and abs(r.approx_tickers - r.n) <= 0.05 * r.n + 1e-9


def _rank_ok(values, estimate, q, tol=0.01):
    n = len(values)
    below = sum(v < estimate for v in values)
    at_or_below = sum(v <= estimate for v in values)
    return below - tol * n <= q * n <= at_or_below + tol * n


def test_approx_volume_quantiles_ranks(spark, odd):
    bars = tables.stored_bars(spark, odd).filter(F.col("volume").isNotNull())
    groups = {}
    for r in bars.select("asset_type", "timeframe", "volume").collect():
        groups.setdefault((r.asset_type, r.timeframe), []).append(r.volume)
    for r in analytics.approx_volume_quantiles(spark, odd).collect():
        values = groups[(r.asset_type, r.timeframe)]
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, est, q), (r, q)


def test_approx_price_range_p99(spark, odd):
    bars = tables.stored_bars(spark, odd).filter((F.col("timeframe") != "1day") & (F.col("close") > 0))
    groups = {}
    for r in bars.select("asset_type", ((F.col("high") - F.col("low")) / F.col("close")).alias("r")).collect():
        groups.setdefault(r.asset_type, []).append(r.r)
    for r in analytics.approx_price_range_percentiles(spark, odd).collect():
        assert r.rows == len(groups[r.asset_type])
        assert _rank_ok(groups[r.asset_type], r.p99, 0.99)


def test_bars_export_round_trips(spark, smallest):
    exported = reads.bars_export(spark, smallest)
    assert exported.filter(~F.col("catalog_agrees")).count() == 0
    assert exported.agg(F.sum("rows")).first()[0] == tables.stored_bars(spark, smallest).count()
    assert spark.sql("SELECT count(*) FROM barvault_bars").first()[0] == tables.stored_bars(spark, smallest).count()


def test_inferred_scan_reads_every_data_line(spark, smallest):
    scanned = side_tables.metafile_inferred_scan(spark, smallest)
    lines = tables.metafile_lines(spark, smallest)
    data = lines.filter(~F.col("member").startswith("_") & ~F.col("member").startswith("._"))
    data = data.filter(F.trim(F.regexp_replace("line", "\r$", "")) != "")
    assert scanned.count() == data.count()
    types = dict(scanned.dtypes)
    assert (types["_c0"], types["_c1_double"], types["_c1_string"]) == ("date", "double", "string")
    assert scanned.filter("(kind = 'contract_dates') = (_c1_string IS NULL)").isEmpty()


def test_rolling_volatility_matches_direct_computation(spark, smallest):
    import math
    import statistics

    returns = analytics.daily_returns(spark, smallest).collect()
    by_series = {}
    for r in returns:
        by_series.setdefault((r.asset_type, r.adjustment, r.timeframe, r.ticker), []).append(r)
    got = {(r.asset_type, r.adjustment, r.timeframe, r.ticker, r.date): r.vol for r in analytics.rolling_volatility(spark, smallest).collect()}
    for key, rows in by_series.items():
        rows.sort(key=lambda r: r.date)
        for i in range(19, len(rows)):
            window = [r.ret for r in rows[i - 19 : i + 1]]
            want = None
            if all(x is not None and 1 + x > 0 for x in window):
                want = statistics.stdev(math.log(1 + x) for x in window)
            have = got[(*key, rows[i].date)]
            assert (want is None and have is None) or math.isclose(want, have, rel_tol=1e-9, abs_tol=1e-12)
