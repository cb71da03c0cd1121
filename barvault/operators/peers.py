"""The closest peers of each ticker by correlation of returns.

Tickers are dealt into blocks, and one task compares two blocks. It adds up what a
correlation needs, for all its pairs at once, over one range of dates after the other,
so its memory follows the block and not the length of history. Only each ticker's best
peers leave a task. The number of block pairs grows with the square of the number of
tickers, which listings bound; bars are folded to daily returns first.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.frames import written

PEERS = 5
COMMON_DAYS = 60
BLOCK_TICKERS = 256
RANGE_DAYS = 1024
# Correlations equal in so many decimals are a tie.
DECIMALS = 12

_PEERS = "ticker string, peer string, corr double, days long"


def _table(series: pd.DataFrame, first: int, last: int) -> np.ndarray:
    """Returns by ticker and day number from ``first`` up to ``last``; NaN where there is none."""
    found = np.full((len(series), last - first), np.nan)
    for row, (days, returns) in enumerate(zip(series["days"], series["returns"])):
        start, stop = np.searchsorted(days, (first, last))
        found[row, days[start:stop] - first] = returns[start:stop]
    return found


def _exact(one: pd.Series, other: pd.Series) -> float:
    """The correlation of two series over their common days; NaN if either is constant there."""
    _, a, b = np.intersect1d(one["days"], other["days"], return_indices=True)
    x, y = one["returns"][a], other["returns"][b]
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float((x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum()))


def correlations(left: pd.DataFrame, right: pd.DataFrame, common_days: int = COMMON_DAYS) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of every left with every right series.

    Series have ``days`` (ascending day numbers) and ``returns``. A correlation is NaN
    with fewer than ``common_days`` days in common, or if either series is constant there.
    """
    everything = [*left["days"], *right["days"]]
    first, last = min(d[0] for d in everything), max(d[-1] for d in everything) + 1
    # Returns less their mean, so that sums of squares keep their digits.
    middles = [np.array([r.mean() for r in side["returns"]])[:, None] for side in (left, right)]
    n, x, y, xx, yy, xy = np.zeros((6, len(left), len(right)))
    for start in range(first, last, RANGE_DAYS):
        a, b = (_table(side, start, min(start + RANGE_DAYS, last)) - middle for side, middle in zip((left, right), middles))
        there, here = ((~np.isnan(side)).astype(float) for side in (a, b))
        a, b = np.nan_to_num(a), np.nan_to_num(b)
        n += there @ here.T
        x += a @ here.T
        y += there @ b.T
        xx += (a * a) @ here.T
        yy += there @ (b * b).T
        xy += a @ b.T
    enough = n >= common_days
    spread, other_spread = n * xx - x * x, n * yy - y * y
    with np.errstate(all="ignore"):
        found = np.where(enough, (n * xy - x * y) / np.sqrt(spread * other_spread), np.nan)
    # Where next to nothing is left of a sum of squares, rounding could pass for a spread.
    for i, j in zip(*np.nonzero(enough & ((spread <= 1e-6 * n * xx) | (other_spread <= 1e-6 * n * yy)))):
        found[i, j] = _exact(left.iloc[i], right.iloc[j])
    return found, n.astype(np.int64)


def _best(tickers: np.ndarray, peers: np.ndarray, corr: np.ndarray, days: np.ndarray, count: int) -> pd.DataFrame:
    """Each row's ``count`` highest correlations; columns are in ascending order of peer, which breaks ties."""
    order = np.argsort(np.where(np.isnan(corr), np.inf, -corr.round(DECIMALS)), axis=1, kind="stable")[:, :count]
    row, place = np.nonzero(~np.isnan(np.take_along_axis(corr, order, 1)))
    at = order[row, place]
    return pd.DataFrame({"ticker": tickers[row], "peer": peers[at], "corr": corr[row, at], "days": days[row, at]})


def closest_peers(returns: DataFrame, count: int = PEERS, common_days: int = COMMON_DAYS) -> DataFrame:
    """``(ticker, rank, peer, corr, days)``: the ``count`` peers whose returns correlate most with each ticker's.

    ``returns`` has one row per ``ticker`` and ``date`` with its ``ret``; null ones are
    left out. Pairs need ``common_days`` dates in common. Ties go to the smaller peer.
    """
    day = F.struct(F.datediff("date", F.lit("1970-01-01")).alias("day"), "ret")
    known = returns.filter(F.col("ret").isNotNull()).groupBy("ticker").agg(F.sort_array(F.collect_list(day)).alias("days"))
    known = known.filter(F.size("days") >= common_days)
    series = written(known.select("ticker", F.col("days.day").alias("days"), F.col("days.ret").alias("returns")), "returns")
    blocks = max(1, math.ceil(series.count() / BLOCK_TICKERS))
    block, other = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("block", block).withColumn("other", other)
    pairs = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ticker", ignore_index=True)
        left, right = group[group["block"] == key[0]], group[group["block"] == key[1]]
        if not len(left) or not len(right):
            return pd.DataFrame({"ticker": [], "peer": [], "corr": [], "days": []})
        corr, days = correlations(left, right, common_days)
        names, others = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        if key[0] == key[1]:
            # The same sums seen from either side, and no ticker is its own peer.
            corr = np.where(np.tri(len(corr), dtype=bool), corr.T, corr)
            np.fill_diagonal(corr, np.nan)
            return _best(names, others, corr, days, count)
        return pd.concat([_best(names, others, corr, days, count), _best(others, names, corr.T, days.T, count)])

    found = pairs.groupBy("low", "high").applyInPandas(compare, _PEERS)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc(F.round("corr", DECIMALS)), "peer"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("ticker", "rank", "peer", "corr", "days")
