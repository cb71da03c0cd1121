"""Forecasts learned from the stored history."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.clock import local_date
from barvault.functions.frames import written

SERIES = ["asset_type", "adjustment", "ticker"]
BASE_BARS = 20
# Each coefficient is held back as if so many more bars had shown none.
PRIOR_BARS = 50
_SIGNS = ["_one", "_base", "_last", "_week", "_ever"]


def range_forecast(bars: DataFrame) -> DataFrame:
    """``(asset_type, adjustment, ticker, ts, range, baseline, forecast)``: each daily bar's trading range and its forecast.

    ``range`` is ln(high / low) and ``baseline`` the mean of the BASE_BARS bars before. The
    forecast corrects the baseline by how the last bar, the last five and the whole history
    of the series differ from it. How much each counts is fitted once a year, by least
    squares over all bars of earlier years, so no forecast knows its own year. The sums
    this needs are one row per calendar year, and only they reach the driver. Bars of the
    first year and each series' first bar get no row. Repeated bars merge; bars with
    impossible prices are ignored.
    """
    high, low = F.col("high"), F.col("low")
    sound = (F.col("timeframe") == "1day") & (low > 0) & (high < float("inf")) & (high >= low)
    merged = bars.filter(sound).groupBy(*SERIES, "ts").agg(F.max("high").alias("high"), F.min("low").alias("low"))
    span = F.when(high / low < float("inf"), F.log(high / low)).otherwise(F.log(high) - F.log(low))
    ranges = merged.select(*SERIES, "ts", span.alias("range"))
    history = Window.partitionBy(*SERIES).orderBy("ts")

    def before(count: int) -> F.Column:
        """The mean range of up to so many bars before."""
        return F.avg("range").over(history.rowsBetween(-count, -1))

    known = ranges.select(
        "*",
        F.year(local_date(F.col("ts"), F.col("asset_type"))).alias("_year"),
        before(BASE_BARS).alias("baseline"),
        before(1).alias("_last"),
        before(5).alias("_week"),
        F.avg("range").over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("_ever"),
    )
    differ = {name: F.col(name) - F.col("baseline") for name in ("_last", "_week", "_ever")}
    signs = written(known.withColumns({"_one": F.lit(1.0), "_base": F.col("baseline"), **differ}), "range-signs")
    weights = bars.sparkSession.createDataFrame(_yearly_weights(signs), "_year int, _w array<double>")
    told = F.col("baseline") + sum(F.col(name) * F.get("_w", i) for i, name in enumerate(_SIGNS))
    # One row per calendar year.
    return signs.filter(F.col("baseline").isNotNull()).join(F.broadcast(weights), "_year").select(
        *SERIES, "ts", "range", "baseline", F.greatest(told, F.lit(0.0)).alias("forecast")
    )


def _yearly_weights(signs: DataFrame) -> list[tuple[int, list[float]]]:
    """(year, weight of each sign) for every year with bars but the first, fitted on the years before it."""
    wanted = F.col("range") - F.col("baseline")
    products = [F.col(a) * F.col(b) for a in _SIGNS for b in _SIGNS] + [F.col(a) * wanted for a in _SIGNS]
    sums = signs.groupBy("_year").agg(F.count("baseline").alias("n"), F.array(*(F.coalesce(F.sum(p), F.lit(0.0)) for p in products)).alias("sums"))
    size, n, total, found = len(_SIGNS), 0, np.zeros(len(products)), []
    for place, row in enumerate(sums.orderBy("_year").collect()):
        if place:
            square, aims = total[: size * size].reshape(size, size), total[size * size :]
            held = np.diag(np.diag(square) * PRIOR_BARS / max(n, 1))
            found.append((row["_year"], np.linalg.lstsq(square + held, aims, rcond=1e-12)[0].tolist()))
        n, total = n + row.n, total + np.array(row.sums)
    return found
