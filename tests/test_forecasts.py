"""Range forecasts on made-up series: what they rest on, and that they beat the mean they start from."""

import datetime as dt
import math
import random

import pytest

from barvault.model import BARS_SCHEMA
from barvault.operators.forecasts import range_forecast
from tests.builders import UTC


def history(change=None):
    """Three series over three years whose ranges vary around a level of their own; ``change`` (ticker, day) makes one bar wide."""
    rng, rows = random.Random(3), []
    for ticker, level in (("CALM", 0.01), ("WILD", 0.05), ("LATE", 0.02)):
        for day in range(400 if ticker == "LATE" else 0, 1000):
            usual = level * rng.uniform(0.5, 1.5)
            width = 1.0 if (ticker, day) == change else usual
            ts = dt.datetime(2030, 1, 1, 20, tzinfo=UTC) + dt.timedelta(days=day)
            rows.append((ts, 10.0, 10.0 * math.exp(width), 10.0, 10.0, 1, None, "fx", None, "1day", ticker))
    return rows


def forecasts(spark, rows):
    start = dt.datetime(2030, 1, 1, 20, tzinfo=UTC).timestamp()
    found = range_forecast(spark.createDataFrame(rows, BARS_SCHEMA)).collect()
    return {(r.ticker, round((r.ts.timestamp() - start) / 86400)): r for r in found}


def test_forecasts_know_no_future(spark):
    plain, changed = (forecasts(spark, history(change)) for change in (None, ("WILD", 500)))
    moved = {key for key, row in plain.items() if changed[key].forecast != pytest.approx(row.forecast, rel=1e-9)}
    assert ("WILD", 501) in moved and any(day >= 730 and ticker == "CALM" for ticker, day in moved)
    assert all(day > 500 if ticker == "WILD" else day >= 730 for ticker, day in moved)


def test_forecasts_beat_the_mean(spark):
    found = forecasts(spark, history())
    assert min(day for _, day in found) == 365 and ("LATE", 400) not in found and len(found) == 2 * 635 + 599
    widths = [math.log(row[2] / row[3]) for row in history() if row[-1] == "CALM"]
    assert found["CALM", 600].baseline == pytest.approx(sum(widths[580:600]) / 20)
    errors = [sum((r.range - r[name]) ** 2 for r in found.values()) for name in ("forecast", "baseline")]
    assert errors[0] < errors[1]


def test_odd_bars(spark):
    """Bars with impossible prices are ignored, repeated ones merge, and one series of two bars gets the baseline's forecast."""

    def bar(year, high, low):
        return (dt.datetime(year, 6, 1, tzinfo=UTC), 1.0, high, low, 1.0, None, None, "crypto", "UNADJUSTED", "1day", "X")

    rows = [bar(2029, 1.0, 2.0), bar(2030, 2.0, 1.0), bar(2030, 1.5, 0.5), bar(2031, 3.0, 3.0), bar(2032, math.inf, 1.0), bar(2032, 1.0, 0.0)]
    (found,) = range_forecast(spark.createDataFrame(rows, BARS_SCHEMA)).collect()
    assert (found.range, found.baseline, found.forecast) == (0.0, pytest.approx(math.log(4)), pytest.approx(math.log(4)))
    assert range_forecast(spark.createDataFrame([], BARS_SCHEMA)).count() == 0
