"""What filings change in the stored series, by hand and against snapshots taken between filings."""

import datetime as dt
from collections import Counter, defaultdict

from barvault.model import BARS_SCHEMA, KEY
from barvault.operators.changes import series_changes
from tests.builders import UTC


def bar(minute, close=5.0, volume=None, ticker="MADE"):
    """A made-up bar of one series."""
    return (dt.datetime(2032, 5, 4, 15, minute, tzinfo=UTC), 5.0, 9.0, 1.0, close, volume, None, "fx", None, "1min", ticker)


def test_changes_by_hand(spark):
    held = [bar(1), bar(2), bar(3, 6.0), bar(4), bar(4), bar(5), bar(6, volume=3), bar(7, ticker="OTHER")]
    arriving = [bar(2), bar(3, 7.0), bar(4), bar(5), bar(5, 8.0), bar(6), bar(8), bar(9), bar(9), bar(1, ticker="NEW")]
    found = series_changes(spark.createDataFrame(held, BARS_SCHEMA), spark.createDataFrame(arriving, BARS_SCHEMA))
    rows = {r.ticker: (r.added, r.removed, r.revised, r.same, r.first_changed) for r in found.collect()}
    first = spark.createDataFrame(held[:1], BARS_SCHEMA).first().ts
    assert rows == {"MADE": (2, 1, 4, 1, first), "NEW": (1, 0, 0, 0, None)}


def snapshot(store):
    """By series and instant, how often each bar occurs."""
    found = defaultdict(lambda: defaultdict(Counter))
    for row in store.all_bars().collect():
        found[tuple(row[k] for k in KEY)][row.ts][tuple(row[c] for c in ("open", "high", "low", "close", "volume", "open_interest"))] += 1
    return found
