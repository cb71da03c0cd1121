"""Queries whose answer on the given tables is often empty, on made-up rows with answers worked out by hand."""

import datetime as dt
from barvault.operators.listings import reused_symbol_groups
from barvault.operators.spans import restated_guard
from tests.builders import UTC, archive, frames


def bar(ts, close, asset_type="stock", timeframe="1min", ticker="OMBRIX", volume=5):
    close = float(close)
    return (ts.replace(tzinfo=UTC), close, close + 1, close - 1, close, volume, None, asset_type, "UNADJUSTED", timeframe, ticker)


def test_partial_archives_of_restated_series(spark):
    tags = [("adj_split", "week"), ("adj_split", "full"), ("contin_adj_ratio", None), ("UNADJUSTED", "day"), (None, "day")]
    archives = [archive(n, adjustment=a, period=p) for n, (a, p) in enumerate(tags)] + [archive(9, adjustment="adj_splitdiv", period="day", delisted=True)]
    manifest, _ = frames(spark, archives, [])
    assert sorted(tuple(r) for r in restated_guard(manifest).collect()) == [(0, "adj_split", "week"), (2, "contin_adj_ratio", None)]


def test_tenure_that_ends_before_it_starts_joins_no_group(spark):
    days = {"long": (1, 20), "inside": (5, 6), "backwards": (12, 3), "later": (25, 28)}
    rows = [("stock", "OMBRIX", name, dt.date(2031, 5, a), dt.date(2031, 5, b), False) for name, (a, b) in days.items()]
    listing = spark.createDataFrame(rows, "asset_type string, ticker string, full_name string, start_date date, end_date date, is_delisted boolean")
    sizes = {r.full_name: (r.group_start.day, r.group_size) for r in reused_symbol_groups(listing).collect()}
    assert sizes == {"long": (1, 2), "inside": (1, 2), "backwards": (12, 1), "later": (25, 1)}
