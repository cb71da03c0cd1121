"""Peers, backtests and files for other tools, on made-up price histories."""

import csv
import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barvault.functions.frames import work_folder
from barvault.model import BARS_SCHEMA
from barvault.operators import peers
from barvault.plans import analytics
from barvault.plans.oracles import expected_sql
from barvault.store import BarStore
from tests.builders import UTC, archive, member
from tests.compare import assert_same

BAR = pa.schema([("ts", pa.timestamp("us", "UTC")), *((c, pa.float64()) for c in ("open", "high", "low", "close")), ("volume", pa.int64()),
                 ("open_interest", pa.int64()), *((c, pa.string()) for c in ("asset_type", "adjustment", "timeframe", "ticker"))])


def daily(ticker, day, close, asset_type="stock"):
    ts = dt.datetime.combine(day, dt.time(20), tzinfo=UTC)
    return (ts, close, close, close, close, 100, None, asset_type, "UNADJUSTED", "1day", ticker)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Tables of 40 stocks over 700 days: some move together, some stand still, some start late, one is split and repeated."""
    rng, rows = random.Random(8), []
    shared = [[rng.gauss(0, 0.02) for _ in range(700)] for _ in range(4)]
    for n in range(40):
        close, start = 50.0, 150 * (n % 5)
        for day in range(start, 700 if n % 7 else 600):
            still = n == 3 or (n == 4 and day > 640)
            close *= 1 if still else 1 + shared[n % 4][day] + rng.gauss(0, 0.01)
            if rng.random() < 0.9:
                rows += [daily(f"T{n}" if n % 2 else f"t{n}", dt.date(2030, 1, 1) + dt.timedelta(days=day), close)] * (2 if n == 5 else 1)
    folder = tmp_path_factory.mktemp("market")
    pq.write_table(pa.Table.from_pylist([dict(zip(BAR.names, row)) for row in rows], BAR), folder / "stored_bars.parquet")
    names = ["archive_id", "archive", "kind", "asset_type", "adjustment", "timeframe", "period", "letter", "is_delisted", "fetched_at"]
    archives = [dict(zip(names, archive(number, kind, "stock"))) for number, kind in ((1, "splits"), (2, "dividends"))]
    texts = pa.schema([(name, pa.string()) for name in names]).set(0, pa.field("archive_id", pa.int64()))
    texts = texts.set(8, pa.field("is_delisted", pa.bool_())).set(9, pa.field("fetched_at", pa.timestamp("us", "UTC")))
    pq.write_table(pa.Table.from_pylist(archives, texts), folder / "archives.parquet")
    lines = member(1, "T5.txt", ["2031-03-03,4"]) + member(2, "T7_divs.txt", ["2030-12-02,1.5"])
    # Some pay twice, one on a day between two events of its own, and one too late for ten days after.
    lines += member(2, "T1_divs.txt", ["2030-10-05,0.5", "2030-10-09,0.25"]) + member(2, "T11_divs.txt", ["2031-01-04,1", "2031-11-28,1"])
    schema = pa.schema([("archive_id", pa.int64()), ("member", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, line)) for line in lines], schema), folder / "metafile_lines.parquet")
    return str(folder)


def test_tied_peers_rank_by_name(spark):
    rng = np.random.default_rng(1)
    moves = rng.normal(size=80)
    series = {"B": moves, "D": moves, "C": moves, "A": -moves, "SHORT": moves[:59]}
    rows = [(t, dt.date(2030, 1, 1) + dt.timedelta(days=i), float(x)) for t, values in series.items() for i, x in enumerate(values)]
    found = peers.closest_peers(spark.createDataFrame([*rows, ("B", dt.date(2031, 1, 1), None)], "ticker string, date date, ret double"), 2)
    ranked = {(r.ticker, r.rank): (r.peer, round(r.corr), r.days) for r in found.collect()}
    assert ranked == {
        ("A", 1): ("B", -1, 80), ("A", 2): ("C", -1, 80), ("B", 1): ("C", 1, 80), ("B", 2): ("D", 1, 80),
        ("C", 1): ("B", 1, 80), ("C", 2): ("D", 1, 80), ("D", 1): ("B", 1, 80), ("D", 2): ("C", 1, 80),
    }


def test_trend_equals_sql(spark, market):
    found = analytics.trend_walk_forward(spark, market)
    assert_same(found, market, expected_sql()["trend_walk_forward"])
    assert found.count() == 1


def test_series_files(spark):
    """Tickers that differ in case only, a null volume, a repeated bar, and stamps that repeat when clocks go back."""

    def bar(ticker, hour, volume, close=0.1, minute=30):
        return (dt.datetime(2030, 11, 3, hour, minute, tzinfo=UTC), 0.1, 0.3, 1e-7, close, volume, None, "crypto", None, "30min", ticker)

    rows = [bar("abc", 7, 3), bar("abc", 5, None, 1 / 3), bar("ABC", 6, None), bar("ABC", 6, None), bar("a/b%é", 5, 7), bar("ABC", 5, None, minute=45)]
    store = BarStore(spark, work_folder(spark, "test-files"), base=spark.createDataFrame(rows, BARS_SCHEMA))
    folder = work_folder(spark, "files").removeprefix("file:")
    found = {r.ticker: r for r in store.export(folder, asset_type="crypto").collect()}
    assert {t: (r.rows, r.first_stamp[11:], r.last_stamp[11:], r.volume) for t, r in found.items()} == {
        "abc": (2, "01:30:00", "02:30:00", 3),
        "ABC": (3, "01:45:00", "01:30:00", None),
        "a/b%é": (1, "01:30:00", "01:30:00", 7),
    }
    assert len({r.file.lower() for r in found.values()}) == 3 and {r.adjustment for r in found.values()} == {None}
    with open(found["abc"].file, newline="") as handle:
        header, first, _ = csv.reader(handle)
    assert header == ["ts", "open", "high", "low", "close", "volume"]
    assert [float(x) for x in first[1:5]] == [0.1, 0.3, 1e-7, 1 / 3] and first[5] == ""
    assert not [f for _, _, files in os.walk(folder) for f in files if not f.endswith(".csv")]
