"""Splits, dividends, roll dates and listings: whole replacement by asset type, and damaged input."""

import datetime as dt

import pytest

from barvault.functions.frames import work_folder
from barvault.plans.side_tables import load_metafile, replay_metafiles, store_listing
from barvault.sources.listing import parse_listing_lines
from barvault.sources.metafiles import MalformedMetafile
from barvault.store import BarStore
from tests.builders import LISTING_SCHEMA, archive, frames, member


@pytest.fixture
def store(spark):
    return BarStore(spark, work_folder(spark, "test-side"))


def test_each_asset_type_keeps_its_newest_splits(spark, store):
    manifest, lines = frames(
        spark,
        [archive(1, "splits", "stock"), archive(2, "splits", "etf"), archive(3, "splits", "stock"), archive(4, "splits", None)],
        member(1, "GONE.txt", ["2027-02-02,3"])
        + member(2, "OMBRIX.txt", ["2028-05-01,0.1"])
        + member(3, "OMB.RIX.txt", ["2030-10-07,7\r", "  ", "2030-10-07,7"])
        + member(3, "_about.txt", ["a note"])
        + member(4, "OMBRIX.txt", ["2029-01-01,2"]),
    )
    assert load_metafile(store, manifest, lines, "splits") == 4
    found = sorted((str(r.asset_type), r.ticker, r.ratio) for r in store.splits().collect())
    assert found == [("None", "OMBRIX", 2.0), ("etf", "OMBRIX", 0.1), ("stock", "OMB.RIX", 7.0), ("stock", "OMB.RIX", 7.0)]


def test_a_malformed_line_loads_nothing(spark, store):
    manifest, lines = frames(spark, [archive(1, "dividends", "etf")], member(1, "OMBRIX_divs.txt", ["2030-10-07,0.2", "soon,0.3"]))
    with pytest.raises(MalformedMetafile):
        load_metafile(store, manifest, lines, "dividends")
    with pytest.raises(FileNotFoundError):
        store.dividends()


def test_replayed_archives_leave_the_last_sound_one(spark, store):
    """Archive 3 has a bad line and archive 4 no ticker member; archive 5 empties the ETF rows."""
    manifest, lines = frames(
        spark,
        [archive(n, "dividends", kind) for n, kind in enumerate(("stock", "etf", "stock", "stock", "etf"), 1)],
        member(1, "OMBRIX_divs.txt", ["2030-10-07,0.2"])
        + member(2, "TELVANT_divs.txt", ["2030-10-08,0.9"])
        + member(3, "OMBRIX_divs.txt", ["2030-10-07,0.2,extra"])
        + member(4, "_about.txt", ["a note"])
        + member(5, "TELVANT_divs.txt", []),
    )
    status = replay_metafiles(store, manifest, lines, "dividends")
    assert {r.archive_id: r.sound for r in status.collect()} == {1: True, 2: True, 3: False, 4: False, 5: True}
    assert [(r.asset_type, r.ticker, r.amount) for r in store.dividends().collect()] == [("stock", "OMBRIX", 0.2)]
    assert sorted(r.archive_id for r in store.refusals().collect()) == [3, 4]


def test_listing_fields(spark):
    # Made-up rows: names with a comma, with quotes and without text, and a row that has no name field.
    texts = ["Nordhaven Freight, Series C,2019-04-01,2031-12-30", '"Quoted",2020-01-01,2020-02-01', ",2018-03-05,2022-07-29", "2020-01-01,2020-02-01"]
    lines = [("fx", n, f"S{n}{'-DELISTED' if n == 3 else ''},{text}") for n, text in enumerate(texts, 1)]
    lines += [("fx", 8, " Ticker ,x,y,z"), ("fx", 9, "  ")]
    found = {r.ticker: (r.full_name, r.is_delisted, r.problem) for r in parse_listing_lines(spark.createDataFrame(lines, LISTING_SCHEMA)).collect()}
    assert found == {
        "S1": ("Nordhaven Freight, Series C", False, None),
        "S2": ("Quoted", False, None),
        "S3": ("", True, None),
        "S4": (None, False, "fields"),
    }


def test_listings_are_replayed_by_asset_type(spark, store):
    """The second ETF serving is damaged and the third has headers only, so the first stays; fx has no valid one."""
    header, days = "Ticker,Name,First Date,Last Date", [dt.datetime(2031, 1, n, tzinfo=dt.timezone.utc) for n in (1, 2, 3)]
    servings = [
        ("etf", days[0], ["OLD,Old,2020-01-01,2031-01-01", "OLD,Old,2020-01-01,2031-01-01"]),
        ("etf", days[1], ["NEW,New,2020-01-01,2031-01-02", "BAD,Bad,2020-01-01,soon"]),
        ("etf", days[2], [header, ""]),
        ("index", days[0], ["GONE,Gone,2020-01-01,2031-01-01"]),
        ("index", days[1], ["STAYS,Stays,2020-01-01,2031-01-02"]),
        ("fx", days[0], ["short"]),
    ]
    rows = [(kind, served, n, line) for kind, served, lines in servings for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "asset_type string, served_at timestamp, line_no long, line string")
    status = {(r.asset_type, r.served_at.astimezone(dt.timezone.utc)): r.valid for r in store_listing(store, lines).collect()}
    assert status == {("etf", days[0]): True, ("etf", days[1]): False, ("index", days[0]): True, ("index", days[1]): True, ("fx", days[0]): False}
    assert sorted(r.ticker for r in store.listing().collect()) == ["OLD", "OLD", "STAYS"]


def test_only_invalid_listings_store_nothing(spark, store):
    status = store_listing(store, spark.createDataFrame([("etf", 1, "one,two")], LISTING_SCHEMA)).collect()
    assert [(r.asset_type, r.malformed, r.valid) for r in status] == [("etf", 1, False)]
    with pytest.raises(FileNotFoundError):
        store.listing()
