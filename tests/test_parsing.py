"""Parsing bar lines: widths, line endings, damage, file names and clock changes."""

import datetime as dt

from pyspark.sql import functions as F

from barvault.plans.payloads import dst_edge_bars
from barvault.sources.payload import damaged_lines, parse_bars, payload_manifest, payload_width
from tests.builders import archive, frames, member

UTC = dt.timezone.utc


def parsed(spark, archive_row, members):
    manifest, lines = frames(spark, [archive_row], [row for m in members for row in member(*m)])
    return manifest, lines


def test_widths_fill_missing_columns(spark):
    manifest, lines = frames(
        spark,
        [archive(1, asset_type="index", adjustment="UNADJUSTED", timeframe="1min"),
         archive(2, asset_type="futures", adjustment="UNADJUSTED", timeframe="1min")],
        member(1, "IDX_full_1min_UNADJUSTED.txt", ["2024-01-02 09:30:00,10,11,9,10.5"])
        + member(2, "ESH24_full_1min_UNADJUSTED.txt", ["2024-01-02 09:30:00,10,11,9,10.5,7,900"]),
    )
    rows = {r.ticker: r for r in parse_bars(lines, manifest).collect()}
    assert rows["IDX"].volume is None and rows["IDX"].open_interest is None
    assert (rows["ESH24"].volume, rows["ESH24"].open_interest) == (7, 900)
    widths = {r.archive_id: (r.width, r.has_volume, r.has_open_interest) for r in payload_width(lines, manifest).collect()}
    assert widths == {1: (5, False, False), 2: (7, True, True)}


def test_line_endings_sidecars_and_empty_members(spark):
    # The sidecar holds made-up binary junk, as resource forks do.
    manifest, lines = frames(
        spark,
        [archive(3, adjustment="UNADJUSTED", timeframe="1min")],
        member(3, "AAA_full_1min_UNADJUSTED.txt", ["2024-01-02 09:30:00,10,11,9,10.5,100\r", "2024-01-02 09:31:00,10,11,9,10.5,100.0", ""])
        + member(3, "._AAA_full_1min_UNADJUSTED.txt", ["\x00\x07junk,,,"])
        + member(3, "ZZZ_full_1min_UNADJUSTED.txt", []),
    )
    bars = parse_bars(lines, manifest).collect()
    assert len(bars) == 2 and {b.volume for b in bars} == {100}
    assert damaged_lines(lines, manifest).count() == 0
    manifest_rows = {r.ticker: (r.files, r.empty_files, r.lines) for r in payload_manifest(lines, manifest).collect()}
    assert manifest_rows == {
        "AAA": (["AAA_full_1min_UNADJUSTED.txt"], 0, 2),
        "ZZZ": (["ZZZ_full_1min_UNADJUSTED.txt"], 1, 0),
    }


def test_damage_reasons_in_order(spark):
    # Deliberately damaged lines, made up for the test: a spliced stamp, a stamp
    # cut to the hour, an impossible date, a bad price, a fractional volume, a short line.
    good = "2024-01-02 09:30:00,10,11,9,10.5,100"
    manifest, lines = frames(
        spark,
        [archive(4, adjustment="UNADJUSTED", timeframe="1min")],
        member(4, "AAA_full_1min_UNADJUSTED.txt", [
            good, good, good,
            "2024-01-02 09:2024-01-05 10:00:00,10,11,9,10.5,7",
            "2024-01-02 09,10,11,9,10.5,7",
            "2024-02-30 09:30:00,10,11,9,10.5,7",
            "2024-01-02 09:30:00,10,11,9,x,7",
            "2024-01-02 09:30:00,10,11,9,10.5,7.5",
            "2024-01-02 09:30:00,10,11,9,10.5",
        ]),
    )
    reasons = {r.line_no: r.reason for r in damaged_lines(lines, manifest).collect()}
    assert reasons == {4: "stamp", 5: "stamp", 6: "stamp", 7: "number", 8: "number", 9: "width"}
    assert parse_bars(lines, manifest).count() == 3


def test_clock_changes_take_standard_time(spark):
    manifest, lines = frames(
        spark,
        [archive(5, adjustment="UNADJUSTED", timeframe="30min"),
         archive(6, asset_type="crypto", adjustment="UNADJUSTED", timeframe="30min")],
        member(5, "AAA_full_30min_UNADJUSTED.txt", ["2024-11-03 01:30:00,1,1,1,1,1", "2024-03-10 02:30:00,1,1,1,1,1", "2024-07-01 12:00:00,1,1,1,1,1"])
        + member(6, "BTCUSD_full_30min_UNADJUSTED.txt", ["2024-11-03 01:30:00,1,1,1,1,1"]),
    )
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = sorted((r.ticker, r.s) for r in parse_bars(lines, manifest).select("ticker", F.unix_seconds("ts").alias("s")).collect())
        expected = sorted([
            ("AAA", int(dt.datetime(2024, 11, 3, 6, 30, tzinfo=UTC).timestamp())),
            ("AAA", int(dt.datetime(2024, 3, 10, 7, 30, tzinfo=UTC).timestamp())),
            ("AAA", int(dt.datetime(2024, 7, 1, 16, 0, tzinfo=UTC).timestamp())),
            ("BTCUSD", int(dt.datetime(2024, 11, 3, 1, 30, tzinfo=UTC).timestamp())),
        ])
        assert got == expected, zone
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_member_names_keep_case_and_suffixes(spark):
    from barvault.functions.names import member_ticker

    rows = [("BRK.B_full_1day_UNADJUSTED.txt", "bars"), ("UTRS-DELISTED_full_1day_adj_split.txt", "bars"),
            ("0007_full_1day_UNADJUSTED.txt", "bars"), ("noscore.txt", "bars"), ("_readme.txt", "bars"),
            ("SAAA.B.txt", "splits"), ("AAAAC_divs.txt", "dividends"), ("ES.txt", "contract_dates"),
            ("._ES.txt", "contract_dates")]
    df = spark.createDataFrame(rows, "member string, kind string")
    got = [r[0] for r in df.select(member_ticker(F.col("member"), F.col("kind"))).collect()]
    assert got == ["BRK.B", "UTRS-DELISTED", "0007", None, None, "SAAA.B", "AAAAC", "ES", None]


def test_single_contracts_are_unadjusted(spark):
    from barvault.sources.tables import contracts_unadjusted

    manifest, lines = frames(
        spark,
        [archive(7, asset_type="futures", adjustment="adj_split", timeframe="1day"),
         archive(8, asset_type="futures", adjustment="contin_adj_ratio", timeframe="1day")],
        member(7, "ESH24_full_1day_adj_split.txt", ["2024-01-02 00:00:00,1,1,1,1,1,1"])
        + member(8, "ES_full_1day_contin_adj_ratio.txt", ["2024-01-02 00:00:00,1,1,1,1,1,1"]),
    )
    tagged = {r.ticker: r.adjustment for r in parse_bars(lines, contracts_unadjusted(manifest)).collect()}
    assert tagged == {"ESH24": "UNADJUSTED", "ES": "contin_adj_ratio"}


def test_narrow_archive_lines_lack_a_close(spark):
    # Made-up archive whose lines stop after the low price.
    manifest, lines = frames(
        spark,
        [archive(9, adjustment="UNADJUSTED", timeframe="1min")],
        member(9, "AAA_full_1min_UNADJUSTED.txt", ["2024-01-02 09:30:00,1,2,0.5", "2024-01-02 09:31:00,1,2,0.5"]),
    )
    assert {r.reason for r in damaged_lines(lines, manifest).collect()} == {"number"}
    assert parse_bars(lines, manifest).count() == 0


def test_clock_change_bars_pass_over_damaged_stamps(spark, tmp_path):
    """Stamps that name no real day, deliberately made up, stand between the hours that matter."""
    good = ["2030-11-03 01:30:00,40.25,43.25,38.25,40.25", "2030-03-10 02:30:00,40.25,43.25,38.25,40.25"]
    bad = ["2031-02-30 01:30:00,40.25,43.25,38.25,40.25", "2031-13-45 02:30:00,40.25,43.25,38.25,40.25"]
    manifest, lines = frames(spark, [archive(1)], member(1, "QXVN_full_30min.txt", bad + good))
    for name, table in (("archives", manifest), ("payload_lines", lines)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = dst_edge_bars(spark, str(tmp_path)).select("line_no", F.unix_seconds("ts").alias("at")).collect()
    wanted = {3: dt.datetime(2030, 11, 3, 6, 30, tzinfo=UTC), 4: dt.datetime(2030, 3, 10, 7, 30, tzinfo=UTC)}
    assert {r.line_no: r.at for r in found} == {n: moment.timestamp() for n, moment in wanted.items()}
