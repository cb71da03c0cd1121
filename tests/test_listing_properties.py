"""Listing parsing agrees with a plain-Python statement of the rules on generated lines."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barvault.sources.listing import listing_status, parse_listing_lines
from tests.builders import LISTING_SCHEMA

ISO = re.compile(r"\d{4}-\d{2}-\d{2}", re.ASCII)


def iso(text):
    text = text.strip()
    if not ISO.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def expected(lines):
    """Rows of the listing, or None when one row is malformed."""
    rows = []
    for line in lines:
        text = line.removesuffix("\r")
        if not text.strip():
            continue
        fields = text.split(",")
        if fields[0].strip().lower() == "ticker":
            continue
        if len(fields) < 4 or iso(fields[-2]) is None or iso(fields[-1]) is None:
            return None
        name = ",".join(fields[1:-2]).strip()
        if len(name) >= 2 and name.startswith('"') and name.endswith('"'):
            name = name[1:-1]
        symbol = fields[0]
        delisted = symbol.endswith("-DELISTED")
        rows.append((symbol.removesuffix("-DELISTED"), name, iso(fields[-2]), iso(fields[-1]), delisted))
    return sorted(rows)


# Made-up listing rows for the test, with deliberately odd names and dates.
symbols = st.sampled_from(["AAA", "BB.B", "0007", "CCC-DELISTED", "ticker", " Ticker ", ""])
names = st.sampled_from(["Alpha Corp", "Beta, Class A", '"Quoted, Inc"', "  padded  ", "", "Société Ærøn", '"'])
dates = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 1, 1)).map(str),
    st.sampled_from([" 2020-01-02", "2020-13-01", "2020-1-2", "x"]),
)


@st.composite
def listing_line(draw):
    kind = draw(st.sampled_from(["row", "row", "row", "blank", "short"]))
    if kind == "blank":
        return draw(st.sampled_from(["", " ", "\r"]))
    if kind == "short":
        return f"{draw(symbols)},{draw(dates)},{draw(dates)}"
    return f"{draw(symbols)},{draw(names)},{draw(dates)},{draw(dates)}" + draw(st.sampled_from(["", "\r"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(listing_line(), min_size=1, max_size=25))
def test_listing_matches_plain_rules(spark, lines):
    frame = spark.createDataFrame([("stock", i, t) for i, t in enumerate(lines, 1)], LISTING_SCHEMA)
    parsed = parse_listing_lines(frame)
    status = listing_status(parsed).collect()
    want = expected(lines)
    valid = bool(status) and status[0].valid
    assert valid == (want is not None and len(want) > 0)
    if valid:
        got = sorted(
            (r.ticker, r.full_name, r.start_date, r.end_date, r.is_delisted) for r in parsed.collect()
        )
        assert got == want
