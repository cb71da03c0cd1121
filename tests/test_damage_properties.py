"""Damage classification agrees with a plain-Python statement of the rules on generated lines."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barvault.sources.payload import damaged_lines, parse_bars
from tests.builders import archive, frames, member

STAMP = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", re.ASCII)
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)", re.ASCII)
WHOLE = re.compile(r"[+-]?\d+(\.0+)?", re.ASCII)


def real_stamp(text):
    if not STAMP.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def expected_reasons(lines):
    """The rules: archive width by vote (ties smaller, 6 when empty), then width, stamp, number.

    A line needs all four prices, so a narrower archive's lines are number damage.
    """
    texts = {n: line.removesuffix("\r") for n, line in enumerate(lines, 1)}
    counts = Counter(len(t.split(",")) for t in texts.values() if t)
    width = min(counts, key=lambda k: (-counts[k], k)) if counts else 6
    reasons = {}
    for n, text in texts.items():
        if not text:
            continue
        fields = text.split(",")
        if len(fields) != width:
            reasons[n] = "width"
        elif not real_stamp(fields[0]):
            reasons[n] = "stamp"
        elif len(fields) < 5 or not all(DECIMAL.fullmatch(f) for f in fields[1:5]) or not all(WHOLE.fullmatch(f) for f in fields[5:]):
            reasons[n] = "number"
    return reasons


# Made-up fields for the test: mostly well-formed values with some deliberately broken ones.
stamps = st.one_of(
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2025, 1, 1)).map(lambda d: f"{d:%Y-%m-%d %H:%M:%S}"),
    st.sampled_from(["2024-02-30 10:00:00", "2024-01-02 24:00:00", "2024-01-02 09", "2024-1-02 09:30:00", "2024-01-02 09:2024-01-05 10:00:00", ""]),
)
prices = st.one_of(
    st.floats(min_value=0, max_value=1e4, allow_nan=False).map(lambda x: f"{x:.2f}"),
    st.sampled_from(["1", "-2.5", "+3", ".5", "7.", "x", "", "1e5", "1.2.3"]),
)
wholes = st.one_of(st.integers(0, 10**9).map(str), st.sampled_from(["12.0", "12.00", "12.5", "-4", "", "abc"]))


@st.composite
def bar_line(draw):
    width = draw(st.sampled_from([5, 6, 6, 6, 7, 4, 8]))
    fields = [draw(stamps)] + [draw(prices) for _ in range(4)] + [draw(wholes) for _ in range(max(width - 5, 0))]
    line = ",".join(fields[:width]) if width >= 1 else ""
    return line + draw(st.sampled_from(["", "", "\r"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(bar_line(), st.just("")), min_size=1, max_size=60))
def test_damage_matches_plain_rules(spark, lines):
    manifest, frame = frames(spark, [archive(1, adjustment="UNADJUSTED", timeframe="1min")], member(1, "AAA_full_1min_UNADJUSTED.txt", lines))
    got = {r.line_no: r.reason for r in damaged_lines(frame, manifest).collect()}
    assert got == expected_reasons(lines)
    sound = sum(1 for t in lines if t.removesuffix("\r")) - len(got)
    assert parse_bars(frame, manifest).count() == sound
