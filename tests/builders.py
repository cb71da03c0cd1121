"""Small inputs for tests: manifests of archives and the lines of their members.

All symbols, prices and dates are made up; they are not market data.
"""

from __future__ import annotations

import datetime as dt

MANIFEST_SCHEMA = (
    "archive_id bigint, archive string, kind string, asset_type string, adjustment string, "
    "timeframe string, period string, letter string, is_delisted boolean, fetched_at timestamp"
)
LINES_SCHEMA = "archive_id bigint, member string, line_no int, line string"
LISTING_SCHEMA = "asset_type string, line_no bigint, line string"

UTC = dt.timezone.utc
BAR_TAGS = {"adjustment": "UNADJUSTED", "timeframe": "30min", "period": "full"}


def archive(archive_id, kind="bars", asset_type="fx", letter=None, delisted=False, **tags):
    """A manifest row; archives arrive in the order of their ids, one a minute."""
    tags = {**BAR_TAGS, **tags} if kind == "bars" else {}
    arrived = dt.datetime(2031, 3, 3, 8, tzinfo=UTC) + dt.timedelta(minutes=archive_id)
    name = f"{kind}-{archive_id}.zip"
    return (archive_id, name, kind, asset_type, *(tags.get(t) for t in BAR_TAGS), letter, delisted, arrived)


def half_hours(first, last, price=40.25):
    """Five-field bars, one every half hour of 2031-02-10 from number ``first`` to ``last`` (New York time)."""
    start = dt.datetime(2031, 2, 10)
    return [f"{start + dt.timedelta(minutes=30 * i)},{price},{price + 3},{price - 2},{price + i}" for i in range(first, last + 1)]


def member(archive_id, name, lines):
    """Rows of one member; an empty member is a single marker row with line_no 0."""
    return [(archive_id, name, i, text) for i, text in enumerate(lines, 1)] or [(archive_id, name, 0, None)]


def frames(spark, manifest_rows, line_rows):
    return spark.createDataFrame(manifest_rows, MANIFEST_SCHEMA), spark.createDataFrame(line_rows, LINES_SCHEMA)
