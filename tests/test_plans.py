"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from barvault.plans import analytics, reads
from tests.conftest import data_root


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_day_bounds_reach_the_scan(spark, smallest, capsys):
    text = plan_text(reads.date_range(spark, smallest), capsys)
    assert "PushedFilters" in text and "GreaterThanOrEqual(ts" in text and "LessThan(ts" in text


def test_read_prunes_columns_and_pushes_selectors(spark, smallest, capsys):
    text = plan_text(reads.read_bars(spark, smallest), capsys)
    assert "EqualTo(asset_type,stock)" in text and "EqualTo(timeframe,1min)" in text
    assert "In(ticker" in text


@pytest.mark.parametrize("query", ["adjust_splits", "attribute_listing", "asof_index_join"])
def test_bars_are_not_shuffled_for_lookups(spark, capsys, query):
    # The largest scale is the one whose tables hold minute bars of an index.
    folder = os.path.join(data_root(), "sf0.1")
    text = plan_text(getattr(analytics, query)(spark, folder), capsys)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_rollup_expands_series_not_bars(spark, smallest, capsys):
    text = plan_text(reads.bar_count_rollup(spark, smallest), capsys)
    expand = text.index("Expand")
    # The series fold (a partial count per series key) sits below the rollup's expansion.
    assert "partial_count" in text[expand:]
