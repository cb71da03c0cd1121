"""Filing archives: what is accepted, what stops a run, and what a stopped run leaves."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from barvault.functions.frames import work_folder
from barvault.operators.spans import rebuild_catalog, span_reconcile
from barvault.store import BarStore


@pytest.fixture
def store(spark):
    return BarStore(spark, work_folder(spark, "test-ingest"))


def held(store):
    """Per ticker the closes in order of time, and the rows the catalog counts."""
    bars = store.all_bars().groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("ts", "close"))).alias("bars")).collect()
    counts = {r.ticker: r.rows for r in store.catalog().collect()}
    assert counts == {r.ticker: len(r.bars) for r in bars}
    return {r.ticker: [bar.close for bar in r.bars] for r in bars}


def test_every_verdict(spark):
    def spans(rows):
        """Rows of a catalog from the first and last day number of each ticker."""
        days = spark.createDataFrame([(t, *span) for t, span in rows.items()], "ticker string, first int, last int")
        ends = [F.timestamp_seconds(F.col(end) * 86400).alias(f"{end}_ts") for end in ("first", "last")]
        tags = [F.lit(tag).alias(name) for tag, name in (("fx", "asset_type"), ("UNADJUSTED", "adjustment"), ("30min", "timeframe"))]
        return days.select(*tags, "ticker", *ends, F.lit(1).cast("long").alias("rows"))

    catalog = spans({t: (100, 130) for t in ("EVEN", "GROWN", "CUT", "MOVED", "QUIET")})
    came = spans({"EVEN": (100, 130), "GROWN": (100, 131), "CUT": (100, 129), "MOVED": (99, 140), "FIRST": (7, 7)})
    judged = span_reconcile(came.withColumn("archive_id", F.lit(1)), catalog)
    expected = {"EVEN": "refile", "GROWN": "extend", "CUT": "conflict_shorter", "MOVED": "conflict_start", "FIRST": "new"}
    assert {r.ticker: r.verdict for r in judged.collect()} == expected
