"""Jobs over the raw bar archives: parsing, damage, manifests, spans and verdicts.

Each archive is judged alone against the held bar table as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.clock import with_instant
from barvault.functions.frames import broadcast_if_small, work_folder
from barvault.functions.names import member_ticker
from barvault.functions.text import stamp_to_naive
from barvault.model import NEW_YORK
from barvault.operators import spans
from barvault.sources import payload, tables
from barvault.store import BarStore


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.payload_lines(spark, folder), tables.archives(spark, folder)


def parse_bars(spark: SparkSession, folder: str) -> DataFrame:
    return payload.parse_bars(*_inputs(spark, folder))


def damaged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return payload.damaged_lines(*_inputs(spark, folder))


def payload_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return payload.payload_manifest(*_inputs(spark, folder))


def payload_width(spark: SparkSession, folder: str) -> DataFrame:
    return payload.payload_width(*_inputs(spark, folder))


def member_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker of every bar and metafile member, from its file name and archive kind."""
    members = (
        tables.payload_lines(spark, folder)
        .select("archive_id", "member")
        .unionByName(tables.metafile_lines(spark, folder).select("archive_id", "member"))
        .distinct()
    )
    kinds = broadcast_if_small(tables.archives(spark, folder).select("archive_id", "kind"))
    joined = members.join(kinds, "archive_id", "left")
    return joined.select("archive_id", "member", "kind", member_ticker(F.col("member"), F.col("kind")).alias("ticker"))


def dst_edge_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars stamped 01:00-03:00 on a New York clock-change day, with the instant each became.

    The stamp's clock text selects candidates first; a clock-change day is one
    whose UTC offset at local midnight differs from the one at 04:00.
    """
    classified = payload.classified_lines(*_inputs(spark, folder))
    stamp = F.get(F.col("fields"), 0)
    clock = F.substring(stamp, 12, 8)
    candidates = classified.filter(
        F.col("is_content")
        & F.col("reason").isNull()
        & F.col("asset_type").isNotNull()
        & (F.col("asset_type") != "crypto")
        & (clock >= "01:00:00")
        & (clock < "03:00:00")
    ).select("archive_id", "member", "line_no", stamp.alias("stamp"))
    # Damaged stamps may be read before they are filtered out, so they must give null and not fail.
    naive = candidates.withColumn("_naive", stamp_to_naive(F.col("stamp"))).withColumn(
        "_midnight", F.to_date("_naive").cast("timestamp_ntz")
    )
    naive = naive.withColumn("_four", F.col("_midnight") + F.expr("INTERVAL 4 HOURS"))
    timed = with_instant(with_instant(with_instant(naive, "_naive", NEW_YORK, "ts"), "_midnight", NEW_YORK, "_m"), "_four", NEW_YORK, "_f")
    elapsed = F.unix_seconds(F.col("_f")) - F.unix_seconds(F.col("_m"))
    return timed.filter(elapsed != 4 * 3600).select("archive_id", "member", "line_no", "stamp", "ts")


def arriving_spans(spark: SparkSession, folder: str) -> DataFrame:
    return spans.arriving_spans(payload.parse_bars(*_inputs(spark, folder)))


def _named_series(spark: SparkSession, folder: str) -> DataFrame:
    lines, manifest = _inputs(spark, folder)
    return spans.named_series(payload.named_tickers(lines, manifest), manifest)


def held_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Held span, from the held bars, of every series each bar archive names."""
    held = spans.rebuild_catalog(tables.stored_bars(spark, folder))
    return spans.held_spans(_named_series(spark, folder), held)


def span_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    held = spans.rebuild_catalog(tables.stored_bars(spark, folder))
    return spans.span_reconcile(arriving_spans(spark, folder), held)


def conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    return spans.conflict_report(span_reconcile(spark, folder))


def catalog_upsert(spark: SparkSession, folder: str, archive_id: int | None = None) -> DataFrame:
    """The held catalog with one archive's arriving spans applied (default: the earliest).

    The new catalog is published as a new version of a store's catalog and
    read back.
    """
    lines, manifest = _inputs(spark, folder)
    if archive_id is None:
        archive_id = earliest_bar_archive(manifest)
    store = BarStore(spark, work_folder(spark, "catalog-upsert"))
    store.publish_catalog(spans.rebuild_catalog(tables.stored_bars(spark, folder)))
    one = manifest.filter(F.col("archive_id") == archive_id)
    arriving = spans.arriving_spans(payload.parse_bars(lines.filter(F.col("archive_id") == archive_id), one))
    store.upsert_catalog(arriving.drop("archive_id"))
    return store.catalog()


def earliest_bar_archive(manifest: DataFrame) -> int:
    first = tables.bar_archives(manifest).orderBy("fetched_at", "archive_id").select("archive_id").first()
    if first is None:
        raise ValueError("the manifest holds no bar archive")
    return first[0]


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    lines, manifest = _inputs(spark, folder)
    return spans.ingest_summary(payload.named_tickers(lines, manifest), payload.parse_bars(lines, manifest), manifest)


def restated_guard(spark: SparkSession, folder: str) -> DataFrame:
    return spans.restated_guard(tables.archives(spark, folder))


def due_slices(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """Status of every requested slice, judged by the catalog of a store that holds the bars."""
    store = BarStore(spark, work_folder(spark, "due-slices"))
    store.seed(tables.stored_bars(spark, folder))
    return spans.due_slices(
        tables.archives(spark, folder), store.catalog(), tables.source_updates(spark, folder), refresh=refresh
    )
