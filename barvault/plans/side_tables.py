"""Loading side tables (splits, dividends, roll dates, listings) into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.clock import local_date
from barvault.functions.frames import broadcast_if_small, work_folder
from barvault.functions.names import bare_symbol
from barvault.model import LISTING_COLUMNS, LISTING_SCHEMA, SERVED_LISTING_SCHEMA
from barvault.operators import futures
from barvault.sources import listing, metafiles, tables
from barvault.store import BarStore

ACTIONS = {"splits": "split", "dividends": "dividend"}


def load_metafile(store: BarStore, manifest: DataFrame, lines: DataFrame, kind: str) -> int:
    """Replace the ``kind`` rows of every asset type with its newest archive's; returns rows written.

    A malformed line raises before anything is written.
    """
    newest = metafiles.newest_archives(manifest, kind)
    rows = metafiles.checked_metafile(manifest, lines, kind).join(
        broadcast_if_small(newest.withColumnRenamed("asset_type", "_type")), F.col("asset_type").eqNullSafe(F.col("_type"))
    )
    return _file_side_rows(store, newest, rows.drop("_type"), kind)


def _file_side_rows(store: BarStore, archives: DataFrame, rows: DataFrame, kind: str) -> int:
    """Write the rows of ``archives``, at most one for each asset type, then journal them."""
    store.write_side_rows(kind, rows)
    written = {r.archive_id: r["count"] for r in rows.groupBy("archive_id").count().collect()}
    for archive in archives.orderBy("archive_id").collect():
        store.record(archive.archive_id, kind, archive.asset_type, "filed", None, written.get(archive.archive_id, 0))
    return sum(written.values())


def replay_metafiles(store: BarStore, manifest: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Load every ``kind`` archive of ``manifest`` as if one after the other, in order of arrival.

    Each replaces the rows of its own asset type (null is a type of its own). A damaged
    one changes nothing. Only the last sound archive of each type is written, which
    leaves the same. Returns ``(archive_id, asset_type, sound)`` per archive; the
    damaged ones are in ``store.refusals()`` too.
    """
    archives = manifest.filter(F.col("kind") == kind).select("archive_id", "asset_type", "fetched_at").distinct()
    lines = lines.join(broadcast_if_small(archives.select("archive_id")), "archive_id", "left_semi").distinct()
    parsed = metafiles.parse_metafile(archives.select("archive_id", "asset_type"), lines, kind)
    status = metafiles.sound_archives(archives.select("archive_id", "asset_type"), lines, parsed)
    path = store.path(f"side_loads/{kind}")
    status.coalesce(1).write.mode("overwrite").parquet(path)
    status = store.spark.read.parquet(path)
    order = F.struct("fetched_at", "archive_id")
    last = status.filter("sound").join(archives.select("archive_id", "fetched_at"), "archive_id").groupBy("asset_type").agg(
        F.max_by("archive_id", order).alias("archive_id")
    )
    # One archive per asset type: bounded by the asset-type domain.
    rows = parsed.join(F.broadcast(last.select("archive_id")), "archive_id", "left_semi")
    _file_side_rows(store, last, rows.select("ticker", "date", metafiles.VALUE_COLUMNS[kind], "asset_type", "archive_id"), kind)
    no_time = F.lit(None).cast("timestamp")
    store.write_refusal(
        status.filter(~F.col("sound")).select(
            "archive_id",
            F.lit("refused_damaged").alias("outcome"),
            F.lit(store.catalog_version()).alias("catalog_version"),
            F.lit(None).cast("string").alias("ticker"),
            *(no_time.alias(name) for name in ("held_first", "held_last", "first_ts", "last_ts")),
        )
    )
    return status


def metafile_rows(manifest: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """The rows a load of ``kind`` would store, without storing them."""
    return metafiles.checked_metafile(manifest, lines, kind)


def store_listing(store: BarStore, lines: DataFrame) -> DataFrame:
    """Store each asset type's last valid serving, replacing that asset type only.

    Returns the status of every serving, ``(asset_type, served_at, rows, malformed,
    valid)``, without ``served_at`` if the lines have none. It is also kept as
    ``listing_status`` beside the listing. Invalid servings are not written, and one
    without a listing row changes nothing.
    """
    parsed = listing.parse_listing_lines(lines)
    path = store.path("listing_status")
    listing.listing_status(parsed).coalesce(1).write.mode("overwrite").parquet(path)
    status = store.spark.read.parquet(path)
    last = listing.last_valid(status)
    # One serving per asset type: bounded by the asset-type domain.
    rows = parsed.join(F.broadcast(last), last.columns, "left_semi")
    served = F.col("served_at") if "served_at" in lines.columns else F.lit(None).cast("timestamp")
    if not last.isEmpty():
        store.write_snapshot("listing", rows.select(*LISTING_COLUMNS, served.alias("served_at")), partition_by="asset_type", whole=False)
    return status


def _store_with(spark: SparkSession, folder: str, kind: str) -> BarStore:
    store = BarStore(spark, work_folder(spark, f"load-{kind}"))
    load_metafile(store, tables.archives(spark, folder), tables.metafile_lines(spark, folder), kind)
    return store


def load_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Load each asset type's newest splits archive into a store's splits table and read it back."""
    return _store_with(spark, folder, "splits").side_table("splits", missing_ok=True).select("ticker", "date", "ratio")


def load_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return _store_with(spark, folder, "dividends").side_table("dividends", missing_ok=True).select("ticker", "date", "amount")


def load_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_with(spark, folder, "contract_dates")
    return store.side_table("contract_dates", missing_ok=True).select("ticker", "date", "contract")


def splits_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Splits and dividends as newly arrived archives leave them, each asset type's apart."""
    store = BarStore(spark, work_folder(spark, "corporate-actions"))
    manifest, lines = tables.fresh_archives(spark, folder), tables.fresh_lines(spark, folder)
    found = []
    for kind, action in ACTIONS.items():
        replay_metafiles(store, manifest, lines, kind)
        value = F.col(metafiles.VALUE_COLUMNS[kind]).alias("value")
        rows = store.side_table(kind, missing_ok=True)
        found.append(rows.select("asset_type", F.lit(action).alias("action"), "ticker", "date", value))
    return found[0].unionByName(found[1])


def load_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and store every asset type's listing; the stored rows, read back."""
    store = BarStore(spark, work_folder(spark, "load-listing"))
    store_listing(store, tables.listing_lines(spark, folder))
    return store.read_table("listing", LISTING_SCHEMA).select(*LISTING_COLUMNS)


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every served listing stored in order: what each asset type's last valid serving leaves."""
    store = BarStore(spark, work_folder(spark, "listing-history"))
    store_listing(store, tables.listing_servings(spark, folder))
    return store.read_table("listing", SERVED_LISTING_SCHEMA).select(*SERVED_LISTING_SCHEMA.names)


def symbol_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, corporate actions, futures rolls and held bars of every symbol as dated events, each once.

    A symbol is a ticker without the mark of a delisted one, so that all sources speak
    of the same thing.
    """
    name, value = F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("value")

    def events(rows: DataFrame, event, date="date", name=name, value=value) -> DataFrame:
        event = F.lit(event) if isinstance(event, str) else event
        return rows.select("asset_type", bare_symbol(F.col("ticker")).alias("symbol"), F.col(date).alias("date"), event.alias("event"), name, value)

    listed = listing_history(spark, folder).withColumnRenamed("full_name", "name")
    actions = splits_by_asset_type(spark, folder)
    store = BarStore(spark, work_folder(spark, "rolls"))
    replay_metafiles(store, tables.fresh_archives(spark, folder), tables.fresh_lines(spark, folder), "contract_dates")
    rolls = store.side_table("contract_dates", missing_ok=True).withColumn("asset_type", F.lit("futures"))
    bars = tables.stored_bars(spark, folder).groupBy("asset_type", bare_symbol(F.col("ticker")).alias("ticker"))
    held = bars.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).withColumns(
        {end: local_date(F.col(end), F.col("asset_type")) for end in ("first", "last")}
    )
    parts = [
        events(listed, "listed", "start_date", F.col("name")),
        events(listed.filter("is_delisted"), "delisted", "end_date", F.col("name")),
        events(actions, F.col("action"), value=F.col("value")),
        events(rolls, "roll", name=F.col("contract").alias("name")),
        events(held, "first_bar", "first"),
        events(held, "last_bar", "last"),
    ]
    timeline = parts[0]
    for part in parts[1:]:
        timeline = timeline.unionByName(part)
    return timeline.distinct()


def listing_union(spark: SparkSession, folder: str, ticker: str | None = "KRVX") -> DataFrame:
    """Stored listings of all asset types together, optionally one exact bare symbol."""
    store = BarStore(spark, work_folder(spark, "listing-union"))
    store_listing(store, tables.listing_lines(spark, folder))
    rows = store.listing().select(*LISTING_COLUMNS)
    return rows.filter(F.col("ticker") == ticker) if ticker is not None else rows


def valid_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listing.valid_listing(tables.listing_lines(spark, folder))


def metafile_inferred_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every metafile member read as bare CSV with inferred column types."""
    return metafiles.inferred_metafile_scan(
        spark,
        tables.archives(spark, folder),
        tables.metafile_lines(spark, folder),
        work_folder(spark, "inferred-scan"),
    )


def roll_schedule(spark: SparkSession, folder: str) -> DataFrame:
    rolls = metafile_rows(tables.archives(spark, folder), tables.metafile_lines(spark, folder), "contract_dates")
    return futures.roll_schedule(rolls)
