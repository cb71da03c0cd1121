"""The bar store: a folder of Parquet tables side by side.

::

    root/bars/asset_type=.../adjustment=.../timeframe=.../ticker=.../*.parquet
    root/catalog/<random name>/*.parquet  one span per series
    root/catalog_versions/                names the folder of each complete catalog version; the newest wins
    root/listing/asset_type=.../          one snapshot per asset type
    root/splits/  root/dividends/  root/contract_dates/   one folder per asset type and archive
    root/accepted/                        archives judged fit, before their filing begins
    root/journal/                         one row per archive that has been filed
    root/filings/archive_id=.../          the series each filed archive brought bars for
    root/refusals/archive_id=.../         why an archive was refused, ticker by ticker

A store may sit on a read-only *base*: a held bar table in any layout (for
example the table a store is migrated from). Nothing is copied from it; a
series filed into the store shadows the base's rows of that series, found by an
anti-join on the small table of filed series keys.

Bars are ZSTD Parquet with ``TIMESTAMP_MICROS`` stamps, range-partitioned by
series and time before the write so a hot series spreads over many tasks and
every file holds one contiguous, sorted stretch of one series. Replacing a
series is a dynamic partition overwrite of exactly the series written. The
catalog is never rewritten in place: each change goes to a folder of its own, and
one row in ``catalog_versions`` makes it current once it is complete. Archives filed
together share a folder, whose rows say in which versions they hold. A side
table's rows are current when the journal names their archive as the last one filed
for its kind and asset type. What a stopped job leaves behind is never read and
never in the way.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from barvault.functions.frames import broadcast_if_small
from barvault.model import (
    BAR_COLUMNS,
    BARS_SCHEMA,
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    CONTRACT_DATES_SCHEMA,
    DIVIDENDS_SCHEMA,
    KEY,
    LISTING_SCHEMA,
    SPLITS_SCHEMA,
)
from barvault.operators.changes import series_changes
from barvault.operators.selection import check_session, read_bars
from barvault.operators.spans import catalog_upsert, filed_before, last_bar, rebuild_catalog
from barvault.sources.series_files import write_series_files

JOURNAL_SCHEMA = StructType(
    [
        StructField("archive_id", LongType()),
        StructField("seq", IntegerType()),
        StructField("kind", StringType()),
        StructField("asset_type", StringType()),
        StructField("outcome", StringType()),
        StructField("tickers", LongType()),
        StructField("rows", LongType()),
    ]
)

FILINGS_SCHEMA = StructType([StructField("archive_id", LongType()), *(CATALOG_SCHEMA[c] for c in CATALOG_COLUMNS)])

CHANGES_SCHEMA = StructType(
    [
        StructField("archive_id", LongType()),
        *(CATALOG_SCHEMA[c] for c in KEY),
        *(StructField(name, LongType()) for name in ("added", "removed", "revised", "same")),
        StructField("first_changed", TimestampType()),
    ]
)

REFUSALS_SCHEMA = StructType(
    [
        StructField("archive_id", LongType()),
        StructField("outcome", StringType()),
        StructField("catalog_version", IntegerType()),
        StructField("ticker", StringType()),
        *(StructField(name, TimestampType()) for name in ("held_first", "held_last", "first_ts", "last_ts")),
    ]
)

SIDE_SCHEMAS = {"splits": SPLITS_SCHEMA, "dividends": DIVIDENDS_SCHEMA, "contract_dates": CONTRACT_DATES_SCHEMA}

# Catalog rows with the first version in which they hold, and the first in which they no longer do.
VERSIONED_SCHEMA = StructType([*CATALOG_SCHEMA, StructField("since", IntegerType()), StructField("until", IntegerType())])

VERSIONS_SCHEMA = StructType([StructField("version", IntegerType()), StructField("folder", StringType())])

# Rows per bar file; the range partitioning already keeps files to one series.
MAX_ROWS_PER_FILE = 5_000_000


def is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error)


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as ``TIMESTAMP_MICROS`` so ts filters push down."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class BarStore:
    """A bar store rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.select(*BAR_COLUMNS) if base is not None else None
        self._catalog: tuple[int, str | None] | None = None
        self._next: int | None = None  # number of the journal's next entry
        self._entries: dict[int, tuple] = {}  # by archive, those that wait to be written

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------------ reads

    def _read(self, table: str, schema: StructType | str, sub: str | None = None) -> DataFrame | None:
        base = self.path(table)
        try:
            reader = self.spark.read.schema(schema)
            if sub:
                reader = reader.option("basePath", base)
            return reader.parquet(f"{base}/{sub}" if sub else base)
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise

    def read_table(self, table: str, schema: StructType | str) -> DataFrame:
        """A table of the store; typed and empty before it is first written."""
        df = self._read(table, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def filed_bars(self, prefix: str | None = None) -> DataFrame:
        """Bars filed into this store's own tree (under a directory prefix, if given)."""
        df = self._read("bars", BARS_SCHEMA, prefix)
        if df is None:
            return self.spark.createDataFrame([], BARS_SCHEMA)
        return df.select(*BAR_COLUMNS)

    def _overlay(self, filed: DataFrame) -> DataFrame:
        """Base rows of series never filed here, then the filed rows."""
        if self.base is None:
            return filed
        filed_keys = broadcast_if_small(filed.select(*(F.col(k).alias(f"_{k}") for k in KEY)).distinct())
        same_series = [self.base[k].eqNullSafe(filed_keys[f"_{k}"]) for k in KEY]
        return self.base.join(filed_keys, same_series, "left_anti").select(*BAR_COLUMNS).unionByName(filed)

    def all_bars(self) -> DataFrame:
        """Every stored bar as the 11 store columns; typed and empty before any ingest."""
        return self._overlay(self.filed_bars())

    def bars(
        self,
        asset_type=None,
        adjustment=None,
        timeframe=None,
        tickers=None,
        start=None,
        end=None,
        hours: str = "all",
    ) -> DataFrame:
        """Bars selected by series, tickers, whole New York days and session.

        Only the deepest stated directory prefix is listed. A regular-session
        read without a session asset type raises even when nothing matches.
        """
        if hours == "regular":
            check_session(asset_type)
        prefix = []
        for column, value in zip(KEY[:3], (asset_type, adjustment, timeframe)):
            if value is None:
                break
            prefix.append(f"{column}={value}")
        df = self._overlay(self.filed_bars("/".join(prefix) or None))
        return read_bars(df, asset_type, adjustment, timeframe, tickers, start, end, hours)

    def export(self, folder: str, **selection) -> DataFrame:
        """Write any selection that ``bars`` takes as one CSV file per series; returns the manifest read from the files."""
        return write_series_files(self.bars(**selection), folder)

    # ----------------------------------------------------------------- writes

    def write_bars(self, bars: DataFrame) -> None:
        """Replace every series present in ``bars`` with exactly its rows there."""
        ordered = bars.select(*BAR_COLUMNS).repartitionByRange(*KEY, "ts").sortWithinPartitions(*KEY, "ts")
        with micros_timestamps(self.spark):
            (
                ordered.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "zstd")
                .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
                .partitionBy(*KEY)
                .parquet(self.path("bars"))
            )

    def _replace(self, table: str, df: DataFrame, *keys: str) -> None:
        """Write ``df``, replacing only the partitions of ``keys`` that it holds."""
        writer = df.coalesce(1).write.mode("overwrite").option("compression", "zstd").partitionBy(*keys)
        with micros_timestamps(self.spark):
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    # ---------------------------------------------------------------- catalog

    def _current_catalog(self) -> tuple[int, str | None]:
        """Number and folder of the newest complete catalog version."""
        if self._catalog is None:
            versions = self._read("catalog_versions", VERSIONS_SCHEMA)
            newest = versions.orderBy(F.desc("version"), "folder").first() if versions is not None else None
            self._catalog = (newest["version"], newest["folder"]) if newest else (0, None)
        return self._catalog

    def catalog_version(self) -> int:
        """Number of the newest catalog version, 0 before the first."""
        return self._current_catalog()[0]

    def catalog(self, version: int | None = None) -> DataFrame:
        """A catalog version, by default the newest; typed and empty before the first."""
        newest, folder = self._current_catalog()
        if version is not None and version != newest:
            versions = self.read_table("catalog_versions", VERSIONS_SCHEMA).filter(F.col("version") == version)
            found = versions.orderBy("folder").first()
            newest, folder = version, found and found.folder
        if folder is None:
            return self.spark.createDataFrame([], CATALOG_SCHEMA)
        rows = self.spark.read.schema(VERSIONED_SCHEMA).parquet(self.path(f"catalog/{folder}"))
        holds = F.coalesce(F.col("since") <= newest, F.lit(True)) & F.coalesce(F.col("until") > newest, F.lit(True))
        return rows.filter(holds).select(*CATALOG_COLUMNS)

    def publish_catalog(self, catalog: DataFrame) -> int:
        """Write ``catalog`` to a new folder, then make it current with one row in ``catalog_versions``."""
        return self._publish(catalog.select(*CATALOG_COLUMNS), 1)

    def _publish(self, rows: DataFrame, versions: int) -> int:
        """Write the rows of so many new versions to one folder, then make the last one current."""
        version, folder = self.catalog_version(), uuid.uuid4().hex
        with micros_timestamps(self.spark):
            rows.write.option("compression", "zstd").parquet(self.path(f"catalog/{folder}"))
        entries = self.spark.createDataFrame([(version + i, folder) for i in range(1, versions + 1)], VERSIONS_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.path("catalog_versions"))
        self._catalog = (version + versions, folder)
        return version + versions

    def upsert_catalog(self, spans: DataFrame) -> int:
        """Replace the catalog rows of the series in ``spans``, keep the rest."""
        return self.publish_catalog(catalog_upsert(self.catalog(), spans))

    def upsert_catalog_in_turn(self, filings: DataFrame, archives: int) -> int:
        """Upsert the spans of ``archives`` archives one after the other, in one write; each makes a version.

        ``turn`` numbers the archives of ``filings`` from 0. An archive without spans makes a version, too.
        """
        arriving = filings.select(*CATALOG_COLUMNS, (F.col("turn") + self.catalog_version() + 1).cast("int").alias("since"))
        every = self.catalog().withColumn("since", F.lit(None).cast("int")).unionByName(arriving)
        until = F.lead("since").over(Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("since")))
        return self._publish(every.withColumn("until", until), archives)

    def rebuild_catalog(self) -> int:
        """Publish the catalog the stored bars imply (repairs a lost or torn catalog)."""
        return self.publish_catalog(rebuild_catalog(self.all_bars()))

    # -------------------------------------------------------------- snapshots

    def write_snapshot(self, table: str, df: DataFrame, partition_by: str | None = None, whole: bool = True) -> int:
        """Replace a side table whole, or only the partitions present in ``df``; returns rows written."""
        staged = df.cache()
        rows = staged.count()
        writer = staged.coalesce(1).write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
        writer.parquet(self.path(table))
        staged.unpersist()
        return rows

    def read_snapshot(self, table: str, schema: StructType) -> DataFrame:
        """A stored side table; ``FileNotFoundError`` if it was never loaded."""
        df = self._read(table, schema)
        if df is None:
            raise FileNotFoundError(f"no {table} table has been loaded into {self.root}")
        return df

    def listing(self) -> DataFrame:
        return self.read_snapshot("listing", LISTING_SCHEMA)

    def write_side_rows(self, kind: str, rows: DataFrame) -> None:
        """Write side-table rows of ``kind`` with their ``archive_id``. They become current once the journal has their archive."""
        self._replace(kind, rows, "asset_type", "archive_id")

    def side_table(self, kind: str, missing_ok: bool = False) -> DataFrame:
        """Splits, dividends or contract dates: per asset type the rows of the last archive filed.

        If no archive of the kind was ever filed, ``FileNotFoundError``, or no rows with ``missing_ok``.
        """
        filed = self.journal().filter((F.col("kind") == kind) & (F.col("outcome") == "filed"))
        # One archive per asset type: bounded by the asset-type domain.
        current = [r.archive_id for r in filed.groupBy("asset_type").agg(F.max_by("archive_id", "seq").alias("archive_id")).collect()]
        if not current and not missing_ok:
            raise FileNotFoundError(f"no {kind} archive has been filed into {self.root}")
        schema = SIDE_SCHEMAS[kind]
        rows = self.read_table(kind, StructType([*schema, StructField("archive_id", LongType())]))
        return rows.filter(F.col("archive_id").isin(current)).select(*schema.names)

    def splits(self) -> DataFrame:
        return self.side_table("splits")

    def dividends(self) -> DataFrame:
        return self.side_table("dividends")

    def contract_dates(self) -> DataFrame:
        return self.side_table("contract_dates")

    def last_bar(self, asset_type=None, adjustment=None, timeframe=None, ticker_prefix=None):
        """The newest instant of a partial series key and ticker prefix, from the catalog; None if nothing matches."""
        return last_bar(self.catalog(), asset_type, adjustment, timeframe, ticker_prefix).first()[0]

    # ---------------------------------------------------------------- journal

    def journal(self) -> DataFrame:
        return self.read_table("journal", JOURNAL_SCHEMA)

    def record(
        self, archive_id: int, kind: str, asset_type: str | None, outcome: str, tickers: int | None, rows: int, more: bool = False
    ) -> None:
        """Enter one archive in the journal, after everything it changes is written.

        With ``more`` to come, the entry waits for the next one, so that archives filed together take one write.
        """
        if self._next is None:
            last = self.journal().agg(F.max("seq")).first()[0]
            self._next = 0 if last is None else last + 1
        self._entries[archive_id] = (archive_id, self._next, kind, asset_type, outcome, tickers, rows)
        self._next += 1
        if not more:
            entries = self.spark.createDataFrame(list(self._entries.values()), JOURNAL_SCHEMA)
            entries.coalesce(1).write.mode("append").parquet(self.path("journal"))
            self._entries = {}

    def accept(self, archives: list[int]) -> None:
        """Note that archives were judged fit to be filed, before the first bar is replaced."""
        self.spark.createDataFrame([(a,) for a in archives], "archive_id long").coalesce(1).write.mode("append").parquet(self.path("accepted"))

    def accepted(self) -> set[int]:
        """Archives that may be filed without being judged again, since a stopped run may have replaced some of their series."""
        return {r.archive_id for r in self.read_table("accepted", "archive_id long").collect()}

    def write_filing(self, spans: DataFrame) -> None:
        """Keep which series archives brought, with their spans (columns as in FILINGS_SCHEMA)."""
        self._replace("filings", spans.select(*FILINGS_SCHEMA.names), "archive_id")

    def last_filings(self) -> DataFrame:
        """Per filed series, the archive that filed it last (``archive_id``)."""
        filings = self.read_table("filings", FILINGS_SCHEMA)
        filed = broadcast_if_small(self.journal().filter(F.col("outcome") == "filed").select("archive_id", "seq"))
        return filings.join(filed, "archive_id").groupBy(*KEY).agg(F.max_by("archive_id", "seq").alias("archive_id"))

    def write_changes(self, filings: DataFrame, bars: DataFrame) -> None:
        """Keep what filing archives one after the other changes in each series, before any bar is replaced.

        ``filings`` has the spans of each archive with its ``turn``, ``bars`` their bars with ``archive_id``.
        Each new series is compared with the one filed before it, and the first with the stored one.
        """
        keys = [F.col(k).alias(f"_{k}") for k in KEY]
        chain = filings.select(*keys, F.col("archive_id").alias("_archive"), filed_before("archive_id")[0].alias("_before"))
        chain = broadcast_if_small(chain)
        same_series = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY]
        stored = self.all_bars().join(chain.filter("_before IS NULL"), same_series)
        replaced = bars.join(chain, [*same_series, F.col("archive_id") == F.col("_before")])
        columns = [*BAR_COLUMNS, F.col("_archive").alias("archive_id")]
        changes = series_changes(stored.select(*columns).unionByName(replaced.select(*columns)), bars, ("archive_id",))
        self._replace("changes", changes.select(*CHANGES_SCHEMA.names), "archive_id")

    def changes(self) -> DataFrame:
        """What each filed archive changed in the series it brought (columns as in CHANGES_SCHEMA)."""
        filed = broadcast_if_small(self.journal().filter(F.col("outcome") == "filed").select("archive_id"))
        return self.read_table("changes", CHANGES_SCHEMA).join(filed, "archive_id", "left_semi").select(*CHANGES_SCHEMA.names)

    def write_refusal(self, refusal: DataFrame) -> None:
        """Keep why an archive was refused (columns as in REFUSALS_SCHEMA); a later refusal of it replaces the first."""
        self._replace("refusals", refusal.select(*REFUSALS_SCHEMA.names), "archive_id")

    def refusals(self) -> DataFrame:
        """Each refused archive's conflicting tickers with both spans, or one row without a ticker for another refusal."""
        return self.read_table("refusals", REFUSALS_SCHEMA).select(*REFUSALS_SCHEMA.names)

    def seed(self, bars: DataFrame) -> None:
        """Put a held bar table under an empty store as its base and publish its catalog.

        The rows stay where they are; only the catalog (one row per series) is written.
        """
        self.base = bars.select(*BAR_COLUMNS)
        self.publish_catalog(rebuild_catalog(self.base))

    def copy_in(self, bars: DataFrame) -> None:
        """Load a held bar table into the store's own tree and publish the catalog."""
        self.write_bars(bars)
        self.publish_catalog(rebuild_catalog(self.all_bars()))

    # ------------------------------------------------------------------ views

    def register_views(self, prefix: str = "") -> None:
        """Temporary views ``bars`` and ``catalog`` for ad-hoc ``spark.sql``."""
        self.all_bars().createOrReplaceTempView(f"{prefix}bars")
        self.catalog().createOrReplaceTempView(f"{prefix}catalog")
