"""The raw input tables, read from a folder of Parquet files.

``archives`` is the manifest of fetched vendor archives. ``payload_lines`` and
``metafile_lines`` hold the text lines of the archives' members, one row per
line; ``listing_lines`` the served ticker listings; ``stored_bars`` a bar table
already held; ``source_updates`` the vendor's last update per asset type.
``fresh_archives`` and ``fresh_lines`` hold what arrived after those, bars and side
files together; ``listing_servings`` every listing each time it was served; ``feed_lines``
a live feed of one-minute bar lines.
Manifest and line tables may carry exact copies of a row; the readers here
remove them with a plain ``distinct`` (a hash aggregate), which equals a
de-duplication on their natural keys because copies agree on every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.model import BAR_COLUMNS, BARS_SCHEMA

LINE_KEY = ["archive_id", "member", "line_no"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archive manifest, one row per archive_id (repeated rows are exact copies)."""
    return read_table(spark, folder, "archives").distinct()


def payload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bar member lines as delivered, copies included."""
    return read_table(spark, folder, "payload_lines")


def metafile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Metafile member lines, one row per (archive_id, member, line_no) (copies are exact)."""
    return read_table(spark, folder, "metafile_lines").distinct()


def listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Served listing lines, one row per (asset_type, line_no) (copies are exact)."""
    return read_table(spark, folder, "listing_lines").distinct()


def fresh_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of newly arrived archives, one row per archive_id."""
    return read_table(spark, folder, "fresh_archives").distinct()


def fresh_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines of newly arrived archives as delivered, copies included."""
    return read_table(spark, folder, "fresh_lines")


def listing_servings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing lines by serving, one row per (asset_type, served_at, line_no) (copies are exact)."""
    return read_table(spark, folder, "listing_servings").distinct()


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """A held bar table with the 11 store columns, in store order, repeats kept."""
    df = spark.read.schema(BARS_SCHEMA).parquet(table_path(folder, "stored_bars"))
    return df.select(*BAR_COLUMNS)


def source_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_updates")


def bar_archives(manifest: DataFrame) -> DataFrame:
    return manifest.filter(F.col("kind") == "bars")


def contracts_unadjusted(manifest: DataFrame) -> DataFrame:
    """The manifest with single futures contracts tagged ``UNADJUSTED``.

    Single contracts have no adjusted history; only continuous series
    (``contin_*`` adjustments) carry an adjustment. Apply this before parsing
    when a feed labels contract archives with an equity adjustment.
    """
    single_contract = (F.col("kind") == "bars") & (F.col("asset_type") == "futures") & ~F.coalesce(
        F.col("adjustment").startswith("contin_"), F.lit(False)
    )
    return manifest.withColumn(
        "adjustment", F.when(single_contract, F.lit("UNADJUSTED")).otherwise(F.col("adjustment"))
    ).select(*manifest.columns)
