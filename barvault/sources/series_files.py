"""Handing bars to outside tools: one sorted CSV file per series, written by a Spark data source.

::

    folder/adjustment=.../timeframe=.../asset_type=.../TICKER.csv

Each task writes the series it holds to files under names of their own. When all tasks
are done, the commit step gives them their final names, so a reader never sees half a
file. In a ticker's file name, everything but capitals, digits, dots and hyphens is
written as ``%`` and the byte's code. Tickers that differ only in case thus keep apart
even where file names ignore case. The folder must be reachable by path from the driver
and every executor.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from barvault.functions.clock import new_york_wall
from barvault.model import KEY, PRICE_COLUMNS

FORMAT = "barvault_series_files"
COLUMNS = ["ts", *PRICE_COLUMNS, "volume"]
_PLAIN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.-"
# How Spark names the folder of a null tag.
NO_TAG = "__HIVE_DEFAULT_PARTITION__"
_ROWS = "ts string, open double, high double, low double, close double, volume long"


def file_part(value: str | None, plain: bytes = _PLAIN) -> str:
    """``value`` as part of a file name, with all but the ``plain`` characters escaped; ``%`` alone is null."""
    if value is None:
        return "%"
    return "".join(chr(b) if b in plain else f"%{b:02X}" for b in value.encode())


def series_path(asset_type, adjustment, timeframe, ticker) -> str:
    """A series' file, relative to the folder."""
    tags = {"adjustment": adjustment, "timeframe": timeframe, "asset_type": asset_type}
    plain = _PLAIN + _PLAIN.lower() + b"_"
    folders = [f"{name}={NO_TAG if tag is None else file_part(tag, plain)}" for name, tag in tags.items()]
    return os.path.join(*folders, f"{file_part(ticker)}.csv")


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: where they are and where they belong."""

    files: list[tuple[str, str]]


class SeriesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write batches in which each series' rows come one after the other."""
        files, current, out = [], None, None
        draft = os.path.join(self.folder, f".draft-{uuid.uuid4().hex}")
        for batch in iterator:
            keys = list(zip(*(batch.column(name).to_pylist() for name in KEY)))
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            rows = batch.select(COLUMNS)
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if out is None or keys[start] != current:
                    if out is not None:
                        out.close()
                    current = keys[start]
                    os.makedirs(draft, exist_ok=True)
                    files.append((os.path.join(draft, str(len(files))), os.path.join(self.folder, series_path(*current))))
                    out = csv.CSVWriter(files[-1][0], rows.schema, write_options=csv.WriteOptions(quoting_style="none", quoting_header="none"))
                out.write_batch(rows.slice(start, end - start))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        """Put every file in its place."""
        for draft, final in (pair for message in messages if message for pair in message.files):
            os.makedirs(os.path.dirname(final), exist_ok=True)
            os.replace(draft, final)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the drafts of the tasks that had finished."""
        for draft, _ in (pair for message in messages if message for pair in message.files):
            os.remove(draft)


class SeriesFiles(DataSource):
    """``bars.write.format("barvault_series_files").option("path", folder).save()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return SeriesWriter(self.options["path"])


def write_series_files(bars: DataFrame, folder: str) -> DataFrame:
    """Write ``bars`` as one CSV file per series into ``folder`` and return the manifest read back from there.

    Stamps are New York wall-clock text, rows are in order of time, and repeated bars
    stay repeated. Prices read back as the same doubles; a null volume is an empty field.
    """
    spark = bars.sparkSession
    spark.dataSource.register(SeriesFiles)
    stamp = F.date_format(new_york_wall(F.col("ts")), "yyyy-MM-dd HH:mm:ss")
    # A series is one file, so one task writes it; its rows pass through in batches.
    sorted_series = bars.repartition(*KEY).sortWithinPartitions(*KEY, *COLUMNS)
    sorted_series.select(*KEY, stamp.alias("ts"), *COLUMNS[1:]).write.format(FORMAT).option("path", folder).mode("append").save()
    return series_manifest(spark, folder)


def series_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What the series files in ``folder`` hold: a row per file with its series, rows, first and last stamp, extremes and volume."""
    rows = spark.read.schema(f"{_ROWS}, adjustment string, timeframe string, asset_type string").option("header", True).csv(folder)
    # Rows keep their order within a part of a file, and parts are known by where they start.
    placed = rows.select("*", F.col("_metadata.file_path").alias("url"), F.col("_metadata.file_block_start").alias("start"))
    place = F.struct("start", F.monotonically_increasing_id())
    files = placed.withColumn("place", place).groupBy("asset_type", "adjustment", "timeframe", "url").agg(
        F.count("*").alias("rows"),
        F.min_by("ts", "place").alias("first_stamp"),
        F.max_by("ts", "place").alias("last_stamp"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
    )
    path = F.regexp_replace(F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B"))), "^file:/*", "/")
    name = F.regexp_extract("file", r"([^/]*)\.csv$", 1)
    ticker = F.when(name != "%", F.url_decode(name)).alias("ticker")
    return files.withColumn("file", path).select(
        "asset_type", "adjustment", "timeframe", ticker, "file", "rows", "first_stamp", "last_stamp", "high", "low", "volume"
    )
