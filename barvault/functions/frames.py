"""Small DataFrame helpers: size-checked broadcast and working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides at or below this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast of ``df`` when a size check (``small``) has passed."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise leave it to the planner.

    Use for sides whose size is bounded by metadata (a manifest, a metafile, a
    listing) rather than by bar volume. The count runs one small job. Sides
    bounded by a value domain (one row per asset type) or by a single row are
    broadcast directly, with that bound stated where they are built.
    """
    return broadcast_when(df, is_small(df, limit))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    ``spark.checkpoint.dir`` is read from the session. Only a local session
    without one gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="barvault-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's store or staging, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/barvault/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a work folder and read back, so that later steps neither repeat nor lose its work."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
