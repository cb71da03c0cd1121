"""Reading the text tables and cutting lineage through written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barvault.functions.frames import work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, a single file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never repeats the work that
    made them. The files stay until the checkpoint folder is cleaned.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
