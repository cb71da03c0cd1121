"""What a new version of a series changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.model import BAR_COLUMNS, KEY


def series_changes(held: DataFrame, arriving: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(by, KEY, added, removed, revised, same, first_changed)`` for every series of ``arriving`` against ``held``.

    Counts instants: ``added`` has bars in the arriving series only, ``removed`` in the held
    one only. Of those in both, ``same`` have exactly the same bars, each as often, and
    ``revised`` others. ``first_changed`` is the first instant removed or revised. Null and
    NaN values are equal to themselves. With columns ``by``, rows are only compared where these agree.
    """
    both = held.select(*by, *BAR_COLUMNS, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        arriving.select(*by, *BAR_COLUMNS, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    # One shuffle serves both the count of equal bars and that of instants.
    counts = both.repartition(*by, *KEY, "ts").groupBy(*by, *BAR_COLUMNS).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    instants = counts.groupBy(*by, *KEY, "ts").agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), F.bool_and(F.col("_old") == F.col("_new")).alias("_same")
    )
    old, new, same = F.col("_old") > 0, F.col("_new") > 0, F.col("_same")
    return (
        instants.groupBy(*by, *KEY)
        .agg(
            F.count_if(new & ~old).alias("added"),
            F.count_if(old & ~new).alias("removed"),
            F.count_if(old & new & ~same).alias("revised"),
            F.count_if(same).alias("same"),
            F.min(F.when(old & ~same, F.col("ts"))).alias("first_changed"),
        )
        .filter("added + revised + same > 0")
    )
