"""Mix sources to target weights by weighted fair queueing, with DataFrame operations only.

Each source's documents are shuffled and lined up. A document's virtual finish
time is the number of its source's words up to and including it, divided by the
source's target. Sorting all documents by that time interleaves the sources in
proportion to their targets, and cutting the sorted line at the total budget
takes from every source what it is due. A source whose target exceeds its size
is lined up again, up to ``MAX_REPEATS`` times.

Running sums are taken in two levels, over a fixed number of hash bins and then
within a bin, so a source that holds a third of all rows is still summed by many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barvault.llm.storage import saved, table

MAX_REPEATS = 3
BINS = 4096
WEIGHTS = (5, 2, 1)
_WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (one row per source) with a ``weight``: ``weights`` repeated over the sources in order, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    )


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words each is due in ``target``.

    The targets add up to all sizes and follow the weights, but stop at
    MAX_REPEATS times a source's size; what that frees is shared by weight among
    the rest. With sources in ascending order of cap per weight, the capped ones
    come first, so running sums find the share per weight in one pass.
    """
    cap = F.col("source_size") * F.lit(float(MAX_REPEATS))
    order = W.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    after = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_share", share)
        .withColumn("_level", F.max(F.when(F.col("_share") * F.col("weight") <= F.col("_cap"), F.col("_share"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
        .drop("_cap", "_share", "_level")
    )


def mixed(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 7,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct ``into``: size, source_size, target, copies, finish, round.

    ``copies`` says how often the mix takes the document (0 to MAX_REPEATS);
    ``finish`` is the virtual finish time of its first copy, each later copy
    finishing ``round`` later. The order within a source is a hash of ``key`` and
    ``seed``, so reruns agree; equal keys share a place and are all taken or all
    left. A null source is a source of its own. A document without words adds
    nothing and is taken if its place is reached. All other columns of ``docs``
    stay. No rows give no rows.
    """
    code = F.xxhash64(F.col(key), F.lit(seed))
    rows = docs.drop(into).select(
        F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), code.alias("code")
    ).withColumn("bin", F.pmod("code", F.lit(BINS)))
    sizes = saved(rows.drop("row"), "mix-sizes")
    places = saved(_places(sizes, weights), "mix-places")
    cut = _cut(_lined(sizes, places))
    copies = sum((F.col("finish") + turn * F.col("round") <= cut).cast("int") for turn in range(MAX_REPEATS))
    return _lined(rows, places).select(
        "row.*", F.struct("size", "source_size", "target", copies.alias("copies"), "finish", "round").alias(into)
    )


def _places(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Per source and bin: the words in the source's earlier bins, and the source's size and target."""
    bins = sizes.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    totals = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights)).withColumnRenamed("source", "_source")
    ahead = W.partitionBy("source").orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    return (
        bins.withColumn("ahead", F.coalesce(F.sum("bin_size").over(ahead), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("_source", F.col("bin").alias("_bin"), "ahead", "source_size", "target")
    )


def _lined(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with the virtual finish time of their first copy and the time one round of their source takes."""
    within = W.partitionBy("source", "bin").orderBy("code").rangeBetween(W.unboundedPreceding, W.currentRow)
    due = F.col("target") > 0
    return (
        rows.withColumn("within", F.sum("size").over(within))
        .join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
        .withColumn("round", F.when(due, F.col("source_size") / F.col("target")).otherwise(F.lit(1.0)))
        .withColumn("finish", F.when(due, (F.col("ahead") + F.col("within")) / F.col("target")).otherwise(F.lit(1.0)))
    )


def _cut(lined: DataFrame) -> float:
    """The virtual time at which the sorted line of all copies has used up the budget, the size of all documents.

    Words are counted in BINS steps per unit of time first; only the step in
    which the budget runs out is then summed document by document.
    """
    turns = F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))).alias("turn")
    copies = (
        lined.select("size", "finish", "round", turns)
        .select("size", "turn", (F.col("finish") + F.col("turn") * F.col("round")).alias("time"))
        .withColumn("step", F.least(F.floor(F.col("time") * BINS), F.lit(2 * BINS)))
    )
    steps = copies.groupBy("step").agg(
        F.sum("size").alias("words"), F.sum(F.when(F.col("turn") == 0, F.col("size")).otherwise(0)).alias("once")
    )
    last = (
        steps.withColumn("upto", F.sum("words").over(W.orderBy("step")))
        .withColumn("budget", F.sum("once").over(W.partitionBy(F.lit(1))))
        .filter(F.col("upto") >= F.col("budget"))
        .orderBy("step")
        .first()
    )
    if last is None:
        return 1.0
    left = last["budget"] - last["upto"] + last["words"]
    upto = F.sum("size").over(W.partitionBy("step").orderBy("time"))
    inside = copies.filter(F.col("step") == last["step"]).withColumn("upto", upto)
    return inside.filter(F.col("upto") >= left).agg(F.min("time")).first()[0]


def taken(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mix itself: each document as often as ``mixed`` takes it, by virtual finish time, columns unchanged."""
    turns = F.explode(F.sequence(F.lit(0), F.col("_mix.copies") - 1)).alias("turn")
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    return (
        mixed(docs, size, into="_mix", **options)
        .filter(F.col("_mix.copies") > 0)
        .select(row, "_mix", turns)
        .orderBy(F.col("_mix.finish") + F.col("turn") * F.col("_mix.round"))
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with the sources' sizes and targets."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mixed(docs, F.col("words")).select(
        "doc_id",
        F.col("mix.size").alias("size"),
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        F.col("mix.finish").alias("finish"),
    )
