"""Exact top-k inner-product search with one ball tree per shard.

Rows are hashed to shards, and each shard builds a tree of balls around its
vectors. No vector in a ball scores higher against a query than the ball's centre
plus its radius allows. Each query visits leaves from the highest bound down and
stops once no bound reaches its current k-th score. Every query starts in one
shard; the k-th score found there is shared with all others, which need not look
at anything below it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barvault.llm.storage import saved, table

K = 20
SHARD_ROWS = 8192
LEAF_ROWS = 256
BLOCK_QUERIES = 2048
SCALE = 64

_TREE = "dim int, shard int, ids binary, points binary, starts binary, centres binary, radii binary, parents binary"
_HITS = "query_id long, vec_id long, score long"
_LOWEST = 1 - 2**63


def scaled(vector: str | Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component as a whole number; null if the vector or any component is null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, list[tuple[int, int]], list[int]]:
    """An order of ``points``, the (start, end) of every ball's points in it, and every ball's parent.

    A ball is halved along the line between two of its far points until it holds
    at most ``leaf_rows``. Parents come before their children.
    """
    order = np.arange(len(points))
    balls, parents, at = [(0, len(points))], [-1], 0
    while at < len(balls):
        start, end = balls[at]
        if end - start > leaf_rows:
            inside = points[order[start:end]].astype(np.float64)
            one = inside[np.argmax(((inside - inside.mean(axis=0)) ** 2).sum(axis=1))]
            other = inside[np.argmax(((inside - one) ** 2).sum(axis=1))]
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(inside @ (other - one), middle)]
            balls += [(start, start + middle), (start + middle, end)]
            parents += [at, at]
        at += 1
    return order, balls, parents


def _tree_row(group: pd.DataFrame) -> pd.DataFrame:
    points = np.array(group["vector"].tolist(), np.int64)
    order, balls, parents = build_tree(points)
    points = points[order]
    centres = np.array([points[a:b].mean(axis=0) for a, b in balls])
    radii = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(balls, centres)])
    arrays = [group["vec_id"].to_numpy(np.int64)[order], points, np.array(balls, np.int64), centres, radii, np.array(parents, np.int64)]
    return pd.DataFrame([[group["dim"].iloc[0], group["shard"].iloc[0], *(a.tobytes() for a in arrays)]], columns=[
        "dim", "shard", "ids", "points", "starts", "centres", "radii", "parents"
    ])


def _scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products. Doubles hold them unless they could pass 2 ** 53."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, points)]
    if largest[0] * largest[1] * max(1, queries.shape[1]) < 2**53:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(np.int64)
    exact = queries.astype(object) @ points.astype(object).T
    return np.clip(exact, _LOWEST + 1, -_LOWEST - 1).astype(np.int64)


def _search(queries: pd.DataFrame, trees: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one tree for each query, leaving out those below the query's ``floor``."""
    if not len(queries) or not len(trees):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    tree = trees.iloc[0]
    wanted, own = np.array(queries["vector"].tolist(), np.int64), queries["query_id"].to_numpy(np.int64)
    dim = wanted.shape[1]
    ids, balls, parents = (np.frombuffer(tree[name], np.int64) for name in ("ids", "starts", "parents"))
    points, balls = np.frombuffer(tree["points"], np.int64).reshape(len(ids), dim), balls.reshape(-1, 2)
    centres, radii = np.frombuffer(tree["centres"]).reshape(len(balls), dim), np.frombuffer(tree["radii"])
    lengths = np.sqrt((wanted.astype(np.float64) ** 2).sum(axis=1))
    bounds = wanted @ centres.T + lengths[:, None] * radii
    bounds += 1e-9 * (1 + np.abs(bounds) + lengths[:, None] * radii)  # room for rounding
    for ball in range(1, len(parents)):
        bounds[:, ball] = np.minimum(bounds[:, ball], bounds[:, parents[ball]])
    leaves = np.setdiff1d(np.arange(len(balls)), parents)
    visits = np.argsort(-bounds[:, leaves], axis=1, kind="stable")
    floor = queries["floor"].to_numpy(np.int64)
    top = np.full((len(wanted), k), _LOWEST)
    top_ids = np.full((len(wanted), k), np.iinfo(np.int64).max)
    for turn in range(len(leaves)):
        leaf = leaves[visits[:, turn]]
        open_ = np.flatnonzero(bounds[np.arange(len(wanted)), leaf] >= np.maximum(top[:, -1], floor))
        if not len(open_):
            break
        for ball in np.unique(leaf[open_]):
            rows = open_[leaf[open_] == ball]
            start, end = balls[ball]
            found = _scores(wanted[rows], points[start:end])
            found[(ids[start:end] == own[rows, None]) | (found < floor[rows, None])] = _LOWEST
            scores = np.concatenate((top[rows], found), axis=1)
            names = np.concatenate((top_ids[rows], np.broadcast_to(ids[start:end], found.shape)), axis=1)
            best = np.lexsort((names, -scores), axis=1)[:, :k]
            top[rows], top_ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)
    row, place = np.nonzero(top > _LOWEST)
    return pd.DataFrame({"query_id": own[row], "vec_id": top_ids[row, place], "score": top[row, place]})


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all vectors but its own.

    Both sides have ``vec_id`` and ``vector``, an array of whole numbers. Ranks
    start at 1; ties go to the smaller vec_id; a query with fewer than ``k``
    partners gets them all. Rows with a null vector or id take no part, and
    vectors meet only those of their own length, empty ones with a score of 0. Scores beyond 64 bits are held
    at the limit. No rows on either side give no rows.
    """
    known = F.col("vector").isNotNull() & F.col("vec_id").isNotNull()
    dim = F.size("vector").alias("dim")
    vectors = vectors.filter(known).select(F.col("vec_id").cast("long").alias("vec_id"), "vector", dim)
    queries = queries.filter(known).select(F.col("vec_id").cast("long").alias("query_id"), "vector", dim)
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    trees = saved(vectors.select("*", place).groupBy("dim", "shard").applyInPandas(_tree_row, _TREE), "ball-trees")
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int")
    queries = queries.withColumn("home", home).withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int"))

    def search(asked: DataFrame) -> DataFrame:
        keys = ["dim", "shard", "block"]
        return asked.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInPandas(lambda q, t: _search(q, t, k), _HITS)

    first = saved(search(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(_LOWEST + 1))), "first-hits")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    rest = (
        queries.join(kth, "query_id", "left")
        .withColumn("floor", F.coalesce("kth", F.lit(_LOWEST + 1)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .filter(F.col("shard") != F.col("home"))
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    hits = first.unionByName(search(rest)).withColumn("rank", rank).filter(F.col("rank") <= k)
    return hits.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product of the scaled vectors, of every embedding whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return nearest(vectors.filter(F.col("vec_id") % 20 == 0), vectors)
