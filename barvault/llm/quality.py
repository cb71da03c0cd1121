"""Quality scores of whole texts from the passages that tell most about them.

A text is a bag of passages of PASSAGE words. Each passage is described by how its
characters follow one another (kinds of characters, not the characters themselves) and
by how often its words repeat. A small network encodes every passage, and gated
attention decides how much each counts: the score is read from their weighted sum.
Only whole texts have labels, so the network learns from these which passages to heed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barvault.llm.storage import table
from barvault.llm.toxicity import held_out
from barvault.llm.words import BLANKS, mixed, slices, utf8, word_hashes

# The network is fitted on at most this many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 10_000
PASSAGE = 64
# Texts with a score from here on count as good.
GOOD = 0.3

ENCODED = 32
ATTENTION = 16
EPOCHS = 12
BATCH_TEXTS = 128
STEP = 0.005

# Kinds of characters, by their bytes. All other bytes are parts of characters beyond ASCII.
KINDS = (b" \t\x0b\x0c\r", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:", b"?!", b"'\"()-", b"|/\\_=", b"#$%&*+<>@[]^`{}~")
FEATURES = (len(KINDS) + 1) ** 2 + 3

Weights = dict[str, np.ndarray]


def _kind_of_bytes() -> np.ndarray:
    kinds = np.full(256, len(KINDS), np.int64)
    for kind, members in enumerate(KINDS):
        kinds[list(members)] = kind
    return kinds


_KIND = _kind_of_bytes()
_BLANK = np.isin(np.arange(256), list(BLANKS))


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of FEATURES numbers for each passage, and the bounds of each text's passages.

    Every text has a passage; that of an empty or null text is all zeros.
    """
    data, bounds = utf8(texts)
    words, word_bounds = word_hashes(texts, fold=True)
    counts = np.diff(word_bounds)
    edges = np.concatenate(([0], np.cumsum(np.maximum(-(-counts // PASSAGE), 1))))
    found = np.zeros((edges[-1], FEATURES), np.float32)
    if not len(words):
        return found, edges
    text = np.repeat(np.arange(len(counts)), counts)
    passage = edges[text] + (np.arange(len(words)) - word_bounds[text]) // PASSAGE
    # Each byte belongs to the passage of the last word that has begun in its text.
    solid = ~_BLANK[data]
    starts = solid & np.append(True, ~solid[:-1])
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = solid[first]
    begun = np.cumsum(starts)
    sizes = np.diff(bounds)
    own = np.maximum(begun - np.repeat(word_bounds[:-1], sizes), 1) - 1
    place = np.repeat(edges[:-1], sizes) + own // PASSAGE
    kinds = _KIND[data]
    side, pairs = len(KINDS) + 1, (len(KINDS) + 1) ** 2
    inside = np.append(place[1:] == place[:-1], False)
    follows = (place * pairs + kinds * side)[inside] + kinds[1:][inside[:-1]]
    found[:, :pairs] = np.bincount(follows, minlength=len(found) * pairs).reshape(-1, pairs)
    found[:, :pairs] /= np.maximum(found[:, :pairs].sum(axis=1, keepdims=True), 1)
    lengths = np.maximum(np.bincount(passage, minlength=len(found)), 1)
    distinct = np.unique(mixed(passage.astype(np.uint64)) ^ words, return_index=True)[1]
    again = np.append(False, (words[1:] == words[:-1]) & (passage[1:] == passage[:-1]))
    found[:, pairs] = np.bincount(passage[distinct], minlength=len(found)) / lengths
    found[:, pairs + 1] = np.bincount(passage[again], minlength=len(found)) / lengths
    found[:, pairs + 2] = np.log1p(np.bincount(place, minlength=len(found)) / lengths) / 4
    return found, edges


def first_weights(seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)

    def drawn(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encode": drawn(FEATURES, ENCODED),
        "shift": np.zeros(ENCODED),
        "look": drawn(ENCODED, ATTENTION),
        "gate": drawn(ENCODED, ATTENTION),
        "heed": drawn(ATTENTION),
        "judge": drawn(ENCODED),
        "start": np.zeros(1),
    }


def _forward(weights: Weights, rows: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
    text, begins = np.repeat(np.arange(len(edges) - 1), np.diff(edges)), edges[:-1]
    encoded = np.tanh(rows @ weights["encode"] + weights["shift"])
    looked = np.tanh(encoded @ weights["look"])
    gate = 1 / (1 + np.exp(-(encoded @ weights["gate"])))
    heed = (looked * gate) @ weights["heed"]
    share = np.exp(heed - np.maximum.reduceat(heed, begins)[text])
    share /= np.add.reduceat(share, begins)[text]
    whole = np.add.reduceat(encoded * share[:, None], begins, axis=0)
    score = 1 / (1 + np.exp(-np.clip(whole @ weights["judge"] + weights["start"], -30, 30)))
    return {"text": text, "encoded": encoded, "looked": looked, "gate": gate, "share": share, "whole": whole, "score": score}


def scores(weights: Weights, rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A score from 0 to 1 for each text, from its passages."""
    return _forward(weights, (rows - weights["middle"]) * weights["scale"], edges)["score"]


def slopes(weights: Weights, rows: np.ndarray, edges: np.ndarray, good: np.ndarray) -> Weights:
    """The slope of the texts' mean log loss in every weight."""
    at = _forward(weights, rows, edges)
    text, encoded, looked, gate, share = (at[name] for name in ("text", "encoded", "looked", "gate", "share"))
    off = (at["score"] - good) / len(good)
    whole = off[:, None] * weights["judge"]
    by_share = (encoded * whole[text]).sum(axis=1)
    heed = share * (by_share - np.add.reduceat(share * by_share, edges[:-1])[text])
    look = heed[:, None] * weights["heed"] * gate * (1 - looked**2)
    open_ = heed[:, None] * weights["heed"] * looked * gate * (1 - gate)
    inner = (share[:, None] * whole[text] + look @ weights["look"].T + open_ @ weights["gate"].T) * (1 - encoded**2)
    return {
        "encode": rows.T @ inner,
        "shift": inner.sum(axis=0),
        "look": encoded.T @ look,
        "gate": encoded.T @ open_,
        "heed": (looked * gate).T @ heed,
        "judge": at["whole"].T @ off,
        "start": off.sum(keepdims=True),
    }


def trained(bags: list[np.ndarray], good: np.ndarray) -> Weights:
    """Weights fitted to texts, each an array of passages, by Adam with a falling step."""
    weights, rng = first_weights(), np.random.default_rng(11)
    if not bags:
        return weights | {"middle": np.zeros(FEATURES), "scale": np.ones(FEATURES)}
    everything = np.concatenate(bags)
    middle, scale = everything.mean(axis=0), 1 / (everything.std(axis=0) + 0.01)
    mean, spread = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    turns = EPOCHS * -(-len(bags) // BATCH_TEXTS)
    turn = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), BATCH_TEXTS):
            turn += 1
            chosen = order[start : start + BATCH_TEXTS]
            edges = np.concatenate(([0], np.cumsum([len(bags[i]) for i in chosen])))
            rows = (np.concatenate([bags[i] for i in chosen]) - middle) * scale
            for name, slope in slopes(weights, rows, edges, good[chosen]).items():
                slope = slope + 1e-4 * weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                step = STEP * (1 - turn / (turns + 1)) / (1 - 0.9**turn)
                weights[name] = weights[name] - step * mean[name] / (np.sqrt(spread[name] / (1 - 0.99**turn)) + 1e-8)
    return weights | {"middle": middle, "scale": scale}


def fit(texts: DataFrame) -> Weights:
    """Weights from labelled texts (``doc_id``, ``text``, ``quality`` 0 or 1). Null texts count as empty.

    ``texts`` should be bounded, as ``fit_labelled`` sees to: the driver holds the
    features of their passages. Tasks read the texts; no text is sent to the driver.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, edges = passages(part.column("text"))
                bags = pa.array([rows[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), bags], names=["doc_id", "quality", "bag"])

    schema = T.StructType([texts.schema["doc_id"], T.StructField("quality", T.IntegerType()), T.StructField("bag", T.BinaryType())])
    known = texts.select("doc_id", F.col("quality").cast("int"), "text").mapInArrow(described, schema).toPandas()
    known = known.sort_values(["doc_id", "quality", "bag"])
    bags = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag in known["bag"]]
    return trained(bags, known["quality"].to_numpy(np.float64))


def with_quality(docs: DataFrame, weights: Weights, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the score of column ``text`` from 0 (bad) to 1 (good) as ``into``; a column of that name is replaced.

    Null texts count as empty, and all empty texts have the same score.
    """
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema, T.StructField(into, T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(scores(weights, *passages(part.column(text))), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=schema.names)

    return docs.mapInArrow(judge, schema)


def fit_labelled(spark: SparkSession, docs: DataFrame, folder: str) -> Weights:
    """Weights from the rows of ``docs`` that the ``labels`` table covers and that aren't held out.

    Of more than TRAINING_TEXTS labels, those with the smallest hash of their id are
    used. A table without labels leaves the first weights, which know nothing.
    """
    labels = table(spark, folder, "labels").filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality").distinct()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_TEXTS)
    # At most TRAINING_TEXTS ids and labels, so every task can hold them and no text is shuffled.
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_labelled(spark, docs, folder), into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
