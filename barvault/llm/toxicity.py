"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models know words and word pairs. They discount what they have seen and back off to
what both have seen together: for a word to its share in all texts, for a pair to its
share among all pairs with the same first word. So a rare expression says little about
its texts, and one that neither model knows says nothing. An expression counts once for
each different word before it, less a discount of at most one, which the numbers of
expressions counted once and twice give. A text is judged by the
difference of its two log-likelihoods per word, over the whole text and over its
most suspicious passage, with what words and what pairs add held apart. A logistic
curve, fitted on training texts that the models haven't seen, turns these four facts
into a score from 0 to 1. The same texts decide how many words a passage has.

Words are runs of letters; case doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barvault.llm.storage import saved, table
from barvault.llm.words import NO_LETTERS, mixed, slices, word_hashes

# The models are fitted on at most this many labelled texts, chosen by a hash of their id.
# Every word and pair of words in them goes to all tasks, about 50 MB at this number.
TRAINING_TEXTS = 8_000
# Lengths of a passage to choose from.
PASSAGES = (1, 2, 3, 5, 8)
FACTS = 4
# One labelled text in so many fits the curve instead of the models.
CURVE_SHARE = 4


@dataclass
class Model:
    """Sorted hashes of known words and word pairs with log-likelihood parts, and the curve."""

    words: np.ndarray
    word_shares: np.ndarray  # per word: its probability in toxic and in ordinary texts
    unknown: np.ndarray  # the two models' weights of the shared estimate
    pairs: np.ndarray
    pair_ratios: np.ndarray  # per pair: how much likelier its second word makes toxic texts, given the first (log)
    firsts: np.ndarray
    first_ratios: np.ndarray  # per first word: the same for an unknown pair
    curve: np.ndarray
    passage: int = PASSAGES[0]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the word before each (0 at a text's start), and each text's bounds."""
    words, bounds = word_hashes(pc.utf8_lower(texts.cast(pa.string())), blanks=NO_LETTERS)
    before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))[: len(words)]
    before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
    return words, before, bounds


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(31) + words)


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``wanted`` in the sorted array ``known``, and which of them are there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def evidence(model: Model, texts: pa.Array) -> np.ndarray:
    """FACTS numbers per text: toxic minus ordinary log-likelihood per word of its worst passage and of the whole text.

    First as words alone give it, then what pairs add. All are 0 for a text without words.
    """
    words, before, bounds = _words(texts)
    result = np.zeros((len(texts), FACTS))
    if not len(words):
        return result
    at, known = _found(model.words, words)
    chance = np.where(known[:, None], model.word_shares[at] if len(model.words) else 0, model.unknown)
    by_word = np.log(chance[:, 0]) - np.log(chance[:, 1])
    by_pair = np.zeros(len(words))
    for keys, ratios, wanted in ((model.firsts, model.first_ratios, before), (model.pairs, model.pair_ratios, _pair(before, words))):
        if len(keys):
            at, known = _found(keys, wanted)
            by_pair += np.where(known, ratios[at], 0)
    counts = np.diff(bounds)
    begins = np.arange(len(words))
    ends = np.minimum(begins + model.passage, np.repeat(bounds[1:], counts))
    cut_off = (ends - begins < model.passage) & (begins != np.repeat(bounds[:-1], counts))
    filled = counts > 0
    for place, ratio in ((0, by_word), (2, by_pair)):
        sums = np.concatenate(([0.0], np.cumsum(ratio)))
        means = (sums[ends] - sums[begins]) / (ends - begins)
        result[filled, place] = np.maximum.reduceat(np.where(cut_off, -np.inf, means), bounds[:-1][filled])
        result[filled, place + 1] = (sums[bounds[1:]] - sums[bounds[:-1]])[filled] / counts[filled]
    return result


def _runs_of(rows: DataFrame) -> DataFrame:
    """(earlier, first, word, toxic): every run of three words in each labelled text, once per batch and label."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, before, bounds = _words(part.column("text"))
                earlier = np.where(before == 0, np.uint64(0), np.concatenate((np.zeros(1, np.uint64), before[:-1]))[: len(before)])
                toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), np.diff(bounds))
                _, once = np.unique(_pair(_pair(earlier, before), words + toxic.astype(np.uint64)), return_index=True)
                columns = [pa.array(x[once].view(np.int64)) for x in (earlier, before, words)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(toxic[once], pa.int32())], names=["earlier", "first", "word", "toxic"]
                )

    return rows.select("text", F.col("toxic").cast("int")).mapInArrow(
        listed, "earlier long, first long, word long, toxic int"
    )


def _sides(frame: pd.DataFrame, names: tuple[str, str]) -> np.ndarray:
    return frame[list(names)].to_numpy(np.float64).reshape(-1, 2)


def _hashed(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def discounts(once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """The absolute discount of counts of which so many are one and two."""
    return (once + 1) / (once + 2 * twice + 1)


def pair_evidence(
    firsts: np.ndarray, counts: np.ndarray, word_shares: np.ndarray, off: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What pairs say beyond their words: each pair's log ratio, the different first words, and the ratio of each.

    ``counts`` has the toxic and the ordinary count of each pair, ``word_shares`` the
    share of its second word in all texts, ``off`` the discounts of toxic, ordinary and
    all counts. Every pair of a first word has to be there. A pair's ratio is relative to that of its
    first word with an unknown second one.
    """
    first, place = np.unique(firsts, return_inverse=True)
    counts = np.column_stack((counts, counts.sum(axis=1)))
    totals = np.column_stack([np.bincount(place, side, len(first)).astype(np.float32) for side in counts.T])
    shares = np.maximum(counts - off, 0).astype(np.float32)
    shares /= np.maximum(totals, 1)[place]
    rest = 1 - np.column_stack([np.bincount(place, side, len(first)) for side in shares.T])
    both = shares[:, 2] + rest[place, 2] * word_shares
    toxic, ordinary = (np.log(shares[:, side] + rest[place, side] * both) for side in (0, 1))
    ratios = np.log(rest[:, 0]) - np.log(rest[:, 1])
    return toxic - ordinary - ratios[place], first, ratios


_PAIRS = pa.schema([("first", pa.int64()), ("word", pa.int64()), ("t", pa.int32()), ("o", pa.int32())])


def _sorted(said: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order and the ratio of each."""
    held = said.select("hash", "ratio").toArrow()
    hashes = held["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], held["ratio"].to_numpy()[order]


def _language_models(rows: DataFrame) -> Model:
    # Kneser-Ney: an expression counts once for each different word before it, so copies of a text add nothing.
    runs = _runs_of(rows).groupBy("earlier", "first", "word").agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("o"))
    pairs = saved(runs.groupBy("first", "word").agg(F.sum("t").cast("int").alias("t"), F.sum("o").cast("int").alias("o")), "toxicity-pairs")
    words = pairs.groupBy("word").agg(F.count_if(F.col("t") > 0).alias("t"), F.count_if(F.col("o") > 0).alias("o")).toArrow().to_pandas()
    order = np.argsort(_hashed(words["word"]))
    keys, counts = _hashed(words["word"])[order], _sides(words, ("t", "o"))[order]
    totals = np.maximum(counts.sum(axis=0), 1)
    seen = np.maximum(counts - discounts((counts == 1).sum(axis=0), (counts == 2).sum(axis=0)), 0) / totals
    unknown = 1 - seen.sum(axis=0)
    shared = counts.sum(axis=1) / totals.sum()
    sides = (F.col("t"), F.col("o"), F.col("t") + F.col("o"))
    seldom = np.array(pairs.agg(*(F.count_if(side == n) for n in (1, 2) for side in sides)).first(), np.float64)
    held = rows.sparkSession.sparkContext.broadcast((keys, shared, discounts(seldom[:3], seldom[3:])))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the pairs and the first words of a partition say."""
        keys, shared, off = held.value
        for part in filter(len, [pa.Table.from_batches(batches, _PAIRS)]):
            firsts, seconds = (part[name].to_numpy().view(np.uint64) for name in ("first", "word"))
            counts = np.column_stack([part[side].to_numpy().astype(np.float32) for side in ("t", "o")])
            ratios, first, first_ratios = pair_evidence(firsts, counts, shared[_found(keys, seconds)[0]], off)
            for lone, hashes, values in ((False, _pair(firsts, seconds), ratios), (True, first, first_ratios)):
                columns = [pa.array(np.full(len(hashes), lone)), pa.array(hashes.view(np.int64)), pa.array(values.astype(np.float32))]
                yield pa.RecordBatch.from_arrays(columns, names=["lone", "hash", "ratio"])

    # The number of pairs is bounded by that of the training texts; the driver gets a hash and a ratio of each.
    said = saved(pairs.repartition("first").mapInArrow(weighed, "lone boolean, hash long, ratio float"), "toxicity-ratios")
    pair_keys, ratios, first, first_ratios = (*_sorted(said.filter("NOT lone")), *_sorted(said.filter("lone")))
    held.destroy()
    # The shared estimate of an unknown word is the same in both models, so only its weights matter.
    return Model(
        keys,
        (seen + unknown * shared[:, None]).astype(np.float32),
        unknown,
        pair_keys,
        ratios,
        first,
        first_ratios,
        np.zeros(FACTS + 1),
    )


def _loss(facts: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The mean log loss of a curve."""
    side = np.where(toxic > 0, -1.0, 1.0) * (np.column_stack((facts, np.ones(len(facts)))) @ weights)
    return float(np.logaddexp(0, side).mean())


def _curve(facts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve over all facts and a constant, by Newton's method with a small penalty."""
    rows = np.column_stack((facts, np.ones(len(facts))))
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - 0.01 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(rows.shape[1])
        weights = weights + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


def fit(texts: DataFrame) -> Model:
    """A model from labelled texts (``text``, ``toxic`` 0 or 1); rows with a null in either are left out.

    ``texts`` should be bounded, as ``fit_labelled`` sees to: what the models keep
    of it goes to every task. Without any toxic or any ordinary text every score is 0.
    """
    code = F.xxhash64("text").alias("code")
    rows = texts.filter(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int"), code)
    for_curve = F.pmod(F.xxhash64("code"), F.lit(CURVE_SHARE)) == 0
    model = _language_models(rows.filter(~for_curve))
    held = texts.sparkSession.sparkContext.broadcast(model)
    known = _judged(rows.filter(for_curve).select("text", "toxic"), held, "text", "evidence", PASSAGES).select("toxic", "evidence").toPandas()
    held.destroy()
    facts, toxic = np.array(known["evidence"].tolist(), np.float64).reshape(-1, len(PASSAGES), FACTS), known["toxic"].to_numpy(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return replace(model, curve=np.array([*np.zeros(FACTS), -np.inf]))
    curves = [_curve(facts[:, n], toxic) for n in range(len(PASSAGES))]
    best = min(range(len(PASSAGES)), key=lambda n: _loss(facts[:, n], toxic, curves[n]))
    return replace(model, passage=PASSAGES[best], curve=curves[best])


def _judged(docs: DataFrame, held: Broadcast, text: str, into: str, passages: tuple[int, ...]) -> DataFrame:
    """``docs`` with the evidence of the held model as the array ``into``, for one length of passage after the other."""
    schema = T.StructType([*docs.schema, T.StructField(into, T.ArrayType(T.DoubleType()))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = [evidence(replace(held.value, passage=passage), part.column(text)) for passage in passages]
                column = pa.array(list(np.concatenate(found, axis=1)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=schema.names)

    return docs.mapInArrow(judge, schema)


def with_evidence(docs: DataFrame, model: Model, text: str = "text", into: str = "evidence") -> DataFrame:
    """``docs`` with what ``evidence`` finds in column ``text`` as the array ``into``; a column of that name is replaced."""
    return _judged(docs.drop(into), docs.sparkSession.sparkContext.broadcast(model), text, into, (model.passage,))


def score(model: Model, facts: str = "evidence") -> Column:
    """The toxicity score, from 0 to 1, of a text with the evidence in column ``facts``."""
    *weights, start = (float(x) for x in model.curve)
    if start == -np.inf:
        return F.lit(0.0)
    known = sum((F.lit(weight) * F.element_at(facts, place) for place, weight in enumerate(weights, 1)), F.lit(start))
    return 1 / (1 + F.exp(-known))


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def fit_labelled(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    """A model from the rows of ``docs`` that the ``labels`` table covers and that aren't held out.

    Of more than TRAINING_TEXTS labels, those with the smallest hash of their id are used.
    """
    labels = table(spark, folder, "labels").filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_TEXTS)
    # At most TRAINING_TEXTS ids and labels, so every task can hold them and no text is shuffled.
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_labelled(spark, docs, folder)
    scored = with_evidence(docs, model).select("doc_id", held_out().alias("held_out"), score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
