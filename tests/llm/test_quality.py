"""Quality scores: slopes against differences, attention on one telling passage, and held-out labels."""

import os

import numpy as np
import pyarrow as pa
import pytest

from barvault.llm import quality


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(3)
    edges, good = np.array([0, 1, 4, 6]), np.array([1.0, 0.0, 1.0])
    rows, weights = rng.normal(size=(6, quality.FEATURES)), quality.first_weights()

    def loss():
        score = quality.scores(weights | {"middle": 0, "scale": 1}, rows, edges)
        return -(good * np.log(score) + (1 - good) * np.log(1 - score)).mean()

    for name, slope in quality.slopes(weights, rows, edges, good).items():
        at = tuple(np.array(slope.shape) // 2)
        weights[name][at] += 1e-5
        above = loss()
        weights[name][at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-7)
        weights[name][at] += 1e-5


def test_passages_cover_whole_texts():
    texts = ["a b", None, "", " \n ", "word " * 200, "é" * 9]
    rows, edges = quality.passages(pa.array(texts))
    assert np.diff(edges).tolist() == [1, 1, 1, 1, 4, 1]
    assert not rows[1:3].any() and rows[0].any()
    alone, _ = quality.passages(pa.array(texts[4:5]))
    assert rows[edges[4] : edges[5]] == pytest.approx(alone)


def test_one_bad_passage_in_a_long_text_is_found(spark):
    # Made-up prose, in which every second text holds one passage of symbols somewhere.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(240):
        words = ["".join(rng.choice(list("aeinrst"), rng.integers(2, 8))) for _ in range(quality.PASSAGE * 8)]
        if i % 2:
            start = quality.PASSAGE * int(rng.integers(8))
            words[start : start + quality.PASSAGE] = ["$$#" + w for w in words[start : start + quality.PASSAGE]]
        rows.append((i, " ".join(words), i % 2 ^ 1, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    weights = quality.fit(docs.filter("doc_id < 160"))
    found = quality.with_quality(docs.filter("doc_id >= 160"), weights, into="found").toPandas()
    assert ((found["found"] >= 0.5) == (found["quality"] == 1)).mean() > 0.95
    assert found.columns.tolist() == ["doc_id", "text", "quality", "score", "found"]


def test_texts_without_words_share_a_score(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, ""), (3, "")], "doc_id long, text string")
    nothing = quality.fit(docs.selectExpr("doc_id", "text", "1 AS quality").limit(0))
    scores = {r.quality_score for r in quality.with_quality(docs, nothing).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1
    assert quality.with_quality(docs.limit(0), nothing).count() == 0


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows["quality"] == 1], rows[rows["quality"] == 0]
    assert good["predicted"].mean() > 0.98 and bad["predicted"].mean() < 0.1
