"""Spelling variants against a plain comparison of all words, on made-up words."""

import random
from collections import Counter

import numpy as np
import pytest

from barvault.llm import spelling


def near(one, other):
    """One inserted, deleted or replaced letter apart, by trying every place."""
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    longer, shorter = sorted((one, other), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected(counts):
    """Form, root, count, near words and the form's count of every word."""
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= spelling.RATIO * n else None
        found[word] = [form, word, n, len(others), counts.get(form)]
    for facts in found.values():
        while found[facts[1]][0] is not None:
            facts[1] = found[facts[1]][0]
    return {word: tuple(facts) for word, facts in found.items()}


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return sorted({"".join(rng.choices("abcdpqé", k=rng.randint(1, 8))) for _ in range(900)} | {"é" * 3000, "é" * 2999})


def test_search_finds_every_near_pair_once(words):
    one, other = spelling.near_pairs(words, np.ones(len(words), bool))
    pairs = [tuple(sorted((words[a], words[b]))) for a, b in zip(one, other)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b)}


@pytest.mark.parametrize("branch_words", [50_000, 60])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, words, branch_words):
    """The smaller limit deals the words to many branches."""
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    rng = random.Random(5)
    counts = {word: rng.choice((1, 2, 3, 20, 25, 300)) for word in rng.sample(words, 400)}
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)] + [(None, "x"), ("", None)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string"), min_letters=3, min_count=2).collect()
    kept = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}
    assert {r.word: tuple(r)[1:] for r in found} == expected(kept)


def test_forms_are_followed_to_the_last(spark):
    counts = Counter({"letterbox": 1000, "leterbox": 90, "eterbox": 8, "alone": 5})
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string"), 5).collect()}
    assert (found["eterbox"].form, found["eterbox"].root, found["eterbox"].form_n) == ("leterbox", "letterbox", 90)
    assert (found["alone"].form, found["alone"].root, found["alone"].n_near) == (None, "alone", 0)


def test_letter_runs(spark):
    rows = [(1, "ÉCOLE Élèves's x1y two_words"), (2, None), (3, ""), (1, "école")]
    runs = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted((r.doc_id, r.word) for r in runs) == sorted([(1, "École"), (1, "Élèves"), (1, "two"), (1, "words"), (1, "école")])
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
