"""Spelling variants: words that differ from a far more frequent one by a single letter.

Words that differ by one inserted, deleted or replaced letter have almost the same
letter counts. Letters are put into GROUPS groups, and words are arranged in a trie by
how many letters of the first group they have, then of the second, and so on. Of two
near words, one has at most one count that is higher and at most one that is lower. A
depth-first search from each word follows only the branches within that budget. It
spends the lower count first, so that only one of two near words finds the other. The
words it ends at are compared letter by letter.

The first levels of the trie deal the words to tasks. A word is also sent to those
branches of these levels that its search may enter. There are as many such levels as it
takes to keep branches small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.storage import saved

GROUPS = 24
# One more level of the trie deals the words until no branch has more of them than this.
BRANCH_WORDS = 50_000
# At most about this many places in the trie, or letters, are looked at at a time.
BLOCK = 1 << 20
# This many letters at both ends are compared first.
END = 3
# A variant's form is at least this many times as frequent.
RATIO = 10

LETTER = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2

_NEAR = "word string, near long, best_n long, best string"


class Words:
    """Words as one run of code points, with the number of each word's letters in every group."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        places = np.repeat(np.arange(len(words)) * GROUPS, self.lengths) + self.letters % GROUPS
        self.counts = np.bincount(places, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)

    def part(self, words: np.ndarray, width: int, shift: np.ndarray | int = 0) -> np.ndarray:
        """``width`` letters of some words from letter ``shift`` on; 0 after a word's end."""
        at = np.arange(width) + np.reshape(shift, (-1, 1))
        inside = at < self.lengths[words][:, None]
        return np.where(inside, self.letters[np.where(inside, self.starts[words][:, None] + at, 0)], 0)

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last END letters of every word, each as one number."""
        every, unit = np.arange(len(self.lengths)), np.uint64(1) << (np.uint64(21) * np.arange(END, dtype=np.uint64))
        head, tail = (self.part(every, END, shift) for shift in (0, np.maximum(self.lengths - END, 0)))
        return (head * unit).sum(axis=1), (tail * unit).sum(axis=1)


def one_letter_apart(words: Words, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words of each pair differ by exactly one inserted, deleted or replaced letter."""
    result = np.zeros(len(one), bool)
    lengths = np.maximum(words.lengths[one], words.lengths[other])
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        # The longest come first, so their width bounds the block.
        width = int(lengths[order[start]])
        pairs = order[start : start + BLOCK // (width + 1) + 1]
        start += len(pairs)
        a, b = one[pairs], other[pairs]
        longer = np.where(words.lengths[a] >= words.lengths[b], a, b)
        shorter = a + b - longer
        short = words.part(shorter, width)
        differ = words.part(longer, width) != short
        gap = words.lengths[longer] - words.lengths[shorter]
        result[pairs] = (gap == 0) & (differ.sum(axis=1) == 1)
        # Without the first letter in which it differs, the longer word must equal the shorter one.
        longer_by_one = np.flatnonzero(gap == 1)
        differ, short = differ[longer_by_one], short[longer_by_one]
        after = np.arange(width) >= differ.argmax(axis=1)[:, None]
        rest = after & (words.part(longer[longer_by_one], width, 1) != short)
        result[pairs[longer_by_one]] = ~rest.any(axis=1)
    return result


class Trie:
    """Words by the counts of their letter groups, one level for each group."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.width = int(counts.max()) + 2
        node, self.levels = np.zeros(len(counts), np.int64), []
        for level in range(GROUPS):
            keys = node * self.width + counts[:, level]
            new = np.append(True, keys[1:] != keys[:-1])
            self.levels.append(keys[new])
            node = np.cumsum(new) - 1
        # The place of each leaf's first word in the order, and the end.
        self.firsts = np.append(np.flatnonzero(new), len(counts))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (row of ``counts``, word): the word has equal counts, or one lower, and after that at most one higher."""
        rows = np.arange(len(counts))
        stack = [(0, rows, np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int8))]
        while stack:
            level, rows, nodes, spent = stack.pop()
            if level == GROUPS:
                sizes = self.firsts[nodes + 1] - self.firsts[nodes]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield np.repeat(rows, sizes), self.order[np.repeat(self.firsts[nodes], sizes) + within]
                continue
            if len(rows) > BLOCK // 4:
                half = len(rows) // 2
                stack += [(level, rows[:half], nodes[:half], spent[:half]), (level, rows[half:], nodes[half:], spent[half:])]
                continue
            known, count = self.levels[level], counts[rows, level]
            found = []
            # First the lower count may be spent, then the higher one.
            for step, at in ((0, slice(None)), (-1, (spent == 0) & (count > 0)), (1, spent == 1)):
                wanted = nodes[at] * self.width + np.minimum(count[at] + step, self.width - 1)
                place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                there = known[place] == wanted
                found.append((rows[at][there], place[there], spent[at][there] + np.int8(step != 0)))
            stack.append((level + 1, *(np.concatenate(x) for x in zip(*found))))


def near_pairs(words: list[str], at_home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one letter apart that a search from each word finds among those at home, each pair once."""
    known, home = Words(words), np.flatnonzero(at_home)
    heads, tails = known.ends()
    short = known.lengths <= 2 * END
    found = [(home[:0], home[:0])]
    if len(home):
        for one, place in Trie(known.counts[home]).search(known.counts):
            other = home[place]
            # One changed letter leaves one of both ends as it is, unless the word is short and they overlap.
            alike = (heads[one] == heads[other]) | (tails[one] == tails[other]) | short[one]
            one, other = one[alike], other[alike]
            # Words with equal counts find each other, so only one of them counts.
            fresh = (one < other) | (known.counts[one] != known.counts[other]).any(axis=1)
            one, other = one[fresh], other[fresh]
            near = one_letter_apart(known, one, other)
            found.append((one[near], other[near]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(branch: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word of a branch has there, and the most frequent of them."""
    branch = branch.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    one, other = near_pairs(branch["word"].tolist(), branch["home"].to_numpy())
    word, near = np.concatenate((one, other)), np.concatenate((other, one))
    order = np.lexsort((near, word))
    found, first, counts = np.unique(word[order], return_index=True, return_counts=True)
    best, words, n = near[order][first], branch["word"].to_numpy(), branch["n"].to_numpy()
    return pd.DataFrame({"word": words[found], "near": counts, "best_n": n[best], "best": words[best]})


def _dealt(words: DataFrame, levels: int) -> DataFrame:
    """``words`` with the first ``levels`` levels of a trie branch: once for their own, once for each other one to search."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(None, None)]
        others = [(lower, higher) for lower in range(levels) for higher in (None, *range(lower + 1, levels))]
        for batch in batches:
            counts = Words(batch.column("word").to_pylist()).counts[:, :levels]
            for lower, higher in own + others:
                at = np.arange(len(counts)) if lower is None else np.flatnonzero(counts[:, lower])
                branch = counts[at]
                if lower is not None:
                    branch[:, lower] -= 1
                if higher is not None:
                    branch[:, higher] += 1
                keys, home = pa.array([row.tobytes() for row in branch], pa.binary()), pa.array(np.full(len(at), lower is None))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, keys, home], names=["word", "n", "branch", "home"])

    return words.select("word", "n").mapInArrow(deal, "word string, n long, branch binary, home boolean")


def _levels(words: DataFrame) -> int:
    """The fewest levels of the trie, from three on, that leave no branch with more than BRANCH_WORDS words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Words(batch.column("word").to_pylist()).counts
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in counts], pa.binary())], names=["branch"])

    leaves = saved(words.select("word").mapInArrow(keys, "branch binary").groupBy("branch").count(), "spelling-leaves")
    for levels in range(3, GROUPS):
        # A count takes four bytes.
        branches = leaves.groupBy(F.substring("branch", 1, 4 * levels)).agg(F.sum("count").alias("words"))
        if branches.filter(F.col("words") > BRANCH_WORDS).isEmpty():
            return levels
    return GROUPS


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends when forms are followed to the last.

    Each turn doubles the steps taken. Every form is RATIO times as frequent as its
    word, so a few turns do.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(roots.join(further, "root", "left"), "spelling-roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter(F.col("next").isNotNull()).isEmpty():
            return roots


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): every run of at least ``min_letters`` letters in column ``text``, with A-Z in lower case.

    Null texts have none.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", capitals, capitals.lower()).alias("word"))


def spelling_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every different word of column ``word`` with the far more frequent word it may be a misspelling of.

    ``occurrences`` has one row each time a word occurs. Words with fewer letters or
    occurrences than asked for are left out, as are null ones. Per word: form (the near
    word of largest count if that is at least RATIO times its own, else null; of equal
    counts the first in code-point order), root (from the word, form by form to the
    last; the word itself without a form), n, n_near (near words) and form_n (the
    form's count). An empty table gives no rows.
    """
    counted = occurrences.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = saved(counted.filter(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("best")
    near = _dealt(words, _levels(words)).groupBy("branch").applyInPandas(_near_words, _NEAR)
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    known = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(known.filter(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
