"""Token counts that follow edits without encoding whole documents again.

A document is a tree over segments of text. Every node knows the characters and
tokens below it. An edit finds its segments by character sums, encodes only
those (and a neighbour where the cut between them is no longer safe) and updates
the sums on the way to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barvault.llm.tokens import encoder, parts_at, segments
from barvault.llm.words import slices

SEGMENT_CHARS = 128

EDITS = T.ArrayType(
    T.StructType().add("start", T.IntegerType()).add("length", T.IntegerType()).add("text", T.StringType())
)


class TokenTree:
    """The token count of one text under edits. ``encoded`` counts the characters encoded so far."""

    def __init__(self, text: str, encode: Callable[[str], list[int]], chars: int = SEGMENT_CHARS):
        self._encode = encode
        self.encoded = 0
        self._texts = segments(text, chars) or [""]
        self._leaves = 1 << (len(self._texts) - 1).bit_length()
        self._texts += [""] * (self._leaves - len(self._texts))
        # Column 0 holds characters, column 1 tokens; node i has the children 2 i and 2 i + 1.
        self._sums = np.zeros((2 * self._leaves, 2), np.int64)
        self._sums[self._leaves :] = [self._measured(part) for part in self._texts]
        level = self._leaves
        while level > 1:
            level //= 2
            self._sums[level : 2 * level] = self._sums[2 * level : 4 * level].reshape(level, 2, 2).sum(axis=1)

    @property
    def chars(self) -> int:
        return int(self._sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self._texts)

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` with ``text``; places beyond the end mean the end."""
        start = min(max(start, 0), self.chars)
        end = min(start + max(length, 0), self.chars)
        first, before = self._leaf(start)
        last, before_last = self._leaf(end)
        new = self._texts[first][: start - before] + text + self._texts[last][end - before_last :]
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "")
        left, right = self._near(first, -1), self._near(last, 1)
        while left is not None and not self._safe(self._texts[left], new):
            new = self._texts[left] + new
            self._put(left, "")
            left = self._near(left, -1)
        while right is not None and not self._safe(new, self._texts[right]):
            new += self._texts[right]
            self._put(right, "")
            right = self._near(right, 1)
        self._put(first, new)

    @staticmethod
    def _safe(left: str, right: str) -> bool:
        return parts_at(left[-1:] + right[:2], 1)

    def _measured(self, text: str) -> tuple[int, int]:
        self.encoded += len(text)
        return len(text), len(self._encode(text)) if text else 0

    def _leaf(self, at: int) -> tuple[int, int]:
        """The segment that holds position ``at`` (the last with text, for the end) and the characters before it."""
        node, before = 1, 0
        while node < self._leaves:
            node *= 2
            if at >= before + self._sums[node, 0] and self._sums[node + 1, 0]:
                before += int(self._sums[node, 0])
                node += 1
        return node - self._leaves, before

    def _near(self, leaf: int, way: int) -> int | None:
        """The nearest segment with text on one side."""
        leaf += way
        while 0 <= leaf < self._leaves and not self._texts[leaf]:
            leaf += way
        return leaf if 0 <= leaf < self._leaves else None

    def _put(self, leaf: int, text: str) -> None:
        self._texts[leaf] = text
        node = leaf + self._leaves
        change = np.array(self._measured(text)) - self._sums[node]
        while node:
            self._sums[node] += change
            node //= 2


def edited_token_counts(docs: DataFrame, vocabulary: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``docs`` without ``text`` and ``edits``, but with token counts before and after the edits.

    ``edits`` is an array of (start, length, text) in order; each replaces
    ``length`` characters from ``start`` of the text as the earlier ones left it.
    New columns: ``n_tokens`` of the text as it came, ``edited_tokens`` and
    ``edited_chars`` after all edits, and ``encoded_chars``, the characters that
    the edits made the operator encode. A null text counts as empty, null edits as
    none; nulls in an edit mean 0 or no text.
    """
    new = ["n_tokens", "edited_tokens", "edited_chars", "encoded_chars"]
    kept = [field for field in docs.schema if field.name not in {text, edits, *new}]
    schema = T.StructType([*kept, *(T.StructField(name, T.LongType()) for name in new)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, text):
                rows = []
                for whole, changes in zip(part.column(text).to_pylist(), part.column(edits).to_pylist()):
                    tree = TokenTree(whole or "", encode)
                    before, encoded = tree.tokens, tree.encoded
                    for change in changes or []:
                        if change:
                            tree.edit(change["start"] or 0, change["length"] or 0, change["text"] or "")
                    rows.append((before, tree.tokens, tree.chars, tree.encoded - encoded))
                counts = np.array(rows, np.int64).reshape(-1, len(new))
                columns = [part.column(field.name) for field in kept]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts.T.copy())], names=schema.names)

    wanted = [*(F.col(f"`{field.name}`") for field in kept), F.col(text), F.col(edits).cast(EDITS).alias(edits)]
    return docs.select(*wanted).mapInArrow(count, schema)
