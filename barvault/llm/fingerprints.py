"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

A fingerprint is written as text, the base64 form of its ascending 64-bit
hashes. Fingerprints merge: the k smallest hashes of two parts together are the
fingerprint of the parts joined, so whole sources or folders get one from those
of their documents. Two fingerprints estimate the resemblance (Jaccard
likeness) and the containment of the shingle sets, one alone the number of
distinct shingles. Below k shingles every figure is exact.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barvault.llm.words import HASH_BITS, distinct_shingles, slices

SIZE = 128
_FLUSH_KEYS = 10_000


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def sketches(texts: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    """The fingerprint of each text as an ascending array of hashes; empty for a text without words."""
    hashes, _, bounds = distinct_shingles(texts)
    return [hashes[a : min(b, a + size)] for a, b in zip(bounds[:-1], bounds[1:])]


def merge(parts: Iterable[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The fingerprint of all parts together."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *parts]))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the two shingle sets' union that is in both; 1 if both are empty."""
    both = np.sort(np.concatenate((a, b)))
    twice = both[1:] == both[:-1]
    distinct = len(both) - np.count_nonzero(twice)
    if distinct <= size:
        return float(np.count_nonzero(twice) / distinct) if distinct else 1.0
    last = np.unique(both)[size - 1]
    return float(np.count_nonzero(twice & (both[1:] <= last)) / size)


def distinct_count(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    if len(sketch) < size:
        return float(len(sketch))
    return (size - 1) / ((float(sketch[size - 1]) + 1) / 2**HASH_BITS)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of a's shingles that b holds too; 1 if a is empty."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_count(merge((a, b), size), size)
    return min(1.0, shared / distinct_count(a, size))


def with_fingerprints(
    docs: DataFrame, columns: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None, size: int = SIZE
) -> DataFrame:
    """``docs`` with one fingerprint per text column: ``columns`` maps each text column to its new column.

    ``likeness`` maps further new columns to two text columns each, whose
    fingerprints' resemblance they get. The text columns are left out of the
    result; all others stay. Texts are read whole; null counts as empty. Equal
    texts have equal fingerprints. A text without words has the empty fingerprint.
    """
    likeness = likeness or {}
    new = {*columns, *columns.values(), *likeness}
    kept = [field for field in docs.schema if field.name not in new]
    schema = T.StructType(
        [
            *kept,
            *(T.StructField(name, T.StringType()) for name in columns.values()),
            *(T.StructField(name, T.DoubleType()) for name in likeness),
        ]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                found = {text: [s for run in slices(part, text) for s in sketches(run.column(text), size)] for text in columns}
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(field.name) for field in kept),
                        *(pa.array(map(encode, found[text]), pa.string()) for text in columns),
                        *(
                            pa.array([resemblance(x, y, size) for x, y in zip(found[a], found[b])], pa.float64())
                            for a, b in likeness.values()
                        ),
                    ],
                    names=schema.names,
                )

    return docs.select(*(F.col(f"`{f.name}`") for f in kept), *columns).mapInArrow(sketch, schema)


def merged_fingerprints(fingerprints: DataFrame, by: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """(``by``, fingerprint, distinct_shingles): one fingerprint for all rows of each value of ``by``, null included.

    Every task merges its own rows first, so a value that holds a third of all
    rows reaches its last task as one small fingerprint per task.
    """
    schema = T.StructType([fingerprints.schema[by], T.StructField("fingerprint", T.StringType())])

    def listed(held: dict[object, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({by: list(held), "fingerprint": [*map(encode, held.values())]}, dtype=object)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[object, np.ndarray] = {}
        for frame in frames:
            for key, codes in frame.groupby(by, dropna=False)[column]:
                key = None if pd.isna(key) else key
                held[key] = merge([held.get(key, np.empty(0, np.uint64)), *map(decode, codes.dropna())], size)
            if len(held) >= _FLUSH_KEYS:
                yield listed(held)
                held = {}
        yield listed(held)

    def final(frame: pd.DataFrame) -> pd.DataFrame:
        whole = merge(map(decode, frame["fingerprint"]), size)
        key = None if pd.isna(frame[by].iloc[0]) else frame[by].iloc[0]
        row = [key, encode(whole), distinct_count(whole, size)]
        return pd.DataFrame([row], columns=[by, "fingerprint", "distinct_shingles"], dtype=object)

    parts = fingerprints.select(by, column).mapInPandas(partial, schema)
    out = T.StructType([*schema, T.StructField("distinct_shingles", T.DoubleType())])
    return parts.groupBy(by).applyInPandas(final, out)
