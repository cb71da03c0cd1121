"""Hashes of words and word shingles, computed over whole Arrow text columns with numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. A text's bytes are never copied into Python
strings: the functions below work on the column's own buffer, in slices of
bounded size, so memory follows the slice (or the longest single text) and not
the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
# Shingle hashes have this many bits, which leaves room for a text's number in a slice.
HASH_BITS = 52
SLICE_TEXTS = 1 << (64 - HASH_BITS)
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# Everything in ASCII that isn't a letter, for words without punctuation and digits.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _byte_codes(fold: bool, blanks: bytes) -> np.ndarray:
    """A 64-bit code for each byte value, 0 for blanks; ``fold`` gives A-Z the codes of a-z."""
    byte = np.arange(256, dtype=np.uint64)
    if fold:
        byte[65:91] += np.uint64(32)
    codes = mixed((byte + np.uint64(1)) * _BASE)
    codes[list(blanks)] = 0
    return codes


_CODES = {(fold, blanks): _byte_codes(fold, blanks) for fold in (False, True) for blanks in (BLANKS, NO_LETTERS)}
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base ("up") or of its inverse ("down"), kept between calls."""
    if len(_powers[way]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if way == "up" else _UNBASE, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with at most ``most`` bytes of text, or one longer text, each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + most, side="right"))
        stop = min(max(stop, start + 1), start + SLICE_TEXTS, len(sizes))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` (null: empty) and the bounds of each text in them."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def _word_starts(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte belongs to a word, and whether it is a word's first."""
    solid = (codes != 0)[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = solid[first]
    return solid, starts


def words_at(texts: pa.Array, places: np.ndarray) -> list[bytes]:
    """The bytes of some words, by their places in the result of ``word_hashes``."""
    data, bounds = utf8(texts)
    if not len(places):
        return []
    solid, starts = _word_starts(data, bounds, _CODES[False, BLANKS])
    ends = np.flatnonzero(solid & np.append(starts[1:] | ~solid[1:], True)) + 1
    whole = data.tobytes()
    return [whole[start:end] for start, end in zip(np.flatnonzero(starts)[places].tolist(), ends[places].tolist())]


def word_hashes(texts: pa.Array, fold: bool = False, blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, in order, and the bounds of each text's words.

    ``fold`` ignores the case of A-Z; ``blanks`` (BLANKS or NO_LETTERS) are the bytes between words.
    """
    data, bounds = utf8(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    codes = _CODES[fold, blanks]
    _, starts = _word_starts(data, bounds, codes)
    begins = np.flatnonzero(starts)
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    parts = codes[data]
    parts *= _power("up", len(data))[: len(data)]
    hashes = np.add.reduceat(parts, begins) * _power("down", len(data))[begins]
    return mixed(hashes), np.searchsorted(begins, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the bounds of each text's shingles.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    total = words.copy()
    factor = _BASE
    for step in range(1, width):
        total[:-step] += np.where(at[:-step] + step < ends[:-step], words[step:] * factor, np.uint64(0))
        factor = factor * _BASE
    kept = (at + width <= ends) | (at == np.repeat(bounds[:-1], counts))
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mixed(total[kept]) >> np.uint64(64 - HASH_BITS), np.concatenate(([0], np.cumsum(sizes)))


def distinct_shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, their counts, and each text's bounds.

    ``texts`` must hold at most SLICE_TEXTS texts (see ``slices``).
    """
    shingles, bounds = shingle_hashes(*word_hashes(texts), width)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = np.sort((text << np.uint64(HASH_BITS)) | shingles)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    counts = np.diff(np.append(at, len(new)))
    edges = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << HASH_BITS) - 1), counts, edges
