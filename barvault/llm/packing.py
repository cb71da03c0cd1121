"""Pack token sequences into as few fixed-size training sequences as possible.

Texts become token ids; only those longer than a sequence are cut. The pieces are
dealt out to partitions, each packed best-fit decreasing. Dual feasible functions
give a lower bound on the sequences a partition needs. A partition that meets its
bound is finished. One that doesn't keeps its full sequences and sends the pieces
of the others on; what partitions with gaps send on is dealt out anew and packed
again, until nothing is left over or ROUNDS are done.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.llm.storage import saved, table
from barvault.llm.tokens import encoder, vocabulary_folder
from barvault.llm.words import slices

CAPACITY = 1024
END_ID = 2
# Pieces that one task packs at a time, about.
PARTITION_PIECES = 50_000
ROUNDS = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_bounds(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids; the first takes the remainder, so all others are full."""
    first = n % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of the token ids of every row's text, each text followed by END_ID.

    ``vocabulary`` is the folder of the tokenizer's file. ``ids_crc32`` is the
    checksum of the piece's ids as little-endian 32-bit numbers. A null text counts as
    empty and has one piece with the end id alone. The vocabulary's control string inside
    a text is its single id, as its own tokenizer has it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, controls=True)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for key_, text_ in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encode(text_ or ""), END_ID).astype("<u4")
                    rows += [
                        (key_, n, start, length, zlib.crc32(ids[start : start + length]))
                        for n, (start, length) in enumerate(piece_bounds(len(ids), capacity))
                    ]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=PIECE_NAMES), schema=PIECE_SCHEMA)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_SCHEMA = pa.schema([(name, pa.int32() if name == "piece" else pa.int64()) for name in PIECE_NAMES])


@cache
def _dual_feasible(capacity: int) -> np.ndarray:
    """One row per function: the weight of each length, in shares of a sequence, such that no full sequence weighs over 1.

    Row 0 is length / capacity. The others count lengths over a limit as 1, leave
    out those below ``capacity`` - limit and keep the rest, or round the length to
    multiples of 1 / k.
    """
    length = np.arange(capacity + 1)
    rows = [length / capacity]
    for limit in range(capacity // 2 + 1, capacity + 1, max(1, capacity // 64)):
        rows.append(np.where(length >= limit, 1.0, np.where(length <= capacity - limit, 0.0, length / capacity)))
    for k in range(1, 12):
        scaled = length * (k + 1)
        rows.append(np.where(scaled % capacity == 0, length / capacity, scaled // capacity / k))
    return np.array(rows)


def bins_needed(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of sequences that no packing of ``lengths`` can go below."""
    weights = _dual_feasible(capacity) @ np.bincount(lengths, minlength=capacity + 1)
    return int(np.ceil(weights.max() - 1e-6))


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece, packed best-fit decreasing.

    Sequences are kept by the room they have left, and the rooms in use as the
    bits of one integer, whose lowest bit at or above a length is the best fit.
    """
    room, rooms, count = defaultdict(list), 0, 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                rooms &= ~(1 << left)
        else:
            left, number, count = capacity, count, count + 1
        bins[at], offsets[at] = number, capacity - left
        if left > length:
            room[left - length].append(number)
            rooms |= 1 << (left - length)
    return bins, offsets


def _packed(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` (item, length, part) with ``bin`` and ``offset`` in their part and whether they are ``final``.

    Everything is final where the bound is met; elsewhere, only full sequences are.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=False, ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        full = np.bincount(bins, lengths) == capacity
        met = len(full) <= bins_needed(lengths, capacity)
        return group.assign(bin=bins, offset=offsets, final=full[bins] | met)

    return items.groupBy("part").applyInPandas(pack, "item long, length long, part long, bin long, offset long, final boolean")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``pieces`` needs a ``length`` from 1 to ``capacity``. Pieces in a sequence
    follow each other without a gap. Full pieces are sequences of their own. All
    other columns stay; repeated rows are packed one by one. No rows give no rows.
    """
    item = "item"
    while item in pieces.columns:
        item += "_"
    held = saved(pieces.drop("sequence_id", "offset").withColumn(item, F.monotonically_increasing_id()), "pieces")
    waiting = held.filter(F.col("length") < capacity).select(F.col(item).alias("item"), "length")
    places = []
    for turn in range(ROUNDS):
        parts = max(1, round(waiting.count() / PARTITION_PIECES))
        part = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(parts)).alias("part")
        tried = saved(_packed(waiting.select("item", "length", part), capacity), "packed")
        last = parts == 1 or turn == ROUNDS - 1
        number = F.lit(turn << 58) + F.col("part") * (1 << 32) + F.col("bin")
        places.append((tried if last else tried.filter("final")).select("item", number.alias("sequence_id"), "offset"))
        if last:
            break
        waiting = tried.filter("not final").select("item", "length")
    whole = held.filter(F.col("length") == capacity)
    single = whole.withColumn("sequence_id", -1 - F.col(item)).withColumn("offset", F.lit(0).cast("long"))
    found = reduce(DataFrame.unionByName, places).withColumnRenamed("item", item)
    return held.join(found, item).unionByName(single).drop(item)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of CAPACITY tokens."""
    return packed(token_pieces(table(spark, folder, "documents"), vocabulary_folder()))
