"""Near-duplicate documents: ProbMinHash signatures, banding, then exact verification.

Every distinct shingle of a text sends out arrivals of a Poisson process; each
arrival falls on a random register, and a register keeps its earliest one. All
shingles have the same rate, however often they occur, so two texts agree on a
register with the Jaccard similarity of their shingle sets, by which they are
verified. A text's arrivals stop as soon as the next ones would come too late
for all of its registers.

Registers are grouped in bands. Texts that agree on a whole band are candidates;
each candidate group is then decided on exact shingle sets. A group too large for
one task is first compared in parts, which joins most of its near copies, and then
band by band wherever a band still holds texts of several classes, so that every
candidate pair is decided. Copies of one text are folded into a single text before
any of this, and no step lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barvault.llm.graph import components
from barvault.llm.storage import saved, table
from barvault.llm.words import SLICE_TEXTS, distinct_shingles, mixed, slices

SIMILARITY = 0.8
# At a similarity of 0.8, (1 - 0.8 ** 5) ** 28 of the pairs share no band: 1 in 65,000.
BANDS = 28
BAND_REGISTERS = 5
# Texts that one task compares with each other are limited to this many bytes, or one text.
GROUP_BYTES = 4 << 20
# Larger candidate groups are first dealt out this often, each time with these central texts in every part.
DEALS = 3
PIVOTS = 16

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def band_keys(texts: pa.Array) -> np.ndarray:
    """One row of BANDS keys per text; texts that agree on all registers of a band have its key in common.

    The rows of texts without words are all zero, which marks them as having no keys.
    """
    hashes, _, bounds = distinct_shingles(texts)
    registers = BANDS * BAND_REGISTERS
    earliest = np.full(len(texts) * registers, _NONE)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    time = np.zeros(len(hashes))
    name = mixed(hashes) & _LOW
    seed, turn, block = hashes, 0, 1
    while len(text):
        for _ in range(block):
            turn += 1
            drawn = mixed(seed + np.uint64(turn) * np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((drawn >> np.uint64(12)) + np.uint64(1)) / 2.0**52)
            place = text * registers + (mixed(drawn) % np.uint64(registers)).astype(np.int64)
            arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | name
            np.minimum.at(earliest, place, arrival)
        latest = (earliest.reshape(-1, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        open_ = time.astype(np.float32).view(np.uint32) <= latest[text]
        text, time, name, seed = text[open_], time[open_], name[open_], seed[open_]
        block = min(2 * block, 32)
    names = (earliest & _LOW).reshape(-1, BANDS, BAND_REGISTERS)
    keys = np.zeros(names.shape[:2], np.uint64)
    for register in range(BAND_REGISTERS):
        keys = mixed(keys * np.uint64(31) + names[:, :, register])
    keys = mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64))
    keys[np.diff(bounds) == 0] = 0
    return keys


def text_digest(text: str) -> Column:
    """A 16-byte digest of a text, null counting as empty; equal texts share it."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, digest, bytes, bands) per row of ``docs``: a digest of the text, its size and its band keys."""
    rows = docs.select(
        F.col(key).alias("key"),
        text_digest(text).alias("digest"),
        F.coalesce(F.octet_length(text), F.lit(0)).alias("bytes"),
        F.col(text).cast("string").alias("text"),
    )
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bands = [row.tolist() if row.any() else [] for row in band_keys(part.column("text")).view(np.int64)]
                columns = [part.column(name) for name in schema.names[:3]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(bands, pa.list_(pa.int64()))], names=schema.names)

    return rows.mapInArrow(sign, schema)


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links from each text to the first text of each of its bands, and how many texts each meets in all bands."""
    entries = texts.select("digest", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).filter("n > 1")
    met = saved(
        entries.join(shared, "band").groupBy("digest", "first").agg(F.sum("n").alias("n")), "near-duplicate-bands"
    )
    return met.select(F.col("digest").alias("a"), F.col("first").alias("b")), met.groupBy("digest").agg(F.sum("n").alias("met"))


def _dealt(grouped: DataFrame) -> DataFrame:
    """``grouped`` (digest, root, bytes, met) with the parts (deal, part) of its group that each text is first compared in.

    A group of up to GROUP_BYTES is one part. A larger one is dealt out by hash
    DEALS times over, so texts meet others each time, and its PIVOTS texts that
    share bands with most others join every part and tie the parts together.
    ``_undecided`` finds the pairs that this leaves out.
    """
    sizes = grouped.groupBy("root").agg(F.ceil(F.sum("bytes") / GROUP_BYTES).cast("int").alias("parts"))
    rows = grouped.join(sizes, "root")
    seats = F.pmod(F.xxhash64("digest"), F.lit(PIVOTS)).alias("seat")
    pivots = (
        rows.filter("parts > 1")
        .groupBy("root", "parts", seats)
        .agg(F.max_by("digest", F.struct("met", "digest")).alias("digest"))
    )
    deals = F.explode(F.when(F.col("parts") > 1, F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))).alias("deal")
    own = rows.select("digest", "root", "parts", deals).select(
        "digest", "root", "parts", "deal", F.pmod(F.xxhash64("digest", "deal"), F.col("parts")).cast("int").alias("part")
    )
    guests = pivots.select("digest", "root", "parts", deals).select(
        "digest", "root", "parts", "deal", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    return own.unionByName(guests).distinct()


def _undecided(texts: DataFrame, large: DataFrame, found: DataFrame) -> DataFrame:
    """(band, one, other, digest, kin): the bands of the texts in ``large`` (digest) that hold several classes, in pairs of blocks.

    ``kin`` is a text's class by the links in ``found``. Any two texts of different
    classes that share a band also share one of its pairs of blocks (one, other),
    which is limited to about GROUP_BYTES. The largest class of a band has blocks of
    its own, and these are not paired with each other.
    """
    classes = components(found).select(F.col("node").alias("digest"), F.col("root").alias("kin"))
    known = texts.join(large, "digest").join(classes, "digest", "left").withColumn("kin", F.coalesce("kin", "digest"))
    entries = saved(known.select("digest", "kin", "bytes", F.explode("bands").alias("band")), "near-duplicate-entries")
    most, block = F.max("bytes"), GROUP_BYTES / 2
    bands = (
        entries.groupBy("band", "kin")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("band")
        .agg(
            F.max_by("kin", F.struct("bytes", "kin")).alias("main"),
            F.ceil(most / block).cast("int").alias("mains"),
            F.ceil((F.sum("bytes") - most) / block).cast("int").alias("rests"),
        )
        .filter("rests > 0")
    )
    in_main, code = F.col("kin") == F.col("main"), F.xxhash64("digest")
    own = F.when(in_main, F.col("rests") + F.pmod(code, "mains")).otherwise(F.pmod(code, "rests")).cast("int")
    partners = F.sequence(F.lit(0), F.col("rests") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))
    paired = entries.join(bands, "band").select("band", "digest", "kin", own.alias("own"), F.explode(partners).alias("partner"))
    return paired.filter("own != partner").select(
        "band", F.least("own", "partner").alias("one"), F.greatest("own", "partner").alias("other"), "digest", "kin"
    )


def similar_links(
    digests: list[bytes], texts: pa.Array, similarity: float = SIMILARITY, kin: np.ndarray | None = None
) -> list[tuple[bytes, bytes]]:
    """Links that join exactly those texts which a chain of similar pairs connects.

    Each text not yet reached is compared with all that no earlier text reached;
    every text it reaches is then compared in turn. Pairs that are connected
    already are not compared, so a group of copies takes one pass. Texts with the
    same number in ``kin`` count as connected and get no links for that.
    """
    kin = np.arange(len(texts)) if kin is None else kin
    hashes, sizes = [], []
    for start in range(0, len(texts), SLICE_TEXTS):
        part, _, bounds = distinct_shingles(texts.slice(start, SLICE_TEXTS))
        hashes.append(part)
        sizes.append(np.diff(bounds))
    hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
    ends = np.cumsum(sizes)
    waiting, links = np.flatnonzero(sizes > 0), []
    held, owner = hashes, np.repeat(np.arange(len(sizes)), sizes)
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        queue = [root]
        while queue and len(waiting):
            at = queue.pop()
            own = hashes[ends[at] - sizes[at] : ends[at]]
            left = np.zeros(len(sizes), bool)
            left[waiting] = True
            if np.count_nonzero(left[owner]) < len(owner) // 2:
                held, owner = held[left[owner]], owner[left[owner]]
            spot = np.minimum(np.searchsorted(own, held), len(own) - 1)
            both = np.bincount(owner[own[spot] == held], minlength=len(sizes))[waiting]
            near = (both / (sizes[waiting] + sizes[at] - both) >= similarity) | (kin[waiting] == kin[at])
            links += [(digests[i], digests[root]) for i in waiting[near] if kin[i] != kin[root]]
            queue += waiting[near].tolist()
            waiting = waiting[~near]
    return links


def _verified(texts: DataFrame, dealt: DataFrame, by: list[str], similarity: float) -> DataFrame:
    """Links (a, b) between similar texts of different ``kin`` that share a task.

    ``texts`` has one row per digest; ``dealt`` (digest, kin and the columns ``by``) names the tasks of each.
    """

    def compare(group: pa.Table) -> pa.Table:
        column = pa.concat_arrays(group.column("text").chunks)
        kin = group.column("kin").combine_chunks().dictionary_encode().indices.to_numpy()
        links = similar_links(group.column("digest").to_pylist(), column, similarity, kin)
        ends = [pa.array([link[side] for link in links], pa.binary()) for side in (0, 1)]
        return pa.table(ends, names=["a", "b"])

    rows = texts.join(dealt, "digest").select(*by, "digest", "kin", "text")
    return rows.groupBy(*by).applyInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(``key``, class_id, class_size, digest, kept) for every row of ``docs``.

    Rows whose five-word shingle sets have a Jaccard similarity of at least
    ``similarity``, directly or through a chain of such texts, are one class.
    ``class_id`` is its smallest non-null key and ``class_size`` its number of
    rows. ``kept`` marks the row with that key (rows that repeat both key and text
    are marked alike).

    Equal texts are one class, nulls count as empty. Texts without words are
    alike only if they are equal. Texts of one to four words have a single
    shingle. No rows give no rows.
    """
    signed = saved(signatures(docs, key, text), "near-duplicate-signatures")
    texts = signed.groupBy("digest").agg(F.min("key").alias("key"), F.first("bytes").alias("bytes"), F.first("bands").alias("bands"))
    links, met = _candidates(texts)
    grouped = components(links).select(F.col("node").alias("digest"), "root")
    dealt = saved(_dealt(texts.select("digest", "bytes").join(grouped, "digest").join(met, "digest")), "near-duplicate-parts")
    whole = docs.select(F.col(key).alias("key"), text_digest(text).alias("digest"), F.col(text).cast("string").alias("text"))

    def compared(tasks: DataFrame, by: list[str]) -> DataFrame:
        wanted = texts.select("digest", F.col("key").alias("_key")).join(tasks.select("digest").distinct(), "digest")
        rows = whole.join(wanted, "digest").filter(F.col("key").eqNullSafe(F.col("_key")))
        return saved(_verified(rows.dropDuplicates(["digest"]), tasks, by, similarity), "near-duplicate-links")

    found = compared(dealt.withColumn("kin", F.col("digest")), ["root", "deal", "part"])
    large = dealt.filter("parts > 1").select("digest").distinct()
    if not large.isEmpty():
        undecided = saved(_undecided(texts, large, found), "near-duplicate-blocks")
        found = found.unionByName(compared(undecided, ["band", "one", "other"]))
    classes = components(found).select(F.col("node").alias("digest"), "root")
    rows = signed.select("key", "digest").join(classes, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = rows.groupBy("root").agg(
        F.min("key").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")).alias("lead"),
    )
    leads = (F.col("digest") == F.col("lead.digest")) & F.col("key").eqNullSafe(F.col("lead.key"))
    return rows.join(named, "root").select(F.col("key").alias(key), "class_id", "class_size", "digest", leads.alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row left of each class of near duplicates, the one with the smallest key; columns unchanged."""
    kept = near_duplicates(docs, key, text, **options).filter("kept").select(F.col(key).alias("_key"), F.col("digest").alias("_digest"))
    marked = docs.withColumn("_text_digest", text_digest(text))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_digest") == F.col("_digest"))
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_text_digest"]).drop("_text_digest")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and which one of each class to keep."""
    return near_duplicates(table(spark, folder, "documents")).select("doc_id", "class_id", "class_size", "kept")
