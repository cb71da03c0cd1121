"""Bar archive payloads: member manifest, field width, damage and parsing.

The input is one row per member line, ``(archive_id, member, line_no, line)``,
with ``line_no`` 0 and a null line marking an empty member. Everything here is
row-local except two aggregates keyed by archive (the width vote and the
manifest), which are small: one row per archive and field count, or per
archive and ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.functions.clock import with_instant, zone_of
from barvault.functions.frames import broadcast_if_small, broadcast_when, is_small
from barvault.functions.names import bar_member_ticker, is_note_or_sidecar
from barvault.functions.text import is_decimal, is_whole, line_pattern, split_fields, stamp_to_naive, strip_cr, to_long
from barvault.model import BAR_COLUMNS, KEY
from barvault.sources.tables import bar_archives

# Width of an archive that has no non-empty line.
DEFAULT_WIDTH = 6

DAMAGE_REASONS = ("width", "stamp", "number")


def archive_tags(manifest: DataFrame) -> DataFrame:
    """Series tags of each bar archive, broadcast after a size check."""
    tags = bar_archives(manifest).select("archive_id", "asset_type", "adjustment", "timeframe")
    return broadcast_if_small(tags)


def _kept_lines(lines: DataFrame, tags: DataFrame) -> DataFrame:
    """Raw lines of bar archives, notes ("_*") and sidecars ("._*") dropped; copies still in."""
    return lines.join(tags.select("archive_id"), "archive_id", "left_semi").filter(
        ~is_note_or_sidecar(F.col("member"))
    )


def _with_fields(df: DataFrame) -> DataFrame:
    text = strip_cr(F.col("line"))
    return (
        df.withColumn("text", text)
        .withColumn("is_content", F.coalesce(F.col("text") != "", F.lit(False)))
        .withColumn("fields", F.when(F.col("is_content"), split_fields(F.col("text"))))
        .withColumn("nfields", F.size(F.col("fields")))
    )


def member_lines(lines: DataFrame, manifest: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Lines of bar archive members, each (archive_id, member, line_no) once.

    Notes ("_*") and sidecars ("._*") are dropped before the de-duplicating
    shuffle. Adds the archive's tags, the member's ticker, ``text`` (the line
    less a trailing CR; null on the empty-member marker), ``is_content`` (text
    is not empty), ``fields`` and ``nfields`` (its comma-separated field count).
    """
    tags = tags if tags is not None else archive_tags(manifest)
    # Copies agree on every column, so a plain distinct (a hash aggregate on
    # the row) de-duplicates without carrying the text through a sort.
    unique = _kept_lines(lines, tags).distinct()
    return _with_fields(unique.join(tags, "archive_id")).withColumn("ticker", bar_member_ticker(F.col("member")))


def width_votes(lines: DataFrame, manifest: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """``(archive_id, nfields, n)``: content lines per field count, each line key once.

    Built from a narrow projection (keys and field count, no text), so the
    vote's shuffle is small and does not depend on the row de-duplication.
    """
    tags = tags if tags is not None else archive_tags(manifest)
    narrow = _with_fields(_kept_lines(lines, tags)).filter(F.col("is_content"))
    keyed = narrow.select("archive_id", "member", "line_no", "nfields").distinct()
    return keyed.groupBy("archive_id", "nfields").agg(F.count(F.lit(1)).alias("n"))


def archive_widths(votes: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(archive_id, width)`` for every bar archive: the most common field count.

    Ties go to the smaller count; an archive without a non-empty line gets 6.
    """
    winners = votes.groupBy("archive_id").agg(
        F.max_by("nfields", F.struct(F.col("n"), -F.col("nfields"))).alias("width")
    )
    every = bar_archives(manifest).select("archive_id")
    return every.join(winners, "archive_id", "left").select(
        "archive_id", F.coalesce(F.col("width"), F.lit(DEFAULT_WIDTH)).cast("int").alias("width")
    )


def payload_width(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Width per bar archive and whether it carries volume and open interest."""
    widths = archive_widths(width_votes(lines, manifest), manifest)
    return widths.select(
        "archive_id",
        "width",
        (F.col("width") >= 6).alias("has_volume"),
        (F.col("width") >= 7).alias("has_open_interest"),
    )


def damage_reason(fields, nfields, width, text=None, naive=None):
    """First reason a line fails: field count, stamp, then number formats; null if sound.

    With ``text`` and ``naive`` (the parsed stamp) given, one whole-line
    pattern per width settles the common sound case before any per-field check.
    """
    price_bad = ~(
        is_decimal(F.get(fields, 1))
        & is_decimal(F.get(fields, 2))
        & is_decimal(F.get(fields, 3))
        & is_decimal(F.get(fields, 4))
    )
    volume_bad = (width >= 6) & ~is_whole(F.get(fields, 5))
    interest_bad = (width >= 7) & ~is_whole(F.get(fields, 6))
    stamp = naive if naive is not None else stamp_to_naive(F.get(fields, 0))
    reason = F.when(nfields != width, F.lit("width"))
    if text is not None:
        shape = F.when(width == 5, text.rlike(line_pattern(5)))
        shape = shape.when(width == 6, text.rlike(line_pattern(6))).when(width == 7, text.rlike(line_pattern(7)))
        reason = reason.when(F.coalesce(shape, F.lit(False)) & stamp.isNotNull(), F.lit(None).cast("string"))
    return reason.when(stamp.isNull(), F.lit("stamp")).when(price_bad | volume_bad | interest_bad, F.lit("number"))


def classified_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Member lines with their archive's ``width`` and a damage ``reason`` (null if sound).

    Empty lines and empty-member markers are never damaged.
    """
    tags = bar_archives(manifest).select("archive_id", "asset_type", "adjustment", "timeframe")
    small = is_small(tags)
    tags = broadcast_when(tags, small)
    tagged = member_lines(lines, manifest, tags)
    # One width per bar archive: as small as the manifest, which is checked.
    widths = broadcast_when(archive_widths(width_votes(lines, manifest, tags), manifest), small)
    with_width = tagged.join(widths, "archive_id").withColumn(
        "_naive", F.when(F.col("is_content"), stamp_to_naive(F.get(F.col("fields"), 0)))
    )
    reason = damage_reason(F.col("fields"), F.col("nfields"), F.col("width"), F.col("text"), F.col("_naive"))
    return with_width.withColumn("reason", F.when(F.col("is_content"), reason))


def damaged_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per damaged line: ``(archive_id, member, line_no, reason, line)``."""
    classified = classified_lines(lines, manifest)
    return classified.filter(F.col("reason").isNotNull()).select(
        "archive_id", "member", "line_no", "reason", F.col("text").alias("line")
    )


def bars_from_fields(classified: DataFrame) -> DataFrame:
    """Typed bars from sound content lines of tagged archives, plus ``archive_id``.

    Stamps are read on the asset type's wall clock (UTC for crypto, else New
    York) and become instants; absent volume and open interest are typed nulls.
    """
    fields = F.col("fields")
    width = F.col("width")
    sound = classified.filter(
        F.col("is_content") & F.col("reason").isNull() & F.col("asset_type").isNotNull()
    )
    timed = with_instant(sound, "_naive", zone_of(F.col("asset_type")), "ts")
    # Sound lines matched their patterns already, so plain casts are exact.
    return timed.select(
        "ts",
        F.get(fields, 1).try_cast("double").alias("open"),
        F.get(fields, 2).try_cast("double").alias("high"),
        F.get(fields, 3).try_cast("double").alias("low"),
        F.get(fields, 4).try_cast("double").alias("close"),
        F.when(width >= 6, to_long(F.get(fields, 5))).alias("volume"),
        F.when(width >= 7, to_long(F.get(fields, 6))).alias("open_interest"),
        *KEY,
        "archive_id",
    )


def parse_bars(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every bar archive's sound lines as typed, tagged, time-zone-correct bars.

    Archives without an asset type are untagged and yield nothing. Repeated
    bars on different lines stay repeated.
    """
    return bars_from_fields(classified_lines(lines, manifest)).select(*BAR_COLUMNS, "archive_id")


def _text_members(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    return _kept_lines(lines, archive_tags(manifest)).filter(F.col("member").endswith(".txt"))


def payload_manifest(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per bar archive and ticker: sorted member files, empty files and content lines.

    Only ".txt" members count; notes and sidecars are dropped. Lines are reduced
    to whether they have content before any shuffle.
    """
    is_content = F.coalesce(strip_cr(F.col("line")) != "", F.lit(False))
    unique = _text_members(lines, manifest).select("archive_id", "member", "line_no", is_content.alias("is_content")).distinct()
    members = unique.groupBy("archive_id", "member").agg(F.sum(F.col("is_content").cast("long")).alias("content_lines"))
    return members.withColumn("ticker", bar_member_ticker(F.col("member"))).groupBy("archive_id", "ticker").agg(
        F.sort_array(F.collect_list("member")).alias("files"),
        F.sum((F.col("content_lines") == 0).cast("long")).alias("empty_files"),
        F.sum("content_lines").alias("lines"),
    )


def named_tickers(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(archive_id, ticker)`` for every ticker a bar archive's members name."""
    return _text_members(lines, manifest).select("archive_id", bar_member_ticker(F.col("member")).alias("ticker")).distinct()
