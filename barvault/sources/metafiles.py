"""Metafiles: splits, dividends and futures roll dates, one member per ticker or root.

An archive replaces what earlier ones of its kind and asset type delivered. Notes and
sidecars are dropped, CR endings stripped and blank lines skipped; every other line
must parse as ``date,value`` against a declared schema, and an archive with a line that
does not, or without any member of a ticker, is damaged as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.frames import broadcast_if_small
from barvault.functions.names import is_note_or_sidecar, metafile_member_ticker
from barvault.functions.text import DATE_PATTERN, iso_to_date, split_fields, strip_cr, to_double

# Value column of each metafile kind and how it is typed.
VALUE_COLUMNS = {"splits": "ratio", "dividends": "amount", "contract_dates": "contract"}


def newest_archives(manifest: DataFrame, kind: str) -> DataFrame:
    """The newest archive of ``kind`` for each asset type (null is a type of its own): ``archive_id, asset_type``."""
    of_kind = manifest.filter(F.col("kind") == kind)
    newest = of_kind.groupBy("asset_type").agg(F.max(F.struct("fetched_at", "archive_id")).alias("m"))
    return newest.select(F.col("m.archive_id").alias("archive_id"), "asset_type")


def metafile_text(archives: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Non-blank lines of the data members of ``archives`` (``archive_id, asset_type``), with the ticker."""
    kept = lines.join(broadcast_if_small(archives), "archive_id").filter(~is_note_or_sidecar(F.col("member")))
    text = strip_cr(F.col("line"))
    return (
        kept.withColumn("text", text)
        .filter(F.trim(F.col("text")) != "")
        .withColumn("ticker", metafile_member_ticker(F.col("member"), kind))
    )


def parse_metafile(archives: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows ``(ticker, date, <value>, asset_type)`` of ``archives`` plus ``problem`` (null when sound)."""
    rows = metafile_text(archives, lines, kind)
    fields = split_fields(F.col("text"))
    date_text = F.get(fields, 0)
    value_text = F.get(fields, 1)
    day = iso_to_date(date_text)
    value_name = VALUE_COLUMNS[kind]
    value = value_text if kind == "contract_dates" else to_double(value_text)
    problem = (
        F.when(F.size(fields) != 2, F.lit("fields"))
        .when(~date_text.rlike(DATE_PATTERN) | day.isNull(), F.lit("date"))
        .when(value.isNull() | (F.trim(value_text) == ""), F.lit("value"))
    )
    return rows.select(
        "archive_id",
        "member",
        "line_no",
        "ticker",
        day.alias("date"),
        value.alias(value_name),
        "asset_type",
        problem.alias("problem"),
        F.col("text").alias("line"),
    )


class MalformedMetafile(ValueError):
    """A metafile line does not parse; the load writes nothing."""


def checked_metafile(manifest: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Rows of each asset type's newest ``kind`` archive; raises :class:`MalformedMetafile` on a bad line."""
    parsed = parse_metafile(newest_archives(manifest, kind), lines, kind)
    bad = parsed.filter(F.col("problem").isNotNull()).select("member", "line_no", "problem", "line").limit(5).collect()
    if bad:
        shown = "; ".join(f"{r['member']}:{r['line_no']} {r['problem']} {r['line']!r}" for r in bad)
        raise MalformedMetafile(f"{kind} archive has lines that do not parse: {shown}")
    return parsed.select("ticker", "date", VALUE_COLUMNS[kind], "asset_type")


def sound_archives(archives: DataFrame, lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """``(archive_id, asset_type, sound)``: whether an archive has a ticker member and no line that fails to parse."""
    members = lines.filter(~is_note_or_sidecar(F.col("member"))).select("archive_id").distinct()
    damaged = parsed.filter(F.col("problem").isNotNull()).select("archive_id").distinct()
    return (
        archives.join(members.withColumn("_named", F.lit(True)), "archive_id", "left")
        .join(damaged.withColumn("_damaged", F.lit(True)), "archive_id", "left")
        .select("archive_id", "asset_type", (F.col("_named").isNotNull() & F.col("_damaged").isNull()).alias("sound"))
    )


def inferred_metafile_scan(
    spark: SparkSession, manifest: DataFrame, lines: DataFrame, staging: str, kind: str | None = None
) -> DataFrame:
    """Read metafile members as bare CSV with an inferred schema and no added ticker.

    For vendor files with no declared format. Types are inferred for each kind of
    archive on its own, so one kind's text leaves another's numbers alone. Columns are
    named as Spark names them (``_c0``, ``_c1``, ...). Where kinds disagree on a type,
    the column's name ends in it, and is null for the others.
    """
    selected = manifest.filter((F.col("kind") != "bars") & (F.lit(kind is None) | (F.col("kind") == kind))).select("archive_id", "kind")
    kept = lines.join(broadcast_if_small(selected.distinct()), "archive_id").filter(~is_note_or_sidecar(F.col("member")))
    text = kept.select("archive_id", "member", "kind", strip_cr(F.col("line")).alias("line")).filter(F.trim("line") != "")
    text.select("kind", "line").write.partitionBy("kind").text(staging)
    # Kinds are few: bounded by the vendor's kinds of archives.
    kinds = sorted(row.kind for row in text.select("kind").distinct().collect())
    schemas = {k: spark.read.option("inferSchema", True).csv(f"{staging}/kind={k}").schema for k in kinds}
    types: dict[str, set[str]] = {}
    for field in (field for schema in schemas.values() for field in schema):
        types.setdefault(field.name, set()).add(field.dataType.simpleString())

    def read(k: str) -> DataFrame:
        row = F.from_csv("line", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas[k]))
        names = {f.name: f.name if len(types[f.name]) == 1 else f"{f.name}_{f.dataType.simpleString()}" for f in schemas[k]}
        parsed = text.filter(F.col("kind") == k).withColumn("row", row)
        return parsed.select("archive_id", "member", "kind", *(F.col(f"row.{name}").alias(alias) for name, alias in names.items()))

    found = [read(k) for k in kinds] or [text.drop("line")]
    for more in found[1:]:
        found[0] = found[0].unionByName(more, allowMissingColumns=True)
    return found[0]
