"""Ticker listings: who held a symbol and when, served whole for one asset type at a time.

A listing line is ``ticker,name,first date,last date``; a name may hold
commas, so the symbol is the first field, the dates the last two and the name
everything between. One malformed line invalidates its whole serving, which is then
reported and not stored. The validity vote is a partial aggregate per serving. Lines
of several servings carry the time of theirs in ``served_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.functions.text import iso_to_date, split_fields, strip_cr
from barvault.model import DELISTED_SUFFIX, LISTING_COLUMNS


def _serving(lines: DataFrame) -> list[str]:
    return [name for name in ("asset_type", "served_at") if name in lines.columns]


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Listing rows with their parse ``problem`` (null when sound); blanks and headers dropped."""
    text = strip_cr(F.col("line"))
    rows = lines.withColumn("text", text).filter(F.trim(F.col("text")) != "")
    fields = split_fields(F.col("text"))
    rows = rows.withColumn("f", fields).filter(F.lower(F.trim(F.get(F.col("f"), 0))) != "ticker")
    n = F.size(F.col("f"))
    symbol = F.get(F.col("f"), 0)
    start = iso_to_date(F.trim(F.get(F.col("f"), n - 2)))
    end = iso_to_date(F.trim(F.get(F.col("f"), n - 1)))
    middle = F.when(n >= 4, F.array_join(F.slice(F.col("f"), 2, n - 3), ","))
    name = F.regexp_replace(F.trim(middle), r'^"(.*)"$', "$1")
    problem = F.when(n < 4, F.lit("fields")).when(start.isNull() | end.isNull(), F.lit("date"))
    return rows.select(
        *_serving(lines),
        "line_no",
        F.regexp_replace(symbol, DELISTED_SUFFIX + "$", "").alias("ticker"),
        name.alias("full_name"),
        start.alias("start_date"),
        end.alias("end_date"),
        symbol.endswith(DELISTED_SUFFIX).alias("is_delisted"),
        problem.alias("problem"),
        F.col("text").alias("line"),
    )


def listing_status(parsed: DataFrame) -> DataFrame:
    """Per serving: listing rows, malformed rows and whether it is valid. A serving without a listing row has no status."""
    return parsed.groupBy(*_serving(parsed)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("problem").isNotNull().cast("long")).alias("malformed"),
    ).withColumn("valid", F.col("malformed") == 0)


def last_valid(status: DataFrame) -> DataFrame:
    """The last valid serving of each asset type: ``asset_type`` and, where there are several servings, ``served_at``."""
    valid = status.filter("valid")
    if "served_at" not in status.columns:
        return valid.select("asset_type")
    return valid.groupBy("asset_type").agg(F.max("served_at").alias("served_at"))


def valid_listing(lines: DataFrame) -> DataFrame:
    """Rows of every asset type whose listing is valid, in listing column order."""
    parsed = parse_listing_lines(lines)
    # One serving per asset type: bounded by the asset-type domain.
    return parsed.join(F.broadcast(last_valid(listing_status(parsed))), _serving(lines), "left_semi").select(*LISTING_COLUMNS)
