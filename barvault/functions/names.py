"""Tickers from archive member file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barvault.model import DELISTED_SUFFIX


def is_note_or_sidecar(member: Column) -> Column:
    """Members named "_..." are vendor notes and "._..." are resource-fork sidecars."""
    return member.startswith("_") | member.startswith("._")


def bar_member_ticker(member: Column) -> Column:
    """Ticker of a bar member: the text before the first "_", null when there is none.

    "BRK.B_full_1day_UNADJUSTED.txt" gives "BRK.B" and a "-DELISTED" suffix stays.
    """
    head = F.substring_index(member, "_", 1)
    return F.when(F.instr(member, "_") > 1, head)


def metafile_member_ticker(member: Column, kind: Column | str) -> Column:
    """Ticker of a metafile member: the name less its last extension, less "_divs" for dividends."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    stem = F.regexp_replace(member, r"\.[^.]*$", "")
    return F.when(kind == "dividends", F.regexp_replace(stem, "_divs$", "")).otherwise(stem)


def member_ticker(member: Column, kind: Column) -> Column:
    """Ticker of any member by its archive kind; notes and sidecars get null."""
    by_kind = F.when(kind == "bars", bar_member_ticker(member)).otherwise(
        metafile_member_ticker(member, kind)
    )
    return F.when(~is_note_or_sidecar(member), by_kind)


def bare_symbol(ticker: Column) -> Column:
    """Ticker without a trailing "-DELISTED"."""
    return F.regexp_replace(ticker, DELISTED_SUFFIX + "$", "")
