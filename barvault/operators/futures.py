"""Futures: roll schedules, continuous series and open-interest leaders.

A roll row ``(root, date, contract)`` puts the contract in force from that
date until the root's next roll date. A continuous series takes, each New
York day, the bars of the contract in force; back-adjusted variants scale or
shift earlier bars by the gap between the two contracts' closes on the last
day both traded before each roll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.clock import new_york_date
from barvault.functions.frames import broadcast_if_small

MODES = {"ratio": "contin_adj_ratio", "absolute": "contin_adj_absolute", "unadjusted": "contin_UNadj"}


def roll_schedule(rolls: DataFrame) -> DataFrame:
    """``(root, contract, start_date, end_date)``: each contract's days in force.

    ``end_date`` is the day before the root's next later roll date, null for
    the last one; rows sharing a date share their end.
    """
    rows = rolls.select(F.col("ticker").alias("root"), "contract", F.col("date").alias("start_date")).distinct()
    dates = rows.select("root", "start_date").distinct()
    following = F.lead("start_date").over(Window.partitionBy("root").orderBy("start_date"))
    ends = dates.withColumn("end_date", F.date_sub(following, 1))
    return rows.join(ends, ["root", "start_date"]).select("root", "contract", "start_date", "end_date")


def contract_bars(bars: DataFrame) -> DataFrame:
    return bars.filter(
        (F.col("asset_type") == "futures") & (F.col("adjustment") == "UNADJUSTED") & (F.col("timeframe") == "1day")
    )


def roll_gaps(bars: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per roll from P to N on date r: the closes of both on the last shared day before r.

    Closes are folded to one per contract and day; a roll pairs the two
    contracts' days by an equi-join on the day, so each roll costs the days
    both contracts traded, never all pairs of days.
    """
    closes = (
        contract_bars(bars)
        .groupBy("ticker", new_york_date(F.col("ts")).alias("day"))
        .agg(F.max_by("close", F.struct("ts", "close")).alias("close"))
    )
    previous = F.lag("contract").over(Window.partitionBy("root").orderBy("start_date", "contract"))
    rolls = schedule.withColumn("prev", previous).filter(F.col("prev").isNotNull()).select(
        "root", F.col("start_date").alias("r"), F.col("prev"), F.col("contract").alias("next")
    )
    p = closes.select(F.col("ticker").alias("prev"), "day", F.col("close").alias("p_close"))
    n = closes.select(F.col("ticker").alias("next"), "day", F.col("close").alias("n_close"))
    shared = rolls.join(p, "prev").filter(F.col("day") < F.col("r")).join(n, ["next", "day"])
    last_shared = shared.groupBy("root", "r", "prev", "next").agg(
        F.max_by(F.struct("p_close", "n_close"), "day").alias("c")
    )
    return rolls.join(last_shared, ["root", "r", "prev", "next"], "left").select(
        "root", "r", "prev", "next", F.col("c.p_close").alias("p_close"), F.col("c.n_close").alias("n_close")
    )


def continuous_futures(bars: DataFrame, rolls: DataFrame, mode: str = "ratio") -> DataFrame:
    """One continuous series per root, back-adjusted by ``mode``: ratio, absolute or unadjusted.

    Days before a root's first roll are left out. ``ticker`` is the root and
    ``contract`` the source contract.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    schedule = roll_schedule(rolls)
    steps = schedule
    if mode != "unadjusted":
        gaps = roll_gaps(bars, schedule)
        if mode == "ratio":
            step = F.when(F.col("p_close").isNotNull() & (F.col("p_close") != 0), F.col("n_close") / F.col("p_close"))
            step = F.coalesce(step, F.lit(1.0))
        else:
            step = F.coalesce(F.col("n_close") - F.col("p_close"), F.lit(0.0))
        combine = F.product if mode == "ratio" else F.sum
        roll_steps = gaps.groupBy("root", "r").agg(combine(step).alias("step"))
        later = Window.partitionBy("root").orderBy(F.desc("r")).rowsBetween(Window.unboundedPreceding, 0)
        # Contract in force from start_date is adjusted by every roll dated after it.
        cumulative = roll_steps.withColumn("cum", combine("step").over(later)).select(
            "root", F.col("r").alias("_r"), "cum"
        )
        nearest = cumulative.withColumnRenamed("_r", "_next_r")
        ends = schedule.withColumn("_next_r", F.date_add(F.col("end_date"), 1))
        steps = ends.join(nearest, ["root", "_next_r"], "left").drop("_next_r")
    neutral = 1.0 if mode == "ratio" else 0.0
    sched = broadcast_if_small(
        steps.select(
            "root",
            F.col("contract").alias("_contract"),
            "start_date",
            "end_date",
            (F.coalesce(F.col("cum"), F.lit(neutral)) if mode != "unadjusted" else F.lit(neutral)).alias("_adj"),
        )
    )
    keyed = contract_bars(bars).withColumn("_day", new_york_date(F.col("ts")))
    condition = (
        (keyed.ticker == sched._contract)
        & (keyed._day >= sched.start_date)
        & (sched.end_date.isNull() | (keyed._day <= sched.end_date))
    )
    joined = keyed.join(sched, condition)
    prices = ("open", "high", "low", "close")
    if mode == "ratio":
        adjusted = [(F.col(c) * F.col("_adj")).alias(c) for c in prices]
    elif mode == "absolute":
        adjusted = [(F.col(c) + F.col("_adj")).alias(c) for c in prices]
    else:
        adjusted = [F.col(c) for c in prices]
    return joined.select(
        "ts",
        *adjusted,
        "volume",
        "open_interest",
        "asset_type",
        F.lit(MODES[mode]).alias("adjustment"),
        "timeframe",
        F.col("root").alias("ticker"),
        F.col("ticker").alias("contract"),
    )
