"""Payouts passed through to the wallets that deposited with a partner.

A depositor's position with a partner is what it sent to the partner's wallets
less what it got back.  Every hour the partner's accrual is split over its
depositors in proportion to their positions.  No table of depositors by hours
is built: a position stays the same between two transfers, so its part of an
hour, summed over a period, is the position times a difference of two running
sums that the partner has per hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import HOURS_PER_WEEK, TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import HOUR, ceil_hour, ts_lit, week_start
from accrualkit.sources.scans import distinct_transfers, transfer_scan

BASE_UNITS = 1e6
PER_UNIT = "decimal(38,28)"


def deposits(holder_map: DataFrame, transfers: DataFrame, end: dt.datetime, token: str = TOKEN) -> DataFrame:
    """Distinct transfers between a holder's wallets and other owners, before ``end``.

    Transfers between holders, or with a NULL owner on the other side, are no
    deposits.

    Columns: holder, depositor, the transfer key, block_time, change (base
    units, above 0 for a deposit and below 0 for a withdrawal).
    """
    into = holder_map.select(F.col("address").alias("to_owner"), F.col("holder").alias("into"))
    out_of = holder_map.select(F.col("address").alias("from_owner"), F.col("holder").alias("out_of"))
    moves = transfer_scan(transfers, token, end=end).select(*TRANSFER_KEY, "block_time", "from_owner", "to_owner", "amount_raw")
    sides = moves.join(into, "to_owner", "left").join(out_of, "from_owner", "left")
    deposited = F.col("into").isNotNull()
    rows = sides.filter(deposited != F.col("out_of").isNotNull()).select(
        F.coalesce("into", "out_of").alias("holder"),
        F.when(deposited, F.col("from_owner")).otherwise(F.col("to_owner")).alias("depositor"),
        *TRANSFER_KEY,
        "block_time",
        F.when(deposited, F.col("amount_raw")).otherwise(-F.col("amount_raw")).alias("change"),
    )
    return distinct_transfers(rows.filter(F.col("depositor").isNotNull()))


def positions(deposited: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Each depositor's position over the hour starts of ``[start, start + hours)``.

    Transfers are summed per hour before they are ordered, so a busy depositor
    has at most one row per hour.  A position below 0 counts as 0.

    Columns: holder, depositor, hr (first hour start with this position), until
    (the first without it), position (base units), rise (against the one before).
    """
    end = start + hours * HOUR
    hourly = (
        deposited.filter(F.col("block_time") <= ts_lit(end - HOUR))
        .groupBy("holder", "depositor", F.greatest(ceil_hour(F.col("block_time")), ts_lit(start)).alias("hr"))
        .agg(F.sum("change").alias("change"))
    )
    own = Window.partitionBy("holder", "depositor").orderBy("hr")
    held = F.greatest(F.sum("change").over(own), F.lit(0)).cast("decimal(38,0)")
    return (
        hourly.withColumn("position", held)
        .withColumn("until", F.lead("hr", 1).over(own))
        .withColumn("rise", F.col("position") - F.coalesce(F.lag("position").over(own), F.lit(0)))
        .select("holder", "depositor", "hr", F.coalesce("until", ts_lit(end)).alias("until"), "position", "rise")
    )


def accrual_per_unit(held: DataFrame, accruals: DataFrame) -> DataFrame:
    """What one base unit deposited with a holder earns, summed up from the week's start.

    Sums are decimals: in a week in which a partner first has next to no
    deposits, doubles would lose the small amounts of later hours.

    Columns: holder, hr, boost_hour, deposited (base units of all depositors),
    and earned and known (hours with an accrual) up to and including the hour.
    """
    rises = held.groupBy("holder", "hr").agg(F.sum("rise").alias("rise"))
    run = Window.partitionBy("holder").orderBy("hr")
    week = Window.partitionBy("holder", week_start(F.col("hr"))).orderBy("hr")
    hourly = accruals.select("holder", "hr", "boost_hour").join(rises, ["holder", "hr"], "left")
    hourly = hourly.withColumn("deposited", F.coalesce(F.sum("rise").over(run), F.lit(0)))
    unit = F.when(F.col("deposited") > 0, F.col("boost_hour") / F.col("deposited").cast("double")).cast(PER_UNIT)
    return hourly.withColumn("unit", unit).select(
        "holder",
        "hr",
        "boost_hour",
        "deposited",
        F.coalesce(F.sum("unit").over(week), F.lit(0)).cast(PER_UNIT).alias("earned"),
        F.count("unit").over(week).alias("known"),
        F.coalesce("unit", F.lit(0)).cast(PER_UNIT).alias("unit"),
        F.col("unit").isNotNull().cast("long").alias("counts"),
    )


def depositor_payouts(deposited: DataFrame, accruals: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Weekly accrual of each holder split over its depositors.

    ``accruals`` has holder, hr and boost_hour for whole weeks from ``start``.
    Hours in which nobody has a position go to depositor NULL, so that a
    holder's rows add up to its accrual.

    Columns: week_start, holder, depositor, avg_position (tokens, the mean over
    the week's hours; NULL for depositor NULL), boost (NULL if no hour has one).
    """
    held = positions(deposited, start, hours)
    rates = accrual_per_unit(held, accruals)

    last_hour = F.col("until") - F.expr("INTERVAL 1 HOUR")
    weeks = F.sequence(F.date_trunc("week", "hr"), F.date_trunc("week", last_hour), F.expr("INTERVAL 7 DAYS"))
    parts = (
        held.filter(F.col("position") > 0)
        .withColumn("week", F.explode(weeks))
        .select(
            "holder",
            "depositor",
            "position",
            F.to_date("week").alias("week_start"),
            F.greatest("hr", "week").alias("first"),
            F.least(last_hour, F.col("week") + F.expr("INTERVAL 167 HOURS")).alias("last"),
        )
    )
    before = rates.select(
        "holder",
        F.col("hr").alias("first"),
        (F.col("earned") - F.col("unit")).alias("earned_before"),
        (F.col("known") - F.col("counts")).alias("known_before"),
    )
    after = rates.select("holder", F.col("hr").alias("last"), "earned", "known")
    count = (F.unix_timestamp("last") - F.unix_timestamp("first")) / F.lit(3600) + F.lit(1)
    position = F.col("position").cast("double")
    earned = position * (F.col("earned") - F.col("earned_before")).cast("double")
    split = (
        parts.join(before, ["holder", "first"])
        .join(after, ["holder", "last"])
        .groupBy("week_start", "holder", "depositor")
        .agg(
            (F.sum(position * count) / F.lit(HOURS_PER_WEEK * BASE_UNITS)).alias("avg_position"),
            F.sum(F.when(F.col("known") > F.col("known_before"), earned)).alias("boost"),
        )
    )
    nobody = (
        rates.filter(F.col("deposited") <= 0)
        .groupBy(week_start(F.col("hr")).alias("week_start"), "holder")
        .agg(F.sum("boost_hour").alias("boost"))
        .select("week_start", "holder", F.lit(None).cast("string").alias("depositor"), F.lit(None).cast("double").alias("avg_position"), "boost")
    )
    return split.unionByName(nobody)
