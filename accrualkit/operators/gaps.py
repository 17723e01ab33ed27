"""Snapshots of days that never landed, rebuilt from the last landed day and the transfers since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrualkit.config import TRANSFER_KEY
from accrualkit.functions.timeutil import DAY

SNAPSHOT_COLUMNS = ["day", "address", "token_account", "token_mint_address", "token_symbol", "balance_raw", "balance"]


def snapshot_gaps(snapshots: DataFrame, first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Days of ``first..last`` without any snapshot row, each with the last landed day before it.

    The days are collected, one value per calendar day.  A missing day before
    the first landed one has nothing to be rebuilt from and is left out.
    """
    landed = {r[0] for r in snapshots.filter(F.col("day") <= F.lit(last)).select("day").distinct().collect()}
    gaps, day = [], first
    base = max((d for d in landed if d is not None and d < first), default=None)
    while day <= last:
        if day in landed:
            base = day
        elif base is not None:
            gaps.append((day, base))
        day += DAY
    return gaps


def rebuilt_snapshots(snapshots: DataFrame, transfers: DataFrame, gaps: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Balances of every token account at the end of the missing days.

    An account's balance is that of the landed day plus what it received and
    minus what it sent since, in base units; it may be negative.  Owner, mint and
    symbol are those of its landed row, or else of its latest transfer (on a tie
    the smallest of each).  Accounts are all those of the landed day and all that
    a transfer since has touched.

    Only the landed days next to a gap and the transfers within gaps are
    read.  Balance changes are summed per account and second before they are
    brought together per account, so a busy account is spread over tasks.

    Columns: those of the snapshots, ``balance_raw`` as decimal(38,0).
    """
    spark = snapshots.sparkSession
    bases = spark.createDataFrame([(b, d) for d, b in gaps], "base date, missing date")
    covered = [(b + n * DAY, d) for d, b in gaps for n in range(1, (d - b).days + 1)]
    days = spark.createDataFrame(covered, "moved date, missing date")
    who = ["address", "token_account", "token_mint_address", "token_symbol"]

    landed = snapshots.filter(F.col("day").isin([b for _, b in gaps])).select("day", *who, "balance_raw").distinct()
    landed = landed.join(F.broadcast(bases), F.col("day") == F.col("base")).select(
        "missing", *who, F.lit(True).alias("landed"), F.lit(None).cast("timestamp").alias("at"), F.col("balance_raw").alias("change")
    )

    moved = sorted({m for m, _ in covered})
    months = sorted({m.replace(day=1) for m in moved})
    source = transfers.filter(F.col("block_month").isin(months) & F.col("block_date").isin(moved))
    sides = F.array(
        F.struct(F.col("from_owner").alias("address"), F.col("from_token_account").alias("token_account"), (-F.col("amount_raw")).alias("change")),
        F.struct(F.col("to_owner").alias("address"), F.col("to_token_account").alias("token_account"), F.col("amount_raw").alias("change")),
    )
    once = source.select(
        *TRANSFER_KEY, "block_date", "block_time", "token_mint_address", "token_symbol", "amount_raw",
        "from_owner", "from_token_account", "to_owner", "to_token_account",
    ).distinct()
    flows = once.select("block_date", "block_time", "token_mint_address", "token_symbol", F.explode(sides).alias("side"))
    flows = (
        flows.select("*", "side.*")
        .filter(F.col("token_account").isNotNull())
        .join(F.broadcast(days), F.col("block_date") == F.col("moved"))
        .select("missing", *who, F.lit(False).alias("landed"), F.col("block_time").alias("at"), "change")
    )

    per_second = landed.unionAll(flows).groupBy("missing", "token_account", "landed", "at").agg(
        F.sum("change").alias("change"), *(F.min(c).alias(c) for c in who if c != "token_account")
    )
    latest = F.max_by(F.struct("address", "token_mint_address", "token_symbol"), F.struct("landed", "at"))
    total = per_second.groupBy("missing", "token_account").agg(F.sum("change").cast("decimal(38,0)").alias("balance_raw"), latest.alias("own"))
    return total.select(
        F.col("missing").alias("day"), "own.address", "token_account", "own.token_mint_address", "own.token_symbol",
        "balance_raw", (F.col("balance_raw").cast("double") / 1e6).alias("balance"),
    )
