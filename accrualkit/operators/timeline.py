"""Every owner's balance over time: as periods, and beside each transfer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import DAY, ts_lit
from accrualkit.sources.scans import distinct_snapshots, distinct_transfers, snapshot_scan, transfer_scan


SECOND = dt.timedelta(seconds=1)


def balance_changes(
    snapshots: DataFrame, transfers: DataFrame, start: dt.datetime, token: str = TOKEN, opened: dt.datetime | None = None
) -> DataFrame:
    """What each owner's balance changes by, per second, in base units.

    At ``opened`` (default: ``start``) every owner has a row with the balance of
    the snapshot of the day before ``start``, plus the transfers of that
    second.  Owners are all who hold a token account in that snapshot or take
    part in a transfer since.  Changes are summed per owner and second before
    their shuffle; where they cancel out, the row says 0.

    Columns: address, at, change.
    """
    day = (start - DAY).date()
    opened = opened or start
    opening = distinct_snapshots(snapshot_scan(snapshots, token, day, day).select("day", "address", "token_account", "balance_raw"))
    openings = opening.select("address", ts_lit(opened).alias("at"), F.col("balance_raw").alias("change"))
    moves = distinct_transfers(
        transfer_scan(transfers, token, start).select(*TRANSFER_KEY, "block_time", "from_owner", "to_owner", "amount_raw")
    )
    none = F.lit(0).cast("decimal(20,0)")
    entry = lambda owner, at, change: F.struct(F.col(owner).alias("address"), at.alias("at"), change.alias("change"))
    entries = F.array(
        entry("to_owner", F.col("block_time"), F.col("amount_raw")),
        entry("from_owner", F.col("block_time"), -F.col("amount_raw")),
        entry("to_owner", ts_lit(opened), none),
        entry("from_owner", ts_lit(opened), none),
    )
    moved = moves.select(F.explode(entries).alias("e")).select("e.*").filter(F.col("address").isNotNull())
    return openings.unionAll(moved).groupBy("address", "at").agg(F.sum("change").cast("decimal(38,0)").alias("change"))


def running_balances(changes: DataFrame) -> DataFrame:
    """Each owner's balance before and after every row of ``balance_changes``.

    Balances run in two steps, over an owner's days and within each day, so an
    owner with very many transfers is spread over tasks: the ordered passes
    see at most one row per day, and one per second of a day.

    Columns: address, at, next (time of the owner's next row), before, after.
    """
    dated = changes.withColumn("day", F.to_date("at"))
    days = dated.groupBy("address", "day").agg(F.sum("change").alias("sum"), F.min("at").alias("first"))
    over_days = Window.partitionBy("address").orderBy("day")
    carried = days.select(
        "address", "day",
        F.coalesce(F.sum("sum").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lead("first").over(over_days).alias("next_day"),
    )
    in_day = Window.partitionBy("address", "day").orderBy("at")
    after = F.col("carried") + F.sum("change").over(in_day)
    return dated.join(carried, ["address", "day"]).select(
        "address",
        "at",
        F.coalesce(F.lead("at").over(in_day), F.col("next_day")).alias("next"),
        (after - F.col("change")).cast("decimal(38,0)").alias("before"),
        after.cast("decimal(38,0)").alias("after"),
    )


def balance_periods(changes: DataFrame, start: dt.datetime) -> DataFrame:
    """Periods in which an owner's balance stays the same, from ``balance_changes`` since ``start``.

    An owner's periods follow each other without a gap, neighbours differ, and
    the last has no end.

    Columns: address, valid_from (included), valid_to (excluded), balance_raw.
    """
    real = changes.filter((F.col("change") != 0) | (F.col("at") == ts_lit(start)))
    return running_balances(real).select(
        "address", F.col("at").alias("valid_from"), F.col("next").alias("valid_to"), F.col("after").alias("balance_raw")
    )


def transfers_in_context(snapshots: DataFrame, transfers: DataFrame, start: dt.datetime, token: str = TOKEN) -> DataFrame:
    """Every distinct transfer since ``start`` beside both owners' balances just before it.

    Transfers of the same second have no order, so none of them is in the
    balances before.  ``share_sent`` is the part of the sender's balance that
    leaves, NULL if that wasn't above 0.  ``covered`` says whether the sender's
    balance is still at least 0 after that second; if not, the records lack
    something.  Balances are joined by owner and second, so no key is hot.
    """
    balances = running_balances(balance_changes(snapshots, transfers, start, token, start - SECOND)).drop("next")
    moves = distinct_transfers(
        transfer_scan(transfers, token, start).select(*TRANSFER_KEY, "block_time", "from_owner", "to_owner", "amount_raw")
    )

    def of(owner: str) -> DataFrame:
        return balances.select(F.col("address").alias(owner), F.col("at").alias("block_time"), F.col("before").alias(f"_{owner}"), F.col("after").alias(f"_after_{owner}"))

    before = F.col("_from_owner")
    return (
        moves.join(of("from_owner"), ["from_owner", "block_time"], "left")
        .join(of("to_owner"), ["to_owner", "block_time"], "left")
        .select(
            *TRANSFER_KEY, "block_time", "from_owner", "to_owner", "amount_raw",
            before.alias("from_before_raw"),
            F.col("_to_owner").alias("to_before_raw"),
            F.when(before > 0, F.col("amount_raw").cast("double") / before.cast("double")).alias("share_sent"),
            (F.col("_after_from_owner") >= 0).alias("covered"),
        )
    )


def balances_at(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """Every owner's balance at a moment: address, balance_raw."""
    at = ts_lit(moment)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return periods.filter(current).select("address", "balance_raw")
