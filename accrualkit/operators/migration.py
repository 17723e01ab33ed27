"""Where deposits come from: new money, or money withdrawn from a partner before.

The base units of a wallet leave in the order in which they came.  Number them
in that order, and every transfer, in or out, is an interval of numbers; what a
deposit took from an earlier withdrawal is the overlap of the two intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import week_start
from accrualkit.sources.scans import distinct_snapshots, distinct_transfers, snapshot_scan, transfer_scan

ORDER = ["block_slot", "tx_index", "tx_id", "outer_instruction_index", "inner_instruction_index"]
SPAN_SLOTS = 216_000  # about a day
UNITS = "decimal(38,0)"


def wallet_moves(holder_map: DataFrame, transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Each distinct transfer once for every owner in it that is no holder's wallet.

    Empty transfers and those of an owner to itself are left out.

    Columns: wallet, got (received, otherwise sent), partner (the holder on the
    other side, or NULL), week_start, span (about a day of blocks), place (sorts
    transfers in the order of the chain), amount.
    """
    moves = distinct_transfers(
        transfer_scan(transfers, token)
        .filter((F.col("amount_raw") > 0) & ~F.col("from_owner").eqNullSafe(F.col("to_owner")))
        .select(*dict.fromkeys([*ORDER, *TRANSFER_KEY]), "block_time", "from_owner", "to_owner", "amount_raw")
    )
    for side in ("from", "to"):
        holders = holder_map.select(F.col("address").alias(f"{side}_owner"), F.col("holder").alias(f"{side}_holder"))
        moves = moves.join(holders, f"{side}_owner", "left")

    def entry(wallet: str, other: str, got: bool):
        own = F.col(f"{wallet}_owner").isNotNull() & F.col(f"{wallet}_holder").isNull()
        return F.when(own, F.struct(F.col(f"{wallet}_owner").alias("wallet"), F.lit(got).alias("got"), F.col(f"{other}_holder").alias("partner")))

    return (
        moves.withColumn("entry", F.explode(F.array(entry("to", "from", True), entry("from", "to", False))))
        .filter(F.col("entry").isNotNull())
        .select(
            "entry.*",
            week_start(F.col("block_time")).alias("week_start"),
            F.floor(F.col("block_slot") / SPAN_SLOTS).alias("span"),
            F.struct(*ORDER).alias("place"),
            F.col("amount_raw").cast(UNITS).alias("amount"),
        )
    )


def numbered_units(moves: DataFrame, openings: DataFrame) -> DataFrame:
    """``wallet_moves`` with the numbers of the units moved: ``first`` (included) to ``end`` (excluded).

    ``openings`` has wallet and opening, the units that each wallet held before
    all moves.  Sums run over a wallet's spans and then within each, so a wallet
    with very many transfers is spread over tasks.
    """
    side = ["wallet", "got"]
    sums = moves.groupBy(*side, "span").agg(F.sum("amount").alias("amount")).join(openings, "wallet", "left")
    held = F.when(F.col("got"), F.coalesce("opening", F.lit(0))).otherwise(F.lit(0))
    earlier = Window.partitionBy(*side).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*side, "span", (held + F.coalesce(F.sum("amount").over(earlier), F.lit(0))).cast(UNITS).alias("carried"))
    within = Window.partitionBy(*side, "span").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (F.col("carried") + F.sum("amount").over(within)).cast(UNITS)
    return (
        moves.join(carried, [*side, "span"])
        .withColumn("end", end)
        .withColumn("first", (F.col("end") - F.col("amount")).cast(UNITS))
        .drop("carried")
    )


def redeposits(units: DataFrame) -> DataFrame:
    """Units withdrawn from one partner and later deposited with a partner, from ``numbered_units``.

    A wallet's deposits are dealt by span; a withdrawal goes to each span whose
    deposits can hold its units.  Neither withdrawals nor deposits overlap among
    themselves, so one ordered pass finds all overlaps: each starts where the
    later of its two intervals does.

    Columns: week_start (of the deposit), from_partner, to_partner, amount.
    """
    known = units.filter(F.col("partner").isNotNull())
    sent, got = known.filter(~F.col("got")), known.filter("got")
    spans = sent.groupBy("wallet", "span").agg(F.min("first").alias("low"), F.max("end").alias("high"))
    spans = spans.groupBy("wallet").agg(F.collect_list(F.struct("span", "low", "high")).alias("spans"))
    meets = lambda s: (s["low"] < F.col("end")) & (s["high"] > F.col("first"))
    move = F.struct("partner", "week_start", "place", "end")
    none = F.lit(None)
    withdrawals = got.join(spans, "wallet").select(
        "wallet", F.explode(F.filter("spans", meets)).alias("s"), "first", move.alias("withdrawal"), none.alias("deposit")
    )
    events = withdrawals.withColumn("span", F.col("s.span")).drop("s").unionByName(
        sent.select("wallet", "span", "first", none.alias("withdrawal"), move.alias("deposit"))
    )
    # At equal starts the second row sees both intervals; the first sees one that has ended.
    run = Window.partitionBy("wallet", "span").orderBy("first", F.col("deposit").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = events.select(
        "first",
        F.last("withdrawal", ignorenulls=True).over(run).alias("withdrawal"),
        F.last("deposit", ignorenulls=True).over(run).alias("deposit"),
    )
    amount = F.least("withdrawal.end", "deposit.end") - F.col("first")
    return current.filter((amount > 0) & (F.col("withdrawal.place") < F.col("deposit.place"))).select(
        F.col("deposit.week_start").alias("week_start"),
        F.col("withdrawal.partner").alias("from_partner"),
        F.col("deposit.partner").alias("to_partner"),
        amount.cast(UNITS).alias("amount"),
    )


def migration_weekly(
    holder_map: DataFrame, transfers: DataFrame, snapshots: DataFrame, opening_day: dt.date, token: str = TOKEN
) -> DataFrame:
    """Deposits per week and partner by the partner that the money was withdrawn from.

    ``from_partner`` is NULL for money that the wallets held on ``opening_day``,
    got elsewhere, or sent before they had it.

    Columns: week_start, from_partner, to_partner, amount_raw (base units).
    """
    opening = distinct_snapshots(
        snapshot_scan(snapshots, token, opening_day, opening_day).select("day", "address", "token_account", "balance_raw")
    )
    openings = opening.groupBy(F.col("address").alias("wallet")).agg(F.greatest(F.sum("balance_raw"), F.lit(0)).alias("opening"))
    moves = wallet_moves(holder_map, transfers, token)
    no_partner = F.lit(None).cast("string")
    deposited = moves.filter(~F.col("got") & F.col("partner").isNotNull()).select(
        "week_start", no_partner.alias("from_partner"), F.col("partner").alias("to_partner"), "amount"
    )
    # What came from a partner moves from the row without one to that partner's.
    moved = F.array(
        F.struct("from_partner", "amount"), F.struct(no_partner.alias("from_partner"), (-F.col("amount")).alias("amount"))
    )
    again = redeposits(numbered_units(moves, openings)).select("week_start", "to_partner", F.explode(moved).alias("m"))
    return (
        deposited.unionByName(again.select("week_start", "to_partner", "m.*"))
        .groupBy("week_start", "from_partner", "to_partner")
        .agg(F.sum("amount").cast(UNITS).alias("amount_raw"))
        .filter(F.col("amount_raw") > 0)
    )
