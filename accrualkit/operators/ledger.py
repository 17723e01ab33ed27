"""Balance replay: openings, signed flows and hourly balances per holder.

A holder is anything with a set of addresses: a partner with its wallets, a
single wallet, or every owner on the chain.  Its balance at an hour start is
its snapshot balance at the window's opening plus the signed amounts of the
distinct transfers touching its addresses up to and including that instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.numeric import exact_sum
from accrualkit.functions.timeutil import HOUR, ceil_hour, ts_lit
from accrualkit.sources.scans import distinct_snapshots, snapshot_scan, transfer_scan

KEY = list(TRANSFER_KEY)


def opening_balance(
    holder_map: DataFrame,
    holders: DataFrame,
    snapshots: DataFrame,
    day: dt.date,
    token: str = TOKEN,
) -> DataFrame:
    """Each holder's snapshot balance at the end of ``day`` (0 if none).

    Rows are counted once per day and token account and summed over every
    address of the holder.  The address join runs before the deduplication,
    so only the holders' own rows are shuffled.

    Columns: holder, opening.
    """
    snaps = snapshot_scan(snapshots, token, day, day).select("day", "address", "token_account", "balance")
    mine = snaps.join(holder_map, "address")
    per = (
        distinct_snapshots(mine.select("holder", "day", "token_account", "balance"))
        .groupBy("holder")
        .agg(exact_sum(F.col("balance")).alias("opening"))
    )
    return holders.join(per, "holder", "left").select(
        "holder", F.coalesce(F.col("opening"), F.lit(0.0)).alias("opening")
    )


def weekly_openings(
    holder_map: DataFrame,
    holders: DataFrame,
    snapshots: DataFrame,
    start: dt.datetime,
    weeks: int,
    token: str = TOKEN,
) -> DataFrame:
    """Each holder's snapshot balance on the day before every week start.

    One scan over the ``weeks`` anchor days (not one per week).  Columns:
    holder, anchor (the week start), opening.
    """
    days = [(start + dt.timedelta(days=7 * k - 1)).date() for k in range(weeks)]
    snaps = snapshot_scan(snapshots, token).filter(F.col("day").isin(days)).select(
        "day", "address", "token_account", "balance"
    )
    mine = distinct_snapshots(snaps.join(holder_map, "address").select("holder", "day", "token_account", "balance"))
    per = mine.groupBy("holder", "day").agg(exact_sum(F.col("balance")).alias("opening"))
    anchors = holders.select(
        "holder", F.explode(F.array(*[F.lit(d) for d in days])).alias("day")
    )
    return anchors.join(per, ["holder", "day"], "left").select(
        "holder",
        (F.col("day") + F.expr("INTERVAL 1 DAY")).cast("timestamp").alias("anchor"),
        F.coalesce(F.col("opening"), F.lit(0.0)).alias("opening"),
    )


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Each transfer as a receiving leg and a sending leg with a non-NULL owner.

    Columns: the transfer key, block_time, block_date, amount, address, side
    (+1 received, -1 sent), other (owner on the opposite side).
    """
    legs = F.explode(
        F.array(
            F.struct(
                F.col("to_owner").alias("address"),
                F.lit(1).alias("side"),
                F.col("from_owner").alias("other"),
            ),
            F.struct(
                F.col("from_owner").alias("address"),
                F.lit(-1).alias("side"),
                F.col("to_owner").alias("other"),
            ),
        )
    )
    return (
        transfers.select(*KEY, "block_time", "block_date", "amount", legs.alias("leg"))
        .select(*KEY, "block_time", "block_date", "amount", "leg.address", "leg.side", "leg.other")
        .filter(F.col("address").isNotNull())
    )


def holder_transfers(holder_map: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per holder and distinct transfer touching any of its addresses.

    The holder owning each side is looked up with two equi-joins against the
    holder map (broadcast by the planner when the map is small), transfers
    touching no holder are dropped, the remaining copies are removed, and
    each transfer is exploded into one row per holder it touches.  A move
    inside one holder (a self-transfer, or between two of its wallets) is
    one row with delta 0 and no counterparty; a transfer between two holders
    is a row for each; a NULL owner on one side never hides the other side.

    Columns: holder, transfer key, block_time, block_date, amount, inbound,
    outbound, counterparty (the other side's owner unless it is the holder's
    own), delta (the holder's signed balance change).
    """
    src = holder_map.select(F.col("address").alias("_from_addr"), F.col("holder").alias("_from_holder"))
    dst = holder_map.select(F.col("address").alias("_to_addr"), F.col("holder").alias("_to_holder"))
    t = transfers.select(*KEY, "block_time", "block_date", "amount", "from_owner", "to_owner")
    j = t.join(src, t["from_owner"] == src["_from_addr"], "left")
    j = j.join(dst, j["to_owner"] == dst["_to_addr"], "left")
    touched = j.filter(F.col("_from_holder").isNotNull() | F.col("_to_holder").isNotNull()).select(
        *KEY, "block_time", "block_date", "amount", "from_owner", "to_owner", "_from_holder", "_to_holder"
    )
    internal = F.coalesce(F.col("_from_holder") == F.col("_to_holder"), F.lit(False))
    entries = F.array(
        F.when(
            F.col("_to_holder").isNotNull(),
            F.struct(
                F.col("_to_holder").alias("holder"),
                F.lit(True).alias("inbound"),
                internal.alias("outbound"),
                F.when(internal, F.lit(None).cast("string")).otherwise(F.col("from_owner")).alias("counterparty"),
                F.when(internal, F.lit(0.0)).otherwise(F.col("amount")).alias("delta"),
            ),
        ),
        F.when(
            F.col("_from_holder").isNotNull() & ~internal,
            F.struct(
                F.col("_from_holder").alias("holder"),
                F.lit(False).alias("inbound"),
                F.lit(True).alias("outbound"),
                F.col("to_owner").alias("counterparty"),
                (-F.col("amount")).alias("delta"),
            ),
        ),
    )
    e = touched.distinct().select(*KEY, "block_time", "block_date", "amount", F.explode(entries).alias("_e"))
    return e.filter(F.col("_e").isNotNull()).select(
        F.col("_e.holder").alias("holder"),
        *KEY,
        "block_time",
        "block_date",
        "amount",
        F.col("_e.inbound").alias("inbound"),
        F.col("_e.outbound").alias("outbound"),
        F.col("_e.counterparty").alias("counterparty"),
        F.col("_e.delta").alias("delta"),
    )


def signed_flows(
    holder_map: DataFrame,
    transfers: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime | None,
    token: str = TOKEN,
    end_inclusive: bool = False,
) -> DataFrame:
    """Signed balance changes of distinct token transfers in ``[start, end)``.

    Columns: holder, transfer key, block_time, delta.
    """
    scan = transfer_scan(transfers, token, start, end, end_inclusive)
    return holder_transfers(holder_map, scan).select("holder", *KEY, "block_time", "delta")


def instant_flows(flows: DataFrame) -> DataFrame:
    """Flows summed per holder and instant: holder, block_time, delta, n.

    Several reports read the same flows both per hour and per instant; both
    derive from this one map-side combined aggregation, so the transfers
    are scanned and shuffled once.
    """
    return flows.groupBy("holder", "block_time").agg(exact_sum(F.col("delta")).alias("delta"), F.count(F.lit(1)).alias("n"))


def hourly_deltas(flows: DataFrame) -> DataFrame:
    """Flows summed per holder and the first hour start at or after them.

    This map-side-combined aggregation is what keeps the replay cheap: the
    ordered pass afterwards sees at most one row per holder and hour, however
    many transfers a busy wallet makes.

    Columns: holder, hr, delta.
    """
    return flows.groupBy("holder", ceil_hour(F.col("block_time")).alias("hr")).agg(
        exact_sum(F.col("delta")).alias("delta")
    )


def hourly_balance(
    openings: DataFrame,
    flows: DataFrame,
    start: dt.datetime,
    hours: int,
    anchors: str | None = None,
) -> DataFrame:
    """Balance of each holder at every hour start of ``[start, start + hours)``.

    ``openings`` has columns holder, opening (one row per holder), or with
    ``anchors`` set, holder, the anchor column and opening: one opening per
    re-anchoring segment (for instance per week), and the running sum
    restarts at each segment.  Flows must already be restricted to the
    segment(s) they belong to (block_time at or after the segment start).

    Columns: holder, hr, balance.
    """
    return balance_from_deltas(openings, hourly_deltas(flows), start, hours, anchors)


def holder_hour_grid(holders: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Every holder row repeated for each hour start of ``[start, start + hours)``.

    Generated per holder with ``sequence`` and ``explode``, so holders without
    any transfer still get every hour and no join of two dimensions is
    planned.  Adds column ``hr`` to the holder rows.
    """
    last = start + (hours - 1) * HOUR
    return holders.select(
        "*", F.explode(F.sequence(ts_lit(start), ts_lit(last), F.expr("INTERVAL 1 HOUR"))).alias("hr")
    )


def _single_anchor_balance(openings: DataFrame, deltas: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Running balance from one opening per holder, in a single ordered pass.

    Openings, per-hour flow sums and the holder-hour sample rows are unioned
    and summed in (hr, kind) order per holder, deltas before the sample of
    the same hour; the sample rows carry the balance.  This needs one
    shuffle by holder instead of a join on (holder, hr) followed by it, and
    the pass sees at most two rows per holder and hour.
    """
    sample = holder_hour_grid(openings.select("holder"), start, hours).select(
        "holder", "hr", F.lit(2).alias("_kind"), F.lit(0.0).alias("delta")
    )
    opening = openings.select("holder", ts_lit(start).alias("hr"), F.lit(0).alias("_kind"), F.col("opening").alias("delta"))
    flows = deltas.select("holder", "hr", F.lit(1).alias("_kind"), "delta")
    events = opening.unionByName(flows).unionByName(sample)
    w = Window.partitionBy("holder").orderBy("hr", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = events.withColumn("balance", exact_sum(F.coalesce(F.col("delta"), F.lit(0.0)), w))
    return run.filter(F.col("_kind") == 2).select("holder", "hr", "balance")


def balance_from_deltas(
    openings: DataFrame,
    deltas: DataFrame,
    start: dt.datetime,
    hours: int,
    anchors: str | None = None,
) -> DataFrame:
    """Hourly balances from per-hour flow sums (columns holder, hr, delta).

    The holder-by-hour grid is generated per holder with ``sequence`` (no
    join of the two dimensions) and a running sum per holder (and segment)
    over the grid and the per-hour flow sums yields the balance.  Every
    holder gets every hour, also without any transfer.  The ordered pass
    sees at most two rows per holder and hour, however busy the holder is.
    """
    if hours <= 0:
        return openings.select(
            "holder", F.lit(None).cast("timestamp").alias("hr"), F.lit(0.0).alias("balance")
        ).limit(0)
    last = start + (hours - 1) * HOUR
    step = F.expr("INTERVAL 1 HOUR")
    d = deltas.filter((F.col("hr") >= ts_lit(start)) & (F.col("hr") <= ts_lit(last)))
    if anchors is None:
        return _single_anchor_balance(openings, d, start, hours)
    else:
        # Each segment runs from its anchor to the next anchor (or the window end).
        seg_end = F.lead(anchors).over(Window.partitionBy("holder").orderBy(anchors))
        segs = openings.withColumn("_seg_end", seg_end)
        first = F.greatest(F.col(anchors), ts_lit(start))
        stop = F.least(F.coalesce(F.col("_seg_end") - step, ts_lit(last)), ts_lit(last))
        grid = segs.select("holder", anchors, "opening", F.explode(F.sequence(first, stop, step)).alias("hr"))
        part = ["holder", anchors]
    joined = grid.join(d, ["holder", "hr"], "left")
    w = Window.partitionBy(*part).orderBy("hr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "holder",
        "hr",
        (F.col("opening") + exact_sum(F.coalesce(F.col("delta"), F.lit(0.0)), w)).alias("balance"),
    )
