"""Reconciliations and data-quality checks of snapshots against transfers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.sources.scans import distinct_snapshots, distinct_transfers, snapshot_scan, transfer_scan

KEY = list(TRANSFER_KEY)


def partner_eod_vs_snapshot(
    holder_map: DataFrame,
    holders: DataFrame,
    openings: DataFrame,
    flows: DataFrame,
    snapshots: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    token: str = TOKEN,
) -> DataFrame:
    """Replayed end-of-day balance of each holder against its snapshot.

    ``replayed`` is the opening plus the flows before the next midnight;
    ``snapshot`` is NULL on a day with no snapshot rows of the token at all
    and 0 on a day with rows but none of the holder's.
    """
    grid = openings.select(
        "holder", "opening", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    daily = flows.groupBy("holder", F.to_date("block_time").alias("day")).agg(F.sum("delta").alias("_d"))
    w = Window.partitionBy("holder").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replay = grid.join(daily, ["holder", "day"], "left").select(
        "holder", "day", (F.col("opening") + F.sum(F.coalesce(F.col("_d"), F.lit(0.0))).over(w)).alias("replayed")
    )
    snaps = snapshot_scan(snapshots, token, first_day, last_day).select("day", "address", "token_account", "balance")
    days_present = snaps.select("day").distinct()
    mine = distinct_snapshots(snaps.join(holder_map, "address").select("holder", "day", "token_account", "balance"))
    per = mine.groupBy("holder", "day").agg(F.sum("balance").alias("_snap"))
    j = replay.join(per, ["holder", "day"], "left").join(
        F.broadcast(days_present.withColumn("_present", F.lit(True))), "day", "left"
    )
    snapshot = F.when(F.col("_present").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("_snap"), F.lit(0.0))
    )
    return j.select(
        F.col("holder").alias("partner"),
        "day",
        "replayed",
        snapshot.alias("snapshot"),
        (F.col("replayed") - snapshot).alias("diff"),
    )


def snapshot_transfer_reconciliation(snapshots: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per day: token accounts whose snapshot differs from the previous day's
    snapshot plus that day's transfers, in base units, over all tokens.

    The previous day is joined as an equi-join on (token_account, day) with
    the day shifted by one, and transfers are netted per account and day
    first, so every join is a shuffle on a high-cardinality key.
    """
    snap = distinct_snapshots(snapshots.select("day", "token_account", "balance_raw"))
    prev = snap.select(
        F.date_add("day", 1).alias("day"), "token_account", F.col("balance_raw").alias("_prev")
    )
    t = distinct_transfers(
        transfers.select(*KEY, "block_date", "from_token_account", "to_token_account", "amount_raw")
    )
    legs = t.select(
        F.col("block_date").alias("day"),
        F.explode(
            F.array(
                F.struct(F.col("to_token_account").alias("token_account"), F.col("amount_raw").alias("d")),
                F.struct(F.col("from_token_account").alias("token_account"), (-F.col("amount_raw")).alias("d")),
            )
        ).alias("leg"),
    ).select("day", "leg.token_account", "leg.d")
    net = legs.filter(F.col("token_account").isNotNull()).groupBy("day", "token_account").agg(F.sum("d").alias("_net"))
    both = snap.join(prev, ["day", "token_account"]).join(net, ["day", "token_account"], "left")
    expected = F.col("_prev") + F.coalesce(F.col("_net"), F.lit(0))
    diff = F.abs(expected - F.col("balance_raw"))
    per_day = both.groupBy("day").agg(
        F.count(F.lit(1)).alias("accounts_checked"),
        F.count(F.when(diff != 0, F.lit(1))).alias("accounts_mismatched"),
        F.coalesce(F.sum(F.when(diff != 0, diff)), F.lit(0)).cast("decimal(38,0)").alias("abs_diff_raw"),
    )
    days = snap.select("day").distinct()
    eligible = days.join(days.select(F.date_add("day", 1).alias("day")), "day")
    return eligible.join(per_day, "day", "left").select(
        "day",
        F.coalesce(F.col("accounts_checked"), F.lit(0)).cast("long").alias("accounts_checked"),
        F.coalesce(F.col("accounts_mismatched"), F.lit(0)).cast("long").alias("accounts_mismatched"),
        F.coalesce(F.col("abs_diff_raw"), F.lit(0).cast("decimal(38,0)")).alias("abs_diff_raw"),
    )


def supply_flow_reconciliation(snapshots: DataFrame, transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Per day: supply change against mints minus burns of that day."""
    snap = distinct_snapshots(snapshot_scan(snapshots, token).select("day", "token_account", "balance_raw"))
    total = snap.groupBy("day").agg(F.sum("balance_raw").alias("_raw"))
    prev = total.select(F.date_add("day", 1).alias("day"), F.col("_raw").alias("_prev"))
    t = distinct_transfers(transfer_scan(transfers, token).select(*KEY, "block_date", "from_owner", "to_owner", "amount"))
    flows = t.groupBy(F.col("block_date").alias("day")).agg(
        F.sum(F.when(F.col("from_owner").isNull(), F.col("amount"))).alias("_minted"),
        F.sum(F.when(F.col("to_owner").isNull(), F.col("amount"))).alias("_burned"),
    )
    j = total.join(prev, "day").join(flows, "day", "left")
    change = ((F.col("_raw") - F.col("_prev")).cast("double") / F.lit(1e6))
    minted = F.coalesce(F.col("_minted"), F.lit(0.0))
    burned = F.coalesce(F.col("_burned"), F.lit(0.0))
    return j.select(
        "day",
        change.alias("supply_change"),
        minted.alias("minted"),
        burned.alias("burned"),
        (change - (minted - burned)).alias("diff"),
    )


def token_account_directory(transfers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per token account: latest owner, mint and symbol, first and
    last day seen, distinct transfers touching it, snapshot days.

    The latest sighting wins (a snapshot counts as 23:59:59 of its day), the
    smallest value on a tie.  Sightings are first reduced with a hash
    aggregation per (account, owner, mint, symbol), which also carries the
    counts: a distinct transfer touches an account through at most two legs,
    so the transfer count is legs minus same-account receiving legs, and
    de-duplicated snapshots give one row per account and day.  Only the few
    combinations per account reach the final pick by ``min_by``.
    """
    t = distinct_transfers(
        transfers.select(
            *KEY, "block_time", "token_mint_address", "token_symbol",
            "from_owner", "from_token_account", "to_owner", "to_token_account",
        )
    )
    same = F.coalesce(F.col("from_token_account") == F.col("to_token_account"), F.lit(False))
    sides = t.select(
        F.unix_seconds("block_time").alias("_ts"),
        F.to_date("block_time").alias("_day"),
        "token_mint_address",
        "token_symbol",
        F.explode(
            F.array(
                F.struct(
                    F.col("from_token_account").alias("token_account"),
                    F.col("from_owner").alias("owner"),
                    F.lit(0).alias("_dup"),
                ),
                F.struct(
                    F.col("to_token_account").alias("token_account"),
                    F.col("to_owner").alias("owner"),
                    F.when(same, F.lit(1)).otherwise(F.lit(0)).alias("_dup"),
                ),
            )
        ).alias("s"),
    ).select(
        "_ts", "_day", "token_mint_address", "token_symbol", "s.token_account", "s.owner",
        F.lit(1).alias("_legs"), F.col("s._dup").alias("_dup"), F.lit(0).alias("_snap"),
    )
    snaps = distinct_snapshots(
        snapshots.select("day", "token_account", "address", "token_mint_address", "token_symbol")
    ).select(
        (F.unix_seconds(F.col("day").cast("timestamp")) + F.lit(86399)).alias("_ts"),
        F.col("day").alias("_day"),
        "token_mint_address",
        "token_symbol",
        "token_account",
        F.col("address").alias("owner"),
        F.lit(0).alias("_legs"),
        F.lit(0).alias("_dup"),
        F.lit(1).alias("_snap"),
    )
    seen = sides.unionByName(snaps).filter(F.col("token_account").isNotNull())
    combos = seen.groupBy("token_account", "owner", "token_mint_address", "token_symbol").agg(
        F.max("_ts").alias("_ts"),
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
        F.sum("_legs").alias("_legs"),
        F.sum("_dup").alias("_dup"),
        F.sum("_snap").alias("_snap"),
    )

    def latest(c: str):
        return F.min_by(F.col(c), F.struct(-F.col("_ts"), F.col(c))).alias(c)

    return combos.groupBy("token_account").agg(
        latest("owner"),
        latest("token_mint_address"),
        latest("token_symbol"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        (F.sum("_legs") - F.sum("_dup")).cast("long").alias("transfers"),
        F.sum("_snap").cast("long").alias("snapshot_days"),
    )


def late_arrival_report(transfers: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """How late rows land relative to their block time, per block day.

    Arrival order is the order of rows in the landed files (time of writing,
    file name, then row position).  A row's lateness is how far its block_time lies behind
    the latest block_time of any row that landed before it.  The running
    maximum is a parallel prefix scan: a maximum per chunk of ``chunk_rows``
    consecutive rows, a prefix over the (few) chunk maxima, and a running
    maximum inside each chunk; no pass sees the whole table in one task.

    Columns: block_date, rows, late_rows, late_share, max_lateness_s,
    p50_lateness_s, p99_lateness_s (the last two over late rows only).
    """
    rows = transfers.select(
        "block_time",
        "block_date",
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    ts = F.unix_seconds("block_time")
    chunks = rows.groupBy("_file", "_chunk").agg(F.max(ts).alias("_cmax"))
    wc = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunks.select("_file", "_chunk", F.max("_cmax").over(wc).alias("_before"))
    wr = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_inmax", F.max(ts).over(wr))
    j = within.join(prefix, ["_file", "_chunk"])
    ahead = F.greatest(F.col("_inmax"), F.col("_before"))
    late = F.greatest(F.coalesce(ahead - ts, F.lit(0)), F.lit(0))
    lat = j.select("block_date", late.alias("lateness_s"))
    g = lat.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lateness_s") > 0, F.lit(1))).alias("late_rows"),
        F.max("lateness_s").alias("max_lateness_s"),
        F.percentile_approx(F.when(F.col("lateness_s") > 0, F.col("lateness_s")), [0.5, 0.99], 10_000).alias("_q"),
    )
    return g.select(
        "block_date",
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.col("max_lateness_s").cast("long").alias("max_lateness_s"),
        F.col("_q")[0].cast("long").alias("p50_lateness_s"),
        F.col("_q")[1].cast("long").alias("p99_lateness_s"),
    )
