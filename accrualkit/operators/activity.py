"""Transfer activity: volumes, mints and burns, owners, partner flows.

All of these are aggregations over the transfer table.  Copies of a transfer
are removed with a hash shuffle on the transfer key before anything is
counted; per-day, per-week and per-owner groupings then combine map-side, so a
wallet that appears in a third of all rows adds rows to a partial aggregate,
not to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import week_start
from accrualkit.operators.ledger import holder_transfers, transfer_legs
from accrualkit.sources.scans import distinct_transfers, transfer_scan

KEY = list(TRANSFER_KEY)


def daily_token_volume(transfers: DataFrame) -> DataFrame:
    """Per day and token (NULL is its own group): transfers, volume, distinct
    senders and receivers."""
    t = distinct_transfers(
        transfers.select(*KEY, "block_date", "token_symbol", "from_owner", "to_owner", "amount")
    )
    return t.groupBy("block_date", "token_symbol").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").alias("volume"),
        F.countDistinct("from_owner").alias("senders"),
        F.countDistinct("to_owner").alias("receivers"),
    )


def mint_burn_daily(transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Per day with a transfer of the token: mints and burns, counts and sums."""
    t = distinct_transfers(
        transfer_scan(transfers, token).select(*KEY, "block_date", "from_owner", "to_owner", "amount")
    )
    mint = F.col("from_owner").isNull()
    burn = F.col("to_owner").isNull()
    return t.groupBy("block_date").agg(
        F.count(F.when(mint, F.lit(1))).alias("mints"),
        F.coalesce(F.sum(F.when(mint, F.col("amount"))), F.lit(0.0)).alias("minted"),
        F.count(F.when(burn, F.lit(1))).alias("burns"),
        F.coalesce(F.sum(F.when(burn, F.col("amount"))), F.lit(0.0)).alias("burned"),
    )


def owner_sightings(transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Owners on either side of the token's transfers: block_date, block_time,
    owner.  A missing owner stays as a NULL row, so a day whose transfers
    have no owner at all still appears; counts and minima skip it."""
    return transfer_scan(transfers, token).select(
        "block_date", "block_time", F.explode(F.array("from_owner", "to_owner")).alias("owner")
    )


def new_owners_daily(transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Owners seen for the first time per day, and the running total.

    Distinct (day, owner) pairs are formed once; each owner's first day is a
    window minimum over its own pairs (at most one per day, so bounded by the
    calendar however busy the owner), and one grouping per day then counts
    first appearances.  Days whose transfers have no owner still appear.
    """
    pairs = owner_sightings(transfers, token).select("block_date", "owner").distinct()
    first = F.min("block_date").over(Window.partitionBy("owner"))
    marked = pairs.withColumn("_new", F.col("owner").isNotNull() & (F.col("block_date") == first))
    per_day = marked.groupBy("block_date").agg(F.count(F.when(F.col("_new"), F.lit(1))).alias("new_owners"))
    # One row per calendar day with activity: a single ordered pass is small.
    w = Window.orderBy("block_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("block_date", "new_owners", F.sum("new_owners").over(w).cast("long").alias("owners_to_date"))


def approx_active_owners(transfers: DataFrame, by: str = "day", token: str = TOKEN, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct owners active per day or Monday-based week.

    HyperLogLog++ with relative standard deviation ``rsd`` keeps one small
    sketch per group, merged map-side; no owner list is ever shuffled.  Rows
    with a missing owner keep their day in the result and are not counted.
    """
    s = owner_sightings(transfers, token)
    name = "block_date" if by == "day" else "week_start"
    key = F.col("block_date") if by == "day" else week_start(F.col("block_time"))
    counts = s.groupBy(key.alias(name)).agg(F.approx_count_distinct("owner", rsd).alias("active_owners"))
    return counts.select(name, F.col("active_owners").cast("long").alias("active_owners"))


def approx_amount_quantiles(transfers: DataFrame, token: str = TOKEN, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact transfer count and approximate p50, p90, p99 of amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose
    rank error is at most ``1/accuracy`` of the day's count.
    """
    t = distinct_transfers(transfer_scan(transfers, token).select(*KEY, "block_date", "amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("block_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("block_date", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


def top_senders_weekly(transfers: DataFrame, k: int = 20, token: str = TOKEN) -> DataFrame:
    """The ``k`` heaviest senders per Monday-based week, by volume sent.

    Volumes are summed per (week, sender) with a map-side combined
    aggregation, which is exact and as cheap as a sketch at this grain; the
    per-week top ``k`` is a window group limit applied before the shuffle.
    """
    t = distinct_transfers(transfer_scan(transfers, token).select(*KEY, "block_time", "from_owner", "amount"))
    v = (
        t.filter(F.col("from_owner").isNotNull())
        .groupBy(week_start(F.col("block_time")).alias("week_start"), "from_owner")
        .agg(F.sum("amount").alias("est_volume"))
    )
    w = Window.partitionBy("week_start").orderBy(F.desc("est_volume"), F.asc("from_owner"))
    return v.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k).drop("_rk")


def partner_daily_net_flow(holder_map: DataFrame, transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Per partner and day: transfers touching it, inflow, outflow, net.

    Moves between a partner's own wallets count as transfers only.
    """
    pt = holder_transfers(holder_map, transfer_scan(transfers, token))
    inflow = F.col("inbound") & ~F.col("outbound")
    outflow = F.col("outbound") & ~F.col("inbound")
    g = pt.groupBy(F.col("holder").alias("partner"), "block_date").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum(F.when(inflow, F.col("amount"))), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.sum(F.when(outflow, F.col("amount"))), F.lit(0.0)).alias("outflow"),
    )
    return g.withColumn("net", F.col("inflow") - F.col("outflow"))


def partner_top_counterparties(
    holder_map: DataFrame, transfers: DataFrame, k: int = 10, token: str = TOKEN
) -> DataFrame:
    """The ``k`` wallets each partner moves the most volume with, both ways."""
    pt = holder_transfers(holder_map, transfer_scan(transfers, token)).filter(F.col("counterparty").isNotNull())
    v = pt.groupBy(F.col("holder").alias("partner"), "counterparty").agg(
        F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("transfers")
    )
    w = Window.partitionBy("partner").orderBy(F.desc("volume"), F.asc("counterparty"))
    r = v.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return r.select("partner", "rank", "counterparty", "volume", "transfers")


def cross_partner_transfers(holder_map: DataFrame, transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Distinct transfers with a tracked wallet on both sides."""
    src = holder_map.select(F.col("address").alias("from_owner"), F.col("holder").alias("from_partner"))
    dst = holder_map.select(F.col("address").alias("to_owner"), F.col("holder").alias("to_partner"))
    t = transfer_scan(transfers, token).select(*KEY, "block_time", "from_owner", "to_owner", "amount")
    j = t.join(src, "from_owner").join(dst, "to_owner")
    return distinct_transfers(
        j.select(*KEY, "from_partner", "to_partner", "block_time", "amount")
    )


def duplicate_transfer_report(transfers: DataFrame) -> DataFrame:
    """Transfers with more than one row: copies, whether identical, first time.

    Whether copies are identical is decided from row fingerprints, which
    needs no per-group list of rows.
    """
    cols = transfers.columns
    # Two independent fingerprints of the whole row (96 bits together): all
    # copies are identical exactly when both are constant within the group,
    # up to a hash collision.  Numeric aggregates keep this a hash
    # aggregation with a map-side combine, so even a transfer repeated in a
    # third of all rows is reduced on every executor before the shuffle.
    # Hashes skip NULL, so which columns are NULL is hashed as well.
    values = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
    fp64 = F.xxhash64(*values)
    fp32 = F.hash(*values)
    g = transfers.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(fp64).alias("_lo64"),
        F.max(fp64).alias("_hi64"),
        F.min(fp32).alias("_lo32"),
        F.max(fp32).alias("_hi32"),
        F.min("block_time").alias("block_time"),
    )
    same = (F.col("_lo64") == F.col("_hi64")) & (F.col("_lo32") == F.col("_hi32"))
    return g.filter(F.col("copies") > 1).select(*KEY, "copies", same.alias("identical"), "block_time")
