"""Balances that sit with a partner only when they are sampled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.numeric import hourly_accrual
from accrualkit.functions.timeutil import ceil_hour, ts_lit
from accrualkit.sources.scans import distinct_transfers, transfer_scan


def parked_over_hour_starts(
    holder_map: DataFrame,
    transfers: DataFrame,
    hourly_rate: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    window: dt.timedelta = dt.timedelta(minutes=30),
    token: str = TOKEN,
) -> DataFrame:
    """What wallets sent to a partner shortly before an hour start and got back shortly after.

    Balances are sampled at hour starts, so such an amount earns a full hour.
    ``window`` is at most half an hour, which leaves each transfer one hour
    start it can belong to: a deposit the next one (at the hour itself it
    counts), a withdrawal the one before.  The transfers are thus summed per
    partner, hour and wallet without comparing them with each other.

    Columns: partner, hr, wallet, parked_raw (the smaller of both sums), boost
    (one hour's accrual of it).
    """
    moves = distinct_transfers(
        transfer_scan(transfers, token, start - window, end + window).select(*TRANSFER_KEY, "block_time", "from_owner", "to_owner", "amount_raw")
    )
    for side in ("from", "to"):
        own = holder_map.select(F.col("address").alias(f"{side}_owner"), F.col("holder").alias(f"{side}_partner"))
        moves = moves.join(own, f"{side}_owner", "left")
    deposit = F.col("to_partner").isNotNull() & F.col("from_partner").isNull()
    withdrawal = F.col("from_partner").isNotNull() & F.col("to_partner").isNull()
    hr = F.when(deposit, ceil_hour(F.col("block_time"))).otherwise(F.date_trunc("hour", "block_time"))
    seconds = F.abs(F.unix_timestamp("block_time") - F.unix_timestamp("hr"))
    near = F.when(deposit, seconds < int(window.total_seconds())).otherwise((seconds > 0) & (seconds <= int(window.total_seconds())))
    sums = (
        moves.filter(deposit | withdrawal)
        .withColumn("hr", hr)
        .filter(near & (F.col("hr") >= ts_lit(start)) & (F.col("hr") < ts_lit(end)))
        .withColumn("wallet", F.when(deposit, F.col("from_owner")).otherwise(F.col("to_owner")))
        .filter(F.col("wallet").isNotNull())
        .groupBy(F.coalesce("to_partner", "from_partner").alias("partner"), "hr", "wallet")
        .agg(F.sum(F.when(deposit, F.col("amount_raw"))).alias("sent"), F.sum(F.when(withdrawal, F.col("amount_raw"))).alias("returned"))
    )
    # A sum is NULL where nothing was sent or returned, and so is not above 0.
    parked = sums.withColumn("parked_raw", F.when(F.col("sent") < F.col("returned"), F.col("sent")).otherwise(F.when(F.col("sent").isNotNull(), F.col("returned"))))
    amount = F.col("parked_raw").cast("double") / F.lit(1e6)
    return parked.filter(F.col("parked_raw") > 0).join(F.broadcast(hourly_rate.select("hr", "ssr_apy")), "hr", "left").select(
        "partner", "hr", "wallet", F.col("parked_raw").cast("decimal(38,0)").alias("parked_raw"), hourly_accrual(amount, F.col("ssr_apy")).alias("boost")
    )
