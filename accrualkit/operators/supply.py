"""Token supply from daily snapshots, and the residual holder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrualkit.config import RESIDUAL, TOKEN
from accrualkit.functions.numeric import exact_sum
from accrualkit.functions.timeutil import HOUR, ts_lit
from accrualkit.sources.scans import distinct_snapshots, snapshot_scan


def owner_daily_balance(
    snapshots: DataFrame,
    token: str = TOKEN,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """End-of-day balance per owner wallet, summing its token accounts.

    Each day and token account counts once.  Days without snapshots have no
    rows; nothing is filled.

    Columns: day, address, balance, accounts.
    """
    # Copies are removed under the whole row as key and sums are combined before
    # their shuffle, so an owner with very many accounts is no hot key.
    scan = snapshot_scan(snapshots, token, first_day, last_day).select("day", "address", "token_account", "balance")
    snaps = distinct_snapshots(scan)
    return snaps.groupBy("day", "address").agg(
        exact_sum(F.col("balance")).alias("balance"), F.count(F.lit(1)).alias("accounts")
    )


def daily_supply(
    snapshots: DataFrame,
    token: str = TOKEN,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Total supply per snapshot day and the number of holders above 0.

    Columns: day, total_supply, holders.
    """
    owners = owner_daily_balance(snapshots, token, first_day, last_day)
    return owners.groupBy("day").agg(
        exact_sum(F.col("balance")).alias("total_supply"),
        F.count(F.when(F.col("balance") > 0, F.lit(1))).alias("holders"),
    )


def latest_supply(daily: DataFrame) -> DataFrame:
    """The newest snapshot day and its supply (a single row, or none).

    Columns: day, total_supply.
    """
    return daily.orderBy(F.desc("day")).limit(1).select("day", "total_supply")


def hourly_supply(hours: DataFrame, daily: DataFrame) -> DataFrame:
    """Supply of each hour's own UTC day (day D's snapshot serves all D's hours).

    Hours whose day has no snapshot get NULL.  Columns: hr, total_supply.
    """
    d = daily.select(F.col("day").alias("_day"), "total_supply")
    return hours.join(F.broadcast(d), F.to_date("hr") == F.col("_day"), "left").select("hr", "total_supply")


def hourly_supply_filled(hours: DataFrame, daily: DataFrame, start: dt.datetime, count: int) -> DataFrame:
    """As :func:`hourly_supply`, with gaps filled from the newest day overall.

    ``hours`` are the ``count`` hour starts from ``start``.  The fallback is
    the newest snapshot day, not the nearest earlier one; it covers hours
    whose day has not landed yet.  The newest day's supply is spread over
    the window's hours and joined on the hour, so no join without a key is
    needed; with no snapshot day at all there are no rows.

    Columns: hr, total_supply, filled.
    """
    own = hourly_supply(hours, daily)
    if count <= 0:
        return own.select("hr", "total_supply", F.lit(False).alias("filled")).limit(0)
    last = start + (count - 1) * HOUR
    newest = latest_supply(daily).select(
        F.explode(F.sequence(ts_lit(start), ts_lit(last), F.expr("INTERVAL 1 HOUR"))).alias("hr"),
        F.col("total_supply").alias("_latest"),
    )
    return own.join(newest, "hr").select(
        "hr",
        F.coalesce(F.col("total_supply"), F.col("_latest")).alias("total_supply"),
        F.col("total_supply").isNull().alias("filled"),
    )


def tracked_total(holder_hourly: DataFrame) -> DataFrame:
    """Sum of the tracked holders' balances per hour.  Columns: hr, tracked_total."""
    return holder_hourly.groupBy("hr").agg(exact_sum(F.col("balance")).alias("tracked_total"))


def residual_balance(
    supply_hourly: DataFrame, tracked: DataFrame, name: str = RESIDUAL
) -> DataFrame:
    """The residual holder: ``max(0, supply - tracked)`` per hour.

    Unknown supply stays NULL rather than being floored to 0, and only the
    residual is floored; tracked balances may be negative.

    Columns: holder, hr, balance.
    """
    j = supply_hourly.join(tracked, "hr", "left")
    diff = F.col("total_supply") - F.coalesce(F.col("tracked_total"), F.lit(0.0))
    return j.select(
        F.lit(name).alias("holder"),
        "hr",
        F.when(F.col("total_supply").isNull(), F.lit(None).cast("double"))
        .otherwise(F.greatest(F.lit(0.0), diff))
        .alias("balance"),
    )


def with_residual(
    holder_hourly: DataFrame, supply_hourly: DataFrame, name: str = RESIDUAL
) -> DataFrame:
    """Fill in the residual holder's rows of a holder-by-hour table in one pass.

    ``holder_hourly`` must already hold a placeholder row per hour for the
    holder ``name`` (for instance an extra holder with no wallets).  A
    window per hour sums the other holders' balances, and the residual gets
    ``max(0, supply - tracked)``, NULL where the supply is unknown.  The
    partner balances are thus computed once and serve both as output rows
    and as the tracked total; a table without partners still gets its
    residual rows.  ``supply_hourly`` (columns hr, total_supply) is bounded
    by the window's hours and is broadcast.

    Columns: holder, hr, balance.
    """
    from pyspark.sql import Window

    is_res = F.col("holder") == F.lit(name)
    tracked = exact_sum(F.when(~is_res, F.col("balance")), Window.partitionBy("hr"))
    sup = F.broadcast(supply_hourly.select(F.col("hr").alias("_hr"), F.col("total_supply").alias("_supply")))
    j = holder_hourly.withColumn("_tracked", tracked).join(sup, F.col("hr") == F.col("_hr"), "left")
    resid = F.when(F.col("_supply").isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.col("_supply") - F.coalesce(F.col("_tracked"), F.lit(0.0)))
    )
    return j.select("holder", "hr", F.when(is_res, resid).otherwise(F.col("balance")).alias("balance"))


def former_balances(hourly: DataFrame, periods: DataFrame) -> DataFrame:
    """Balance per hour of wallets that were still tracked at that time.

    ``hourly`` holds each wallet's balance as holder, hr, balance. ``periods``
    (lookup_address, tracked_from, tracked_until) says on which UTC days a
    wallet counts; the last one is excluded.  Hours without any such wallet
    have no row.  Columns: hr, former_total.
    """
    day = F.to_date("hr")
    own = hourly.join(periods, F.col("holder") == F.col("lookup_address"))
    tracked = own.filter((day >= F.col("tracked_from")) & (day < F.col("tracked_until")))
    return tracked.groupBy("hr").agg(exact_sum(F.col("balance")).alias("former_total"))
