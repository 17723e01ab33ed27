"""Weekly balances and accruals in closed form, without an hourly grid.

The payout method samples balances at hour starts.  For one holder that is a
calendar-sized grid, but for every owner on the chain a holder-by-hour grid
would be 168 rows per owner and week.  Because a balance is a step function
of its flows, the weekly sums can be taken per flow instead:

* hour-start samples: a flow bucketed to the hour start ``c`` (the first hour
  start at or after it) is in every sample of its week from ``c`` on, so the
  week's sum of samples is ``168 * B_before + sum(delta * hours_from(c))`` and
  the week's sum of ``sample * apy`` is ``B_before * S_week + sum(delta * S_from(c))``
  with suffix sums ``S`` of the hourly APY;
* exact time weighting: the integral of the step function over a week is
  ``B_before * 604800 + sum(delta * (week_end - t))``, and weighted by the
  APY of the hour containing ``t`` it is ``B_before * I_week + sum(delta * I(t, week_end))``.

``B_before`` is the opening plus all flows of earlier weeks, a running sum
over at most one row per holder and week.  Flows are aggregated per holder
and week with a map-side combine, and the hourly APY table (bounded by the
window) is broadcast, so the work is linear in flows plus holders x weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import HOURS_PER_WEEK, HOURS_PER_YEAR, SECONDS_PER_WEEK, SECONDS_PER_YEAR, TRANSFER_KEY
from accrualkit.functions.timeutil import HOUR, WEEK, ceil_hour, ts_lit, week_start

KEY = list(TRANSFER_KEY)


def _week_frame(openings: DataFrame, per_week: DataFrame, start: dt.datetime, weeks: int, sums: list[str]) -> DataFrame:
    """One row per holder and week with its opening carried in.

    ``openings`` (holder, opening) need not list every holder and
    ``per_week`` (holder, week_start, sums...) has rows only for weeks with
    flows.  Both are unioned and grouped once per holder, collecting at most
    one entry per week (a list bounded by ``weeks``), then spread over the
    weeks; ``b_before`` is the opening plus the deltas ``d`` of all earlier
    weeks.  Holders that appear on either side get every week, and the flow
    table is read once.
    """
    first = start.date()
    last = first + dt.timedelta(days=7 * (weeks - 1))
    entry_type = F.struct(*[F.col(c).cast("double").alias(c) for c in sums])
    o = openings.select("holder", F.col("opening").cast("double").alias("_open"), F.lit(None).cast("date").alias("week_start"),
                        F.lit(None).cast(per_week.select(entry_type.alias("e")).schema["e"].dataType).alias("_e"))
    p = per_week.select("holder", F.lit(0.0).alias("_open"), "week_start", entry_type.alias("_e"))
    g = o.unionByName(p).groupBy("holder").agg(
        F.sum("_open").alias("opening"),
        F.map_from_entries(F.collect_list(F.when(F.col("week_start").isNotNull(), F.struct("week_start", "_e")))).alias("_m"),
    )
    wk = g.select(
        "holder", "opening", "_m", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    e = F.element_at(F.col("_m"), F.col("week_start"))
    framed = wk.select("holder", "opening", "week_start", *[e.getField(c).alias(c) for c in sums])
    w = Window.partitionBy("holder").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return framed.withColumn("b_before", F.col("opening") + F.coalesce(F.sum("d").over(w), F.lit(0.0)))


def hourly_rate_suffix(hourly_rate: DataFrame) -> DataFrame:
    """Per hour start: its week, the sum of non-NULL APYs from it to the week's
    end (``s_from``), and per week the total and the count of known hours."""
    wk = week_start(F.col("hr"))
    w_from = Window.partitionBy("week_start").orderBy(F.desc("hr")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("week_start")
    return hourly_rate.select("hr", "ssr_apy", wk.alias("week_start")).select(
        "hr",
        "week_start",
        "ssr_apy",
        F.sum(F.coalesce(F.col("ssr_apy"), F.lit(0.0))).over(w_from).alias("s_from"),
        F.sum(F.coalesce(F.col("ssr_apy"), F.lit(0.0))).over(w_all).alias("s_week"),
        F.count("ssr_apy").over(w_all).alias("known_hours"),
    )


def sampled_weekly(
    openings: DataFrame,
    flows: DataFrame,
    hourly_rate: DataFrame,
    start: dt.datetime,
    weeks: int,
) -> DataFrame:
    """Weekly mean of hour-start balances and summed hourly accrual per holder.

    Equal to rolling up an hourly grid of every holder, computed per flow.
    Holders are those with an opening row or a flow in the window (an
    opening may be missing and then counts as 0).
    Columns: week_start, holder, avg_balance, boost (NULL when no hour of the
    week has a known APY).
    """
    end = start + weeks * WEEK
    rate = hourly_rate_suffix(hourly_rate)
    c = ceil_hour(F.col("block_time"))
    # A flow after the last sample changes none, but its holder has rows all the same.
    last = ts_lit(end - HOUR)
    bucketed = flows.select("holder", F.when(c <= last, F.col("delta")).otherwise(0.0).alias("delta"), F.least(c, last).alias("hr"))
    j = bucketed.join(F.broadcast(rate.select("hr", "week_start", "s_from")), "hr")
    week_end_s = F.unix_seconds(F.col("week_start").cast("timestamp")) + F.lit(SECONDS_PER_WEEK)
    hours_from = (week_end_s - F.unix_seconds("hr")) / F.lit(3600.0)
    per = j.groupBy("holder", "week_start").agg(
        F.sum("delta").alias("d"),
        F.sum(F.col("delta") * hours_from).alias("n"),
        F.sum(F.col("delta") * F.col("s_from")).alias("a"),
    )
    weeks_rate = rate.groupBy("week_start").agg(F.max("s_week").alias("s_week"), F.max("known_hours").alias("known"))
    g = _week_frame(openings, per, start, weeks, ["d", "n", "a"])
    g = g.join(F.broadcast(weeks_rate), "week_start", "left")
    h = float(HOURS_PER_WEEK)
    avg = (F.col("b_before") * F.lit(h) + F.coalesce(F.col("n"), F.lit(0.0))) / F.lit(h)
    boost = F.when(
        F.coalesce(F.col("known"), F.lit(0)) > 0,
        (F.col("b_before") * F.col("s_week") + F.coalesce(F.col("a"), F.lit(0.0))) / F.lit(float(HOURS_PER_YEAR)),
    )
    return g.select("week_start", "holder", avg.alias("avg_balance"), boost.alias("boost"))


def exact_weekly(
    openings: DataFrame,
    flows: DataFrame,
    hourly_rate: DataFrame,
    start: dt.datetime,
    weeks: int,
) -> DataFrame:
    """True time-weighted mean balance and accrual per holder and week.

    The balance is integrated between flows to the second; the APY is that of
    the hour containing each instant.  ``flows`` must lie within the window.
    ``exact_boost`` is NULL for a week with any hour of unknown APY.  Columns: week_start, holder, twap,
    exact_boost.
    """
    wk = week_start(F.col("hr"))
    w_before = Window.partitionBy("week_start").orderBy("hr").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("week_start")
    a = F.coalesce(F.col("ssr_apy"), F.lit(0.0)) * F.lit(3600.0)
    rate = hourly_rate.select("hr", "ssr_apy", wk.alias("week_start")).select(
        "hr",
        "week_start",
        F.coalesce(F.col("ssr_apy"), F.lit(0.0)).alias("_apy"),
        F.coalesce(F.sum(a).over(w_before), F.lit(0.0)).alias("_cum"),
        F.sum(a).over(w_all).alias("i_week"),
        (F.count(F.lit(1)).over(w_all) - F.count("ssr_apy").over(w_all)).alias("unknown_hours"),
    )
    # Flows are within [start, end) already (they come from a window scan).
    fl = flows.select("holder", "delta", "block_time", F.date_trunc("hour", "block_time").alias("hr"))
    j = fl.join(F.broadcast(rate), ["hr"])
    t = F.unix_seconds("block_time")
    week_end_s = F.unix_seconds(F.col("week_start").cast("timestamp")) + F.lit(SECONDS_PER_WEEK)
    into_hour = (t - F.unix_seconds("hr")).cast("double")
    i_rest = F.col("i_week") - F.col("_cum") - into_hour * F.col("_apy")
    per = j.groupBy("holder", "week_start").agg(
        F.sum("delta").alias("d"),
        F.sum(F.col("delta") * (week_end_s - t).cast("double")).alias("m1"),
        F.sum(F.col("delta") * i_rest).alias("m2"),
    )
    weeks_rate = rate.groupBy("week_start").agg(
        F.max("i_week").alias("i_week"), F.max("unknown_hours").alias("unknown_hours")
    )
    g = _week_frame(openings, per, start, weeks, ["d", "m1", "m2"])
    g = g.join(F.broadcast(weeks_rate), "week_start", "left")
    sw = float(SECONDS_PER_WEEK)
    twap = (F.col("b_before") * F.lit(sw) + F.coalesce(F.col("m1"), F.lit(0.0))) / F.lit(sw)
    exact = F.when(
        F.coalesce(F.col("unknown_hours"), F.lit(1)) == 0,
        (F.col("b_before") * F.col("i_week") + F.coalesce(F.col("m2"), F.lit(0.0))) / F.lit(float(SECONDS_PER_YEAR)),
    )
    return g.select("week_start", "holder", twap.alias("twap"), exact.alias("exact_boost"))


def address_flows(transfers: DataFrame) -> DataFrame:
    """Signed balance change of every owner address per distinct transfer.

    Columns: holder (the address), transfer key, block_time, delta.
    """
    from accrualkit.operators.ledger import transfer_legs

    legs = transfer_legs(transfers)
    g = legs.groupBy(F.col("address").alias("holder"), *KEY).agg(
        F.max("block_time").alias("block_time"),
        F.max(F.when(F.col("side") == 1, F.col("amount"))).alias("_in"),
        F.max(F.when(F.col("side") == -1, F.col("amount"))).alias("_out"),
    )
    return g.select(
        "holder", *KEY, "block_time", (F.coalesce(F.col("_in"), F.lit(0.0)) - F.coalesce(F.col("_out"), F.lit(0.0))).alias("delta")
    )


def intra_hour_swing(holder_hourly: DataFrame, flows: DataFrame) -> DataFrame:
    """Balance extremes inside each hour with flows, around the hour-start sample.

    Flows strictly inside ``(hr, hr + 1h)`` are summed per instant, and the
    running balance after each instant is compared with the sample at ``hr``.
    ``flows`` may already be summed per instant (with a count column ``n``).
    The ordered pass is per holder and hour, so a busy wallet spreads over
    all its hours.  Columns: partner, hr, sample, min_balance, max_balance,
    swing, transfers.
    """
    h = F.date_trunc("hour", "block_time")
    count = F.col("n") if "n" in flows.columns else F.lit(1)
    inside = flows.filter(F.col("block_time") != h).groupBy("holder", h.alias("hr"), "block_time").agg(
        F.sum("delta").alias("_d"), F.sum(count).alias("_n")
    )
    w = Window.partitionBy("holder", "hr").orderBy("block_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = inside.withColumn("_run", F.sum("_d").over(w))
    per = run.groupBy("holder", "hr").agg(
        F.min("_run").alias("_lo"), F.max("_run").alias("_hi"), F.sum("_n").alias("transfers")
    )
    j = per.join(holder_hourly.withColumnRenamed("balance", "sample"), ["holder", "hr"])
    lo = F.col("sample") + F.least(F.lit(0.0), F.col("_lo"))
    hi = F.col("sample") + F.greatest(F.lit(0.0), F.col("_hi"))
    return j.select(
        F.col("holder").alias("partner"),
        "hr",
        "sample",
        lo.alias("min_balance"),
        hi.alias("max_balance"),
        (hi - lo).alias("swing"),
        F.col("transfers").cast("long").alias("transfers"),
    )


def balance_volatility_weekly(holder_hourly: DataFrame) -> DataFrame:
    """Mean, min, max, population stddev and range of hourly balances per week."""
    g = holder_hourly.groupBy(F.col("holder").alias("partner"), week_start(F.col("hr")).alias("week_start")).agg(
        F.avg("balance").alias("mean_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        F.stddev_pop("balance").alias("stddev"),
    )
    rng = F.when(F.col("mean_balance") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("max_balance") - F.col("min_balance")) / F.col("mean_balance")
    )
    return g.withColumn("range_pct", rng)


def daily_breakdown(accrual: DataFrame) -> DataFrame:
    """Per UTC day and holder: hours with a balance, their mean, summed accrual."""
    return accrual.groupBy(F.to_date("hr").alias("day"), F.col("holder").alias("partner")).agg(
        F.count("balance").alias("hours"),
        F.avg("balance").alias("avg_balance"),
        F.sum("boost_hour").alias("boost"),
    )
