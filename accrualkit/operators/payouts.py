"""Accrual per hour and its weekly and window roll-ups with bonuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrualkit.config import HOURS_PER_WEEK
from accrualkit.functions.numeric import hourly_accrual as accrual_expr
from accrualkit.functions.numeric import money
from accrualkit.functions.timeutil import week_start


def hourly_accrual(holder_hourly: DataFrame, rates: DataFrame) -> DataFrame:
    """Balance times the APY in force, paid linearly per hour.

    ``rates`` holds one row per hour of the window (bounded by the calendar)
    and is broadcast.  Hours before the first rate keep a NULL APY and a
    NULL accrual; they are never read as 0.

    Columns: holder, hr, balance, ssr_apy, boost_hour.
    """
    r = F.broadcast(rates.select("hr", "ssr_apy"))
    return holder_hourly.join(r, "hr").select(
        "holder",
        "hr",
        "balance",
        "ssr_apy",
        accrual_expr(F.col("balance"), F.col("ssr_apy")).alias("boost_hour"),
    )


def weekly_rollup(accruals: DataFrame) -> DataFrame:
    """Mean balance and summed accrual per holder and Monday-based week.

    ``avg`` and ``sum`` skip NULLs; a week with no accrual at all gets NULL.
    Columns: week_start, holder, avg_balance, boost.
    """
    return accruals.groupBy(week_start(F.col("hr")).alias("week_start"), "holder").agg(
        F.avg("balance").alias("avg_balance"), F.sum("boost_hour").alias("boost")
    )


def with_flat_bonus(weekly: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Add each holder's full weekly bonus (0 if it has none) and round.

    Money is rounded to cents once, at the end; the total is rounded after
    adding, so the shown parts may be a cent off the total.

    Columns: week_start, partner, avg_balance, boost, bonus, total_boost.
    """
    b = bonuses.select(F.col("partner").alias("holder"), "weekly_bonus")
    j = weekly.join(b, "holder", "left")
    bonus = F.coalesce(F.col("weekly_bonus"), F.lit(0.0))
    return j.select(
        "week_start",
        F.col("holder").alias("partner"),
        money(F.col("avg_balance")).alias("avg_balance"),
        money(F.col("boost")).alias("boost"),
        money(bonus).alias("bonus"),
        money(F.col("boost") + bonus).alias("total_boost"),
    )


def window_rollup(accruals: DataFrame) -> DataFrame:
    """Mean balance, summed accrual and hour count per holder and window label.

    Columns: holder, window_label, avg_balance, boost, hours_counted.
    """
    return accruals.groupBy("holder", "window_label").agg(
        F.avg("balance").alias("avg_balance"),
        F.sum("boost_hour").alias("boost"),
        F.count(F.lit(1)).alias("hours_counted"),
    )


def with_prorated_bonus(windowed: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Add ``weekly_bonus * hours_counted / 168`` (0 without a bonus)."""
    b = bonuses.select(F.col("partner").alias("holder"), "weekly_bonus")
    j = windowed.join(b, "holder", "left")
    return j.withColumn(
        "bonus",
        F.coalesce(F.col("weekly_bonus"), F.lit(0.0))
        * (F.col("hours_counted").cast("double") / F.lit(float(HOURS_PER_WEEK))),
    ).drop("weekly_bonus")


def window_pivot(windowed: DataFrame, past: str = "past_week", current: str = "current_week_so_far") -> DataFrame:
    """One wide row per holder with the past and current window side by side.

    An absent current window gives 0 hours and NULL measures.
    """

    def pick(label: str, col):
        return F.max(F.when(F.col("window_label") == label, col))

    total = F.col("boost") + F.col("bonus")
    return windowed.groupBy("holder").agg(
        money(pick(past, F.col("avg_balance"))).alias("past_week_avg_balance"),
        money(pick(past, F.col("boost"))).alias("past_week_boost"),
        money(pick(past, F.col("bonus"))).alias("past_week_bonus"),
        money(pick(past, total)).alias("past_week_total"),
        money(pick(current, F.col("avg_balance"))).alias("current_week_avg_balance"),
        money(pick(current, F.col("boost"))).alias("current_week_boost_so_far"),
        money(pick(current, F.col("bonus"))).alias("current_week_bonus_so_far"),
        money(pick(current, total)).alias("current_week_total_so_far"),
        F.coalesce(pick(current, F.col("hours_counted")), F.lit(0)).cast("long").alias("current_week_hours"),
    ).withColumnRenamed("holder", "partner")


def accrual_by_rate_step(accruals: DataFrame, hourly_rate: DataFrame) -> DataFrame:
    """Accrual per applied rate step and holder: which rate drove each payout.

    ``hourly_rate`` (one row per hour of the window, broadcast) names the
    step in force at each hour.  Hours before the first step have no step
    and are left out.  Columns: effective_time, ssr_apy, partner, hours,
    avg_balance, boost.
    """
    r = F.broadcast(hourly_rate.select("hr", "effective_time").filter(F.col("effective_time").isNotNull()))
    j = accruals.join(r, "hr")
    return j.groupBy("effective_time", F.col("holder").alias("partner")).agg(
        F.max("ssr_apy").alias("ssr_apy"),
        F.count(F.lit(1)).alias("hours"),
        F.avg("balance").alias("avg_balance"),
        F.sum("boost_hour").alias("boost"),
    ).select("effective_time", "ssr_apy", "partner", "hours", "avg_balance", "boost")


def week_projection(windowed: DataFrame, bonuses: DataFrame, current: str = "current_week_so_far") -> DataFrame:
    """Week-to-date accrual extrapolated linearly to the full 168-hour week.

    ``windowed`` is a window roll-up (holder, window_label, boost,
    hours_counted).  The projected bonus is the full weekly bonus.  Money is
    rounded to cents, the total after adding.  Columns: partner,
    current_week_hours, boost_so_far, projected_boost, projected_bonus,
    projected_total.
    """
    cur = windowed.filter(F.col("window_label") == F.lit(current))
    b = bonuses.select(F.col("partner").alias("holder"), "weekly_bonus")
    j = cur.join(b, "holder", "left")
    scale = F.lit(float(HOURS_PER_WEEK)) / F.col("hours_counted").cast("double")
    bonus = F.coalesce(F.col("weekly_bonus"), F.lit(0.0))
    proj = F.col("boost") * scale
    return j.select(
        F.col("holder").alias("partner"),
        F.col("hours_counted").cast("long").alias("current_week_hours"),
        money(F.col("boost")).alias("boost_so_far"),
        money(proj).alias("projected_boost"),
        money(bonus).alias("projected_bonus"),
        money(proj + bonus).alias("projected_total"),
    )


def rate_change_impact(accruals: DataFrame, hourly_rate: DataFrame, steps: DataFrame) -> DataFrame:
    """What each rate change was worth to each holder over the window.

    For the hours a step was in force, the accrual actually earned is set
    against the accrual at the previous step's APY (the rate before the
    change).  The previous APY comes from an ordered pass over the step
    table, which holds at most one step per day.  Hours before the first
    step are left out; a first step with no predecessor has NULL impact.
    Columns: effective_time, ssr_apy, prev_apy, partner, hours, boost,
    boost_at_prev_rate, impact.
    """
    from pyspark.sql import Window

    prev = steps.select(
        "effective_time",
        F.lag("ssr_apy").over(Window.orderBy("effective_time")).alias("prev_apy"),
    )
    r = F.broadcast(
        hourly_rate.filter(F.col("effective_time").isNotNull()).select("hr", "effective_time").join(prev, "effective_time")
    )
    j = accruals.join(r, "hr")
    g = j.groupBy("effective_time", F.col("holder").alias("partner")).agg(
        F.max("ssr_apy").alias("ssr_apy"),
        F.max("prev_apy").alias("prev_apy"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("boost_hour").alias("boost"),
        F.sum(accrual_expr(F.col("balance"), F.col("prev_apy"))).alias("boost_at_prev_rate"),
    )
    return g.select(
        "effective_time", "ssr_apy", "prev_apy", "partner", "hours", "boost", "boost_at_prev_rate",
        (F.col("boost") - F.col("boost_at_prev_rate")).alias("impact"),
    )
