"""Payments actually made, and the back-test of computed payouts against them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.functions.numeric import money, pct
from accrualkit.functions.timeutil import week_start


def payee_name(col):
    """Payee names as compared with holder names: surrounding white space of
    any kind (spaces, tabs, line breaks) removed, then lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def distinct_payments(ledger: DataFrame) -> DataFrame:
    """One row per payment: rows sharing a tx_id are one payment, keeping the
    record with the smallest payment_id.  Names are normalised."""
    w = Window.partitionBy("tx_id").orderBy("payment_id")
    return (
        ledger.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
        .withColumn("partner", payee_name(F.col("partner")))
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """One row per week and payee: paid, payments, first_paid_at, last_paid_at."""
    return distinct_payments(ledger).groupBy("week_start", "partner").agg(
        F.sum("paid_amount").alias("paid"),
        F.count(F.lit(1)).alias("payments"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    )


def payout_backtest(
    history: DataFrame, ledger: DataFrame, first_week: dt.date, last_week: dt.date
) -> DataFrame:
    """Computed weekly totals against payments, per holder and week.

    A full outer join, so unpaid holders and payees that are not tracked
    both appear; the side without a row is NULL.

    Columns: week_start, partner, computed, paid, delta, delta_pct.
    """
    comp = history.select("week_start", "partner", F.col("total_boost").alias("computed"))
    paid = (
        clean_ledger(ledger)
        .filter((F.col("week_start") >= F.lit(first_week)) & (F.col("week_start") <= F.lit(last_week)))
        .select("week_start", "partner", "paid")
    )
    j = comp.join(paid, ["week_start", "partner"], "full")
    delta = F.col("computed") - F.col("paid")
    return j.select(
        "week_start",
        "partner",
        "computed",
        "paid",
        delta.alias("delta"),
        pct(delta, F.col("paid")).alias("delta_pct"),
    )


def method_comparison(backtest: DataFrame, methods: dict[str, DataFrame]) -> DataFrame:
    """Payouts by several methods against the amounts paid, and which is closest.

    ``methods`` maps each method's name to its payouts (week_start, partner,
    payout); a holder that a method doesn't cover has no row there.  Holder-weeks
    that were both computed and paid are compared.  Payouts and differences are
    rounded to cents; on a tie the method named first is the closest.

    Columns: week_start, partner, paid, one per method, closest.
    """
    out = backtest.filter(F.col("computed").isNotNull() & F.col("paid").isNotNull()).select("week_start", "partner", "paid")
    for name, payouts in methods.items():
        own = payouts.select("week_start", "partner", money(F.col("payout")).alias(name))
        out = out.join(own, ["week_start", "partner"], "left")
    off = F.array(*(F.struct(money(F.abs(F.col(m) - F.col("paid"))).alias("off"), F.lit(i), F.lit(m).alias("name")) for i, m in enumerate(methods)))
    return out.withColumn("closest", F.array_min(F.filter(off, lambda m: m["off"].isNotNull()))["name"])


def weekly_total_vs_paid(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Computed total of all holders per week against all payments that week.

    Columns: week_start, computed, paid, delta, delta_pct.
    """
    comp = history.groupBy("week_start").agg(F.sum("total_boost").alias("computed"))
    paid = (
        distinct_payments(ledger).groupBy("week_start").agg(F.sum("paid_amount").alias("paid"))
    )
    j = comp.join(paid, "week_start", "left")
    delta = F.col("computed") - F.col("paid")
    return j.select(
        "week_start", "computed", "paid", delta.alias("delta"), pct(delta, F.col("paid")).alias("delta_pct")
    )


def accuracy_summary(backtest: DataFrame) -> DataFrame:
    """Per holder accuracy over the back-test in the reported error bands."""
    a = F.abs(F.col("delta_pct"))
    return backtest.groupBy("partner").agg(
        F.count("delta_pct").alias("weeks_compared"),
        F.avg(a).alias("mean_abs_pct"),
        F.max(a).alias("max_abs_pct"),
        F.count(F.when(a <= 0.5, F.lit(1))).alias("within_half_pct"),
        F.count(F.when(a <= 2.0, F.lit(1))).alias("within_two_pct"),
        F.count(F.when(F.col("computed").isNotNull() & F.col("paid").isNull(), F.lit(1))).alias("weeks_unpaid"),
        F.count(F.when(F.col("paid").isNotNull() & F.col("computed").isNull(), F.lit(1))).alias(
            "weeks_not_computed"
        ),
    )


def unpaid_weeks(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Holder-weeks with a positive computed total and no payment at all."""
    paid_keys = ledger.select("week_start", payee_name(F.col("partner")).alias("partner")).distinct()
    earned = history.filter(F.col("total_boost") > 0).select(
        "week_start", "partner", F.col("total_boost").alias("computed")
    )
    return earned.join(paid_keys, ["week_start", "partner"], "left_anti")


def payout_statement(backtest: DataFrame) -> DataFrame:
    """Per payee: weeks, computed and paid totals and the amount outstanding."""
    g = backtest.groupBy("partner").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.coalesce(F.sum("computed"), F.lit(0.0)).alias("computed_total"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid_total"),
    )
    return g.withColumn("outstanding", F.col("computed_total") - F.col("paid_total"))


def week_over_week(history: DataFrame) -> DataFrame:
    """Each holder's weekly total and mean balance against the week before."""
    w = Window.partitionBy("partner").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    consecutive = prev_week == F.date_sub(F.col("week_start"), 7)
    prev_total = F.when(consecutive, F.lag("total_boost").over(w))
    prev_bal = F.when(consecutive, F.lag("avg_balance").over(w))
    out = history.select(
        "week_start",
        "partner",
        "total_boost",
        prev_total.alias("prev_total_boost"),
        "avg_balance",
        prev_bal.alias("_prev_bal"),
    )
    change = F.col("total_boost") - F.col("prev_total_boost")
    return out.select(
        "week_start",
        "partner",
        "total_boost",
        "prev_total_boost",
        change.alias("change"),
        pct(change, F.col("prev_total_boost")).alias("change_pct"),
        "avg_balance",
        (F.col("avg_balance") - F.col("_prev_bal")).alias("balance_change"),
    )


def payout_release(
    history: DataFrame, ledger: DataFrame, accruals: DataFrame, sampling: DataFrame, drift: DataFrame,
    sampling_limit: float = 2.0, drift_amount: float = 0.05, drift_share: float = 0.02,
) -> DataFrame:
    """What each holder is still owed per week, and why a payout is held back.

    A payout is held for the first reason that applies:

    * ``missing hours``: an hour of the week has no balance or no rate;
    * ``drift``: on a day of the week the replayed balance was off its snapshot by
      more than ``drift_amount`` and more than ``drift_share`` of it;
    * ``volatile``: sampling at hour starts moved the accrual by more than
      ``sampling_limit`` percent.

    ``accruals`` are the hourly rows (holder, hr, boost_hour), ``sampling`` has
    week_start, partner, boost_diff_pct, and ``drift`` partner, day, snapshot,
    diff.  What is unknown in the last two holds nothing back.

    Columns: week_start, partner, computed, paid, due (below 0 if overpaid),
    hours_missing, sampling_diff_pct, held_for (NULL if released).
    """
    key = ["week_start", "partner"]
    missing = accruals.groupBy(week_start(F.col("hr")).alias("week_start"), F.col("holder").alias("partner")).agg(
        F.count_if(F.col("boost_hour").isNull()).alias("hours_missing")
    )
    off = F.abs(F.col("diff"))
    drifted = drift.filter((off > drift_amount) & (off > drift_share * F.abs(F.col("snapshot")))).select(
        week_start(F.col("day")).alias("week_start"), "partner", F.lit(True).alias("drifted")
    )
    joined = (
        history.select(*key, F.col("total_boost").alias("computed"))
        .join(clean_ledger(ledger).select(*key, "paid"), key, "left")
        .join(missing, key, "left")
        .join(sampling.select(*key, F.round("boost_diff_pct", 4).alias("sampling_diff_pct")), key, "left")
        .join(drifted.distinct(), key, "left")
    )
    paid = F.coalesce("paid", F.lit(0.0))
    reason = (
        F.when(F.col("hours_missing") > 0, "missing hours")
        .when(F.col("drifted"), "drift")
        .when(F.abs(F.col("sampling_diff_pct")) > sampling_limit, "volatile")
    )
    return joined.select(
        *key, "computed", paid.alias("paid"), money(F.col("computed") - paid).alias("due"),
        F.coalesce("hours_missing", F.lit(0)).alias("hours_missing"), "sampling_diff_pct", reason.alias("held_for"),
    )
