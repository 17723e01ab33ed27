"""The payout method end to end: weekly history and the live week report.

Both reports share one pipeline, written once here:

    calls -> valid rate calls -> last per day -> APY steps -> APY per hour --.
    snapshots -> opening per holder ---.                                      v
    transfers -> signed flows ---------+-> balance per holder-hour -> accrual per hour
    snapshots -> daily supply -> supply per hour - tracked = residual ----^      |
                                                            roll up + bonus = report

Every stage is a lazy DataFrame; a report is one Spark plan.  The fact tables
are only scanned (with pruned columns and pushed filters), equi-joined with
the small wallet map, de-duplicated by hash and aggregated per holder and
hour before anything is ordered, so the work that grows with the data is
map-side combined and evenly hashed, while the ordered passes run over
calendar-sized tables (holders x hours, days, rate steps).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrualkit.config import HOURS_PER_WEEK, RATE_START_DATE, RESIDUAL, TOKEN
from accrualkit.functions.numeric import money
from accrualkit.functions.timeutil import (
    DAY,
    WEEK,
    as_utc,
    ceil_hour,
    floor_hour,
    hour_spine,
    hours_between,
    monday_of,
    ts_lit,
    week_start,
)
from accrualkit.operators import ledger, payouts, rates, supply
from accrualkit.operators.dims import holders_of, partner_map, wallet_map
from accrualkit.sources.tables import LedgerTables


def labelled_hour_spine(
    spark, as_of: dt.datetime, past: str = "past_week", current: str = "current_week_so_far"
) -> DataFrame:
    """The 168 hours of the last complete week labelled ``past``, then this
    week's completed hours (none in the first hour of a Monday) labelled
    ``current``.  Columns: hr, window_label."""
    monday = monday_of(as_of.date())
    current_start = dt.datetime(monday.year, monday.month, monday.day)
    count = HOURS_PER_WEEK + hours_between(current_start, floor_hour(as_of))
    return hour_spine(spark, current_start - WEEK, count).withColumn(
        "window_label",
        F.when(F.col("hr") < ts_lit(current_start), F.lit(past)).otherwise(F.lit(current)),
    )


def _placeholder(spark, name: str) -> DataFrame:
    """A holder with no wallets and an opening of 0, standing for the residual."""
    return spark.createDataFrame([(name, 0.0)], "holder string, opening double")


class PayoutHistory:
    """Weekly payout history over the last ``weeks`` complete Monday-based weeks.

    ``as_of`` defaults to now (UTC); the window ends at the Monday 00:00 of
    ``as_of``'s week.  Partners and bonuses come from ``tables``; a
    different holder map (for instance one holder per wallet) may be given.
    ``every_change`` applies every rate change from the first hour start at
    or after it instead of only each day's last change.  ``reanchor``
    re-opens every week from the snapshot of the day before it.
    """

    def __init__(
        self,
        tables: LedgerTables,
        as_of: dt.datetime | str | None = None,
        weeks: int = 12,
        start_date: dt.date = RATE_START_DATE,
        token: str = TOKEN,
        residual: str | None = RESIDUAL,
        holder_map: DataFrame | None = None,
        every_change: bool = False,
        reanchor: bool = False,
    ) -> None:
        self.tables = tables
        self.spark = tables.transfers.sparkSession
        self.as_of = as_utc(as_of)
        self.weeks = int(weeks)
        self.start_date = start_date
        self.token = token
        self.residual_name = residual
        self.every_change = every_change
        self.reanchor = reanchor
        end_day = monday_of(self.as_of.date())
        self.end = dt.datetime(end_day.year, end_day.month, end_day.day)
        self.start = self.end - self.weeks * WEEK
        self.hours_count = self.weeks * HOURS_PER_WEEK
        self.opening_day = (self.start - DAY).date()
        self._holder_map = holder_map

    # -- calendar and rates -------------------------------------------------
    @cached_property
    def hours(self) -> DataFrame:
        return hour_spine(self.spark, self.start, self.hours_count)

    @cached_property
    def steps(self) -> DataFrame:
        calls = rates.rate_calls(self.tables.calls, start_date=self.start_date, as_of=self.as_of)
        return rates.rate_steps(calls, self.as_of, self.start_date, self.every_change)

    @cached_property
    def hourly_rate(self) -> DataFrame:
        return rates.hourly_rate(self.hours, self.steps)

    # -- holders and balances -----------------------------------------------
    @cached_property
    def holder_map(self) -> DataFrame:
        return self._holder_map if self._holder_map is not None else partner_map(self.tables.wallets)

    @cached_property
    def holders(self) -> DataFrame:
        return holders_of(self.holder_map)

    @cached_property
    def openings(self) -> DataFrame:
        return ledger.opening_balance(self.holder_map, self.holders, self.tables.snapshots, self.opening_day, self.token)

    @cached_property
    def flows(self) -> DataFrame:
        return ledger.signed_flows(self.holder_map, self.tables.transfers, self.start, self.end, self.token)

    @cached_property
    def holder_hourly(self) -> DataFrame:
        return self._replay(with_residual=False)

    def _replay(self, with_residual: bool) -> DataFrame:
        """Hourly balances of the holders, plus a zero placeholder holder for
        the residual when asked."""
        if not self.reanchor:
            openings = self.openings
            if with_residual:
                openings = openings.unionByName(_placeholder(self.spark, self.residual_name))
            return ledger.hourly_balance(openings, self.flows, self.start, self.hours_count)
        opens = ledger.weekly_openings(
            self.holder_map, self.holders, self.tables.snapshots, self.start, self.weeks, self.token
        )
        if with_residual:
            opens = opens.unionByName(
                _placeholder(self.spark, self.residual_name).withColumn("anchor", ts_lit(self.start))
            )
        # A flow counts from its own week's start only: one just before a
        # Monday is already in that Monday's opening snapshot.
        own_week = self.flows.filter(
            week_start(F.col("block_time")) == week_start(ceil_hour(F.col("block_time")))
        )
        return ledger.hourly_balance(opens, own_week, self.start, self.hours_count, anchors="anchor")

    # -- supply and residual ------------------------------------------------
    @cached_property
    def daily_supply(self) -> DataFrame:
        return supply.daily_supply(self.tables.snapshots, self.token, self.opening_day, (self.end - DAY).date())

    @cached_property
    def tracked(self) -> DataFrame:
        return supply.tracked_total(self.holder_hourly)

    @cached_property
    def residual_hourly(self) -> DataFrame:
        name = self.residual_name or RESIDUAL
        if self.residual_name is None:
            return supply.residual_balance(self.supply_hourly, self.tracked, name)
        return self.all_hourly.filter(F.col("holder") == F.lit(name))

    @cached_property
    def all_hourly(self) -> DataFrame:
        """Every holder's hourly balance, the residual included, from one
        replay of the flows (the residual is a holder without wallets whose
        rows are filled in from the supply and a per-hour tracked total)."""
        if self.residual_name is None:
            return self.holder_hourly
        return supply.with_residual(self._replay(with_residual=True), self.supply_hourly, self.residual_name)

    @cached_property
    def supply_hourly(self) -> DataFrame:
        return supply.hourly_supply(self.hours, self.daily_supply)

    # -- accrual and report -------------------------------------------------
    @cached_property
    def accrual(self) -> DataFrame:
        return payouts.hourly_accrual(self.all_hourly, self.hourly_rate)

    @cached_property
    def weekly(self) -> DataFrame:
        """Unrounded weekly roll-up: week_start, holder, avg_balance, boost."""
        return payouts.weekly_rollup(self.accrual)

    def report(self) -> DataFrame:
        """week_start, partner, avg_balance, boost, bonus, total_boost (cents),
        newest week first, then largest total."""
        return payouts.with_flat_bonus(self.weekly, self.tables.bonuses).orderBy(
            F.desc("week_start"), F.desc_nulls_last("total_boost"), F.asc("partner")
        )


class LiveWeekReport:
    """Last complete week and the current week so far, per holder, at ``as_of``.

    The past week is the Monday-to-Sunday week before ``as_of``'s week; the
    current window runs from this Monday 00:00 to the last completed hour.
    Rate calls and transfers after ``as_of`` are ignored, and snapshots after
    ``supply_through`` (default: the day of ``as_of``).  Hours whose day has
    no snapshot use the newest snapshot day's supply.  The weekly bonus is
    prorated by the hours counted.
    """

    PAST = "past_week"
    CURRENT = "current_week_so_far"

    def __init__(
        self,
        tables: LedgerTables,
        as_of: dt.datetime | str | None = None,
        start_date: dt.date = RATE_START_DATE,
        supply_through: dt.date | None = None,
        token: str = TOKEN,
        residual: str = RESIDUAL,
    ) -> None:
        self.tables = tables
        self.spark = tables.transfers.sparkSession
        self.as_of = as_utc(as_of)
        self.start_date = start_date
        self.token = token
        self.residual_name = residual
        monday = monday_of(self.as_of.date())
        self.current_start = dt.datetime(monday.year, monday.month, monday.day)
        self.past_start = self.current_start - WEEK
        self.current_end = floor_hour(self.as_of)
        self.current_hours = hours_between(self.current_start, self.current_end)
        self.hours_count = HOURS_PER_WEEK + self.current_hours
        self.opening_day = (self.past_start - DAY).date()
        self.supply_through = supply_through or self.as_of.date()

    @cached_property
    def hours(self) -> DataFrame:
        return hour_spine(self.spark, self.past_start, self.hours_count)

    @cached_property
    def labelled_hours(self) -> DataFrame:
        return labelled_hour_spine(self.spark, self.as_of)

    @cached_property
    def steps(self) -> DataFrame:
        calls = rates.rate_calls(self.tables.calls, start_date=self.start_date, as_of=self.as_of)
        return rates.rate_steps(calls, self.as_of, self.start_date)

    @cached_property
    def hourly_rate(self) -> DataFrame:
        return rates.hourly_rate(self.hours, self.steps)

    @cached_property
    def holder_map(self) -> DataFrame:
        return partner_map(self.tables.wallets)

    @cached_property
    def holders(self) -> DataFrame:
        return holders_of(self.holder_map)

    def _replay(self, with_residual: bool) -> DataFrame:
        openings = ledger.opening_balance(
            self.holder_map, self.holders, self.tables.snapshots, self.opening_day, self.token
        )
        if with_residual:
            openings = openings.unionByName(_placeholder(self.spark, self.residual_name))
        flows = ledger.signed_flows(
            self.holder_map, self.tables.transfers, self.past_start, self.as_of, self.token, end_inclusive=True
        )
        return ledger.hourly_balance(openings, flows, self.past_start, self.hours_count)

    @cached_property
    def holder_hourly(self) -> DataFrame:
        return self._replay(with_residual=False)

    @cached_property
    def daily_supply(self) -> DataFrame:
        return supply.daily_supply(self.tables.snapshots, self.token, self.opening_day, self.supply_through)

    @cached_property
    def supply_hourly(self) -> DataFrame:
        return supply.hourly_supply_filled(self.hours, self.daily_supply, self.past_start, self.hours_count)

    @cached_property
    def all_hourly(self) -> DataFrame:
        """Partner and residual balances from one replay; hours without any
        supply (no snapshot at all) have no residual row."""
        filled = supply.with_residual(
            self._replay(with_residual=True), self.supply_hourly.select("hr", "total_supply"), self.residual_name
        )
        return filled.filter((F.col("holder") != F.lit(self.residual_name)) | F.col("balance").isNotNull())

    @cached_property
    def accrual(self) -> DataFrame:
        acc = payouts.hourly_accrual(self.all_hourly, self.hourly_rate)
        return acc.join(F.broadcast(self.labelled_hours), "hr")

    def report(self) -> DataFrame:
        windowed = payouts.with_prorated_bonus(payouts.window_rollup(self.accrual), self.tables.bonuses)
        return payouts.window_pivot(windowed, self.PAST, self.CURRENT).orderBy(
            F.desc_nulls_last("past_week_total"), F.asc("partner")
        )


def residual_without_former(history: PayoutHistory, former: DataFrame) -> DataFrame:
    """The residual's weekly payout with and without wallets of former partners.

    While a partner was tracked, its wallets were paid separately, but the
    history knows today's partners only and leaves those balances in the
    residual.  ``former`` (lookup_address, tracked_from, tracked_until) says on
    which days each wallet is taken out; wallets tracked today are ignored.

    Columns: week_start, avg_balance, adjusted_avg_balance, boost,
    adjusted_boost, overcount (boost - adjusted_boost, all in cents).
    """
    periods = former.join(history.tables.wallets, "lookup_address", "left_anti").select(
        "lookup_address", "tracked_from", "tracked_until"
    )
    wallets = PayoutHistory(
        history.tables, history.as_of, history.weeks, history.start_date, history.token, None, wallet_map(periods)
    )
    taken = supply.former_balances(wallets.holder_hourly, periods)
    with_former = history.tracked.unionAll(taken).groupBy("hr").agg(F.sum("tracked_total").alias("tracked_total"))
    balances = supply.residual_balance(history.supply_hourly, history.tracked, "residual").unionByName(
        supply.residual_balance(history.supply_hourly, with_former, "adjusted")
    )
    weekly = payouts.weekly_rollup(payouts.hourly_accrual(balances, history.hourly_rate))

    def of(holder: str, column: str):
        return money(F.max(F.when(F.col("holder") == holder, F.col(column))))

    return weekly.groupBy("week_start").agg(
        of("residual", "avg_balance").alias("avg_balance"),
        of("adjusted", "avg_balance").alias("adjusted_avg_balance"),
        of("residual", "boost").alias("boost"),
        of("adjusted", "boost").alias("adjusted_boost"),
        money(of("residual", "boost") - of("adjusted", "boost")).alias("overcount"),
    )


def week_to_date_report(holder_hourly: DataFrame, hourly_rate: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Per holder over the given hours: hours, mean balance, accrual, prorated
    bonus and total, money rounded to cents (the total after adding)."""
    acc = payouts.hourly_accrual(holder_hourly, hourly_rate).withColumn("window_label", F.lit("week"))
    w = payouts.with_prorated_bonus(payouts.window_rollup(acc), bonuses)
    return w.select(
        F.col("holder").alias("partner"),
        F.col("hours_counted").cast("long").alias("hours"),
        money(F.col("avg_balance")).alias("avg_balance"),
        money(F.col("boost")).alias("boost"),
        money(F.col("bonus")).alias("bonus"),
        money(F.col("boost") + F.col("bonus")).alias("total"),
    )
