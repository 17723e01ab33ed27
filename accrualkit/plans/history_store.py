"""Weekly payouts kept as a table that takes in new and late transfers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrualkit.config import RATE_START_DATE, RESIDUAL, TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import (
    DAY,
    HOUR,
    WEEK,
    as_date,
    as_utc,
    ceil_hour,
    hour_spine,
    monday_of,
    ts_lit,
    week_start,
)
from accrualkit.operators import ledger, payouts, rates, supply
from accrualkit.operators.dims import holders_of, partner_map
from accrualkit.plans.tables_io import LOAD_COLUMN, has_data, load_sequence, newest_version

WEEK_KEY = ["week_start", "partner"]
PAYOUT_COLUMNS = ["avg_balance", "boost", "bonus", "total_boost"]


class PayoutHistoryStore:
    """The payout of every complete week and holder since ``first_week``, a Monday.

    Three tables lie under ``path``:

    * ``flows``: each partner's balance changes by distinct transfers, by month;
    * ``weeks``: payouts and each partner's balance at the week's last hour
      start, in versions of which the newest counts;
    * ``applied``: the loads whose flows are in the weeks.

    A load adds the transfers that ``flows`` lacks, reading only the months that
    occur in it.  The weeks from the first changed hour on are then computed
    again, from the balance at the end of the week before, so older months
    are not read.  Only rows that come out different are written.  The result
    therefore doesn't depend on how transfers are spread over loads.  A load
    that stops half-way is completed by the next one, and nothing counts twice.

    The wallets of a store stay the same.  After a snapshot day or rate call
    that landed late, call :meth:`restate` with the week it falls into.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        snapshots: DataFrame,
        calls: DataFrame,
        wallets: DataFrame,
        bonuses: DataFrame,
        first_week: dt.date,
        token: str = TOKEN,
        start_date: dt.date = RATE_START_DATE,
    ) -> None:
        self.spark = spark
        self.path = path
        self.snapshots = snapshots
        self.calls = calls
        self.bonuses = bonuses
        self.first_week = monday_of(as_date(first_week))
        self.token = token
        self.start_date = start_date
        self.holder_map = partner_map(wallets)

    def read(self) -> DataFrame:
        """The current history: week_start, partner, avg_balance, boost, bonus, total_boost."""
        return self._weeks().select(*WEEK_KEY, *PAYOUT_COLUMNS)

    def _weeks(self) -> DataFrame:
        return newest_version(self.spark.read.parquet(f"{self.path}/weeks"), WEEK_KEY)

    def load(self, transfers: DataFrame, as_of: dt.datetime | str | None = None) -> None:
        """Take in transfers, and bring all weeks complete at ``as_of`` (default: now) up to date."""
        self._add_flows(transfers)
        self.restate(as_of)

    def _add_flows(self, transfers: DataFrame) -> None:
        """Append the partners' balance changes that are not in the table yet."""
        key = ["holder", *TRANSFER_KEY]
        month = F.trunc(F.to_date("block_time"), "month")
        flows = ledger.signed_flows(self.holder_map, transfers, as_utc(self.first_week), None, self.token)
        flows = flows.withColumn("month", month)
        if has_data(self.spark, f"{self.path}/flows"):
            # There are few months; naming them prunes the folders that are read.
            months = [r[0] for r in flows.select("month").distinct().collect()]
            stored = self.spark.read.parquet(f"{self.path}/flows").filter(F.col("month").isin(months))
            same = [flows[k].eqNullSafe(stored[k]) for k in key]
            flows = flows.join(stored, same, "left_anti")
        rows = flows.withColumn(LOAD_COLUMN, F.lit(load_sequence())).hint("rebalance", "month")
        rows.write.mode("append").partitionBy("month").parquet(f"{self.path}/flows")

    def _first_change(self) -> tuple[dt.date | None, int | None]:
        """The week of the first hour changed by loads that are not in the weeks, and the last of these loads."""
        if not has_data(self.spark, f"{self.path}/flows"):
            return None, None
        done = 0
        if has_data(self.spark, f"{self.path}/applied"):
            done = self.spark.read.parquet(f"{self.path}/applied").agg(F.max(LOAD_COLUMN)).first()[0]
        new = self.spark.read.parquet(f"{self.path}/flows").filter(F.col(LOAD_COLUMN) > done)
        return tuple(new.agg(F.min(week_start(ceil_hour(F.col("block_time")))), F.max(LOAD_COLUMN)).first())

    def restate(self, as_of: dt.datetime | str | None = None, from_week: dt.date | None = None) -> None:
        """Compute the weeks that new flows change, those not yet stored, and all from ``from_week`` on."""
        last_week = monday_of(as_utc(as_of).date()) - WEEK
        changed, load = self._first_change()
        stored = self._weeks().persist() if has_data(self.spark, f"{self.path}/weeks") else None
        next_week = stored.agg(F.max("week_start")).first()[0] + WEEK if stored else self.first_week
        first = max(min(w for w in (changed, from_week, next_week) if w is not None), self.first_week)
        # Later weeks are already stored if an earlier moment is asked for; they change as well.
        last_week = max(last_week, next_week - WEEK)
        if first <= last_week:
            weeks = self._payouts(first, last_week, stored)
            if stored:
                same = [weeks[c].eqNullSafe(stored[c]) for c in weeks.columns]
                weeks = weeks.join(stored, same, "left_anti")
            rows = weeks.withColumn(LOAD_COLUMN, F.lit(load_sequence()))
            rows.coalesce(1).write.mode("append").parquet(f"{self.path}/weeks")
        if load is not None:
            done = self.spark.createDataFrame([(load,)], f"{LOAD_COLUMN} long")
            done.coalesce(1).write.mode("append").parquet(f"{self.path}/applied")
        if stored:
            stored.unpersist()

    def _openings(self, first: dt.date, stored: DataFrame | None) -> DataFrame:
        """Each partner's balance before the first hour start of the week ``first``."""
        holders = holders_of(self.holder_map)
        if first == self.first_week:
            return ledger.opening_balance(self.holder_map, holders, self.snapshots, first - DAY, self.token)
        before = stored.filter(F.col("week_start") == F.lit(first - WEEK))
        closing = before.select(F.col("partner").alias("holder"), F.col("closing").alias("opening"))
        return holders.join(closing, "holder")

    def _payouts(self, first: dt.date, last: dt.date, stored: DataFrame | None) -> DataFrame:
        """Payouts and closing balances of the weeks ``first`` to ``last``."""
        start, end = as_utc(first), as_utc(last) + WEEK
        hours = int((end - start) / HOUR)
        spine = hour_spine(self.spark, start, hours)
        # What moved within the hour before the start counts from the start on.
        flows = self.spark.read.parquet(f"{self.path}/flows").filter(
            (F.col("month") >= F.lit((start - HOUR).date().replace(day=1))) & (F.col("block_time") > ts_lit(start - HOUR))
        )
        residual = self.spark.createDataFrame([(RESIDUAL, 0.0)], "holder string, opening double")
        openings = self._openings(first, stored).unionByName(residual)
        partners = ledger.hourly_balance(openings, flows, start, hours)
        daily = supply.daily_supply(self.snapshots, self.token, first, (end - DAY).date())
        balances = supply.with_residual(partners, supply.hourly_supply(spine, daily), RESIDUAL)
        calls = rates.rate_calls(self.calls, start_date=self.start_date, as_of=end)
        hourly_rate = rates.hourly_rate(spine, rates.rate_steps(calls, end, self.start_date))
        accrual = payouts.hourly_accrual(balances, hourly_rate)
        report = payouts.with_flat_bonus(payouts.weekly_rollup(accrual), self.bonuses)
        closing = balances.groupBy(week_start(F.col("hr")).alias("week_start"), F.col("holder").alias("partner")).agg(
            F.max_by("balance", "hr").alias("closing")
        )
        return report.join(closing, WEEK_KEY).select(*WEEK_KEY, *PAYOUT_COLUMNS, "closing")
