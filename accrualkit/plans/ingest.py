"""Batch ingest jobs that maintain tables: transfers, snapshots, payouts,
the rate change log, the token account directory and the hourly balance store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import DAY, HOUR, as_date, ts_lit
from accrualkit.operators import ledger
from accrualkit.operators.dims import holders_of, partner_map
from accrualkit.plans.tables_io import LOAD_COLUMN, distinct_together, has_data, load_sequence, newest_version
from accrualkit.sources.tables import BALANCE_SNAPSHOTS_SCHEMA, TOKEN_TRANSFERS_SCHEMA

KEY = list(TRANSFER_KEY)
TRANSFER_COLUMNS = [f.name for f in TOKEN_TRANSFERS_SCHEMA.fields]
SNAPSHOT_COLUMNS = [f.name for f in BALANCE_SNAPSHOTS_SCHEMA.fields]


# -- transfers ----------------------------------------------------------------

def transfer_checks() -> list[tuple[str, Column]]:
    """Validity checks of a transfer row, in order; each column is true on failure.

    A NULL outcome (a missing value) counts as a failure of that check.
    """
    implied = F.col("amount_raw").cast("double") / F.lit(1e6)

    def failed(ok: Column) -> Column:
        return ~F.coalesce(ok, F.lit(False))

    return [
        ("block_date_mismatch", failed(F.col("block_date") == F.to_date("block_time"))),
        ("block_month_mismatch", failed(F.col("block_month") == F.trunc(F.to_date("block_time"), "month"))),
        ("negative_amount", failed(F.col("amount_raw") >= 0)),
        ("amount_mismatch", failed(F.abs(F.col("amount") - implied) <= F.lit(1e-9) * F.abs(implied))),
        ("from_owner_account_mismatch", failed(F.col("from_owner").isNull() == F.col("from_token_account").isNull())),
        ("to_owner_account_mismatch", failed(F.col("to_owner").isNull() == F.col("to_token_account").isNull())),
        ("no_owner", failed(F.col("from_owner").isNotNull() | F.col("to_owner").isNotNull())),
    ]


def with_reject_reason(transfers: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failed check, NULL for a valid row."""
    reason = None
    for name, bad in transfer_checks():
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return transfers.withColumn("reject_reason", reason)


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    """NULL-safe equality of the transfer key (and month, for partition pruning)."""
    cond = left["block_month"].eqNullSafe(right["block_month"])
    for k in KEY:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def append_new_transfers(batch: DataFrame, table: str, quarantine: str) -> None:
    """Validate ``batch`` and append the transfers ``table`` does not hold yet.

    Valid rows are reduced to one per transfer key and anti-joined against
    the table on the key plus ``block_month``, of which only the months in
    the batch are read; invalid rows go to ``quarantine`` with their reason.
    Replaying a batch that was already appended adds nothing, which makes
    the load idempotent and safe to rerun after a failure.
    """
    spark = batch.sparkSession
    checked = with_reject_reason(batch.select(*TRANSFER_COLUMNS))
    valid = checked.filter(F.col("reject_reason").isNull()).select(*TRANSFER_COLUMNS)
    bad = checked.filter(F.col("reject_reason").isNotNull()).distinct()
    if has_data(spark, table):
        # A valid row's month follows from its time, so there are few of them.
        months = [r[0] for r in valid.select("block_month").distinct().collect()]
        existing = spark.read.schema(TOKEN_TRANSFERS_SCHEMA).parquet(table).select("block_month", *KEY)
        existing = existing.filter(F.col("block_month").isin(months))
        valid = valid.join(existing, _key_match(valid, existing), "left_anti")
    if has_data(spark, quarantine):
        q_old = spark.read.parquet(quarantine).select("block_month", *KEY)
        bad = bad.join(q_old, _key_match(bad, q_old), "left_anti")
    # Rows sharing a transfer key are exact copies, so removing repeated
    # rows keeps one row per transfer (a hash aggregation).
    valid = distinct_together(valid, "block_month", *KEY)
    valid.write.mode("append").partitionBy("block_month").parquet(table)
    bad.write.mode("append").parquet(quarantine)


def read_transfer_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean transfer table, columns in their declared order."""
    return spark.read.schema(TOKEN_TRANSFERS_SCHEMA).parquet(table).select(*TRANSFER_COLUMNS)


# -- snapshots ----------------------------------------------------------------

SNAPSHOT_KEY = ["day", "token_account"]


def upsert_snapshots(batch: DataFrame, table: str, quarantine: str, seq: int | None = None) -> None:
    """Upsert snapshot rows into ``table`` keyed by (day, token_account).

    Rows missing a key field or the balance are quarantined.  The new
    version of each key is appended under a larger load sequence number and
    wins on read, so a day that lands late or lands again replaces the
    earlier rows of the same keys; days not in the batch are untouched.
    """
    seq = load_sequence() if seq is None else seq
    rows = batch.select(*SNAPSHOT_COLUMNS)
    ok = F.col("day").isNotNull() & F.col("address").isNotNull() & F.col("token_account").isNotNull() & F.col(
        "balance"
    ).isNotNull()
    rows.filter(~ok).withColumn(LOAD_COLUMN, F.lit(seq)).write.mode("append").parquet(quarantine)
    (
        distinct_together(rows.filter(ok), *SNAPSHOT_KEY)
        .withColumn(LOAD_COLUMN, F.lit(seq))
        .write.mode("append")
        .partitionBy("day")
        .parquet(table)
    )


def read_snapshot_table(
    spark: SparkSession, table: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Current snapshot table: the newest version of every (day, token_account).

    Day bounds prune the day partitions before versions are resolved, so a
    reader of a few days does not shuffle the whole table.
    """
    schema = T.StructType(BALANCE_SNAPSHOTS_SCHEMA.fields + [T.StructField(LOAD_COLUMN, T.LongType())])
    df = spark.read.schema(schema).parquet(table)
    if first_day is not None:
        df = df.filter(F.col("day") >= F.lit(as_date(first_day)))
    if last_day is not None:
        df = df.filter(F.col("day") <= F.lit(as_date(last_day)))
    return newest_version(df, SNAPSHOT_KEY).select(*SNAPSHOT_COLUMNS)


def compact_snapshot_table(spark: SparkSession, table: str, new_table: str, seq: int | None = None) -> DataFrame:
    """Write the current snapshot table, one version per key, to ``new_table``.

    Merge-on-read tables grow with every upsert; compaction resolves them once
    into a fresh folder (the old one is left as it is, for readers still on
    it) that later upserts can continue, and returns the compacted table.
    """
    current = read_snapshot_table(spark, table)
    seq = load_sequence() if seq is None else seq
    current.withColumn(LOAD_COLUMN, F.lit(seq)).write.mode("errorifexists").partitionBy("day").parquet(new_table)
    return read_snapshot_table(spark, new_table)


# -- hourly balance store -----------------------------------------------------

class HourlyBalanceStore:
    """A table of every partner's balance at each hour start, grown day by day.

    Hours run from ``first_hour``; the balance opens from the snapshot of
    ``opening_day`` and adds the signed flows of distinct transfers at or
    before each hour start.  Each call to :meth:`extend` appends whole days
    in one job, continuing from the last stored hour's balances, so a stop
    between calls loses nothing and a restart resumes at the next day.  If
    transfers of stored days have landed since, it restarts at the first of
    these days, so the table never depends on when rows landed.  A
    rerun from a day appends newer versions of that day and the days after
    it, which replace the older ones on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transfers: DataFrame,
        snapshots: DataFrame,
        wallets: DataFrame,
        first_day: dt.date,
        token: str = TOKEN,
    ) -> None:
        self.spark = spark
        self.path = path
        self.transfers = transfers
        self.snapshots = snapshots
        self.first_day = as_date(first_day)
        self.opening_day = self.first_day - dt.timedelta(days=1)
        self.token = token
        self.wallets = wallets
        self.holder_map = partner_map(wallets)

    def _raw(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """The current table: partner, hr, balance (newest version per hour)."""
        if not has_data(self.spark, self.path):
            return self.spark.createDataFrame([], "partner string, hr timestamp, balance double")
        cur = newest_version(self._raw().select("partner", "hr", "balance", LOAD_COLUMN), ["partner", "hr"])
        return cur.select("partner", "hr", "balance")

    def compact(self, new_path: str) -> "HourlyBalanceStore":
        """Write the current balances, one version per hour, to ``new_path`` and
        return a store over it (the old folder is left as it is)."""
        seq = load_sequence()
        (
            self.read()
            .select("partner", "hr", "balance", F.lit(seq).alias(LOAD_COLUMN), F.to_date("hr").alias("day"))
            .write.mode("errorifexists")
            .partitionBy("day")
            .parquet(new_path)
        )
        return HourlyBalanceStore(
            self.spark, new_path, self.transfers, self.snapshots, self.wallets, self.first_day, self.token
        )

    def last_day(self) -> dt.date | None:
        """The last stored day (a one-value aggregate over the partition column)."""
        if not has_data(self.spark, self.path):
            return None
        return self._raw().agg(F.max("day")).first()[0]

    def _flows_by_day(self, first: dt.date, last: dt.date) -> DataFrame:
        """Number of partner flows of each day."""
        start, end = (dt.datetime(d.year, d.month, d.day) for d in (first, last + DAY))
        flows = ledger.signed_flows(self.holder_map, self.transfers, start, end, self.token)
        return flows.groupBy(F.to_date("block_time").alias("day")).agg(F.count(F.lit(1)).alias("flows"))

    def first_changed_day(self, last: dt.date) -> dt.date | None:
        """The first stored day with other partner flows than when it was stored."""
        if not has_data(self.spark, f"{self.path}_flows"):
            return None
        counted = newest_version(self.spark.read.parquet(f"{self.path}_flows"), ["day"])
        now = self._flows_by_day(self.first_day, last).select("day", F.col("flows").alias("now"))
        both = now.join(counted, "day", "left").filter(F.col("now") != F.coalesce("flows", F.lit(0)))
        return both.agg(F.min("day")).first()[0]

    def extend(self, through_day: dt.date, days: int | None = None, from_day: dt.date | None = None) -> int:
        """Append days after the last stored day (or from ``from_day``) through
        ``through_day``, at most ``days`` of them.  Returns the days written.

        A rerun from ``from_day`` always runs through the last stored day as
        well, since every later day carries balances forward from it.
        """
        through_day = as_date(through_day)
        last = self.last_day()
        if from_day is None and last is not None:
            from_day = self.first_changed_day(last)
        start_day = as_date(from_day) if from_day is not None else (last + DAY if last else self.first_day)
        if start_day < self.first_day:
            start_day = self.first_day
        if from_day is not None and last is not None and last > through_day:
            # Later days were built on the balances being replaced: redo them too.
            through_day = last
        stop_day = through_day if days is None else min(through_day, start_day + dt.timedelta(days=days - 1))
        if from_day is not None and last is not None:
            stop_day = max(stop_day, last)
        if stop_day < start_day:
            return 0
        start = dt.datetime(start_day.year, start_day.month, start_day.day)
        hours = ((stop_day - start_day).days + 1) * 24
        holders = holders_of(self.holder_map)
        if start_day == self.first_day:
            openings = ledger.opening_balance(self.holder_map, holders, self.snapshots, self.opening_day, self.token)
            scan_from = start
        else:
            prev_hr = start - HOUR
            raw = self._raw().filter(
                (F.col("day") == F.lit(prev_hr.date())) & (F.col("hr") == ts_lit(prev_hr))
            )
            stored = newest_version(raw.select("partner", "hr", "balance", LOAD_COLUMN), ["partner", "hr"])
            openings = holders.join(
                stored.select(F.col("partner").alias("holder"), F.col("balance").alias("opening")), "holder", "left"
            ).select("holder", F.coalesce(F.col("opening"), F.lit(0.0)).alias("opening"))
            scan_from = prev_hr
        end = start + hours * HOUR
        flows = ledger.signed_flows(self.holder_map, self.transfers, scan_from, end, self.token)
        out = ledger.hourly_balance(openings, flows, start, hours)
        seq = load_sequence()
        (
            out.select(
                F.col("holder").alias("partner"),
                "hr",
                "balance",
                F.lit(seq).alias(LOAD_COLUMN),
                F.to_date("hr").alias("day"),
            )
            .hint("rebalance", "day")
            .write.mode("append")
            .partitionBy("day")
            .parquet(self.path)
        )
        # Written last: a stop before it makes the next run repeat these days.
        counted = self._flows_by_day(start_day, stop_day).withColumn(LOAD_COLUMN, F.lit(seq))
        counted.write.mode("append").parquet(f"{self.path}_flows")
        return (stop_day - start_day).days + 1


# -- small derived tables -----------------------------------------------------

def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
