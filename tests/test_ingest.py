"""Table-maintaining jobs: idempotent loads, quarantine, upserts, resumable store."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from accrualkit.plans.ingest import (
    HourlyBalanceStore,
    compact_snapshot_table,
    append_new_transfers,
    read_snapshot_table,
    read_transfer_table,
    upsert_snapshots,
)
from accrualkit.sources.tables import TOKEN_TRANSFERS_SCHEMA, load_tables
from tests import scenario as sc
from tests.compare import same_rows
from tests.conftest import data_dir


def test_transfer_ingest_rerun_leaves_table_unchanged(spark, scratch_dir):
    t = load_tables(spark, data_dir("odd"))
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    append_new_transfers(t.transfers, table, quarantine)
    first = read_transfer_table(spark, table).collect()
    append_new_transfers(t.transfers, table, quarantine)
    second = read_transfer_table(spark, table).collect()
    assert len(first) == len(second) > 0
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    assert spark.read.parquet(quarantine).count() == spark.read.parquet(quarantine).dropDuplicates(
        ["tx_id", "outer_instruction_index", "inner_instruction_index", "reject_reason"]
    ).count()


def test_transfer_load_shuffles_valid_rows_once(spark, scratch_dir, monkeypatch):
    plans = []
    parquet = DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    transfers = load_tables(spark, data_dir("odd")).transfers
    append_new_transfers(transfers, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    assert len(re.findall("Exchange |REBALANCE", plans[0])) == 1


def test_invalid_transfers_are_quarantined_with_first_failed_check(spark, scratch_dir):
    # Made-up transfer rows, each broken in one way.
    good = sc.transfer_row("2026-01-05 10:00:00", "S", "R", 5.0, "USDS", n=1)
    wrong_day = good[:5] + (dt.date(2026, 1, 6),) + good[6:]
    neg = sc.transfer_row("2026-01-05 10:00:00", "S", "R", 5.0, "USDS", n=3)
    neg = neg[:14] + (-neg[14], -5.0)
    odd_amount = sc.transfer_row("2026-01-05 10:00:00", "S", "R", 5.0, "USDS", n=4)
    odd_amount = odd_amount[:15] + (5.5,)
    orphan = sc.transfer_row("2026-01-05 10:00:00", "S", "R", 5.0, "USDS", n=5)
    orphan = orphan[:11] + (None,) + orphan[12:]
    nobody = sc.transfer_row("2026-01-05 10:00:00", None, None, 5.0, "USDS", n=6)
    rows = [good, good, wrong_day[:0] + ("tx9999",) + wrong_day[1:], neg, odd_amount, orphan, nobody]
    df = spark.createDataFrame(rows, TOKEN_TRANSFERS_SCHEMA)
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    append_new_transfers(df, table, quarantine)
    assert read_transfer_table(spark, table).count() == 1
    reasons = {r["tx_id"]: r["reject_reason"] for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {
        "tx9999": "block_date_mismatch",
        "tx0003": "negative_amount",
        "tx0004": "amount_mismatch",
        "tx0005": "from_owner_account_mismatch",
        "tx0006": "no_owner",
    }


def test_snapshot_upsert_replaces_days_loaded_again(spark, scratch_dir):
    snaps = load_tables(spark, data_dir("sf0.01")).snapshots
    days = [r["day"] for r in snaps.select("day").distinct().collect()]
    random.Random(7).shuffle(days)
    table, quarantine = os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "q")
    changed = dt.date(2026, 3, 3)
    # First a wrong version of one day, then every day in shuffled order in
    # three loads, with some days landing twice.
    upsert_snapshots(snaps.filter(F.col("day") == changed).withColumn("balance", F.lit(-1.0)), table, quarantine, seq=1)
    for i, chunk in enumerate([days[:40], days[30:80], days[70:]]):
        upsert_snapshots(snaps.filter(F.col("day").isin(chunk)), table, quarantine, seq=10 + i)
    got = read_snapshot_table(spark, table)
    want = snaps.dropDuplicates(["day", "token_account"])
    assert same_rows(got, want)
    few = read_snapshot_table(spark, table, changed, changed)
    assert same_rows(few, want.filter(F.col("day") == changed))
    compacted = compact_snapshot_table(spark, table, os.path.join(scratch_dir, "compacted"))
    assert same_rows(compacted, want)
    assert spark.read.parquet(os.path.join(scratch_dir, "compacted")).select("_load_seq").distinct().count() == 1


def test_hourly_balance_store_day_by_day_with_restart_equals_one_run(spark, scratch_dir):
    root = data_dir("sf0.01")
    t = load_tables(spark, root)
    first, through = dt.date(2025, 12, 29), dt.date(2026, 1, 12)
    one = HourlyBalanceStore(spark, os.path.join(scratch_dir, "one"), t.transfers, t.snapshots, t.wallets, first)
    one.extend(through)
    path = os.path.join(scratch_dir, "daily")
    s1 = HourlyBalanceStore(spark, path, t.transfers, t.snapshots, t.wallets, first)
    assert s1.extend(through, days=1) == 1
    assert s1.extend(through, days=4) == 4
    # A new store object over the same folder stands for a restarted job.
    s2 = HourlyBalanceStore(spark, path, t.transfers, t.snapshots, t.wallets, first)
    assert s2.extend(through) == 10
    assert s2.extend(through) == 0
    assert s2.extend(dt.date(2026, 1, 4), from_day=dt.date(2026, 1, 3)) == 10
    s3 = s2.compact(os.path.join(scratch_dir, "compacted"))
    assert s3.extend(dt.date(2026, 1, 13)) == 1
    a, b = one.read(), s2.read()
    assert b.count() == 7 * 24 * 15
    assert same_rows(s3.read().filter(F.col("hr") < F.lit(dt.datetime(2026, 1, 13, tzinfo=dt.timezone.utc))), b)
    joined = a.join(b.withColumnRenamed("balance", "b2"), ["partner", "hr"], "full")
    bad = joined.filter(F.col("balance").isNull() | F.col("b2").isNull() | (F.abs(F.col("balance") - F.col("b2")) > 1e-6))
    assert bad.count() == 0
