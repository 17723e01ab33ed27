"""The stored payout history equals a full run, however the transfers are spread over loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accrualkit.plans.history_store import PayoutHistoryStore
from accrualkit.plans.payout import PayoutHistory
from accrualkit.plans.runs import HISTORY_AS_OF, STORE_FIRST_DAY
from accrualkit.plans.tables_io import LOAD_COLUMN
from accrualkit.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def full(tables):
    return rows(PayoutHistory(tables, HISTORY_AS_OF, 15).report())


def rows(history):
    return {(r.week_start, r.partner): tuple(r)[2:] for r in history.collect()}


def store_at(spark, t, path):
    return PayoutHistoryStore(spark, path, t.snapshots, t.calls, t.wallets, t.bonuses, STORE_FIRST_DAY)


def test_loads_in_any_order_give_the_full_history(spark, tables, full, scratch_dir):
    store = store_at(spark, tables, scratch_dir)
    t = tables.transfers
    part = F.pmod(F.xxhash64("tx_id"), F.lit(3))
    store.load(t.filter((part == 0) | (F.col("block_date") < "2026-01-20")), "2026-03-04")
    assert len(store.read().select("week_start").distinct().collect()) == 9
    store.load(t.filter((part == 2) | (F.col("block_date") < "2026-01-20")), HISTORY_AS_OF)
    store.load(t.filter(part != 2), "2026-02-01")
    assert rows(store.read()) == full


def test_late_transfer_restates_later_weeks_only(spark, tables, full, scratch_dir):
    store = store_at(spark, tables, scratch_dir)
    wallet = tables.wallets.filter("partner = 'lumen_main'").first().lookup_address
    late = (F.col("to_owner") == wallet) & (F.col("block_date") == "2026-03-18") & (F.col("token_symbol") == "USDS") & (F.col("amount") > 1)
    assert tables.transfers.filter(late).count() > 0
    store.load(tables.transfers.filter(~F.coalesce(late, F.lit(False))), HISTORY_AS_OF)
    before = spark.read.parquet(f"{scratch_dir}/weeks").agg(F.max(LOAD_COLUMN)).first()[0]
    store.load(tables.transfers, HISTORY_AS_OF)
    written = spark.read.parquet(f"{scratch_dir}/weeks").filter(F.col(LOAD_COLUMN) > before)
    assert {r[0] for r in written.select("week_start").distinct().collect()} == {dt.date(2026, 3, 16) + dt.timedelta(days=7 * i) for i in range(4)}
    assert rows(store.read()) == full
    # Nothing new: nothing is written.
    store.load(tables.transfers, HISTORY_AS_OF)
    assert spark.read.parquet(f"{scratch_dir}/weeks").count() == 15 * 8 + written.count()


def test_stop_between_the_steps_of_a_load(spark, tables, full, scratch_dir):
    store = store_at(spark, tables, scratch_dir)
    store.load(tables.transfers.filter("block_date < '2026-02-10'"), HISTORY_AS_OF)
    store._add_flows(tables.transfers.filter("block_date < '2026-03-10'"))
    store_at(spark, tables, scratch_dir).load(tables.transfers, HISTORY_AS_OF)
    assert rows(store.read()) == full
