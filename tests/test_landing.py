"""Streams over both table layouts, late transfers in the balance store, and loads without a marker."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accrualkit.operators import activity
from accrualkit.plans import runs
from accrualkit.plans.ingest import HourlyBalanceStore, append_new_transfers, read_transfer_table
from accrualkit.session import shared_dir
from accrualkit.sources.tables import load_tables
from tests.conftest import data_dir

STREAMS = [
    "transfer_stream_ingest", "live_partner_balance_stream", "current_week_boost_stream", "large_transfer_alert_stream",
    "hourly_volume_stream", "daily_supply_stream", "rate_change_alert_stream",
]
TABLES = [
    "token_transfers", "balance_snapshots", "contract_calls", "partner_wallets", "partner_bonuses", "payout_ledger",
]


@pytest.fixture(scope="module")
def as_folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        rows.repartition(2).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rounded(rows):
    return sorted(str([round(v, 2) if isinstance(v, float) else v for v in r]) for r in rows)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_folders_like_single_files(spark, as_folders, name):
    run = getattr(runs, name)
    assert rounded(run(spark, as_folders).collect()) == rounded(run(spark, data_dir("sf0.001")).collect()) != []


def test_balance_store_takes_in_late_transfers(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.001"))
    wallets = [r[0] for r in t.wallets.select("lookup_address").collect()]
    inside = F.col("block_date").between(dt.date(2026, 1, 1), dt.date(2026, 1, 2)) & F.col("from_owner").isin(wallets)
    early = t.transfers.filter(~F.coalesce(inside, F.lit(False)))
    assert early.count() < t.transfers.count()
    first, through = dt.date(2025, 12, 29), dt.date(2026, 1, 5)

    def store(name, transfers):
        return HourlyBalanceStore(spark, f"{tmp_path}/{name}", transfers, t.snapshots, t.wallets, first)

    store("a", early).extend(through)
    assert store("a", t.transfers).extend(through) == 5
    assert store("a", t.transfers).extend(through) == 0
    store("b", t.transfers).extend(through)
    assert rounded(store("a", t.transfers).read().collect()) == rounded(store("b", t.transfers).read().collect())


def test_repeated_load_without_marker_adds_nothing(spark, tmp_path):
    transfers = load_tables(spark, data_dir("sf0.001")).transfers
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            append_new_transfers(transfers, f"{tmp_path}/t", f"{tmp_path}/q")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not (tmp_path / "t" / "_SUCCESS").exists()
    table = read_transfer_table(spark, f"{tmp_path}/t")
    assert table.count() == table.distinct().count() == transfers.distinct().count()
    assert all(len(list(month.glob("*.parquet"))) <= 2 for month in (tmp_path / "t").glob("block_month=*"))


def test_copies_that_swap_a_null_are_not_identical(spark):
    columns = load_tables(spark, data_dir("sf0.001")).transfers
    row = columns.filter("from_owner is not null and to_owner is not null").limit(1)
    other = row.withColumn("from_owner", F.lit(None).cast("string")).withColumn("to_owner", F.lit("a"))
    swapped = row.withColumn("from_owner", F.lit("a")).withColumn("to_owner", F.lit(None).cast("string"))
    found = activity.duplicate_transfer_report(other.unionAll(swapped)).collect()
    assert [r.identical for r in found] == [False]


def test_work_folder_is_refused_on_a_cluster():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
