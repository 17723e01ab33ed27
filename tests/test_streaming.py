"""Streaming jobs survive stops and restarts and end equal to the batch reports.

The transfer table is cut, in landing order, into several files that reach
the landing folder in two waves with a stop in between; a third run with
nothing new must change nothing.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accrualkit.config import TRANSFER_KEY
from accrualkit.operators.dims import partner_map
from accrualkit.operators.ledger import opening_balance
from accrualkit.plans import runs
from accrualkit.plans.ingest import read_transfer_table
from accrualkit.sources.tables import TOKEN_TRANSFERS_SCHEMA, load_tables
from accrualkit.streaming import jobs
from accrualkit.streaming.sinks import landing_stream
from tests.compare import same_rows
from tests.conftest import data_dir

FOLDER = "sf0.01"


def _split(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        paths.append(os.path.join(dest, f"part-{i:03d}.parquet"))
        pq.write_table(table.slice(lo, hi - lo), paths[-1])
    return paths


def _landing_waves(scratch: str, parts: int = 6) -> tuple[str, list[str]]:
    staged = os.path.join(scratch, "staged")
    files = _split(os.path.join(data_dir(FOLDER), "token_transfers.parquet"), staged, parts)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return landing, files


def _arrive(files: list[str], landing: str) -> None:
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def test_transfer_stream_ingest_restarts_without_loss_or_repeats(spark, scratch_dir):
    landing, files = _landing_waves(scratch_dir)
    table, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("table", "quarantine", "ckpt"))
    _arrive(files[:2], landing)
    jobs.ingest_transfer_stream(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), table, quarantine, ckpt)
    first = read_transfer_table(spark, table).count()
    _arrive(files[2:], landing)
    jobs.ingest_transfer_stream(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), table, quarantine, ckpt)
    jobs.ingest_transfer_stream(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), table, quarantine, ckpt)
    got = read_transfer_table(spark, table)
    batch = runs.transfer_ingest(spark, data_dir(FOLDER))
    assert 0 < first < got.count()
    assert got.count() == got.dropDuplicates(list(TRANSFER_KEY)).count()
    assert same_rows(got, batch)


def test_partner_balance_stream_restarts_to_batch_result(spark, scratch_dir):
    landing, files = _landing_waves(scratch_dir, parts=5)
    t = load_tables(spark, data_dir(FOLDER))
    pmap = partner_map(t.wallets)
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    _arrive(files[:3], landing)
    jobs.track_partner_balances(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), pmap, log, ckpt)
    _arrive(files[3:], landing)
    jobs.track_partner_balances(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), pmap, log, ckpt)
    jobs.track_partner_balances(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), pmap, log, ckpt)
    openings = opening_balance(pmap, pmap.select("holder").distinct(), t.snapshots, runs.STORE_FIRST_DAY.replace(day=28, month=12))
    got = {r["partner"]: r for r in jobs.partner_balances(spark, log, openings).collect()}
    want = {r["partner"]: r for r in runs.live_partner_balance_stream(spark, data_dir(FOLDER)).collect()}
    assert set(got) == set(want)
    for p in want:
        assert got[p]["balance"] == pytest.approx(want[p]["balance"], rel=1e-9, abs=1e-6)
        assert got[p]["transfers"] == want[p]["transfers"]
        assert got[p]["last_block_time"] == want[p]["last_block_time"]


def test_hourly_volume_stream_counts_late_rows_once(spark, scratch_dir):
    landing, files = _landing_waves(scratch_dir, parts=4)
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    for f in files:
        _arrive([f], landing)
        jobs.track_hourly_volume(landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), log, ckpt)
    got = jobs.hourly_volume(spark, log)
    t = load_tables(spark, data_dir(FOLDER)).transfers.dropDuplicates(list(TRANSFER_KEY))
    want = t.groupBy("token_symbol", F.date_trunc("hour", "block_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count(F.when(F.col("from_owner").isNull(), 1)).alias("mints"),
        F.count(F.when(F.col("to_owner").isNull(), 1)).alias("burns"),
    )
    cols = ["token_symbol", "hour", "transfers", "mints", "burns"]
    g = sorted((tuple(r) for r in got.select(*cols).collect()), key=repr)
    w = sorted((tuple(r) for r in want.select(*cols).collect()), key=repr)
    assert g == w and len(g) > 0


def test_large_transfer_alerts_are_raised_once_across_restarts(spark, scratch_dir):
    landing, files = _landing_waves(scratch_dir, parts=4)
    t = load_tables(spark, data_dir(FOLDER))
    pmap = partner_map(t.wallets)
    out, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt")
    for wave in (files[:1], files[1:3], files[3:], []):
        _arrive(wave, landing)
        jobs.alert_large_transfers(
            landing_stream(spark, landing, TOKEN_TRANSFERS_SCHEMA), pmap, runs.LARGE_TRANSFER, out, ckpt
        )
    got = spark.read.parquet(out)
    want = runs.large_transfer_alert_stream(spark, data_dir(FOLDER))
    assert got.count() == got.select(*TRANSFER_KEY).distinct().count()
    assert same_rows(got.select(*want.columns), want)


def test_rate_change_alerts_are_raised_once_across_restarts(spark, scratch_dir):
    from accrualkit.sources.tables import CONTRACT_CALLS_SCHEMA

    staged = os.path.join(scratch_dir, "staged")
    files = _split(os.path.join(data_dir(FOLDER), "contract_calls.parquet"), staged, 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt")
    for wave in (files[:1], files[1:], []):
        _arrive(wave, landing)
        jobs.alert_rate_changes(landing_stream(spark, landing, CONTRACT_CALLS_SCHEMA), out, ckpt)
    got = jobs.rate_change_alerts(spark, out)
    want = runs.rate_change_alert_stream(spark, data_dir(FOLDER))
    assert got.count() == got.select("tx_hash", "trace_address").distinct().count() > 0
    assert same_rows(got, want)


def test_daily_supply_stream_updates_days_that_land_late_or_again(spark, scratch_dir):
    from accrualkit.sources.tables import BALANCE_SNAPSHOTS_SCHEMA

    staged = os.path.join(scratch_dir, "staged")
    files = _split(os.path.join(data_dir(FOLDER), "balance_snapshots.parquet"), staged, 5)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    supply_log, holders_log, ckpt = (os.path.join(scratch_dir, n) for n in ("supply", "holders", "ckpt"))
    # Late parts first, then earlier ones, and one part landing a second time under a new name.
    waves = [[files[4], files[2]], [files[0]], [files[1], files[3]]]
    for i, wave in enumerate(waves):
        _arrive(wave, landing)
        if i == 2:
            os.link(files[2], os.path.join(landing, "part-again.parquet"))
        jobs.track_daily_supply(landing_stream(spark, landing, BALANCE_SNAPSHOTS_SCHEMA), supply_log, holders_log, ckpt)
    got = jobs.daily_supply_view(spark, supply_log, holders_log)
    want = runs.daily_supply(spark, data_dir(FOLDER))
    g = {r["day"]: (r["total_supply"], r["holders"]) for r in got.collect()}
    w = {r["day"]: (r["total_supply"], r["holders"]) for r in want.collect()}
    assert set(g) == set(w)
    for d in w:
        assert g[d][0] == pytest.approx(w[d][0], rel=1e-9) and g[d][1] == w[d][1], d
