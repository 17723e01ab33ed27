"""Physical plans keep the work JVM-side, pruned and free of pairwise joins."""

from __future__ import annotations

import inspect
import re

import pytest

from accrualkit.plans import runs
from tests.conftest import data_dir

REPORTS = [
    "boost_weekly_history",
    "boost_current_and_past_week",
    "partner_hourly_balance",
    "all_holder_weekly_accrual",
    "exact_twap_weekly",
    "partner_top_counterparties",
    "top_holders_daily",
    "snapshot_transfer_reconciliation",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairwise_join(spark, name):
    plan = plan_of(getattr(runs, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_transfer_scan_prunes_columns_and_pushes_filters(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_of(runs.partner_signed_flows(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "token_transfers" in line]
    assert scans
    for s in scans:
        assert "PushedFilters: [" in s and "EqualTo(token_symbol,USDS)" in s
        assert "GreaterThanOrEqual(block_date," in s
        assert "token_mint_address" not in s.split("ReadSchema:")[1]


def _tree(plan: str) -> list[tuple[int, str]]:
    """(depth, operator text) per line of a physical plan tree."""
    out = []
    for line in plan.splitlines():
        m = re.match(r"^((?:[ |]|:(?!- ))*)(?:\+- |:- )?(.*)$", line)
        text = m.group(2)
        if text:
            depth = len(line) - len(text)
            out.append((depth, re.sub(r"^\*\(\d+\) ", "", text)))
    return out


def _paths_to_scans(nodes: list[tuple[int, str]], i: int) -> list[list[str]]:
    """Operator paths from node ``i`` down to each fact-table scan beneath it."""
    depth = nodes[i][0]
    paths, stack = [], [(depth, [nodes[i][1]])]
    for d, text in nodes[i + 1:]:
        if d <= depth:
            break
        while stack and stack[-1][0] >= d:
            stack.pop()
        path = stack[-1][1] + [text] if stack else [text]
        stack.append((d, path))
        if text.startswith("FileScan parquet") and any(t in text for t in ("token_transfers", "balance_snapshots")):
            paths.append(path)
    return paths


HOT_KEY_EXCHANGES = ("Exchange hashpartitioning(holder#", "Exchange SinglePartition")
REDUCERS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit")


# Reports that write a table or run a stream before returning are left out:
# building their plan would run the job.
WRITERS = {
    "transfer_ingest", "snapshot_ingest_merge", "payout_ledger_clean", "rate_call_extract",
    "token_account_directory", "hourly_balance_store", "transfer_stream_ingest",
    "live_partner_balance_stream", "current_week_boost_stream", "large_transfer_alert_stream",
    "hourly_volume_stream", "daily_supply_stream", "rate_change_alert_stream",
    "snapshot_gap_backfill", "owner_balance_timeline", "boost_history_store", "payout_release",
}
BATCH_REPORTS = sorted(
    name
    for name, fn in vars(runs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == runs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "root"]
    and name not in WRITERS
)


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_fact_rows_are_reduced_before_a_hot_key_or_single_task(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(runs, name)(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    nodes = _tree(plan)
    for i, (_, text) in enumerate(nodes):
        if not text.startswith(HOT_KEY_EXCHANGES):
            continue
        if text.startswith("Exchange hashpartitioning("):
            keys = text.split("(", 1)[1].split(")")[0].rsplit(",", 1)[0]
            if "," in keys:
                continue
        for path in _paths_to_scans(nodes, i):
            assert any(p.startswith(REDUCERS) for p in path[1:]), " <- ".join(p[:40] for p in path)


def _violations(plan: str) -> int:
    nodes = _tree(plan)
    bad = 0
    for i, (_, text) in enumerate(nodes):
        if text.startswith(HOT_KEY_EXCHANGES):
            for path in _paths_to_scans(nodes, i):
                bad += not any(p.startswith(REDUCERS) for p in path[1:])
    return bad


def test_checker_flags_a_running_sum_over_raw_transfers(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from accrualkit.operators.dims import partner_map
    from accrualkit.sources.tables import load_tables

    t = load_tables(spark, data_dir("sf0.01"))
    m = partner_map(t.wallets)
    raw = t.transfers.join(m, t.transfers["to_owner"] == m["address"])
    w = Window.partitionBy("holder").orderBy("block_time")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(raw.select("holder", F.sum("amount").over(w).alias("b")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert _violations(plan) > 0
