"""Comparison of a Spark report with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["token_transfers", "balance_snapshots", "contract_calls", "partner_wallets", "former_partner_wallets", "partner_bonuses", "payout_ledger"]

# Key columns of each report: rows are matched on them before values are compared.
KEYS = {
    "ssr_rate_history": ["effective_date"],
    "rate_call_extract": ["tx_hash", "trace_address"],
    "rate_call_rejects": ["tx_hash", "trace_address"],
    "rate_steps": ["effective_date"],
    "hourly_rate": ["hr"],
    "rate_step_hours": ["effective_time"],
    "daily_apy_filled": ["day"],
    "partner_opening_balance": ["partner"],
    "partner_signed_flows": ["partner", "tx_id", "outer_instruction_index", "inner_instruction_index"],
    "partner_hourly_balance": ["partner", "hr"],
    "tracked_hourly_total": ["hr"],
    "daily_supply": ["day"],
    "owner_daily_balance": ["day", "address"],
    "latest_supply": ["day"],
    "hourly_supply_filled": ["hr"],
    "residual_hourly_balance": ["hr"],
    "holder_hourly_accrual": ["partner", "hr"],
    "boost_weekly_history": ["week_start", "partner"],
    "boost_weekly_history_all_changes": ["week_start", "partner"],
    "boost_weekly_history_reanchored": ["week_start", "partner"],
    "boost_daily_breakdown": ["day", "partner"],
    "partner_balance_volatility_weekly": ["partner", "week_start"],
    "boost_current_and_past_week": ["partner"],
    "payout_ledger_clean": ["week_start", "partner"],
    "backtest_method_comparison": ["week_start", "partner"],
    "boost_payout_backtest": ["week_start", "partner"],
    "backtest_accuracy_summary": ["partner"],
    "partner_payout_statement": ["partner"],
    "boost_weekly_total_vs_paid": ["week_start"],
    "unpaid_partner_weeks": ["week_start", "partner"],
    "boost_week_over_week": ["week_start", "partner"],
    "exact_twap_weekly": ["week_start", "partner"],
    "sampling_error_weekly": ["week_start", "partner"],
    "intra_hour_balance_swing": ["partner", "hr"],
    "partner_eod_balance_vs_snapshot": ["partner", "day"],
    "top_holders_daily": ["day", "rank"],
    "supply_concentration_daily": ["day"],
    "residual_top_holders_weekly": ["week_start", "rank"],
    "snapshot_day_completeness": ["day"],
    "daily_token_volume": ["block_date", "token_symbol"],
    "mint_burn_daily": ["block_date"],
    "new_owners_daily": ["block_date"],
    "partner_daily_net_flow": ["partner", "block_date"],
    "partner_top_counterparties": ["partner", "rank"],
    "cross_partner_transfers": ["tx_id", "outer_instruction_index", "inner_instruction_index"],
    "duplicate_transfer_report": ["tx_id", "outer_instruction_index", "inner_instruction_index"],
    "snapshot_transfer_reconciliation": ["day"],
    "supply_flow_reconciliation": ["day"],
    "all_holder_weekly_accrual": ["week_start", "address"],
    "boost_history_by_address": ["week_start", "lookup_address"],
    "hourly_balance_store": ["partner", "hr"],
    "live_partner_balance_stream": ["partner"],
    "current_week_boost_stream": ["partner"],
    "large_transfer_alert_stream": ["tx_id", "outer_instruction_index", "inner_instruction_index"],
    "hourly_volume_stream": ["token_symbol", "hour"],
    "daily_supply_stream": ["day"],
    "rate_change_alert_stream": ["tx_hash", "trace_address"],
    "transfer_ingest": ["tx_id", "outer_instruction_index", "inner_instruction_index"],
    "transfer_stream_ingest": ["tx_id", "outer_instruction_index", "inner_instruction_index"],
    "snapshot_ingest_merge": ["day", "token_account"],
    "token_account_directory": ["token_account"],
    "boost_by_rate_step": ["effective_time", "partner"],
    "partner_share_of_supply_daily": ["day", "partner"],
    "current_week_projection": ["partner"],
    "rate_change_payout_impact": ["effective_time", "partner"],
    "snapshot_gap_backfill": ["day", "token_account"],
    "owner_balance_timeline": ["address", "valid_from"],
    "wallet_funding_origin": ["address"],
    "transfer_balance_context": ["tx_id", "outer_instruction_index", "inner_instruction_index"],
    "hour_start_parking": ["partner", "hr", "wallet"],
    "payout_release": ["week_start", "partner"],
    "partner_depositor_payouts": ["week_start", "partner", "depositor"],
    "partner_migration_weekly": ["week_start", "from_partner", "to_partner"],
    "residual_dropped_partner_adjustment": ["week_start"],
}

# Reports whose money columns are rounded to cents: a tie may round either way.
ROUNDED = {
    "boost_weekly_history", "boost_weekly_history_all_changes", "boost_weekly_history_reanchored",
    "boost_current_and_past_week", "boost_history_by_address", "current_week_boost_stream",
    "current_week_projection",
}


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    return v


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= max(absolute, rel * max(abs(a), abs(b)))
    return a == b


def compare(spark_rows: list[dict], duck_rows: list[dict], keys: list[str], rel: float = 1e-7, absolute: float = 1e-6) -> list[str]:
    """Differences between two row sets matched on ``keys`` (empty when equal)."""
    problems: list[str] = []

    def index(rows):
        out = {}
        for r in rows:
            r = {k: _norm(v) for k, v in r.items()}
            out.setdefault(tuple(r[k] for k in keys), []).append(r)
        return out

    s, d = index(spark_rows), index(duck_rows)
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    for k in sorted(set(s) | set(d), key=repr):
        if k not in s:
            problems.append(f"missing in spark: {k}")
            continue
        if k not in d:
            problems.append(f"extra in spark: {k}")
            continue
        a, b = s[k][0], d[k][0]
        for col in a:
            if col not in b:
                problems.append(f"column {col} not in the DuckDB result")
                continue
            if not _close(a[col], b[col], rel, absolute):
                problems.append(f"{k} {col}: {a[col]!r} != {b[col]!r}")
        if len(problems) > 20:
            break
    return problems


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def same_rows(a, b) -> bool:
    """Whether two DataFrames hold the same multiset of rows (collected)."""
    ra = sorted((tuple(r) for r in a.collect()), key=repr)
    rb = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=repr)
    return ra == rb
