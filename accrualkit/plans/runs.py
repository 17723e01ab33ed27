"""Runs of every report over a folder of source tables.

Each function here takes ``(spark, root)``, where ``root`` is a folder
holding the six source tables as ``<name>.parquet``, and returns the report
as a lazy DataFrame (jobs that maintain a table write it first and return
the written table).  The reports are replayed at a fixed audit moment, the
end of the back-test period of the loaded history; the settings
``accrualkit.history.as_of`` and ``accrualkit.live.as_of`` override it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrualkit.config import RATE_START_DATE, RESIDUAL
from accrualkit.functions.numeric import money, pct
from accrualkit.functions.timeutil import as_utc, day_spine
from accrualkit.operators import (
    activity,
    audit,
    depositors,
    dims,
    funding,
    gaps,
    holdings,
    ledger,
    migration,
    parking,
    payments,
    payouts,
    rates,
    supply,
    timeline,
    timeweighted,
)
from accrualkit.plans import ingest
from accrualkit.plans.history_store import PayoutHistoryStore
from accrualkit.plans.payout import LiveWeekReport, PayoutHistory, residual_without_former, week_to_date_report
from accrualkit.session import ensure_utc, new_output_dir, shared_dir
from accrualkit.sources.scans import transfer_scan
from accrualkit.sources.tables import SCHEMAS, LedgerTables, load_tables, read_table
from accrualkit.streaming import jobs
from accrualkit.plans.tables_io import is_folder
from accrualkit.streaming.sinks import landing_stream

# Audit moments of the back-test: the Monday after its last complete week,
# and a moment inside the last week for the live report.
HISTORY_AS_OF = dt.datetime(2026, 4, 13, 0, 0)
LIVE_AS_OF = dt.datetime(2026, 4, 12, 13, 30)
HISTORY_WEEKS = 12

# First day of the transfer history the hourly balance store and the live
# balance stream cover; both open from the snapshot of the day before.
STORE_FIRST_DAY = dt.date(2025, 12, 29)

# Transfers of at least this amount into or out of a tracked wallet raise an alert.
LARGE_TRANSFER = 250_000.0


def _tables(spark: SparkSession, root: str) -> LedgerTables:
    ensure_utc(spark)
    return load_tables(spark, root)


def history_as_of(spark: SparkSession) -> dt.datetime:
    return as_utc(spark.conf.get("accrualkit.history.as_of", None) or HISTORY_AS_OF)


def live_as_of(spark: SparkSession) -> dt.datetime:
    return as_utc(spark.conf.get("accrualkit.live.as_of", None) or LIVE_AS_OF)


def _history(spark: SparkSession, root: str, **kw) -> PayoutHistory:
    return PayoutHistory(_tables(spark, root), history_as_of(spark), HISTORY_WEEKS, **kw)


def _partners(t: LedgerTables) -> DataFrame:
    return dims.partner_map(t.wallets)


# -- rate history -------------------------------------------------------------

def ssr_rate_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    calls = rates.rate_calls(t.calls, start_date=RATE_START_DATE)
    return rates.rate_history(calls, RATE_START_DATE).orderBy("effective_date")


def rate_steps(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).steps.orderBy("effective_time")


def hourly_rate(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).hourly_rate.orderBy("hr")


def rate_step_hours(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_step_hours(_history(spark, root).hourly_rate).orderBy("effective_time")


def daily_apy_filled(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    days = day_spine(spark, RATE_START_DATE, h.end.date() - dt.timedelta(days=1))
    return rates.daily_apy_filled(days, h.steps).orderBy("day")


def rate_call_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return rates.rate_call_rejects(t.calls).orderBy("block_time", "tx_hash", "trace_address")


# -- balances -----------------------------------------------------------------

def partner_opening_balance(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).openings.withColumnRenamed("holder", "partner").orderBy("partner")


def partner_signed_flows(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).flows.withColumnRenamed("holder", "partner")


def partner_hourly_balance(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return h.holder_hourly.withColumnRenamed("holder", "partner").orderBy("partner", "hr")


def tracked_hourly_total(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).tracked.orderBy("hr")


def residual_hourly_balance(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return h.residual_hourly.select(F.col("holder").alias("partner"), "hr", "balance").orderBy("hr")


def daily_supply(spark: SparkSession, root: str) -> DataFrame:
    return supply.daily_supply(_tables(spark, root).snapshots).orderBy("day")


def latest_supply(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    through = history_as_of(spark).date() - dt.timedelta(days=1)
    return supply.latest_supply(supply.daily_supply(t.snapshots, last_day=through))


def hourly_supply_filled(spark: SparkSession, root: str) -> DataFrame:
    r = LiveWeekReport(_tables(spark, root), live_as_of(spark))
    return r.supply_hourly.orderBy("hr")


def holder_hourly_accrual(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).accrual.withColumnRenamed("holder", "partner").orderBy("partner", "hr")


# -- payout reports -----------------------------------------------------------

def boost_weekly_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).report()


def boost_weekly_history_all_changes(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, every_change=True).report()


def boost_weekly_history_reanchored(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, reanchor=True).report()


def boost_current_and_past_week(spark: SparkSession, root: str) -> DataFrame:
    return LiveWeekReport(_tables(spark, root), live_as_of(spark)).report()


def boost_daily_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return timeweighted.daily_breakdown(_history(spark, root).accrual).orderBy("day", "partner")


def boost_history_by_address(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    h = PayoutHistory(t, history_as_of(spark), HISTORY_WEEKS, residual=None, holder_map=dims.wallet_map(t.wallets))
    owner = t.wallets.select("lookup_address", "partner")
    return (
        h.weekly.select(
            "week_start",
            F.col("holder").alias("lookup_address"),
            money(F.col("avg_balance")).alias("avg_balance"),
            money(F.col("boost")).alias("boost"),
        )
        .join(owner, "lookup_address", "left")
        .select("week_start", "lookup_address", "partner", "avg_balance", "boost")
        .orderBy("week_start", "lookup_address")
    )


def boost_by_rate_step(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return payouts.accrual_by_rate_step(h.accrual, h.hourly_rate).orderBy("effective_time", "partner")


def rate_change_payout_impact(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return payouts.rate_change_impact(h.accrual, h.hourly_rate, h.steps).orderBy("effective_time", "partner")


def residual_dropped_partner_adjustment(spark: SparkSession, root: str) -> DataFrame:
    former = read_table(spark, root, "former_partner_wallets")
    return residual_without_former(_history(spark, root), former).orderBy("week_start")


def current_week_projection(spark: SparkSession, root: str) -> DataFrame:
    r = LiveWeekReport(_tables(spark, root), live_as_of(spark))
    return payouts.week_projection(payouts.window_rollup(r.accrual), r.tables.bonuses).orderBy("partner")


# -- payments and back-test ---------------------------------------------------

def _backtest(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    first = h.start.date()
    last = (h.end - dt.timedelta(days=7)).date()
    return payments.payout_backtest(h.report(), h.tables.ledger, first, last)


def boost_payout_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _backtest(spark, root).orderBy("week_start", "partner")


def boost_weekly_total_vs_paid(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return payments.weekly_total_vs_paid(h.report(), h.tables.ledger).orderBy("week_start")


def backtest_accuracy_summary(spark: SparkSession, root: str) -> DataFrame:
    return payments.accuracy_summary(_backtest(spark, root)).orderBy("partner")


def backtest_method_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The back-test of every payout method; two of them change the residual only.

    ``hourly`` is the method in use, ``exact_balance`` weighs balances by time
    instead of sampling them, ``all_rate_changes`` and ``reanchored`` are the two
    variants of the history, ``rebuilt_days`` takes the supply of days without a
    snapshot from the transfers, ``without_former`` takes out former partners.
    """
    t = _tables(spark, root)
    h = _history(spark, root)
    history = h.report()
    exact = timeweighted.exact_weekly(h.openings, h.flows, h.hourly_rate, h.start, h.weeks)
    bonus = history.select("week_start", "partner", "bonus")

    missing = gaps.snapshot_gaps(t.snapshots, h.start.date(), h.end.date() - dt.timedelta(days=1))
    columns = ["day", "address", "token_account", "token_symbol", "balance"]
    rebuilt = gaps.rebuilt_snapshots(t.snapshots, t.transfers, missing).select(columns)
    complete = replace(t, snapshots=t.snapshots.select(columns).unionByName(rebuilt))
    is_residual = F.col("partner") == F.lit(RESIDUAL)

    former = residual_without_former(h, read_table(spark, root, "former_partner_wallets"))
    former = former.select("week_start", F.lit(RESIDUAL).alias("partner"), "adjusted_boost").join(bonus, ["week_start", "partner"])

    def total(report: DataFrame) -> DataFrame:
        return report.withColumnRenamed("total_boost", "payout")

    return payments.method_comparison(
        payments.payout_backtest(history, t.ledger, h.start.date(), (h.end - dt.timedelta(days=7)).date()),
        {
            "hourly": total(history),
            "exact_balance": exact.withColumnRenamed("holder", "partner")
            .join(bonus, ["week_start", "partner"])
            .withColumn("payout", F.col("exact_boost") + F.col("bonus")),
            "all_rate_changes": total(_history(spark, root, every_change=True).report()),
            "reanchored": total(_history(spark, root, reanchor=True).report()),
            "rebuilt_days": total(PayoutHistory(complete, h.as_of, h.weeks).report().filter(is_residual)),
            "without_former": former.withColumn("payout", F.col("adjusted_boost") + F.col("bonus")),
        },
    ).orderBy("week_start", "partner")


def partner_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    return payments.payout_statement(_backtest(spark, root)).orderBy("partner")


def unpaid_partner_weeks(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return payments.unpaid_weeks(h.report(), h.tables.ledger).orderBy("week_start", "partner")


def boost_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return payments.week_over_week(_history(spark, root).report()).orderBy("partner", "week_start")


# -- balances in depth --------------------------------------------------------

def exact_twap_weekly(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return (
        timeweighted.exact_weekly(h.openings, h.flows, h.hourly_rate, h.start, h.weeks)
        .select("week_start", F.col("holder").alias("partner"), "twap", "exact_boost")
        .orderBy("week_start", "partner")
    )


def _shared_instants(spark: SparkSession, h: PayoutHistory) -> DataFrame:
    """Partner flows per instant, computed once and checkpointed to the shared
    folder: two branches read them, and they are bounded by partners x
    seconds of the window, far smaller than the transfer table they come
    from, so a second scan of the transfers costs more than writing them."""
    shared_dir(spark)
    return ledger.instant_flows(h.flows).checkpoint(eager=True)


def sampling_error_weekly(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    instants = _shared_instants(spark, h)
    balances = ledger.hourly_balance(h.openings, instants, h.start, h.hours_count)
    sampled = payouts.weekly_rollup(payouts.hourly_accrual(balances, h.hourly_rate))
    exact = timeweighted.exact_weekly(h.openings, instants, h.hourly_rate, h.start, h.weeks)
    j = sampled.join(exact, ["week_start", "holder"])
    return j.select(
        "week_start",
        F.col("holder").alias("partner"),
        F.col("avg_balance").alias("sampled_avg"),
        "twap",
        F.col("boost").alias("sampled_boost"),
        "exact_boost",
        pct(F.col("boost") - F.col("exact_boost"), F.col("exact_boost")).alias("boost_diff_pct"),
    ).orderBy("week_start", "partner")


def intra_hour_balance_swing(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    instants = _shared_instants(spark, h)
    balances = ledger.hourly_balance(h.openings, instants, h.start, h.hours_count)
    return timeweighted.intra_hour_swing(balances, instants).orderBy("partner", "hr")


def partner_balance_volatility_weekly(spark: SparkSession, root: str) -> DataFrame:
    return timeweighted.balance_volatility_weekly(_history(spark, root).holder_hourly).orderBy("partner", "week_start")


def partner_eod_balance_vs_snapshot(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    last = (h.end - dt.timedelta(days=1)).date()
    return audit.partner_eod_vs_snapshot(
        h.holder_map, h.holders, h.openings, h.flows, h.tables.snapshots, h.start.date(), last
    ).orderBy("partner", "day")


def all_holder_weekly_accrual(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    t = h.tables
    flows = timeweighted.address_flows(transfer_scan(t.transfers, h.token, h.start, h.end))
    openings = supply.owner_daily_balance(t.snapshots, h.token, h.opening_day, h.opening_day).select(
        F.col("address").alias("holder"), F.col("balance").alias("opening")
    )
    out = timeweighted.sampled_weekly(openings, flows, h.hourly_rate, h.start, h.weeks)
    return out.select("week_start", F.col("holder").alias("address"), "avg_balance", "boost")


# -- transfer activity --------------------------------------------------------

def daily_token_volume(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_token_volume(_tables(spark, root).transfers).orderBy("block_date", "token_symbol")


def mint_burn_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.mint_burn_daily(_tables(spark, root).transfers).orderBy("block_date")


def new_owners_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_owners_daily(_tables(spark, root).transfers).orderBy("block_date")


def approx_daily_active_owners(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_active_owners(_tables(spark, root).transfers, "day").orderBy("block_date")


def approx_weekly_active_owners(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_active_owners(_tables(spark, root).transfers, "week").orderBy("week_start")


def approx_transfer_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_amount_quantiles(_tables(spark, root).transfers).orderBy("block_date")


def approx_top_senders_weekly(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_senders_weekly(_tables(spark, root).transfers).orderBy("week_start", F.desc("est_volume"))


def partner_daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.partner_daily_net_flow(_partners(t), t.transfers).orderBy("partner", "block_date")


def partner_top_counterparties(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.partner_top_counterparties(_partners(t), t.transfers).orderBy("partner", "rank")


def cross_partner_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.cross_partner_transfers(_partners(t), t.transfers).orderBy("block_time", "tx_id")


def duplicate_transfer_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.duplicate_transfer_report(_tables(spark, root).transfers).orderBy("block_time", "tx_id")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_arrival_report(_tables(spark, root).transfers).orderBy("block_date")


# -- holdings -----------------------------------------------------------------

def owner_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    return supply.owner_daily_balance(_tables(spark, root).snapshots)


def top_holders_daily(spark: SparkSession, root: str) -> DataFrame:
    return holdings.top_holders_daily(_tables(spark, root).snapshots).orderBy("day", "rank")


def supply_concentration_daily(spark: SparkSession, root: str) -> DataFrame:
    return holdings.supply_concentration_daily(_tables(spark, root).snapshots).orderBy("day")


def approx_owner_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return holdings.approx_owner_balance_quantiles(_tables(spark, root).snapshots).orderBy("day")


def residual_top_holders_weekly(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    tracked = h.tables.wallets.select(F.col("lookup_address").alias("address"))
    return holdings.residual_top_holders_weekly(h.tables.snapshots, tracked, h.start.date(), h.weeks).orderBy(
        "week_start", "rank"
    )


def partner_share_of_supply_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return holdings.supply_share_daily(t.snapshots, _partners(t), RESIDUAL).orderBy("day", "partner")


def snapshot_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    return holdings.snapshot_day_completeness(_tables(spark, root).snapshots).orderBy("day")


def snapshot_transfer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit.snapshot_transfer_reconciliation(t.snapshots, t.transfers).orderBy("day")


def supply_flow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit.supply_flow_reconciliation(t.snapshots, t.transfers).orderBy("day")


# -- wallets over the whole history ------------------------------------------

def wallet_funding_origin(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    shared_dir(spark)
    partners = t.wallets.select(F.col("lookup_address").alias("origin"), F.col("partner").alias("origin_partner"))
    origins = funding.funding_origins(funding.first_fundings(t.transfers)).join(partners, "origin", "left")
    return origins.select("address", "first_funder", "first_funded_at", "origin", "steps", "origin_partner")


def transfer_balance_context(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return timeline.transfers_in_context(t.snapshots, t.transfers, as_utc(STORE_FIRST_DAY))


def hour_start_parking(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    found = parking.parked_over_hour_starts(h.holder_map, h.tables.transfers, h.hourly_rate, h.start, h.end)
    return found.orderBy("partner", "hr", "wallet")


def partner_depositor_payouts(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root, residual=None)
    deposited = depositors.deposits(h.holder_map, h.tables.transfers, h.end)
    split = depositors.depositor_payouts(deposited, h.accrual, h.start, h.hours_count)
    return split.withColumnRenamed("holder", "partner")


def partner_migration_weekly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    opening_day = STORE_FIRST_DAY - dt.timedelta(days=1)
    weekly = migration.migration_weekly(_partners(t), t.transfers, t.snapshots, opening_day)
    return weekly.orderBy("week_start", "to_partner", "from_partner")


# -- jobs that maintain tables ------------------------------------------------

def payout_release(spark: SparkSession, root: str) -> DataFrame:
    """Released payouts are written as one table, held ones with their reason as another."""
    h = _history(spark, root)
    checked = payments.payout_release(
        h.report(), h.tables.ledger, h.accrual, sampling_error_weekly(spark, root), partner_eod_balance_vs_snapshot(spark, root)
    )
    out = new_output_dir(spark, "payout_release")
    all_rows = ingest.write_table(checked, f"{out}/checked")
    released = ingest.write_table(all_rows.filter(F.col("held_for").isNull()), f"{out}/released")
    held = ingest.write_table(all_rows.filter(F.col("held_for").isNotNull()), f"{out}/held")
    return released.unionByName(held).orderBy("week_start", "partner")


def snapshot_gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    last = history_as_of(spark).date() - dt.timedelta(days=1)
    missing = gaps.snapshot_gaps(t.snapshots, STORE_FIRST_DAY - dt.timedelta(days=1), last)
    rebuilt = gaps.rebuilt_snapshots(t.snapshots, t.transfers, missing)
    return ingest.write_table(rebuilt, f"{new_output_dir(spark, 'snapshot_gap_backfill')}/rebuilt", ["day"])


def owner_balance_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    start = as_utc(STORE_FIRST_DAY)
    periods = timeline.balance_periods(timeline.balance_changes(t.snapshots, t.transfers, start), start)
    return ingest.write_table(periods, f"{new_output_dir(spark, 'owner_balance_timeline')}/periods")


def transfer_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    out = new_output_dir(spark, "transfer_ingest")
    ingest.append_new_transfers(t.transfers, f"{out}/transfers", f"{out}/quarantine")
    return ingest.read_transfer_table(spark, f"{out}/transfers")


def snapshot_ingest_merge(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    out = new_output_dir(spark, "snapshot_ingest_merge")
    ingest.upsert_snapshots(t.snapshots, f"{out}/snapshots", f"{out}/quarantine")
    return ingest.read_snapshot_table(spark, f"{out}/snapshots")


def payout_ledger_clean(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.write_table(payments.clean_ledger(t.ledger), f"{new_output_dir(spark, 'payout_ledger_clean')}/ledger")


def rate_call_extract(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.write_table(rates.rate_calls(t.calls), f"{new_output_dir(spark, 'rate_call_extract')}/rate_calls")


def token_account_directory(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    directory = audit.token_account_directory(t.transfers, t.snapshots)
    return ingest.write_table(directory, f"{new_output_dir(spark, 'token_account_directory')}/accounts")


def hourly_balance_store(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    through = history_as_of(spark).date() - dt.timedelta(days=1)
    path = f"{new_output_dir(spark, 'hourly_balance_store')}/balances"
    store = ingest.HourlyBalanceStore(spark, path, t.transfers, t.snapshots, t.wallets, STORE_FIRST_DAY)
    store.extend(through)
    return store.read()


def boost_history_store(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    path = new_output_dir(spark, "boost_history_store")
    store = PayoutHistoryStore(spark, path, t.snapshots, t.calls, t.wallets, t.bonuses, STORE_FIRST_DAY)
    store.load(t.transfers, history_as_of(spark))
    return store.read().orderBy("week_start", "partner")


# -- streaming jobs -----------------------------------------------------------

def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table's files as a stream, whether it is a folder of files or a single one."""
    path = f"{root}/{table}.parquet"
    if is_folder(spark, path):
        return landing_stream(spark, path, SCHEMAS[table])
    return landing_stream(spark, root, SCHEMAS[table], file_glob=f"{table}.parquet")


def transfer_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    out = new_output_dir(spark, "transfer_stream_ingest")
    stream = _stream(spark, root, "token_transfers")
    jobs.ingest_transfer_stream(stream, f"{out}/transfers", f"{out}/quarantine", f"{out}/_checkpoints")
    return ingest.read_transfer_table(spark, f"{out}/transfers")


def live_partner_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    out = new_output_dir(spark, "live_partner_balance_stream")
    pmap = _partners(t)
    jobs.track_partner_balances(_stream(spark, root, "token_transfers"), pmap, f"{out}/log", f"{out}/_checkpoint")
    openings = ledger.opening_balance(pmap, dims.holders_of(pmap), t.snapshots, STORE_FIRST_DAY - dt.timedelta(days=1))
    return jobs.partner_balances(spark, f"{out}/log", openings).orderBy("partner")


def current_week_boost_stream(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    h = PayoutHistory(t, history_as_of(spark), 1)
    out = new_output_dir(spark, "current_week_boost_stream")
    pmap = _partners(t)
    stream = _stream(spark, root, "token_transfers")
    jobs.track_partner_hourly_flows(stream, pmap, h.start, h.end, f"{out}/log", f"{out}/_checkpoint")
    openings = ledger.opening_balance(pmap, dims.holders_of(pmap), t.snapshots, h.opening_day)
    deltas = jobs.partner_hourly_flows(spark, f"{out}/log")
    balances = ledger.balance_from_deltas(openings, deltas, h.start, h.hours_count)
    return week_to_date_report(balances, h.hourly_rate, t.bonuses).orderBy("partner")


def large_transfer_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    out = new_output_dir(spark, "large_transfer_alert_stream")
    stream = _stream(spark, root, "token_transfers")
    jobs.alert_large_transfers(stream, _partners(t), LARGE_TRANSFER, f"{out}/alerts", f"{out}/_checkpoint")
    return jobs.large_transfer_alerts(spark, f"{out}/alerts").orderBy("block_time", "tx_id")


def hourly_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    out = new_output_dir(spark, "hourly_volume_stream")
    jobs.track_hourly_volume(_stream(spark, root, "token_transfers"), f"{out}/log", f"{out}/_checkpoint")
    return jobs.hourly_volume(spark, f"{out}/log").orderBy("hour", "token_symbol")


def daily_supply_stream(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    out = new_output_dir(spark, "daily_supply_stream")
    stream = _stream(spark, root, "balance_snapshots")
    jobs.track_daily_supply(stream, f"{out}/supply", f"{out}/holders", f"{out}/_checkpoints")
    return jobs.daily_supply_view(spark, f"{out}/supply", f"{out}/holders").orderBy("day")


def rate_change_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    out = new_output_dir(spark, "rate_change_alert_stream")
    jobs.alert_rate_changes(_stream(spark, root, "contract_calls"), f"{out}/alerts", f"{out}/_checkpoint")
    return jobs.rate_change_alerts(spark, f"{out}/alerts")
