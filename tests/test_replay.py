"""Reports on real and odd tables against the plain replay of the payout method."""

from __future__ import annotations

import pytest

from accrualkit.plans import runs
from tests.compare import KEYS, ROUNDED, compare
from tests.conftest import data_dir
from tests.replay import Replay

REPORTS = [
    "boost_weekly_history",
    "boost_weekly_history_all_changes",
    "boost_weekly_history_reanchored",
    "boost_history_by_address",
    "boost_daily_breakdown",
    "boost_week_over_week",
    "boost_by_rate_step",
    "boost_payout_backtest",
    "backtest_method_comparison",
    "boost_weekly_total_vs_paid",
    "backtest_accuracy_summary",
    "partner_payout_statement",
    "unpaid_partner_weeks",
    "residual_dropped_partner_adjustment",
    "tracked_hourly_total",
    "rate_step_hours",
    "partner_balance_volatility_weekly",
    "sampling_error_weekly",
    "intra_hour_balance_swing",
    "current_week_boost_stream",
    "hour_start_parking",
    "payout_release",
    "partner_depositor_payouts",
    "rate_change_payout_impact",
    "current_week_projection",
]


@pytest.fixture(scope="module")
def replays():
    return {f: Replay(data_dir(f)) for f in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_replay(spark, replays, folder, name):
    expected = getattr(replays[folder], name)
    expected = expected() if callable(expected) else expected
    got = [r.asDict() for r in getattr(runs, name)(spark, data_dir(folder)).collect()]
    problems = compare(got, expected, KEYS[name], absolute=0.011 if name in ROUNDED else 1e-5)
    assert expected and not problems, "\n".join(problems[:20])
