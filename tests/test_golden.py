"""The payout reports on a hand-built ledger whose totals were worked out by hand.

Past week 2024-01-08..14, current week from 2024-01-15 with 53 completed
hours at 2024-01-17 05:30.  The 5% rate is in force when the window opens, a
2% change on 01-10 08:00 is superseded the same day, and a 10% change at
14:30 first applies at 15:00.
"""

from __future__ import annotations

import datetime as dt

import pytest

from accrualkit.operators import rates
from accrualkit.plans.payout import LiveWeekReport, PayoutHistory
from tests import scenario as sc

EXPECTED_LIVE = {
    "residual": (2128571.43, 3407.53, 0.00, 3407.53, 2403773.58, 1454.34, 0.00, 1454.34, 53),
    "alpha": (1092261.90, 1706.62, 1680.00, 3386.62, 1100000.00, 665.53, 530.00, 1195.53, 53),
    "beta": (579166.67, 914.95, 0.00, 914.95, 600000.00, 363.01, 0.00, 363.01, 53),
    "gamma": (0.00, 0.00, 0.00, 0.00, 96226.42, 58.22, 0.00, 58.22, 53),
}
LIVE_COLUMNS = [
    "past_week_avg_balance", "past_week_boost", "past_week_bonus", "past_week_total",
    "current_week_avg_balance", "current_week_boost_so_far", "current_week_bonus_so_far",
    "current_week_total_so_far", "current_week_hours",
]


def live(spark, **kw):
    t = sc.golden(spark, **kw)
    return LiveWeekReport(t, sc.GOLDEN_AS_OF, sc.GOLDEN_START, token=sc.TOKEN).report().collect()


def test_live_report_golden(spark):
    rows = live(spark)
    assert [r["partner"] for r in rows] == ["residual", "alpha", "beta", "gamma"]
    for r in rows:
        for col, want in zip(LIVE_COLUMNS, EXPECTED_LIVE[r["partner"]]):
            assert r[col] == pytest.approx(want, abs=0.011), (r["partner"], col)


def test_weekly_history_equals_past_week(spark):
    t = sc.golden(spark)
    rows = {r["partner"]: r for r in PayoutHistory(t, sc.GOLDEN_AS_OF, 1, sc.GOLDEN_START, token=sc.TOKEN).report().collect()}
    assert set(rows) == set(EXPECTED_LIVE)
    for p, want in EXPECTED_LIVE.items():
        r = rows[p]
        assert r["week_start"] == dt.date(2024, 1, 8)
        assert r["avg_balance"] == pytest.approx(want[0], abs=0.011)
        assert r["boost"] == pytest.approx(want[1], abs=0.011)
        assert r["bonus"] == pytest.approx(1680.0 if p == "alpha" else 0.0)
        assert r["total_boost"] == pytest.approx(want[1] + (1680.0 if p == "alpha" else 0.0), abs=0.011)


def test_rate_history_golden(spark):
    t = sc.golden(spark)
    rows = rates.rate_history(rates.rate_calls(t.calls), sc.GOLDEN_START).orderBy("effective_date").collect()
    assert [r["effective_date"] for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 10)]
    assert rows[0]["ssr_apy"] == pytest.approx(0.05, abs=1e-8)
    assert rows[1]["ssr_apy"] == pytest.approx(0.10, abs=1e-8)
    assert rows[1]["rate_per_second_ray"] == float(sc.RATE_10)


def _hourly_apy(spark, calls, hour: str):
    t = sc.golden(spark, calls=calls)
    h = PayoutHistory(t, sc.GOLDEN_AS_OF, 1, sc.GOLDEN_START, token=sc.TOKEN)
    return {r["hr"]: r["ssr_apy"] for r in h.hourly_rate.collect()}[dt.datetime.fromisoformat(hour)]


def test_change_on_the_hour_applies_to_that_hour(spark):
    calls = [sc.GOLDEN_CALLS[0], sc.GOLDEN_CALLS[1], ("2024-01-10 14:00:00", sc.RATE_10)]
    assert _hourly_apy(spark, calls, "2024-01-10 14:00:00") == pytest.approx(0.10, abs=1e-8)
    assert _hourly_apy(spark, sc.GOLDEN_CALLS, "2024-01-10 14:00:00") == pytest.approx(0.05, abs=1e-8)
    assert _hourly_apy(spark, sc.GOLDEN_CALLS, "2024-01-10 15:00:00") == pytest.approx(0.10, abs=1e-8)


def test_same_instant_resolves_to_higher_rate(spark):
    calls = [sc.GOLDEN_CALLS[0], ("2024-01-10 14:30:00", sc.RATE_2), ("2024-01-10 14:30:00", sc.RATE_10)]
    assert _hourly_apy(spark, calls, "2024-01-10 16:00:00") == pytest.approx(0.10, abs=1e-8)


def test_no_rate_calls_leaves_boost_null(spark):
    rows = {r["partner"]: r for r in live(spark, calls=[])}
    for p, want in EXPECTED_LIVE.items():
        r = rows[p]
        assert r["past_week_boost"] is None and r["past_week_total"] is None
        assert r["past_week_avg_balance"] == pytest.approx(want[0], abs=0.011)
        assert r["current_week_hours"] == 53


def test_missing_snapshot_day_uses_newest_day_live_and_null_in_history(spark):
    t = sc.golden(spark, skip_days={dt.date(2024, 1, 10)})
    lr = LiveWeekReport(t, sc.GOLDEN_AS_OF, sc.GOLDEN_START, token=sc.TOKEN)
    sup = {r["hr"]: r for r in lr.supply_hourly.collect()}
    r = sup[dt.datetime(2024, 1, 10, 5)]
    assert r["filled"] and r["total_supply"] == pytest.approx(4_200_000.0)
    h = PayoutHistory(t, sc.GOLDEN_AS_OF, 1, sc.GOLDEN_START, token=sc.TOKEN)
    res = {r["hr"]: r["balance"] for r in h.residual_hourly.collect()}
    assert res[dt.datetime(2024, 1, 10, 5)] is None
    assert res[dt.datetime(2024, 1, 11, 5)] is not None


def test_no_snapshots_at_all_drops_residual_and_opens_at_zero(spark):
    t = sc.golden(spark, snapshots=[])
    lr = LiveWeekReport(t, sc.GOLDEN_AS_OF, sc.GOLDEN_START, token=sc.TOKEN)
    rows = {r["partner"]: r for r in lr.report().collect()}
    assert "residual" not in rows
    assert rows["beta"]["current_week_avg_balance"] == pytest.approx(100_000.0)


def test_tracked_above_supply_floors_residual_at_zero(spark):
    opening = {"A": 5_000_000.0, "B": 500_000.0, "X": -4_000_000.0}
    t = sc.golden(spark, opening=opening)
    h = PayoutHistory(t, sc.GOLDEN_AS_OF, 1, sc.GOLDEN_START, token=sc.TOKEN)
    assert all(r["balance"] == 0.0 for r in h.residual_hourly.collect())


def test_overdrawn_partner_goes_negative(spark):
    transfers = sc.GOLDEN_TRANSFERS + [("2024-01-09 11:00:00", "B", "X", 2_000_000.0, sc.TOKEN)]
    t = sc.golden(spark, transfers=transfers)
    h = PayoutHistory(t, sc.GOLDEN_AS_OF, 1, sc.GOLDEN_START, token=sc.TOKEN)
    bal = {(r["holder"], r["hr"]): r["balance"] for r in h.holder_hourly.collect()}
    assert bal[("beta", dt.datetime(2024, 1, 9, 12))] == pytest.approx(-1_400_000.0)


def test_second_address_adds_up_once_per_hour(spark):
    wallets = sc.GOLDEN_WALLETS + [("X", "alpha", None)]
    t = sc.golden(spark, wallets=wallets)
    h = PayoutHistory(t, sc.GOLDEN_AS_OF, 1, sc.GOLDEN_START, token=sc.TOKEN)
    rows = [r for r in h.holder_hourly.collect() if r["holder"] == "alpha"]
    assert len(rows) == 168
    first = [r for r in rows if r["hr"] == dt.datetime(2024, 1, 8)][0]
    assert first["balance"] == pytest.approx(3_000_000.0)


def test_monday_first_hour_has_no_current_window(spark):
    t = sc.golden(spark)
    rows = {r["partner"]: r for r in LiveWeekReport(t, dt.datetime(2024, 1, 15, 0, 20), sc.GOLDEN_START, token=sc.TOKEN).report().collect()}
    for p, want in EXPECTED_LIVE.items():
        r = rows[p]
        assert r["current_week_hours"] == 0
        assert r["current_week_avg_balance"] is None and r["current_week_total_so_far"] is None
        assert r["past_week_avg_balance"] == pytest.approx(want[0], abs=0.011)


def test_bad_call_data_is_dropped_and_wide_words_decode(spark):
    short = sc.call_row("2024-01-05 10:00:00", sc.call_input(sc.RATE_5)[:60], n=90)
    wide = sc.call_row("2024-01-06 10:00:00", sc.call_input(2**255 + 12345), n=91)
    ok = sc.call_row("2024-01-01 12:00:00", sc.call_input(sc.RATE_5), n=92)
    t = sc.tables(spark, [short, wide, ok], [], [], sc.GOLDEN_WALLETS, sc.GOLDEN_BONUSES)
    rows = {r["block_date"]: r["rate_per_second_ray"] for r in rates.rate_calls(t.calls).collect()}
    assert set(rows) == {dt.date(2024, 1, 1), dt.date(2024, 1, 6)}
    assert rows[dt.date(2024, 1, 6)] == pytest.approx(float(2**255), rel=1e-15)
    assert rows[dt.date(2024, 1, 1)] == float(sc.RATE_5)


def test_call_after_as_of_does_not_displace_earlier_call(spark):
    calls = sc.GOLDEN_CALLS + [("2024-01-17 06:00:00", sc.RATE_2)]
    t = sc.golden(spark, calls=calls)
    steps = rates.rate_steps(rates.rate_calls(t.calls), sc.GOLDEN_AS_OF, sc.GOLDEN_START).collect()
    assert {r["effective_date"] for r in steps} == {dt.date(2024, 1, 1), dt.date(2024, 1, 10)}
    calls = sc.GOLDEN_CALLS + [("2024-01-17 01:00:00", sc.RATE_5), ("2024-01-17 06:00:00", sc.RATE_2)]
    t = sc.golden(spark, calls=calls)
    steps = {r["effective_date"]: r for r in rates.rate_steps(rates.rate_calls(t.calls), sc.GOLDEN_AS_OF, sc.GOLDEN_START).collect()}
    assert steps[dt.date(2024, 1, 17)]["rate_per_second_ray"] == float(sc.RATE_5)
