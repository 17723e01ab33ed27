"""Payouts split over depositors, and the origin of deposits, on small hand-made ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from accrualkit.functions.timeutil import HOUR
from accrualkit.operators.depositors import depositor_payouts, deposits
from accrualkit.operators.migration import migration_weekly
from accrualkit.sources.tables import BALANCE_SNAPSHOTS_SCHEMA, TOKEN_TRANSFERS_SCHEMA
from tests import scenario as sc

MONDAY = dt.datetime(2024, 1, 8)
DAY = dt.date(2024, 1, 7)


@pytest.fixture(scope="module")
def partners(spark):
    return spark.createDataFrame([("alpha", "A"), ("alpha", "A2"), ("beta", "B")], "holder string, address string")


def transfers(spark, moves):
    rows = [sc.transfer_row(t, a, b, x, n=i) for i, (t, a, b, x) in enumerate(moves)]
    return spark.createDataFrame(rows * 2, TOKEN_TRANSFERS_SCHEMA)  # each transfer is in the table twice


def split(spark, partners, moves, boosts):
    deposited = deposits(partners, transfers(spark, moves), MONDAY + len(boosts) * HOUR, sc.TOKEN)
    accruals = spark.createDataFrame([("alpha", MONDAY + i * HOUR, b) for i, b in enumerate(boosts)], "holder string, hr timestamp, boost_hour double")
    found = depositor_payouts(deposited, accruals, MONDAY, len(boosts)).collect()
    return {(r.week_start.day, r.depositor): (r.avg_position, r.boost) for r in found}


def test_accrual_follows_positions(spark, partners):
    moves = [
        ("2023-06-01 10:00:00", "x", "A", 300.0),  # long before the first week
        ("2024-01-08 00:00:00", "y", "A2", 100.0),  # at the hour start, so inside it
        ("2024-01-08 05:00:01", "A", "x", 300.0),  # x is out from 06:00 on
        ("2024-01-09 00:00:00", "A", "A2", 50.0),  # between wallets of one partner
        ("2024-01-09 00:00:00", None, "A", 50.0),
        ("2024-01-09 00:00:00", "B", "A", 50.0),
        ("2024-01-15 00:00:00", "A2", "y", 500.0),  # y took out more than it brought
        ("2024-01-15 02:00:00", "y", "A", 400.0),  # and is back at nothing
    ]
    found = split(spark, partners, moves, [1.0] * 336)
    assert found.keys() == {(8, "x"), (8, "y"), (15, None)}
    assert found[8, "x"] == pytest.approx((300 * 6 / 168, 6 * 0.75))
    assert found[8, "y"] == pytest.approx((100, 6 * 0.25 + 162))
    assert found[15, None] == (None, 168)


def test_hours_without_a_rate_are_unknown_and_not_zero(spark, partners):
    moves = [("2024-01-01 00:00:00", "x", "A", 5.0)]
    found = split(spark, partners, moves, [None] * 168 + [None] * 167 + [2.0])
    assert found == {(8, "x"): (5, None), (15, "x"): (5, pytest.approx(2))}
    assert split(spark, partners, [], [None] * 168) == {(8, None): (None, None)}


def test_a_tiny_position_early_in_the_week_leaves_later_hours_exact(spark, partners):
    moves = [("2024-01-01 00:00:00", "x", "A", 0.000001), ("2024-01-08 00:30:00", "y", "A", 3_000_000_000.0)]
    found = split(spark, partners, moves, [1000.0] * 168)
    assert found[8, "y"][1] == pytest.approx(167_000, rel=1e-12)


def origins(spark, partners, moves, opening=()):
    rows = [(DAY, a, f"{a}-{i}", "mint", sc.TOKEN, Decimal(x * 1_000_000), float(x)) for i, (a, x) in enumerate(opening)]
    snapshots = spark.createDataFrame(rows * 2, BALANCE_SNAPSHOTS_SCHEMA)
    found = migration_weekly(partners, transfers(spark, moves), snapshots, DAY, sc.TOKEN).collect()
    return {(r.week_start.day, r.from_partner, r.to_partner): r.amount_raw / 1_000_000 for r in found}


def test_units_leave_in_the_order_they_came(spark, partners):
    moves = [
        ("2024-01-08 01:00:00", "A", "w", 30.0),
        ("2024-01-08 02:00:00", "z", "w", 20.0),
        ("2024-01-08 03:00:00", "B", "w", 10.0),
        ("2024-01-08 03:30:00", "w", "w", 99.0),
        ("2024-01-08 04:00:00", "w", "B", 15.0),  # 10 held at the start, 5 from alpha
        ("2024-01-09 04:00:00", "w", "z", 5.0),  # 5 from alpha
        ("2024-01-16 04:00:00", "w", "A", 45.0),  # 20 from alpha, 20 from z, 5 from beta
    ]
    assert origins(spark, partners, moves, [("w", 4), ("w", 6)]) == {
        (8, None, "beta"): 10, (8, "alpha", "beta"): 5, (15, None, "alpha"): 20, (15, "alpha", "alpha"): 20, (15, "beta", "alpha"): 5,
    }


def test_units_sent_before_they_came_are_from_nowhere(spark, partners):
    moves = [("2024-01-08 01:00:00", "w", "B", 10.0), ("2024-01-08 02:00:00", "A", "w", 10.0), ("2024-01-08 03:00:00", "w", "B", 7.0)]
    assert origins(spark, partners, moves) == {(8, None, "beta"): 17}
    assert origins(spark, partners, []) == {}


def test_a_busy_wallet_over_many_spans(spark, partners):
    there_and_back = [(str(MONDAY + i * dt.timedelta(minutes=1)), *(("A", "w") if i % 2 == 0 else ("w", "B")), 3.0) for i in range(600)]
    rows = [(*r[:3], r[3] * 10_000, *r[4:]) for r in (sc.transfer_row(*m, n=i) for i, m in enumerate(there_and_back))]
    table = spark.createDataFrame(rows, TOKEN_TRANSFERS_SCHEMA)
    found = migration_weekly(partners, table, spark.createDataFrame([], BALANCE_SNAPSHOTS_SCHEMA), DAY, sc.TOKEN).collect()
    assert [(r.from_partner, r.to_partner, r.amount_raw) for r in found] == [("alpha", "beta", 900_000_000)]
