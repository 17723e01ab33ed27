"""Rebuilt days, balance periods and funding chains on small hand-made ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accrualkit.functions.numeric import exact_sum
from accrualkit.operators.funding import first_fundings, funding_origins
from accrualkit.operators.gaps import rebuilt_snapshots, snapshot_gaps
from accrualkit.operators.timeline import balance_changes, balance_periods, balances_at
from accrualkit.sources.tables import BALANCE_SNAPSHOTS_SCHEMA, TOKEN_TRANSFERS_SCHEMA
from tests import scenario as sc

D = dt.date
MOVES = [
    ("2024-01-02 10:00:00", "A", "B", 30.0),
    ("2024-01-03 10:00:00", None, "C", 5.0),
    ("2024-01-03 10:00:00", "A", "A", 7.0),
    ("2024-01-03 11:00:00", "A", "B", 1.0),
    ("2024-01-03 11:00:00", "B", "A", 1.0),
    ("2024-01-04 09:00:00", "B", "A", 10.0),
    ("2024-01-04 09:30:00", "B", "D", 50.0),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [sc.transfer_row(t, a, b, x, n=i) for i, (t, a, b, x) in enumerate(MOVES)]
    snapshots = sc.snapshot_rows(rows, {"A": 100.0}, D(2024, 1, 1), D(2024, 1, 5))
    table = lambda rows: spark.createDataFrame(rows, BALANCE_SNAPSHOTS_SCHEMA)
    # Each transfer is in the table twice.
    return spark.createDataFrame(rows + rows, TOKEN_TRANSFERS_SCHEMA), snapshots, table


def test_days_missing_in_a_row_are_rebuilt_from_the_last_landed_one(ledger):
    transfers, rows, table = ledger
    missing = {D(2024, 1, 3), D(2024, 1, 4)}
    landed = table([r for r in rows if r[0] not in missing] * 2)
    gaps = snapshot_gaps(landed, D(2024, 1, 1), D(2024, 1, 5))
    assert gaps == [(D(2024, 1, 3), D(2024, 1, 2)), (D(2024, 1, 4), D(2024, 1, 2))]
    rebuilt = {(r.day, r.address): (r.token_account, r.balance_raw) for r in rebuilt_snapshots(landed, transfers, gaps).collect()}
    assert rebuilt == {(r[0], r[1]): (r[2], r[5]) for r in rows if r[0] in missing}


def test_no_gap_and_no_day_before_it(ledger, spark):
    transfers, rows, table = ledger
    assert snapshot_gaps(table(rows), D(2024, 1, 1), D(2024, 1, 5)) == []
    assert snapshot_gaps(table(rows[-1:]), D(2024, 1, 1), D(2024, 1, 4)) == []
    assert rebuilt_snapshots(table(rows), transfers, []).count() == 0


def test_periods_follow_each_other_and_differ(ledger):
    transfers, rows, table = ledger
    first = dt.datetime(2024, 1, 2)
    periods = balance_periods(balance_changes(table(rows), transfers, first, sc.TOKEN), first)
    found: dict[str, list] = {}
    for r in periods.orderBy("address", "valid_from").collect():
        found.setdefault(r.address, []).append((r.valid_from, r.valid_to, int(r.balance_raw) / 1e6))
    at = dt.datetime.fromisoformat
    start = at("2024-01-02")
    assert found == {
        "A": [(start, at("2024-01-02 10:00"), 100), (at("2024-01-02 10:00"), at("2024-01-04 09:00"), 70), (at("2024-01-04 09:00"), None, 80)],
        "B": [(start, at("2024-01-02 10:00"), 0), (at("2024-01-02 10:00"), at("2024-01-04 09:00"), 30),
              (at("2024-01-04 09:00"), at("2024-01-04 09:30"), 20), (at("2024-01-04 09:30"), None, -30)],
        "C": [(start, at("2024-01-03 10:00"), 0), (at("2024-01-03 10:00"), None, 5)],
        "D": [(start, at("2024-01-04 09:30"), 0), (at("2024-01-04 09:30"), None, 50)],
    }
    then = {r.address: r.balance_raw for r in balances_at(periods, at("2024-01-04 09:00")).collect()}
    assert then == {"A": Decimal(80_000_000), "B": Decimal(20_000_000), "C": Decimal(5_000_000), "D": 0}


def test_funding_chain_of_a_thousand_steps(spark):
    start = dt.datetime(2024, 1, 1)
    chain = [sc.transfer_row(str(start + dt.timedelta(minutes=i)), f"w{i}", f"w{i + 1}", 1.0, n=i) for i in range(1000)]
    # Later or empty transfers change nothing, and two wallets that fund each other end the chain.
    later = [("2024-03-01 00:00:00", "x", "w5", 9.0), ("2023-01-01 00:00:00", "x", "w7", 0.0), ("2024-02-01 00:00:00", "p", "q", 1.0), ("2024-02-01 00:00:00", "q", "p", 1.0)]
    # One wallet seeds very many others.
    seeded = [("2024-02-02 00:00:00", "w1000", f"s{i}", 1.0) for i in range(3000)]
    rows = chain + [sc.transfer_row(t, a, b, x, n=2000 + i) for i, (t, a, b, x) in enumerate(later + seeded)]
    transfers = spark.createDataFrame(rows, TOKEN_TRANSFERS_SCHEMA)
    found = {r.address: (r.origin, r.steps) for r in funding_origins(first_fundings(transfers, sc.TOKEN)).collect()}
    assert found.pop("p") == ("q", 1) and found.pop("q") == ("p", 1)
    assert found == {f"w{i}": ("w0", i) for i in range(1, 1001)} | {f"s{i}": ("w0", 1001) for i in range(3000)}


def test_exact_sum_does_not_depend_on_the_order(spark):
    amounts = [0.1, 0.2, 0.3, 1e9 + 0.000001, -1e9, 12_345.678901] * 50
    rows = spark.createDataFrame([(a,) for a in amounts], "a double")
    sums = {rows.repartition(n).agg(exact_sum(F.col("a"))).first()[0] for n in (1, 3, 7)}
    assert sums == {(12_346.278902 * 50)}
