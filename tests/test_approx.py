"""Approximate reports stay within their stated error bounds of brute-force answers."""

from __future__ import annotations

import math

import pytest

from accrualkit.plans import runs
from tests.compare import duck_rows, duck_tables
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]

XFER = """SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time,
          block_date, from_owner, to_owner, amount FROM token_transfers WHERE token_symbol = 'USDS'"""


@pytest.fixture(scope="module")
def duck():
    return {f: duck_tables(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_owners_within_five_percent(spark, duck, folder):
    exact = {r["d"]: r["n"] for r in duck_rows(duck[folder], f"""
        WITH x AS ({XFER}) SELECT block_date AS d, COUNT(DISTINCT o) AS n FROM (
          SELECT block_date, from_owner AS o FROM x UNION ALL SELECT block_date, to_owner FROM x) GROUP BY 1""")}
    got = {r["block_date"]: r["active_owners"] for r in runs.approx_daily_active_owners(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, d


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_active_owners_within_five_percent(spark, duck, folder):
    exact = {r["w"]: r["n"] for r in duck_rows(duck[folder], f"""
        WITH x AS ({XFER}) SELECT CAST(date_trunc('week', block_time) AS DATE) AS w, COUNT(DISTINCT o) AS n FROM (
          SELECT block_time, from_owner AS o FROM x UNION ALL SELECT block_time, to_owner FROM x) GROUP BY 1""")}
    got = {r["week_start"]: r["active_owners"] for r in runs.approx_weekly_active_owners(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact) and len(got) == 15
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.05 * n, w


def _rank_ok(sorted_values: list[float], value: float, q: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if abs(v - value) <= 1e-9 * max(1.0, abs(v))]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_transfer_amount_quantiles_within_rank_error(spark, duck, folder):
    per_day: dict = {}
    for r in duck_rows(duck[folder], f"WITH x AS ({XFER}) SELECT block_date, amount FROM x"):
        per_day.setdefault(r["block_date"], []).append(r["amount"])
    got = runs.approx_transfer_amount_quantiles(spark, data_dir(folder)).collect()
    assert {r["block_date"] for r in got} == set(per_day)
    for r in got:
        vals = sorted(per_day[r["block_date"]])
        assert r["n"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q), (r["block_date"], col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_owner_balance_quantiles_within_rank_error(spark, duck, folder):
    per_day: dict = {}
    for r in duck_rows(duck[folder], """
        SELECT day, address, SUM(balance) AS b FROM (SELECT DISTINCT day, address, token_account, balance
        FROM balance_snapshots WHERE token_symbol = 'USDS') GROUP BY ALL HAVING SUM(balance) > 0"""):
        per_day.setdefault(r["day"], []).append(r["b"])
    got = runs.approx_owner_balance_quantiles(spark, data_dir(folder)).collect()
    assert {r["day"] for r in got} == set(per_day)
    for r in got:
        vals = sorted(per_day[r["day"]])
        assert r["holders"] == len(vals)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q), (r["day"], col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_senders_membership_and_volume_bounds(spark, duck, folder):
    x = f"WITH x AS ({XFER}) "
    vol = {r["w"]: r["v"] for r in duck_rows(duck[folder], x + "SELECT CAST(date_trunc('week', block_time) AS DATE) AS w, SUM(amount) AS v FROM x GROUP BY 1")}
    sent: dict = {}
    for r in duck_rows(duck[folder], x + """SELECT CAST(date_trunc('week', block_time) AS DATE) AS w, from_owner AS o, SUM(amount) AS v
                                            FROM x WHERE from_owner IS NOT NULL GROUP BY ALL"""):
        sent.setdefault(r["w"], {})[r["o"]] = r["v"]
    got: dict = {}
    for r in runs.approx_top_senders_weekly(spark, data_dir(folder)).collect():
        got.setdefault(r["week_start"], {})[r["from_owner"]] = r["est_volume"]
    for w, owners in sent.items():
        ranked = sorted(owners.values(), reverse=True)
        v20 = ranked[19] if len(ranked) >= 20 else 0.0
        slack = 0.002 * vol[w]
        returned = got.get(w, {})
        assert len(returned) <= 20
        for o, est in returned.items():
            assert abs(est - owners[o]) <= 0.001 * vol[w]
            assert owners[o] >= v20 - slack
        for o, v in owners.items():
            if v > v20 + slack:
                assert o in returned, (w, o)
