"""Lateness by landing order against a plain running maximum over the file."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from accrualkit.operators.audit import late_arrival_report
from accrualkit.sources.tables import load_tables
from tests.conftest import data_dir


def _brute(folder: str) -> dict:
    table = pq.read_table(os.path.join(data_dir(folder), "token_transfers.parquet"), columns=["block_time", "block_date"])
    times = [t.timestamp() for t in table.column("block_time").to_pylist()]
    days = table.column("block_date").to_pylist()
    out: dict = {}
    ahead = None
    for t, d in zip(times, days):
        late = max(0, int(ahead - t)) if ahead is not None else 0
        r = out.setdefault(d, [0, 0, 0, []])
        r[0] += 1
        if late > 0:
            r[1] += 1
            r[3].append(late)
        r[2] = max(r[2], late)
        ahead = t if ahead is None else max(ahead, t)
    return out


@pytest.mark.parametrize("folder,chunk", [("sf0.01", 1_000_000), ("sf0.01", 997), ("odd", 1500)])
def test_lateness_matches_running_maximum(spark, folder, chunk):
    want = _brute(folder)
    got = late_arrival_report(load_tables(spark, data_dir(folder)).transfers, chunk_rows=chunk).collect()
    assert {r["block_date"] for r in got} == set(want)
    for r in got:
        rows, late, mx, lates = want[r["block_date"]]
        assert (r["rows"], r["late_rows"], r["max_lateness_s"]) == (rows, late, mx)
        if lates:
            lates.sort()
            for col, q in (("p50_lateness_s", 0.5), ("p99_lateness_s", 0.99)):
                target = math.ceil(q * len(lates))
                ranks = [i + 1 for i, v in enumerate(lates) if v == r[col]]
                assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * len(lates)), (r["block_date"], col)
        else:
            assert r["p50_lateness_s"] is None
