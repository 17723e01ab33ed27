"""Closed-form weekly sums equal a dense hour-by-hour replay on made-up ledgers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from accrualkit.operators.timeweighted import exact_weekly, sampled_weekly

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 5)
WEEKS = 2


def _case(spark, seed: int):
    rnd = random.Random(seed)
    holders = ["h1", "h2", "h3"]
    openings = [(h, float(rnd.randrange(0, 1000))) for h in holders]
    flows = []
    for _ in range(60):
        t = START + dt.timedelta(seconds=rnd.randrange(0, WEEKS * 7 * 86400))
        if rnd.random() < 0.2:
            t = t.replace(minute=0, second=0)
        flows.append((rnd.choice(holders), t, float(rnd.randrange(-300, 300))))
    apys = [None if i < 5 and seed % 2 else 0.03 + 0.01 * ((i // 37) % 4) for i in range(WEEKS * 168)]
    hours = [(START + dt.timedelta(hours=i), a) for i, a in enumerate(apys)]
    return openings, flows, hours


def _dense(openings, flows, hours):
    sampled, exact = {}, {}
    for h, opening in openings:
        mine = sorted((t, d) for hh, t, d in flows if hh == h)
        for i, (hr, apy) in enumerate(hours):
            w = (hr - dt.timedelta(days=hr.weekday())).date()
            b = opening + sum(d for t, d in mine if t <= hr)
            s = sampled.setdefault((w, h), [0.0, 0.0, 0])
            s[0] += b
            if apy is not None:
                s[1] += b * apy / 8760
                s[2] += 1
            # exact: integrate second by second over the hour in flow segments
            cuts = [hr] + [t for t, _ in mine if hr < t < hr + dt.timedelta(hours=1)] + [hr + dt.timedelta(hours=1)]
            e = exact.setdefault((w, h), [0.0, 0.0, True])
            for a, z in zip(cuts, cuts[1:]):
                bb = opening + sum(d for t, d in mine if t <= a)
                secs = (z - a).total_seconds()
                e[0] += bb * secs
                if apy is None:
                    e[2] = False
                else:
                    e[1] += bb * secs * apy
    return sampled, exact


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closed_forms_equal_dense_replay(spark, seed):
    openings, flows, hours = _case(spark, seed)
    o = spark.createDataFrame(openings, "holder string, opening double")
    f = spark.createDataFrame([(h, t.replace(tzinfo=UTC), d) for h, t, d in flows], "holder string, block_time timestamp, delta double")
    r = spark.createDataFrame([(t.replace(tzinfo=UTC), a) for t, a in hours], "hr timestamp, ssr_apy double")
    sampled, exact = _dense(openings, flows, hours)
    for row in sampled_weekly(o, f, r, START, WEEKS).collect():
        s = sampled[(row["week_start"], row["holder"])]
        assert row["avg_balance"] == pytest.approx(s[0] / 168, rel=1e-9, abs=1e-9)
        if s[2] == 0:
            assert row["boost"] is None
        else:
            assert row["boost"] == pytest.approx(s[1], rel=1e-9, abs=1e-9)
    for row in exact_weekly(o, f, r, START, WEEKS).collect():
        e = exact[(row["week_start"], row["holder"])]
        assert row["twap"] == pytest.approx(e[0] / 604800, rel=1e-9, abs=1e-9)
        if not e[2]:
            assert row["exact_boost"] is None
        else:
            assert row["exact_boost"] == pytest.approx(e[1] / 31536000, rel=1e-9, abs=1e-9)
    assert F is not None
