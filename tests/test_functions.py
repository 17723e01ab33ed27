"""Column expressions against plain Python arithmetic."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from accrualkit.functions.calldata import uint256_to_double
from accrualkit.functions.numeric import apy_from_ray
from accrualkit.functions.timeutil import ceil_hour, hour_spine, week_start


def test_uint256_words_round_to_nearest_double(spark):
    rnd = random.Random(11)
    words = [0, 1, 2**64 - 1, 2**64, 2**126 - 1, 2**126, 2**200 + 3, 2**256 - 1]
    words += [10**27 + rnd.randrange(10**19) for _ in range(300)]
    words += [rnd.randrange(2**256) for _ in range(100)]
    df = spark.createDataFrame([(w.to_bytes(32, "big"),) for w in words], "w binary")
    got = [r[0] for r in df.select(uint256_to_double(F.col("w"))).collect()]
    for w, g in zip(words, got):
        if w < 2**126:
            assert g == float(w), w
        else:
            assert abs(g - float(w)) <= 4 * abs(float(w)) * 2.0**-53, w


def test_apy_of_a_known_rate(spark):
    r = spark.range(1).select(apy_from_ray(F.lit(1000000001547125957863212449.0)).alias("a")).first()["a"]
    assert abs(r - 0.05) < 1e-8


def test_ceil_hour_and_week_start(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5, 10, 0, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 1, 5, 10, 0, 1, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 1, 11, 23, 59, 59, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )
    rows = df.select(ceil_hour(F.col("t")).alias("c"), week_start(F.col("t")).alias("w")).collect()
    assert [r["c"] for r in rows] == [dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 11), dt.datetime(2026, 1, 12, 0)]
    assert {r["w"] for r in rows} == {dt.date(2026, 1, 5)}


def test_empty_hour_spine_is_empty(spark):
    assert hour_spine(spark, dt.datetime(2026, 1, 5), 0).count() == 0
    assert hour_spine(spark, dt.datetime(2026, 1, 5), -1).count() == 0
    assert hour_spine(spark, dt.datetime(2026, 1, 5), 3).count() == 3
