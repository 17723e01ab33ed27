"""Savings-rate history: call matching, decoding, daily reduction, as-of lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.config import (
    RATE_START_DATE,
    CALL_MIN_BYTES,
    KEY_OFFSET,
    RATE_CONTRACT_HEX,
    RATE_KEY_HEX,
    RATE_SETTER_SELECTOR_HEX,
    VALUE_OFFSET,
)
from accrualkit.functions.calldata import bytes_at, bytes_equal, uint256_to_double
from accrualkit.functions.numeric import apy_from_ray
from accrualkit.functions.timeutil import ts_lit

CALL_COLUMNS = ["tx_hash", "trace_address", "block_time", "block_date", "block_number"]


def trace_scan(
    calls: DataFrame,
    contract_hex: str = RATE_CONTRACT_HEX,
    start_date: dt.date | None = None,
    as_of: dt.datetime | None = None,
    successful: bool = True,
) -> DataFrame:
    """Calls to one contract, optionally only successful ones, from a day on
    and up to an instant.  The day bound prunes a table partitioned by
    ``block_date``; the address and success tests are pushed to the scan."""
    cond = F.col("to_address") == F.lit(bytes.fromhex(contract_hex))
    if successful:
        cond = cond & (F.col("success") == F.lit(True))
    if start_date is not None:
        cond = cond & (F.col("block_date") >= F.lit(start_date))
    if as_of is not None:
        cond = cond & (F.col("block_date") <= F.lit(as_of.date())) & (F.col("block_time") <= ts_lit(as_of))
    return calls.filter(cond)


def calldata_match(calls: DataFrame, selector_hex: str, key_hex: str | None = None, min_bytes: int | None = None) -> DataFrame:
    """Calls whose bytes 1-4 are the selector and, if given, bytes 5-36 the key.

    ``min_bytes`` drops shorter call data first, so nothing reads past a
    truncated call.
    """
    cond = (F.length("input") >= F.lit(len(selector_hex) // 2)) & bytes_equal(F.col("input"), 1, selector_hex)
    if min_bytes is not None:
        cond = cond & (F.length("input") >= F.lit(min_bytes))
    if key_hex is not None:
        cond = cond & bytes_equal(F.col("input"), KEY_OFFSET, key_hex)
    return calls.filter(cond)


def calldata_decode(calls: DataFrame, offset: int = VALUE_OFFSET, name: str = "rate_per_second_ray") -> DataFrame:
    """The change log: call identity and times, plus the 32-byte word at
    ``offset`` as a double (column ``name``)."""
    return calls.select(*CALL_COLUMNS, uint256_to_double(bytes_at(F.col("input"), offset, 32)).alias(name))


def setter_candidates(
    calls: DataFrame,
    contract_hex: str = RATE_CONTRACT_HEX,
    selector_hex: str = RATE_SETTER_SELECTOR_HEX,
) -> DataFrame:
    """Calls to the rate contract whose data starts with the setter selector."""
    return calldata_match(trace_scan(calls, contract_hex, successful=False), selector_hex)


def rate_calls(
    calls: DataFrame,
    contract_hex: str = RATE_CONTRACT_HEX,
    selector_hex: str = RATE_SETTER_SELECTOR_HEX,
    key_hex: str = RATE_KEY_HEX,
    start_date: dt.date | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Every valid rate-setting call as a typed change-log row.

    A call is valid when it went to the rate contract, succeeded, carries at
    least 68 bytes, and its selector and key match.  Truncated or oversized
    data never raises: short calls are filtered before decoding and the
    value word is decoded without any overflowing cast.

    Columns: tx_hash, trace_address, block_time, block_date, block_number,
    rate_per_second_ray (double).
    """
    scanned = trace_scan(calls, contract_hex, start_date, as_of)
    return calldata_decode(calldata_match(scanned, selector_hex, key_hex, CALL_MIN_BYTES))


def rate_call_rejects(
    calls: DataFrame,
    contract_hex: str = RATE_CONTRACT_HEX,
    selector_hex: str = RATE_SETTER_SELECTOR_HEX,
    key_hex: str = RATE_KEY_HEX,
) -> DataFrame:
    """Setter calls on the rate contract that do not count, with the first reason.

    Reasons, checked in order: ``failed`` (reverted), ``short`` (under 68
    bytes), ``other_key`` (a parameter other than the savings rate).
    """
    cand = setter_candidates(calls, contract_hex, selector_hex)
    reason = (
        F.when(F.col("success") != F.lit(True), F.lit("failed"))
        .when(F.length("input") < F.lit(CALL_MIN_BYTES), F.lit("short"))
        .when(~bytes_equal(F.col("input"), KEY_OFFSET, key_hex), F.lit("other_key"))
    )
    return (
        cand.select(
            "tx_hash",
            "trace_address",
            "block_time",
            F.length("input").cast("int").alias("input_length"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def bounded_calls(
    changes: DataFrame,
    start_date: dt.date | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Rate changes with ``block_date >= start_date`` and ``block_time <= as_of``."""
    out = changes
    if start_date is not None:
        out = out.filter(F.col("block_date") >= F.lit(start_date))
    if as_of is not None:
        out = out.filter(F.col("block_time") <= ts_lit(as_of))
    return out


def last_change_per_day(changes: DataFrame) -> DataFrame:
    """The last rate change of each UTC day of ``block_time``.

    Two changes at the same instant resolve to the higher rate, so the
    result does not depend on row order.  Rate changes are at most a few per
    day; Spark plans the ``row_number() = 1`` filter as a window group limit
    applied before and after the shuffle by day.
    """
    day = F.to_date("block_time")
    w = Window.partitionBy(day).orderBy(F.desc("block_time"), F.desc("rate_per_second_ray"))
    return (
        changes.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def rate_annualize(changes: DataFrame) -> DataFrame:
    """The rate step table: effective_time, effective_date,
    rate_per_second_ray and its APY ``(rate / 1e27) ^ 31536000 - 1``."""
    return changes.select(
        F.col("block_time").alias("effective_time"),
        F.to_date("block_time").alias("effective_date"),
        "rate_per_second_ray",
        apy_from_ray(F.col("rate_per_second_ray")).alias("ssr_apy"),
    )


def rate_history(changes: DataFrame, start_date: dt.date = RATE_START_DATE) -> DataFrame:
    """One row per UTC day with a rate change: the day's final rate and its APY.

    Columns: effective_date, rate_per_second_ray, ssr_apy.  Days without a
    change have no row; nothing is carried forward.
    """
    steps = rate_annualize(last_change_per_day(bounded_calls(changes, start_date)))
    return steps.select("effective_date", "rate_per_second_ray", "ssr_apy")


def rate_steps(
    changes: DataFrame,
    as_of: dt.datetime | None,
    start_date: dt.date,
    every_change: bool = False,
) -> DataFrame:
    """The rate as a step function known at ``as_of``.

    By default each day's last change is a step (earlier changes that day
    never apply).  ``every_change`` keeps every change instead, with changes
    at the same instant resolved to the higher rate.

    Columns: effective_time, effective_date, rate_per_second_ray, ssr_apy.
    """
    bounded = bounded_calls(changes, start_date, as_of)
    if every_change:
        kept = bounded.groupBy("block_time").agg(F.max("rate_per_second_ray").alias("rate_per_second_ray"))
    else:
        kept = last_change_per_day(bounded)
    return rate_annualize(kept)


def step_asof(
    points: DataFrame,
    point_col: str,
    steps: DataFrame,
    step_col: str,
    carry: list[str],
) -> DataFrame:
    """Backward, inclusive as-of join of a step table onto points.

    Each point gets the ``carry`` columns of the step with the greatest
    ``step_col`` at or before its ``point_col`` (a step at exactly the point
    applies), or NULLs when no step precedes it.  Written as a union of both
    tables ordered by time, with steps before points on ties, and a
    carry-forward of the last step seen.  Both inputs are bounded by the
    calendar (hours or days of a window, at most one step per day), so the
    single ordered pass is small whatever the size of the fact tables.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    s = steps.select(F.col(step_col).alias("_t"), F.lit(0).alias("_k"), payload.alias("_step"))
    p = points.select(
        F.col(point_col).alias("_t"),
        F.lit(1).alias("_k"),
        F.lit(None).cast(s.schema["_step"].dataType).alias("_step"),
        F.struct(*[F.col(c) for c in points.columns]).alias("_point"),
    )
    u = s.withColumn("_point", F.lit(None).cast(p.schema["_point"].dataType)).unionByName(p)
    w = Window.orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = u.withColumn("_last", F.last("_step", ignorenulls=True).over(w)).filter(F.col("_k") == 1)
    return filled.select(
        *[F.col(f"_point.{c}").alias(c) for c in points.columns],
        *[F.col(f"_last.{c}").alias(c) for c in carry],
    )


def hourly_rate(hours: DataFrame, steps: DataFrame) -> DataFrame:
    """APY in force at each hour start: columns hr, effective_time, ssr_apy."""
    return step_asof(hours, "hr", steps, "effective_time", ["effective_time", "ssr_apy"])


def daily_apy_filled(days: DataFrame, steps: DataFrame) -> DataFrame:
    """APY in force at the end of each day: columns day, set_on, ssr_apy."""
    s = steps.select(F.col("effective_date").alias("set_on"), "ssr_apy")
    return step_asof(days, "day", s, "set_on", ["set_on", "ssr_apy"])


def rate_step_hours(hourly: DataFrame) -> DataFrame:
    """How many hours of a window each applied step covered."""
    return (
        hourly.filter(F.col("effective_time").isNotNull())
        .groupBy("effective_time")
        .agg(
            F.max("ssr_apy").alias("ssr_apy"),
            F.count(F.lit(1)).alias("hours"),
            F.min("hr").alias("first_hr"),
            F.max("hr").alias("last_hr"),
        )
    )
