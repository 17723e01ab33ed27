"""Pruned scans of the fact tables.

Each scan filters on the partition-style columns (``block_month``,
``block_date``, ``day``) as well as on the exact time bounds.  Catalyst does
not derive a month bound from a date bound, so the redundant month predicate
is stated explicitly: on a table partitioned by month it prunes whole
folders, and on a plain Parquet table it still reaches the scan as a pushed
filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrualkit.config import TOKEN, TRANSFER_KEY
from accrualkit.functions.timeutil import ts_lit


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def transfer_scan(
    transfers: DataFrame,
    token: str | None = TOKEN,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    end_inclusive: bool = False,
) -> DataFrame:
    """Transfers of one token (exact symbol match) in ``[start, end)``.

    ``token=None`` keeps every token.  ``end_inclusive`` makes the upper
    bound ``block_time <= end`` (an as-of cut-off) instead of ``< end``.
    """
    cond: Column = F.lit(True)
    if token is not None:
        cond = cond & (F.col("token_symbol") == F.lit(token))
    if start is not None:
        cond = (
            cond
            & (F.col("block_month") >= F.lit(_month_start(start.date())))
            & (F.col("block_date") >= F.lit(start.date()))
            & (F.col("block_time") >= ts_lit(start))
        )
    if end is not None:
        cond = cond & (F.col("block_month") <= F.lit(_month_start(end.date())))
        cond = cond & (F.col("block_date") <= F.lit(end.date()))
        cond = cond & (
            (F.col("block_time") <= ts_lit(end))
            if end_inclusive
            else (F.col("block_time") < ts_lit(end))
        )
    return transfers.filter(cond)


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transfer instruction, of a projection holding the key.

    Rows that share ``(tx_id, outer_instruction_index,
    inner_instruction_index)`` are exact copies of one transfer (a property
    of the source table), so removing repeated rows of the projection
    removes repeated keys.  Unlike a key-only ``dropDuplicates``, which has
    to carry the other columns as string aggregates and falls back to a
    sort-based aggregation, this is a hash aggregation; it shuffles on the
    high-cardinality key, so a hot wallet does not concentrate it on one
    task.  NULL inner indexes compare equal.
    """
    missing = [k for k in TRANSFER_KEY if k not in transfers.columns]
    if missing:
        raise ValueError(f"projection lacks the transfer key columns {missing}")
    return transfers.distinct()


def snapshot_scan(
    snapshots: DataFrame,
    token: str | None = TOKEN,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Snapshot rows of one token on days ``first_day..last_day`` (inclusive)."""
    # Stated here, so that scans with and without a later join on the day are one.
    cond: Column = F.col("day").isNotNull()
    if token is not None:
        cond = cond & (F.col("token_symbol") == F.lit(token))
    if first_day is not None:
        cond = cond & (F.col("day") >= F.lit(first_day))
    if last_day is not None:
        cond = cond & (F.col("day") <= F.lit(last_day))
    return snapshots.filter(cond)


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per day and token account, of a projection holding both.

    Rows sharing (day, token_account) are exact copies in the source, so
    this is a hash de-duplication of the projected rows.
    """
    missing = [k for k in ("day", "token_account") if k not in snapshots.columns]
    if missing:
        raise ValueError(f"projection lacks the snapshot key columns {missing}")
    return snapshots.distinct()
