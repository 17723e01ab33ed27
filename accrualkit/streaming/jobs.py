"""Streaming jobs: transfer ingest, partner balances, alerts, volumes, supply.

Each job reads a landing folder as a stream, keeps every transfer (or
snapshot row, or call) once whatever its arrival order, and maintains its
output exactly once across stops and restarts through its checkpoint folder.
The reading functions return the current result of a job's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accrualkit.config import RATE_START_DATE, TOKEN, TRANSFER_KEY
from accrualkit.functions.numeric import apy_from_ray
from accrualkit.functions.timeutil import ceil_hour, ts_lit
from accrualkit.operators import rates
from accrualkit.plans.ingest import TRANSFER_COLUMNS, with_reject_reason
from accrualkit.streaming.sinks import append_rows, read_update_log, update_log, use_rocksdb_state

KEY = list(TRANSFER_KEY)


# -- transfer ingest ----------------------------------------------------------

def ingest_transfer_stream(
    stream: DataFrame, table: str, quarantine: str, checkpoint: str
) -> None:
    """Validate streamed transfers; append each valid transfer once to
    ``table`` (partitioned by month) and invalid rows to ``quarantine``."""
    use_rocksdb_state(stream.sparkSession)
    checked = with_reject_reason(stream.select(*TRANSFER_COLUMNS))
    valid = checked.filter(F.col("reject_reason").isNull()).select(*TRANSFER_COLUMNS).dropDuplicates(KEY)
    append_rows(valid, table, f"{checkpoint}/valid", ["block_month"])
    bad = checked.filter(F.col("reject_reason").isNotNull())
    append_rows(bad, quarantine, f"{checkpoint}/quarantine")


# -- partner involvement ------------------------------------------------------

def partner_sides(transfers: DataFrame, holder_map: DataFrame) -> DataFrame:
    """Name the partner on each side of every transfer (NULL when untracked).

    A stream-static join against the (broadcast) partner map, so it works on
    a stream as well as on a table.
    """
    src = holder_map.select(F.col("address").alias("_from_addr"), F.col("holder").alias("from_partner"))
    dst = holder_map.select(F.col("address").alias("_to_addr"), F.col("holder").alias("to_partner"))
    j = transfers.join(src, transfers["from_owner"] == src["_from_addr"], "left")
    j = j.join(dst, j["to_owner"] == dst["_to_addr"], "left")
    return j.drop("_from_addr", "_to_addr")


def distinct_partner_transfers(transfers: DataFrame, holder_map: DataFrame) -> DataFrame:
    """Each transfer with a tracked side once; other transfers leave no key in the state."""
    sided = partner_sides(transfers, holder_map)
    return sided.filter(F.col("from_partner").isNotNull() | F.col("to_partner").isNotNull()).dropDuplicates(KEY)


def partner_entries(sided: DataFrame) -> DataFrame:
    """One row per partner a transfer touches, with the partner's signed delta.

    A move inside one partner (self-transfer or between its wallets) gives a
    single row with delta 0, so a count of rows counts each transfer once
    per partner, and sums need no second aggregation.
    """
    internal = F.coalesce(F.col("from_partner") == F.col("to_partner"), F.lit(False))
    entries = F.array(
        F.when(
            F.col("to_partner").isNotNull(),
            F.struct(F.col("to_partner").alias("partner"), F.when(internal, F.lit(0.0)).otherwise(F.col("amount")).alias("delta")),
        ),
        F.when(
            F.col("from_partner").isNotNull() & ~internal,
            F.struct(F.col("from_partner").alias("partner"), (-F.col("amount")).alias("delta")),
        ),
    )
    out = sided.select("*", F.explode(entries).alias("_e")).filter(F.col("_e").isNotNull())
    return out.select("*", F.col("_e.partner").alias("partner"), F.col("_e.delta").alias("delta")).drop("_e")


def track_partner_balances(
    stream: DataFrame, holder_map: DataFrame, log: str, checkpoint: str, token: str = TOKEN
) -> None:
    """Maintain per partner: summed deltas, transfers, latest block time."""
    use_rocksdb_state(stream.sparkSession)
    t = stream.filter(F.col("token_symbol") == F.lit(token)).select(*KEY, "block_time", "from_owner", "to_owner", "amount")
    e = partner_entries(distinct_partner_transfers(t, holder_map))
    agg = e.groupBy("partner").agg(
        F.sum("delta").alias("delta"), F.count(F.lit(1)).alias("transfers"), F.max("block_time").alias("last_block_time")
    )
    update_log(agg, log, checkpoint)


def partner_balances(spark: SparkSession, log: str, openings: DataFrame) -> DataFrame:
    """Current balance of every partner: opening plus all streamed deltas."""
    cur = read_update_log(spark, log, ["partner"], "partner string, delta double, transfers long, last_block_time timestamp")
    j = openings.select(F.col("holder").alias("partner"), "opening").join(cur, "partner", "left")
    return j.select(
        "partner",
        (F.col("opening") + F.coalesce(F.col("delta"), F.lit(0.0))).alias("balance"),
        F.coalesce(F.col("transfers"), F.lit(0)).cast("long").alias("transfers"),
        "last_block_time",
    )


def track_partner_hourly_flows(
    stream: DataFrame,
    holder_map: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    log: str,
    checkpoint: str,
    token: str = TOKEN,
) -> None:
    """Maintain per partner and hour start the summed deltas of the flows that
    first appear in that hour's sample, for transfers in ``[start, end)``."""
    use_rocksdb_state(stream.sparkSession)
    t = stream.filter(
        (F.col("token_symbol") == F.lit(token))
        & (F.col("block_time") >= ts_lit(start))
        & (F.col("block_time") < ts_lit(end))
    ).select(*KEY, "block_time", "from_owner", "to_owner", "amount")
    e = partner_entries(distinct_partner_transfers(t, holder_map))
    agg = e.groupBy("partner", ceil_hour(F.col("block_time")).alias("hr")).agg(F.sum("delta").alias("delta"))
    update_log(agg, log, checkpoint)


def partner_hourly_flows(spark: SparkSession, log: str) -> DataFrame:
    """Current hourly flow sums: columns holder, hr, delta."""
    cur = read_update_log(spark, log, ["partner", "hr"], "partner string, hr timestamp, delta double")
    return cur.select(F.col("partner").alias("holder"), "hr", "delta")


# -- alerts -------------------------------------------------------------------

def alert_large_transfers(
    stream: DataFrame,
    holder_map: DataFrame,
    threshold: float,
    path: str,
    checkpoint: str,
    token: str = TOKEN,
) -> None:
    """Emit each distinct transfer of at least ``threshold`` into or out of a
    tracked wallet once."""
    use_rocksdb_state(stream.sparkSession)
    t = stream.filter((F.col("token_symbol") == F.lit(token)) & (F.col("amount") >= F.lit(float(threshold)))).select(
        *KEY, "block_time", "amount", "from_owner", "to_owner"
    )
    sided = distinct_partner_transfers(t, holder_map)
    append_rows(sided.select(*KEY, "block_time", "amount", "from_partner", "to_partner"), path, checkpoint)


def large_transfer_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far; none gives an empty table."""
    return spark.read.schema(
        "tx_id string, outer_instruction_index int, inner_instruction_index int, block_time timestamp, amount double, "
        "from_partner string, to_partner string"
    ).parquet(path)


def alert_rate_changes(stream: DataFrame, path: str, checkpoint: str, start_date: dt.date = RATE_START_DATE) -> None:
    """Emit every valid rate-setting call once, with its APY."""
    use_rocksdb_state(stream.sparkSession)
    calls = rates.rate_calls(stream).filter(F.col("block_date") >= F.lit(start_date))
    out = calls.dropDuplicates(["tx_hash", "trace_address"]).select(
        "tx_hash", "trace_address", "block_time", "rate_per_second_ray", apy_from_ray(F.col("rate_per_second_ray")).alias("ssr_apy")
    )
    append_rows(out, path, checkpoint)


def rate_change_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Rate alerts with the APY before and after each change.

    The previous alert is resolved when reading, in (block_time, rate)
    order, so a call that arrives late still lands in its place.  Rate
    changes are a few per month, so this ordered pass is small.
    """
    a = spark.read.schema(
        "tx_hash string, trace_address string, block_time timestamp, rate_per_second_ray double, ssr_apy double"
    ).parquet(path)
    w = Window.orderBy("block_time", "rate_per_second_ray", "tx_hash", "trace_address")
    prev = F.lag("ssr_apy").over(w)
    return a.select(
        "tx_hash", "trace_address", "block_time", "ssr_apy", prev.alias("prev_apy"), (F.col("ssr_apy") - prev).alias("change")
    )


# -- volumes and supply -------------------------------------------------------

def track_hourly_volume(stream: DataFrame, log: str, checkpoint: str) -> None:
    """Maintain per token and UTC hour: transfers, volume, mints, burns."""
    use_rocksdb_state(stream.sparkSession)
    t = stream.select(*KEY, "block_time", "token_symbol", "from_owner", "to_owner", "amount").dropDuplicates(KEY)
    agg = t.groupBy("token_symbol", F.date_trunc("hour", "block_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").alias("volume"),
        F.count(F.when(F.col("from_owner").isNull(), F.lit(1))).alias("mints"),
        F.count(F.when(F.col("to_owner").isNull(), F.lit(1))).alias("burns"),
    )
    update_log(agg, log, checkpoint)


def hourly_volume(spark: SparkSession, log: str) -> DataFrame:
    return read_update_log(
        spark, log, ["token_symbol", "hour"],
        "token_symbol string, hour timestamp, transfers long, volume double, mints long, burns long",
    )


def track_daily_supply(stream: DataFrame, log_supply: str, log_holders: str, checkpoint: str, token: str = TOKEN) -> None:
    """Maintain per day the supply (each day and token account once) and the
    number of owners with a positive balance (each day and owner once)."""
    use_rocksdb_state(stream.sparkSession)
    s = stream.filter(F.col("token_symbol") == F.lit(token)).select("day", "address", "token_account", "balance")
    supply = s.dropDuplicates(["day", "token_account"]).groupBy("day").agg(F.sum("balance").alias("total_supply"))
    update_log(supply, log_supply, f"{checkpoint}/supply")
    holders = (
        s.filter(F.col("balance") > 0).dropDuplicates(["day", "address"]).groupBy("day").agg(F.count(F.lit(1)).alias("holders"))
    )
    update_log(holders, log_holders, f"{checkpoint}/holders")


def daily_supply_view(spark: SparkSession, log_supply: str, log_holders: str) -> DataFrame:
    s = read_update_log(spark, log_supply, ["day"], "day date, total_supply double")
    h = read_update_log(spark, log_holders, ["day"], "day date, holders long")
    return s.join(h, "day", "left").select(
        "day", "total_supply", F.coalesce(F.col("holders"), F.lit(0)).cast("long").alias("holders")
    )
