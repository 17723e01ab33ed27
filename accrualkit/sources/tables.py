"""Schemas of the source tables and a loader that reads them with them.

Every table is read with its declared schema instead of an inferred one, so a
file with a drifted column type fails at the scan rather than deep inside a
report.  The loader is lazy: nothing is read until a report runs, and each
report's filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOKEN_TRANSFERS_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("outer_instruction_index", T.IntegerType()),
        T.StructField("inner_instruction_index", T.IntegerType()),
        T.StructField("block_slot", T.LongType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("block_date", T.DateType()),
        T.StructField("block_month", T.DateType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("token_mint_address", T.StringType()),
        T.StructField("token_symbol", T.StringType()),
        T.StructField("from_owner", T.StringType()),
        T.StructField("from_token_account", T.StringType()),
        T.StructField("to_owner", T.StringType()),
        T.StructField("to_token_account", T.StringType()),
        T.StructField("amount_raw", T.DecimalType(20, 0)),
        T.StructField("amount", T.DoubleType()),
    ]
)

BALANCE_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("address", T.StringType()),
        T.StructField("token_account", T.StringType()),
        T.StructField("token_mint_address", T.StringType()),
        T.StructField("token_symbol", T.StringType()),
        T.StructField("balance_raw", T.DecimalType(20, 0)),
        T.StructField("balance", T.DoubleType()),
    ]
)

CONTRACT_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("trace_address", T.StringType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("block_date", T.DateType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("from_address", T.BinaryType()),
        T.StructField("to_address", T.BinaryType()),
        T.StructField("input", T.BinaryType()),
        T.StructField("output", T.BinaryType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

PARTNER_WALLETS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_address", T.StringType()),
        T.StructField("partner", T.StringType()),
        T.StructField("venue", T.StringType()),
    ]
)

FORMER_PARTNER_WALLETS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_address", T.StringType()),
        T.StructField("partner", T.StringType()),
        T.StructField("tracked_from", T.DateType()),
        T.StructField("tracked_until", T.DateType()),
    ]
)

PARTNER_BONUSES_SCHEMA = T.StructType(
    [
        T.StructField("partner", T.StringType()),
        T.StructField("weekly_bonus", T.DoubleType()),
    ]
)

PAYOUT_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("partner", T.StringType()),
        T.StructField("paid_amount", T.DoubleType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("memo", T.StringType()),
    ]
)

SCHEMAS = {
    "token_transfers": TOKEN_TRANSFERS_SCHEMA,
    "balance_snapshots": BALANCE_SNAPSHOTS_SCHEMA,
    "contract_calls": CONTRACT_CALLS_SCHEMA,
    "partner_wallets": PARTNER_WALLETS_SCHEMA,
    "former_partner_wallets": FORMER_PARTNER_WALLETS_SCHEMA,
    "partner_bonuses": PARTNER_BONUSES_SCHEMA,
    "payout_ledger": PAYOUT_LEDGER_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class LedgerTables:
    """The inputs of the payout method, as lazily read DataFrames."""

    transfers: DataFrame
    snapshots: DataFrame
    calls: DataFrame
    wallets: DataFrame
    bonuses: DataFrame
    ledger: DataFrame


def load_tables(spark: SparkSession, root: str) -> LedgerTables:
    """Open the six source tables of a table folder."""
    return LedgerTables(
        transfers=read_table(spark, root, "token_transfers"),
        snapshots=read_table(spark, root, "balance_snapshots"),
        calls=read_table(spark, root, "contract_calls"),
        wallets=read_table(spark, root, "partner_wallets"),
        bonuses=read_table(spark, root, "partner_bonuses"),
        ledger=read_table(spark, root, "payout_ledger"),
    )
