"""Declared schemas, table loading and pruned scans of the source tables."""

from accrualkit.sources.tables import (
    BALANCE_SNAPSHOTS_SCHEMA,
    CONTRACT_CALLS_SCHEMA,
    PARTNER_BONUSES_SCHEMA,
    PARTNER_WALLETS_SCHEMA,
    PAYOUT_LEDGER_SCHEMA,
    TOKEN_TRANSFERS_SCHEMA,
    LedgerTables,
    load_tables,
    read_table,
)

__all__ = [
    "BALANCE_SNAPSHOTS_SCHEMA",
    "CONTRACT_CALLS_SCHEMA",
    "PARTNER_BONUSES_SCHEMA",
    "PARTNER_WALLETS_SCHEMA",
    "PAYOUT_LEDGER_SCHEMA",
    "TOKEN_TRANSFERS_SCHEMA",
    "LedgerTables",
    "load_tables",
    "read_table",
]
