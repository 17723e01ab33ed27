"""Small hand-built ledgers with totals worked out by arithmetic.

Every address, transaction id and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from accrualkit.config import RATE_CONTRACT_HEX, RATE_KEY_HEX, RATE_SETTER_SELECTOR_HEX
from accrualkit.sources.tables import (
    BALANCE_SNAPSHOTS_SCHEMA,
    CONTRACT_CALLS_SCHEMA,
    PARTNER_BONUSES_SCHEMA,
    PARTNER_WALLETS_SCHEMA,
    PAYOUT_LEDGER_SCHEMA,
    TOKEN_TRANSFERS_SCHEMA,
    LedgerTables,
)

UTC = dt.timezone.utc
TOKEN = "TOK"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def call_input(raw: int, selector: str = RATE_SETTER_SELECTOR_HEX, key: str = RATE_KEY_HEX) -> bytes:
    return bytes.fromhex(selector) + bytes.fromhex(key) + raw.to_bytes(32, "big")


def call_row(time: str, data: bytes, success: bool = True, to_hex: str = RATE_CONTRACT_HEX, n: int = 0) -> tuple:
    t = ts(time)
    return (
        f"0x{n:064x}", "", t, t.date(), 1000 + n, "call", bytes(20), bytes.fromhex(to_hex), data,
        None, 21000, success, None if success else "reverted",
    )


def transfer_row(time: str, src: str | None, dst: str | None, amount: float, token: str = TOKEN, n: int = 0) -> tuple:
    t = ts(time)
    raw = Decimal(round(amount * 1_000_000))
    return (
        f"tx{n:04d}", 0, None, 100 + n, t, t.date(), t.date().replace(day=1), n, f"mint-{token}", token,
        src, None if src is None else f"{src}-acct", dst, None if dst is None else f"{dst}-acct", raw, amount,
    )


def snapshot_rows(transfers: list[tuple], opening: dict[str, float], first: dt.date, last: dt.date,
                  skip_days: set[dt.date] = frozenset(), token: str = TOKEN) -> list[tuple]:
    """End-of-day balances implied by an opening on ``first`` and the transfers."""
    bal = dict(opening)
    rows = []
    day = first
    while day <= last:
        if day > first:
            for r in transfers:
                if r[5] == day and r[9] == token:
                    src, dst, amt = r[10], r[12], r[15]
                    if src is not None:
                        bal[src] = bal.get(src, 0.0) - amt
                    if dst is not None:
                        bal[dst] = bal.get(dst, 0.0) + amt
        if day not in skip_days:
            for a, b in sorted(bal.items()):
                rows.append((day, a, f"{a}-acct", f"mint-{token}", token, Decimal(round(b * 1_000_000)), b))
        day += dt.timedelta(days=1)
    return rows


def tables(spark: SparkSession, calls, transfers, snapshots, wallets, bonuses, ledger=()) -> LedgerTables:
    return LedgerTables(
        transfers=spark.createDataFrame(list(transfers), TOKEN_TRANSFERS_SCHEMA),
        snapshots=spark.createDataFrame(list(snapshots), BALANCE_SNAPSHOTS_SCHEMA),
        calls=spark.createDataFrame(list(calls), CONTRACT_CALLS_SCHEMA),
        wallets=spark.createDataFrame(list(wallets), PARTNER_WALLETS_SCHEMA),
        bonuses=spark.createDataFrame(list(bonuses), PARTNER_BONUSES_SCHEMA),
        ledger=spark.createDataFrame(list(ledger), PAYOUT_LEDGER_SCHEMA),
    )


# The golden scenario: partners alpha (A), beta (B), gamma (C); X is untracked.
RATE_5 = 1000000001547125957863212449
RATE_2 = 1000000000627937192491029810
RATE_10 = 1000000003022265980097387650

GOLDEN_CALLS = [
    ("2024-01-01 12:00:00", RATE_5),
    ("2024-01-10 08:00:00", RATE_2),
    ("2024-01-10 14:30:00", RATE_10),
]

GOLDEN_TRANSFERS = [
    ("2024-01-09 00:00:00", "X", "A", 200_000.0, TOKEN),
    ("2024-01-09 10:15:00", "A", "B", 100_000.0, TOKEN),
    ("2024-01-11 03:10:00", "X", "B", 900_000.0, TOKEN),
    ("2024-01-11 03:50:00", "B", "X", 900_000.0, TOKEN),
    ("2024-01-12 09:00:00", "A", "A", 50_000.0, TOKEN),
    ("2024-01-12 18:00:00", None, "X", 700_000.0, TOKEN),
    ("2024-01-13 00:00:00", "X", "C", 10_000.0, "kTOK"),
    ("2024-01-16 12:00:00", "X", "C", 300_000.0, TOKEN),
]

GOLDEN_WALLETS = [("A", "alpha", None), ("B", "beta", None), ("C", "gamma", None)]
GOLDEN_BONUSES = [("alpha", 1680.0)]
GOLDEN_AS_OF = dt.datetime(2024, 1, 17, 5, 30)
GOLDEN_START = dt.date(2024, 1, 1)


def golden(spark: SparkSession, calls=None, transfers=None, wallets=None, skip_days=frozenset(), opening=None,
           snapshots=None) -> LedgerTables:
    calls = GOLDEN_CALLS if calls is None else calls
    transfers = GOLDEN_TRANSFERS if transfers is None else transfers
    c_rows = [call_row(t, call_input(r), n=i) for i, (t, r) in enumerate(calls)]
    t_rows = [transfer_row(t, s, d, a, tok, n=i) for i, (t, s, d, a, tok) in enumerate(transfers)]
    if snapshots is None:
        opening = {"A": 1_000_000.0, "B": 500_000.0, "X": 2_000_000.0} if opening is None else opening
        snapshots = snapshot_rows(t_rows, opening, dt.date(2024, 1, 7), dt.date(2024, 1, 16), set(skip_days))
    return tables(spark, c_rows, t_rows, snapshots, wallets or GOLDEN_WALLETS, GOLDEN_BONUSES)
