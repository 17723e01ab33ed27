"""Constants of the payout method and of the chains it reads.

These are the values the method is defined by; every function that uses them
takes them as arguments with these defaults, so another token, contract or
residual name is a parameter change, not a code change.
"""

from __future__ import annotations

import datetime as _dt

# Rate contract on the rate chain (20-byte address, hex), the selector of its
# setter file(bytes32,uint256), and the bytes32 key of the savings rate:
# ASCII "ssr" followed by 29 zero bytes.
RATE_CONTRACT_HEX = "5e1f0c2a9b7d4e3f8a6c1b0d2e4f6a8c9b7d5e3f"
RATE_SETTER_SELECTOR_HEX = "29ae8114"
RATE_KEY_HEX = "737372" + "00" * 29

# Byte layout of a setter call: 4-byte selector, 32-byte key, 32-byte value.
CALL_MIN_BYTES = 68
KEY_OFFSET = 5
VALUE_OFFSET = 37

# Rate calls before this day are never read by the payout reports.
RATE_START_DATE = _dt.date(2024, 9, 1)

# The tracked token; derived share tokens carry other symbols.
TOKEN = "USDS"

# Name of the synthetic holder of all supply that no tracked partner holds.
RESIDUAL = "residual"

# Fixed-point scale of the per-second growth factor, and the year the APY
# compounds over (365 days of seconds; accrual is paid linearly per hour).
RAY = 1e27
SECONDS_PER_YEAR = 31_536_000
HOURS_PER_YEAR = 8760
HOURS_PER_WEEK = 168
SECONDS_PER_WEEK = 604_800

# Identity of one transfer instruction in the transfer table.
TRANSFER_KEY = ("tx_id", "outer_instruction_index", "inner_instruction_index")
