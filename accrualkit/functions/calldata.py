"""Decoding of contract call data with built-in binary and string functions.

A setter call is a 4-byte selector followed by 32-byte words.  Words are
unsigned big-endian 256-bit integers, wider than any Spark numeric type, so a
word is split into four 64-bit limbs with ``hex``/``conv``.  Words below
2^126 (every realistic per-second growth factor) are assembled exactly as
``decimal(38,0)`` and rounded to double once; wider words fall back to double
arithmetic on the limbs, which never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_64 = 18446744073709551616
TWO_62 = 4611686018427387904


def bytes_at(data: Column, pos: int, length: int) -> Column:
    """Bytes ``pos..pos+length-1`` (1-based) of a binary column."""
    return F.substring(data, pos, length)


def bytes_equal(data: Column, pos: int, hex_value: str) -> Column:
    """True when the bytes at ``pos`` equal the given hex string."""
    raw = bytes.fromhex(hex_value)
    return bytes_at(data, pos, len(raw)) == F.lit(raw)


def uint256_to_double(word: Column) -> Column:
    """An unsigned big-endian 32-byte word as the nearest double."""
    hx = F.lpad(F.hex(word), 64, "0")
    limbs = [
        F.conv(F.substring(hx, 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)")
        for i in range(4)
    ]
    fits = (limbs[0] == 0) & (limbs[1] == 0) & (limbs[2] < F.lit(TWO_62))
    exact = (
        limbs[2].cast("decimal(38,0)") * F.lit(str(TWO_64)).cast("decimal(38,0)")
        + limbs[3].cast("decimal(38,0)")
    ).cast("decimal(38,0)")
    wide = (
        limbs[0].cast("double") * F.lit(2.0**192)
        + limbs[1].cast("double") * F.lit(2.0**128)
        + limbs[2].cast("double") * F.lit(2.0**64)
        + limbs[3].cast("double")
    )
    return F.when(fits, exact.cast("double")).otherwise(wide)
