"""Small dimension tables: partner wallets and bonuses.

Joins of the fact tables with these dimensions carry no broadcast hint: the
planner broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
that against the real size once the side has been computed.  A partner list
is a few rows, so it is broadcast; a holder map of every owner on the chain
is not, and its join becomes a shuffled join whose skewed partitions
adaptive execution splits.  Only tables whose size is bounded by the
calendar (hours or days of a window, rate steps) are hinted explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def partner_map(wallets: DataFrame) -> DataFrame:
    """Holder-to-address map of the tracked partners: columns holder, address.

    A partner may own several wallets; each wallet belongs to one partner.
    """
    return wallets.select(F.col("partner").alias("holder"), F.col("lookup_address").alias("address"))


def wallet_map(wallets: DataFrame) -> DataFrame:
    """Holder-to-address map in which every tracked wallet is its own holder."""
    return wallets.select(
        F.col("lookup_address").alias("holder"), F.col("lookup_address").alias("address")
    ).distinct()


def holders_of(holder_map: DataFrame) -> DataFrame:
    """Distinct holders of a holder map (one row per partner, however many wallets)."""
    return holder_map.select("holder").distinct()
