"""Where a wallet's first tokens came from, along the chain of first senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrualkit.config import TOKEN
from accrualkit.sources.scans import transfer_scan


def first_fundings(transfers: DataFrame, token: str = TOKEN) -> DataFrame:
    """Each wallet's first transfer of more than nothing from another wallet.

    Of several senders in the same second the smallest counts.  Repeated rows
    change nothing.  Columns: address, first_funder, first_funded_at.
    """
    t = transfer_scan(transfers, token).filter(
        (F.col("amount_raw") > 0) & F.col("from_owner").isNotNull() & (F.col("from_owner") != F.col("to_owner"))
    )
    first = t.groupBy(F.col("to_owner").alias("address")).agg(F.min(F.struct("block_time", "from_owner")).alias("first"))
    return first.select("address", F.col("first.from_owner").alias("first_funder"), F.col("first.block_time").alias("first_funded_at"))


def join_unique(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join with a table of unique keys, of which some may be in very many rows.

    Keys in more than a thousandth of the rows are at most a thousand; they are
    joined by broadcast, so the shuffled join of the others has no hot key.
    """
    often = rows.groupBy(key).count().filter(F.col("count") * 1000 > rows.count()).select(key)
    found = often.join(table, key, "left").withColumn("_often", F.lit(True))
    known = rows.join(F.broadcast(found), key, "left")
    others = known.filter(F.col("_often").isNull()).select(*rows.columns).join(table, key, "left")
    return known.filter("_often").drop("_often").unionByName(others)


def funding_origins(fundings: DataFrame) -> DataFrame:
    """Follow every wallet's chain of first senders to its end.

    The chain goes on from a sender only if that was itself funded strictly
    before the wallet it funded, so it never runs in a circle.  Each round
    joins every unfinished chain with the chain of the wallet it has reached,
    which doubles its length: a chain of n steps takes log2(n) joins.  Rounds
    are checkpointed.

    Adds columns origin and steps to ``first_fundings``.
    """
    earlier = fundings.select(F.col("address").alias("first_funder"), F.col("first_funded_at").alias("_before"))
    chains = join_unique(fundings, earlier, "first_funder").select(
        *fundings.columns,
        F.col("first_funder").alias("origin"),
        F.lit(1).cast("long").alias("steps"),
        F.coalesce(F.col("_before") < F.col("first_funded_at"), F.lit(False)).alias("_open"),
    )
    while True:
        # Unions add up partitions, so the rows are dealt anew each time.
        chains = chains.repartition("address").checkpoint()
        unfinished = chains.filter("_open")
        if unfinished.isEmpty():
            return chains.drop("_open")
        reached = chains.select(
            F.col("address").alias("origin"), F.col("origin").alias("_origin"), F.col("steps").alias("_steps"), F.col("_open").alias("_further")
        )
        longer = join_unique(unfinished, reached, "origin").select(
            *fundings.columns, F.col("_origin").alias("origin"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_further").alias("_open")
        )
        chains = chains.filter("NOT _open").unionByName(longer)
