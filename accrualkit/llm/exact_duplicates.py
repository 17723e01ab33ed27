"""Groups of documents with the same text, found by progressive refinement.

Texts are equal if they are identical without white space. Documents are first grouped by length and
by a hash of their beginning; only where a group has several members are whole texts hashed.

1. One pass counts the documents by length and hash of the beginning. What is alone in its group has
   no equal.
2. The groups with several members are marked in a bit table of fixed size, at most 8 MB, which every
   task gets. The second pass hashes the whole text of each document whose bit is set. A bit that
   two groups share costs a needless hash but changes no result.
3. Documents are grouped by the hash of the whole text. Texts themselves are never shuffled.

A group may hold any part of all documents: groups are summed up before their shuffle, and those
with over a thousandth of all rows, of which there are at most a thousand, are joined with their
members by broadcast.

Of each group, the document with the longest original text stays, then the one with the smallest
id, nulls last; of repeated rows any one. Null texts count as empty, and empty texts are equal. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrualkit.llm.texts import stored

WHITE = " \t\n\x0b\f\r"
#: Characters at the beginning of a text that are hashed first.
BEGINNING = 64
#: Places in the bit table: 2,048 rows of 4,096 bytes.
PLACES = 1 << 26


def without_white(text: str | Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE, "")


def marked_places(places: DataFrame) -> DataFrame:
    """(bucket, bits): a bit table in which the given places (column place) are set."""
    return places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )


def is_marked(place: Column, bits: Column) -> Column:
    """Whether the bit of the place is set in its bucket's bits; not if there are none."""
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """The rows with the columns of their group, null where there is none.

    ``groups`` has one row for each key, with the number of its rows as ``group_size``.
    """
    large = F.col("group_size") * 1000 > rows.count()
    known = rows.join(F.broadcast(groups.where(large)), key, "left")
    settled = F.col("group_size").isNotNull() | F.col(key).isNull()
    others = known.where(~settled).select(*rows.columns)
    return known.where(settled).unionByName(others.join(groups.where(~large), key, "left"))


def exact_duplicates(docs: DataFrame, keep: Sequence[str] = (), id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept, then the ``keep`` columns.

    ``keep_id`` is the document that stays of those with the same text, ``kept`` whether it is this one.
    """
    bare = without_white(text)
    place = F.pmod(F.xxhash64(F.length(bare), F.left(bare, F.lit(BEGINNING))), F.lit(PLACES))
    groups = docs.groupBy(F.length(bare).alias("size"), F.xxhash64(F.left(bare, F.lit(BEGINNING))).alias("beginning"), place.alias("place"))
    several = marked_places(groups.count().where("count > 1").select("place"))
    source = docs.select(
        F.col(id).alias("doc_id"), F.struct(F.lit(0), *keep).alias("own"), F.col(text).alias("text"), place.alias("place")
    ).withColumn("bucket", F.bitmap_bucket_number("place"))
    hashed = source.join(F.broadcast(several), "bucket", "left").select(
        "doc_id",
        "own",
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.when(is_marked(F.col("place"), F.col("bits")), F.sha2(without_white("text"), 256)).alias("hash"),
    )
    hashed = stored(hashed, "hashed-texts")
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    equal = hashed.where("hash is not null").groupBy("hash").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    found = with_group(hashed, stored(equal.where("group_size > 1"), "equal-texts"), "hash")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        *(F.col("own")[c].alias(c) for c in keep),
    )
