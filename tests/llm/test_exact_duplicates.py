"""Groups of equal texts against a plain dictionary, on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from accrualkit.llm.exact_duplicates import exact_duplicates, is_marked, marked_places

SCHEMA = "doc_id long, text string, hash string, row string, group_size string"


def made():
    """Texts that differ in white space only, in their last letter only, or not at all."""
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a b", "ab", "a b", "ab ", "x" * 100 + "y", "x" * 100 + "z", "word " * 40_000]
    texts += ["x" * rng.randint(60, 70) + rng.choice(["", " ", "\r\n"]) + "end" for _ in range(60)] + ["copied text"] * 300
    return [*enumerate(texts), (None, "a b"), (5, "ab"), (5, "ab"), (None, None)]


def bare(text):
    return "".join((text or "").translate({ord(c): None for c in " \t\n\x0b\f\r"}))


def test_groups_equal_a_dictionary(spark):
    rows = made()
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], SCHEMA).repartition(4)
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i or 0))
    found = exact_duplicates(docs, keep=["text", "row"]).collect()
    assert len(found) == len(rows)
    for r in found:
        own = groups[bare(r.text)]
        assert (r.keep_id, r.group_size, r.row) == (min(own)[2], len(own), "b"), r.doc_id
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("step", [1, 7, 40_000])
def test_bit_table_holds_the_marked_places_only(spark, step):
    places = spark.range(0, 100 * step, step).select(F.col("id").alias("place"))
    bits = marked_places(places.where(f"place % {3 * step} = 0"))
    tested = places.withColumn("bucket", F.bitmap_bucket_number("place")).join(bits, "bucket", "left")
    assert tested.where(is_marked(F.col("place"), F.col("bits")) != (F.col("place") % (3 * step) == 0)).count() == 0
