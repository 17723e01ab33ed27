"""A training corpus from raw documents, in stages that are each written as Parquet and read again.

``STAGES`` lists (name, function) in order. Each function takes (spark, docs, folder), where docs are
the documents that its predecessor kept and the folder holds the source tables.

1. Toxic documents go.
2. Of each group of near duplicates one document stays.
3. Documents that hold benchmark passages go.
4. Secrets are masked in the text.
5. Texts are encoded as token ids.

In every stage, a null text counts as empty and stays null, and empty texts are kept, repeated ones
too. Of repeated rows with words one stays. The first four stages keep all columns; ``n_chars``, where
there is one, follows the masked text. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrualkit.llm import runs
from accrualkit.llm.byte_pairs import token_ids
from accrualkit.llm.decontamination import contamination
from accrualkit.llm.near_duplicates import one_of_each_group
from accrualkit.llm.secret_scan import mask_secrets
from accrualkit.llm.texts import stored
from accrualkit.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    return without_toxic(docs, runs.toxicity_model(spark, folder, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = contamination(docs, runs.table(spark, folder, "benchmark")).where("n_hit > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(found, same, "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    masked = mask_secrets(docs, runs.secret_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return token_ids(docs, runs.tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = runs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
