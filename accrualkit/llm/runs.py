"""The text operators over a folder of source tables, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrualkit.llm import html_text, language, secret_scan
from accrualkit.llm import near_duplicates as near
from accrualkit.llm import toxicity as toxic
from accrualkit.llm.byte_pairs import round_trip
from accrualkit.llm.decontamination import contamination
from accrualkit.llm.exact_duplicates import exact_duplicates, without_white
from accrualkit.llm.html_text import page_texts
from accrualkit.llm.personal_data import personal_data
from accrualkit.llm.quality import quality
from accrualkit.llm.secret_scan import secrets
from accrualkit.llm.suffix_model import suffix_tree_scores


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also lets Python workers import this library from where it is here."""
    root = str(Path(__file__).resolve().parents[2])
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_hash(id: str = "doc_id") -> Column:
    """crc32 of the id's decimal text, by which rows are split for training and testing."""
    return F.crc32(F.col(id).cast("string").cast("binary"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision of every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    scored = toxic.toxicity(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def held_out() -> Column:
    """Documents whose labels are kept for testing the toxicity scores."""
    return F.coalesce(id_hash() % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxic.ToxicityModel:
    """The network, fitted to all labels of documents that are not held out."""
    return toxic.train_on_all(docs, table(spark, folder, "labels"), ~held_out())


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    found = near.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "group_id", "n_links", "n_copies")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text, and a hash of every document's text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return exact_duplicates(docs.withColumn("text_sha256", F.sha2(without_white("text"), 256)), keep=["text_sha256"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair round trip of every document: token count, and hashes of the ids and the decoded text."""
    return round_trip(table(spark, folder, "documents"), tokenizer_definition())


def tokenizer_definition() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(table(spark, folder, "pages"), html_text.train())


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them teaches nothing."""
    held = F.coalesce(id_hash() % 7 == 2, F.lit(False))
    docs = table(spark, folder, "documents")
    scored = suffix_tree_scores(docs, ~held)
    order = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.withColumn("held_out", held).select(*order)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality(table(spark, folder, "documents")).drop("cleaned")


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page."""
    model = language.learn(*language.labelled_sample(table(spark, folder, "documents")))
    return language.page_languages(table(spark, folder, "pages"), model)


def digest(found: DataFrame, counted: tuple[str, ...], base: tuple[str, ...]) -> DataFrame:
    """Counts of some kinds of spans, the hash of the base kinds' spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(count, counted),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    kinds = ("assign", "access", "hex")
    docs = table(spark, folder, "documents")
    return digest(secrets(docs, secret_field(docs)), kinds, kinds)


def secret_field(docs: DataFrame, sample: int = 1000) -> secret_scan.Field:
    """The random field that finds secrets, fitted with up to ``sample`` of the texts, chosen by hash."""
    own = F.xxhash64("text")
    texts = docs.where("text is not null").select("text")
    # Hashes are compared first, so the driver gets no more than the texts that are picked.
    last = texts.select(own.alias("hash")).distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    texts = texts.where(own <= F.lit(last)).dropDuplicates(["text"]).orderBy(own, "text")
    return secret_scan.train([r.text for r in texts.collect()])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    kinds = ("email", "ip", "card", "phone")
    return digest(personal_data(table(spark, folder, "documents")), kinds, kinds)
