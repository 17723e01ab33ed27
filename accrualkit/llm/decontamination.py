"""Benchmark passages in training documents, found with a positional inverted index.

A benchmark item is cut into windows of ten consecutive words; an item with fewer is one window.
The steps, all of them DataFrame operations:

1. Count how often each benchmark word occurs in the documents.
2. Choose each window's rarest word as its anchor, so that frequent words need no posting list.
3. Build the index: one posting for every occurrence of an anchor in the documents, with the
   document, the position and the words around it. An end mark, which no word can equal, gives
   every document one posting that holds its length.
4. Look up each posting's windows and intersect: every other word of the window must stand at its
   own offset from the anchor. With ``slack`` above 0, proximity matches count too: all words of
   the window are there, up to that many words out of place. The postings are written to
   the shared folder with what they match.
5. Unite the word positions that matches cover, per document.

Benchmark tables are broadcast if their row count is within ``BROADCAST_ROWS``; larger ones are
joined by shuffle, in which adaptive execution splits frequent words.

Defined results: null texts and texts without words match nothing and have 0 words; repeated rows
each get their own row; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrualkit.llm.texts import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All ASCII characters but digits and letters part words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Holds a space, so it equals no word.
END = " end"
#: Benchmark tables of up to so many rows are broadcast; a row takes about a kilobyte at most.
BROADCAST_ROWS = 100_000


def words_of(text: Column) -> Column:
    """The text's words, A-Z in lower case; no words for null."""
    return pieces(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER))


def pieces(text: Column) -> Column:
    """The parts of a text between gaps; a gap at either end leaves no empty part."""
    return F.array_remove(F.split(text, GAP), "")


def benchmark_windows(items: DataFrame, id: str = "item_id", text: str = "text", size: int = 10) -> DataFrame:
    """(item_id, window, words): every run of ``size`` words of each item, or all if it has fewer."""
    held = items.select(F.col(id).cast("string").alias("item_id"), words_of(F.col(text)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    cut = held.withColumn("start", F.explode(starts)).select("item_id", F.slice("all", F.col("start"), size).alias("words"))
    return cut.groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def sized(rows: DataFrame) -> DataFrame:
    """The stored rows, to be broadcast if they are few."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def anchored(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(term, phrases): for each window's rarest word, the windows with that word's offset.

    Words are counted without regard to case, which is cheaper and only decides which is rarest. A
    count of 0 doesn't prove a word absent: a letter's lower case can depend on its neighbours.
    """
    terms = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("lower")).distinct()
    found = (
        docs.select(F.explode(pieces(F.lower(F.col(text)))).alias("lower"))
        .join(sized(stored(terms, "benchmark-words")), "lower")
        .groupBy("lower")
        .agg(F.count("*").alias("times"))
    )
    placed = windows.select("words", "items", F.posexplode("words").alias("offset", "term"))
    rarest = (
        placed.join(found, F.lower("term") == F.col("lower"), "left")
        .groupBy("words")
        .agg(F.first("items").alias("items"), F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "term")).alias("rare"))
    )
    return (
        rarest.groupBy(F.col("rare.term").alias("term"))
        .agg(F.collect_list(F.struct(F.col("rare.offset").alias("offset"), "words", "items")).alias("phrases"))
    )


def postings(docs: DataFrame, anchors: DataFrame, reach: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, position, around, first, phrases) of every anchor in the documents.

    ``around`` holds the words up to ``reach`` places away and ``first`` is the position of its
    first. The end mark's position is the document's number of words.
    """
    rows = docs.select(
        F.col(id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.concat(words_of(F.col(text)), F.array(F.lit(END))).alias("all"),
    )
    # The outer form keeps Spark from splitting each text once more to filter out empty arrays.
    placed = rows.select("doc_id", "text_hash", "all", F.posexplode_outer("all").alias("position", "term"))
    first = F.greatest(F.col("position") - reach, F.lit(0))
    ended = F.col("term") == END
    return placed.join(anchors, "term").select(
        "doc_id",
        "text_hash",
        "position",
        F.when(~ended, F.slice("all", first + 1, 2 * reach + 1)).alias("around"),
        first.alias("first"),
        "phrases",
    )


def matches(slack: int) -> Column:
    """Of a posting's windows, those that occur there: (begin, end, items, exact), end exclusive."""

    def occurs(phrase: Column) -> Column:
        begin = F.col("position") - phrase["offset"]
        length = F.size(phrase["words"])
        exact = (begin >= 0) & (F.slice("around", F.greatest(begin - F.col("first"), F.lit(0)) + 1, length) == phrase["words"])
        low = F.greatest(begin - slack, F.lit(0))
        near = F.slice("around", low - F.col("first") + 1, begin + length + slack - low)
        close = F.size(F.array_except(phrase["words"], near)) == 0 if slack else F.lit(False)
        return F.struct(
            F.when(exact, begin).otherwise(low).alias("begin"),
            F.when(exact, begin + length).otherwise(F.least(begin + length + slack, F.col("first") + F.size("around"))).alias("end"),
            phrase["items"].alias("items"),
            exact.alias("exact"),
            (exact | close).alias("found"),
        )

    return F.filter(F.transform("phrases", occurs), lambda m: m["found"])


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = 10,
    slack: int = 0,
) -> DataFrame:
    """One row for each document: doc_id, text_hash, n_words, n_hit, items and spans.

    ``n_hit`` counts words inside any match, ``items`` lists the matching item ids as sorted
    strings, and ``spans`` the matches as (begin, end, items, exact) in word positions.
    """
    windows = stored(benchmark_windows(items, item_id, item_text, size), "benchmark-windows")
    anchors = anchored(windows, docs, text)
    none = F.array().cast(anchors.schema["phrases"].dataType)
    mark = docs.sparkSession.range(1).select(F.lit(END).alias("term"), none.alias("phrases"))
    anchors = sized(stored(anchors.unionAll(mark), "anchors"))
    found = postings(docs, anchors, size - 1 + slack, id, text).select(
        "doc_id",
        "text_hash",
        F.when(F.col("around").isNull(), F.col("position")).alias("n_words"),
        matches(slack).alias("found"),
    )
    index = stored(found, "postings")
    grouped = index.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.count("n_words").alias("copies"),
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("spans"),
    )
    covered = F.flatten(F.transform("spans", lambda m: F.sequence(m["begin"], m["end"] - 1)))
    named = F.flatten(F.transform("spans", lambda m: m["items"]))
    return grouped.select(
        "doc_id",
        "text_hash",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(named)).alias("items"),
        "spans",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
