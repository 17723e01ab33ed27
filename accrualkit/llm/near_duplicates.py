"""Join of similar documents: MinHash bands find candidates, full n-gram sets decide.

A text is the set of its runs of five words. Two texts are linked if their sets have a Jaccard
similarity of 0.8 or more. The steps:

1. One pass hashes every text into its set's identity and its band hashes. Band and row counts
   follow from the recall that is asked for at the threshold.
2. Texts with equal sets count as one from here on, so exact copies cost no comparison.
3. Band hashes are shuffled. Every band value that several sets share names its smallest member as
   leader, and each set joins the groups of its leaders. No pairs are made here.
4. Each group is compared on full n-gram sets, in blocks of bounded size spread over tasks. A block
   returns, for each member, how many links it has and the smallest set it is connected to: as many
   rows as members, not pairs.
5. Groups of links are joined up by repeated passes of the smallest label.

No group, however large, has to fit into one task, and nothing is collected on the driver.

Defined results: a null text or one without words is linked to nothing; texts under five words
are one n-gram; repeated rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.llm.texts import map_texts, stored

WORD = re.compile(r"\w+")
#: Sets compared at once in a task: two blocks of this many.
BLOCK = 256
#: Words remembered with their hashes in a task.
REMEMBERED = 1 << 18


def choose_bands(similarity: float, recall: float, most: int = 256) -> tuple[int, int]:
    """(bands, rows in a band) that find a pair of this similarity with at least this recall.

    Of all that need at most ``most`` hashes, the one with the most rows, as it has the fewest
    false candidates.
    """
    best = None
    for rows in range(1, 17):
        p = similarity**rows
        bands = 1 if p >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - p))
        if best is None or bands * rows <= most:
            best = (bands, rows)
    return best


class Shingler:
    """Sets of hashed word runs, and their band hashes."""

    def __init__(self, words: int, bands: int, rows: int) -> None:
        self.words, self.bands, self.rows = words, bands, rows
        rng = np.random.default_rng(1)
        self.factors = rng.integers(1, 2**63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
        self.shifts = rng.integers(0, 2**63, (bands * rows, 1), dtype=np.uint64)
        self.mix = rng.integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)
        self.known: dict[str, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the text's word runs."""
        words = WORD.findall(text.lower())
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        run = min(self.words, len(words))
        out = np.zeros(len(words) - run + 1, np.uint64)
        for i in range(run):
            out = (out ^ hashed[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return np.unique(out)

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each band of the set's MinHash signature."""
        low = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 1024):
            np.minimum(low, (shingles[at : at + 1024] * self.factors + self.shifts).min(axis=1), out=low)
        low ^= low >> np.uint64(31)
        bands = (low.reshape(self.bands, self.rows) * self.mix).sum(axis=1, dtype=np.uint64)
        bands = (bands ^ np.arange(self.bands, dtype=np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        return (bands ^ bands >> np.uint64(32)).view(np.int64)


def set_number(shingles: np.ndarray) -> int | None:
    """A 64-bit identity of a set; none for an empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def hashed_sets(docs: DataFrame, id: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, text_hash, set_id, bands) of every row; set_id and bands are null without words."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        shingler = Shingler(words, bands, rows)

        def work(texts: list[str]) -> Sequence[Sequence]:
            sets = [shingler.shingles(t) for t in texts]
            return [set_number(s) for s in sets], [shingler.band_hashes(s) if len(s) else None for s in sets]

        return work

    source = docs.select(F.col(id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return map_texts(source, ["doc_id", "text_hash"], "text", make, "set_id long, bands array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(set_id, leaders, blocks) of each set that shares a band value with another set.

    ``blocks`` says, for each leader, into how many blocks its group is split.
    """
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
    joined = stored(banded.join(shared.where("leader != last"), "band").select("set_id", "leader").distinct(), "joined")
    sizes = joined.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.array_sort(F.collect_list(F.struct("leader", "blocks")))
    return (
        joined.join(sizes, "leader")
        .groupBy("set_id")
        .agg(own.alias("own"))
        .select("set_id", F.col("own.leader").alias("leaders"), F.col("own.blocks").alias("blocks"))
    )


def links_in_block(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that compares two blocks of one group; see ``verified_links``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        leader, first, second = (int(rows[c].iloc[0]) for c in ("leader", "first", "second"))
        a, b = (np.flatnonzero(rows["block"] == k) for k in (first, second))
        ids, copies = rows["set_id"].to_numpy(), rows["copies"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        linked = similar(sets, a, b, similarity)
        earlier = [[x for x in leaders if x < leader] for leaders in rows["leaders"]]
        if first == second:
            linked &= ids[a][:, None] != ids[b][None, :]
        counted = linked & ~share_any(earlier, a, b) if linked.any() else linked
        root = ids.copy()
        while linked.any():
            before = root.copy()
            far = np.iinfo(np.int64).max
            root[b] = np.minimum(root[b], np.where(linked, root[a][:, None], far).min(axis=0))
            root[a] = np.minimum(root[a], np.where(linked, root[b][None, :], far).min(axis=1))
            if (before == root).all():
                break
        links = np.zeros(len(ids), np.int64)
        links[a] += counted @ copies[b]
        if first != second:
            links[b] += copies[a] @ counted
        some = (links > 0) | (root != ids)
        return pd.DataFrame({"set_id": ids[some], "root": root[some], "links": links[some]})

    return compare


def similar(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which sets of a and b reach the Jaccard similarity: a boolean matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    column, owner = column[common], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(a), len(b)), np.float32)
    dense = (np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1) if len(column) else column
    width = 4096
    for low in range(0, int(dense[-1]) + 1 if len(dense) else 0, width):
        part = slice(*np.searchsorted(dense, [low, low + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], dense[part] - low] = 1
        shared += has[a] @ has[b].T
    return shared >= similarity * (sizes[a][:, None] + sizes[b][None, :] - shared) - 1e-6


def share_any(lists: list[list[int]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which members of a and b have an entry in common: a boolean matrix."""
    column = {x: i for i, x in enumerate({x for entries in lists for x in entries})}
    has = np.zeros((len(lists), max(1, len(column))), np.float32)
    for i, entries in enumerate(lists):
        has[i, [column[x] for x in entries]] = 1
    return has[a] @ has[b].T > 0


def verified_links(members: DataFrame, similarity: float, words: int) -> DataFrame:
    """(set_id, root, links): what each set is linked to within each pair of blocks.

    ``members`` has set_id, copies, leaders, blocks and a text. A pair that meets in several groups
    is counted in the group of its smallest common leader only. Rows are dealt by pair of blocks, so
    a large group is spread over tasks.
    """

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        shingler = Shingler(words, 1, 1)
        return lambda texts: [[shingler.shingles(t).tobytes() for t in texts]]

    sets = map_texts(members, ["set_id", "copies", "leaders", "blocks"], "text", make, "shingles binary")
    grouped = sets.withColumn("group", F.explode(F.arrays_zip("leaders", "blocks"))).select(
        "set_id", "copies", "leaders", "shingles", F.col("group.leaders").alias("leader"), F.col("group.blocks").alias("count")
    )
    block = F.pmod(F.xxhash64("set_id"), "count")
    tasks = grouped.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("count") - 1))).select(
        "leader",
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
        "set_id",
        "copies",
        "leaders",
        "block",
        "shingles",
    )
    return tasks.groupBy("leader", "first", "second").applyInPandas(
        links_in_block(similarity), "set_id long, root long, links long"
    )


def connected(edges: DataFrame) -> DataFrame:
    """(set_id, group): the smallest set that each set of the edges (set_id, root) is connected to.

    Each pass hands every set the smallest label among its neighbours' and then that label's own
    label, so the number of passes grows with the logarithm of the longest chain.
    """
    both = stored(
        edges.where("set_id != root")
        .select(F.explode(F.array(F.struct("set_id", F.col("root").alias("to")), F.struct(F.col("root").alias("set_id"), F.col("set_id").alias("to")))).alias("e"))
        .select("e.*")
        .distinct(),
        "links",
    )
    labels = stored(both.groupBy("set_id").agg(F.least(F.min("to"), F.col("set_id")).alias("group")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("set_id").alias("to"), F.col("group").alias("seen")), "to")
            .groupBy("set_id")
            .agg(F.min("seen").alias("seen"))
        )
        lower = labels.join(near, "set_id").select("set_id", F.col("group").alias("was"), F.least("group", "seen").alias("at"))
        jump = labels.select(F.col("set_id").alias("at"), F.col("group").alias("further"))
        after = stored(
            lower.join(jump, "at").select("set_id", F.least("at", "further").alias("group"), "was"), "labels"
        )
        done = after.where("group != was").isEmpty()
        labels = after.select("set_id", "group")
        if done:
            return labels


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
) -> DataFrame:
    """One row for each document with the group it belongs to and its number of links.

    Columns: ``doc_id``; ``text_hash`` (xxhash64 of the text); ``group_id``, the smallest doc_id of
    all documents connected by links; ``group_hash``, the text_hash of that document; ``n_links``, the other documents that this one is linked to,
    copies included; ``n_copies``, the documents with the same n-gram set, this one included.
    """
    bands, rows = choose_bands(similarity, recall, most=128)
    hashed = stored(hashed_sets(docs, id, text, words, bands, rows), "hashed-sets")
    sets = hashed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("rep"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    sets = stored(sets.select("set_id", "rep.*", "copies", "bands"), "sets")
    wanted = candidate_groups(sets).join(sets.drop("bands"), "set_id")
    texts = docs.select(F.col(id).alias("own_id"), F.xxhash64(text).alias("own_hash"), F.col(text).alias("text"))
    members = wanted.join(texts, wanted["doc_id"].eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    members = stored(members.select("set_id", "copies", "leaders", "blocks", "text").dropDuplicates(["set_id"]), "members")
    found = stored(verified_links(members, similarity, words), "found")
    groups = connected(found.select("set_id", "root"))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    merged = sets.drop("bands").join(groups, "set_id", "left").join(links, "set_id", "left")
    merged = merged.withColumn("group", F.coalesce("group", "set_id"))
    first = merged.groupBy("group").agg(F.min(F.struct("unnamed", "doc_id", "text_hash")).alias("first"))
    merged = merged.join(first, "group").select(
        "set_id",
        F.col("first.doc_id").alias("group_id"),
        F.col("first.text_hash").alias("group_hash"),
        "copies",
        F.coalesce("links", F.lit(0)).alias("links"),
    )
    unlinked = F.col("copies").isNull()
    return hashed.join(merged, "set_id", "left").select(
        "doc_id",
        "text_hash",
        F.when(unlinked, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.when(unlinked, F.col("text_hash")).otherwise(F.col("group_hash")).alias("group_hash"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
    )


def one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Of repeated rows one stays, unless they have no words. All columns are kept.
    """
    found = near_duplicates(docs, id, text, **options)
    first = F.col("doc_id").eqNullSafe(F.col("group_id")) & (F.col("text_hash") == F.col("group_hash"))
    stay = found.where(first).groupBy("doc_id", "text_hash").agg(F.max("n_copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("own_id"), F.xxhash64(text).alias("own_hash"))
    rows = rows.join(stay, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    again = Window.partitionBy("own_id", "own_hash").orderBy("copies")
    return rows.withColumn("nth", F.row_number().over(again)).where("nth = 1 or copies = 1").select("row.*")
