"""Language-model scores of texts by a probabilistic suffix tree.

A text is a sequence of words and an end. The tree predicts the next word from up to ``depth`` words
before it. A context is retained only if the words after it are distributed differently from those
after the next shorter context: the divergence of both, over all times that the context occurs, must
reach ``gain``. Distributions are smoothed with those of the shorter contexts, down to the shares of
single words, in which all words that the training texts lack count as one. Every word is scored in
the state of the longest retained context before it.

All contexts of a word end with the same word, the one before it. So the tree is dealt into parts by
that word, and each part is learned and used in one place:

1. The vocabulary, with every word of the training texts and its frequency, is written as a table.
2. Every word of every text is sent, with the words before it, to the part that predicts it. The most
   frequent words are sent as numbers, sorted and compressed, which takes a few bytes a word.
3. A part counts its runs of words, retains contexts and scores the words that it was sent. It gets the
   frequencies of words that aren't among the most frequent by a join with the vocabulary.
4. The scores are added up by text.

A word that very many others follow is dealt over several parts, by the word before it. Each of them
also gets the counts of the others' pairs, so that it sees the same distribution after that word.

Defined results: null and empty texts are just an end; repeated rows are scored alike; without
training texts nothing is known and every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrualkit.llm.texts import few_rows, stored

#: The end of a text as a word; words hold no white space.
END = b"\n"
#: The code of a word before the start of a text.
NONE = 0
#: Words that tasks hold and send as numbers, at most; two numbers and a part fit into 64 bits.
COMMON = 1 << 20
#: Taken off each count and given to the shorter context.
DISCOUNT = 0.75
#: Words that a task counts before it passes them on.
HELD = 5 << 20
#: Bytes of text that a task sends at a time, and that a part of the tree predicts on average.
SENT_BYTES = 4 << 20
PART_BYTES = 12 << 20
#: Bytes that a word takes in a text, about.
WORD_BYTES = 6
#: In how many goes a part is learned.
SHARES = 16
LONGS = pa.list_(pa.int64())


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, A-Z in lower case, and its end. Bytes are only split at ASCII white space."""
    return [*(text or "").encode().lower().split(), END]


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(code, times) of the words of all texts; the end of a text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            made = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(list(map(pa.array, made)), ["code", "times"])

        size = 0
        for batch in batches:
            for t in batch.column(0):
                held.append(word_codes(words_of(t.as_py())))
                size += len(held[-1])
                if size > HELD:
                    yield out()
                    size = 0
        if held:
            yield out()

    return docs.select(text).mapInArrow(count, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))


def word_codes(words: Sequence[bytes]) -> np.ndarray:
    """Signed 64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Codes of runs, from those without their last and without their first word; equals Spark's xxhash64 of both."""
    p1, p2, p3, p4, p5 = map(np.uint64, (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
    ))
    turn = lambda x, n: x << np.uint64(n) | x >> np.uint64(64 - n)
    code = np.full(len(context), 42, np.uint64)
    for part in (context, shorter):
        code = code + p5 + np.uint64(8) ^ turn(part.view(np.uint64) * p2, 31) * p1
        code = turn(code, 27) * p1 + p4
        code = (code ^ code >> np.uint64(33)) * p2
        code = (code ^ code >> np.uint64(29)) * p3
        code ^= code >> np.uint64(32)
    return code.view(np.int64)


def run_codes(words: Sequence[bytes], depth: int) -> list[np.ndarray]:
    """Codes of a text's runs of 1 to ``depth`` + 1 words, by length. An end comes before the first word."""
    codes = [word_codes([END, *words])]
    for _ in range(depth):
        codes.append(joined(codes[-1][:-1], codes[-1][1:]))
    return codes


@dataclass
class Common:
    """The most frequent words of the training texts: their codes and frequencies, most frequent first."""

    codes: np.ndarray
    times: np.ndarray

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The places of words among these; all others have the next number, and NONE the one after it."""
        order, size = np.argsort(self.codes), len(self.codes)
        distinct, at = np.unique(codes, return_inverse=True)
        found = np.full(len(distinct), size)
        if size:
            near = order.take(np.searchsorted(self.codes, distinct, sorter=order), mode="clip")
            found = np.where(self.codes[near] == distinct, near, size)
        found[distinct == NONE] = size + 1
        return found[at]


def common_words(words: DataFrame, most: int) -> Common:
    """All words of at least some frequency, as low as leaves ``most`` words or fewer."""
    sizes = words.groupBy("times").count().orderBy(F.desc("times")).toArrow()
    fit = int((np.cumsum(sizes["count"].to_numpy()) <= most).sum())
    least = sizes["times"][fit - 1].as_py() if fit else None
    held = words.where(F.col("times") >= F.lit(least)).orderBy(F.desc("times"), "code").toArrow()
    return Common(held["code"].to_numpy(), held["times"].to_numpy())


def part_of(word: np.ndarray, parts: int) -> np.ndarray:
    """The first part that predicts the words after a word."""
    return (word.view(np.uint64) % np.uint64(parts)).astype(np.int64)


@dataclass
class Steps:
    """Words of texts with the words before them, sorted by the part of the tree that predicts them.

    ``places`` has a row for the words, one for those before them, and so on; ``codes`` and ``numbers``
    are those of the word at each place. ``text`` is a text's place, or -1 for pairs that are only
    counted. ``times`` is how often training texts have a step: 0 for texts that are only scored.
    """

    codes: np.ndarray
    numbers: np.ndarray
    part: np.ndarray
    places: np.ndarray
    text: np.ndarray
    times: np.ndarray


def steps_of(
    texts: Sequence[str | None], taught: np.ndarray, depth: int, common: Common, parts: int, most: int, others: bool = False
) -> Steps:
    """The steps of all texts, or only those of words that aren't common.

    A word that over ``most`` others follow has several parts, among which the word before it decides.
    """
    runs = [run_codes(words_of(t), 0)[0] for t in texts]
    sizes = np.array([len(r) for r in runs])
    text = np.repeat(np.arange(len(runs), dtype=np.int32), sizes)
    start = np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    codes = np.concatenate([*runs, [NONE]])
    number = common.numbers(codes)
    to = np.arange(len(text), dtype=np.int32)
    to = to[(to > start) & (number[:-1] == len(common.codes))] if others else to[to > start]
    text, start = text[to], start[to]
    places = np.stack([to, *(np.where(to - k >= start, to - k, len(codes) - 1) for k in range(1, depth + 1))]).astype(np.int32)
    times = taught[text].astype(np.int32)

    splits = np.append(np.minimum(common.times // most + 1, parts), [1, 1])
    first = part_of(codes, parts)
    part = first[places[1]]
    many = np.flatnonzero((splits > 1)[number[places[1]]])
    made = [(part, places, text, times)]
    if len(many):
        several, word = splits[number[places[1, many]]], places[1, many]
        by = codes[places[2, many]] if depth > 1 else np.full(len(many), NONE)
        split = np.where(by == NONE, text[many], by) % several
        part[many] = (part[many] + split) % parts
        for shift in range(1, several.max()):
            also = np.flatnonzero((several > shift) & (times[many] > 0))
            part = (first[word[also]] + (split[also] + shift) % several[also]) % parts
            pair = joined(joined(codes[word[also]], codes[places[0, many[also]]]), part)
            _, one, count = np.unique(pair, return_index=True, return_counts=True)
            pairs = places[:, many[also[one]]]
            pairs[2:] = len(codes) - 1
            made.append((part[one], pairs, np.full(len(one), -1, np.int32), count.astype(np.int32)))
    part, places, text, times = (np.concatenate(c, axis=-1) for c in zip(*made, strict=True))
    order = np.argsort(part << 42 | number[places[1]] << 21 | number[places[0]])
    return Steps(codes, number, part[order], places[:, order], text[order], times[order])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of SENT_BYTES of text or little more."""
    held, size = [], 0
    for batch in few_rows(batches):
        held.append(batch)
        size += batch["text"].nbytes
        if size > SENT_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def packed(columns: Sequence[np.ndarray]) -> bytes:
    """Columns of small numbers as compressed Arrow data."""
    batch = pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in columns], [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: pa.Scalar) -> list[np.ndarray]:
    return [c.to_numpy() for c in pa.ipc.open_stream(data.as_buffer()).read_all().columns]


@dataclass
class Level:
    """Runs of a length, and their contexts, as a part of the tree has them.

    ``more`` is by how much a run's last word is likelier than what its context leaves to the shorter
    one, ``left``; both are log10 and 0 where the context isn't retained. ``of`` is the place of a run's
    context.
    """

    runs: np.ndarray
    times: np.ndarray
    more: np.ndarray
    of: np.ndarray
    contexts: np.ndarray
    all: np.ndarray
    left: np.ndarray


def predict(codes: np.ndarray, times: np.ndarray, base: np.ndarray, gain: float) -> Iterator[tuple[np.ndarray, Level]]:
    """For each length of contexts, the log10 probability of every step's word and the tree's level.

    ``base`` is the log10 probability of the words without a context.
    """
    score, runs = base.copy(), list(codes)
    for before in codes[1:]:
        has = np.flatnonzero(before != NONE)
        context = runs[1][has]
        runs = [joined(longer, shorter) for shorter, longer in pairwise(runs)]
        run, of_step = np.unique(runs[0][has], return_inverse=True)
        first = np.empty(len(run), np.int64)
        first[of_step] = np.arange(len(has))  # any step of a run, as all are alike
        contexts, of = np.unique(context[first], return_inverse=True)
        seen = np.bincount(of_step, times[has], len(run))
        every = np.bincount(of, seen, len(contexts))
        expected = score[has[first]]
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.log10(DISCOUNT * np.bincount(of, seen > 0, len(contexts)) / every)
            own = np.log10(np.maximum(seen - DISCOUNT, 0) / every[of] + 10 ** (left[of] + expected))
        gained = np.bincount(of, np.where(seen > 0, seen * (own - expected), 0), len(contexts))
        retained = (every > 0) & (gained >= gain)
        left = np.where(retained, left, 0)
        more = np.where(retained[of], own - expected - left[of], 0)
        score[has] += (more + left[of])[of_step]
        yield score, Level(run, seen, more, of, contexts, every, left)


@dataclass
class Part:
    """What a part of the tree was sent.

    ``codes`` and ``frequency`` are those of its words, and ``steps`` has their places there: a row for the
    predicted words, one for those before them, and so on. ``text`` is the place of a step's text in
    ``rows``, or -1. ``texts`` has (row, id) of some texts, each of them in one part only.
    """

    texts: pa.Table
    codes: np.ndarray
    frequency: np.ndarray
    steps: np.ndarray
    times: np.ndarray
    text: np.ndarray
    rows: np.ndarray
    number: int
    parts: int

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(codes, times, frequency, text) of steps, with all steps after a word at once, so that few are at work."""
        share = ((self.codes.view(np.uint64) >> np.uint64(32)) % np.uint64(SHARES)).astype(np.int8)[self.steps[1]]
        for s in range(SHARES):
            at = np.flatnonzero(share == s)
            steps = self.steps[:, at]
            yield self.codes[steps], self.times[at], self.frequency[steps[0]], self.text[at]


def in_parts(
    docs: DataFrame,
    words: DataFrame,
    depth: int,
    frequent: int,
    part_bytes: int,
    work: Callable[[Part], pa.Table],
    results: str,
) -> DataFrame:
    """Sends all steps of the texts to the parts of the tree; the rows that ``work`` makes in each part.

    ``docs`` has (id, taught, text), ``words`` (code, times).
    """
    common = common_words(words, min(frequent, COMMON))
    size, most = len(common.codes), part_bytes // WORD_BYTES // 4 + 1
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1

    def steps(batches: Iterator[pa.RecordBatch], others: bool) -> Iterator[tuple[pa.Table, Steps]]:
        for texts in gathered(batches):
            taught = texts["taught"].to_numpy()
            yield texts, steps_of(texts["text"].to_pylist(), taught, depth, common, parts, most, others)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, s in steps(batches, False):
            row = texts["row"].to_numpy()
            none = pa.nulls(len(row))
            columns = [pa.array(row % parts), texts["row"], texts["id"], none.cast(pa.binary()), none.cast(LONGS)]
            yield from pa.table(columns, names).to_batches()
            to, first = np.unique(s.part, return_index=True)
            for part, at, end in zip(to, first, [*first[1:], len(s.part)], strict=True):
                places = s.places[:, at:end]
                numbers = s.numbers[places]
                data = packed([*numbers, s.text[at:end], s.times[at:end]])
                others = s.codes[places[numbers == size]]
                columns = [pa.array([part]), pa.array(row[:1]), pa.nulls(1, texts["id"].type), pa.array([data]), pa.array([others], LONGS)]
                yield pa.RecordBatch.from_arrays(columns, names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, s in steps(batches, True):
            code = s.codes[s.places[0]]
            _, first = np.unique(joined(code, s.part), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(s.part[first]), pa.array(code[first])], ["part", "code"])

    def learn(key: tuple[pa.Scalar, ...], sent: pa.Table, asked: pa.Table) -> pa.Table:
        data = sent.filter(pc.is_valid(sent["steps"]))
        codes, held, rows, place, texts = [common.codes, [NONE, NONE]], [], [], size + 2, 0
        for first, steps, others in zip(data["row"].to_pylist(), data["steps"], data["others"], strict=True):
            *numbers, text, times = unpacked(steps)
            numbers = np.stack(numbers)
            numbers[numbers == size] = np.arange(place, place + len(others), dtype=np.int32)
            codes.append(others.values.to_numpy())
            rows.append(np.arange(first, first + int(text.max()) + 1))
            held.append((numbers, times, np.where(text < 0, text, text + np.int32(texts))))
            place, texts = place + len(others), texts + len(rows[-1])
        codes, known = np.concatenate(codes).astype(np.int64), asked.sort_by("code")
        frequency = np.concatenate([common.times, np.zeros(len(codes) - size, np.int64)])
        if len(known):
            at = np.minimum(np.searchsorted(known["code"].to_numpy(), codes[size:]), len(known) - 1)
            frequency[size:] = np.where(known["code"].to_numpy()[at] == codes[size:], known["times"].to_numpy()[at], 0)
        held = held or [(np.zeros((depth + 1, 0), np.int32), *np.zeros((2, 0), np.int32))]
        columns = [np.concatenate(c, axis=-1) for c in zip(*held, strict=True)]
        held.clear()
        listed = sent.filter(pc.is_null(sent["steps"])).select(["row", "id"])
        return work(Part(listed, codes, frequency, *columns, np.concatenate([*rows, np.zeros(0, np.int64)]), key[0].as_py(), parts))

    texts = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "taught", "text")
    kind = docs.schema["id"].dataType.simpleString()
    names = ["part", "row", "id", "steps", "others"]
    sent = texts.mapInArrow(send, f"part long, row long, id {kind}, steps binary, others array<long>")
    rare = words.where(F.col("times") < int(common.times[-1])) if size else words
    asked = texts.mapInArrow(ask, "part long, code long").join(rare.hint("merge"), "code")
    return sent.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(learn, results)


def suffix_tree(
    taught: DataFrame,
    words: DataFrame,
    total: int,
    distinct: int,
    text: str,
    depth: int,
    gain: float,
    frequent: int = COMMON,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The tree as (code, times, known, base, more, left), in which the rows of a run add up.

    ``known`` is 1 for single words, whose ``base`` is the log10 of their frequency plus one.
    """
    norm = math.log10(total + distinct + 1)
    names = ["code", "times", "more", "left"]

    def rows(part: Part) -> pa.Table:
        made = []
        for codes, times, frequency, _ in part.shares():
            for k, (_, level) in enumerate(predict(codes, times, np.log10(frequency + 1) - norm, gain)):
                # pairs after a word may be counted in several parts, of which the first gives them
                own = part_of(level.contexts, part.parts) == part.number if k == 0 else np.ones(len(level.contexts), bool)
                run, context = own[level.of] & (level.times > 0), own & (level.left != 0)
                made.append([level.runs[run], level.times[run], level.more[run], np.zeros(run.sum())])
                made.append([level.contexts[context], level.all[context], np.zeros(context.sum()), level.left[context]])
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*made, strict=True)], names)

    docs = taught.select(F.lit(None).cast("long").alias("id"), F.lit(True).alias("taught"), F.col(text).alias("text"))
    zero = F.lit(0.0)
    base = F.log10(F.col("times") + 1).alias("base")
    single = words.select("code", "times", F.lit(1).alias("known"), base, zero.alias("more"), zero.alias("left"))
    longer = in_parts(docs, words, depth, frequent, part_bytes, rows, "code long, times double, more double, left double")
    return single.unionAll(longer.select("code", F.col("times").cast("long"), F.lit(0), zero, "more", "left"))


def suffix_tree_scores(
    docs: DataFrame,
    training: Column,
    id: str = "doc_id",
    text: str = "text",
    depth: int = 2,
    gain: float = 3.0,
    frequent: int = COMMON,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Scores every row with what the rows where ``training`` is true teach.

    Columns: doc_id, n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (log10 by add-one unigrams) and score (log10 by the suffix tree). Tasks hold the
    ``frequent`` most frequent words, and a part of the tree predicts ``part_bytes`` of text on average;
    neither changes a result.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(training, F.lit(False)).alias("taught"), F.col(text).alias("text"))
    words = stored(vocabulary(docs.where("taught")), "vocabulary")
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    norm = math.log10(total + distinct + 1)

    def score(part: Part) -> pa.Table:
        sums = np.zeros((4, len(part.rows)))
        for codes, times, frequency, text in part.shares():
            best = base = np.log10(frequency + 1) - norm
            for best, _ in predict(codes, times, base, gain):
                pass
            own = text >= 0
            for total_of, values in zip(sums, (np.ones(len(text)), frequency > 0, base, best), strict=True):
                total_of += np.bincount(text[own], values[own], len(part.rows))
        met = sums[0] > 0
        made = pa.table([pa.array(part.rows[met]), pa.nulls(met.sum(), part.texts["id"].type), *map(pa.array, sums[:, met])], names)
        return pa.concat_tables([part.texts, made], promote_options="default")

    names = ["row", "id", "n_tokens", "n_known", "base_score", "score"]
    kind = docs.schema["id"].dataType.simpleString()
    results = f"row long, id {kind}, n_tokens double, n_known double, base_score double, score double"
    scored = in_parts(docs, words, depth, frequent, part_bytes, score, results)
    return scored.groupBy("row").agg(F.first("id", True).alias("doc_id"), *(F.sum(c).alias(c) for c in names[2:])).select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
