"""Toxic texts, found by a small convolutional network over hashed word embeddings.

Every word, or the stem of a rare one, is looked up in an embedding table by its hash; filters that span one, two and three
words slide over the text, each keeps its highest response, and a logistic layer turns these maxima
into a probability. On texts held back from training, a threshold is set for each language, and scores
are shifted so that 0.5 is that threshold. The language is guessed from the text's own function words.

All labelled texts teach. A few thousand are gone through in one place. If there are more, the words to
know are counted over all of them, a part gives the network its start, and then every task improves it
on its own texts; the mean of the tasks' networks is the next start. The thresholds follow from counts
of all texts held back.

Scoring is one pass over the rows without a shuffle. As filters are linear, their response to a
word is a table row, so a text costs one look-up and six additions a word.

Defined results: a null or empty text has no words and scores like a text of unknown words;
repeated rows score alike; without labels of both classes every text scores 0.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrualkit.llm.texts import few_rows, map_texts, perhaps_known, stored

WORD = re.compile(r"[^\W_]+")
#: An unknown word goes by its first letters, which catches inflected forms.
STEM = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
BUCKETS = 1 << 18

#: Frequent function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as on be by this are from or an",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "le la les de des et est une du dans que qui pour pas sur au avec ne se ce",
    "es": "el la los de que y en un por con no una su para es al lo como más del",
}


@dataclass
class ToxicityModel:
    """Word 0 stands for every unknown word and for the gap between texts; its embedding is zero."""

    ids: dict[str, int]
    language: np.ndarray  # by word id: 1 and up for words of one language only, else 0
    response: list[np.ndarray]  # by width: (width, filters, ids)
    bias: np.ndarray
    weight: np.ndarray
    offset: float
    threshold: np.ndarray  # log-odds by language, 0 for none

    def log_odds(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of toxicity before calibration, and each text's language number."""
        odds, spoken = np.empty(len(texts)), np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = word_ids(text, self.ids)
            best = np.concatenate([windows(r, words).max(axis=1) for r in self.response])
            odds[i] = np.maximum(best + self.bias, 0) @ self.weight + self.offset
            votes = np.bincount(self.language[words], minlength=len(self.threshold))[1:]
            spoken[i] = votes.argmax() + 1 if votes.any() else 0
        return odds, spoken

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Probability-like scores from 0 to 1; the language's threshold lies at 0.5."""
        odds, spoken = self.log_odds(texts)
        return 1 / (1 + np.exp(-np.clip(odds - self.threshold[spoken], -500, 500)))


def word_ids(text: str, ids: dict[str, int]) -> np.ndarray:
    """The ids of a text's words, followed by a gap as wide as the widest filter."""
    words = WORD.findall(text.lower())
    out = np.zeros(len(words) + max(WIDTHS), np.int64)
    known = ids.get
    out[: len(words)] = [known(w) or known(w[:STEM] + "-", 0) for w in words]
    return out


def windows(response: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Responses of all filters of one width at every place of a text: (filters, places)."""
    n = len(words) - len(response) + 1
    out = response[0].take(words[:n], axis=1, mode="clip")
    for place in range(1, len(response)):
        out += response[place].take(words[place : place + n], axis=1, mode="clip")
    return out


def projected(words: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """What each word adds to each filter at each place: (width, filters, ids)."""
    return (filters.transpose(0, 2, 1) @ words.T).astype(np.float32)


def words_and_stems(text: str) -> set[str]:
    """The different words of a text, and their stems."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] + "-" for w in words}


def vocabulary(known: Iterable[str]) -> tuple[dict[str, int], np.ndarray]:
    """Ids of the known words and stems, by hash, and each id's language.

    Only buckets in use get an id. Function words have ids of their own behind those.
    """
    hashed = {w: zlib.crc32(w.encode()) % BUCKETS for w in known}
    rows = {bucket: i for i, bucket in enumerate(sorted(set(hashed.values())), 1)}
    ids = {w: rows[bucket] for w, bucket in hashed.items()}
    lists = [words.split() for words in FUNCTION_WORDS.values()]
    shared = Counter(w for words in lists for w in words)
    ids |= {w: len(rows) + i for i, w in enumerate(shared, 1)}
    language = np.zeros(len(rows) + len(shared) + 1, np.int64)
    for number, words in enumerate(lists, 1):
        for w in words:
            if shared[w] == 1:
                language[ids[w]] = number
    return ids, language


def fit(
    p: dict[str, np.ndarray],
    encoded: Sequence[np.ndarray],
    labels: np.ndarray,
    share: np.ndarray,
    fitted: np.ndarray,
    rng: np.random.Generator,
    epochs: int,
    decay: float,
    rate: float = 0.01,
    batch: int = 32,
) -> None:
    """Improve the parameters ``p`` with Adam on the texts numbered in ``fitted``, weighed by ``share``."""
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in p.items()}
    every = np.arange(FILTERS)
    step, steps = 0, epochs * -(-len(fitted) // batch)
    for _ in range(epochs):
        for rows in np.split(rng.permutation(fitted), range(batch, len(fitted), batch)):
            step += 1
            response = {k: projected(p["words"], p[f"filter{k}"]) for k in WIDTHS}
            best = np.empty((len(rows), len(WIDTHS), FILTERS))
            seen = {k: np.empty((k, len(rows), FILTERS), np.int64) for k in WIDTHS}
            for i, row in enumerate(rows):
                words = encoded[row]
                for j, k in enumerate(WIDTHS):
                    at = windows(response[k], words)
                    where = at.argmax(axis=1)
                    best[i, j] = at[every, where]
                    for place in range(k):
                        seen[k][place, i] = words[where + place]
            hidden = np.maximum(best + p["bias"], 0)
            odds = (hidden * p["weight"]).sum(axis=(1, 2)) + p["offset"]
            error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels[rows]) * share[rows] / len(rows)
            back = error[:, None, None] * p["weight"] * (hidden > 0)
            slope = {name: decay * x for name, x in p.items()}
            slope["offset"] = np.array([error.sum()])
            slope["weight"] += (error[:, None, None] * hidden).sum(axis=0)
            slope["bias"] += back.sum(axis=0)
            for j, k in enumerate(WIDTHS):
                for place in range(k):
                    at = seen[k][place]
                    slope[f"filter{k}"][place] += np.einsum("if,ifd->df", back[:, j], p["words"][at])
                    np.add.at(slope["words"], at, back[:, j, :, None] * p[f"filter{k}"][place].T)
            for name, x in p.items():
                mean, square = moments[name]
                mean += 0.1 * (slope[name] - mean)
                square += 0.001 * (slope[name] ** 2 - square)
                x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            p["words"][0] = 0

def start(rng: np.random.Generator, n_ids: int) -> dict[str, np.ndarray]:
    """Random parameters of a network that knows ``n_ids`` words."""
    p = {"words": rng.normal(0, 0.1, (n_ids, DIMENSIONS)), "offset": np.zeros(1)}
    p["words"][0] = 0
    p["bias"] = np.zeros((len(WIDTHS), FILTERS))
    p["weight"] = rng.normal(0, 0.5, (len(WIDTHS), FILTERS))
    for k in WIDTHS:
        p[f"filter{k}"] = rng.normal(0, 0.5, (k, DIMENSIONS, FILTERS))
    return p


def network(p: dict[str, np.ndarray], ids: dict[str, int], language: np.ndarray) -> ToxicityModel:
    """The model with these parameters, without thresholds."""
    response = [projected(p["words"], p[f"filter{k}"]) for k in WIDTHS]
    thresholds = np.zeros(len(FUNCTION_WORDS) + 1)
    return ToxicityModel(ids, language, response, p["bias"].ravel(), p["weight"].ravel(), float(p["offset"][0]), thresholds)


def train(
    texts: Sequence[str],
    toxic: Sequence[int],
    least: int = 20,
    epochs: int = 10,
    least_steps: int = 800,
    batch: int = 32,
    decay: float = 1e-3,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the network with Adam on four fifths of the texts and the thresholds on the rest.

    With few texts of a class, words that fewer than ``least`` texts hold are known too. Small sets
    are gone through more often and with more decay. If a class has too few texts to set thresholds
    by, both classes weigh the same, so that the default threshold lies between them.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(toxic, dtype=np.float64)
    sizes = np.bincount(labels.astype(np.int64), minlength=2)
    least = min(least, max(3, sizes.min() // 12))
    ids, language = vocabulary(w for w, n in Counter(w for t in texts for w in words_and_stems(t)).items() if n >= least)
    if not sizes.all():
        flat = [np.zeros((k, FILTERS, len(language)), np.float32) for k in WIDTHS]
        none = np.zeros(FILTERS * len(WIDTHS))
        return ToxicityModel(ids, language, flat, none, none, -1e9, np.zeros(len(FUNCTION_WORDS) + 1))

    p = start(rng, len(language))
    order = rng.permutation(len(texts))
    held, fitted = order[: len(texts) // 5], order[len(texts) // 5 :]
    share = (len(labels) / 2 / sizes)[labels.astype(np.int64)] if sizes.min() < 100 else np.ones(len(labels))
    epochs = max(epochs, -(-least_steps // -(-len(fitted) // batch)))
    fit(p, [word_ids(t, ids) for t in texts], labels, share, fitted, rng, epochs, max(decay, 1 / len(texts)), batch=batch)
    model = network(p, ids, language)
    odds, spoken = model.log_odds([texts[i] for i in held])
    set_thresholds(model, spoken, odds, labels[held] == 0, labels[held] == 1)
    return model


def set_thresholds(model: ToxicityModel, spoken: np.ndarray, odds: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> None:
    """Set each language's threshold from how many clean and toxic texts have which log-odds."""
    model.threshold[:] = best_threshold(odds, clean, toxic, 0.0)
    for number in range(len(model.threshold)):
        own = spoken == number
        model.threshold[number] = best_threshold(odds[own], clean[own], toxic[own], model.threshold[number])


def best_threshold(odds: np.ndarray, clean: np.ndarray, toxic: np.ndarray, default: float, least: int = 10) -> float:
    """The middle of the gap that parts both classes best; the default with few texts of a class."""
    if min(clean.sum(), toxic.sum()) < least or len(odds) < 2:
        return default
    order = np.argsort(odds)
    odds = odds[order]
    right = np.cumsum(clean[order]) / clean.sum() + 1 - np.cumsum(toxic[order]) / toxic.sum()
    cut = int(right[:-1].argmax())
    return float((odds[cut] + odds[cut + 1]) / 2)


def held_back(id: str) -> Column:
    """A fifth of the texts, by which the thresholds are set."""
    return F.pmod(F.xxhash64(F.col(id).cast("string")), F.lit(5)) == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, allowed: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, toxic, held) of every labelled row; a fifth is held back from training, by hash."""
    known = labels.where(allowed & F.col("toxic").isin(0, 1)).groupBy(F.col(id).alias("__id")).agg(F.min("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col(id).alias("__id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Both are stored, as they are read several times. Most texts have no label and needn't be shuffled.
    # The labels grow with the texts, so they are merged and never sent to every task.
    known = stored(known, "labels")
    return stored(perhaps_known(texts, known, "__id").join(known.hint("merge"), "__id").select("text", "toxic", held_back("__id").alias("held")), "labelled-texts")


def known_words(taught: DataFrame, sizes: Sequence[int], least: int = 20, part: int = 300) -> list[str]:
    """Words and stems that at least ``least`` texts and a ``part``-th of a class hold.

    As a text has so many words, their number doesn't grow with that of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spread = (Counter(), Counter())
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                spread[toxic].update(words_and_stems(text))
            for toxic, found in enumerate(spread):
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32()), "n": pa.array(found.values(), pa.int64())})

    counted = taught.select("text", "toxic").mapInArrow(count, "word string, toxic int, n long").groupBy("word", "toxic").agg(F.sum("n").alias("n"))
    enough = F.when(F.col("toxic") == 1, max(least, sizes[1] / part)).otherwise(max(least, sizes[0] / part))
    return sorted(r.word for r in counted.where(F.col("n") >= enough).select("word").distinct().collect())


def improved(p: dict[str, np.ndarray], ids: dict[str, int], taught: DataFrame, sizes: Sequence[int], rate: float, seed: int) -> dict[str, np.ndarray]:
    """The mean of the networks that the tasks make of ``p``, each on its own texts, by their number."""
    weights = sum(sizes) / 2 / np.asarray(sizes)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = {name: x.copy() for name, x in p.items()}, 0
        for batch in batches:
            texts, toxic = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            if texts:
                encoded = [word_ids(t, ids) for t in texts]
                fit(own, encoded, toxic.astype(np.float64), weights[toxic], np.arange(len(texts)), np.random.default_rng(seed), 1, 1e-3, rate)
                n += len(texts)
        if n:
            values = np.concatenate([x.ravel() for x in own.values()])
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(values)), "value": values * n, "n": np.full(len(values), n)})

    made = taught.where("not held").select("text", "toxic").mapInArrow(learn, "at long, value double, n long")
    mean = made.groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow().sort_by("at").column("value").to_numpy()
    ends = np.cumsum([x.size for x in p.values()])
    return {name: part.reshape(x.shape) for (name, x), part in zip(p.items(), np.split(mean, ends[:-1]), strict=True)}


def train_on_all(docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int = 3000, rounds: int = 2, seed: int = 7) -> ToxicityModel:
    """The network, fitted to all labelled texts; up to ``per_class`` texts of each class in one place."""
    taught = labelled_texts(docs, labels, allowed)
    counts = dict(taught.groupBy("toxic").count().collect())
    sizes = [counts.get(0, 0), counts.get(1, 0)]
    first = allowed & ~held_back("doc_id") if max(sizes) > per_class else allowed
    texts, toxic = labelled_sample(docs, labels, first, per_class)
    if max(sizes) <= per_class or not min(sizes) or len(set(toxic)) < 2:
        return train(texts, toxic)
    ids, language = vocabulary(known_words(taught.where("not held"), sizes))
    rng = np.random.default_rng(seed)
    p, own = start(rng, len(language)), np.asarray(toxic)
    share = (len(own) / 2 / np.bincount(own))[own]
    fit(p, [word_ids(t, ids) for t in texts], own.astype(np.float64), share, np.arange(len(own)), rng, max(8, 25_600 // len(own)), 1e-3)
    for k in range(rounds):
        p = improved(p, ids, taught, sizes, 0.003 / (k + 1), seed + k)
    model = network(p, ids, language)

    def judge() -> Callable[[list[str]], Sequence[Sequence]]:
        return lambda texts: model.log_odds(texts)[::-1]

    # Log-odds are rounded, so that the counts have a bounded number of rows.
    judged = map_texts(taught.where("held"), ["toxic"], "text", judge, "spoken long, odds double")
    found = judged.groupBy("spoken", F.round("odds", 2).alias("odds")).agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    set_thresholds(model, *(found[name].to_numpy() for name in ("spoken", "odds", "clean", "toxic")))
    return model


def labelled_sample(
    docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int = 3000, id: str = "doc_id", text: str = "text"
) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``per_class`` labelled rows of each class, spread evenly by hash.

    The bound makes what reaches the driver and the broadcast independent of the input's size.
    """
    known = labels.where(allowed & F.col("toxic").isin(0, 1)).select(F.col(id).alias("__id"), "toxic")
    picked = None
    for value in (0, 1):
        one = known.where(F.col("toxic") == value).orderBy(F.xxhash64("__id"), "__id").limit(per_class)
        picked = one if picked is None else picked.unionAll(one)
    rows = (
        docs.select(F.col(id).alias("__id"), F.col(text).alias("__text"))
        .join(F.broadcast(picked.dropDuplicates(["__id"])), "__id")
        .orderBy(F.xxhash64("__id"), "__id", "__text")
        .limit(2 * per_class)
        .select("__text", "toxic")
        .collect()
    )
    return [r[0] or "" for r in rows], [r[1] for r in rows]


def scorer(model: ToxicityModel) -> Callable[[], Callable[[list[str]], Sequence[Sequence]]]:
    """A function for ``map_texts`` that returns the score and the decision of every text."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        def work(texts: list[str]) -> Sequence[Sequence]:
            scores = model.score(texts)
            return scores, (scores >= 0.5).astype(np.int32)

        return work

    return make


def toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each row."""
    return map_texts(docs, keep, text, scorer(model), "score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows whose texts score below 0.5, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            scores = model.score([t or "" for t in batch.column(at).to_pylist()])
            yield batch.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(run, docs.schema)
