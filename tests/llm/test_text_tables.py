"""Text operators over small tables with nulls, repeated rows, long texts and clashing column names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from accrualkit.llm import suffix_model, toxicity
from accrualkit.llm.decontamination import contamination
from accrualkit.llm.language import learn, page_languages
from accrualkit.llm.near_duplicates import near_duplicates, one_of_each_group
from accrualkit.llm.personal_data import personal_data
from accrualkit.llm.quality import quality
from accrualkit.llm.suffix_model import run_codes, suffix_tree, suffix_tree_scores, vocabulary, words_of
from accrualkit.llm.texts import perhaps_known

SCHEMA = "doc_id long, text string, score string, text_hash string, words string, row string"


def made(count=60, seed=2):
    """Made-up texts: random ones, near copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 80))) for _ in range(count)]
    for i in range(0, count, 6):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i]]
    return [*enumerate(texts), (None, None), (None, "w1 w2"), (900, ""), (901, "!?"), (3, texts[3]), (902, "w5 " * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in made()], SCHEMA).cache()


def test_near_duplicates_equal_brute_force(docs):
    rows = made()
    sets = []
    for _, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = Counter((rows[i][0], sum(linked(s, t) for t in sets) - bool(s)) for i, s in enumerate(sets))
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == links
    group = {r.doc_id: r.group_id for r in found if r.doc_id is not None}
    for i, own in zip((i for i, _ in rows), sets, strict=True):
        near = [j for (j, _), other in zip(rows, sets, strict=True) if j is not None and linked(own, other)]
        assert i is None or all(group[j] == group[i] for j in near)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({(r.group_id, r.group_hash) for r in found})


def test_contamination_equals_brute_force(spark, docs):
    rows = made()
    items = [(1, " ".join(rows[5][1].split()[:14])), (2, "w1 w2"), (3, None), (4, ""), (5, rows[8][1].upper())]
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    words = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    windows = {tuple(words(t)[i : i + 10]) for _, t in items if words(t) for i in range(max(1, len(words(t)) - 9))}
    expected = Counter()
    for i, text in rows:
        own, hit = words(text), set()
        for w in windows:
            hit |= {k for at in range(len(own)) if tuple(own[at : at + len(w)]) == w for k in range(at, at + len(w))}
        expected[i, len(own), len(hit)] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in found.collect()) == expected
    near = spark.createDataFrame([(1, "alpha beta gamma delta")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "alpha gamma beta delta")], "item_id long, text string")
    assert contamination(near, item).first().n_hit == 0
    assert contamination(near, item, slack=1).first()["items"] == ["7"]


def test_contamination_finds_letters_whose_lower_case_varies(spark):
    text = "\u0394.\u03a3. alpha"  # a final capital sigma has a lower case of its own
    doc = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert contamination(doc, doc, item_id="doc_id").first().n_hit == 3


def test_suffix_tree_base_scores_are_exact(docs):
    rows = made()
    training = [t for i, t in rows if i is not None and i % 3]
    counts = Counter(w for t in training for w in [*t.split(), "\n"])
    total = counts.total()
    found = suffix_tree_scores(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).collect()
    expected = sorted(
        (len(w), sum(c in counts for c in w), round(sum(math.log10((counts[c] + 1) / (total + len(counts) + 1)) for c in w), 6))
        for w in ([*(t or "").split(), "\n"] for _, t in rows)
    )
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in found)


def test_suffix_tree_contexts_help_on_held_out_texts(spark):
    follows = {i: [(7 * i + k) % 50 for k in (1, 5)] for i in range(50)}

    def chain(rng):
        word, words = rng.randrange(50), []
        for _ in range(40):
            words.append(f"w{word}")
            word = rng.choice(follows[word])
        return " ".join(words)

    rng = random.Random(4)
    texts = spark.createDataFrame([(i, chain(rng)) for i in range(400)], "doc_id long, text string")
    found = suffix_tree_scores(texts, F.col("doc_id") < 300).where("doc_id >= 300").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] / found[1] < 0.4  # two equally likely words follow each of fifty


def test_suffix_tree_chances_add_up_to_one(spark):
    texts = ["a b a b c", "a b c", "b a b c d", "", "a b d"]
    counts = Counter(w for t in texts for w in words_of(t))
    taught = spark.createDataFrame([(t,) for t in texts], "text string")
    total, distinct = counts.total(), len(counts)
    tree = suffix_tree(taught, vocabulary(taught), total, distinct, "text", depth=2, gain=0.0)
    base, more, left = Counter(), Counter(), Counter()
    for r in tree.collect():
        base[r.code] += r.base
        more[r.code] += r.more
        left[r.code] += r.left

    def score(before, word):
        codes = [level.tolist() for level in run_codes([*before, word], 2)]
        runs = [level[-1] for level in codes[1:] if level]
        contexts = [level[-2] for level in codes[:-1] if len(level) > 1]
        return base[codes[0][-1]] - math.log10(total + distinct + 1) + sum(more[r] for r in runs) + sum(left[c] for c in contexts)

    for before in ([], [b"a"], [b"a", b"b"], [b"b", b"a", b"b"], [b"new"]):
        assert math.isclose(sum(10 ** score(before, w) for w in [*counts, b"unknown"]), 1)


def test_suffix_tree_keeps_rare_contexts(docs):
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    scores = lambda **how: sorted((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in suffix_tree_scores(docs, training, **how).collect())
    assert scores(frequent=20) == scores()


def test_suffix_tree_scores_are_the_same_however_it_is_dealt(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{int(40 * rng.random() ** 3)}" for _ in range(rng.randrange(60))) for _ in range(200)]  # made-up words
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, texts[0]])], "doc_id long, text string").repartition(3)
    training = F.col("doc_id") % 5 != 0
    scores = lambda **how: {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in suffix_tree_scores(docs, training, **how).collect()}
    whole = scores()
    assert len(whole) == 202
    assert scores(part_bytes=1000) == scores(part_bytes=1000, frequent=10) == whole

    taught = docs.where(training)
    counts = Counter(w for t in taught.collect() for w in words_of(t.text))
    how = (taught, vocabulary(taught), counts.total(), len(counts), "text", 2, 3.0)
    rows = lambda **dealt: Counter((r.code, r.times, round(r.base + r.more + r.left, 6)) for r in suffix_tree(*how, **dealt).collect())
    assert rows(part_bytes=1000) == rows()


def test_suffix_tree_stores_less_than_the_texts(spark, monkeypatch):
    rng = random.Random(5)
    texts = [(i, " ".join(f"word{int(3000 * rng.random() ** 2)}" for _ in range(500))) for i in range(200)]  # made-up words
    size, write = [], suffix_model.stored

    def stored(rows, name):
        made = write(rows, name)
        size.append(sum(Path(unquote(urlparse(f).path)).stat().st_size for f in made.inputFiles()))
        return made

    monkeypatch.setattr(suffix_model, "stored", stored)
    assert suffix_tree_scores(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True)).count() == 200
    assert 0 < sum(size) < sum(len(t) for _, t in texts)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == quality(none).count() == personal_data(none).count() == 0
    assert suffix_tree_scores(none, F.lit(True)).count() == 0


def test_page_language_weighs_the_evidence(spark):
    model = learn(["the cat and the dog", "der hund und die katze"] * 5, ["en", "de"] * 5)
    pages = [(i, "https://a.example.de/x", f"<html lang=de><p>der hund und die katze {i}") for i in range(20)]
    pages += [(50, "https://a.example.de/y", None), (51, None, "<p>the cat and the dog"), (52, None, None)]
    found = {r.page_id: r.language for r in page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(found) == 23 and found[3] == found[50] == "de" and found[51] == "en"


def test_toxicity_learns_from_every_labelled_text(spark):
    rng = random.Random(11)
    plain, rude = [f"word{i}" for i in range(60)], [f"oaf{chr(97 + i) * 3}" for i in range(12)]  # made-up vocabulary
    rude = [w[::-1] for w in rude]
    rows = [(i, " ".join(rng.choices(plain, k=30) + rng.sample(rude, 1) * (i % 2)), i % 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    # Most texts are beyond those that are gone through in one place.
    model = toxicity.train_on_all(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 2400"), F.lit(True), per_class=400)
    assert {*rude} <= {*model.ids}
    right = (model.score([t for _, t, _ in rows[2400:]]) >= 0.5) == [bool(x) for *_, x in rows[2400:]]
    assert right.mean() > 0.9


@pytest.mark.parametrize("bits", [1 << 26, 1 << 12])
def test_rows_that_may_be_known(spark, bits):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id) as id", "id as n")
    left = {r.n for r in perhaps_known(rows, rows.where("n % 50 < 2"), "id", bits).collect()}
    assert {n for n in range(5000) if n % 50 < 2} <= left
    assert len(left) < 600
