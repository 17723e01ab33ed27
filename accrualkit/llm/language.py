"""Language of web pages, from several pieces of evidence weighed by Bayes' rule.

Evidence: how likely the visible text is in each language, by letter triples; the language that the
page's markup declares; the suffix of its address; and which languages its host publishes in. How
far declarations and suffixes can be trusted is counted over all pages by grouped aggregation. A
host's prior is its own count smoothed with its domain's, and that with all pages', so hosts with
few pages lean on what is known above them. Counts are summed before they are shuffled, so a host
with a third of all pages is one row per task.

Defined results: a null or empty page is judged by the other evidence; a null address has the host
and suffix ""; repeated rows are judged alike; an empty table gives an empty result. A model that was
taught nothing knows no language: all languages are null.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrualkit.llm.texts import map_texts, stored

OPENING = re.compile(r"<(?:(script|style)\b|(!--))?", re.IGNORECASE)
#: What ends the hidden stretch after each opening; any other tag ends at the next bracket.
CLOSING = {
    "script": re.compile(r"</script\s*>", re.IGNORECASE),
    "style": re.compile(r"</style\s*>", re.IGNORECASE),
    "!--": re.compile("-->"),
    "": re.compile(">"),
}
CELLS = 1 << 16


@dataclass
class TextModel:
    """Log-likelihoods of hashed letter triples: a row for each language."""

    languages: list[str]
    table: np.ndarray

    def likelihoods(self, text: str, most: float = 40.0) -> np.ndarray:
        """Log-likelihood of a text in each language, from 0 for the best.

        Neighbouring triples depend on each other, so a text counts like ``most`` triples at most.
        """
        cells = triples(text)
        if not len(cells):
            return np.zeros(len(self.languages))
        counts = np.bincount(cells, minlength=CELLS)
        mean = self.table @ counts / len(cells)
        return (mean - mean.max()) * min(len(cells), most)


def visible_text(page: str) -> str:
    """The page with a space for each tag, comment, script and style.

    What is never closed hides only its own tag. The next end of each kind is remembered, so a page is
    read in time linear in its length, however many openings it has.
    """
    ahead: dict[str, re.Match | None] = {}

    def end_of(kind: str, start: int) -> int | None:
        if kind not in ahead or (ahead[kind] and ahead[kind].start() < start):
            ahead[kind] = CLOSING[kind].search(page, start)
        return ahead[kind].end() if ahead[kind] else None

    parts, at = [], 0
    while opening := OPENING.search(page, at):
        kind = (opening[1] or opening[2] or "").lower()
        end = end_of(kind, opening.end()) or end_of("", opening.start())
        if end is None:
            break
        parts += page[at : opening.start()], " "
        at = end
    return "".join(parts) + page[at:]


def triples(text: str) -> np.ndarray:
    """Cells of a text's letter triples."""
    plain = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    code = np.frombuffer(f" {plain} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    return (code[:-2] * 31337 + code[1:-1] * 257 + code[2:]) % CELLS if plain else code[:0]


def learn(texts: Sequence[str], languages: Sequence[str]) -> TextModel:
    """Count letter triples of labelled texts."""
    names = sorted(set(languages))
    counts = np.full((len(names), CELLS), 0.5)
    for text, language in zip(texts, languages, strict=True):
        counts[names.index(language)] += np.bincount(triples(text), minlength=CELLS)
    return TextModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)))


def labelled_sample(docs: DataFrame, per_language: int = 300) -> tuple[list[str], list[str]]:
    """Texts and languages of up to ``per_language`` documents of each language, chosen by hash."""
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = docs.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("nth", nth)
    picked = picked.where(F.col("nth") <= per_language).select("doc_id", "lang").distinct()
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"])
    rows = rows.dropDuplicates(["doc_id", "lang"]).collect()
    return [r.text or "" for r in rows], [r.lang for r in rows]


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, without port; "" if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def trust(pages: DataFrame, evidence: str, languages: list[str]) -> DataFrame:
    """For each value of the evidence, the log-probability of seeing it in each language."""
    sums = pages.groupBy(evidence).agg(*(F.sum(F.col("text_odds")[i]).alias(f"n{i}") for i in range(len(languages))))
    whole = Window.partitionBy()
    odds = [F.log((F.col(f"n{i}") + 0.1) / (F.sum(f"n{i}").over(whole) + 1)) for i in range(len(languages))]
    return sums.select(evidence, F.array(*odds).alias(f"{evidence}_odds"))


def host_priors(pages: DataFrame, languages: list[str], weight: float = 5.0) -> DataFrame:
    """(host, host_odds): each host's languages, smoothed with its domain's and with all pages'."""
    each = range(len(languages))
    add = lambda rows, *by: rows.groupBy(*by).agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in each))
    rows = pages.select("host", "domain", *(F.col("text_odds")[i].alias(f"n{i}") for i in each))
    hosts = add(rows, "host", "domain")
    domains = add(hosts, "domain").select("domain", *(F.col(f"n{i}").alias(f"d{i}") for i in each))
    total = add(domains.select(*(F.col(f"d{i}").alias(f"n{i}") for i in each))).select(
        *(F.col(f"n{i}").alias(f"t{i}") for i in each)
    )
    known = hosts.join(domains, "domain").crossJoin(F.broadcast(total))
    size = lambda k: reduce(lambda a, b: a + b, (F.col(f"{k}{i}") for i in each))
    top = lambda i: (F.col(f"t{i}") + 1) / (size("t") + len(languages))
    middle = lambda i: (F.col(f"d{i}") + weight * top(i)) / (size("d") + weight)
    return known.select("host", F.array(*(F.log((F.col(f"n{i}") + weight * middle(i)) / (size("n") + weight)) for i in each)).alias("host_odds"))


def page_languages(
    pages: DataFrame, model: TextModel, id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """(page_id, url, language, confidence, text_language, declared) of each page."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        def work(texts: list[str]) -> Sequence[Sequence]:
            logs = [model.likelihoods(visible_text(t)) for t in texts]
            return [logs, [np.exp(x) / np.exp(x).sum() for x in logs]]

        return work

    host = host_of(F.col(url))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1))
    source = pages.select(
        F.col(id).alias("page_id"),
        F.col(url).alias("url"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        declared.alias("declared"),
        F.col(html).alias("html"),
    )
    if not model.languages:
        nothing = {"language": "string", "confidence": "double", "text_language": "string"}
        return source.select("page_id", "url", *(F.lit(None).cast(t).alias(c) for c, t in nothing.items()), "declared")
    keep = source.columns[:-1]
    read = stored(map_texts(source, keep, "html", make, "text_logs array<double>, text_odds array<double>"), "pages")
    joined = read
    for part, by in (
        (trust(read, "declared", model.languages), "declared"),
        (trust(read, "suffix", model.languages), "suffix"),
        (host_priors(read, model.languages), "host"),
    ):
        joined = joined.join(part, by)
    each = range(len(model.languages))
    parts = ("text_logs", "declared_odds", "suffix_odds", "host_odds")
    scores = F.array(*(reduce(lambda a, b: a + b, (F.col(p)[i] for p in parts)) for i in each))
    names = F.array(*map(F.lit, model.languages))
    best = lambda of: F.element_at(names, F.array_position(of, F.array_max(of)).cast("int"))
    spread = reduce(lambda a, b: a + b, (F.exp(F.col("scores")[i] - F.array_max("scores")) for i in each))
    return joined.withColumn("scores", scores).select(
        "page_id",
        "url",
        best(F.col("scores")).alias("language"),
        (1 / spread).alias("confidence"),
        best(F.col("text_odds")).alias("text_language"),
        "declared",
    )
