"""Very long texts that repeat an opening take time in proportion to their length; so do empty tables no harm."""

from __future__ import annotations

import random
import re
import time

import pytest

from accrualkit.llm.html_text import parse
from accrualkit.llm.language import labelled_sample, learn, page_languages, visible_text
from accrualkit.llm.personal_data import anchors, find

HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def test_visible_text_equals_a_plain_pattern():
    rng = random.Random(5)
    pieces = ["<script>", "</SCRIPT >", "<style a=1>", "</style>", "<!--", "-->", "<p>", "<", ">", "word ", "<!-->", "</script"]
    for _ in range(5000):
        page = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert visible_text(page) == HIDDEN.sub(" ", page), page


@pytest.mark.parametrize("opening", ["<!--", "<script>", "<style>", "<", "<a>", "</script "])
def test_long_pages_take_linear_time(opening):
    start = time.perf_counter()
    visible_text(opening * 250_000)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("text", ["iban" + " " * 1_000_000, "iban " * 200_000, "account no" + "\n" * 1_000_000 + "DE12 3456 7890"])
def test_long_white_space_after_a_cue(text):
    start = time.perf_counter()
    assert len(find(text, anchors())) == text.endswith("7890")
    assert time.perf_counter() - start < 5


def test_pages_without_any_labelled_document(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    pages = spark.createDataFrame([(1, "http://a.example/", "<html lang=de>Text"), (2, None, None)], "page_id long, url string, html string")
    model = learn(*labelled_sample(docs))
    assert sorted((r.page_id, r.language, r.declared) for r in page_languages(pages, model).collect()) == [(1, None, "de"), (2, None, "")]
    assert page_languages(pages.limit(0), model).count() == 0


@pytest.mark.parametrize("opening", ["<!--", "<![if ", "<![x[", "<a ", '<a b="', "<script>", "<", "<b>", "</p>", "&"])
def test_page_trees_take_linear_time(opening):
    start = time.perf_counter()
    parse("<p>Text</p>" + "<div>" * 20_000 + opening * 20_000)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>one<![x[ two > three", ["one three"]),
        ("<p>one<![<b>two</b>", ["onetwo"]),
        ("<p>one<!-- <p>two</p>", ["one"]),
        ("<p>one</i> two</div> three</p>four", ["one two three", "four"]),
        ("<body><p>one<body>two", ["one", "two"]),
    ],
)
def test_pages_with_broken_markup(page, texts):
    assert [text for _, text in parse(page).blocks] == texts
