"""Quality rules that clean a text line by line and then judge what is left.

First each line is tested on its own: lines of symbols, shouting, navigation bars, boilerplate
notices, fragments without sentence punctuation, and repeats of earlier lines are removed. A text is
rejected if it loses more than ``most_lost`` of its words that way, or if it fails the basic tests
for length and repetition.

Defined results: null and empty texts have no words and are rejected; repeated rows are judged
alike; texts are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from accrualkit.llm.texts import SPACED_WORD, map_texts

SYMBOLS = "#*$%&|<>"
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*\s*$")
BARS = re.compile(r"(?:^|\s)[|•·»›>/](?=\s|$)")
#: Phrases of notices that are not part of a text.
NOTICES = (
    "cookie policy", "accept cookies", "privacy policy", "terms of use", "all rights reserved", "sign up", "log in",
    "subscribe", "click here", "enable javascript", "lorem ipsum", "share this",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line tests and of the final verdict."""

    symbols: float = 0.3  # symbols and exclamation marks for each word
    capitals: float = 0.7  # share of capital letters
    bars: int = 3  # separators of a navigation bar
    fragment: int = 4  # words up to which a line needs sentence punctuation
    notice: int = 30  # words up to which a line with a notice's phrase is one
    most_lost: float = 0.5

    def keeps(self, line: str, words: int) -> bool:
        """Whether a line with this many words passes on its own."""
        marks = sum(map(line.count, SYMBOLS)) + line.count("!")
        if marks > self.symbols * words and marks > 2:
            return False
        if words >= 3 and not line.islower():
            capital = sum(map(str.isupper, line))
            if capital > self.capitals * max(1, sum(map(str.isalpha, line))) and capital > 10:
                return False
        if len(BARS.findall(line)) >= self.bars:
            return False
        if words <= self.fragment and not SENTENCE_END.search(line):
            return False
        return not (words <= self.notice and any(n in line.lower() for n in NOTICES))


def clean(text: str, rules: LineRules) -> tuple[str, int]:
    """The lines that pass, each once, and how many words they have."""
    out, seen, left = [], set(), 0
    for line in text.split("\n"):
        words = len(SPACED_WORD.findall(line))
        if words and line not in seen and rules.keeps(line, words):
            out.append(line)
            left += words
        seen.add(line)
    return "\n".join(out), left


def repeated_words(words: Sequence[str]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, at, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[at] > 1)
    hit = np.zeros(len(words), bool)
    for i in range(3):
        hit[again + i] = True
    return int(hit.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if SPACED_WORD.search(line)]
    return len(lines) - len(set(lines))


def judge(text: str, rules: LineRules) -> tuple:
    """The result columns of ``quality`` for one text."""
    words = SPACED_WORD.findall(text)
    again = repeated_words(words)
    failed = len(words) < 50 or 100 * again > 50 * len(words)
    cleaned, left = clean(text, rules)
    kept = not failed and left >= (1 - rules.most_lost) * len(words)
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), sum(map(len, words)), symbols, repeated_lines(text), again, failed, kept, len(words) - left, cleaned


def quality(
    docs: DataFrame, rules: LineRules = LineRules(), keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """The ``keep`` columns with counts, the verdict ``kept`` and the ``cleaned`` text."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        return lambda texts: list(zip(*(judge(t, rules) for t in texts), strict=True)) or [[]] * 9

    return map_texts(
        docs,
        keep,
        text,
        make,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, n_lost_words long, cleaned string",
    )
