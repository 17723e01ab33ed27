"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton finds the places where personal data can be: at-signs, address schemes and
words that announce an account. From each anchor a small parser expands to both sides and validates
what it has. Numbers (network addresses, cards, telephones) are anchored at their digits.

Kinds: ``email``, ``ip``, ``card`` (12 to 19 digits that pass the Luhn test), ``phone`` (9 to 15
digits after a plus), ``url`` (a web address), ``account`` (a number after a word such as "IBAN").
Spans are in code points, their end is exclusive; spans of one kind do not overlap.

Defined results: null and empty texts hold none; repeated rows have equal spans; texts are read
whole, in time linear in their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
from pyspark.sql import DataFrame

from accrualkit.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "url", "account")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it, so a long run of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[^\s<>\"'`]+")
# White space is never given back, so a long stretch of it is read once.
ACCOUNT = re.compile(r"(?i:\s*+(?:no|nr|number|id)\b\.?)?\s*+[:=#]?\s*+([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})")
SCHEMES = ("http://", "https://", "ftp://")
#: Words that announce an account or identity number.
CUES = ("iban", "account", "acct", "passport", "ssn", "konto", "compte", "cuenta")

Span = tuple[str, int, int]


def anchors() -> ahocorasick.Automaton:
    """Finds at-signs, schemes and cues, the latter in lower, upper and title case."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.title()):
            automaton.add_word(form, ("account", len(form)))
    automaton.make_automaton()
    return automaton


def email_at(text: str, at: int, floor: int) -> tuple[int, int] | None:
    """The e-mail address around an at-sign; it may not start before ``floor``."""
    start = at
    while start > floor and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def account_after(text: str, end: int) -> tuple[int, int] | None:
    """The number after a cue: six or more digits, with letters and single separators among them."""
    found = ACCOUNT.match(text, end)
    if not found:
        return None
    parts = re.finditer(r"[A-Za-z0-9]+", found[1])
    last = max((m.end() for m in parts if any(c.isdigit() for c in m[0])), default=0)
    start = found.start(1)
    return (start, start + last) if sum(c.isdigit() for c in found[1][:last]) >= 6 else None


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of those before it."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def anchored(text: str, automaton: ahocorasick.Automaton) -> Iterator[Span]:
    """Spans that start from an anchor."""
    floor = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in automaton.iter(text):
        end = last + 1
        if end <= floor[kind]:
            continue
        if kind == "email":
            span = email_at(text, last, floor[kind])
        elif kind == "url":
            rest = ADDRESS.match(text, end)
            span = (end - size, end + len(rest[0].rstrip(".,;:!?)"))) if rest else None
        else:
            own_word = end == size or not text[end - size - 1].isalnum()
            span = account_after(text, end) if own_word else None
        if span:
            floor[kind] = span[1]
            yield kind, *span


def numbers(text: str) -> Iterator[Span]:
    """Network addresses, cards and telephone numbers."""
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()


def find(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans of a text by start, then in the order of KINDS."""
    return sorted([*anchored(text, automaton), *numbers(text)], key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``found``: the spans of each text as (kind, start, end)."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        automaton = anchors()
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(t, automaton)] for t in texts]]

    return map_texts(docs, keep, text, make, "found array<struct<kind:string,start:long,end:long>>")
