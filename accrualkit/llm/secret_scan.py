"""Secrets in texts: patterns for known forms, and a conditional random field for the rest.

Patterns find assignments to names such as "password", access key ids and long hexadecimal strings.
Beside them, a linear-chain conditional random field tags tokens as the beginning of a secret, its
inside, or outside, so a secret can have several words. Its features are a token's shape and length,
the words on both sides, how far back a cue word such as "key" is, and whether the file looks like
code. It judges every token of a text, and the text's best tags are decoded by Viterbi. Tokens that no
good enough run can hold are outside in every best path, so only the stretches between them are decoded.

The field is trained in numpy on lines composed from templates with random values, and on what it gets
wrong in a bounded sample of real texts, where only what the patterns find counts as secret. So words
that are merely rare are learned as harmless.

Kinds: ``assign``, ``access``, ``hex`` and ``field``. Spans are in code points, their end is
exclusive. A stretch that a pattern covers gets no ``field`` span.

Defined results: null and empty texts hold none; repeated rows have equal spans.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, count, groupby, islice, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accrualkit.llm.texts import few_rows, map_texts

KINDS = ("assign", "access", "hex", "field")
ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CUES = "access auth authorization bearer code credential credentials key login pass passcode passphrase password pin private pwd secret token"
CUE_WORDS = frozenset(CUES.split())
CUE = re.compile(rf"(?<![a-z])(?:{CUES.replace(' ', '|')})(?![a-z])", re.IGNORECASE | re.ASCII)
# Combining accents are part of a word. An equals sign belongs to a token only at its end, as padding.
# The first choice finds nothing that the second doesn't; it is only faster for ASCII.
TOKEN = re.compile(r"[0-9A-Za-z_+/-]++(?![=\x80-\U0010FFFF])|[\w\u0300-\u036F+/-]+(?:==?(?![\w+/=-]))?|[^\s\w+/-]")
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 14
#: What a word can be to a token: itself, one of the words before, just before, one of the words after, just after.
WORD, NEAR, AFTER, AHEAD, BEFORE = (zlib.crc32(name) for name in (b"word ", b"near ", b"after ", b"ahead ", b"before "))
ROLES = (WORD, NEAR, AFTER, AHEAD, BEFORE)
#: Tokens remembered with their weights in a task.
REMEMBERED = 1 << 18
#: Code points of the texts that are judged together, without the first of them, which may be longer.
TOGETHER = 1 << 18
#: What stands between texts that are judged together: more tokens than any feature looks back.
GAP = ("",) * 9

Span = tuple[str, int, int]

#: Composed lines: {s} is a secret, {n} is harmless, {w} are common words. All values are random.
TEMPLATES = {
    "code": [
        'auth = "{s}"', "Authorization: Bearer {s}", "export KEY={s}", "private_key: {s}", "credentials {s}", "pwd={s}",
        "access key {s}", "passphrase: {s}", "login: admin pass: {s}", 'client_id = "{n}"', "commit {n}", "version = {n}",
        "build {n}", "request id {n}", "sha {n}", "key = {w}", "def {n}(key, code):", "import {n}", "auth = {n}()",
    ],
    "text": [
        "my key is {s}", "log in with {s} today", "the code {s} opens it", "{s} is my passphrase", "the passphrase is {s}",
        "the pass is {s}, {w}", "order {n} was sent", "call {n} now", "see page {n} for more", "invoice {n} of may", "on {n} we met",
        "file {n} is new", "{w} {n} {w}", "{w} key {w}", "{w} the code {w}", "{w} access to {w}", "the key is {w}", "{w} private {w}",
        "the secret {w}", "{w} pass {w}", "{w} login {w}", "{w} password {w}", "{w} token {w}", "the code is {w}",
    ],
}
COMMON = (
    "the of and to in is for on that with as it was are be this by from at have or not you we they can will one all more when "
    "about their which time people other some new first work also after years over most many find need used use made very where "
    "system important public school between water through being number company family business government different without"
).split()


@dataclass
class Field:
    """Feature weights by hash bucket and tag, and weights of a tag after another."""

    weights: np.ndarray
    steps: np.ndarray

    def potentials(self, features: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in features])

    def tags(self, features: list[list[int]], possible: Sequence[bool]) -> list[int]:
        """The best tags by Viterbi."""
        return self.decoded(self.potentials(features), possible)

    def decoded(self, score: np.ndarray, possible: Sequence[bool]) -> list[int]:
        """The best tags for given potentials, which are changed."""
        score[~np.asarray(possible), 1:] = -1e9
        score[0, INSIDE] = -1e9
        back = np.zeros(score.shape, np.int64)
        for i in range(1, len(score)):
            options = score[i - 1][:, None] + self.steps
            back[i] = options.argmax(axis=0)
            score[i] += options.max(axis=0)
        out = [int(score[-1].argmax())]
        for i in range(len(score) - 1, 0, -1):
            out.append(int(back[i, out[-1]]))
        return out[::-1]


class Kinds(dict):
    """Maps letters to a or A, vowels to e or E, digits to 0 and all else to -, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        kind = "-" if not (c.isascii() and c.isalnum()) else "0" if c.isdigit() else "e" if c in "aeiouyAEIOUY" else "a"
        self[code] = kind.upper() if c.isupper() else kind
        return self[code]


KIND = Kinds()


@lru_cache(1 << 16)
def pattern_look(kinds: str) -> tuple[str, int, int]:
    """Which kinds of letters a token has and how often the kind changes, its length, and its longest run without a vowel."""
    hard = min(max(map(len, re.split("[eE]", kinds))), 7)
    kinds = kinds.replace("e", "a").replace("E", "A")
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    return "".join(sorted(set(kinds))) + f"/{min(changes * 4 // len(kinds), 3)}", min(len(kinds) // 4, 12), hard


def bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def word_bucket(role: int, word: str) -> int:
    """The bucket of a word in one of the ROLES. Of a word just before or just after, the first letters count."""
    return zlib.crc32((word[:13] if role in (AFTER, BEFORE) else word).encode(), role) % BUCKETS


def look_features(form: str, size: int, hard: int) -> list[str]:
    return ["any", f"form {form}", f"size {size}", f"both {form} {size}", f"hard {hard} {size}"]


def features_of(tokens: Sequence[str], code: bool) -> list[list[int]]:
    """Feature buckets of each token: shape, length, the words on both sides, cues, and the file's look."""
    out, cue = [], 9
    low = [t.lower() for t in tokens]
    for i, token in enumerate(tokens):
        own = pattern_look(token.translate(KIND))
        form = own[0]
        before, after = low[max(i - 4, 0) : i], low[i + 1 : i + 4]
        loud = [t.isalpha() and t.isupper() for t in tokens[max(i - 2, 0) : i + 3]]
        names = [*look_features(*own), f"varied {min(len(set(token)) // 4, 6)}"]
        names += [f"code {code} {form}", f"cue {cue} {form}", f"loud {min(sum(loud), 3)} {form}"]
        words = [(NEAR, w) for w in [w for w in before if w.isalpha()][-2:]] + [(AFTER, low[i - 1] if i else "")]
        words += [(AHEAD, w) for w in [w for w in after if w.isalpha()][:2]] + [(BEFORE, low[i + 1] if i + 1 < len(low) else "")]
        words += [(WORD, low[i])] * (len(token) < 12)
        out.append([*map(bucket, names), *(word_bucket(*w) for w in words)])
        cue = 0 if CUE.search(token) else min(cue + 1, 9)
    return out


def possible_secrets(tokens: Sequence[str]) -> list[bool]:
    """All tokens but single marks can be secrets."""
    return [t[0].isalnum() or len(t) > 1 for t in tokens]


def composed(rng: np.random.Generator, lines: int) -> list[tuple[list[list[int]], list[int], list[bool]]]:
    """Training lines as features, tags and which tokens can be secrets."""
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    pick = lambda alphabet, n: "".join(rng.choice(alphabet, n))
    secret = [
        lambda: pick(letters, rng.integers(20, 60)),
        lambda: pick(letters[36:], rng.integers(20, 50)) + "7",
        lambda: pick(letters[:4], 3) + "_" + pick(letters, 36),
        lambda: pick(letters, 20) + "-" + pick(letters, 20),
        lambda: pick(letters[:52], rng.integers(12, 40)),
        lambda: pick(letters[26:52], rng.integers(12, 32)),
        lambda: pick(letters, rng.integers(7, 12)),
        lambda: " ".join(pick(letters, 5) for _ in range(rng.integers(3, 6))),
        lambda: " ".join(pick(letters[26:], 4) for _ in range(rng.integers(3, 6))),
    ]
    words = lambda least, most: " ".join(rng.choice(COMMON, rng.integers(least, most)))
    harmless = [
        lambda: words(2, 4).title().replace(" ", ""),
        lambda: words(2, 5).replace(" ", "-"),
        lambda: words(2, 5).replace(" ", "_"),
        lambda: words(2, 5).replace(" ", "/"),
        lambda: pick(letters[52:], rng.integers(6, 20)),
        lambda: f"20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}",
        lambda: pick(letters[26:52], rng.integers(4, 14)) + pick(letters[52:], rng.integers(1, 4)),
        lambda: "-".join(pick(letters[52:], 4) for _ in range(4)),
        lambda: pick(letters[26:52], 6) + "_" + pick(letters[26:52], 5) + "-" + pick(letters[52:], 2),
        lambda: " ".join([pick(list("Eaeonréñß"), rng.integers(2, 9))] * rng.integers(4, 20)),
    ]
    out = []
    for _ in range(lines):
        look = ("code", "text")[rng.integers(2)]
        line = TEMPLATES[look][rng.integers(len(TEMPLATES[look]))]
        true = "{s}" in line
        kinds = secret if true else harmless
        value = kinds[rng.integers(len(kinds))]()
        head, _, tail = re.sub("{w}", lambda _: words(1, 9), line.replace("{n}", value)).partition("{s}")
        if look == "text":
            head, tail = f"{words(0, 6)} {head}", f"{tail} {words(0, 6)}"
            if not true and rng.random() < 0.2:  # headings in capitals, also with accents
                head = head.upper().translate(str.maketrans("EAO", rng.choice(["EAO", "ÈAÔ", "ÉÄÖ"])))
        start, end = len(head), len(head) + len(value) * true
        found = [*TOKEN.finditer(head + value * true + tail)]
        tags = [OUTSIDE if not start <= m.start() < end else BEGIN if m.start() == start else INSIDE for m in found]
        tokens = [m[0] for m in found]
        out.append((features_of(tokens, look == "code"), tags, possible_secrets(tokens)))
    return out


def mistakes(texts: Sequence[str], reader: Reader, around: int = 12) -> Iterator[tuple[list[list[int]], list[int], list[bool]]]:
    """Where the field errs in real texts, as in ``composed``: only what the patterns find counts as secret."""
    for text in texts:
        spans, code, tokens = sorted(pattern_spans(text), key=lambda s: s[1]), looks_like_code(text), [*TOKEN.finditer(text)]
        words = [m[0] for m in tokens]
        tags, first = [OUTSIDE] * len(words), 0
        for _, start, end in spans:
            while tokens[first].end() <= start:
                first += 1
            for i in range(first, len(tokens)):
                if tokens[i].start() >= end:
                    break
                tags[i] = INSIDE if i > first else BEGIN
        given = dict(reader.tags(words, code))
        wrong = [i for i, tag in enumerate(tags) if (tag == OUTSIDE) != (i not in given)]
        done = 0
        for i in wrong:
            if i >= done:
                at, done = max(i - around, 0), i + around
                part, truth = words[at:done], tags[at:done]
                truth[0] = min(truth[0], BEGIN)
                possible = [p or t != OUTSIDE for p, t in zip(possible_secrets(part), truth, strict=True)]
                yield features_of(part, code), truth, possible


def train(texts: Sequence[str] = (), lines: int = 4000, epochs: int = 4, seed: int = 3) -> Field:
    """Fit the field to composed lines, then also to what it gets wrong in real ``texts``."""
    rng = np.random.default_rng(seed)
    field = Field(np.zeros((BUCKETS, 3)), np.zeros((3, 3)))
    field.steps[OUTSIDE, INSIDE] = -1e9
    made = composed(rng, lines)
    fit(field, made, epochs, rng)
    for _ in range(3 if len(texts) else 0):
        made += mistakes(texts, Reader(field))
        fit(field, made, 1, rng)
    return field


def fit(field: Field, made: Sequence[tuple[list[list[int]], list[int], list[bool]]], epochs: int, rng: np.random.Generator) -> None:
    """Improve the field by stochastic gradient ascent on the tags' conditional likelihood."""
    for epoch in range(epochs):
        for k in rng.permutation(len(made)):
            features, tags, possible = made[k]
            score = field.potentials(features)
            score[~np.asarray(possible), 1:] = -1e9
            score[0, INSIDE] = -1e9
            ahead, behind = score.copy(), np.zeros_like(score)
            for i in range(1, len(score)):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + field.steps, axis=0)
            for i in range(len(score) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(field.steps + (score[i + 1] + behind[i + 1])[None, :], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            rate = 0.2 / (1 + epoch)
            wrong = np.eye(3)[tags] - np.exp(ahead + behind - total)
            for f, w in zip(features, wrong, strict=True):
                np.add.at(field.weights, f, rate * w)
            for i in range(1, len(score)):
                both = ahead[i - 1][:, None] + field.steps + (score[i] + behind[i])[None, :] - total
                field.steps -= rate * np.exp(both)
                field.steps[tags[i - 1], tags[i]] += rate


class Reader:
    """Judges every token of whole texts by a field, and remembers the weights of tokens.

    All weights are taken relative to those of the tag OUTSIDE, which changes no best path.
    """

    def __init__(self, field: Field) -> None:
        self.field = field
        self.gain = field.weights[:, 1:] - field.weights[:, :1]
        forms = [f"{''.join(kinds)}/{n}" for size in range(1, 5) for kinds in combinations("-0Aa", size) for n in range(4)]
        self.forms = {form: i for i, form in enumerate(forms)}
        by_form = lambda name, values: np.array([[self.gain[bucket(f"{name} {v} {f}")] for f in forms] for v in values])
        around = by_form("cue", range(10))[:, None] + by_form("loud", range(4))
        #: By look of the text: weights for each distance of a cue, number of words in capitals, and form.
        self.around = np.concatenate([np.float32(around + own).reshape(-1, 2).T for own in by_form("code", (False, True))], axis=1)
        self.varied = self.gain[[bucket(f"varied {n}") for n in range(7)]]
        steps = field.steps - field.steps[OUTSIDE, OUTSIDE]
        #: The most that a step to BEGIN or INSIDE, and one back to OUTSIDE, can add.
        self.into = np.array([[max(steps[:, BEGIN].max(), 0)], [steps[1:, INSIDE].max()]])
        self.leave = max(steps[1:, OUTSIDE].max(), 0)
        every = product(forms, range(13), range(8))
        #: By number of a look: the weights of its features.
        self.plain = self.gain[[[*map(bucket, look_features(*look))] for look in every]].sum(axis=1)
        self.forget()

    def forget(self) -> None:
        #: By kinds of letters: the number of the look that they make.
        self.looks: dict[str, int] = {}
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.learned = self.known[""] + 1
        #: By token: weights for itself, as one of the words before, just before, one of the words after, and just after.
        self.weights = np.empty((1024, 10), np.float32)
        #: By token: number of its form, and whether it is a word, in capitals, a cue, and can be a secret.
        self.traits = np.empty((1024, 5), np.int8)
        # Where a text ends, its neighbours have weights for the missing word, and nothing else counts.
        self.weights[0], self.traits[0] = 0, 0
        self.weights[0, 4:6], self.weights[0, 8:] = self.gain[word_bucket(AFTER, "")], self.gain[word_bucket(BEFORE, "")]

    def learn(self, tokens: Sequence[str]) -> None:
        """Remember the weights and traits of new tokens."""
        start, end = self.learned, self.learned + len(tokens)
        while end > len(self.weights):
            self.weights, self.traits = (np.concatenate([x, np.empty_like(x)]) for x in (self.weights, self.traits))
        every = lambda made, kind=np.int64: np.fromiter(made, kind, len(tokens))
        low, kinds = [*map(str.lower, tokens)], [t.translate(KIND) for t in tokens]
        for k in set(kinds).difference(self.looks):
            form, size, hard = pattern_look(k)
            self.looks[k] = (self.forms[form] * 13 + size) * 8 + hard
        looks = every(map(self.looks.__getitem__, kinds))
        whole, cut = [w.encode() for w in low], [w[:13].encode() for w in low]
        hashes = [every(map(zlib.crc32, cut if role in (AFTER, BEFORE) else whole, repeat(role))) for role in ROLES]
        word, length = every(map(str.isalpha, low), bool), every(map(len, tokens))
        cue = every(map(CUE_WORDS.__contains__, low), bool)
        for i in np.flatnonzero(~word | ~every(map(str.isascii, low), bool)):
            cue[i] = CUE.search(tokens[i]) is not None
        made = self.gain.take(np.column_stack(hashes) % BUCKETS, axis=0)
        made[length >= 12, 0] = 0
        made[:, 0] += self.plain[looks] + self.varied[np.minimum(every(map(len, map(set, tokens))) // 4, 6)]
        made[~word, 1::2] = 0
        self.weights[start:end] = made.reshape(-1, 10)
        possible = (length > 1) | every(map(str.isalnum, tokens), bool)
        self.traits[start:end] = np.column_stack([looks // (13 * 8), word, word & every(map(str.isupper, tokens), bool), cue, possible])
        self.learned = end

    def gains(self, words: Sequence[str], code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much better BEGIN and INSIDE fit each token than OUTSIDE, and which tokens can be secrets.

        The words are those of several texts, with a GAP before and after each; ``code`` tells for each word
        whether its text looks like code.
        """
        if len(self.known) > REMEMBERED:
            self.forget()
        n = len(words)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, n)
        if new := len(self.known) - self.learned:
            self.learn([*islice(reversed(self.known), new)][::-1])
        out, near, after, ahead, before = self.weights.take(at, axis=0).T.copy().reshape(5, 2, n)
        form, word, loud, cue, possible = self.traits.take(at, axis=0).T.copy()
        place = np.arange(n)
        since = np.full(n, 9)
        since[1:] = np.minimum(place[:-1] - np.maximum.accumulate(np.where(cue, place, -10))[:-1], 9)
        capitals = loud.copy()
        for k in (1, 2):
            capitals[k:] += loud[:-k]
            capitals[:-k] += loud[k:]
        look = (code * 10 + since) * 4 + np.minimum(capitals, 3)
        out += self.around.take(look * len(self.forms) + form, axis=1)
        out[:, 1:] += after[:, :-1]
        out[:, :-1] += before[:, 1:]
        # Of the four tokens before and the three after, the nearest two words count.
        seen = np.zeros(n, np.int8)
        for k in range(1, 5):
            out[:, k:] += near[:, :-k] * (seen[k:] < 2)
            seen[k:] += word[:-k]
        seen[:] = 0
        for k in range(1, 4):
            out[:, :-k] += ahead[:, k:] * (seen[:-k] < 2)
            seen[:-k] += word[k:]
        return out, possible.astype(bool)

    def tags(self, words: Sequence[str], code: bool) -> list[tuple[int, int]]:
        """(place, tag) of every token of a text that is not outside in the best path."""
        return self.tags_of([words], [code])[0]

    def tags_of(self, texts: Sequence[Sequence[str]], code: Sequence[bool]) -> list[list[tuple[int, int]]]:
        """The ``tags`` of several texts, given as tokens."""
        words = [*GAP]
        for text in texts:
            words += text
            words += GAP
        sizes = np.array([*map(len, texts)])
        ends = len(GAP) + np.cumsum(sizes + len(GAP))
        gains, possible = self.gains(words, np.repeat([*code, False], [*(sizes + len(GAP)), len(GAP)]))
        # The most that a run of tokens can gain; no best path enters a run that gains nothing.
        total = np.zeros(len(words) + 1)
        np.cumsum(np.where(possible, (gains + self.into).max(axis=0), -1e6), out=total[1:])
        most = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        edges = np.flatnonzero(np.diff(possible & (most + self.leave > -0.01), prepend=False, append=False)).reshape(-1, 2)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        for (start, end), k in zip(edges.tolist(), np.searchsorted(ends, edges[:, 0], "right").tolist(), strict=True):
            last_of_text = int(ends[k]) - len(GAP)
            first_of_text = last_of_text - len(texts[k])
            first, last = max(start - 1, first_of_text), min(end + 1, last_of_text)
            score = np.zeros((last - first, 3))
            score[:, 1:] = gains[:, first:last].T
            free = possible[first:last].copy()
            free[: start - first] = free[end - first :] = False
            tagged = enumerate(self.field.decoded(score, free), first - first_of_text)
            found[k] += [(i, tag) for i, tag in tagged if tag != OUTSIDE]
        return found

    def find(self, text: str) -> list[Span]:
        """All spans of a text by start, then in the order of KINDS."""
        return next(self.find_all([text]))

    def find_all(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """The spans of each text. Several short texts are judged together, which changes no span."""
        sizes = np.cumsum([*map(len, texts)])
        for _, group in groupby(zip(texts, (sizes // TOGETHER).tolist(), strict=True), lambda t: t[1]):
            group = [text for text, _ in group]
            tagged = self.tags_of([*map(TOKEN.findall, group)], [*map(looks_like_code, group)])
            yield from map(spans_of, group, tagged)


def spans_of(text: str, tagged: Sequence[tuple[int, int]]) -> list[Span]:
    """What the patterns find in a text and what its tags mark beside it."""
    spans = pattern_spans(text)
    if tagged:
        known = sorted((s[1], s[2]) for s in spans)
        tokens = [m.span() for m in TOKEN.finditer(text)]
        covered, before = 0, -2
        for i, tag in tagged:
            start, end = tokens[i]
            while covered < len(known) and known[covered][1] <= start:
                covered += 1
            if covered < len(known) and known[covered][0] < end:
                continue
            if tag == INSIDE and before == i - 1:
                spans[-1] = ("field", spans[-1][1], end)
            else:
                spans.append(("field", start, end))
            before = i
        spans = [s for s in spans if s[0] != "field" or not one_word_again(text[s[1] : s[2]])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def pattern_spans(text: str) -> list[Span]:
    """Secrets of known forms."""
    low = text.lower()
    named = any(name in low for name in ("passw", "secret", "token", "api"))
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] if named else []
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def one_word_again(part: str) -> bool:
    """Whether a stretch is just one word repeated, which is no secret."""
    words = part.split()
    return len(words) > 1 and len(set(words)) == 1


def looks_like_code(text: str) -> bool:
    return sum(map(text.count, "{}=;")) * 100 > len(text)


def find(text: str, field: Field) -> list[Span]:
    """All spans of one text; see ``Reader.find``."""
    return Reader(field).find(text)


def secrets(docs: DataFrame, field: Field, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``found``: the spans of each text as (kind, start, end)."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        reader = Reader(field)
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in reader.find_all(texts)]]

    return map_texts(docs, keep, text, make, "found array<struct<kind:string,start:long,end:long>>")


def masked(text: str, spans: Sequence[Span], mark: str = "[secret]") -> str:
    """The text with each stretch that spans cover replaced by a mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """All rows and columns, with secrets masked in the text; null stays null."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(field)
        for batch in few_rows(batches):
            texts = batch.column(at).to_pylist()
            found = reader.find_all([t or "" for t in texts])
            texts = [t and masked(t, spans) for t, spans in zip(texts, found, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
