"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

A text is cut into pieces by the vocabulary's split pattern. Within a piece, an Aho-Corasick
automaton gives the longest token at every position. The encoder takes it if the token before can
stand next to it, otherwise it tries the next shorter one or steps back. Two tokens can stand side
by side if merging their joined text by rank would keep the border; this is remembered per pair. No
position is left twice, so the time is linear in the piece's length and the tokens are exactly
those of merging by rank. Decoding reads each token's bytes from one buffer by an offset table.

Defined results: null and empty texts have no tokens; texts may hold the vocabulary's added tokens,
which are encoded as such; repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from accrualkit.llm.texts import map_texts

#: The split pattern of byte-level vocabularies.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def quick_pattern() -> re.Pattern[str]:
    """The same pattern for texts without letters above U+FFFF, in a form that is matched faster."""
    letters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    spans = {k: regex.findall(rf"{k}+", letters) for k in (r"\p{L}", r"\p{N}", r"\s")}
    word, number, space = ("".join(f"{re.escape(s[0])}-{re.escape(s[-1])}" for s in found) for found in spans.values())
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{word}]+| ?[{number}]+| ?[^{space}{word}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


QUICK_PIECE = quick_pattern()
ASTRAL = re.compile("[\U00010000-\U0010ffff]")

#: Pieces, and pairs of tokens, remembered in a task.
REMEMBERED = 1 << 19


def trim(known: dict) -> None:
    """Forgets the newer half of what is remembered if it is too much; frequent entries came first."""
    if len(known) > REMEMBERED:
        for key in list(islice(reversed(known), len(known) // 2)):
            del known[key]


def byte_letters() -> dict[int, str]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class Remembered(dict):
    """Values of pieces, made when they are first asked for."""

    def __init__(self, make: Callable[[str], bytes | str]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, piece: str) -> bytes | str:
        self[piece] = value = self.make(piece)
        return value


class BytePairCodec:
    """Encoder and decoder of one vocabulary.

    Inside, a token's number is its rank: first the single bytes, then the merges in their order.
    """

    def __init__(self, definition: str) -> None:
        made = json.loads(definition)
        self.letters = byte_letters()
        vocabulary = made["model"]["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in made["model"]["merges"]]
        tokens = [*self.letters.values(), *(a + b for a, b in pairs)]
        rank = {t: i for i, t in enumerate(tokens)}
        self.halves = [(i, i) for i in range(256)] + [(rank[a], rank[b]) for a, b in pairs]
        self.merged = {half: i for i, half in enumerate(self.halves) if i > 255}
        self.lengths = [len(t) for t in tokens]
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), None) for t in tokens]
        self.packed_id = [np.int32(vocabulary[t]).tobytes() for t in tokens]
        self.automaton = ahocorasick.Automaton()
        for t, i in rank.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.packed = Remembered(self.encoded)
        self.written = Remembered(lambda piece: ",".join(map(str, np.frombuffer(self.packed[piece], np.int32).tolist())))

        added = {x["content"]: x["id"] for x in made["added_tokens"]}
        self.added = {t: np.int32(i).tobytes() for t, i in added.items()}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        byte_of = {letter: b for b, letter in self.letters.items()}
        spelled = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if t not in added}
        spelled |= {i: t.encode() for t, i in added.items()}
        self.offsets = np.cumsum([0] + [len(spelled.get(i, b"")) for i in range(max(spelled) + 1)])
        self.buffer = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(max(spelled) + 1)), np.uint8)

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens by rank gives back the two."""
        a, b, limit = left, right, len(self.halves)
        while True:
            joined = self.merged.get((a, b))
            if joined is not None and joined < limit:
                fits = False
                break
            # Undo the later of both merges; of two single bytes none is left to undo.
            if a > b and a > 255:
                a, limit = self.halves[a][1], a
            elif b > 255:
                b, limit = self.halves[b][0], b + 1
            else:
                fits = True
                break
        self.fits[left, right] = fits
        return fits

    def encoded(self, piece: str) -> bytes:
        """A piece's token ids, or that of an added token, as 32-bit numbers."""
        if piece in self.added:
            return self.added[piece]
        return b"".join([self.packed_id[t] for t in self.encode_piece(piece)])

    def encode_piece(self, piece: str) -> list[int]:
        """Ranks of a piece's tokens."""
        text = piece.encode().decode("latin-1").translate(self.letters)
        lengths, longest = self.lengths, [0] * len(text)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - lengths[token]] = token
        out: list[int] = []
        size, shorter, fits = len(text), self.shorter, self.fits
        open_ends = bytearray(b"\x01") * (size + 1)
        at, token = 0, longest[0]
        while at < size:
            end = at + lengths[token]
            good = open_ends[end]
            if good and out:
                pair = (out[-1], token)
                good = fits.get(pair)
                if good is None:
                    good = self.side_by_side(*pair)
            if good:
                out.append(token)
                at = end
                if at < size:
                    token = longest[at]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                open_ends[at] = 0
                token = out.pop()
                at -= lengths[token]
        return out

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """A text's token ids, as an array and as decimal numbers joined by commas."""
        for known in (self.packed, self.written, self.fits):
            trim(known)
        pieces: list[str] = []
        for part in self.parts.split(text) if self.parts and self.parts.search(text) else [text]:
            pieces += [part] if part in self.added else (PIECE if ASTRAL.search(part) else QUICK_PIECE).findall(part)
        ids = np.frombuffer(b"".join(map(self.packed.__getitem__, pieces)), np.int32)
        return ids, ",".join(map(self.written.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of token ids."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        before = np.cumsum(lengths) - lengths
        return self.buffer[np.repeat(starts - before, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def codec_of(definition: str) -> BytePairCodec:
    """The codec of a vocabulary; a worker process keeps it, and what it remembers, between tasks."""
    return BytePairCodec(definition)


def token_ids(docs: DataFrame, definition: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``tokens``, the ids of each text."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        codec = codec_of(definition)
        return lambda texts: [[codec.encode(t)[0] for t in texts]]

    return map_texts(docs, keep, text, make, "tokens array<int>")


def round_trip(docs: DataFrame, definition: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Encodes and decodes each text: ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""

    def make() -> Callable[[list[str]], Sequence[Sequence]]:
        codec = codec_of(definition)

        def work(texts: list[str]) -> Sequence[Sequence]:
            counts, ids_hash, text_hash = [], [], []
            for t in texts:
                ids, written = codec.encode(t)
                counts.append(len(ids))
                ids_hash.append(sha256(written.encode()).hexdigest())
                decoded = codec.decode(ids).decode("utf-8", "replace")
                text_hash.append(sha256(decoded.encode()).hexdigest())
            return counts, ids_hash, text_hash

        return work

    return map_texts(docs, keep, text, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
