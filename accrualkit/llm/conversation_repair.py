"""Repair of the structure of conversations by a generalised LR parser.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The parser reads the turns' roles in order and may edit them at a cost: keep a turn
(0), give it the role that the grammar wants there (2), delete it (3) or insert an empty turn (2).
Blank turns and repetitions have to go; each truncated turn that stays adds 1.

The parser follows all edits at once. Its stacks form a graph: those of one turn share what lies
below them. Stacks with the same top are merged, and the cheapest edits stay, of equally cheap ones
those whose initials (K, R, D, I) come first in ASCII order. This is exact, as what is below a top
makes no difference to what may follow: every finished pair reduces to the same top.

There are few different sets of stacks, so each step is worked out once and looked up later. A
conversation takes time in proportion to its turns, and a task holds some bytes for each turn but
never a conversation's text.

Defined results: the turns of a conversation are ordered by turn number, nulls first, then by role and
a hash of role and text. Null roles and texts count as one space. Repeated rows are repetitions.
Conversations without a number form one conversation. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Tops of the stack, and where each role leads. After a pair everything read is one reduced symbol.
START, SYSTEM, USER, PAIRS = range(4)
GRAMMAR = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
COMPLETE = (START, PAIRS)
#: The role that a new or changed turn gets at each top.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", PAIRS: "user"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

WHITE = " \t\n\x0b\f\r"
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

#: The stacks that are left after a turn, in ASCII order of their edits: the top and the cost above the cheapest.
Stacks = tuple[tuple[int, int], ...]


def after_inserts(top: int) -> Iterator[tuple[int, str]]:
    """The tops reached by inserting turns, each once, with the edits' initials."""
    edits, seen = "", set()
    while top not in seen:
        yield top, edits
        seen.add(top)
        top, edits = GRAMMAR[top][WANTED[top][0]], edits + "I"


@lru_cache(maxsize=1 << 16)
def read_turn(stacks: Stacks, role: str, fault: str) -> tuple[Stacks, int, tuple[tuple[int, str], ...]]:
    """The stacks after one more turn, by how much the cheapest got dearer, and where each comes from.

    ``fault`` is "must go", "truncated" or empty. An origin is the place among the stacks before, and
    the edits since. Edits up to a turn are never the beginning of other edits up to it, so the order of
    two stacks' edits follows from the order before, or from the edits since if they come from one stack.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for place, (start, cost) in enumerate(stacks):
        for top, inserts in after_inserts(start):
            spent = cost + INSERT * len(inserts)
            options = [(top, spent + DELETE, "D")]
            if fault != "must go":
                stays = spent + TRUNCATED * (fault == "truncated")
                options.append((GRAMMAR[top][WANTED[top][0]], stays + REROLE, "R"))
                if role in GRAMMAR[top]:
                    options.append((GRAMMAR[top][role], stays, "K"))
            for reached, price, edit in options:
                option = (price, place, inserts + edit)
                if reached not in best or option < best[reached]:
                    best[reached] = option
    least = min(price for price, _, _ in best.values())
    order = sorted(best, key=lambda top: best[top][1:])
    return tuple((top, best[top][0] - least) for top in order), least, tuple(best[top][1:] for top in order)


class Conversation:
    """What is known of a conversation while its turns are read in order."""

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.seen: set[bytes] = set()
        self.stacks: Stacks = ((START, 0),)
        self.origins: list[tuple[tuple[int, str], ...]] = []

    def add(self, number: int | None, role: str, ending: str, mark: bytes) -> None:
        """One more turn; ``ending`` is its last character that is not white space."""
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.numbers += 1
        initial, fault = role[:1], ""
        if not ending:
            self.blank += 1
            fault = "must go"
        elif mark in self.seen:
            self.duplicate += 1
            fault = "must go"
        elif ending not in ".!?":
            self.truncated += 1
            fault = "truncated"
        self.seen.add(mark)
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        self.stacks, dearer, origin = read_turn(self.stacks, initial, fault)
        self.cost += dearer
        self.origins.append(origin)

    def cheapest_edits(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits that make the turns a sound conversation."""
        cost, place, edits = min(
            (cost + INSERT * len(inserts), place, inserts)
            for place, (start, cost) in enumerate(self.stacks)
            for top, inserts in after_inserts(start)
            if top in COMPLETE
        )
        audit = [edits]
        for origin in reversed(self.origins):
            place, edits = origin[place]
            audit.append(edits)
        return self.cost + cost, "".join(reversed(audit))

    def summary(self) -> tuple[int, int, int, int, int, int, str]:
        """Values of the columns SUMMARY."""
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.cheapest_edits()


def filled(column: str) -> Column:
    """The column's text; a space stands for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def marked(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, mark): the turns with a hash of role and text."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role").alias("role"), filled("text").alias("text"))
    return rows.withColumn("mark", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """The rows of each conversation one after another, in this order; sorting spills to disk."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that mend its structure.

    ``turns`` has conv_id, turn, role and text. Columns: conv_id; gaps (missing turn numbers); blank,
    duplicate, truncated (turns by their first fault); illegal (neighbouring roles that may not
    follow each other); cost; audit (initials of the edits in order).
    """
    rows = marked(turns).select(
        "conv_id", "turn", "role", F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("last"), "mark"
    )

    def read(turns: Iterator[tuple]) -> Iterator[tuple]:
        for id, own in groupby(turns, itemgetter(0)):
            conversation = Conversation()
            for _, *turn in own:
                conversation.add(*turn)
            yield id, *conversation.summary()

    return streamed(in_order(rows, "turn", "role", "mark"), read, SUMMARY)


def streamed(rows: DataFrame, read: Callable[[Iterator[tuple]], Iterator[tuple]], results: str) -> DataFrame:
    """conv_id and the ``results`` that a function makes of the rows of a task, which pass through it one by one."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(results).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=arrow.names)

        for made in read(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            held.append(made)
            size += 64 + len(made[-1])
            if size > 1 << 22:
                yield out()
                size = 0
        if held:
            yield out()

    return rows.mapInArrow(run, schema)


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of a conversation after the edits."""
    top = START
    for edit in audit:
        role, text = (WANTED[top], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "R":
            role = WANTED[top]
        top = GRAMMAR[top][role[0]]
        yield role, text


def with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its edits from ``repairs`` as text."""
    none = {"kind": F.lit(0), "turn": F.lit(None).cast("long"), "role": F.lit(""), "mark": F.lit(b""), "text": F.col("audit")}
    edits = found.select("conv_id", *(value.alias(name) for name, value in none.items()))
    rows = marked(turns).withColumn("kind", F.lit(1)).select("conv_id", *none)
    return in_order(rows.unionAll(edits), "kind", "turn", "role", "mark").select("conv_id", "kind", "role", "text")


def after_edits(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Each conversation of such rows with its turns after the edits, which must be read before going on."""
    for id, _, _, audit in rows:
        yield id, edited(((role, text) for _, _, role, text in rows), audit)


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the edits that ``repairs`` found: conv_id, place (from 0), role, text."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id, kept in after_edits(rows):
            for place, turn in enumerate(kept):
                yield id, place, *turn

    return streamed(with_edits(turns, found), read, "place long, role string, text string")


def repaired_hashes(turns: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation after the edits, written as lines of ``role:text``."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id, kept in after_edits(rows):
            sha, between = hashlib.sha256(), ""
            for role, text in kept:
                sha.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield id, sha.hexdigest()

    return streamed(with_edits(turns, found), read, "sha256 string")
