"""Running a text function over every row of a table in Arrow batches, and small shared helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accrualkit.session import new_output_dir

SPACED_WORD = re.compile(r"[^ \t-\r]+")

#: Turns A-Z into a-z and nothing else.
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case; other letters stay as they are."""
    return text.lower() if text.isascii() else text.translate(ASCII_LOWER)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that a task holds few texts as Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    text: str,
    make: Callable[[], Callable[[list[str]], Sequence[Sequence]]],
    results: str,
) -> DataFrame:
    """The columns ``keep``, then the ``results`` (a DDL string) of a function of the texts.

    ``make`` is called once in each task and returns a function from a list of texts (null becomes
    an empty text) to one sequence of values per result column. All other columns are ignored, so
    they may have any name.
    """
    source = rows.select(*(F.col(c) for c in keep), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL(results).fields])
    arrow = to_arrow_schema(schema)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in few_rows(batches):
            made = work(batch.column(width).to_pylist())
            columns = [batch.column(i) for i in range(width)]
            columns += [pa.array(values, arrow.field(width + i).type) for i, values in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return source.mapInArrow(run, schema)


def perhaps_known(rows: DataFrame, known: DataFrame, id: str, bits: int = 1 << 26) -> DataFrame:
    """The rows whose ``id`` may be among the ``known`` ones, so that a join of both shuffles few others.

    A bit is set for the hash of each known id. The bits take 8 MB at most, however many ids there are;
    with very many, more rows pass that the join then drops.
    """
    place = F.pmod(F.xxhash64(id), F.lit(bits)) + 1
    found = known.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__part"))
    found = found.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    met = rows.withColumn("__part", F.bitmap_bucket_number(place)).join(F.broadcast(found), "__part")
    return met.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read back, which cuts their lineage."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
