"""Helpers that the text operators share: word blocks, row ids and Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import PandasUDFType
from pyspark.sql.pandas.types import from_arrow_schema

from linkfunnel.sources.storage import run_dir, write_version

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Texts above this many bytes are read in pieces, so that a task holds few words at a time.
BLOCK_BYTES = 4 << 20


def text_blocks(text: bytes | None, block: int = BLOCK_BYTES) -> Iterator[bytes]:
    """A UTF-8 text in pieces of at least ``block`` bytes but for the last, each but the first with white space before."""
    start, size = 0, len(text or b"")
    while start < size:
        gap = SPACE.search(text, start + block) if start + block < size else None
        end = gap.start() if gap else size
        yield text[start:end]
        start = end


def word_blocks(text: bytes | None, block: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists from at least ``block`` bytes each but for the last."""
    for part in text_blocks(text, block):
        if words := part.split():
            yield words


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or if ``df`` has a column of that name in any case, the first free one made from it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_id(df: DataFrame, job: str, name: str = "row_id") -> DataFrame:
    """``df`` with a unique number per row, written to the shared folder and read back.

    The write fixes the numbers: a task that runs again after a lost executor reads the same ones.
    """
    numbered = df.withColumn(name, F.monotonically_increasing_id())
    return stored(numbered, job)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the cluster's shared folder and read back, which cuts its lineage."""
    return write_version(df, run_dir(df.sparkSession, job))


def map_rows(df: DataFrame, make: Callable[[], Callable[..., list[tuple]]], schema: pa.Schema,
             rows_per_batch: int = 500) -> DataFrame:
    """Apply a Python function to each row of ``df`` in Arrow batches.

    ``make`` runs once per task and returns the function, which gets a row's columns and returns
    its output rows as tuples in the order of ``schema``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_batch):
                part = batch.slice(at, rows_per_batch)
                rows = zip(*(c.to_pylist() for c in part.columns))
                columns = list(zip(*(out for row in rows for out in each(*row))))
                if columns:
                    yield pa.record_batch(
                        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def of_text(make: Callable[[], Callable[[list], list]], kind: str) -> Column:
    """A column computed from the column text, as bytes, in Arrow batches.

    ``make`` runs once per task and returns the function, which gets a list of texts and returns as many
    values; for a struct type, tuples of its fields.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series | pd.DataFrame]:
        each = make()
        for texts in batches:
            found = each(texts.tolist())
            yield pd.DataFrame(found, columns=names) if names else pd.Series(found, dtype="float64")

    names = [f.split()[0] for f in kind.split(",")] if "," in kind else None
    udf = F.pandas_udf(run, kind, PandasUDFType.SCALAR_ITER)
    return udf.asNondeterministic()(F.col("text").cast("binary"))  # so that it runs once per row
