"""Helpers shared by the text operators: words, hash folds, stored steps, row batches."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.sources.store import checkpoint_root

# Rows of two numbers that are broadcast at most; they take about 100 bytes each.
MAX_SENT_ROWS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Words in order, separated by space, tab, line feed, vertical tab, form feed or carriage return.

    ``bytes.split`` knows exactly these six separators; ``str.split`` would
    also split at other Unicode spaces. Null text has no words.
    """
    return text.encode().split() if text else []


def fold(id_column: str, parts: int) -> Column:
    """Which of ``parts`` folds a row belongs to: CRC-32 of the id as text, so the same on every run."""
    return F.crc32(F.col(id_column).cast("string")) % parts


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back.

    Later steps then start from complete files: a lost executor never makes
    them repeat the work before this point. The files stay until the
    checkpoint folder is cleared.
    """
    path = f"{checkpoint_root(df.sparkSession)}/fxlake-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_few(texts: DataFrame, few: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``texts`` with the narrow stored rows of ``few``.

    A limited number of them is sent to the texts; more would fill the
    driver's memory, so then both sides are shuffled.
    """
    return texts.join(F.broadcast(few) if few.count() <= MAX_SENT_ROWS else few.hint("merge"), on, how)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[dict[str, list]]:
    """Arrow batches as plain lists of at most ``rows`` rows, so long texts are never all decoded at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pydict()


def id_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def without_collector(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` with Python's cycle collector off.

    It would walk a task's large word tables again and again, though they hold
    no cycles. What earlier tasks left in the same process is collected first.
    """
    def quietly(batches: Iterator) -> Iterator:
        gc.collect()
        gc.disable()
        try:
            yield from run(batches)
        finally:
            gc.enable()

    return quietly
