"""Small text helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return: what parts words.
BLANKS = " \t\n\x0b\f\r"
BLANK_BYTES = BLANKS.encode()
BATCH_BYTES = 1 << 20  # text that a task works on at once


def words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than the ASCII blanks; ``bytes.split`` parts at exactly those."""
    return text.split() if text else []


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """``crc32`` of the id written as text, modulo ``buckets``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(buckets))


def n_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total UTF-8 length of a text column, used to size partitions."""
    return docs.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0


def pieces_of(total: int, each: int) -> int:
    """How many parts of about ``each`` make up ``total``; one at least."""
    return max(1, -(-total // each))


def slices(items: list, sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to about ``most``; one item at least."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(items):
        yield start, len(items)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``BATCH_BYTES`` of text; one row at least.

    Spark sends thousands of rows together. What a task makes of them is many times their size,
    and a worker keeps that memory for later tasks, so Arrow gives back its part in between.
    """
    for whole in batches:
        sizes = pc.fill_null(pc.binary_length(whole.column(column)), 0).to_pylist()
        for start, end in slices(sizes, sizes, BATCH_BYTES):
            yield whole.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)
