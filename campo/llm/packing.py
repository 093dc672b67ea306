"""Packing documents into fixed windows of tokens: best fit, longest pieces first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 4096
# Tokens per independently packed shard: thousands of windows, so its last few, half-full
# ones hardly count, while a shard still sorts within one task.
SHARD_TOKENS = 12_000_000


class OpenWindows:
    """Open windows by remaining room, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)  # windows below each node
        self.by_room: dict[int, list[int]] = {}
        self.window = window
        self.made = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int:
        """The smallest room of at least ``length`` that an open window has; 0 if none."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if not node & 1 and self.open[node + 1]:  # the nearest larger rooms
                node += 1
                while node < self.leaves:
                    node *= 2
                    node += not self.open[node]
                return node - self.leaves
            node >>= 1
        return 0

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece."""
        if room := self._tightest(length):
            at = self.by_room[room].pop()
            self._count(room, -1)
        else:
            room, at = self.window, self.made
            self.made += 1
        if left := room - length:
            self.by_room.setdefault(left, []).append(at)
            self._count(left, 1)
        return at, self.window - room


def cut_documents(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut ``doc_id, ids`` into full windows and one shorter rest.

    Returns ``doc_id, start, length, doc_tokens, ids`` per piece; a document without ids has
    no piece. Each id lies in exactly one piece.
    """
    n = (F.octet_length("ids") / 4).cast("long")
    starts = tokens.where(n > 0).select("doc_id", "ids", n.alias("doc_tokens"), F.explode(F.sequence(F.lit(0), n - 1, F.lit(window))).alias("start"))
    ids = F.expr(f"substring(ids, cast(4 * start + 1 as int), {4 * window})")
    return starts.select("doc_id", "start", F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).alias("length"), "doc_tokens", ids.alias("ids"))


def pack_pieces(pieces: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces of ``length`` at most ``window``.

    Pieces are dealt to ``shards`` by their hash. Spark sorts each shard, longest first, and
    every piece then takes the open window it fills best, so a task holds the open windows
    only, not the pieces. Columns other than ``doc_id, start, length`` are carried along.
    Repeated rows are separate pieces. Without rows there is no sequence.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    at = pieces.columns.index("length")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, first = OpenWindows(window), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = np.array([windows.place(n) for n in batch.column(at).to_pylist()], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])], schema.names)

    dealt = pieces.repartition(shards, F.xxhash64("doc_id", "start", "length"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "start").mapInArrow(pack, schema)
