"""Removing passages that occur more than once anywhere in a set of texts.

Positions are ranked by ever longer strings that start there, and a position drops out as soon
as its string is unique. To rank every byte from the start would sort many times the input, so
the first rank is given to few positions that the content itself selects: the smallest hashed
short string in every window as long as a passage. Equal passages select the same positions, so
a passage can only repeat where such a position does. The passages around a position hold at
least half a passage on one side of it; they are ranked by that half first, then in runs by all
the text they span. Runs that match in part are cut into blocks of neighbouring passages, which
are ranked by the text that a block's passages share and then by the few bytes around it.

Ranks are 64-bit fingerprints: only equality matters here, not the order of the strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campo.llm.text import texts_of
from campo.session import scratch_path

PASSAGE = 400  # bytes
SHORT = 32  # bytes that select a position
PART = 1 << 20  # bytes of a text looked at together; must not exceed the position bits below
POSITION = np.uint64(PART - 1)
BLOCK = 32  # neighbouring passages ranked together


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base, of its inverse modulo 2**64, and a random number per byte value."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(PART + 1, base, np.uint64), np.full(PART + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), np.random.default_rng(1).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Fingerprints of any substring of a text of at most ``PART`` bytes."""

    def __init__(self, text: np.ndarray):
        up, self.down, table = _powers()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(table[text] * up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


def parts_of(text: bytes, passage: int) -> Iterator[tuple[int, np.ndarray]]:
    """A long text in parts that share ``passage - 1`` bytes, so each start lies in one."""
    data, step = np.frombuffer(text, np.uint8), PART - passage
    for at in range(0, max(0, len(data) - passage + 1), step):
        yield at, data[at : at + step + passage - 1]


def smallest_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def runs(text: bytes, passage: int = PASSAGE) -> list[np.ndarray]:
    """``first, n, place, half, span``: runs of passage starts that select the same position and
    hold the same half passage next to it, that position, the fingerprint of that half, and that
    of all text from the first start to the last one's end."""
    short, found = min(SHORT, passage), []
    side = (passage - short) // 2
    for at, data in parts_of(text, passage):
        hashes = Hashes(data)
        own = hashes.of(slice(0, len(data) - short + 1), slice(short, None))
        chosen = smallest_in_windows((own & ~POSITION) | np.arange(len(own), dtype=np.uint64), passage - short + 1) & POSITION
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        n = np.diff(np.r_[first, len(chosen)])
        place = chosen[first].astype(np.int64)
        before = np.clip(place - side + 1 - first, 0, n)  # starts far enough ahead of the position
        for first, n, place, ahead in ((first, before, place, side), (first + before, n - before, place, 0)):
            first, n, place = (x[n > 0] for x in (first, n, place))
            half = hashes.of(place - ahead, place - ahead + side + short)
            span = _mixed(hashes.of(first, first + n + passage - 1) + (place - first).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
            found.append((at + first, n, at + place, half.view(np.int64) ^ ahead, span.view(np.int64)))
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5


def blocks(text: bytes, wanted: list[tuple[int, int, int]], passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """``first, ahead, shared, around``: runs of ``(first, n, place)`` cut into blocks.

    Blocks end at fixed distances from the selected position, so equal passages lie in blocks
    that share the same text. ``shared`` is its fingerprint; ``around`` holds the bytes before and
    after it, the first ``ahead`` of them before. The passage of the block's start ``i`` is the
    shared text with ``around[i:][:width - 1]`` about it, ``ahead - i`` bytes of these in front.
    """
    width = min(BLOCK, passage)
    first, n, place = np.array(wanted, np.int64).reshape(-1, 3).T
    farthest, nearest = (place - first) // width, (place - first - n + 1) // width
    count = farthest - nearest + 1
    run = np.repeat(np.arange(len(first)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    start = place[run] - (farthest[run] - step) * width  # of the shared text
    end = start + passage - width + 1
    own, last = np.maximum(first[run], start - width + 1), np.minimum(first[run] + n[run] - 1, start)
    shared = np.zeros(len(run), np.int64)
    part = first[run] // (PART - passage)
    for i, (at, data) in enumerate(parts_of(text, passage)):
        if len(here := np.flatnonzero(part == i)):
            shared[here] = Hashes(data).of(start[here] - at, end[here] - at).view(np.int64)
    around = [text[a:b] + text[c:d] for a, b, c, d in zip(own.tolist(), start.tolist(), end.tolist(), (last + passage).tolist(), strict=True)]
    return own, start - own, shared, around


def shared_runs(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``__a, __b, first, n, place, whole, unsure``: runs whose half passage occurs elsewhere.

    ``whole`` runs repeat with all the text they span. Where a half has several kinds of
    surroundings these may match in part: one run of each kind is ``unsure``.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [runs(t, passage) for t in texts_of(b)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64)) for i in range(5)]
            yield pa.RecordBatch.from_arrays([b.column("__a").take(row), b.column("__b").take(row), *columns], ["__a", "__b", "first", "n", "place", "half", "span"])

    every = texts.mapInArrow(select, "__a long, __b long, first long, n long, place long, half long, span long")
    half, kind, own = Window.partitionBy("half"), Window.partitionBy("half", "span"), F.struct("__a", "__b", "first")
    several = F.min("span").over(half) != F.max("span").over(half)
    return (
        every.repartition("half")
        .sortWithinPartitions("half", "span")
        .withColumn("times", F.count("*").over(half))
        .where("times > 1")
        .select("__a", "__b", "first", "n", "place", (F.count("*").over(kind) > 1).alias("whole"), (several & (F.min(own).over(kind) == own)).alias("unsure"))
        .where("whole or unsure")
    )


def repeated_starts(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``__a, __b, first, n``: runs of starts whose passage also starts elsewhere.

    ``texts`` holds ``__a, __b`` (two hashes of the text) and ``text``, one row per document.
    Equal texts give equal rows.
    """
    spark, width = texts.sparkSession, min(BLOCK, passage)
    path = scratch_path(spark, "passages")
    shared_runs(texts.select("__a", "__b", "text"), passage).write.parquet(path)
    shared = spark.read.parquet(path)
    whole = shared.where("whole").select("__a", "__b", "first", "n")
    unsure = shared.where("unsure").groupBy("__a", "__b").agg(F.collect_set(F.struct("first", "n", "place")).alias("__runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # one of equal texts will do
        for b in batches:
            keys = list(zip(b.column("__a").to_pylist(), b.column("__b").to_pylist(), strict=True))
            new = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
            b = b.select(["__a", "__b", "text", "__runs"]).take(pa.array(new, pa.int64()))
            found = [blocks(t, [tuple(r.values()) for r in rs], passage) for t, rs in zip(texts_of(b), b.column("__runs").to_pylist(), strict=True)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64)) for i in range(3)]
            around = pa.array([x for f in found for x in f[3]], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("__a").take(row), b.column("__b").take(row), *columns, around], ["__a", "__b", "first", "ahead", "shared", "around"])

    # All columns of ``texts`` stay, so that a later join on the same keys can reuse the shuffle.
    found = texts.join(unsure, ["__a", "__b"]).mapInArrow(cut, "__a long, __b long, first long, ahead long, shared long, around binary")
    alike, kind, own = Window.partitionBy("shared"), Window.partitionBy("shared", "ahead", "around"), F.struct("__a", "__b", "first")
    ranked = (
        found.repartition("shared")
        .sortWithinPartitions("shared", "ahead", "around")
        .withColumn("times", F.count("*").over(alike))
        .where("times > 1")
        .withColumn("same", F.count("*").over(kind))
        .withColumn("one", F.min(own).over(kind) == own)
        .withColumn("n", F.octet_length("around") - (width - 2))
    )
    # A block that repeats as a whole is one row, -1; the starts of one block of each kind are
    # compared with those of the other kinds.
    each = ranked.withColumn("i", F.explode(F.sequence(F.when(F.col("same") > 1, -1).otherwise(0), F.when(F.col("one"), F.col("n") - 1).otherwise(-1))))
    bytes_about = F.substring("around", F.col("i") + 1, F.lit(width - 1))
    each = each.select("__a", "__b", "first", "n", "i", "same", "shared", F.when(F.col("i") >= 0, F.xxhash64(F.col("ahead") - F.col("i"), bytes_about)).alias("passage"))
    times = F.count("*").over(Window.partitionBy("shared", "passage"))
    repeated = each.withColumn("times", times).where("i < 0 or (same = 1 and times > 1)")
    return whole.union(repeated.select("__a", "__b", F.col("first") + F.greatest("i", F.lit(0)), F.when(F.col("i") < 0, F.col("n")).otherwise(1).cast("long")))


def remove_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``docs`` without any byte that lies in a repeated passage of ``passage`` bytes.

    A passage repeats if the same bytes also start at another place, in any row's text, its own
    included; overlaps count, and all is judged on the texts as given. ``text`` is replaced by
    the binary ``kept``; ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) are added. A
    null text is empty. Of repeated texts none is spared if they are long enough.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    names = [c for c in docs.columns if c.lower() not in ("text", *added)]
    keyed = docs.select(*names, F.xxhash64("text").alias("__a"), F.xxhash64(F.lit(1), "text").alias("__b"), F.col("text"))
    found = repeated_starts(keyed, passage)
    marks = found.groupBy("__a", "__b").agg(F.collect_set(F.struct("first", "n")).alias("__runs"))
    source = keyed.join(marks, ["__a", "__b"], "left").select(*names, "text", "__runs")
    zero = F.lit(0).cast("long")
    fields = source.select(*names, F.col("text").cast("binary").alias("kept"), zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            marked = b.column("__runs")
            for i, text in enumerate(texts_of(b)):
                if not marked[i].is_valid:
                    rows.append((text, len(text), 0, 0))
                    continue
                first, n = (marked[i].values.field(j).to_numpy() for j in range(2))
                change = np.bincount(first, minlength=len(text) + 1) - np.bincount(first + n + passage - 1, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.binary(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays([*b.columns[: len(names)], *columns], fields.names)

    return source.mapInArrow(cut, fields)
