"""Removing lines that many documents share, with an index that can take documents back.

The index is an exact table of how many documents hold each line, and per shard a cuckoo
filter of the lines at or over the threshold. Documents are checked against the filters in
memory; only the few lines that pass are compared with the exact table. Both parts take
additions and deletions, so removing a document undoes exactly what adding it did.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.llm import simhash
from campo.llm.text import BLANK_BYTES, small_batches, texts_of
from campo.session import scratch_path

DOCUMENTS = 10  # a line in so many documents goes
SHARDS = 64
# Filters sent to every executor, in bytes. Shards beyond it are left out: all of their lines
# are then compared with the exact table, which changes the work but not the result.
MOST_FILTER_BYTES = 64 << 20


def line_keys(text: bytes) -> list[bytes]:
    """A 16-byte key per line: blanks stripped, A-Z in lower case; empty for a blank line."""
    lines = (line.strip(BLANK_BYTES).lower() for line in text.split(b"\n"))
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in lines]


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four, each in one of two places."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """Room for twice as many keys as given, so that later additions fit."""
        return cls(np.zeros((1 << max(4, (keys // 2).bit_length()), 4), np.uint16))

    @classmethod
    def read(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, 4).copy())

    def other(self, place: np.ndarray | int, mark: np.ndarray | int) -> np.ndarray | int:
        return (place ^ (mark * 0x5BD1E995)) & (len(self.slots) - 1)

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        mark = (halves[:, 0] % np.uint64(65535)).astype(np.int64) + 1
        first = (halves[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return mark, first, self.other(first, mark)

    def add(self, keys: list[bytes]) -> bool:
        """False if the filter is full; it then misses a key and must be built anew."""
        for mark, *places in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for turn in range(500):
                free = next((p for p in places if not self.slots[p].all()), None)
                if free is not None:
                    self.slots[free, int(np.argmin(self.slots[free]))] = mark
                    break
                at = places[turn % len(places)]
                mark, self.slots[at, turn % 4] = int(self.slots[at, turn % 4]), mark
                places = [self.other(at, mark)]
            else:
                return False
        return True

    def remove(self, keys: list[bytes]) -> None:
        """Keys that were added before."""
        for mark, *places in zip(*(x.tolist() for x in self.places(keys)), strict=True):
            for place in places:
                if len(at := np.flatnonzero(self.slots[place] == mark)):
                    self.slots[place, at[0]] = 0
                    break

    def holds(self, keys: list[bytes]) -> np.ndarray:
        mark, one, two = self.places(keys)
        return ((self.slots[one] == mark[:, None]) | (self.slots[two] == mark[:, None])).any(1)


@dataclass
class LineIndex:
    """``counts``: ``shard, key, documents``; ``filters``: ``shard, filter`` (null: full)."""

    counts: DataFrame
    filters: DataFrame

    def save(self, path: str) -> LineIndex:
        """Write both tables to a new folder and return them as read from there."""
        self.counts.write.parquet(f"{path}/counts")
        counts = self.counts.sparkSession.read.parquet(f"{path}/counts")
        filters = self.filters if self.filters is not None else build_filters(counts)
        filters.write.parquet(f"{path}/filters")
        return LineIndex(counts, self.counts.sparkSession.read.parquet(f"{path}/filters"))


def count_lines(docs: DataFrame) -> DataFrame:
    """``shard, key, documents``: in how many rows of ``docs`` each line occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = Counter(k for t in texts_of(batch) for k in set(line_keys(t)) if k)
            shards = pa.array([k[0] % SHARDS for k in found], pa.int32())
            yield pa.RecordBatch.from_arrays([shards, pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["shard", "key", "documents"])

    found = docs.select("text").mapInArrow(count, "shard int, key binary, documents long")
    return found.groupBy("shard", "key").agg(F.sum("documents").alias("documents"))


def count_lines_of_groups(docs: DataFrame) -> DataFrame:
    """As :func:`count_lines`, but copies and near copies of a text count as one document.

    So a text that is there many times keeps its lines, and one of its copies can stay whole.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "line-groups")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = texts_of(batch)
            prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64).view(np.int64)
            keys = [[k for k in dict.fromkeys(line_keys(t)) if k] for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(keys, pa.list_(pa.binary()))], ["fingerprint", "keys"])

    docs.select("text").mapInArrow(read, "fingerprint long, keys array<binary>").distinct().write.parquet(path)
    lines = simhash.grouped(spark.read.parquet(path)).select("root", F.explode("keys").alias("key"))
    found = lines.groupBy("key").agg(F.countDistinct("root").alias("documents"))
    shard = F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int") % SHARDS
    return found.select(shard.alias("shard"), "key", "documents")


def build_filters(counts: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """A filter per shard over the lines in at least ``documents`` documents."""

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_pylist()
        made = CuckooFilter.sized(len(keys))
        data = made.slots.tobytes() if made.add(keys) else None
        return pa.table({"shard": table["shard"][:1], "filter": pa.array([data], pa.binary())})

    common = counts.where(F.col("documents") >= documents).select("shard", "key")
    return common.groupBy("shard").applyInArrow(build, "shard int, filter binary")


def change_index(index: LineIndex, docs: DataFrame, added: bool = True, documents: int = DOCUMENTS) -> LineIndex:
    """The index after adding documents, or after deleting ones that it holds."""
    sign = 1 if added else -1
    new = count_lines(docs).select("shard", "key", (sign * F.col("documents")).alias("change"), F.lit(0).cast("long").alias("documents"))
    both = index.counts.select("shard", "key", F.lit(0).cast("long").alias("change"), "documents").unionByName(new)
    sums = both.groupBy("shard", "key").agg(F.sum("documents").alias("before"), F.sum("change").alias("change"))
    after = F.col("before") + F.col("change")
    crossed = sums.where((F.col("before") >= documents) != (after >= documents)).select("shard", "key", (after >= documents).alias("up"))

    def update(old: pa.Table, moved: pa.Table) -> pa.Table:
        keys, up = moved["key"].to_pylist(), moved["up"].to_pylist()
        shard = (moved if len(moved) else old)["shard"][:1]
        data = old["filter"][0].as_py() if len(old) else CuckooFilter.sized(len(keys)).slots.tobytes()
        if data is not None:
            made = CuckooFilter.read(data)
            made.remove([k for k, u in zip(keys, up, strict=True) if not u])
            data = made.slots.tobytes() if made.add([k for k, u in zip(keys, up, strict=True) if u]) else None
        return pa.table({"shard": shard, "filter": pa.array([data], pa.binary())})

    filters = index.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInArrow(update, "shard int, filter binary")
    return LineIndex(sums.where(after > 0).select("shard", "key", after.alias("documents")), filters)


def drop_common_lines(docs: DataFrame, index: LineIndex, documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``documents`` documents of the index hold.

    Adds ``n_lines`` (before) and ``n_dropped``; own columns of those names are replaced. The
    other lines stay as they are, joined by line feeds. A null text is an empty one, with one
    empty line; blank lines always stay. Equal texts lose the same lines, so the removals are
    found once per distinct text.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    keyed = docs.select(*kept, F.xxhash64("text").alias("__a"), F.xxhash64(F.lit(1), "text").alias("__b"))

    size = F.octet_length("filter")
    running = F.expr("sum(octet_length(filter)) over (order by shard)")  # one row per shard
    fitting = index.filters.where(size > 0).withColumn("total", running).where(F.col("total") <= MOST_FILTER_BYTES)
    built = {r.shard for r in index.filters.select("shard").collect()}
    sent = docs.sparkSession.sparkContext.broadcast(({r["shard"]: bytes(r["filter"]) for r in fitting.collect()}, built))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, shards = sent.value
        filters = {s: CuckooFilter.read(d) for s, d in data.items()}
        for batch in small_batches(batches):
            rows, by_shard = [], {}
            for i, text in enumerate(texts_of(batch)):
                for key in set(line_keys(text)):
                    if key and (shard := key[0] % SHARDS) in shards:
                        by_shard.setdefault(shard, []).append((i, key))
            for shard, found in by_shard.items():
                passed = filters[shard].holds([k for _, k in found]) if shard in filters else np.ones(len(found), bool)
                rows += [found[i] for i in np.flatnonzero(passed)]
            at = pa.array([i for i, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("__a").take(at), batch.column("__b").take(at), pa.array([k for _, k in rows], pa.binary())], ["__a", "__b", "key"])

    maybe = keyed.select("__a", "__b", "text").mapInArrow(check, "__a long, __b long, key binary")
    common = index.counts.where(F.col("documents") >= documents).select("key")
    marks = maybe.join(common, "key").groupBy("__a", "__b").agg(F.collect_set("key").alias("__gone"))
    source = keyed.join(marks, ["__a", "__b"], "left").select(*kept, "__gone")
    fields = source.select(*kept, F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    text_at = [c.lower() for c in kept].index("text")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, kept[text_at]):
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(texts_of(batch, kept[text_at]), batch.column("__gone").to_pylist(), strict=True):
                n_lines.append(text.count(b"\n") + 1)
                if gone:
                    gone = set(gone)
                    left = [line for line, key in zip(text.split(b"\n"), line_keys(text), strict=True) if key not in gone]
                    text = b"\n".join(left)
                    n_dropped.append(n_lines[-1] - len(left))
                else:
                    n_dropped.append(0)
                texts.append(text)
            columns = [*batch.columns[: len(kept)], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, fields.names)

    return source.mapInArrow(drop, fields)
