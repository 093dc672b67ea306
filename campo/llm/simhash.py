"""Near-duplicate documents: word shingles hashed to 64-bit fingerprints a few bits apart.

Bits that go together are put into the same part of the fingerprint. Each part gets a largest
distance of its own such that two fingerprints within the total distance must agree in at least
one part; dynamic programming picks the distances with the fewest estimated candidates. Every
fingerprint is filed under the values within reach in each part, and those that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.llm.components import components
from campo.llm.text import small_batches, texts_of
from campo.session import scratch_path

SHINGLE = 3
DISTANCE = 3
SAMPLE = 2048  # fingerprints used to estimate how selective each part is


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority vote per bit over the hashes of all shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``fingerprint`` (long, the 64 bits as they are) in place of ``text``."""
    kept = [c for c in docs.columns if c.lower() not in ("text", "fingerprint")]
    source = docs.select(*kept, F.col("text").cast("binary").alias("__text"))
    fields = source.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "__text"):
            own = np.array([fingerprint(t, shingle) for t in texts_of(batch, "__text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(own)], fields.names)

    return source.mapInArrow(run, fields)


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts, each grown from a bit by adding what goes with it."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") - 0.5
    together, left, groups = np.abs(bits.T @ bits), list(range(64)), []
    for i in range(parts):
        group = [left.pop(0)]
        while len(group) < (64 * (i + 1)) // parts - (64 * i) // parts:
            group.append(left.pop(int(np.argmax(together[np.ix_(group, left)].sum(0)))))
        groups.append(group)
    return groups


def reach(sample: np.ndarray, groups: list[list[int]], distance: int, rows: int) -> list[int]:
    """The largest distance per part (-1: not looked at), with the fewest expected comparisons.

    Two fingerprints within ``distance`` must be within reach in some part if the distances,
    each plus one, add up to ``distance`` plus one.
    """
    apart = (sample[:, None] ^ sample[None, :])[~np.eye(len(sample), dtype=bool)]  # none is its own candidate
    best = {0: (0.0, [])}
    for group in groups:
        own = np.bitwise_count(apart & np.uint64(sum(1 << b for b in group)))
        filed = [keys_of(group, t) for t in range(min(distance, 3) + 1)]
        cost = [0.0] + [float((own <= t).sum()) / max(1, own.size) * rows + 2 * float(filed[t]) for t in range(len(filed))]
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (sum_, chosen) in best.items():
            for t, c in enumerate(cost):
                if used + t <= distance + 1 and (used + t not in new or sum_ + c < new[used + t][0]):
                    new[used + t] = (sum_ + c, [*chosen, t - 1])
        best = new
    return best[distance + 1][1]


def plan_parts(sample: np.ndarray, distance: int, rows: int) -> list[tuple[list[int], int]]:
    """The bits of each part to look at, and the largest distance within it.

    Parts are wide enough that a value is shared by few of ``rows`` fingerprints. There are at
    least two, as a single one would have to be tried with every change of ``distance`` bits.
    """
    groups = group_bits(sample, max(2, min(distance + 1, 64 // (max(rows, 2).bit_length() + 2))))
    return [(g, t) for g, t in zip(groups, reach(sample, groups, distance, rows), strict=True) if t >= 0]


def keys_of(group: list[int], most: int) -> int:
    """Under how many values a fingerprint is filed for one part."""
    return sum(comb(len(group), t) for t in range(most + 1))


def close_pairs(prints: np.ndarray, distance: int, free: int = (1 << 64) - 1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions at most ``distance`` bits apart that link all such fingerprints.

    Large groups are split again by the bits in which they still differ, so that families of
    near copies are not compared pair by pair.
    """
    n = len(prints)
    free &= int(np.bitwise_or.reduce(prints) & ~np.bitwise_and.reduce(prints)) if n else 0
    bits = [b for b in range(64) if free >> b & 1]
    if n <= 512 or len(bits) <= distance:
        a, b = [], []
        for at in range(0, n, 512):
            near = np.bitwise_count(prints[at : at + 512, None] ^ prints[None, :]) <= distance
            i, j = np.nonzero(near)
            keep = i + at < j
            a.append(i[keep] + at)
            b.append(j[keep])
        return np.concatenate(a or [np.zeros(0, np.int64)]), np.concatenate(b or [np.zeros(0, np.int64)])
    a, b = [], []
    for part in range(distance + 1):
        own = bits[part :: distance + 1]
        mask = sum(1 << x for x in own)
        value = prints & np.uint64(mask)
        order = np.argsort(value, kind="stable")
        cuts = np.flatnonzero(np.diff(value[order])) + 1
        for group in np.split(order, cuts):
            if len(group) > 1:
                i, j = close_pairs(prints[group], distance, free & ~mask)
                a.append(group[i])
                b.append(group[j])
    return np.concatenate(a or [np.zeros(0, np.int64)]), np.concatenate(b or [np.zeros(0, np.int64)])


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is linked to, through others too."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints at most ``distance`` bits apart.

    Within a group that met in one value, every fingerprint gets one link to the smallest of
    its component, so large families yield as many links as members, not as pairs.
    """
    rows = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()], np.int64).view(np.uint64)
    plan = plan_parts(sample, distance, rows)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, (group, most) in enumerate(plan):
                value = own & np.uint64(sum(1 << b for b in group))
                for t in range(most + 1):
                    for flips in combinations(group, t):
                        key = value ^ np.uint64(sum(1 << b for b in flips))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), part, np.int32)), pa.array(key.view(np.int64)), batch.column(0)], ["part", "key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in _then_none(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            part, key, own = held
            if not len(own):
                continue
            start = np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])]
            first = np.flatnonzero(start)
            done = len(own) if batch is None else first[-1]  # the last group may go on
            a, b = _links_of(own[:done].view(np.uint64), first[first < done], distance)
            held = held[:, done:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    filed = prints.select("fingerprint").mapInArrow(file, "part int, key long, fingerprint long")
    met = filed.repartition("part", "key").sortWithinPartitions("part", "key", "fingerprint")
    return met.mapInArrow(compare, "a long, b long").distinct()


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def _links_of(own: np.ndarray, first: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups of sorted rows that begin at ``first``."""
    sizes = np.diff(np.r_[first, len(own)])
    a, b = [], []
    small = np.repeat(np.where(sizes <= 16, np.arange(len(sizes)), -1), sizes)
    for d in range(1, int(sizes[sizes <= 16].max(initial=1))):
        at = np.flatnonzero((small[d:] == small[:-d]) & (small[d:] >= 0))
        near = at[np.bitwise_count(own[at] ^ own[at + d]) <= distance]
        a.append(own[near + d])
        b.append(own[near])
    for group in np.flatnonzero(sizes > 16):
        prints = own[first[group] : first[group] + sizes[group]]
        root = forest(len(prints), *close_pairs(prints, distance))
        at = np.flatnonzero(root != np.arange(len(prints)))
        a.append(prints[at])
        b.append(prints[root[at]])
    return np.concatenate(a or [own[:0]]), np.concatenate(b or [own[:0]])


def grouped(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``prints`` with ``root``, the smallest fingerprint reachable from each row's own.

    Equal fingerprints are searched once, whatever their number.
    """
    roots = components(links(prints.select("fingerprint").distinct(), distance)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``distance`` bits; it is null only where all ids are. Texts without words, null ones
    included, share the fingerprint 0.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "fingerprints")
    fingerprints(docs.select("doc_id", "text"), shingle).write.parquet(path)
    rows = grouped(spark.read.parquet(path), distance)
    ids = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(ids, "root").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: the one with the smallest id.

    Among rows with that id the text's hash decides, and rows repeated whole stay once.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "fingerprints")
    row = {"__a": F.xxhash64("doc_id", "text"), "__b": F.xxhash64("text", "doc_id")}
    fingerprints(docs.withColumns(row).select("doc_id", "__a", "__b", "text"), shingle).write.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__a", "__b")).alias("first")
    kept = grouped(spark.read.parquet(path), distance).groupBy("root").agg(first).select("first.__a", "first.__b")
    return docs.withColumns(row).join(kept, ["__a", "__b"], "left_semi").dropDuplicates(["__a", "__b"]).select(docs.columns)
