"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents form one stream of words, cut into blocks. Output shards draw how many
blocks they take from each source; a source's draws are numbered through and each number is
mapped to a block by a pseudorandom permutation, a new one for each pass over the source. So
every block is taken equally often, give or take once, and no source has to be shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campo.llm.text import pieces_of, small_batches, texts_of
from campo.session import scratch_path

BLOCK = 128  # words
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SHARD_BLOCKS = 8192
MOST_SHARDS = 10_000  # shards grow beyond this number, so that the table of draws stays small


@dataclass
class Mix:
    """``documents``: ``doc_id, source, size, key, first`` with the first word's place in its
    source's stream; ``sources``: ``source, source_size, target, number``; ``slots``: one row
    per block taken, ``shard, slot, number, block``."""

    documents: DataFrame
    sources: DataFrame
    slots: DataFrame


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``most`` times its size.

    What is over is shared again among the others by their weights until none is above.
    """
    given, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if each * weights[i] > most * sizes[i]}
        for i in full or open_:
            given[i] = float(most * sizes[i]) if full else each * weights[i]
        if not full:
            break
        open_ -= full
        left -= sum(given[i] for i in full)
    return given


def permuted(number: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1``: a Feistel network, walked until inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), number.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64(zlib.crc32(f"{key}/{turn}".encode()))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed >> np.uint64(40)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def draw(blocks: list[int], seed: int) -> list[tuple[int, int, int, int]]:
    """``shard, source number, first draw, draws``: multinomial counts per shard.

    The chances follow what each source still has to give, so the sums are met exactly.
    """
    rng, left, used, rows = np.random.default_rng(seed), np.array(blocks, np.int64), np.zeros(len(blocks), np.int64), []
    each = max(SHARD_BLOCKS, pieces_of(int(left.sum()), MOST_SHARDS))
    shard = 0
    while total := int(left.sum()):
        want = min(each, total)
        got = np.minimum(rng.multinomial(want, left / total), left)
        for i in np.argsort(got - left):  # what a source can't give, those with most left give
            got[i] += (more := min(want - int(got.sum()), int(left[i] - got[i])))
        rows += [(shard, i, int(used[i]), int(n)) for i, n in enumerate(got) if n]
        used, left, shard = used + got, left - got, shard + 1
    return rows


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` and the running sum of sizes, in order within a source.

    Spark sorts the narrow rows over all tasks; a source that holds many of them spans several.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("key"))
    fields = source.select("doc_id", "source", "key", F.lit(0).cast("long").alias("size")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("source"), b.column("key"), pa.array([len(t.split()) for t in texts_of(b)], pa.int64())], fields.names)

    order = ["source", "doc_id", "key"]
    sizes = source.mapInArrow(count, fields).repartitionByRange(*order).sortWithinPartitions(*order)
    summed = sizes.withColumns({"part": F.lit(0), "before": F.lit(0).cast("long")}).schema

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, held = TaskContext.get().partitionId(), object(), 0
        for b in batches:
            before = []
            for name, size in zip(b.column("source").to_pylist(), b.column("size").to_pylist(), strict=True):
                held = 0 if name != last else held
                last = name
                before.append(held)
                held += size
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([part] * len(b), pa.int32()), pa.array(before, pa.int64())], summed.names)

    sizes.mapInArrow(add_up, summed).write.parquet(path := scratch_path(spark, "mix-sizes"))
    rows = spark.read.parquet(path)
    # One row per task and source, so that running sums carry on from task to task.
    carried = rows.groupBy("source", "part").agg(F.sum("size").alias("n"))
    carried = carried.select(F.col("source").alias("s"), F.col("part").alias("p"), (F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")).alias("carried"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    return rows.join(carried, same).select("doc_id", "source", "size", "key", (F.col("before") + F.col("carried")).alias("first"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK, seed: int = 7) -> Mix:
    """Plan a mix as large as ``docs`` (``doc_id, text, source``).

    Sources in the order of their names, null last, weigh ``weights``, over and over. Repeated
    rows are documents of their own; a null text has no words and is never taken. The same
    rows and seed give the same mix.
    """
    spark, documents = docs.sparkSession, measure(docs)
    sizes = documents.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    given = targets([r.n for r in sizes], [weights[i % len(weights)] for i in range(len(sizes))])
    there = [-(-r.n // block) for r in sizes]
    # A source's last block is shorter, which counts where there are few.
    blocks = [min(round(t * n / r.n), MOST_PASSES * n) if n else 0 for t, n, r in zip(given, there, sizes, strict=True)]
    kind = docs.schema["source"].dataType.simpleString()
    # From Arrow tables: Spark turns lists into rows in Python workers of their own, which then stay.
    known = pa.table({"source": [r.source for r in sizes], "source_size": [r.n for r in sizes], "target": given, "number": range(len(sizes))})
    sources = spark.createDataFrame(known, f"source {kind}, source_size long, target double, number int")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, number, first, n in zip(*(c.to_pylist() for c in b.columns), strict=True):
                turn = np.arange(first, first + n)
                taken = np.empty(n, np.int64)
                for passed in range(first // there[number], (first + n - 1) // there[number] + 1):
                    own = turn // there[number] == passed
                    taken[own] = permuted(turn[own] % there[number], there[number], zlib.crc32(f"{seed}/{number}/{passed}".encode()))
                slot = zlib.crc32(f"{seed}/{shard}".encode()) ^ turn
                yield pa.RecordBatch.from_arrays([pa.array([shard] * n, pa.int32()), pa.array(slot), pa.array([number] * n, pa.int32()), pa.array(taken)], ["shard", "slot", "number", "block"])

    drawn = pa.table(np.array(draw(blocks, seed), np.int64).reshape(-1, 4).T.tolist(), ["shard", "number", "first", "n"])
    draws = spark.createDataFrame(drawn, "shard int, number int, first long, n long").repartition("shard")
    return Mix(documents, sources, draws.mapInArrow(take, "shard int, slot long, number int, block long"))


def parts_of(plan: Mix, block: int = BLOCK) -> DataFrame:
    """``doc_id, source, key, first, number, block, start, n``: each document's words by block.

    ``start`` counts from the document's first word, ``first`` is its place in the source.
    """
    numbers = F.broadcast(plan.sources.select(F.col("source").alias("s"), "number"))
    docs = plan.documents.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("s")))
    at, last = F.col("first"), F.col("first") + F.col("size")
    spans = docs.select("doc_id", "source", "key", "size", "first", "number", F.explode(F.sequence(F.floor(at / block), F.floor((last - 1) / block))).alias("block"))
    start = F.greatest(at, F.col("block") * block)
    n = F.least(last, (F.col("block") + 1) * block) - start
    return spans.select("doc_id", "source", "key", "first", "number", "block", (start - at).alias("start"), n.alias("n"))


def parts_taken(plan: Mix, block: int = BLOCK) -> DataFrame:
    """The parts of :func:`parts_of` in the mix, with ``uses``: how many slots take them."""
    uses = plan.slots.groupBy("number", "block").agg(F.count("*").alias("uses"))
    return parts_of(plan, block).join(uses, ["number", "block"]).drop("number", "block")


def words_taken(plan: Mix, block: int = BLOCK) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document, repeats counted."""
    taken = parts_taken(plan, block).groupBy(F.col("source").alias("s"), F.col("first").alias("f")).agg(F.sum(F.col("n") * F.col("uses")).alias("taken"))
    sources = F.broadcast(plan.sources.withColumnRenamed("source", "of"))
    docs = plan.documents.join(sources, F.col("source").eqNullSafe(F.col("of")))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("first") == F.col("f")) & (F.col("size") > 0)
    return docs.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_blocks(docs: DataFrame, plan: Mix, block: int = BLOCK) -> DataFrame:
    """The mix shard by shard: ``shard, slot, source, text`` for every block it takes.

    A shard holds the sources in the shares drawn for it; its blocks in the order of ``slot``
    and ``source`` are its training text. A block holds the words of one or more documents of its source.
    """
    parts = parts_of(plan, block)
    by = [F.col(c).alias(f"__{c}") for c in ("doc_id", "source", "key")]
    cuts = parts.groupBy(*by).agg(F.collect_list(F.struct("number", "block", "first", "start", "n")).alias("cuts"))
    same = docs["doc_id"].eqNullSafe(F.col("__doc_id")) & docs["source"].eqNullSafe(F.col("__source")) & (F.xxhash64(docs["text"]) == F.col("__key"))
    both = docs.join(cuts, same).select(F.col("text").cast("binary").alias("text"), "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, own in zip(b.column("text"), b.column("cuts"), strict=True):
                words, own = text.as_py().split(), own.as_py()
                pieces = [b" ".join(words[c["start"] : c["start"] + c["n"]]) for c in own]
                columns = [pa.array([c[k] for c in own], pa.int64()) for k in ("number", "block", "first", "start")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary()).cast(pa.string())], ["number", "block", "first", "start", "piece"])

    pieces = both.mapInArrow(cut, "number long, block long, first long, start long, piece string")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("first", "start", "piece"))), lambda p: p["piece"])
    blocks = pieces.groupBy(F.col("number").cast("int").alias("number"), "block").agg(F.array_join(in_order, " ").alias("text"))
    named = F.broadcast(plan.sources.select("number", "source"))
    return plan.slots.join(blocks, ["number", "block"]).join(named, "number").select("shard", "slot", "source", "text")


def cut_runs(text: bytes, parts: list[tuple[int, int, int]]) -> list[bytes]:
    """The texts that a mix takes from one: for each pass, its runs of neighbouring words."""
    out, ends = [], []
    at = 0
    for word in text.split():
        at = text.index(word, at)
        ends.append((at, at + len(word)))
        at += len(word)
    for turn in range(max((uses for *_, uses in parts), default=0)):
        run = None
        for start, n, uses in sorted(parts):
            if uses > turn:
                if run and run[1] == start:
                    run[1] = start + n
                else:
                    out.append(run := [start, start + n])
    return [text[ends[a][0] : ends[b - 1][1]] for a, b in out]


def mixed_documents(docs: DataFrame, plan: Mix, block: int = BLOCK) -> DataFrame:
    """The mix as rows of ``docs``: each row's ``text`` is a run of words as often as taken.

    Other columns are repeated as they are. Rows equal in ``doc_id``, ``source`` and text are
    merged first, so each must be there once for exact shares.
    """
    by = [F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("key").alias("__key")]
    parts = parts_taken(plan, block).groupBy(*by).agg(F.collect_list(F.struct("start", "n", "uses")).alias("__parts"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source")) & (F.xxhash64(docs["text"]) == F.col("__key"))
    both = docs.join(parts, same).select(*[docs[c] for c in docs.columns], "__parts")
    names = docs.columns
    text_at = [c.lower() for c in names].index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                runs = [cut_runs(t, [tuple(p.values()) for p in ps]) for t, ps in zip(texts_of(part, names[text_at]), part.column("__parts").to_pylist(), strict=True)]
                rows = part.take(pa.array([i for i, r in enumerate(runs) for _ in r], pa.int64()))
                columns = rows.columns[:-1]
                columns[text_at] = pa.array([t for r in runs for t in r], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

    return both.mapInArrow(cut, docs.schema)
