"""Benchmark passages inside documents, found by winnowing.

A passage counts when a document holds ``window`` consecutive words of a benchmark item; an item
of fewer words counts as a whole. Of every window only the smallest hash of its runs of half as
many words is kept as a fingerprint, on both sides alike, so any shared window shares one. A
bitmap of fixed size says which of a document's fingerprints may belong to the benchmark; the
windows around those are then joined with the benchmark's own windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.llm.text import slices, texts_of
from campo.session import BROADCAST_MAX_ROWS, scratch_path

WINDOW = 10  # words
BITMAP_BITS = 26  # 8 MB; more fingerprints than it can tell apart cost time, not hits
BUCKET_BITS = 15  # of the bitmaps that Spark builds
CHUNK_BYTES = 1 << 18  # text whose words are hashed together
MOST = np.uint64(2**64 - 1)

# A-Z as a-z; other ASCII characters than letters and digits as blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@lru_cache(maxsize=1)
def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for ``i`` below ``n``."""
    up = np.full(n, base, np.uint64)
    down = np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of several texts: where they start and end, and a hash of each."""

    def __init__(self, texts: list[bytes]):
        self.text = b" ".join([*texts, b""]).translate(WORD_BYTES)
        letters = np.frombuffer(self.text, np.uint8)
        inside = np.r_[False, letters != 32, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        up, down = powers(0x9E3779B97F4A7C15, max(2 * CHUNK_BYTES, 1 << len(self.text).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(up[: len(letters)] * letters)]
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])
        sizes = np.cumsum([len(t) + 1 for t in texts])
        self.after = np.searchsorted(self.starts, sizes)  # each text's first word is after the previous text's last
        self.before = np.r_[0, self.after[:-1]]

    def window(self, start: int, words: int) -> bytes:
        """A checksum of consecutive words that tells any two windows apart."""
        text = self.text[self.starts[start] : self.ends[start + words - 1]]
        return blake2b(b" ".join(text.split()), digest_size=16).digest()

    def fingerprints(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of words, and which of them are the smallest in some window.

        Windows at the edge of a text may select one more run; none is missed.
        """
        run = (window + 1) // 2
        n = len(self.hashes) - run + 1
        if n < 1:
            return np.empty(0, np.uint64), np.empty(0, bool)
        hashes = np.full(n, window, np.uint64)
        for i in range(run):
            hashes = mixed(hashes ^ self.hashes[i : i + n]) + np.uint64(i)
        beside = window - run  # further runs in a window
        padded = np.r_[np.full(beside, MOST), hashes, np.full(beside, MOST)]
        least = padded[: n + beside].copy()
        for i in range(1, beside + 1):
            np.minimum(least, padded[i : i + n + beside], out=least)
        chosen = np.zeros(n, bool)
        for i in range(beside + 1):
            chosen |= least[i : i + n] == hashes
        return hashes, chosen


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item, words, window`` for every window of every item, and ``fingerprint`` where one starts.

    Items without words have no window.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), texts_of(batch), strict=True):
                words = Words([text])
                n = len(words.starts)
                if size := min(window, n):
                    hashes, chosen = words.fingerprints(size)
                    keys = [words.window(i, size) for i in range(n - size + 1)]
                    marks = (hashes[chosen] & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
                    rows = max(len(keys), len(marks))
                    padded = lambda values: [*values, *[None] * (rows - len(values))]
                    columns = [pa.array([item] * rows, pa.string()), pa.array([size] * rows, pa.int32()), pa.array(padded(keys), pa.binary()), pa.array(padded(marks.tolist()), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["item", "words", "window", "fingerprint"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(split, "item string, words int, window binary, fingerprint long")


def fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    """One bit per possible fingerprint, in at most ``2 ** BITMAP_BITS / 8`` bytes."""
    mark = F.col("fingerprint") + 1
    parts = windows.where("fingerprint is not null").groupBy(F.bitmap_bucket_number(mark).alias("part"))
    bitmap = np.zeros((1 << (BITMAP_BITS - BUCKET_BITS), 1 << (BUCKET_BITS - 3)), np.uint8)
    for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark))).collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def candidate_windows(docs: DataFrame, bitmap: Broadcast, sizes: list[int]) -> DataFrame:
    """``doc_id, text_key, n_words`` per document, and a row with ``start, words, window`` for each
    of its windows around a fingerprint that the benchmark may hold."""
    columns = ["doc_id", "text_key", "n_words", "start", "words", "window"]

    def candidates(words: Words, size: int) -> Iterator[tuple[int, int]]:
        """Text and first word of the windows to look up."""
        hashes, chosen = words.fingerprints(size)
        at = np.flatnonzero(chosen)
        marks = hashes[at] & np.uint64((1 << BITMAP_BITS) - 1)
        held = bitmap.value[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8) & 1
        at = at[held == 1]
        starts = np.unique((at[:, None] - np.arange(size - (size + 1) // 2 + 1)).ravel())
        text = np.searchsorted(words.after, starts, "right")
        good = (starts >= 0) & (text < len(words.after))
        starts, text = starts[good], text[good]
        inside = starts + size <= words.after[text]
        return zip(text[inside].tolist(), starts[inside].tolist(), strict=True)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch)
            for first, last in slices(texts, [len(t) + 1 for t in texts], CHUNK_BYTES):
                own = texts[first:last]
                words = Words(own)
                keys = [blake2b(t, digest_size=16, person=b"text").digest() for t in own]
                counts = (words.after - words.before).tolist()
                # A document's own row holds its key for a window, which no benchmark window equals.
                rows = [(i, None, None, key) for i, key in enumerate(keys)]
                for size in sizes:
                    rows += [(i, s - int(words.before[i]), size, words.window(s, size)) for i, s in candidates(words, size)]
                of, start, size, window = zip(*rows, strict=True)
                ids = batch.column("doc_id").slice(first, last - first).take(pa.array(of))
                found = [pa.array([keys[i] for i in of]), pa.array([counts[i] for i in of], pa.int64()), pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(window, pa.binary())]
                yield pa.RecordBatch.from_arrays([ids, *found], columns)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(find, "doc_id long, text_key binary, n_words long, start int, words int, window binary")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans`` per document of ``doc_id, text``.

    Words are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case.
    ``spans`` holds the first word and the word after the last of every stretch that benchmark
    windows cover, ``n_hit`` the words in them, and ``items`` the ids (as text, sorted, each
    once) of the items found. A null id of an item counts as empty text. Null texts have no
    words, an empty benchmark leaves all documents clean, and repeated rows stay repeated.
    """
    spark = docs.sparkSession
    benchmark_windows(benchmark, window).write.parquet(path := scratch_path(spark, "benchmark-windows"))
    windows = spark.read.parquet(path)
    sizes = sorted(r[0] for r in windows.select("words").distinct().collect())  # one for each shorter length at most
    bitmap = spark.sparkContext.broadcast(fingerprint_bitmap(windows))
    items = windows.where("window is not null").select("window", F.coalesce("item", F.lit("")).alias("item")).distinct()
    # Windows that share their items share one list, so that a list is kept once per document.
    by_window = items.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    if items.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        by_window = F.broadcast(by_window)
    found = candidate_windows(docs, bitmap, sizes).join(by_window, "window", "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("words")).alias("end")))
    whole = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("start").isNull()).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_set(span)).alias("found"),
    )
    joined = whole.withColumn("spans", F.expr("""
        aggregate(found, cast(array() as array<struct<start: int, end: int>>), (done, next) ->
            if(size(done) > 0 and next.start <= element_at(done, -1).end,
               concat(slice(done, 1, size(done) - 1),
                      array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, next.end)))),
               concat(done, array(next))))"""))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    copies = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")
