"""Spelling variants: words one edit apart, grouped under the most frequent of them.

Two words are one edit apart when their common prefix and suffix together reach the longer
one's length minus one. Words are laid out as padded matrices of code points and compared block
by block. A block holds words that agree in all but one third of their letters: an edit lies in
one third, so every pair meets in the block of that third, and is counted there only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.llm.text import slices
from campo.session import bounded_broadcast, scratch_path

PARTS = 3
BLOCK = 4096  # words; larger groups are compared as pairs of blocks, each in its own place
PAIR_BYTES = 4 << 20  # letters compared at a time
TILE_BYTES = 64 << 20  # letters of the words held in matrices at a time
COUNTED_WORDS = 500_000  # distinct words that a task holds before it passes their counts on
DAMAGE = 97  # one word of a document in so many is read with a letter missing

# Latin-1 bytes: letters as they are, A-Z as a-z, all else as blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ``A-Za-z`` and U+00C0 to U+00FF in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split() if text else []


def damaged(word: bytes, seed: int, one_in: int) -> bytes:
    """The word, or for one in so many checksums the word without one of its letters."""
    h = crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
    at = h % len(word)
    return word if h % one_in else word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, shortest: int = 5, fewest: int = 3, damage: int = DAMAGE) -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters that occur ``fewest`` times or more.

    One in ``damage`` words of a document, by the checksum of ``<doc_id>:<word>``, is read
    without one of its letters, as scanned or typed text would have it. Null and empty texts
    hold no words, a null id counts as empty text, and repeated rows count each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = [(w.decode("latin-1"), n) for w, n in total.items() if n and len(w) >= shortest]
            total.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = words_of(text)
                total.update(words)
                seed = crc32(b"%s:" % (doc_id or "").encode())
                for word in set(words):
                    if (other := damaged(word, seed, damage)) is not word:
                        n = words.count(word)
                        total[word] -= n
                        total[other] += n
                if len(total) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    source = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = source.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= fewest)


def _places(word: Column) -> Column:
    """The blocks where a word can meet its near words: the longer word's length, the third that
    may differ, and what the word holds before and after it."""
    size = F.length(word)
    longest = F.array(size, size + 1)

    def place(m: Column, part: int) -> Column:
        start, end = F.floor(m * part / PARTS).cast("int"), F.floor(m * (part + 1) / PARTS).cast("int")
        rest = F.concat(F.substring(word, F.lit(1), start), F.lit(" "), F.right(word, m - end))
        return F.struct(m.alias("longest"), F.lit(part).alias("part"), F.xxhash64(m, F.lit(part), rest).alias("place"))

    return F.flatten(F.transform(longest, lambda m: F.array(*[place(m, part) for part in range(PARTS)])))


def matrices(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points padded on the right, and the same padded on the left."""
    width = max(map(len, words))
    to_matrix = lambda padded: np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width)
    return to_matrix([w.ljust(width, b"\0") for w in words]), to_matrix([w.rjust(width, b"\0") for w in words])


def agreeing(differs: np.ndarray) -> np.ndarray:
    """How many columns of each row come before the first one that differs."""
    return np.where(differs.any(1), differs.argmax(1), differs.shape[1])


def pairs_one_edit_apart(words: list[bytes], partners: np.ndarray, side: np.ndarray, longest: np.ndarray, part: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of near words. Each word is compared with its next ``partners``."""
    starts_alike, ends_alike = matrices(words)
    sizes = np.array([len(w) for w in words])
    reached = np.r_[0, np.cumsum(partners)]
    most, start = max(1, PAIR_BYTES // starts_alike.shape[1]), 0
    while start < len(words):
        end = max(start + 1, int(np.searchsorted(reached, reached[start] + most, "right")) - 1)
        a = np.repeat(np.arange(start, end), partners[start:end])
        b = a + 1 + np.arange(len(a)) - np.repeat(reached[start:end] - reached[start], partners[start:end])
        may = (longest[a] == np.maximum(sizes[a], sizes[b])) & ((side[a] < 0) | (side[a] != side[b]))
        a, b = a[may], b[may]
        before = agreeing(starts_alike[a] != starts_alike[b])
        after = agreeing((ends_alike[a] != ends_alike[b])[:, ::-1])
        # The edit is at position ``before``, and its part of the word is the pair's only place.
        near = (before + after >= longest[a] - 1) & (part[a] == ((before + 1) * PARTS - 1) // longest[a])
        yield np.stack([a[near], b[near]])
        start = end


def near_words(counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, other, n`` for every two words that are one edit apart, both ways; ``n`` of the other.

    ``counts`` holds distinct words as ``word, n``. Words that share a place are compared within
    one task, but for places with more than ``block`` words: those are dealt to several blocks,
    and every pair of blocks is a task's work of its own.
    """
    placed = counts.select("word", "n", F.inline(_places(F.col("word"))))
    crowded = placed.groupBy("place").count().where(F.col("count") > block)
    blocks = crowded.select("place", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    placed = placed.join(bounded_broadcast(blocks), "place", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("place", F.least("own", "with"), F.greatest("own", "with"))
    # Within a tile of two blocks, only pairs of different blocks count.
    side = F.when(F.col("own") == F.col("with"), -1).otherwise(F.col("own"))
    tiles = placed.select(tile.alias("tile"), side.alias("side"), "longest", "part", "word", "n")

    def starts_of(batch: pa.RecordBatch) -> np.ndarray:
        tile = batch.column("tile").to_numpy()
        return np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]][: len(tile)])

    def compare(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """All near words of whole tiles, some tiles at a time where words are very long."""
        starts = starts_of(rows)
        ends = np.r_[starts[1:], len(rows)]
        letters = (ends - starts) * rows.column("longest").to_numpy()[starts]
        for first, last in slices(starts.tolist(), letters.tolist(), TILE_BYTES):
            own = rows.slice(starts[first], ends[last - 1] - starts[first])
            partners = np.repeat(ends[first:last], (ends - starts)[first:last]) - np.arange(starts[first], ends[last - 1]) - 1
            columns = [own.column(c).to_numpy() for c in ("side", "longest", "part")]
            words = own.column("word")
            for a, b in pairs_one_edit_apart([w.encode("latin-1") for w in words.to_pylist()], partners, *columns):
                a, b = pa.array(np.r_[a, b]), pa.array(np.r_[b, a])
                yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), own.column("n").take(b)], ["word", "other", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (b for b in batches if len(b)):
            last = int(starts_of(batch)[-1])  # the last tile may go on in the next batch
            if last or (held and held[-1].column("tile")[-1] != batch.column("tile")[0]):
                yield from compare(pa.concat_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from compare(pa.concat_batches(held))

    return tiles.repartition(F.col("tile")).sortWithinPartitions("longest", "tile").mapInArrow(run, "word string, other string, n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, form`` without circles, followed to the last form.

    Every round doubles the distance covered, so rounds grow with the logarithm of the longest
    chain. Each is written to the shared checkpoint folder.
    """
    spark, known = forms.sparkSession, forms.select("word", F.col("form").alias("root"))
    while True:
        known.write.parquet(path := scratch_path(spark, "word-forms"))
        known = spark.read.parquet(path)
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = known.join(onward, "root")
        if longer.isEmpty():
            return known
        known = known.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``.

    ``form`` is the most frequent word that is one edit away (of equally frequent ones the first
    in code-point order), if it occurs at least ``ratio`` times as often. ``root`` follows the
    forms to the last one and is the word itself where it has none. Without words there are no
    rows.
    """
    spark = counts.sparkSession
    counts.write.parquet(path := scratch_path(spark, "words"))
    counts = spark.read.parquet(path)
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word",
        F.when(often, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    )
    found.write.parquet(path := scratch_path(spark, "word-variants"))
    found = spark.read.parquet(path)
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
