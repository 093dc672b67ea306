"""Rules that reject short and repetitive documents, from a suffix array over their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.llm.text import BLANK_BYTES, slices, small_batches, texts_of

SYMBOLS = b"#*$%&|<>"
SHORTEST_DOCUMENT = 50  # words
WINDOW = 3  # words; the base rule looks at windows that occur more than once
MOST_REPEATED = 0.5  # share of words inside such windows
# The verdict looks at long repeats: a phrase used twice is style, half a text said twice is not.
LONG_REPEAT = 10  # words
MOST_COVERED = 0.3  # share of words inside long repeats
LONGEST_REPEAT = 200  # words
CHUNK_WORDS = 500_000  # words sorted together; a longer document is sorted by itself

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def repeat_lengths(documents: list[list[bytes]]) -> np.ndarray:
    """For every word of every document, how many words the longest string starting there
    shares with another place of the same document.

    Suffixes are ranked by prefix doubling. The first rank tells documents apart, so no match
    crosses them, and only suffixes that are not yet unique are sorted again. Neighbours in the
    suffix array then give the longest common prefixes, and the deepest interval around a
    suffix is the larger of its two neighbours'.
    """
    n = sum(map(len, documents))
    known: dict[bytes, int] = {}
    word = np.fromiter((known.setdefault(w, len(known)) for d in documents for w in d), np.int64, n)
    key = np.repeat(np.arange(len(documents)), [len(d) for d in documents]) * (len(known) + 1) + word
    rank, active, levels, step = np.zeros(n + 1, np.int64), np.arange(n), [], 0
    rank[n] = -1
    while len(active):
        order = np.argsort(key)
        active, key = active[order], key[order]
        old = rank[active]
        place = np.arange(len(active))
        new_old = np.r_[True, old[1:] != old[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        first = lambda starts: np.maximum.accumulate(np.where(starts, place, 0))
        rank[active] = old + first(new_key) - first(new_old)
        levels.append(rank.astype(np.int32))
        active = active[~(new_key & np.r_[new_key[1:], True])]
        step = step * 2 or 1
        key = rank[active] * (n + 2) + rank[np.minimum(active + step, n)] + 1
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(max(0, n - 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(a + common, n)] == levels[level][np.minimum(b + common, n)]
        common += same * (1 << level)
    longest = np.zeros(n, np.int64)
    longest[suffixes] = np.maximum(np.r_[0, common], np.r_[common, 0])[:n]
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside the union of all repeats of ``least`` words or more."""
    at = np.flatnonzero(longest >= least)
    change = np.bincount(at, minlength=len(longest) + 1) - np.bincount(at + longest[at], minlength=len(longest) + 1)
    return np.cumsum(change)[:-1] > 0


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANK_BYTES)]
    return len(lines) - len(set(lines))


def rate_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts in ``COLUMNS``; its own columns of those names are replaced.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows.
    ``kept``: not failed, at most 30% of the words in repeats of ten words or more, and no
    repeat over 200 words. A null text has no words and fails. Repeated rows are rated alike.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    kept = [c for c in docs.columns if c.lower() not in names]
    source = docs.select(*kept, F.col("text").cast("binary").alias("__text"))
    schema = F.struct(*[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in COLUMNS.split(", ")])
    fields = source.select(*kept, schema.alias("s")).select(*kept, "s.*").schema

    def rate(texts: list[bytes]) -> list[np.ndarray]:
        words = [t.split() for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        longest = repeat_lengths(words)
        ends = np.cumsum(sizes)
        within = lambda marks: (c := np.r_[0, np.cumsum(marks)])[ends] - c[ends - sizes]
        top = np.array([longest[e - s : e].max(initial=0) for s, e in zip(sizes, ends, strict=True)], np.int64)
        each = lambda f: np.fromiter(map(f, texts), np.int64, len(texts))
        repeated, long = within(covered(np.minimum(longest, WINDOW), WINDOW)), within(covered(longest, LONG_REPEAT))
        failed = (sizes < SHORTEST_DOCUMENT) | (repeated > MOST_REPEATED * sizes)
        good = ~failed & (long <= MOST_COVERED * sizes) & (top <= LONGEST_REPEAT)
        chars = each(lambda t: len(t.translate(None, BLANK_BYTES).decode("utf-8", "replace")))
        return [sizes, chars, each(lambda t: len(t) - len(t.translate(None, SYMBOLS))), each(repeated_lines), repeated, long, top, failed, good]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "__text"):
            texts = texts_of(batch, "__text")
            for start, end in slices(texts, [t.count(b" ") + 1 for t in texts], CHUNK_WORDS):
                own = [batch.column(i).slice(start, end - start) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, rate(texts[start:end]))], fields.names)

    return source.mapInArrow(run, fields)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with its columns only."""
    own = {c: c if c.lower() == "text" else f"own column {i}" for i, c in enumerate(docs.columns)}
    rated = rate_documents(docs.withColumnsRenamed(own)).where("kept")
    return rated.select([F.col(name).alias(c) for c, name in own.items()])
