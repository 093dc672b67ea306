"""Short codes for vectors: each part of a vector is replaced by its codebook's nearest entry.

Nearest entries are found with pivots. A part's distances to a few fixed pivots are computed
once and stored. In every round, the distances from pivots to entries turn them into lower
bounds: entries are tried in the order of their bounds until no bound is below the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.session import bounded_broadcast, scratch_path

SCALE = 256
LARGEST = 1 << 24  # components are held to this, so that sums of squares stay exact
PIVOTS = 3
BATCH = 2048  # vectors compared at a time
SLACK = 1e-6  # rounding must not rule out an entry that is as near as the best


class Codes(NamedTuple):
    vectors: DataFrame  # vec_id, label, code, error
    codebooks: np.ndarray  # by part, entry and position within the part


def whole_parts(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, v``: components times ``scale``, rounded down, of all usable vectors.

    Null vectors and those with a null or a component that is not finite are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: finite(x.cast("double"))))
    bounded = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale)))
    return usable.select("vec_id", "label", F.transform("embedding", lambda x: bounded(x).cast("int")).alias("v"))


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` entries that lie far from one another, the first one included."""
    chosen, away = [0], ((entries - entries[0]) ** 2).sum(1)
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((entries - entries[chosen[-1]]) ** 2).sum(1))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots) ** 2).sum(2))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the smaller index, and its squared distance."""
    bounds = np.abs(to_pivots[:, None] - distances(entries, pivots)).max(2)
    order = np.argsort(bounds, axis=1, kind="stable")
    best, error = np.full(len(points), len(entries)), np.full(len(points), np.iinfo(np.int64).max)
    open_ = np.arange(len(points))
    for turn in range(len(entries)):
        entry = order[open_, turn]
        near = bounds[open_, entry] <= np.sqrt(error[open_]) + SLACK
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        away = ((points[open_] - entries[entry]) ** 2).sum(1)
        better = (away < error[open_]) | ((away == error[open_]) & (entry < best[open_]))
        best[open_[better]], error[open_[better]] = entry[better], away[better]
    return best, error


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codes:
    """Learn a codebook per part and encode all vectors of ``vec_id, label, v``.

    Codebooks start as the parts of the vectors with the ``entries`` smallest ids (of repeated
    ids, the smaller vectors first). Each round moves every entry to the mean of its parts,
    rounded down; an entry without parts stays. ``code`` holds two hex digits per part and
    ``error`` the squared distances to the entries, summed. Empty vectors and those of another
    length than the first take no part; ``parts`` must divide that length. Without vectors there
    are no codes and no entries.
    """
    spark, by_id = vectors.sparkSession, (F.col("vec_id").asc_nulls_last(), "v")
    sizes = vectors.where(F.size("v") > 0).orderBy(*by_id).limit(1).select(F.size("v")).collect()
    width = sizes[0][0] if sizes else 0
    vectors = vectors.where((F.size("v") == width) & (F.size("v") > 0))
    first = vectors.orderBy(*by_id).limit(entries).select("v").collect() if width else []
    if width % parts:
        raise ValueError(f"{parts} parts do not divide vectors of {width} components")
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if not first:
        return Codes(vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books)
    pivots = [far_apart(book, PIVOTS) for book in books]
    n_pivots = len(pivots[0])

    def cut(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("v").flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, -1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = cut(batch)
            away = np.stack([distances(points[:, i], pivots[i]) for i in range(parts)], axis=1)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * parts * n_pivots
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(away.ravel()))], [*batch.schema.names, "away"])

    def assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                batch = whole.slice(start, BATCH)
                points, away = cut(batch), batch.column("away").flatten().to_numpy().reshape(len(batch), parts, n_pivots)
                found = [nearest_entries(points[:, i], away[:, i], books[i], pivots[i]) for i in range(parts)]
                yield batch, points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sums(books: np.ndarray) -> np.ndarray:
        """Per part and entry: how many parts it has, and their sum."""
        shape = (parts, len(first), 1 + width // parts)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.int64)
            for _, points, best, _ in assigned(batches, books):
                for i in range(parts):
                    np.add.at(total[i], best[:, i], np.c_[np.ones(len(points), np.int64), points[:, i]])
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

        whole = np.zeros(shape, np.int64)
        for cell, total in measured.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            whole.ravel()[cell] = total
        return whole

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, best, error in assigned(batches, books):
            codes = [row.tobytes().hex() for row in best.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(error.sum(1))], ["vec_id", "label", "code", "error"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    vectors.mapInArrow(measure, f"{fields}, away array<double>").write.parquet(path := scratch_path(spark, "pivot-distances"))
    measured = spark.read.parquet(path)
    for _ in range(rounds):
        total = sums(books)
        n = total[:, :, :1]
        books = np.where(n > 0, total[:, :, 1:] // np.maximum(n, 1), books)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema if f.name != "v")
    return Codes(measured.mapInArrow(encode, f"{kept}, code string, error long"), books)


def with_total(codes: DataFrame, value: str, by: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows with an equal ``by``, nulls together."""
    totals = codes.groupBy(F.col(by).alias("__by")).agg(F.sum(value).alias(name))
    return codes.join(bounded_broadcast(totals), F.col(by).eqNullSafe(F.col("__by"))).drop("__by")


def as_text(codebooks: np.ndarray) -> str:
    """All components in order, separated by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))
