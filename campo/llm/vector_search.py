"""Exact top-k search by inner product in M-trees.

A vector gets one more component that brings all to the same length; a query gets a zero.
Then the largest inner product is the smallest Euclidean distance, which an M-tree can search:
every node is a page of entries with a covering radius and the distance to its parent, and the
triangle inequality rules out entries and whole pages before any distance to them is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campo.llm.text import pieces_of

PAGE = 512  # entries per node
TREE = 16_384  # vectors per tree


class MTree:
    """Built top-down; a node is (pivots or rows, radii, distances to the parent, children)."""

    def __init__(self, vectors: np.ndarray, page: int = PAGE):
        self.exact = vectors
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        self.longest = float(norms.max(initial=0.0))
        self.points = np.c_[vectors, np.sqrt(np.maximum(self.longest - norms, 0))].astype(np.float64)
        self.page, self.rng = page, np.random.default_rng(0)
        self.root = self._node(np.arange(len(vectors)), None)

    def _node(self, rows: np.ndarray, parent: np.ndarray | None) -> tuple:
        away = lambda at: np.zeros(len(at)) if parent is None else np.linalg.norm(at - parent, axis=1)
        if len(rows) <= self.page:
            return rows, None, away(self.points[rows]), None
        own = self.points[rows]
        pivots = own[self.rng.choice(len(rows), min(self.page, 1 + len(rows) // (self.page // 2)), replace=False)]
        apart = (pivots**2).sum(1) - 2 * own @ pivots.T
        nearest = apart.argmin(1)
        if np.bincount(nearest).max() == len(rows):  # all alike: any split will do
            nearest = np.arange(len(rows)) % len(pivots)
        used = np.unique(nearest)
        radii = np.array([np.linalg.norm(own[nearest == i] - pivots[i], axis=1).max() for i in used])
        return pivots[used], radii, away(pivots[used]), [self._node(rows[nearest == i], pivots[i]) for i in used]

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own: int | None) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)``, larger scores first, ties to the smaller id."""
        point = np.r_[query.astype(np.float64), 0.0]
        length = float(point @ point)
        slack = 1e-6 * (1 + np.sqrt(length + self.longest))  # rounding must not cost a tie
        best: list[tuple[int, int]] = []
        limit = np.inf
        queue, turn = [(0.0, 0, None, self.root)], 0
        while queue and queue[0][0] <= limit:
            _, _, to_parent, (entries, radii, away, children) = heapq.heappop(queue)
            reach = limit + (0 if radii is None else radii)
            near = np.arange(len(entries)) if to_parent is None else np.flatnonzero(np.abs(away - to_parent) <= reach)
            if children is None:
                rows = entries[near]
                scores = self.exact[rows] @ query
                if len(best) == k:  # few pages hold anything that is good enough by now
                    good = scores >= best[-1][0]
                    rows, scores = rows[good], scores[good]
                found = [x for x in zip(scores.tolist(), (-ids[rows]).tolist(), strict=True) if x[1] != (None if own is None else -own)]
                if not found:
                    continue
                best = heapq.nlargest(k, best + found)
                if len(best) == k:
                    limit = np.sqrt(max(0.0, length + self.longest - 2 * best[-1][0])) + slack
                continue
            apart = np.linalg.norm(entries[near] - point, axis=1)
            for i, d in zip(near.tolist(), apart.tolist(), strict=True):
                if (least := max(0.0, d - radii[i])) <= limit:
                    heapq.heappush(queue, (least, turn := turn + 1, d, children[i]))
        return [(score, -i) for score, i in best]


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: components times ``scale``, rounded down; other vectors are left out.

    Vectors that are null, or hold a null or a component that is not finite, take no part.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(usable).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 5, tree: int = TREE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products for each query.

    Both tables hold ``vec_id, v`` (whole numbers). Candidates are dealt to trees of about
    ``tree`` vectors; each tree is built in one task, which then reads its queries as a stream,
    and Spark merges the trees' best. A candidate with the query's own id is the query itself
    and is left out. Queries that share an id and a vector are answered once, those that share only the id
    together; repeated candidates count each.
    Vectors of another length than the query's are passed over.
    """
    trees = pieces_of(candidates.count(), tree)
    rows = candidates.select(F.pmod(F.xxhash64("vec_id", "v"), F.lit(trees)).cast("int").alias("tree"), F.size("v").alias("n"), F.lit(0).alias("kind"), "vec_id", "v")
    asked = queries.dropDuplicates(["vec_id", "v"]).select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.size("v").alias("n"), F.lit(1).alias("kind"), "vec_id", "v")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, ids, built = None, [], [], None
        for batch in batches:
            out = []
            for part, n, kind, vec_id, v in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4), strict=True):
                if (part, n) != at:
                    at, held, ids, built = (part, n), [], [], None
                v = v.values.to_numpy(zero_copy_only=False)
                if not kind:
                    held.append(v)
                    ids.append(vec_id)
                elif held:
                    if built is None:
                        built, ids = MTree(np.stack(held)), np.array(ids, np.int64)
                    out += [(vec_id, i, score) for score, i in built.search(v, k, ids, vec_id)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    # More ranges than trees, so that every tree gets a task of its own.
    dealt = rows.union(asked).repartitionByRange(4 * trees, "tree").sortWithinPartitions("tree", "n", "kind", "vec_id")
    best = dealt.mapInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
