"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors get one more component so that all have the same length; the largest
inner product is then the smallest distance, and the triangle inequality can
leave out whole branches of a tree. With a ``factor`` of 1 the search is exact.
Dividing the search radius by a larger one leaves out more, but loses
neighbours: most of them where a few vectors are much longer than the rest,
because the added component then makes up nearly all of every distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import written

SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
LEAF_ROWS = 256
# Share of the squared lengths by which rounding may make a squared distance too small.
ROUNDING = 1e-12


class VantageTree:
    """Points of equal length, split by their distance from a vantage point until few are left."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.square = (points ** 2).sum(axis=1).max()
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        centre = self.points[rows[len(rows) // 2]]
        distance = np.linalg.norm(self.points[rows] - centre, axis=1)
        radius = np.median(distance)
        inside = distance < radius
        if not inside.any() or inside.all():
            return rows
        return centre, radius, self._build(rows[inside]), self._build(rows[~inside])

    def nearest(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Rows of the ``k`` nearest points of each query, smaller rows first in a tie; -1 where there are fewer."""
        found = np.full((len(queries), k), -1)
        # Inner products decide, as distances between long points would round small differences away.
        product = np.full((len(queries), k), -np.inf)
        squares = (queries ** 2).sum(axis=1) + self.square

        def radius_of(who):
            """The distance within which a point would be among the nearest so far."""
            square = np.maximum(squares[who] - 2 * product[who].min(axis=1), 0)
            return np.sqrt(square + ROUNDING * squares[who]) / factor

        def scan(leaf, who):
            new = queries[who] @ self.points[leaf].T
            better = (new >= product[who].min(axis=1)[:, None]).any(axis=1)
            who, new = who[better], new[better]
            near = np.concatenate([product[who], new], axis=1)
            rows = np.concatenate([found[who], np.broadcast_to(leaf, (len(who), len(leaf)))], axis=1)
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            # Where the last product kept equals one left out, rows decide.
            last = np.take_along_axis(near, best, axis=1).min(axis=1)[:, None]
            tied = (near >= last).sum(axis=1) > k
            best[tied] = np.lexsort((rows[tied], -near[tied]), axis=1)[:, :k]
            product[who] = np.take_along_axis(near, best, axis=1)
            found[who] = np.take_along_axis(rows, best, axis=1)

        def visit(node, who, first):
            """Scan the leaf each query falls into, or (not ``first``) all others within its radius."""
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                fresh = who if first else who[home[who] != id(node)]
                if first:
                    home[who] = id(node)
                if len(fresh):
                    scan(node, fresh)
                return
            centre, radius, inner, outer = node
            away = np.linalg.norm(queries[who] - centre, axis=1)
            reach = 0.0 if first else radius_of(who)
            visit(inner, who[away < radius + reach], first)
            if not first:
                reach = radius_of(who)
            visit(outer, who[away >= radius - reach], first)

        home = np.zeros(len(queries), dtype=np.int64)
        everyone = np.arange(len(queries))
        visit(self.root, everyone, True)
        visit(self.root, everyone, False)
        return found


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors = vectors.sort_values("vec_id", kind="stable")
    points = np.stack(vectors["embedding"].to_numpy()).astype(np.float64)
    asked = np.stack(queries["embedding"].to_numpy()).astype(np.float64)
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    # Equal vectors are one point of the tree; of their ids only the smallest can be among the nearest.
    _, first, group = np.unique(points, axis=0, return_index=True, return_inverse=True)
    # Points in the order of their smallest ids, as that decides ties.
    places = np.argsort(first)
    values, group = points[first[places]], np.argsort(places)[group]
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(len(values) + 1))
    length = (values ** 2).sum(axis=1)
    lifted = np.column_stack([values, np.sqrt(np.maximum(length.max() - length, 0))])
    found = VantageTree(lifted).nearest(np.column_stack([asked, np.zeros(len(asked))]), k + 1, factor)
    rows = []
    for q, near in enumerate(found):
        near = near[near >= 0]
        scores = np.einsum("ij,j->i", values[near], asked[q])
        members = [order[starts[v]:starts[v + 1]][:k + 1] for v in near]
        hits = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[np.concatenate(members)],
                             "score": np.repeat(scores, [len(m) for m in members])})
        hits = hits[hits["vec_id"] != query_ids[q]]
        rows.append(hits.sort_values(["score", "vec_id"], ascending=[False, True]).head(k))
    return pd.concat(rows)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query vector.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties going to the smaller id; a
    query never finds its own id. Vectors that are null, zero or hold null or
    non-finite components take no part, only vectors of equal length meet, and
    rows that repeat an id count once.
    """
    def usable(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)) \
            .select("vec_id", "embedding", F.size("embedding").alias("width")).dropDuplicates(["vec_id"])

    vectors, queries = written(usable(vectors), "vectors"), written(usable(queries), "vectors")
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    own_shard, own_block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every_shard, every_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (shards, blocks))
    left = vectors.withColumn("shard", own_shard).withColumn("block", every_block)
    right = queries.withColumn("block", own_block).withColumn("shard", every_shard)
    keys = ["width", "shard", "block"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda x, y: _search(x, y, k, factor), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
