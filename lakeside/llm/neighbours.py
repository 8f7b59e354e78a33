"""Approximate nearest neighbours through stable projections indexed by a kd-tree.

Vectors are scaled to length one, so the nearest by distance is the nearest by cosine, and
projected to a few dimensions with normally distributed weights.  The square of a projected
distance over the true one then follows a chi-square distribution.  A search takes vectors in the
order of their projected distance and checks them on the original ones.  It stops once a vector
as near as the current k-th best would, with the chance ``recall``, have come up already.

The kd-tree cuts the projected space into cells.  It is fitted on a bounded sample of the vectors, and
every vector is put in its cell.  A query first searches its own cell, which bounds how far its
neighbours can be, and then every cell within that reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeside.llm.common import saved

DIMENSIONS = 8
#: Vectors that the tree is fitted on at most.
TREE_SAMPLE = 20_000
#: Vectors of a cell that are searched together.
CELL_ROWS = 8192
#: Draws from which the chi-square quantile is taken.
_DRAWS = 200_000


def chi_square_quantile(dimensions: int, chance: float) -> float:
    """The value that a chi-square variable exceeds with ``1 - chance``, by simulation."""
    draws = np.random.default_rng(3).standard_gamma(dimensions / 2, _DRAWS) * 2
    return float(np.quantile(draws, chance))


class Tree:
    """A kd-tree whose leaves are numbered cells with known bounds."""

    def __init__(self, points: np.ndarray, leaves: int):
        self.low, self.high, self.splits = [], [], []
        lows, highs = np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf)
        self.root = self._grow(points, leaves, lows, highs)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, points: np.ndarray, leaves: int, low: np.ndarray, high: np.ndarray) -> int:
        axis = int(np.argmax(points.std(0))) if len(points) else 0
        cut = float(np.median(points[:, axis])) if len(points) else 0.0
        right = points[:, axis] > cut if len(points) else np.zeros(0, bool)
        if leaves < 2 or not right.any():
            self.low.append(low)
            self.high.append(high)
            return -len(self.low)  # a leaf
        at = len(self.splits)
        self.splits.append(None)
        under, over = high.copy(), low.copy()
        under[axis] = over[axis] = cut
        left = self._grow(points[~right], leaves // 2, low, under)
        self.splits[at] = (axis, cut, left, self._grow(points[right], leaves - leaves // 2, over, high))
        return at

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        out, todo = np.zeros(len(points), np.int32), [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -node - 1
                continue
            axis, cut, left, right = self.splits[node]
            over = points[rows, axis] > cut
            todo += [(left, rows[~over]), (right, rows[over])]
        return out

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """The cells that come as near to ``point`` as ``reach``."""
        apart = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((apart**2).sum(1) <= reach**2)

#: Cosines that agree in so many decimals are equal: those of parallel vectors differ by rounding only.
TIE_DIGITS = 12


def usable(vector: Column) -> Column:
    """True for a vector with finite components that aren't all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _search(cell: np.ndarray, ids: np.ndarray, shadow: np.ndarray, query: np.ndarray, at: np.ndarray, k: int, quantile: float,
            worst: float) -> tuple[list[int], list[float]]:
    """The ``k`` rows of ``cell`` nearest to ``query``, taken in order of projected distance; ties go by ``ids``.

    ``worst`` is a squared distance that the k nearest don't exceed, as known so far."""
    apart = ((shadow - at) ** 2).sum(1)
    rows = np.flatnonzero(apart <= quantile * worst)
    rows = rows[np.argsort(apart[rows], kind="stable")]
    found, scores, step, begin = np.zeros(0, np.int64), np.zeros(0), 256, 0
    while begin < len(rows) and apart[rows[begin]] <= quantile * worst:
        part = rows[begin : begin + step]
        found, scores = np.concatenate([found, part]), np.concatenate([scores, (cell[part] * query).sum(1)])
        best = np.lexsort((ids[found], -scores.round(TIE_DIGITS)))[:k]
        found, scores = found[best], scores[best]
        if len(found) == k:
            worst = min(worst, max(0.0, 2 - 2 * scores[-1]) + 1e-12)
        begin, step = begin + step, step * 2
    return found.tolist(), scores.tolist()


def nearest(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
            vector: str = "embedding", recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest cosine for each row where ``queries`` is true.

    Columns: ``query_id``, ``rank`` (from 1), the neighbour's id under its own name, and ``score``, the
    cosine in double precision.  A row is no neighbour of its own; equal scores go by id.  Rows
    without an id, and null, zero or non-finite vectors, take no part.  All vectors
    that do must have the same length.  Equal vectors are searched once, with the smallest of their ids.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = saved(spark, rows.withColumn("same", F.xxhash64("v")), "vectors")
    # of equal vectors, the k + 1 with the smallest ids are enough for any query
    place = F.row_number().over(Window.partitionBy("same", "v").orderBy("id"))
    held = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = held.groupBy("same", "v").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    asked = rows.where("asks").select("same", "v").distinct().withColumn("asked", F.lit(True))
    distinct = saved(spark, distinct.join(asked, ["same", "v"], "left"), "distinct-vectors")
    out = f"query_id long, rank int, {id_col} long, score double"
    count = distinct.count()
    if not count:
        return spark.createDataFrame([], out)

    sample = distinct.orderBy("same").limit(TREE_SAMPLE).select("v").toPandas()
    length = len(sample["v"].iloc[0])
    weights = np.random.default_rng(1).normal(size=(length, DIMENSIONS))
    leaves = min(-(-count // CELL_ROWS), TREE_SAMPLE // 16)
    tree, quantile = Tree(_unit(_matrix(sample["v"])) @ weights, leaves), chi_square_quantile(DIMENSIONS, recall)
    blocks = -(-count // (leaves * CELL_ROWS))  # of a cell that got more vectors than one task should search

    def place_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.assign(cell=tree.cells(_unit(_matrix(f["v"])) @ weights))

    placed = distinct.mapInPandas(place_rows, "same long, v array<double>, ids array<long>, asked boolean, cell int")
    placed = saved(spark, placed.withColumn("block", F.pmod("same", F.lit(blocks)).cast("int")), "vector-cells")
    index = placed.select("cell", "block", F.lit(0).alias("kind"), "same", "v", "ids", F.lit(4.0).alias("worst"))

    def search(asking: DataFrame) -> DataFrame:
        """Rows of ``asking`` (cell, same, v, worst) against their cells, block by block."""
        every = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
            "cell", "block", F.lit(1).alias("kind"), "same", "v", F.array().cast("array<long>").alias("ids"), "worst")

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            now, parts, cell = None, [], None
            for f in frames:
                found = []
                for (c, b, kind), g in f.groupby(["cell", "block", "kind"], sort=True):
                    if (c, b) != now:
                        now, parts, cell = (c, b), [], None
                    if kind == 0:  # the block's own vectors come first
                        parts.append(g)
                        continue
                    if not parts:
                        continue
                    if cell is None:
                        own = pd.concat(parts)
                        cell, ids = _unit(_matrix(own["v"])), own["ids"].to_numpy()
                        first = np.array([i[0] for i in ids])
                        shadow = cell @ weights
                    asks = _unit(_matrix(g["v"]))
                    for same, query, at, worst in zip(g["same"], asks, asks @ weights, g["worst"]):
                        for i, score in zip(*_search(cell, first, shadow, query, at, k + 1, quantile, worst)):
                            found.append((same, query, ids[i], min(1.0, max(-1.0, score))))
                if found:
                    yield pd.DataFrame([(s, i, x) for s, _, i, x in found], columns=["same", "ids", "score"])

        both = index.unionByName(every).repartition("cell", "block").sortWithinPartitions("cell", "block", "kind")
        return both.mapInPandas(run, "same long, ids array<long>, score double")

    asking = placed.where("asked").select("cell", "same", "v")
    near = search(asking.withColumn("worst", F.lit(4.0)))
    tied = lambda score: F.round(score, TIE_DIGITS)
    order = Window.partitionBy("same").orderBy(tied(F.col("score")).desc(), F.col("ids")[0])
    # the (k + 1)-th best of the own cell, itself included, is no nearer than the one looked for
    bound = near.withColumn("n", F.row_number().over(order)).where(F.col("n") == k + 1).select(
        "same", (2 - 2 * F.col("score") + 1e-9).alias("worst"))

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                points = _unit(_matrix(f["v"])) @ weights
                cells = [tree.within(p, (quantile * w) ** 0.5) for p, w in zip(points, f["worst"])]
                yield f.drop(columns="cell").assign(cell=cells).explode("cell").astype({"cell": "int32"})[["cell", "same", "v", "worst"]]

    reach = asking.join(saved(spark, bound, "reach"), "same", "left").withColumn("worst", F.coalesce("worst", F.lit(4.0)))
    found = search(reach.mapInPandas(route, "cell int, same long, v array<double>, worst double"))
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= 2 * k + 2)
    best = saved(spark, best.groupBy("same").agg(F.collect_list(F.struct("ids", "score")).alias("near")), "nearest")
    single = F.flatten(F.transform("near", lambda g: F.transform(g["ids"], lambda i: F.struct((-tied(g["score"])).alias("s"), i.alias("i"), g["score"].alias("score")))))
    hits = F.slice(F.array_sort(F.filter(single, lambda x: x["i"] != F.col("id"))), 1, k)
    answers = rows.where("asks").select("id", "same").join(best, "same").select("id", F.posexplode(hits).alias("at", "hit"))
    return answers.select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("hit.i").alias(id_col), F.col("hit.score"))
