"""Nearest neighbours with one vantage-point tree per shard of vectors.

Every vector is in exactly one shard, every query asks every shard, and the shards' answers are
merged.  A tree skips a branch when the triangle inequality shows that it cannot hold a closer
vector.  `relax` shrinks that bound's demand: 1 keeps the search exact, larger values skip
branches sooner and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from fleetlens.sources.workspace import materialize

NEIGHBOURS = 10
SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
LEAF_VECTORS = 256


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class VantageTree:
    """A vantage-point tree over the rows of a matrix, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        """(rows,) for a leaf, else (vantage row, radius, inner, outer)."""
        if len(rows) <= LEAF_VECTORS:
            return (rows,)
        vantage = rows[len(rows) // 2]
        d = np.linalg.norm(self.vectors[rows] - self.vectors[vantage], axis=1)
        radius = np.partition(d, len(d) // 2)[len(d) // 2]
        inner = d < radius
        if not inner.any():
            return (rows,)
        return vantage, radius, self._build(rows[inner]), self._build(rows[~inner])

    def search(self, own: np.ndarray, queries: np.ndarray, count: int, relax: float
               ) -> tuple[np.ndarray, np.ndarray]:
        """(distances, ids) of the `count` nearest to each query but the row with its own id."""
        best = np.full((len(queries), count), np.inf)
        best_ids = np.full((len(queries), count), np.iinfo(np.int64).max)

        def visit(node, asking: np.ndarray) -> None:
            if not len(asking):
                return
            if len(node) == 1:
                for at in range(0, len(node[0]), LEAF_VECTORS):
                    rows = node[0][at:at + LEAF_VECTORS]
                    for lo in range(0, len(asking), 128):
                        self._compare(rows, asking[lo:lo + 128], own, queries, best, best_ids)
                return
            vantage, radius, inner, outer = node
            d = np.linalg.norm(queries[asking] - self.vectors[vantage], axis=1)
            near = d < radius
            slack = 1e-9 * (1 + radius)
            visit(inner, asking[near])
            visit(outer, asking[~near])
            reach = best[asking, -1] / relax + slack
            visit(outer, asking[near & (radius - d <= reach)])
            visit(inner, asking[~near & (d - radius <= reach)])

        visit(self.root, np.arange(len(queries)))
        return best, best_ids

    def _compare(self, rows, asking, own, queries, best, best_ids) -> None:
        """Merge the distances to `rows` into the best found so far; ties go to smaller ids."""
        apart = queries[asking][:, None, :] - self.vectors[rows][None, :, :]
        d = np.sqrt(np.einsum("qrd,qrd->qr", apart, apart))
        d[own[asking][:, None] == self.ids[rows][None, :]] = np.inf
        count = best.shape[1]
        d = np.concatenate([best[asking], d], axis=1)
        ids = np.concatenate([best_ids[asking], np.broadcast_to(
            self.ids[rows], (len(asking), len(rows)))], axis=1)
        order = np.lexsort((ids, d), axis=1)[:, :count]
        best[asking] = np.take_along_axis(d, order, axis=1)
        best_ids[asking] = np.take_along_axis(ids, order, axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS,
            relax: float = 1.0) -> DataFrame:
    """The `count` nearest of `vectors` to each of `queries`, both (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision;
    ties go to the smaller vec_id, and a query's own vec_id is no candidate.  Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows without vec_id or
    vectors of another length than the query.  Rows that repeat a vec_id and vector count once.
    """
    def prepared(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return (table.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
                .where(usable(F.col("vector")) & F.col("id").isNotNull())
                .withColumn("dims", F.size("vector")).distinct())

    candidates = materialize(prepared(vectors), "vectors")
    asked = materialize(prepared(queries), "vector_queries")
    shards = max(1, round(candidates.count() / SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    held = candidates.select("id", "vector", "dims", shard, every_block)
    asking = asked.select("id", "vector", "dims", every_shard, block)

    def search(key, data: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if data.empty or ask.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(data["id"].to_numpy(), np.stack(data["vector"]))
        own = ask["id"].to_numpy()
        score, ids = tree.search(own, np.stack(ask["vector"]), count, relax)
        found = pd.DataFrame({"query_id": np.repeat(own, count), "vec_id": ids.ravel(),
                              "score": score.ravel()})
        return found[np.isfinite(found["score"])]

    keys, tasks = ("shard", "block", "dims"), 2 * shards * blocks
    found = held.repartition(tasks, *keys).groupBy(*keys).cogroup(
        asking.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
