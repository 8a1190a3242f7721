"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors keeps one list per dimension, sorted by that component.
A query reads the lists from the end that suits the sign of its own component,
scores what it meets, and stops once no vector deeper in the lists could still
reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.session import checkpoint_dir

# Vectors of a block, which bounds a task's memory, and queries that visit it together.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 512
# Depth to which all lists are read first; it doubles until the search ends.
FIRST_DEPTH = 64


class SortedLists:
    """Vectors of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # ties in score then go to the smaller position
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32).T.copy()
        self.values = np.take_along_axis(self.vectors, self.order.T, axis=0).T.copy()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own."""
        size = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == query_id
        best, scores = np.empty(0, np.int64), np.empty(0)
        depth = 0
        while depth < size:
            last, depth = depth, min(size, max(FIRST_DEPTH, 2 * depth))
            met = seen.copy()
            met[self.order[up, size - depth:size - last]] = True
            met[self.order[down, last:depth]] = True
            if depth == size:
                met[:] = True
            fresh = np.flatnonzero(met & ~seen)
            seen = met
            best = np.concatenate([best, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            if len(best) > k:
                floor = np.partition(scores, len(scores) - k)[len(scores) - k]
                best, scores = best[scores >= floor], scores[scores >= floor]
                top = np.lexsort((best, -scores))[:k]
                best, scores = best[top], scores[top]
            bound = query[up] @ self.values[up, size - depth] + query[down] @ self.values[down, depth - 1]
            if len(best) == k and scores.min() > bound:
                break
        top = np.lexsort((best, -scores))
        return self.ids[best[top]], scores[top]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(table), -1).astype(np.float64)


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both inputs have ``vec_id`` (bigint) and ``vector`` (array of whole numbers,
    whose inner products stay below 2**53). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by smaller ``vec_id``, and a
    query is not compared with vectors under its own id. Vectors that are null,
    empty or hold nulls, and rows without an id, take no part; vectors of another
    length are not compared. Repeated rows count each. Fewer than ``k`` others
    give fewer rows.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    whole = "vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    vectors, queries = (
        x.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(whole).checkpoint()
        for x in (vectors, queries))
    blocks, groups = vectors.count() // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1
    here = (vectors.withColumn("length", F.size("vector"))
            .withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
            .withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (queries.withColumn("length", F.size("vector"))
             .withColumn("queries", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def searched(asking: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(asking) and len(held):
            lists = SortedLists(held["vec_id"].to_numpy(), _matrix(held))
            for query_id, query in zip(asking["vec_id"].to_pylist(), _matrix(asking), strict=True):
                ids, scores = lists.search(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["queries", "block", "length"]
    best = (asked.groupBy(*keys).cogroup(here.groupBy(*keys))
            .applyInArrow(searched, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Vectors as whole numbers, floor(scale * x); null where a component is null or not finite."""
    whole = F.expr(f"transform(embedding, x -> if(abs(x) < double('infinity') AND NOT isnan(x), "
                   f"floor({scale} * double(x)), null))")
    return embeddings.select("vec_id", whole.alias("vector"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar embeddings for every twentieth one."""
    vectors = quantized(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k_inner_product(vectors, vectors.where("vec_id % 20 = 0"), 20)
