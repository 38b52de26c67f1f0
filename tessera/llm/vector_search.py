"""Exact nearest vectors by scanning rough approximations first.

Every component of a vector is described by the cell of a coarse grid it lies in.  A
query's score with a cell is bounded from both sides, so a scan of the cells tells which
vectors could be among the best.  Exact vectors are then read in the order of their upper
bounds until no unread one can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import finite_vectors, matrix
from tessera.sources.tables import read_table

CELLS = 16  # per component: four bits
STEP = 32  # exact vectors read at a time


def grid(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper end of the cell that each component lies in."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    edges = low + (high - low) * np.arange(CELLS + 1)[:, None] / CELLS
    edges[-1] = high
    cell = np.stack([np.searchsorted(edges[1:-1, d], vectors[:, d], side="left") for d in range(vectors.shape[1])], axis=1)
    column = np.arange(vectors.shape[1])
    return edges[cell, column], edges[cell + 1, column]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, id, score) of the ``k`` largest inner products of every query in one block."""
    low, high = grid(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    slack = 1e-9 * (np.abs(queries) @ np.abs(vectors).max(axis=0))[:, None] + 1e-9  # rounding of the bounds
    least = up @ low.T + down @ high.T - slack
    most = up @ high.T + down @ low.T + slack
    for i, own in enumerate(query_ids.tolist()):
        others = np.flatnonzero(ids != own)
        if len(others) > k:
            # At least k vectors reach the kth largest lower bound.
            certain = np.partition(least[i, others], -k)[-k]
            others = others[most[i, others] >= certain]
        others = others[np.argsort(-most[i, others], kind="stable")]
        found = np.empty(0, np.int64)
        scores = np.empty(0)
        for start in range(0, len(others), STEP):
            if len(found) == k and most[i, others[start]] < scores[-1]:
                break
            rows = others[start : start + STEP]
            found = np.append(found, ids[rows])
            scores = np.append(scores, vectors[rows] @ queries[i])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
        yield from ((own, int(a), int(b)) for a, b in zip(found, scores))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of every query: (query_id, rank, vec_id, score).

    ``vectors`` and ``queries`` have columns id, vector, width, as ``finite_vectors``
    returns them, with whole numbers as components.  A query is compared with all vectors
    of its width but those of its own id; equal scores rank by the smaller id; there are
    fewer ranks if there are fewer vectors.  Scores are exact up to 2**53.

    Both tables are cut into blocks of about ``block`` rows.  Every block of queries meets
    every block of vectors in a task of its own and leaves ``k`` rows per query.
    """
    blocks, groups = (max(1, -(-table.count() // block)) for table in (vectors, queries))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.withColumn("block", deal(blocks)).withColumn("part", copies(groups))
    asked = queries.withColumn("part", deal(groups)).withColumn("block", copies(blocks))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            rows = best_of_block(matrix(left["vector"]), left["id"].to_numpy(), matrix(right["vector"]), right["id"].to_numpy(), k)
        columns = np.array(list(rows), np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    keys = ["width", "block", "part"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest integer inner product for every 50th id."""
    table = finite_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding").where("id is not null")
    whole = table.withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x).cast("double")))
    return nearest(whole, whole.where("id % 50 = 0"), 5)
