"""Groups of nearly parallel vectors by learned binary codes.

Iterative quantisation rotates the vectors so that the signs of their components say as
much as possible.  The signs are cut into short codes, one hash table each; vectors that
share a code in any table are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.vectors import finite_vectors, matrix
from tessera.session import stored
from tessera.sources.tables import read_table


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, random: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """A rotation of the centred ``sample`` that brings its components close to +1 or -1.

    Alternates between taking the signs and finding the rotation that fits them best.
    """
    size = sample.shape[1]
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    for _ in range(rounds):
        signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ signs)
        rotation = left @ right
    return rotation


class Codes:
    """Centre and rotations that turn vectors into one code per hash table."""

    def __init__(self, sample: np.ndarray, bits: int, cosine: float, missed: float, seed: int = 5):
        """Adds tables until a pair at exactly ``cosine`` is expected to share no code in
        at most a share ``missed`` of all cases, judged by made-up neighbours of the sample.

        If 64 rotations do not reach that, codes of fewer than ``bits`` bits do; with none,
        all vectors share one code."""
        random = np.random.default_rng(seed)
        sample = unit(sample)
        self.bits, self.centre, self.rotations = bits, sample.mean(axis=0), []
        across = random.standard_normal(sample.shape)
        across -= (across * sample).sum(axis=1, keepdims=True) * sample
        near = sample if sample.shape[1] == 1 else cosine * sample + math.sqrt(1 - cosine**2) * unit(across)
        apart, used = np.ones(len(sample), bool), 0
        while apart.mean() > missed:
            if used == 64:
                self.bits -= 1
                apart, used = np.ones(len(sample), bool), 0
            if used == len(self.rotations):
                parts = [learn_rotation(sample - self.centre, random) for _ in range(-(-bits // sample.shape[1]))]
                self.rotations.append(np.concatenate(parts, axis=1))
            apart &= (self.table(sample, used) != self.table(near, used)).all(axis=1)
            used += 1
        del self.rotations[used:]

    def table(self, vectors: np.ndarray, i: int) -> np.ndarray:
        """Codes of unit vectors under one rotation, one column per hash table."""
        signs = (vectors - self.centre) @ self.rotations[i] >= 0
        tables = signs.shape[1] // self.bits if self.bits else 1
        return signs[:, : tables * self.bits].reshape(len(vectors), tables, self.bits) @ (1 << np.arange(self.bits, dtype=np.int64))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([self.table(vectors, i) for i in range(len(self.rotations))], axis=1)


def least_reachable(linked: np.ndarray) -> np.ndarray:
    """Smallest row number that each row reaches through a symmetric matrix of links."""
    least = np.arange(len(linked))
    while True:
        lower = np.minimum(least, np.where(linked, least, len(linked)).min(axis=1, initial=len(linked)))
        lower = np.minimum(lower, lower[lower])
        if (lower == least).all():
            return least
        least = lower


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, sample: int = 5000, missed: float = 0.005, block: int = 1500) -> DataFrame:
    """(id, n_links, component_id) for the rows of ``vectors`` (id, vector, width).

    Two vectors of one width are linked if their cosine is at least ``cosine``; zero
    vectors are left out.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach.  Rotations are learned from about
    ``sample`` vectors per width; codes then cover every vector.  No pair below the limit
    is linked; a pair at the limit is missed with a probability of about ``missed``, closer
    pairs more rarely.

    Equal vectors are compared once.  The members of a code are split into blocks of about
    ``block`` vectors, and pairs of blocks go to different tasks.  A pair that shares codes
    in several tables is counted in the first.
    """
    spark = vectors.sparkSession
    nonzero = vectors.where(F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    nodes = nonzero.groupBy("width", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    codes = {}
    for width, count in nodes.groupBy("width").count().collect():
        own = nodes.where(F.col("width") == width)
        picked = own.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, round(1_000_000 * min(1, sample / count))))
        rows = matrix(picked.select("vector").toArrow()["vector"]) if count > 1 else np.empty((0, width))
        # Codes grow with the number of vectors, so that few unrelated ones share one.
        bits = min(62, max(4, round(math.log2(count)) - 4))
        codes[width] = Codes(rows if len(rows) else np.eye(1, width), bits, cosine, missed)
    model = spark.sparkContext.broadcast(codes)

    def encode(batches):
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                keys = model.value[width](unit(matrix(part.column("vector"))))
                ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("width", "vector", "node", "copies")), pa.ListArray.from_arrays(ends, keys.ravel())],
                    ["width", "vector", "node", "copies", "codes"])

    coded = stored(nodes.select("width", "vector", "node", "copies").mapInArrow(
        encode, "width int, vector array<double>, node long, copies long, codes array<long>"), "vector-codes")
    keys = coded.select("width", "node", F.posexplode("codes").alias("table", "code"))
    sizes = keys.groupBy("width", "table", "code").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("node", "table"), F.col("parts")).cast("int")
    cells = (keys.join(sizes, ["width", "table", "code"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("node", "width", "table", "code", "own", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y")))
    cells = cells.join(coded.drop("width"), "node")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, number, _, x, y = (k.as_py() for k in key)
        node, copies, block_of = (table[c].to_numpy() for c in ("node", "copies", "own"))
        rows, keys = matrix(table["vector"]), matrix(table["codes"])
        lengths = np.linalg.norm(rows, axis=1)
        linked = rows @ rows.T / lengths[:, None] / lengths >= cosine
        np.fill_diagonal(linked, False)
        if x != y:
            linked &= block_of[:, None] != block_of
        group = least_reachable(linked)
        fresh = linked.copy()
        for earlier in range(number):
            fresh &= keys[:, earlier, None] != keys[:, earlier]
        return pa.table({"node": node, "links": fresh @ copies, "other": node[group]})

    found = stored(cells.groupBy("width", "table", "code", "x", "y").applyInArrow(compare, "node long, links long, other long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).toDF("node", "group")
    described = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "width", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "node").alias("component_id"))
    return nonzero.join(described, ["width", "vector"]).select("id", "n_links", "component_id")


def near_duplicate_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.95 or more.

    Rows whose vector cannot be compared are groups of their own.
    """
    table = read_table(spark, folder, "embeddings")
    found = similar_vectors(finite_vectors(table, "vec_id", "embedding")).distinct()
    alone = F.coalesce("component_id", "vec_id")
    return table.select("vec_id").join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), alone.alias("component_id"), (F.col("vec_id") == alone).alias("kept"))
