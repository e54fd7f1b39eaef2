"""Centroid clustering of embeddings in whole numbers, by scalar lookup tables.

Components are scaled and rounded down to integers, so every distance, sum and
mean is exact and a rerun gives the same clusters whatever the partitioning. For
a batch of vectors, a table holds the squared difference of each dimension, each
integer that occurs in it and each centroid; a distance is then 64 (one per
dimension) table rows gathered and added.

Each round reads the written vectors once and returns one row of sums per task
batch, cluster and dimension to the shuffle, never the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resolog.llm.storage import saved

#: Integers of this size or more could overflow a 64-bit distance.
LARGEST = 1 << 27
#: Vectors whose distances are computed at once.
CHUNK = 1 << 13


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector (rows) to every centroid."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        values, place = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[:, dimension]) ** 2
        total += table[place]
    return total


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the batches with their vectors, nearest centroids (smallest number on ties) and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            piece = batch.slice(start, CHUNK)
            vectors = piece["vector"].flatten().to_numpy().reshape(piece.num_rows, -1)
            distances = squared_distances(vectors, centroids)
            nearest = distances.argmin(axis=1)
            yield piece, vectors, nearest, distances[np.arange(len(nearest)), nearest]


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and componentwise sums of each cluster, per piece of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors, nearest, _ in _assigned(batches, centroids):
            clusters, dimensions = centroids.shape
            sizes = np.bincount(nearest, minlength=clusters)
            sums = np.zeros((clusters, dimensions), np.int64)
            np.add.at(sums, nearest, vectors)
            columns = {
                "cluster": np.repeat(np.arange(clusters, dtype=np.int32), dimensions),
                "dimension": np.tile(np.arange(dimensions, dtype=np.int32), clusters),
                "total": sums.ravel(),
                "n": np.repeat(sizes, dimensions),
            }
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return run


def _members(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, nearest, distance in _assigned(batches, centroids):
            columns = {"vec_id": piece["vec_id"], "cluster": pa.array(nearest.astype(np.int32)), "distance": pa.array(distance)}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's exact mean, rounded down; a centroid without vectors stays."""
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    rows = (
        vectors.mapInArrow(_sums(centroids), "cluster int, dimension int, total bigint, n bigint")
        .groupBy("cluster", "dimension").agg(*exact).where("n > 0").collect()
    )
    new = centroids.copy()
    for row in rows:
        new[row["cluster"], row["dimension"]] = int(row["total"]) // int(row["n"])
    return new


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("bigint"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster all usable vectors: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Usable vectors have exactly ``dimensions`` components, all finite; the others
    (null ones included) are left out. Centroids start as the vectors whose ids
    come first in a seeded hash order and are numbered in it; rows that share an
    id are ordered by their components. A table with fewer vectors has fewer
    clusters, an empty one gives no row. In each round vectors join the nearest
    centroid (squared distance; the smaller number on ties) and centroids move
    to the mean of their vectors, rounded down. A final assignment follows.
    Inertia is the sum of squared distances, over a cluster and over all vectors;
    ``centroid_sha256`` is a digest of the final centroid's integers. Repeated
    rows count each time and other columns are not read. Components of
    ``LARGEST / scale`` or more raise an error, as their distances could
    pass 64 bits.
    """
    raw = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    small = F.forall("vector", lambda x: F.abs(x.cast("double")) < LARGEST / scale)
    whole = F.when(small, whole_numbers(F.col("vector"), scale)).otherwise(F.raise_error(F.lit("vector component too large to cluster")))
    table = raw.where((F.size("vector") == dimensions) & finite).select("vec_id", whole.alias("vector")).transform(saved)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    firsts = table.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not firsts:
        return _described(table.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, dimensions), np.int64))
    centroids = np.array([row["vector"] for row in firsts], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(table, centroids)
    kind = table.schema["vec_id"].dataType.simpleString()
    members = table.mapInArrow(_members(centroids), f"vec_id {kind}, cluster int, distance bigint").transform(saved)
    return _described(members, centroids)


def _described(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's inertia and the digest of its centroid, and the inertia of all."""
    digests = members.sparkSession.createDataFrame(
        [(number, ",".join(map(str, centroid))) for number, centroid in enumerate(centroids.tolist())], "cluster int, listed string"
    )
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = members.agg(F.sum("distance").alias("inertia"))
    described = digests.join(inertia, "cluster").join(F.broadcast(whole)).select(
        "cluster", "cluster_inertia", "inertia", F.sha2(F.col("listed").cast("binary"), 256).alias("centroid_sha256")
    )
    return members.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
