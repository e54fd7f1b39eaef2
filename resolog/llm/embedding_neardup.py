"""Near-duplicate embeddings by range search on robust-pruned graphs of overlapping shards.

Vectors of one label are split into clusters around sampled centroids, and each
vector lies in its closest few clusters, so that two linked vectors share one even
if a border runs between them. Each cluster that fits a task is a shard with its
own graph; robust pruning keeps for each vector a few neighbours in all directions.
As every vector is itself in the graph, its search starts there and spreads through
everything it finds within the wanted range. What the shards find is united: a link
found in several shards counts in the first that both vectors share.

Every shard audits a sample of its searches against a full scan, and searches
again more widely if they missed too much. Only cosines computed in double
precision make links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resolog.llm.components import connected_components
from resolog.llm.storage import saved

#: Most vectors in a shard, about; larger clusters are searched in pairs of parts.
SHARD_VECTORS = 2_500
#: Vectors for which a centroid is the closest, on average, and the number of clusters that a vector lies in.
HOME_VECTORS, OVERLAP = 300, 5
#: Centroids over all labels, and vectors sampled to fit them.
MOST_CENTROIDS, SAMPLE_VECTORS = 4_096, 40_000
DEGREE, ALPHA = 24, 1.2
#: Queries that each shard scans in full, those with links that it audits, and the recall below which it searches more widely.
SCANNED, AUDITED, LEAST_RECALL = 256, 64, 0.98


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 6, seed: int = 3) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(vectors[k : k + 4_096] @ centroids.T).argmax(axis=1) for k in range(0, len(vectors), 4_096)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def prune_graph(vectors: np.ndarray, degree: int = DEGREE, alpha: float = ALPHA) -> np.ndarray:
    """Adjacency of a robust-pruned graph, padded with -1.

    Each vector repeatedly takes its closest candidate left as a neighbour and
    drops the candidates that this neighbour is closer to by a factor of alpha.
    """
    n = len(vectors)
    distance = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0)).astype(np.float32)
    longer = alpha * distance
    out = np.full((n, degree), -1, dtype=np.int64)
    for start in range(0, n, 256):
        rows = np.arange(start, min(n, start + 256))
        own = distance[rows].copy()
        own[np.arange(len(rows)), rows] = np.inf
        left = own.copy()
        for k in range(degree):
            pick = left.argmin(axis=1)
            open_rows = np.isfinite(left[np.arange(len(rows)), pick])
            if not open_rows.any():
                break
            out[rows[open_rows], k] = pick[open_rows]
            np.copyto(left, np.inf, where=longer[pick] <= own)
            left[np.arange(len(rows)), pick] = np.inf
    return out


def range_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float, beam: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Mark the vectors within cosine ``least`` of each query that the walk reaches.

    Walks start at the medoid, or at one vector for each query (``starts``).
    """
    n, count = len(vectors), len(queries)
    seen = np.full((count, n), -np.inf)
    done = np.zeros((count, n), dtype=bool)
    if starts is None:
        starts = np.full(count, (vectors @ vectors.mean(axis=0)).argmax())
    seen[np.arange(count), starts] = np.einsum("ij,ij->i", queries, vectors[starts])
    width = min(beam, n)
    while True:
        # The best few seen so far are open, and so is everything within range.
        floor = -np.partition(-seen, width - 1, axis=1)[:, width - 1 : width]
        query, node = np.nonzero((seen >= np.minimum(floor, least)) & ~done & np.isfinite(seen))
        if not len(query):
            return seen >= least
        done[query, node] = True
        near = graph[node]
        keys = np.unique((query[:, None] * n + near)[near >= 0])
        query, node = np.divmod(keys, n)
        fresh = np.isneginf(seen[query, node])
        query, node = query[fresh], node[fresh]
        seen[query, node] = np.einsum("ij,ij->i", queries[query], vectors[node])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def shard_links(vectors: np.ndarray, least: float) -> np.ndarray:
    """Mark the pairs of a shard's vectors within cosine ``least`` that searches from each of them find."""
    n = len(vectors)
    graph = prune_graph(vectors)
    search = lambda rows, beam: range_search(vectors, graph, vectors[rows], least, beam, rows)

    audit = np.linspace(0, n - 1, min(SCANNED, n)).astype(int)
    truth = vectors[audit] @ vectors.T >= least
    linked = np.flatnonzero(truth.sum(axis=1) > 1)[:AUDITED]
    audit, truth = audit[linked], truth[linked]
    beam = 1
    while len(audit) and (truth & search(audit, beam)).sum() < LEAST_RECALL * truth.sum():
        if beam >= n:  # vectors too close together for the graph to tell apart
            found = vectors @ vectors.T >= least
            np.fill_diagonal(found, False)
            return found
        beam *= 4

    found = np.concatenate([search(np.arange(k, min(n, k + 256)), beam) for k in range(0, n, 256)])
    found |= found.T
    np.fill_diagonal(found, False)
    return found


def _first_shared(found: np.ndarray, homes: np.ndarray, cluster: int) -> np.ndarray:
    """Keep the links whose vectors share no cluster numbered below ``cluster``."""
    kept = np.zeros_like(found)
    for start in range(0, len(found), 256):
        a, b = np.nonzero(found[start : start + 256])
        a += start
        shared = np.zeros(len(a), dtype=bool)
        for i in range(homes.shape[1]):
            shared |= (homes[a, i] >= 0) & (homes[a, i] < cluster) & (homes[a, i, None] == homes[b]).any(axis=1)
        kept[a[~shared], b[~shared]] = True
    return kept


def _groups(found: np.ndarray) -> np.ndarray:
    """For each vector the first one that it is connected with, so that one edge per vector can stand for the links."""
    first = np.arange(len(found))
    while True:
        lower = np.minimum(first, np.where(found, first, len(found)).min(axis=1, initial=len(found)))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _link_shard(least: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cluster, low, high = key[1:]
        rows = rows.sort_values("id")
        ids, part = rows["id"].to_numpy(), rows["part"].to_numpy()
        found = shard_links(_matrix(rows["v"]), least)
        if low != high:  # links within one part are found where it is on its own
            found &= part[:, None] != part
        homes = np.full((len(rows), OVERLAP), -1)
        for i, some in enumerate(rows["homes"]):
            homes[i, : len(some)] = some
        found = _first_shared(found, homes, cluster)
        hit = found.any(axis=1)
        return pd.DataFrame({"a": ids[hit], "b": ids[_groups(found)][hit], "links": (found @ rows["copies"].to_numpy())[hit]})

    return run


def _centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centroids for labels with more vectors than a shard takes, fitted on a bounded sample."""
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_VECTORS)
    large = {r["label"]: r["n"] for r in sizes.orderBy(F.desc("n"), "label").limit(MOST_CENTROIDS // 2).collect()}
    if not large:
        return {}
    total = sum(large.values())
    share = min(1.0, SAMPLE_VECTORS / total)
    draw = F.pmod(F.xxhash64(F.lit("centroid sample"), "id"), F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(F.col("label").isin(list(large)) & (draw < share)).select("label", "v").limit(2 * SAMPLE_VECTORS).toPandas()
    squeeze = min(1.0, MOST_CENTROIDS / (total / HOME_VECTORS + len(large)))
    return {
        label: fit_centroids(_matrix(rows["v"]), math.ceil(squeeze * large[label] / HOME_VECTORS))
        for label, rows in sample.groupby("label")
    }


def closest_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The ``OVERLAP`` closest centroids of each vector, or all if there are fewer."""
    closeness = vectors @ (centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)).T
    count = min(OVERLAP, len(centroids))
    return np.argpartition(-closeness, count - 1, axis=1)[:, :count]


def _assigner(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                centroids = shared.value.get(label)
                if centroids is None:
                    yield rows.assign(homes=[[0]] * len(rows))
                    continue
                for start in range(0, len(rows), 1_024):
                    some = rows.iloc[start : start + 1_024]
                    yield some.assign(homes=list(closest_clusters(_matrix(some["v"]), centroids)))

    return run


def near_duplicate_vectors(
    embeddings: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors are linked if their labels are equal and their cosine is ``least`` or
    more. ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest id reachable by links and ``kept`` marks the vector with that
    id. Equal vectors are one to the search and counted in full. Rows with a null
    label, or with a vector that is null, empty, all zero or holds null or
    non-finite parts, are linked with nothing, and so are vectors of different
    lengths. Different vectors may share an id. Vectors without an id are linked
    like others, but never name a group that has an id. Other columns are not
    read. Centroids are fitted on about
    ``SAMPLE_VECTORS`` vectors; all vectors are indexed and searched.
    """
    spark = embeddings.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    rows = embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"), vector.alias("v")
    ).withColumn("used", F.col("label").isNotNull() & usable(F.col("v")))
    # Only vectors of one length can be compared, so the length is part of the label.
    rows = rows.withColumn("label", F.when(F.col("used"), F.concat_ws(":", "label", F.size("v"))))
    # Two independent 64-bit hashes tell vectors apart.
    rows = rows.withColumn("look", F.when(F.col("used"), F.struct(F.xxhash64("v").alias("x"), F.xxhash64(F.lit(1), "v").alias("y"))))

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["v"].map(len)):
                yield same.assign(v=list(unit(_matrix(same["v"]))))

    distinct = (
        rows.where("used")
        .groupBy("label", "look")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .sortWithinPartitions("label", "look")
        .withColumn("id", F.monotonically_increasing_id())
        .transform(saved)
    )
    shape = "id bigint, label string, copies bigint, v array<double>"
    vectors = distinct.select("id", "label", "copies", "v").mapInPandas(normalise, shape).transform(saved)
    shared = spark.sparkContext.broadcast(_centroids(vectors))
    placed = vectors.mapInPandas(_assigner(shared), f"{shape}, homes array<int>").transform(saved)

    # A cluster too large for one shard is dealt into parts, and each part meets itself and every other.
    cluster = ["label", "cluster"]
    members = placed.select("id", "label", F.explode("homes").alias("cluster"))
    count = F.when(F.col("n") <= SHARD_VECTORS, 1).otherwise(F.ceil(F.col("n") / (SHARD_VECTORS / 2))).cast("int")
    parts = members.groupBy(*cluster).agg(F.count("*").alias("n")).select(*cluster, count.alias("parts")).transform(saved)
    shards = (
        placed.select("*", F.explode("homes").alias("cluster"))
        .join(parts, cluster)
        .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "copies", "v", "homes", "part", *cluster, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    found = shards.groupBy(*cluster, "low", "high").applyInPandas(_link_shard(least), "a bigint, b bigint, links bigint").transform(saved)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    members = connected_components(found).select(F.col("node").alias("id"), F.col("component_id").alias("group"))
    members = members.join(distinct.select("id", "vec_id"), "id").transform(saved)
    smallest = members.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    groups = members.join(smallest, "group").select("id", "component_id")
    named = (
        distinct.select("id", "vec_id", "label", "look", "copies")
        .join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("label").alias("of"),
            F.col("look").alias("as"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    return (
        rows.join(named, (F.col("label") == F.col("of")) & (F.col("look") == F.col("as")), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
