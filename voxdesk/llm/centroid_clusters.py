"""Exact k-means over vectors of whole numbers, sharded by dimension.

The table of vectors is cut two ways: into blocks of rows, and into slices of
columns.  A task that holds a slice computes what its columns add to the
squared distance from every centroid.  Adding up the slices of a block gives
the exact distances, and so the nearest centroids.  Each slice then averages
its own columns of the vectors assigned to a centroid.  No task needs more
than one slice of the centroids at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import TaskContext

from voxdesk.llm.storage import materialize

ROWS_PER_BLOCK = 512
SLICES = 4
# Components beyond this, once scaled, have squared distances beyond 64 bits.
LARGEST = 1 << 27


def sliced(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """block, slice, ids and numbers: each block of vectors once a slice, as
    whole numbers floor(scale * x)."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in (b.slice(i, ROWS_PER_BLOCK) for b in batches for i in range(0, len(b), ROWS_PER_BLOCK)):
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            numbers = np.floor(scale * x).astype(np.int32)
            parts = np.array_split(numbers, SLICES, axis=1)
            ids = pa.ListArray.from_arrays(pa.array([0] + [len(batch)] * SLICES, pa.int32()), batch.column("id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * SLICES), pa.array(range(SLICES), pa.int32()), ids, pa.array([p.tobytes() for p in parts])],
                names=["block", "slice", "ids", "numbers"])
            block += 1

    # The ids are in slice 0 alone.
    return vectors.mapInArrow(cut, f"block bigint, slice int, ids array<{id_type}>, numbers binary")


def matrix(cell: pa.Scalar, columns: int, kind=np.int32) -> np.ndarray:
    return np.frombuffer(cell.as_py(), kind).reshape(-1, columns)


def nearest_centroids(slices: DataFrame, centroids: np.ndarray) -> DataFrame:
    """block, clusters and distances: the nearest centroid of every vector, the
    first of those equally near, and the squared distance from it."""
    parts = np.array_split(centroids, SLICES, axis=1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for s, numbers in zip(batch.column("slice").to_pylist(), batch.column("numbers")):
                x, c = matrix(numbers, parts[s].shape[1]).astype(np.int64), parts[s]
                found.append(((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(found, pa.binary())], names=["block", "partial"])

    def added(slices: pa.Table) -> pa.Table:
        distance = sum(matrix(p, len(centroids), np.int64) for p in slices["partial"])
        nearest = distance.argmin(1)
        return pa.table({"block": slices["block"][:1], "clusters": pa.array([nearest.astype(np.int32)], pa.list_(pa.int32())),
                         "distances": pa.array([distance.min(1)], pa.list_(pa.int64()))})

    distances = slices.select("block", "slice", "numbers").mapInArrow(partial, "block bigint, partial binary")
    return distances.groupBy("block").applyInArrow(added, "block bigint, clusters array<int>, distances array<bigint>")


def averaged(slices: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    k, width = centroids.shape
    firsts = np.cumsum([0] + [len(p) for p in np.array_split(np.arange(width), SLICES)])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, width), np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for s, numbers, clusters in zip(batch.column("slice").to_pylist(), batch.column("numbers"), batch.column("clusters")):
                mine, cluster = slice(firsts[s], firsts[s + 1]), clusters.values.to_numpy()
                np.add.at(total[:, mine], cluster, matrix(numbers, firsts[s + 1] - firsts[s]))
                n[:, mine] += np.bincount(cluster, minlength=k)[:, None]
        cells = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cells, total.ravel()[cells], n.ravel()[cells])], names=["cell", "total", "n"])

    assigned = slices.select("block", "slice", "numbers").join(nearest_centroids(slices, centroids).select("block", "clusters"), "block")
    cells = (assigned.mapInArrow(sums, "cell bigint, total bigint, n bigint").groupBy("cell")
             .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
             .selectExpr("cell", "(total - pmod(total, n)) div n AS mean"))
    result = centroids.copy()
    for r in cells.collect():  # one row per component of a centroid
        result.flat[r["cell"]] = r["mean"]
    return result


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to one of `clusters` centroids after `rounds` of k-means.

    Returns vec_id, cluster, distance (squared, from the centroid), the sums
    cluster_inertia and inertia of these distances over the cluster and over all
    vectors, and centroid_sha256, which is the digest of the centroid's numbers.

    Components count as floor(scale * x).  The centroids start as the vectors
    whose ids, written after the seed, have the smallest SHA-256 digests; of
    equally near centroids the first counts.  All sums are exact, so the result
    does not depend on how the work is split.

    Vectors that are null, have another width, or hold null or non-finite
    components take no part; nor do those with a component too large for exact
    64-bit distances (2**27 once scaled).  Repeated rows are each a vector of
    their own, also as starting centroids.  With fewer vectors than `clusters`,
    each starts a cluster.  An empty table gives an empty result."""
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    rows = vectors.where((F.size(vector) == width) & finite).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    slices = materialize(sliced(rows, width, scale), "vector-slices")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(clusters).collect()
    centroids = np.floor(scale * np.array([r["vector"] for r in first], np.float64).reshape(-1, width)).astype(np.int64)
    for _ in range(rounds if first else 0):
        centroids = averaged(slices, centroids)

    found = materialize(
        slices.where("slice = 0").select("block", "ids").join(nearest_centroids(slices, centroids), "block")
        .select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("id", "cluster", "distance"), "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row a cluster
    sums = {r["cluster"]: r["cluster_inertia"] for r in inertia}
    facts = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), d) for i, d in digests],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
