"""Clusters of vectors: Lloyd's rounds with Orchard's search for the nearest centroid.

Vectors are turned into integers once and stored packed, so all sums and distances
are exact and don't depend on how the rows are spread. A round is one pass: each
task finds the nearest centroid of its vectors and adds them up per cluster, and
only these sums leave it.

The search keeps, for every centroid, the others sorted by distance. It walks down
the list of the best centroid so far, jumps to the list of a closer one whenever it
finds one, skips those already visited, and stops at the first that lies strictly
beyond twice the current distance: by the triangle inequality none after it is closer.

Defined cases: vectors of another length, with a NULL or a non-finite component, or
with one beyond ``LARGEST`` after scaling (squared distances wouldn't fit 64 bits) are
left out; repeated rows count each time; with fewer vectors than clusters there are as
many clusters as vectors; an empty table gives no rows; a sum beyond 64 bits is NULL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

SCALE = 1024
LARGEST = 1 << 27

NEAREST = StructType([StructField("cluster", IntegerType()), StructField("distance", LongType())])


class Clusters(NamedTuple):
    """``vectors``: the rows used, with ``cluster`` and squared ``distance``; ``centroids``: one row of integers each."""

    vectors: DataFrame
    centroids: np.ndarray


def pack_vectors(vector: Column, size: int) -> Column:
    """The vector's components as 32-bit integers floor(SCALE * x) in one binary value; NULL where it can't be used."""
    @F.arrow_udf(BinaryType())
    def pack(column: pa.Array) -> pa.Array:
        fits = pc.equal(pc.list_value_length(column), size).fill_null(False)
        values = pc.list_flatten(column.filter(fits)).cast(pa.float64()).to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = np.floor(values.reshape(-1, size) * SCALE)
            usable = (np.abs(scaled) <= LARGEST).all(axis=1)
        packed: list[bytes | None] = [None] * len(column)
        for row, whole, numbers in zip(np.flatnonzero(fits.to_numpy(zero_copy_only=False)).tolist(), usable.tolist(), scaled, strict=True):
            if whole:
                packed[row] = numbers.astype("<i4").tobytes()
        return pa.array(packed, pa.binary())
    return pack(vector)


def unpack(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(-1, size).astype(np.int64)


def find_nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one of equals) and the squared distance, by Orchard's search."""
    count = len(centroids)
    gaps = np.stack([((centroids - one) ** 2).sum(axis=1) for one in centroids])
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    # A centroid lies beyond twice the distance where its squared gap exceeds four times the squared distance.
    quarter_gaps = -(-gaps // 4)
    best, distance = np.zeros(len(vectors), dtype=np.int64), ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), count), dtype=bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), dtype=np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        other = neighbours[best[walking], place[walking]]
        within = quarter_gaps[best[walking], other] <= distance[walking]
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~visited[walking, other]
        rows, other = walking[new], other[new]
        visited[rows, other] = True
        found = ((vectors[rows] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[rows]) | (found == distance[rows]) & (other < best[rows])
        rows = rows[closer]
        best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
        walking = walking[place[walking] < count]
    return best, distance


def _move(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty clusters keep theirs."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            vectors = unpack(batch.column(0), size)
            cluster, _ = find_nearest(vectors, centroids)
            for one in np.unique(cluster):
                members = vectors[cluster == one]
                total[one] += members.sum(axis=0)
                rows[one] += len(members)
        used = np.flatnonzero(rows)
        sums = w.list_array(total[used].reshape(-1), np.arange(len(used) + 1) * size)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(rows[used]), sums], ["cluster", "n", "sums"])

    parts = packed.mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>")
    exact = "decimal(38,0)"
    sums = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
            .agg(F.sum(F.col("n").cast(exact)).alias("n"), F.sum(F.col("part").cast(exact)).alias("total")))
    moved = centroids.copy()
    for cluster, place, rows, total in sums.collect():  # one number per component of each centroid
        moved[cluster, place] = int(total) // int(rows)
    return moved


def cluster_vectors(vectors: DataFrame, vector_column: str, id_column: str, size: int, clusters: int = 8, rounds: int = 10, seed: int = 3) -> Clusters:
    """Assign vectors of ``size`` components to ``clusters`` centroids after ``rounds`` rounds.

    The first centroids are the vectors whose id has the smallest SHA-256 digest after
    the seed. Input columns named ``cluster`` or ``distance`` give way to the results.
    """
    packed = w.free_name(vectors, "packed")
    rest = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in {vector_column.lower(), "cluster", "distance"}]
    kept = w.stored(vectors.select(*rest, pack_vectors(F.col(f"`{vector_column}`"), size).alias(packed)).where(F.col(packed).isNotNull()), "packed-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"`{id_column}`").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), packed).select(packed).limit(clusters).collect()
    centroids = np.array([np.frombuffer(row[0], dtype="<i4") for row in first], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(kept.select(packed), centroids)

    @F.arrow_udf(NEAREST)
    def assign(column: pa.Array) -> pa.Array:
        cluster, distance = find_nearest(unpack(column, size), centroids)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], NEAREST.names)

    nearest = w.free_name(kept, "nearest")
    return Clusters(kept.select(*rest, assign(packed).alias(nearest)).select(*rest, f"{nearest}.*"), centroids)


def embedding_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with how tightly each cluster and the whole hang together."""
    vectors, centroids = cluster_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding", "vec_id", 64)
    assigned = w.stored(vectors, "clustered-vectors")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)],
                                    "cluster int, centroid_sha256 string")
    total = inertia.agg(F.try_sum("cluster_inertia")).first()[0]
    per_cluster = inertia.join(digests, "cluster").withColumn("inertia", F.lit(total).cast("bigint"))
    return (assigned.join(F.broadcast(per_cluster), "cluster")  # one row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
