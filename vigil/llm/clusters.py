"""Centroid clustering in whole numbers, with a table of distances to fixed pivots.

Every vector's distances to some fixed pivots are stored once.  By the triangle
inequality the distance to a centroid is at least the difference of their
distances to any pivot.  Each round therefore measures the centroid of least
bound first, and then only those whose bound doesn't exceed what was found.
Distances between vectors and centroids are exact integers; floating-point
numbers only serve the bounds, which leave room for their rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import save
from vigil.session import new_run_dir

#: Vectors measured at once.
BLOCK = 4096


def lengths(difference: np.ndarray) -> np.ndarray:
    """Squared lengths along the last axis."""
    return np.einsum("...i,...i->...", difference, difference)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of every vector to every pivot."""
    return np.sqrt(np.stack([lengths(vectors - pivot) for pivot in pivots], axis=1).astype(np.float64))


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance to it."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(table.T, to_pivots(centroids, pivots).T):
        np.maximum(bounds, np.abs(own[:, None] - other) - 1e-9 * (own[:, None] + other), out=bounds)
    first = bounds.argmin(axis=1)
    best, cluster = lengths(vectors - centroids[first]), first.copy()
    possible = bounds**2 * (1 - 1e-9) <= best[:, None]
    possible[np.arange(len(vectors)), first] = False
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        rows = rows[bounds[rows, number]**2 * (1 - 1e-9) <= best[rows]]
        found = lengths(vectors[rows] - centroid)
        closer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = found[closer], number
    return cluster, best


@dataclass
class Clusters:
    """``rows`` holds ``id, cluster, distance`` for each vector, and ``centroids`` the final centroids as whole numbers."""

    rows: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, order: Column, k: int = 16, rounds: int = 3, id: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Assigns every vector to one of ``k`` centroids.

    The centroids start as the ``k`` vectors that come first by ``order``, all
    if there are fewer; ties are broken by the vector.  Each round assigns all
    vectors and moves every centroid that has some to the floor of their mean.
    ``vectors`` holds arrays of whole numbers of one length and without nulls;
    squared distances must stay below 2**63.  Repeated rows count each, and an
    empty table gives no rows and no centroids."""
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<long>").alias("v"), order.alias("place"))
    kind = rows.schema["id"].dataType.simpleString()
    centroids = np.array([r["v"] for r in rows.orderBy("place", "v").limit(k).collect()], dtype=np.int64)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], f"id {kind}, cluster int, distance long"), [])
    pivots, width = centroids.copy(), centroids.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                block = part["v"].flatten().to_numpy().reshape(-1, width)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([row.tobytes() for row in block], pa.binary()),
                                                  pa.array([row.tobytes() for row in to_pivots(block, pivots)], pa.binary())], ["id", "v", "table"])

    measured = save(rows.select("id", "v").mapInArrow(measure, f"id {kind}, v binary, table binary"), folder, "measured")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block = np.frombuffer(b"".join(batch["v"].to_pylist()), np.int64).reshape(-1, width)
        table = np.frombuffer(b"".join(batch["table"].to_pylist()), np.float64).reshape(len(block), -1)
        return block, *nearest(block, table, centroids, pivots)

    def sums(centroids: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, cluster, _ = assigned(batch, centroids)
                for number in np.unique(cluster):
                    own = block[cluster == number]
                    yield pa.RecordBatch.from_pydict({"cluster": pa.array([number] * width, pa.int32()), "place": pa.array(range(width), pa.int32()),
                                                      "total": own.sum(axis=0), "n": [len(own)] * width})

        return (measured.mapInArrow(add, "cluster int, place int, total long, n long")
                .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))

    for _ in range(rounds):
        for r in sums(centroids.copy()).collect():
            centroids[r["cluster"], r["place"]] = int(r["total"]) // r["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return Clusters(save(measured.mapInArrow(assign, f"id {kind}, cluster int, distance long"), folder, "assigned"), centroids.tolist())
