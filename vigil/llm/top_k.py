"""Exact search for the k vectors of greatest inner product.

Vectors are dealt into shards of bounded size, and each shard becomes a ball
tree.  For a ball with centre c and radius r no inner product with a query q
exceeds q.c + |q| r.  Nodes are visited in the order of this bound, and the
search of a query ends when the bound falls below its k-th best score so far.

That score is shared: every query first searches one shard, and all other
shards start from the k-th score found there.  Queries travel in blocks to the
tasks of their shards, each of which gets its shard once and before all blocks.
Vectors hold whole numbers, and every score is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.components import save
from vigil.session import new_run_dir

SHARD_ROWS = 16_384
QUERY_ROWS = 1024
LEAF_ROWS = 256


class BallTree:
    """Nodes of a tree over the rows of ``x``: leaves are slices of ``order``."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        parts, leaves = [np.arange(len(x))], []
        while parts:
            rows = parts.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            spread = x[rows] - x[rows].mean(axis=0)
            far = spread[(spread**2).sum(axis=1).argmax()]
            order = np.argsort(spread @ far, kind="stable")
            parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self.leaves = [(ids[rows], x[rows]) for rows in leaves]
        self.centres = np.array([part.mean(axis=0) for _, part in self.leaves])
        self.radii = np.array([np.sqrt(((part - c) ** 2).sum(axis=1).max()) for (_, part), c in zip(self.leaves, self.centres)])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best rows, -inf where fewer reach its ``floor``.

        All queries whose next node is the same are scored together."""
        bound = queries @ self.centres.T + np.sqrt((queries**2).sum(axis=1))[:, None] * self.radii
        bound += 1e-9 * np.abs(bound) + 1e-6  # covers rounding of the bound itself
        order = np.argsort(-bound, axis=1)
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        live = np.arange(len(queries))
        for step in range(len(self.leaves)):
            live = live[bound[live, order[live, step]] >= np.maximum(floor[live], scores[live, -1])]
            if not len(live):
                break
            at = order[live, step]
            for leaf in np.unique(at):
                rows, (leaf_ids, x) = live[at == leaf], self.leaves[leaf]
                new = queries[rows] @ x.T
                new[(leaf_ids[None, :] == own[rows, None]) | (new < floor[rows, None])] = -np.inf
                all_scores = np.concatenate((scores[rows], new), axis=1)
                all_ids = np.concatenate((ids[rows], np.broadcast_to(leaf_ids, new.shape)), axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
        return scores, ids


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's k best rows other than its own.

    ``vectors`` holds arrays of whole numbers of one length; scores below
    2**53 are exact.  Equal scores go to the smaller id, and a query gets fewer
    rows if there are fewer.  Rows with a null id or an unusable vector
    take no part.  Repeated ids are searched as separate rows but never match
    a query of the same id."""
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "top_k")
    rows = save(vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("query"))
                .where(F.col("id").isNotNull() & usable(F.col("v"))), folder, "rows")
    n, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-queries // QUERY_ROWS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows sorted by ``part`` as one row per part."""
        group: list = []

        def packed() -> pd.DataFrame:
            return pd.DataFrame({"part": [group[0][0]], "ids": [np.array([g[1] for g in group], np.int64).tobytes()],
                                 "v": [np.array([g[2] for g in group], np.float64).tobytes()],
                                 "floors": [np.array([g[3] for g in group], np.float64).tobytes()]})

        for batch in batches:
            for row in batch[["part", "id", "v", "floor"]].itertuples(index=False, name=None):
                if group and row[0] != group[0][0]:
                    yield packed()
                    group = []
                group.append(row)
        if group:
            yield packed()

    def parts(df: DataFrame, count: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return (df.withColumn("part", part).repartition(count, "part").sortWithinPartitions("part", "id")
                .mapInPandas(pack, "part int, ids binary, v binary, floors binary"))

    trees = save(parts(rows.withColumn("floor", F.lit(0.0)), shards).select(F.col("part").alias("shard"), F.lit(-1).alias("part"), "ids", "v", "floors"),
                 folder, "shards")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows sorted by ``shard`` and ``part``: a shard's vectors come first, as part -1."""
        held, tree = None, None
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.part < 0:
                    held, tree = r, None
                    continue
                if held is None or r.shard != held.shard:
                    continue  # no vector fell into this shard
                if tree is None:
                    ids = np.frombuffer(held.ids, np.int64)
                    tree = BallTree(ids, np.frombuffer(held.v, np.float64).reshape(len(ids), -1))
                own = np.frombuffer(r.ids, np.int64)
                scores, found = tree.search(np.frombuffer(r.v, np.float64).reshape(len(own), -1), own, k, np.frombuffer(r.floors, np.float64))
                q, place = np.nonzero(scores > -np.inf)
                yield pd.DataFrame({"query_id": own[q], "vec_id": found[q, place], "score": scores[q, place].astype(np.int64)})

    def searched(query_blocks: DataFrame, targets: Column) -> DataFrame:
        # not a join: Spark underrates the size of the exploded blocks and would broadcast them
        work = trees.unionByName(query_blocks.withColumn("shard", F.explode(targets)))
        return (work.repartition("shard").sortWithinPartitions("shard", "part")
                .mapInPandas(search, "query_id long, vec_id long, score long"))

    first = F.pmod(F.col("part"), F.lit(shards))
    asked = rows.where("query")
    seeds = save(searched(parts(asked.withColumn("floor", F.lit(float("-inf"))), blocks), F.array(first)), folder, "seeds")
    floors = seeds.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("least"))
    informed = (asked.join(floors, F.col("id") == F.col("query_id"), "left")
                .withColumn("floor", F.when(F.col("n") >= k, F.col("least")).otherwise(float("-inf"))))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != first)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (seeds.unionByName(searched(parts(informed, blocks), others)).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
