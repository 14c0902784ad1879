"""Connected components of a graph held in a DataFrame, and helpers for intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import new_run_dir


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes a table and reads it back, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def free_name(df: DataFrame) -> str:
    """A column name that is longer than all others, so that it clashes with none."""
    return "_" * (1 + max(map(len, df.columns)))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its least node.

    Each round hangs all neighbours of a node on its least neighbour, first the
    larger ones and then the smaller ones, until every component is a star.
    Least neighbours come from partial aggregates and joins, so a node with
    very many neighbours is not gathered in one task.  Each round is written
    below the shared checkpoint folder."""
    folder = new_run_dir(edges.sparkSession, "components")
    now = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), folder, "0")
    size, step = None, 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        now = save(small, folder, str(step))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == size:
            break
        size = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
