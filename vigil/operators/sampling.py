"""Repeatable sampling by hashing, with no driver-side row lists.

Ranks come from ``xxhash64`` of a seed and the row's key, so the same seed
and data give the same rows, and a retried task recomputes the same ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """A uniform sample without replacement of ``n`` rows (all if fewer).

    The n smallest hash ranks are a distributed top-n
    (``TakeOrderedAndProject``): each task keeps n candidates, so nothing
    larger than n rows reaches one task.
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return df.withColumn("_rank", rank).orderBy("_rank", *key_cols).limit(n).drop("_rank")


def indexed(df: DataFrame, max_partitions: int = 1_000_000) -> tuple[DataFrame, int]:
    """Rows numbered 0..N-1 without a single-task ``row_number``.

    Per-partition counts (one row per partition) give each partition its
    offset; a row's index is that offset plus its position in the partition.
    Returns the numbered frame, checkpointed so both passes see the same
    rows, and N.
    """
    spark = df.sparkSession
    from vigil.session import checkpoint_root
    checkpoint_root(spark)
    stable = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = stable.groupBy(part.alias("p")).agg(F.count("*").alias("n")).orderBy("p")
    rows = counts.limit(max_partitions + 1).collect()
    if len(rows) > max_partitions:
        raise ValueError("too many partitions to number")
    offsets, total = [], 0
    for r in rows:
        offsets.append((r["p"], total))
        total += r["n"]
    if not offsets:
        return stable.withColumn("_idx", F.lit(None).cast("long")).drop("_mid"), 0
    omap = F.create_map(*[x for p, o in offsets for x in (F.lit(p), F.lit(o))])
    pos = F.col("_mid") - F.shiftleft(part, 33)
    return stable.withColumn("_idx", F.try_element_at(omap, part) + pos).drop("_mid"), total


def sample_with_replacement(spark: SparkSession, df: DataFrame, k: int, seed: int) -> DataFrame:
    """Exactly ``min(k, N)`` independent uniform draws, numbered 1..k."""
    numbered, total = indexed(df)
    draws_n = min(k, total)
    if draws_n == 0:
        return numbered.limit(0).withColumn("draw", F.lit(1)).select("draw", *df.columns)
    draws = spark.range(1, draws_n + 1).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("_idx"))
    return draws.join(numbered, "_idx").select("draw", *df.columns)
