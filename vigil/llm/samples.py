"""Bounded samples of labelled rows, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, n: int) -> DataFrame:
    """``id, label`` of the ``n`` distinct ids of least hash for each label, all if there are fewer.

    Rows without id or label take no part.  A label's size first bounds the
    hashes so that about four times ``n`` ids pass, and only those are ranked:
    no task gets more of a label, however frequent it is.  One number for each
    label is broadcast."""
    pairs = rows.select("id", "label").dropna()
    sizes = pairs.groupBy("label").agg(F.approx_count_distinct("id").alias("size"))
    place = F.xxhash64("id").cast("double") / 2.0**64 + 0.5
    low = pairs.join(F.broadcast(sizes), "label").where(place * F.col("size") <= 4 * n).select("id", "label").distinct()
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    return low.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("id", "label")
