"""Incremental and parallel range reads over an increasing id.

* :func:`incremental_scan` returns rows above a cursor.  The upper bound is
  fixed first (one aggregate), so rows inserted while the read runs wait for
  the next poll instead of being half-read, and the new cursor is exactly
  the largest id returned.
* :func:`range_predicates` cuts an id range into non-overlapping predicates
  in the way Spark's JDBC source does, so a parallel read misses no row at a
  bound and repeats none; nulls fall in the first range.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upper_bound(df: DataFrame, id_col: str, cursor: int) -> int | None:
    row = df.where(F.col(id_col) > cursor).agg(F.max(id_col).alias("hi")).collect()[0]
    return None if row["hi"] is None else int(row["hi"])


def incremental_scan(df: DataFrame, id_col: str, cursor: int) -> tuple[DataFrame, int]:
    """Rows with ``cursor < id <= upper bound`` and the new cursor."""
    hi = upper_bound(df, id_col, cursor)
    if hi is None:
        return df.where(F.lit(False)), cursor
    return df.where((F.col(id_col) > cursor) & (F.col(id_col) <= hi)), hi


def range_predicates(col: str, lower: int, upper: int, partitions: int) -> list[str]:
    """SQL predicates covering every value of ``col`` exactly once."""
    if partitions <= 1 or upper - lower < partitions:
        partitions = max(1, min(partitions, upper - lower + 1))
    if partitions <= 1:
        return ["1 = 1"]
    stride = (upper - lower) // partitions
    bounds = [lower + stride * i for i in range(1, partitions)]
    preds = [f"{col} < {bounds[0]} OR {col} IS NULL"]
    preds += [f"{col} >= {a} AND {col} < {b}" for a, b in zip(bounds[:-1], bounds[1:])]
    preds.append(f"{col} >= {bounds[-1]}")
    return preds


def jdbc_scan(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a SQL query on a database; with a partition column the query
    is read in parallel id ranges whose bounds come from one min/max query."""
    props = dict(properties or {})
    if not partition_column or partitions <= 1:
        return spark.read.format("jdbc").option("url", url).option("query", query).options(**props).load()
    sub = f"({query}) q"
    b = (spark.read.format("jdbc").option("url", url)
         .option("query", f"SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {sub}")
         .options(**props).load().collect()[0])
    if b["lo"] is None:
        return spark.read.format("jdbc").option("url", url).option("query", query).options(**props).load()
    return spark.read.jdbc(url, sub, column=partition_column, lowerBound=int(b["lo"]),
                           upperBound=int(b["hi"]) + 1, numPartitions=partitions, properties=props)


def ranged_read(table: DataFrame, id_col: str, partitions: int) -> DataFrame:
    """A Spark table read as the union of its id ranges, as a parallel
    database read would see it; each range's filter reaches the scan."""
    b = table.agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).collect()[0]
    if b["lo"] is None:
        return table
    parts = [table.where(p) for p in range_predicates(id_col, int(b["lo"]), int(b["hi"]) + 1, partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


class CursorStore:
    """A relay cursor kept as rows of a small table in a shared folder.

    Each save appends one row; the current cursor is the largest saved,
    since cursors only grow.  An append commits as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str, start: int = 0):
        self.spark, self.folder, self.start = spark, folder, start

    def load(self) -> int:
        try:
            row = self.spark.read.parquet(self.folder).agg(F.max("cursor").alias("c")).collect()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.start
        return self.start if row["c"] is None else int(row["c"])

    def save(self, cursor: int) -> None:
        self.spark.createDataFrame([(int(cursor),)], "cursor bigint").write.mode("append").parquet(self.folder)
