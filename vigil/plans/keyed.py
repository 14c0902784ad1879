"""Jobs over the keyed-store write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import keyed
from vigil.session import allow_duplicate_json_keys
from vigil.tables import read_table


def store(spark: SparkSession, folder: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return keyed.upsert(read_table(spark, folder, "cell_writes"))


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final cells of the keyed store after all put writes."""
    return store(spark, folder)


def keyed_get(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells of the users' row keys."""
    users = read_table(spark, folder, "app_users")
    keys = users.select(F.concat(F.lit("user:"), F.col("user_id")).alias("row_key"))
    return keyed.get(store(spark, folder), keys)


def keyed_scan(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The first rows of the keyed store in key order, cells as a map."""
    return keyed.scan(store(spark, folder), limit)


def keyed_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed store without the keys that have a delete write."""
    writes = read_table(spark, folder, "cell_writes")
    return keyed.delete(store(spark, folder), writes.where(F.col("op") == "delete"))


def keyed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows, not cells, in the keyed store."""
    return keyed.count_rows(store(spark, folder))


# Distinct row keys holding a cell after all puts, in DuckDB SQL.
KEYED_COUNT_SQL = """
SELECT count(DISTINCT row_key) AS rows FROM cell_writes
WHERE op = 'put' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_array_length(json_keys(payload)) > 0
"""
