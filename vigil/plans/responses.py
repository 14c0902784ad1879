"""Stored model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.completions import completion_text
from vigil.session import allow_duplicate_json_keys
from vigil.tables import read_table


def parse_completions(spark: SparkSession, folder: str, fallback: str | None = None) -> DataFrame:
    """Generated text of the stored model responses, with a fallback."""
    allow_duplicate_json_keys(spark)
    r = jsonv.with_parsed(read_table(spark, folder, "model_responses"), "body", "_b")
    r = r.withColumn("_t", completion_text(F.col("body"), F.col("_b")))
    return r.select("order_id", "requested_at",
                    F.coalesce(F.col("_t"), F.lit(fallback).cast("string")).alias("completion"),
                    F.col("_t").isNotNull().alias("ok"))
