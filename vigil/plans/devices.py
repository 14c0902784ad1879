"""Device JSON-lines loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import allow_duplicate_json_keys
from vigil.sources import jsonl
from vigil.tables import read_table


def device_lines(spark: SparkSession, folder: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return read_table(spark, folder, "device_lines")


def jsonl_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Device lines parsed into the eleven device fields, bad lines skipped."""
    return jsonl.ingest(device_lines(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, loaded and failed lines of a device JSON-lines load, with its rate."""
    return jsonl.ingest_report(spark, device_lines(spark, folder))
