"""Text archives of a topic stream.

Each micro-batch writes its lines once; files are capped in size from the
batch's longest line and closed when the batch commits, so the trigger
interval bounds how long a file stays open.  Batch output folders are keyed
by batch id, so a replayed batch replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sinks.files import MAX_FILE_BYTES, records_per_file, route_by_day
from vigil.streaming.runner import with_retries

# A file is closed after at most this long: the trigger interval.
ROLL_INTERVAL = "5 minutes"


def _write_text(df: DataFrame, path: str, max_bytes: int, partition: str | None = None) -> None:
    w = df.write.mode("overwrite").option("maxRecordsPerFile", records_per_file(df, "value", max_bytes))
    if partition:
        w = w.partitionBy(partition)
    w.text(path)


def start_day_archive(stream: DataFrame, folder: str, checkpoint: str, field: str = "ts",
                      trigger: dict | None = None, max_bytes: int = MAX_FILE_BYTES,
                      numeric_only: bool = True):
    """Archive non-null values as lines under ``day=yyyyMMdd`` folders of
    the event-time field; unreadable values go to ``day=error_bucket``.
    Each batch also records the offset and day of each line it writes, with
    the line, in ``_index``."""
    routed = route_by_day(stream.where(F.col("value").isNotNull()), field, numeric_only=numeric_only)

    def batch(df, bid):
        df = df.persist()
        try:
            out = df.select("day", F.col("line").alias("value"))
            with_retries(lambda: _write_text(out, f"{folder}/batch={bid}", max_bytes, "day"))
            index = df.select("record_offset", "day", "line")
            with_retries(lambda: index.write.mode("overwrite").parquet(f"{folder}/_index/batch={bid}"))
        finally:
            df.unpersist()

    w = routed.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": ROLL_INTERVAL})).start()


def start_rolling_text(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                       max_bytes: int = MAX_FILE_BYTES):
    """Non-null values as lines in one folder, files rolled by size and by
    the trigger interval."""
    lines = stream.where(F.col("value").isNotNull()).select("value")

    def batch(df, bid):
        with_retries(lambda: _write_text(df, f"{folder}/part-batch-{bid}", max_bytes))

    w = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": ROLL_INTERVAL})).start()


def read_archive_index(spark, folder: str) -> DataFrame:
    """``(record_offset, day, line)`` of every archived line, as the batches
    routed them."""
    return spark.read.parquet(f"{folder}/_index")


def read_day_archive(spark, folder: str) -> DataFrame:
    """Archived lines with their day folder."""
    return spark.read.option("recursiveFileLookup", "false").text(f"{folder}/batch=*/day=*") \
        .select(F.regexp_extract(F.col("_metadata.file_path"), r"day=([^/]+)/", 1).alias("day"),
                F.col("value").alias("line"))
