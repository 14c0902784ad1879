"""Streaming topic sources.

A topic is read from Kafka (``readStream.format("kafka")``) or from a folder
of Parquet files holding ``record_offset, topic_partition, arrival_ts,
value``, the same columns a Kafka read is mapped to.  :func:`stage_topic`
writes a stored topic table into such a folder, cut by offset into several
files so that a file stream replays it in several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "record_offset bigint, topic_partition int, arrival_ts timestamp, value string"


#: Rows of a staged file; a range of more rows is written as several files of at least so many.
ROWS_PER_FILE = 100_000


def stage_topic(topic_table: DataFrame, folder: str, ranges: int = 4) -> int:
    """Write a stored topic into offset ranges and return the number of files of each.

    A replay must take that many files per micro-batch, so that a range is
    never spread over several batches: a later part could move the watermark
    past rows of an earlier one.

    The file stream source replays files in modification-time order, so
    each range is written after the previous one: a replay then sees offsets
    in order, as a consumer of the topic would, and event-time watermarks
    advance as they would on the live topic.  Within a range each file holds
    neighbouring offsets, whose records are alike and pack well.
    """
    t = topic_table.select("record_offset", "topic_partition", "arrival_ts", "value")
    qs = [i / ranges for i in range(1, ranges)]
    bounds = t.agg(F.percentile_approx("record_offset", qs, 10000).alias("b")).collect()[0]["b"] if qs else []
    files = max(1, t.count() // max(1, ranges) // ROWS_PER_FILE)
    edges = [None, *sorted(set(bounds or [])), None]
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        part = t
        if lo is not None:
            part = part.where(F.col("record_offset") > lo)
        if hi is not None:
            part = part.where(F.col("record_offset") <= hi)
        part = part.coalesce(1) if files == 1 else part.repartitionByRange(files, "record_offset")
        part.sortWithinPartitions("record_offset").write.mode("overwrite" if i == 0 else "append").parquet(folder)
    return files


def file_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
               schema: str = TOPIC_SCHEMA) -> DataFrame:
    """A folder of topic files as a stream, oldest files first."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                group_prefix: str | None = None, max_rows_per_batch: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream of text values.

    The Kafka source discovers new partitions by itself; ``starting`` is
    ``earliest`` or ``latest``.
    """
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting)
         .option("failOnDataLoss", "true"))
    if group_prefix:
        r = r.option("groupIdPrefix", group_prefix)
    if max_rows_per_batch:
        r = r.option("maxOffsetsPerTrigger", str(max_rows_per_batch))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(F.col("offset").alias("record_offset"), F.col("partition").alias("topic_partition"),
                           F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def null_safe(stream: DataFrame) -> DataFrame:
    """Drop records whose value is null; an empty string is kept."""
    return stream.where(F.col("value").isNotNull())
