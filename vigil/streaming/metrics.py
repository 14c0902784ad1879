"""Windowed page metrics on the log stream."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.epoch import ms_to_timestamp
from vigil.operators.logs import with_event_ms
from vigil.streaming.runner import with_retries

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def page_views(stream: DataFrame, delay: str = "4 days", rsd: float = 0.01) -> DataFrame:
    """Views and approximate distinct users per daily UTC window and page type.

    Logs are deduplicated by ``log_id`` within the watermark, so state for
    both the deduplication and the windows is dropped once the watermark
    passes; the distinct count is a HyperLogLog++ sketch per window.
    """
    parsed = with_event_ms(jsonv.with_parsed(stream.select("value"), "value"))
    v = F.col("_v")
    logs = parsed.select(
        jsonv.text_at(v, "$.log_id").alias("log_id"),
        jsonv.text_at(v, "$.log_type").alias("log_type"),
        jsonv.text_at(v, "$.user_id").alias("user_id"),
        ms_to_timestamp(F.col("epoch_ms")).alias("event_time"),
        jsonv.is_object(v, F.col("value")).alias("_obj"),
    ).where(F.col("_obj") & F.col("log_id").isNotNull() & F.col("event_time").isNotNull()).drop("_obj")
    logs = logs.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["log_id"])
    agg = logs.groupBy(F.window("event_time", "1 day").alias("w"), "log_type").agg(
        F.count("*").alias("views"), F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return agg.select(day.alias("day"), "w.start", "log_type", "views", "users_estimate")


def state_partitions(spark) -> int:
    """State partitions for a new stateful query: the session's shuffle
    partitions, but no more than twice the cores, since each partition keeps
    its own state store open and commits it every micro-batch."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(configured, 2 * spark.sparkContext.defaultParallelism))


@contextmanager
def stateful(spark, partitions: int | None = None):
    """Settings with which a stateful query starts: RocksDB keeps its state off
    the JVM heap, in so many partitions (by default :func:`state_partitions`)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start_page_views(stream: DataFrame, folder: str, checkpoint: str, delay: str = "4 days",
                     trigger: dict | None = None, partitions: int | None = None):
    """Run :func:`page_views` in update mode; each batch's changed windows
    are written under its batch id, so the latest row per window is final.

    The number of state partitions is fixed in the checkpoint when it is
    first created (``partitions``, by default :func:`state_partitions`); a
    restart keeps the checkpoint's number."""
    out = page_views(stream, delay)

    def batch(df, bid):
        with_retries(lambda: df.withColumn("batch_id", F.lit(bid)).write.mode("overwrite")
                     .parquet(f"{folder}/batch_id={bid}"))

    w = out.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "1 minute"}))
    with stateful(stream.sparkSession, partitions):
        return w.start()


def read_page_views(spark, folder: str) -> DataFrame:
    """The latest row per (day, page type) over all batches."""
    from pyspark.sql import Window

    df = spark.read.parquet(folder)
    latest = Window.partitionBy("start", "log_type").orderBy(F.desc("batch_id"))
    return (df.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .select("day", "log_type", "views", "users_estimate"))
