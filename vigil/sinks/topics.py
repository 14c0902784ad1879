"""Message topics.

A topic is either a Kafka topic (``kafka.bootstrap.servers`` given) or a
folder of ``(key, value)`` Parquet records standing in for one, which keeps
the same interface for tests and offline runs.  Kafka writes ask for
acknowledgement from all replicas and an idempotent producer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


@dataclass
class Topic:
    """Where messages go: a Kafka topic, or a folder of records."""

    name: str
    servers: str | None = None
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def is_kafka(self) -> bool:
        return self.servers is not None


def _records(df: DataFrame) -> DataFrame:
    key = F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string")
    return df.select(key.alias("key"), F.col("value").cast("string").alias("value"))


def publish(df: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish a finite batch of ``(key?, value)`` rows.

    A null value cannot be sent and is counted as failed.  Returns the
    published and failed counts; empty input publishes nothing.
    """
    if df.isEmpty():
        return {"published": 0, "failed": 0}
    obs = Observation(f"publish_{topic.name}")
    rec = _records(df).observe(obs, F.count_if(F.col("value").isNotNull()).alias("published"),
                               F.count_if(F.col("value").isNull()).alias("failed"))
    rec = rec.where(F.col("value").isNotNull())
    if topic.is_kafka():
        (rec.write.format("kafka").option("kafka.bootstrap.servers", topic.servers)
         .option("topic", topic.name).options(**PRODUCER_OPTIONS).options(**topic.options).save())
    else:
        rec.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{topic.folder}/{topic.name}")
    got = obs.get
    return {"published": int(got.get("published", 0)), "failed": int(got.get("failed", 0))}


def json_messages(df: DataFrame) -> DataFrame:
    """Every row as one unkeyed JSON object message, nulls written out and
    non-ASCII text left unescaped."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The records of a topic as ``(key, value)`` text with the time they were published."""
    if topic.is_kafka():
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                .option("subscribe", topic.name).option("startingOffsets", "earliest").load()
                .select(F.col("key").cast("string"), F.col("value").cast("string"), F.col("timestamp").alias("published_at")))
    return spark.read.schema("key string, value string, published_at timestamp").parquet(f"{topic.folder}/{topic.name}")


def stream_to_topic(stream: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None):
    """Start a streaming write of ``(key?, value)`` rows; returns the query."""
    rec = _records(stream).where(F.col("value").isNotNull())
    w = rec.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if topic.is_kafka():
        return (w.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
                .options(**PRODUCER_OPTIONS).options(**topic.options).start())
    return w.format("parquet").start(f"{topic.folder}/{topic.name}")
