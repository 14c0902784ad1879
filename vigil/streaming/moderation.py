"""The streaming moderation job.

Comment messages are parsed and scored without state; each micro-batch then
writes its verdicts, alerts and errors, prints them, and appends blacklist
rows.  Every write of a batch is keyed by the batch id and replaces what a
replay of that batch wrote, so a restart from the checkpoint neither loses
nor repeats output.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import moderation as mod
from vigil.sinks import tables
from vigil.streaming.runner import with_retries, write_batch

BLACKLIST_SCHEMA = (
    "record_offset bigint, id bigint, user_id string, order_id string, sensitive_comment string, "
    "sensitive_words string, detected_time bigint, ds string, ts bigint, created_time timestamp, "
    "status string, batch_id bigint")


@dataclass
class ModerationSinks:
    """Where a moderation stream writes.

    ``output``: folder of verdict, alert and error rows; ``console``: folder
    for the printed lines (None prints them to the executors' standard
    output); ``blacklist_table`` and ``blacklist_location``: the blacklist
    table.
    """

    output: str
    blacklist_table: str
    blacklist_location: str
    console: str | None = None
    echo: bool = False


def ensure_blacklist(spark: SparkSession, table: str, location: str) -> None:
    tables.check_name(table)
    cols = BLACKLIST_SCHEMA.replace(", batch_id bigint", "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, batch_id bigint) USING parquet "
              f"PARTITIONED BY (batch_id) LOCATION '{location}'")


def blacklist_records(scored: DataFrame, clock_ms: int) -> DataFrame:
    """Blacklist rows with an id, insert time and status.  The id packs the
    topic partition and offset, so a replayed record keeps its id."""
    b = mod.blacklist_rows(scored, clock_ms, extra=["topic_partition"])
    row_id = F.shiftleft(F.col("topic_partition").cast("long"), 48) + F.col("record_offset")
    return b.select(
        "record_offset", row_id.alias("id"), "user_id", "order_id", "sensitive_comment",
        "sensitive_words", "detected_time", "ds", "ts", F.current_timestamp().alias("created_time"),
        F.lit("ACTIVE").alias("status"))


def print_lines(lines: DataFrame) -> None:
    """Print each line on the executor that holds it, as a print sink does."""
    def emit(rows):
        for r in rows:
            print(r[0], flush=False)

    lines.foreachPartition(emit)


def process_batch(scored: DataFrame, batch_id: int, sinks: ModerationSinks, clock_ms: int | None = None) -> None:
    spark = scored.sparkSession
    clock = int(time.time() * 1000) if clock_ms is None else clock_ms
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = mod.moderation_output(scored, clock)
        with_retries(lambda: write_batch(out, sinks.output, batch_id))
        lines = spark.read.parquet(f"{sinks.output}/batch_id={batch_id}").select(
            F.to_json(F.struct(*mod.OUTPUT_SCHEMA_COLUMNS), {"ignoreNullFields": "false"}).alias("line"))
        if sinks.console:
            with_retries(lambda: write_batch(lines, sinks.console, batch_id, "text"))
        if sinks.echo:
            print_lines(lines)
        rows = blacklist_records(scored, clock)
        cols = ", ".join(c for c in rows.columns)
        view = f"_blacklist_batch_{batch_id}"
        rows.createOrReplaceTempView(view)
        with_retries(lambda: spark.sql(
            f"INSERT OVERWRITE TABLE {sinks.blacklist_table} PARTITION (batch_id={batch_id}) "
            f"SELECT {cols} FROM {view}"))
        spark.catalog.dropTempView(view)
    finally:
        scored.unpersist()


def start(stream: DataFrame, terms: list[str], sinks: ModerationSinks, checkpoint: str,
          trigger: dict | None = None, clock_ms: int | None = None, comment_field: str = "user_comment"):
    """Start the moderation stream; returns the running query.

    Every trigger ends with a checkpoint, by default each 30 seconds."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ensure_blacklist(spark, sinks.blacklist_table, sinks.blacklist_location)
    scored = mod.with_hits(mod.parse_comments(stream, comment_field), terms, fold=True)
    w = scored.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, sinks, clock_ms)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return w.start()


def read_output(spark: SparkSession, sinks: ModerationSinks) -> DataFrame:
    return spark.read.schema(mod.OUTPUT_SCHEMA + ", batch_id bigint").parquet(sinks.output).drop("batch_id")


def read_blacklist(spark: SparkSession, sinks: ModerationSinks) -> DataFrame:
    return spark.table(sinks.blacklist_table).drop("batch_id")
