"""Streaming jobs run over stored topic tables.

A stored topic is staged into offset-ordered files and replayed through the
file stream source with ``availableNow``, which processes everything present
and stops; a production run points the same job at Kafka
(:func:`vigil.streaming.sources.kafka_topic`) with a processing-time
trigger.  Each job writes under its own folder of the shared checkpoint root
and returns what its sinks hold afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.plans.common import stream_terms
from vigil.session import allow_duplicate_json_keys, new_run_dir
from vigil.streaming import archive, daily, eventtime, metrics, sources
from vigil.streaming import moderation as mstream
from vigil.streaming.runner import drain, stop_after_batches
from vigil.sinks.topics import Topic, read_topic, stream_to_topic
from vigil.tables import read_table

AVAILABLE_NOW = {"availableNow": True}


# Offset ranges a stored topic is replayed in: each becomes one micro-batch.
REPLAY_RANGES = 4


def _staged(spark: SparkSession, folder: str, name: str, run: str, ranges: int = REPLAY_RANGES) -> int:
    """Files of each range of a topic staged under ``<run>/source``."""
    return sources.stage_topic(read_table(spark, folder, name), f"{run}/source", ranges)


def _sinks(run: str, echo: bool = False) -> mstream.ModerationSinks:
    table = f"blacklist_{uuid.uuid4().hex[:12]}"
    return mstream.ModerationSinks(output=f"{run}/output", blacklist_table=table,
                                   blacklist_location=f"{run}/blacklist", console=f"{run}/console", echo=echo)


def _run_moderation(spark: SparkSession, folder: str, job: str, ranges: int = REPLAY_RANGES,
                    stop_after: list[int] | None = None, echo: bool = False) -> tuple[str, mstream.ModerationSinks]:
    run = new_run_dir(spark, job)
    files = _staged(spark, folder, "comment_topic", run, ranges)
    terms = stream_terms(spark, folder)
    sinks = _sinks(run, echo)
    checkpoint = f"{run}/checkpoint"
    for n in stop_after or []:
        q = mstream.start(sources.file_topic(spark, f"{run}/source", files), terms, sinks, checkpoint,
                          trigger={"processingTime": "100 milliseconds"})
        stop_after_batches(q, n)
    q = mstream.start(sources.file_topic(spark, f"{run}/source", files), terms, sinks, checkpoint, trigger=AVAILABLE_NOW)
    drain(q)
    return run, sinks


def moderation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts, alerts and errors of the comment stream, all batches."""
    _, sinks = _run_moderation(spark, folder, "moderation_stream", echo=True)
    return mstream.read_output(spark, sinks)


def checkpointed_query(spark: SparkSession, folder: str) -> DataFrame:
    """The moderation stream stopped twice and resumed from its checkpoint."""
    _, sinks = _run_moderation(spark, folder, "checkpointed_query", ranges=6, stop_after=[1, 2])
    return mstream.read_output(spark, sinks)


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The lines the moderation stream prints, one JSON record per line."""
    _, sinks = _run_moderation(spark, folder, "console_sink", echo=True)
    return spark.read.text(f"{sinks.console}/batch_id=*").select(F.col("value").alias("line"))


def stream_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The blacklist table after the comment stream."""
    _, sinks = _run_moderation(spark, folder, "stream_table_sink")
    return mstream.read_blacklist(spark, sinks)


def _replay(spark: SparkSession, folder: str, name: str, job: str, run: str | None = None, ranges: int = REPLAY_RANGES) -> tuple[str, DataFrame]:
    allow_duplicate_json_keys(spark)
    run = run or new_run_dir(spark, job)
    files = _staged(spark, folder, name, run, ranges)
    return run, sources.file_topic(spark, f"{run}/source", files)


def _collect_stream(stream: DataFrame, run: str) -> DataFrame:
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint-out")
         .trigger(**AVAILABLE_NOW).start(f"{run}/out"))
    drain(q)
    return stream.sparkSession.read.parquet(f"{run}/out")


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the comment topic from the earliest offset."""
    run, s = _replay(spark, folder, "comment_topic", "topic_source")
    return _collect_stream(s, run)


def topic_source_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Comment-topic records without null values."""
    run, s = _replay(spark, folder, "comment_topic", "topic_source_null_safe")
    return _collect_stream(sources.null_safe(s), run)


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Log values streamed unkeyed into a target topic."""
    run, s = _replay(spark, folder, "log_topic", "topic_sink")
    target = Topic("log_copy", folder=f"{run}/topics")
    drain(stream_to_topic(s, target, f"{run}/checkpoint", AVAILABLE_NOW))
    return read_topic(spark, target).select("key", "value")


def log_archive_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The log stream archived under day folders of each log's event time.

    Returns a row for each archived line: its record's offset, the day folder
    the archive put it in, and the line; ``archive.read_day_archive`` reads the
    files under ``<run>/archive``."""
    run, s = _replay(spark, folder, "log_topic", "log_archive_job", run)
    drain(archive.start_day_archive(s, f"{run}/archive", f"{run}/checkpoint", "ts", AVAILABLE_NOW))
    return archive.read_archive_index(spark, f"{run}/archive").select("record_offset", "day", "line")


def rolling_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Log values written as lines into one rolling folder."""
    run, s = _replay(spark, folder, "log_topic", "rolling_text_sink")
    drain(archive.start_rolling_text(s, f"{run}/lines", f"{run}/checkpoint", AVAILABLE_NOW))
    return spark.read.text(f"{run}/lines/*").select(F.col("value").alias("line"))


def page_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page views and approximate users on the log stream."""
    run, s = _replay(spark, folder, "log_topic", "page_metrics_stream")
    drain(metrics.start_page_views(s, f"{run}/metrics", f"{run}/checkpoint", trigger=AVAILABLE_NOW))
    return metrics.read_page_views(spark, f"{run}/metrics")


def _time_records(spark: SparkSession, folder: str, source: str, job: str) -> tuple[str, DataFrame]:
    allow_duplicate_json_keys(spark)
    run = new_run_dir(spark, job)
    t = read_table(spark, folder, "time_records").where(F.col("source") == source)
    t = t.select("record_offset", F.lit(0).alias("topic_partition"),
                 F.lit(None).cast("timestamp").alias("arrival_ts"), "value")
    files = sources.stage_topic(t, f"{run}/source", REPLAY_RANGES)
    return run, sources.file_topic(spark, f"{run}/source", files)


def _watermarked(spark, folder, source, job, event_time, delay):
    """``event_time(value, parsed)`` over a replayed record stream, with a
    bounded-delay watermark; each record is parsed once."""
    run, s = _time_records(spark, folder, source, job)
    s = jsonv.with_parsed(s.select("record_offset", "value"), "value")
    s = s.select("record_offset", event_time(F.col("value"), F.col("_v")).alias("event_time"))
    return _collect_stream(eventtime.with_watermark(s, "event_time", delay), run)


def watermark_fallback_field(spark: SparkSession, folder: str, delay_s: int = 5) -> DataFrame:
    """Event time of warn records from block_timestamp, else timestamp, under a watermark."""
    return _watermarked(spark, folder, "warn", "watermark_fallback_field",
                        lambda v, p: eventtime.fallback_field_seconds(v, parsed=p), f"{delay_s} seconds")


def watermark_first_element(spark: SparkSession, folder: str, delay_s: int = 5) -> DataFrame:
    """Event time of liquidity records from their first window, under a watermark."""
    return _watermarked(spark, folder, "liquidity", "watermark_first_element",
                        lambda v, p: eventtime.first_element_ms(v, parsed=p), f"{delay_s} seconds")


def watermark_json_field(spark: SparkSession, folder: str, field: str = "event_time",
                         delay_s: int = 5) -> DataFrame:
    """Event time of generic records from a named field, 0 when unusable, under a watermark."""
    return _watermarked(spark, folder, "generic", "watermark_json_field",
                        lambda v, p: eventtime.json_field_ms(v, field, parsed=p), f"{delay_s} seconds")


def watermark_expression(spark: SparkSession, folder: str, delay_ms: int = 5000,
                         now_ms: int | None = None) -> DataFrame:
    """Event time of generic records from ts_ms, else the clock, under a watermark."""
    from vigil.plans.common import clock
    now = clock(now_ms)
    return _watermarked(spark, folder, "generic", "watermark_expression",
                        lambda v, p: eventtime.expression_or_clock(eventtime.ts_ms_field(v, parsed=p), now),
                        f"{delay_ms} milliseconds")


def behaviour_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily device, region, search and page figures, from a log stream that is stopped once and resumed."""
    run, stream = _replay(spark, folder, "log_topic", "behaviour_metrics", ranges=2)
    networks = read_table(spark, folder, "ip_regions")

    def start(trigger: dict):
        return daily.start_daily_tables(stream, daily.DailyTables(spark, f"{run}/tables"), networks, f"{run}/checkpoint", trigger)

    stop_after_batches(start({"processingTime": "100 milliseconds"}), 1)
    drain(start(AVAILABLE_NOW))
    tables, out = daily.DailyTables(spark, f"{run}/tables"), None
    for metric in daily.METRICS:
        part = tables.read(metric).select(F.lit(metric).alias("metric"), "*")
        out = part if out is None else out.unionByName(part)
    return out
