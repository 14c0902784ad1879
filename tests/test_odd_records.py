"""Texts that are not one JSON value, times no calendar holds, and replays of
topics in several files.  All records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from vigil.functions import epoch, jsonv
from vigil.session import new_run_dir
from vigil.sources.ranges import CursorStore
from vigil.streaming import eventtime, metrics, sources
from vigil.streaming.runner import drain, with_retries


def test_only_one_whole_json_value_parses(spark):
    good = ['{"a":1}', ' {"a":[1,"]"]} ', "[1,2]", "1", '"x] y"', "[]", "null"]
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', "1,2", "1],[2", "1}", '{"a":1}}', "[1]]", "", " ", "{'a':1}", "nope", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r["ok"] for r in jsonv.with_parsed(df, "t").select(F.col("_v").isNotNull().alias("ok")).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_times_outside_the_calendar_are_unusable(spark):
    values = ["1772323200", "1772323200000000000", "-9223372036854775808", "99999999999999999", "9" * 30]
    df = spark.createDataFrame([(v, f'{{"event_time":"{v}","block_timestamp":{v}}}') for v in values], "v string, j string")
    rows = df.select(epoch.ms_to_day_text(epoch.epoch_to_ms(F.col("v"))).alias("day"),
                     eventtime.json_field_ms(F.col("j"), "event_time").cast("double").alias("ms"),
                     eventtime.fallback_field_seconds(F.col("j")).cast("double").alias("s")).collect()
    assert [r["day"] for r in rows] == ["20260301", None, None, None, None]
    assert [r["ms"] for r in rows] == [1772323.2, 0, 0, 0, 0]
    assert [r["s"] for r in rows] == [1772323200, None, None, None, None]


def test_windowed_stream_keeps_every_view_of_a_topic_in_many_files(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sources, "ROWS_PER_FILE", 60)
    run = new_run_dir(spark, "test")
    spark.read.parquet(f"{sf0001}/log_topic.parquet").repartition(12).write.parquet(f"{run}/topic")
    topic = spark.read.parquet(f"{run}/topic")
    files = sources.stage_topic(topic, f"{run}/source", 4)
    assert files > 1
    drain(metrics.start_page_views(sources.file_topic(spark, f"{run}/source", files), f"{run}/metrics", f"{run}/checkpoint",
                                   trigger={"availableNow": True}))
    ids = (jsonv.with_parsed(topic, "value").select(jsonv.text_at(F.col("_v"), "$.log_id").alias("id"), jsonv.text_at(F.col("_v"), "$.ts").alias("ts"))
           .where("id is not null and ts is not null").select("id").distinct().count())
    assert metrics.read_page_views(spark, f"{run}/metrics").agg(F.sum("views")).first()[0] == ids


def test_a_write_is_retried_three_times():
    calls = []

    def fails():
        calls.append(1)
        raise OSError("made-up fault")
    with pytest.raises(OSError):
        with_retries(fails, backoff_s=0)
    assert len(calls) == 4


def test_only_a_missing_cursor_starts_anew(spark):
    folder = new_run_dir(spark, "test")
    assert CursorStore(spark, f"{folder}/none", 7).load() == 7
    spark.range(1).write.parquet(f"{folder}/other")
    with pytest.raises(Exception, match="cursor"):
        CursorStore(spark, f"{folder}/other", 7).load()
