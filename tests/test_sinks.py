"""Sinks: refusals before writing, CSV round trips, day folders."""

import pytest

from vigil.session import new_run_dir
from vigil.sinks import files


def test_csv_round_trip_keeps_awkward_text(spark):
    run = new_run_dir(spark, "test_csv")
    # Field values made up for the test.
    df = spark.createDataFrame([("1", "a,b", 'say "hi"', "two\nlines", None, " padded ", "中文")],
                               "k string, a string, b string, c string, d string, e string, f string")
    files.write_csv(df, f"{run}/csv")
    back = files.read_csv(spark.read, f"{run}/csv").collect()
    assert [tuple(r) for r in back] == [("1", "a,b", 'say "hi"', "two\nlines", None, " padded ", "中文")]


def test_day_folders_and_error_bucket(spark):
    run = new_run_dir(spark, "test_days")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Topic values made up for the test, including unreadable ones.
    src = spark.createDataFrame([(0, '{"ts": 1704067200}'), (1, '{"ts": "1704067200000"}'), (2, "{}"),
                                 (3, "nope"), (4, None)], "record_offset bigint, value string")
    routed = files.route_by_day(src, "ts")
    files.write_day_partitioned(routed, f"{run}/days")
    back = spark.read.text(f"{run}/days").select("day", "value").collect()
    got = sorted((str(r["day"]), r["value"]) for r in back)
    assert got == sorted([("20240101", '{"ts": 1704067200}'), ("20240101", '{"ts": "1704067200000"}'),
                          ("19700101", "{}"), ("error_bucket", "nope"), ("error_bucket", "")])


def test_missing_time_field_can_go_to_the_error_bucket(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    src = spark.createDataFrame([(0, "{}"), (1, '{"ts": null}'), (2, '{"ts": 1704067200}')],
                                "record_offset bigint, value string")
    got = {r["record_offset"]: r["day"] for r in files.route_by_day(src, "ts", missing_to_error=True).collect()}
    assert got == {0: "error_bucket", 1: "error_bucket", 2: "20240101"}


def test_time_outside_the_calendar_goes_to_the_error_bucket(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    src = spark.createDataFrame([(0, '{"ts": 999999999999999999}'), (1, '{"ts": -99999999999}'), (2, '{"ts": 1704067200}')],
                                "record_offset bigint, value string")
    got = {r["record_offset"]: r["day"] for r in files.route_by_day(src, "ts").collect()}
    assert got == {0: "error_bucket", 1: "error_bucket", 2: "20240101"}


def test_unreadable_word_list_needs_a_fallback(spark, tmp_path):
    from vigil.plans.common import stream_terms
    with pytest.raises(Exception):
        stream_terms(spark, str(tmp_path / "missing"))
    assert stream_terms(spark, str(tmp_path / "missing"), fallback=["b", "a", "a"]) == ["a", "b"]
