"""Jobs on tables that last: weekly enrichment, a polling relay and daily figures."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from functools import partial
from threading import Event

import pytest

from helpers import rows_of
from vigil.plans import logs, orders, relay, streams, weekly
from vigil.session import new_run_dir
from vigil.sinks.topics import Topic, read_topic
from vigil.sources.ranges import CursorStore


def test_weekly_runs_handle_users_of_this_and_later_weeks(spark, sf0001):
    saved = new_run_dir(spark, "test_weekly")
    first = rows_of(weekly.weekly_enrichment_job(spark, sf0001, saved))
    monday = {}
    for r in orders.order_lines(spark, sf0001).select("line_id", "ts").collect():
        day = datetime.fromtimestamp(r["ts"], timezone.utc).date()
        monday[r["line_id"]] = day - timedelta(days=day.weekday())
    records = [r.asDict() for r in orders.violation_frame(spark, sf0001).collect()]
    pending = defaultdict(list)
    for r in records:
        if r["violation_level"] != "LOW" and r["user_id"] is not None:
            pending[r["user_id"]].append(monday[r["line_id"]])
    for r in records:
        r["week"] = monday[r["line_id"]]
        r["handled"] = any(week >= r["week"] for week in pending.get(r["user_id"], []))
    expected = spark.createDataFrame([tuple(r[c] for c in [*orders.VIOLATION_COLUMNS, "week"]) for r in records],
                                     "line_id long, user_id string, order_id string, sensitive_words string, review_content string, "
                                     "violation_level string, p0_count int, p1_count int, p2_count int, handled boolean, week date")
    assert first == rows_of(expected) and len({r["week"] for r in records}) > 1
    assert rows_of(weekly.weekly_enrichment_job(spark, sf0001, saved)) == first
    last = weekly.EnrichmentTables.below(spark, saved).summary.read().orderBy("week").tail(1)[0]
    enhanced = orders.enrich_orders(spark, sf0001)
    assert (last["total"], last["sensitive"]) == (enhanced.count(), enhanced.where("has_sensitive_content = 1").count())


@pytest.fixture
def growing(spark):
    run = new_run_dir(spark, "test_relay")

    def insert(ids):
        spark.createDataFrame([(i, f"text {i}") for i in ids], "id long, name string").write.mode("append").parquet(f"{run}/table")

    read = partial(spark.read.schema("id long, name string").parquet, f"{run}/table")
    return insert, read, Topic("changes", folder=f"{run}/topics"), CursorStore(spark, f"{run}/cursor")


def test_a_poll_cut_off_before_its_cursor_repeats_nothing(spark, growing, monkeypatch):
    insert, read, topic, cursors = growing
    insert(range(1, 6))
    save = CursorStore.save

    def cut_off(self, cursor):
        if not self.folder.endswith("_planned"):
            raise OSError("stopped")
        save(self, cursor)

    monkeypatch.setattr(CursorStore, "save", cut_off)
    with pytest.raises(OSError):
        relay.relay_once(read(), "id", topic, cursors)
    monkeypatch.undo()
    insert(range(6, 9))
    assert cursors.load() == 0 and relay.relay_once(read(), "id", topic, cursors) == (0, 5)
    assert relay.relay_once(read(), "id", topic, cursors) == (5, 8) and relay.relay_once(read(), "id", topic, cursors) == (8, 8)
    assert Counter(r["key"] for r in read_topic(spark, topic).collect()) == {str(i): 1 for i in range(1, 9)}


def test_failed_polls_are_repeated_until_stopped(spark, growing, monkeypatch):
    insert, read, topic, cursors = growing
    insert([1, 2])
    stopped, calls = Event(), []

    def read_or_fail():
        calls.append(len(calls))
        if len(calls) == 1:
            raise OSError("no connection")
        if len(calls) == 3:
            stopped.set()
        return read()

    relay.keep_relaying(read_or_fail, "id", topic, cursors, stopped, interval_s=0.01)
    assert len(calls) == 3 and cursors.load() == 2 and read_topic(spark, topic).count() == 2


def test_daily_tables_equal_the_batch_reports(spark, sf0001):
    got = streams.behaviour_metrics_job(spark, sf0001).cache()
    for metric, report, columns in (("device", logs.device_metrics, ["day", "name", "detail", "logs", "users"]),
                                    ("region", logs.region_metrics, ["day", "name", "logs", "users"]),
                                    ("search", logs.search_metrics, ["day", "name", "logs"]), ("page", logs.page_metrics, ["day", "name", "logs", "users"])):
        assert rows_of(got.where(f"metric = '{metric}'").select(*columns)) == rows_of(report(spark, sf0001))
