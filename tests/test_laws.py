"""Laws of the jobs: idempotent queue work, keyed writes, relay cursors,
sampling, recall and stream-equals-batch."""

from pyspark.sql import functions as F

from helpers import rows_of
from vigil.operators import keyed, orders, sampling, violations
from vigil.plans import comments, logs, screening, streams
from vigil.sources.ranges import CursorStore, incremental_scan, range_predicates
from vigil.plans.relay import relay_once
from vigil.sinks.topics import Topic
from vigil.session import new_run_dir
from vigil.streaming import sources


def test_self_join_multiplies_rows(spark):
    lines = spark.createDataFrame(
        [(i, f"o{i}", "u1", f"n{i}", None, None, None, None) for i in range(3)] + [(9, "o9", None, "x", None, None, None, None)],
        "line_id long, order_id string, user_id string, user_name string, total_amount decimal(18,2), "
        "product_id string, product_name string, ds string")
    out = orders.orders_self_join(lines).collect()
    assert len(out) == 10 and [r["user_name"] for r in out if r["line_id"] == 9] == [None]
    names = {r["user_id"]: r["user_name"] for r in orders.lookup_user_name(lines).collect()}
    assert names == {"u1": "n0"}


def test_mark_handled_marks_pending_users_only_and_is_idempotent(spark):
    v = spark.createDataFrame([(1, "a", "HIGH", False), (2, "a", "LOW", False), (3, "b", "LOW", False),
                               (4, None, "CRITICAL", False)],
                              "line_id long, user_id string, violation_level string, handled boolean")
    once = violations.mark_handled(v)
    got = {r["line_id"]: r["handled"] for r in once.collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}
    assert rows_of(violations.mark_handled(once)) == rows_of(once)


def test_keyed_writes(spark):
    w = spark.createDataFrame([("k", 1, "put", '{"a": 1, "b": 2}'), ("k", 2, "put", '{"b": null}'),
                               ("k", 2, "put", '{"b": null}'), ("j", 1, "put", "not json"),
                               ("j", 2, "delete", None), ("m", 1, "put", '{"c": [1, {"d": "x"}]}')],
                              "row_key string, seq long, op string, payload string")
    store = keyed.upsert(w)
    got = {(r["row_key"], r["column"]): r["value"] for r in store.collect()}
    assert got == {("k", "a"): "1", ("k", "b"): "null", ("m", "c"): '[1,{"d":"x"}]'}
    assert keyed.count_rows(store).first()["rows"] == 2
    gone = keyed.delete(store, spark.createDataFrame([("k",), ("k",), ("zz",)], "row_key string"))
    assert {r["row_key"] for r in gone.collect()} == {"m"}


def test_incremental_scan_and_cursor(spark):
    t = spark.createDataFrame([(1,), (2,), (5,)], "id long")
    rows, cur = incremental_scan(t, "id", 2)
    assert [r["id"] for r in rows.collect()] == [5] and cur == 5
    rows, cur = incremental_scan(t, "id", 5)
    assert rows.count() == 0 and cur == 5


def test_range_predicates_cover_each_id_once(spark):
    ids = [None, 0, 1, 7, 8, 9, 10, 17, 100]
    t = spark.createDataFrame([(i,) for i in ids], "id long")
    preds = range_predicates("id", 0, 101, 4)
    seen = sum((t.where(p).count() for p in preds))
    assert seen == len(ids)


def test_relay_split_at_any_cursor_publishes_once(spark):
    run = new_run_dir(spark, "test_relay")
    t = spark.createDataFrame([(i, f"v{i}") for i in [1, 2, 3, 7, 9]], "id long, v string")
    topic = Topic("t", folder=f"{run}/topics")
    store = CursorStore(spark, f"{run}/cursor")
    relay_once(t.where("id <= 3"), "id", topic, store)
    relay_once(t, "id", topic, store)
    relay_once(t, "id", topic, store)
    keys = sorted(int(r["key"]) for r in spark.read.parquet(f"{run}/topics/t").collect())
    assert keys == [1, 2, 3, 7, 9] and store.load() == 9


def test_sampling(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "k")
    s1 = [r["k"] for r in sampling.sample_rows(df, 10, 3, ["k"]).collect()]
    s2 = [r["k"] for r in sampling.sample_rows(df, 10, 3, ["k"]).collect()]
    assert s1 == s2 and len(set(s1)) == 10
    assert sampling.sample_rows(df, 100, 3, ["k"]).count() == 50
    d = sampling.sample_with_replacement(spark, df, 30, 5).collect()
    assert sorted(r["draw"] for r in d) == list(range(1, 31))
    assert sampling.sample_with_replacement(spark, df.limit(4), 30, 5).count() == 4


def test_recall_audit_finds_every_planted_term(spark, sf0001):
    r = screening.detector_recall_audit(spark, sf0001, p=0.5, seed=99).first()
    assert r["planted_terms"] > 0 and r["missed_terms"] == 0 and r["recall"] == 1.0


def test_verdicts_plus_dead_letters_equal_non_null_records(spark, sf001):
    from vigil.tables import read_table
    n = read_table(spark, sf001, "comment_topic").where(F.col("value").isNotNull()).count()
    v = comments.moderation_verdicts(spark, sf001, clock_ms=1).count()
    e = comments.dead_letters(spark, sf001, clock_ms=1).count()
    assert v + e == n


def _drop_clock(df):
    return df.drop("process_timestamp")


def test_stream_equals_batch_after_restarts(spark, sf0001):
    batch = rows_of(_drop_clock(comments.moderation_output(spark, sf0001, clock_ms=1)))
    resumed = rows_of(_drop_clock(streams.checkpointed_query(spark, sf0001)))
    assert resumed == batch


def test_windowed_stream_equals_batch_metrics(spark, sf0001):
    batch = {(r["day"], r["log_type"]): (r["views"], r["users"]) for r in logs.page_metrics(spark, sf0001).collect()}
    stream = {(r["day"], r["log_type"]): (r["views"], r["users_estimate"])
              for r in streams.page_metrics_stream(spark, sf0001).collect()}
    assert {k: v[0] for k, v in stream.items()} == {k: v[0] for k, v in batch.items()}
    assert all(abs(stream[k][1] - batch[k][1]) <= 0.05 * batch[k][1] for k in batch)


def test_replayed_micro_batch_writes_nothing_twice(spark):
    from vigil.operators import moderation as mod
    from vigil.streaming import moderation as mstream
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    run = new_run_dir(spark, "test_replay")
    sinks = mstream.ModerationSinks(output=f"{run}/out", blacklist_table="replay_blacklist",
                                    blacklist_location=f"{run}/bl", console=f"{run}/console")
    mstream.ensure_blacklist(spark, sinks.blacklist_table, sinks.blacklist_location)
    # Comment messages made up for the test.
    msgs = spark.createDataFrame([(0, 0, '{"user_comment": "spam!"}'), (1, 0, "nope"), (2, 1, '{"user_comment": "ok"}')],
                                 "record_offset bigint, topic_partition int, value string")
    batch = mod.with_hits(mod.parse_comments(msgs), ["spam"])
    for _ in range(2):
        mstream.process_batch(batch, 7, sinks, clock_ms=5)
    out = mstream.read_output(spark, sinks)
    assert sorted((r["record_offset"], r["kind"]) for r in out.collect()) == [
        (0, "alert"), (0, "verdict"), (1, "error"), (2, "verdict")]
    assert mstream.read_blacklist(spark, sinks).count() == 1
    assert spark.read.text(f"{sinks.console}/batch_id=*").count() == 4


def test_region_lookup_takes_longest_prefix(spark):
    from vigil.operators.logs import region_of_ip
    # Networks and addresses made up for the test (documentation ranges).
    nets = spark.createDataFrame([("203.0.113.0/24", "east"), ("203.0.0.0/16", "wide"), ("198.51.100.128/25", "west"),
                                  ("bad", "x")], "network string, region string")
    ips = spark.createDataFrame([("203.0.113.9",), ("203.0.7.1",), ("198.51.100.200",), ("198.51.100.5",),
                                 ("999.1.1.1",), (None,)], "ip string")
    got = {r["ip"]: r["region"] for r in region_of_ip(ips, "ip", nets).collect()}
    assert got == {"203.0.113.9": "east", "203.0.7.1": "wide", "198.51.100.200": "west", "198.51.100.5": None,
                   "999.1.1.1": None, None: None}


def test_region_metrics_over_logs(spark, sf0001):
    from vigil.plans import logs as plans_logs
    nets = spark.createDataFrame([("203.0.113.0/24", "east"), ("198.51.100.0/24", "west")],
                                 "network string, region string")
    by_region = plans_logs.region_metrics(spark, sf0001, nets).collect()
    by_day = plans_logs.page_metrics(spark, sf0001).collect()
    assert sum(r["logs"] for r in by_region) == sum(r["views"] for r in by_day)


def test_planted_terms_are_distinct_and_found(spark):
    from vigil.plans.screening import plant_terms
    df = spark.createDataFrame([(i, f"token {i} and more words") for i in range(300)], "k int, t string")
    for terms in (["aa", "bb", "cc", "dd"], ["aa", "bb"], ["aa"]):
        out = plant_terms(df, "t", terms, 1.0, 3, ["k"]).collect()
        for r in out:
            assert 1 <= len(r["planted"]) <= min(3, len(terms))
            assert len(set(r["planted"])) == len(r["planted"])
            assert all(t in r["planted_text"] for t in r["planted"])
        assert len(terms) == 1 or len({tuple(r["planted"]) for r in out}) > 1


def test_matching_beyond_the_collect_bound_gives_the_same_hits(spark, sf0001):
    small = rows_of(screening.match_terms(spark, sf0001))
    large = rows_of(screening.match_terms(spark, sf0001, max_terms=10))
    assert large == small
    assert rows_of(screening.match_terms_folded(spark, sf0001, max_terms=10)) == \
        rows_of(screening.match_terms_folded(spark, sf0001))


def test_archive_files_hold_the_indexed_lines(spark, sf0001):
    from collections import Counter
    from vigil.streaming import archive
    run = new_run_dir(spark, "test_archive")
    rows = streams.log_archive_job(spark, sf0001, run=run).collect()
    files_ = archive.read_day_archive(spark, f"{run}/archive").collect()
    assert Counter((r["day"], r["line"]) for r in files_) == Counter((r["day"], r["line"]) for r in rows)
    assert len({r["record_offset"] for r in rows}) == len(rows)


def test_archive_gives_a_row_per_written_line(spark, tmp_path):
    """Records that share an offset are not paired with each other, and lines are not shuffled to find them again."""
    rows = [(1, 0, None, '{"ts": 1772323200000, "n": 1}'), (1, 1, None, '{"ts": 1772323200000, "n": 2}'), (2, 0, None, "x"), (3, 0, None, None)]
    spark.createDataFrame(rows, sources.TOPIC_SCHEMA).write.parquet(f"{tmp_path}/log_topic.parquet")
    found = streams.log_archive_job(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "20260301", rows[0][3]), (1, "20260301", rows[1][3]), (2, "error_bucket", "x")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_staged_files_hold_neighbouring_offsets(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sources, "ROWS_PER_FILE", 50)
    topic = spark.range(1200).selectExpr("(id * 7) % 1200 AS record_offset", "0 AS topic_partition",
                                         "CAST(NULL AS timestamp) AS arrival_ts", "CAST(id AS string) AS value")
    files = sources.stage_topic(topic, f"{tmp_path}/source", 4)
    staged = spark.read.parquet(f"{tmp_path}/source").groupBy(F.input_file_name()).agg(
        F.min("record_offset").alias("low"), F.max("record_offset").alias("high"), F.count("*").alias("n")).collect()
    assert files == 6 and len(staged) == 24
    assert all(r["high"] - r["low"] + 1 == r["n"] for r in staged) and sum(r["n"] for r in staged) == 1200
