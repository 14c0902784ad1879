"""Comment moderation: routing, alerts, blacklist rows and their laws."""


from vigil.operators import moderation as mod


def messages(spark, values):
    return spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)],
                                 "record_offset bigint, topic_partition int, value string")


def scored(spark, values, terms=("spam",)):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return mod.with_hits(mod.parse_comments(messages(spark, values)), list(terms))


def test_routing_of_odd_values(spark):
    # Message values made up for the test, including broken JSON.
    values = ["{}", '{"user_comment": null}', "nope", "[1]", '{"user_comment": 5}', '{"user_comment": 0}',
              '{"user_comment": []}', '{"user_comment": {}}', '{"user_comment": false}', "{'a': 1}", "",
              '{"user_comment": "SPAM here", "user_comment": "fine"}', None]
    s = scored(spark, values)
    v = {r["record_offset"]: r["action_taken"] for r in mod.verdicts(s, 1).collect()}
    e = {r["record_offset"]: r["error"] for r in mod.dead_letters(s, 1).collect()}
    assert v == {0: "passed", 1: "passed", 5: "passed", 6: "passed", 7: "passed", 8: "passed", 11: "passed"}
    assert e == {2: "invalid_json", 3: "not_object", 4: "comment_not_text", 9: "invalid_json", 10: "invalid_json"}


def test_alert_preview_and_ids(spark):
    c100, c101 = "spam" + "x" * 96, "spam" + "x" * 97
    s = scored(spark, [f'{{"user_comment": "{c100}", "user_id": null}}', f'{{"user_comment": "{c101}"}}'])
    a = {r["record_offset"]: r for r in mod.alerts(s, 7).collect()}
    assert a[0]["comment_preview"] == c100 and a[0]["user_id"] is None and a[0]["order_id"] == ""
    assert a[1]["comment_preview"] == c101[:100] + "..."
    assert a[1]["severity"] == "HIGH" and a[1]["alert_timestamp"] == 7


def test_output_law_verdicts_plus_errors(spark):
    values = ['{"user_comment": "spam"}', "nope", '{"user_comment": 1}', "{}", None]
    out = mod.moderation_output(scored(spark, values), 1)
    kinds = sorted((r["record_offset"], r["kind"]) for r in out.collect())
    assert kinds == [(0, "alert"), (0, "verdict"), (1, "error"), (2, "error"), (3, "verdict")]


def test_blacklist_fields(spark):
    v = '{"user_comment": "SPAM", "ts": "17", "order_id": 5}'
    w = '{"user_comment": "spam", "ts": 1.5, "ds": null}'
    rows = {r["record_offset"]: r for r in mod.blacklist_rows(scored(spark, [v, w]), 3).collect()}
    assert rows[0]["ts"] == 17 and rows[0]["order_id"] == "5" and rows[0]["user_id"] == "" and rows[0]["ds"] == ""
    assert rows[1]["ts"] is None and rows[1]["ds"] is None
    assert rows[0]["sensitive_words"] == "spam" and rows[0]["detected_time"] == 3
