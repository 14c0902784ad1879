"""Shapes of the physical plans that the design relies on at scale."""

import re

import pytest

from vigil.plans import comments, keyed, logs, orders, screening


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [orders.lookup_user_name, keyed.keyed_upsert, logs.device_metrics,
                                 logs.page_metrics, orders.mark_handled])
def test_per_key_work_is_partially_aggregated(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "collect_list" not in plan and "Window" not in plan


def test_log_values_are_parsed_once(spark, sf0001):
    plan = plan_of(logs.device_metrics(spark, sf0001))
    assert plan.count("parseJson") == 1


def test_comment_values_are_parsed_once(spark, sf0001):
    plan = plan_of(comments.moderation_output(spark, sf0001, clock_ms=0))
    assert plan.count("parseJson") == 1


def test_document_screening_reads_only_the_text(spark, sf0001):
    plan = plan_of(screening.violation_level_counts(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\]\n]*>)", plan)
    assert schemas and all(s == "struct<text:string>" for s in schemas)
    assert "ArrowEvalPython" not in plan


def test_review_matching_has_no_shuffle(spark, sf0001):
    plan = plan_of(screening.match_terms(spark, sf0001))
    assert "Exchange" not in plan
