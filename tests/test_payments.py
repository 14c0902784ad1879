"""Keyword sales, payment reconciliation and watermark delays against plain Python."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from test_bruteforce import as_text, records
from test_bruteforce_logs import day_of, epoch_ms, python_logs
from vigil.operators import logs as ops
from vigil.operators import payments
from vigil.plans import logs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def first_lines(folder):
    first = {}
    for r in records(folder, "order_lines"):
        if r["order_id"] is not None and (r["order_id"] not in first or r["line_id"] < first[r["order_id"]]["line_id"]):
            first[r["order_id"]] = r
    return first


def test_keyword_sales(spark, folder):
    found, led, paid, orders = defaultdict(set), defaultdict(set), set(), first_lines(folder)
    for _, o in python_logs(folder):
        if o.get("log_id") is None or epoch_ms(o.get("ts")) is None:
            continue
        order = as_text(o.get("order_id"))
        if o.get("log_type") == "payment":
            paid.add(order)
        if o.get("log_type") == "search" and isinstance(o.get("keywords"), list):
            for word in set(o["keywords"]) - {None}:
                found[word].add((day_of(epoch_ms(o["ts"])), as_text(o["log_id"])))
                led[word].add(order)
    want = {}
    for word, searches in found.items():
        sold = (led[word] & paid) - {None}
        totals = [orders[o]["total_amount"] for o in sold if o in orders and orders[o]["total_amount"] is not None]
        want[word] = (len(searches), len(sold), sum(totals) if totals else None)
    assert want and {r["keyword"]: tuple(r[1:]) for r in logs.keyword_sales(spark, folder).collect()} == want


def test_payment_reconciliation(spark, folder):
    paid, orders = defaultdict(dict), first_lines(folder)
    for _, o in python_logs(folder):
        if o.get("log_id") is not None and o.get("log_type") == "payment":
            paid[as_text(o.get("order_id"))][as_text(o["log_id"])] = (as_text(o.get("product_id")), as_text(o.get("user_id")))
    want = {}
    for order in {*paid, *orders}:
        own, logged = orders.get(order), list(paid.get(order, {}).values())
        problems = {"no_order": own is None, "no_payment": not logged,
                    "other_product": own and any(p != own["product_id"] for p, _ in logged),
                    "other_user": own and any(u != own["user_id"] for _, u in logged),
                    "several_payments": order is not None and len(logged) > 1}
        if any(problems.values()):
            want[order] = ([name for name, is_so in problems.items() if is_so], len(logged), own["total_amount"] if own else None)
    assert want and {r["order_id"]: tuple(r[1:]) for r in logs.payment_reconciliation_job(spark, folder).collect()} == want


def test_every_problem_of_a_payment(spark):
    """Orders and payments made up for the test."""
    lines = spark.createDataFrame(
        [(1, "fine", "p", "u", 5), (2, "fine", "q", "v", 6), (3, "unpaid", "p", "u", 7), (4, "twice", "p", None, 8), (5, "null", None, "u", 9),
         (6, None, "p", "u", 1)],
        "line_id long, order_id string, product_id string, user_id string, total_amount long").withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    logged = spark.createDataFrame(
        [("a", "fine", "p", "u"), ("b", "twice", "p", None), ("c", "twice", None, None), ("d", "null", None, "x"), ("e", None, "p", "u"),
         ("f", None, "p", "u"), ("g", "gone", "p", "u"), ("h", "gone", "p", "u")],
        "log_id string, order_id string, product_id string, user_id string")
    assert {r["order_id"]: tuple(r[1:]) for r in payments.reconcile(logged, lines).collect()} == {
        "unpaid": (["no_payment"], 0, Decimal(7)), "twice": (["other_product", "several_payments"], 2, Decimal(8)),
        "null": (["other_user"], 1, Decimal(9)), None: (["no_order"], 2, None), "gone": (["no_order", "several_payments"], 2, None)}
    assert payments.reconcile(logged.limit(0), lines.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [ops.LATENESS_CHUNK, 100])
def test_watermark_delays(spark, folder, chunk):
    times = defaultdict(list)
    for r, o in python_logs(folder):
        if (ms := epoch_ms(o.get("ts"))) is not None:
            times[r["topic_partition"]].append((r["record_offset"], ms))
    late = defaultdict(list)
    for partition, rows in times.items():
        latest = None
        for _, t in sorted(rows):
            latest = t if latest is None else max(t, latest)
            late[partition].append(latest - t)
    shares = ["0.5", "0.9", "0.99", "0.999"]
    got = defaultdict(dict)
    for r in ops.delay_choice(logs.parsed_logs(spark, folder), shares, chunk=chunk).collect():
        assert r["records"] == len(late[r["topic_partition"]])
        got[r["topic_partition"]][r["share"]] = r["delay_ms"]
    assert got.keys() == late.keys()
    for partition, delays in got.items():
        assert sorted(delays) == [Decimal(s) for s in shares]
        assert sorted(delays.values()) == [delays[s] for s in sorted(delays)]
        for share, delay in delays.items():
            n = len(late[partition])
            assert sum(x <= delay for x in late[partition]) / n >= float(share) - 0.0005
            assert sum(x < delay for x in late[partition]) / n <= float(share) + 0.0005
