"""Reports over orders and logs against plain Python on small rows made up for the tests."""

import ipaddress
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from vigil.operators import keyed, logs, orders
from vigil.plans import comments
from vigil.plans import logs as log_jobs
from vigil.plans import orders as order_jobs


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_brand_sales(spark, sf0001):
    first = {}
    for r in order_jobs.enrich_orders(spark, sf0001).collect():
        if r["order_id"] not in first or r["line_id"] < first[r["order_id"]]["line_id"]:
            first[r["order_id"]] = r
    groups = defaultdict(list)
    for r in first.values():
        groups[r["ds"][:10], r["brand"]].append(r)
    want = {}
    for key, rs in groups.items():
        amounts = [r["total_amount"] for r in rs if r["total_amount"] is not None]
        reviewed, sensitive = sum(bool(r["ai_review"]) for r in rs), sum(r["has_sensitive_content"] for r in rs)
        share = (Decimal(100 * sensitive) / reviewed).quantize(Decimal("0.1"), ROUND_HALF_UP) if reviewed else None
        want[key] = (len(rs), sum(amounts) if amounts else None, reviewed, sensitive, share)
    assert {(r[0], r[1]): tuple(r[2:]) for r in order_jobs.brand_sales_report(spark, sf0001).collect()} == want


def test_recommendation_uptake(spark, sf0001):
    def uptake(lines):
        shown, bought = {}, defaultdict(list)
        for r in lines:
            if r["user_id"] is not None:
                bought[r["user_id"], r["product_id"]].append(r["ts"])
                for p in set(r["recommendations_product_ids"] or []) - {None}:
                    shown[p, r["user_id"]] = min(r["ts"], shown.get((p, r["user_id"]), r["ts"]))
        out = defaultdict(lambda: [0, 0])
        for (p, u), ts in shown.items():
            out[p][0] += 1
            out[p][1] += any(t > ts for t in bought.get((u, p), []))
        return {p: (n, b, b / n) for p, (n, b) in out.items()}

    got = {r[0]: tuple(r[1:]) for r in order_jobs.recommendation_uptake(spark, sf0001).collect()}
    assert got == uptake(rows_of(sf0001, "order_lines"))
    few = [("u", "a", 1, ["b", "b", None]), ("u", "b", 2, None), ("v", "b", 1, ["b"]), (None, "b", 9, ["b", "c"]), ("w", "a", 3, ["b"])]
    small = spark.createDataFrame(few, "user_id string, product_id string, ts long, recommendations_product_ids array<string>")
    assert [tuple(r) for r in orders.recommendation_uptake(small).collect()] == [("b", 3, 1, 1 / 3)]


def test_visits(spark):
    chance, gap = random.Random(5), 1000
    made = [(f"l{i}", chance.choice(["u", "v", None]), chance.randrange(-40_000, 40_000), chance.choice(["search", "payment", "home"]),
             chance.choice(["o1", "o2", "o3", None])) for i in range(150)]
    made += [("edge1", "w", 0, "home", None), ("edge2", "w", 999, "search", None), ("edge3", "w", 1999, "payment", "o1")]
    frame = spark.createDataFrame(made + made[:40], "log_id string, user_id string, epoch_ms long, log_type string, order_id string")
    want = []
    for user in ("u", "v", "w"):
        visit = []
        for row in [*sorted((r for r in made if r[1] == user), key=lambda r: r[2]), None]:
            if visit and (row is None or row[2] - visit[-1][2] >= gap):
                want.append((user, visit[0][2], visit[-1][2], len(visit), sum(r[3] == "search" for r in visit),
                             len({r[4] for r in visit if r[3] == "payment"} - {None})))
                visit = []
            visit.append(row)
    got = logs.visits(frame, gap).select("user_id", "started_ms", "ended_ms", "logs", "searches", "paid_orders")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_visits_hold_every_log_with_a_user(spark, sf0001):
    daily = logs.daily_logs(log_jobs.parsed_logs(spark, sf0001)).where("user_id is not null")
    assert log_jobs.visit_sessions(spark, sf0001).agg({"logs": "sum"}).first()[0] == daily.select("log_id").distinct().count()


def test_regions_by_smallest_network(spark, sf0001):
    listed = {}
    for r in rows_of(sf0001, "ip_regions"):
        listed.setdefault(ipaddress.ip_network(r["network"]), r["region"])
    ips = log_jobs.ops.daily_logs(log_jobs.parsed_logs(spark, sf0001)).select("ip").distinct()
    for r in logs.region_of_ip(ips, "ip", spark.read.parquet(f"{sf0001}/ip_regions.parquet")).collect():
        try:
            nets = [ipaddress.ip_network(f"{r['ip']}/{n}", strict=False) for n in range(32, -1, -1)]
        except ValueError:
            nets = []
        assert r["region"] == next((listed[n] for n in nets if n in listed), None)
    by_day = defaultdict(int)
    for r in log_jobs.region_metrics(spark, sf0001).collect():
        by_day[r["day"]] += r["logs"]
    for r in log_jobs.device_metrics(spark, sf0001).collect():
        by_day[r["day"]] -= r["logs"]
    assert not any(by_day.values())


def test_malformed_networks_and_null_regions(spark):
    nets = [("203.0.113.0/24", "wide"), ("203.0.113.128/25", None), ("203.0.113.7/31", "bit set"), ("203.0.113.8/032", "zero"),
            ("203.0.113.09/32", "zero"), ("203.0.113.10", "no length"), (None, "null"), ("203.0.113.11/33", "long")]
    ips = [f"203.0.113.{n}" for n in ("7", "8", "9", "10", "11", "200", "09", "7\n")]
    got = logs.region_of_ip(spark.createDataFrame([(i,) for i in ips], "ip string"), "ip", spark.createDataFrame(nets, "network string, region string"))
    assert {r["ip"]: r["region"] for r in got.collect()} == dict(zip(ips, ["wide"] * 5 + [None] * 3))


def test_cells_keep_their_json_text(spark):
    payload = '{"n":1.50,"o":{"z":1,"a":[2,3.0]},"t":"x","b":true,"e":null,"n2":1,"n2":2}'
    writes = [("k", 1, "put", payload), ("k", 2, "put", '{"n":7} rest'), ("k", 3, "put", "{'n':8}"), ("k", 4, "put", "[1]"), ("k", 5, "put", None)]
    got = keyed.upsert(spark.createDataFrame(writes, "row_key string, seq long, op string, payload string"))
    assert {r["column"]: r["value"] for r in got.collect()} == {
        "n": "1.50", "o": '{"z":1,"a":[2,3.0]}', "t": "x", "b": "true", "e": "null", "n2": "2"}


def test_texts_are_matched_once(spark, sf0001):
    for job in (comments.moderation_alerts, comments.blacklist_rows, order_jobs.violation_frame):
        frame = job(spark, sf0001)
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") <= 1 + plan.count("_repaired"), job.__name__
