"""Log metrics, lateness, completions and order assembly against plain
Python versions of their semantics."""

import datetime
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from test_bruteforce import _pairs, as_text, records
from vigil.plans import logs, orders, responses


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def parse_obj(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_pairs)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def epoch_ms(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    w = int(v)
    return w * 1000 if w < 10_000_000_000 else w


def day_of(ms):
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)).date()


def python_logs(folder):
    out = []
    for r in records(folder, "log_topic"):
        o = parse_obj(r["value"])
        if o is None:
            continue
        out.append((r, o))
    return out


def test_daily_metrics(spark, folder):
    dev, page, search = defaultdict(lambda: [set(), set()]), defaultdict(lambda: [set(), set()]), defaultdict(set)
    for _, o in python_logs(folder):
        if o.get("log_id") is None:
            continue
        ms = epoch_ms(o.get("ts"))
        if ms is None:
            continue
        d = day_of(ms)
        device = o.get("device") if isinstance(o.get("device"), dict) else {}
        lid, uid = as_text(o["log_id"]), as_text(o.get("user_id"))
        k = (d, as_text(device.get("brand")), as_text(device.get("plat")))
        dev[k][0].add(lid)
        page[(d, as_text(o.get("log_type")))][0].add(lid)
        if uid is not None:
            dev[k][1].add(uid)
            page[(d, as_text(o.get("log_type")))][1].add(uid)
        if o.get("log_type") == "search" and isinstance(o.get("keywords"), list):
            for kw in set(o["keywords"]):
                if kw is not None:
                    search[(d, kw)].add(lid)
    got = {(r["day"], r["brand"], r["plat"]): (r["logs"], r["users"]) for r in logs.device_metrics(spark, folder).collect()}
    assert got == {k: (len(a), len(b)) for k, (a, b) in dev.items()}
    got = {(r["day"], r["log_type"]): (r["views"], r["users"]) for r in logs.page_metrics(spark, folder).collect()}
    assert got == {k: (len(a), len(b)) for k, (a, b) in page.items()}
    got = {(r["day"], r["keyword"]): r["searches"] for r in logs.search_metrics(spark, folder).collect()}
    assert got == {k: len(v) for k, v in search.items()}


def test_lateness(spark, folder):
    per = defaultdict(list)
    for r, o in python_logs(folder):
        ms = epoch_ms(o.get("ts"))
        if ms is not None:
            per[r["topic_partition"]].append((r["record_offset"], ms))
    want = {}
    for p, rows in per.items():
        m, c = None, [0, 0, 0, 0]
        for _, t in sorted(rows):
            c[0] += 1
            if m is not None:
                c[1] += t < m
                c[2] += day_of(t) < day_of(m)
                c[3] += t < m - 600_000
            m = t if m is None else max(m, t)
        want[p] = tuple(c)
    got = {r["topic_partition"]: (r["rows"], r["out_of_order"], r["prior_day"], r["beyond_delay"])
           for r in logs.lateness_audit(spark, folder).collect()}
    assert got == want


def completion(body):
    try:
        v = json.loads(body, object_pairs_hook=_pairs) if body is not None else None
    except ValueError:
        return None
    t = None
    try:
        if isinstance(v, dict):
            t = v["choices"][0]["message"]["content"]
        elif isinstance(v, list):
            t = v[0]["generated_text"]
    except (KeyError, IndexError, TypeError):
        t = None
    if not isinstance(t, str):
        return None
    t = t.strip()
    return t or None


def test_completions(spark, folder):
    want = Counter((r["order_id"], completion(r["body"])) for r in records(folder, "model_responses"))
    got = Counter((r["order_id"], r["completion"]) for r in responses.parse_completions(spark, folder).collect())
    assert got == want


def local_text(ts):
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=ts + 8 * 3600)).strftime("%Y-%m-%d %H:%M:%S")


def test_assemble_orders(spark, folder):
    prods = {}
    for p in records(folder, "products"):
        if p["product_id"] is None:
            continue
        cur = prods.get(p["product_id"])
        if cur is None or (p["ts"], p["id"]) > (cur["ts"], cur["id"]):
            prods[p["product_id"]] = p
    users = {u["user_id"]: u for u in records(folder, "app_users")}
    want = {}
    for s in records(folder, "order_lines"):
        p, u = prods.get(s["product_id"]), users.get(s["user_id"])
        color = (p["color_list"] or [None])[0] if p else None
        amount = p["sale_amount"] if p else None
        total = None if amount is None or s["sale_num"] is None else (Decimal(s["sale_num"]) * amount).quantize(Decimal("0.01"))
        want[s["line_id"]] = (u["user_id"] if u else "default_user", color if color is not None else "/",
                              total, local_text(s["ts"]))
    got = {r["line_id"]: (r["user_id"], r["color"], r["total_amount"], r["ds"])
           for r in orders.assemble_orders(spark, folder).collect()}
    assert got == want


def test_enrich_orders_picks_latest_review(spark, folder):
    best = {}
    for r in records(folder, "order_reviews"):
        key = (r["created_time"], r["ai_review"] is not None, r["ai_review"] or "")
        if r["order_id"] not in best or key > best[r["order_id"]][0]:
            best[r["order_id"]] = (key, r["ai_review"])
    want = {r["line_id"]: best.get(r["order_id"], (None, None))[1] for r in records(folder, "order_lines")}
    got = {r["line_id"]: r["ai_review"] for r in orders.enrich_orders(spark, folder).collect()}
    assert got == want


def test_graded_enrichment(spark, folder):
    from test_bruteforce import graded, split_lenient
    from vigil.plans import loads
    g = graded(folder)
    best = {}
    for r in records(folder, "order_reviews"):
        key = (r["created_time"], r["ai_review"] is not None, r["ai_review"] or "")
        if r["order_id"] not in best or key > best[r["order_id"]][0]:
            best[r["order_id"]] = (key, r["ai_review"])
    names = defaultdict(list)
    for r in records(folder, "order_lines"):
        if r["user_id"] is not None and r["user_name"] is not None:
            names[r["user_id"]].append(r["user_name"])
    want = {}
    for r in records(folder, "order_lines"):
        text = best.get(r["order_id"], (None, None))[1]
        h = sorted((t for t in g if text and t in text), key=lambda t: g[t][1])
        flag = bool(text) and any(g[t][0] in ("P0", "P1") for t in h)
        want[r["line_id"]] = (text, ",".join(f"{t}({g[t][0]})" for t in h) if text else "", int(flag),
                              split_lenient(r["product_name"]))
    rows = loads.graded_enrichment_job(spark, folder).collect()
    got = {r["line_id"]: (r["ai_review"], r["sensitive_words"], r["has_sensitive_content"],
                          (r["brand"], r["english_name"], r["chinese_name"])) for r in rows}
    assert got == want
    for r in rows:
        if r["user_id"] is not None:
            assert r["user_name"] in names[r["user_id"]] or (r["user_name"] == "" and not names[r["user_id"]])
