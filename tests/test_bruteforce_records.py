"""Record-shaping queries against plain Python versions: log nesting,
change messages, day routing, event-time extractors, alerts and blacklist
rows."""

import datetime
import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from test_bruteforce import as_text, folded, hits_of, records
from test_bruteforce_logs import epoch_ms, parse_obj
from vigil.plans import comments, logs, loads, orders, streams

DEVICE = ["brand", "plat", "platv", "softv", "uname", "userkey", "device"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_assemble_logs(spark, folder):
    want = Counter()
    for r in records(folder, "log_topic"):
        o = parse_obj(r["value"])
        if o is None:
            continue
        dev = o.get("device") if isinstance(o.get("device"), dict) else {}
        vals = [as_text(dev.get(k)) for k in DEVICE]
        gis = o.get("gis") if isinstance(o.get("gis"), dict) else {}
        net = o.get("network") if isinstance(o.get("network"), dict) else {}
        missing = all(v is None for v in vals)
        want[(as_text(o.get("log_id")), tuple(["Unknown"] * 7 if missing else vals),
              "0.0.0.0" if missing else as_text(gis.get("ip")), "Unknown" if missing else as_text(net.get("net")),
              "Unknown" if missing else as_text(o.get("opa")),
              tuple(o["keywords"]) if o.get("log_type") == "search" and isinstance(o.get("keywords"), list) else None)] += 1
    got = Counter((r["log_id"], tuple(r["device"]), r["gis"]["ip"], r["network"]["net"], r["opa"],
                   tuple(r["keywords"]) if r["keywords"] is not None else None)
                  for r in logs.assemble_logs(spark, folder).collect())
    assert got == want


def change_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "1" if v else "0"
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, list):
        return ",".join(v)
    return str(v)


def test_change_records(spark, folder):
    names = [c for c in records(folder, "order_lines")[0].keys()] if records(folder, "order_lines") else []
    want = {}
    for r in records(folder, "order_lines"):
        want[r["line_id"]] = [(k, r[k] if k == "line_id" else change_text(r[k])) for k in names]
    got = {}
    for r in orders.change_records(spark, folder).collect():
        assert r["key"] == str(r["line_id"])
        got[r["line_id"]] = list(json.loads(r["value"], object_pairs_hook=lambda p: p))
    assert got == want


def day_text(ms):
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)).strftime("%Y%m%d")


def test_day_routing(spark, folder):
    want = {}
    for r in records(folder, "comment_topic"):
        o = parse_obj(r["value"])
        if o is None:
            want[r["record_offset"]] = ("error_bucket", r["value"] or "")
            continue
        ts = o.get("ts")
        if isinstance(ts, str) and ts.isascii() and ts.isdigit():
            ts = int(ts)
        ms = epoch_ms(ts)
        want[r["record_offset"]] = (day_text(ms if ms is not None else 0), r["value"])
    got = {r["record_offset"]: (r["day"], r["line"]) for r in loads.day_partitioned_sink(spark, folder).collect()}
    assert got == want


def digits_or_int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float) and x.is_integer():
        return int(x)
    if isinstance(x, str) and x.isascii() and x.isdigit():
        return int(x)
    return None


def ts(ms):
    return None if ms is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def test_event_time_extractors(spark, folder):
    recs = records(folder, "time_records")
    warn, liq, gen = {}, {}, {}
    for r in recs:
        o = parse_obj(r["value"])
        if r["source"] == "warn":
            s = None if o is None else (digits_or_int(o.get("block_timestamp")) if digits_or_int(o.get("block_timestamp")) is not None else digits_or_int(o.get("timestamp")))
            warn[r["record_offset"]] = ts(None if s is None else s * 1000)
        elif r["source"] == "liquidity":
            w = o.get("windows") if o else None
            first = w[0] if isinstance(w, list) and w and isinstance(w[0], dict) else {}
            liq[r["record_offset"]] = ts(digits_or_int(first.get("window_start_time"))) if o else None
        elif r["source"] == "generic":
            v = digits_or_int(o.get("event_time")) if o else None
            gen[r["record_offset"]] = ts(v if v is not None else 0)

    def got(df):
        return {r["record_offset"]: r["event_time"].replace(tzinfo=None) if r["event_time"] else None for r in df.collect()}
    assert got(streams.watermark_fallback_field(spark, folder)) == warn
    assert got(streams.watermark_first_element(spark, folder)) == liq
    assert got(streams.watermark_json_field(spark, folder)) == gen


def test_alerts_and_blacklist(spark, folder):
    terms = folded(folder)
    want_a, want_b = {}, {}
    for r in records(folder, "comment_topic"):
        o = parse_obj(r["value"])
        if o is None:
            continue
        c = o.get("user_comment")
        if not isinstance(c, str) or not c:
            continue
        h = hits_of(c.lower(), terms)
        if not h:
            continue
        ids = {k: ("" if k not in o else as_text(o[k])) for k in ("order_id", "user_id")}
        want_a[r["record_offset"]] = (ids["order_id"], ids["user_id"], tuple(h), c if len(c) <= 100 else c[:100] + "...")
        t = o.get("ts", 0)
        t = digits_or_int(t) if not isinstance(t, float) else None
        want_b[r["record_offset"]] = (as_text(o.get("user_id")) or "", as_text(o.get("order_id")) or "", c[:1000],
                                      ",".join(h), "" if "ds" not in o else as_text(o["ds"]), t)
    got = {r["record_offset"]: (r["order_id"], r["user_id"], tuple(r["sensitive_words"]), r["comment_preview"])
           for r in comments.moderation_alerts(spark, folder, clock_ms=0).collect()}
    assert got == want_a
    got = {r["record_offset"]: (r["user_id"], r["order_id"], r["sensitive_comment"], r["sensitive_words"], r["ds"], r["ts"])
           for r in comments.blacklist_rows(spark, folder, clock_ms=0).collect()}
    assert got == want_b


def test_blacklist_term_counts(spark, folder):
    from vigil.plans import comments as plans_comments
    terms = folded(folder)
    want = Counter()
    for r in records(folder, "comment_topic"):
        o = parse_obj(r["value"])
        c = o.get("user_comment") if o else None
        if not isinstance(c, str) or not c:
            continue
        for t in hits_of(c.lower(), terms):
            want[("" if "ds" not in o else as_text(o["ds"]), t)] += 1
    got = {(r["ds"], r["term"]): r["comments"] for r in plans_comments.blacklist_term_counts(spark, folder).collect()}
    assert got == dict(want)


def test_order_funnel(spark, folder):
    from test_bruteforce_logs import day_of
    steps = ["home", "search", "product_list", "product_detail", "payment"]
    orders_ = {}
    for r in records(folder, "log_topic"):
        o = parse_obj(r["value"])
        if o is None or o.get("log_id") is None or as_text(o.get("order_id")) is None:
            continue
        ms = epoch_ms(o.get("ts"))
        if ms is None:
            continue
        d, seen = orders_.setdefault(as_text(o["order_id"]), [day_of(ms), set()])
        orders_[as_text(o["order_id"])][0] = min(d, day_of(ms))
        seen.add(o.get("log_type"))
    want = {}
    for d, seen in orders_.values():
        row = want.setdefault(d, [0] + [0] * len(steps))
        row[0] += 1
        for i, s in enumerate(steps):
            row[i + 1] += s in seen
    got = {r["day"]: [r["orders"]] + [r[f"{s}_orders"] for s in steps] for r in logs.order_funnel(spark, folder).collect()}
    assert got == want
