"""Queries against plain-Python versions of their semantics on the sf0.01
tables: lexicons, matching, masking, grading, titles, moderation routing,
JSON-lines ingest and keyed writes."""

import json
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from vigil.functions import titles
from vigil.plans import catalog, comments, devices, keyed, lexicons, screening


def table(folder, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def cols(folder, name):
    con = duckdb.connect()
    return [d[0] for d in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()]


def records(folder, name):
    names = cols(folder, name)
    return [dict(zip(names, r)) for r in table(folder, name)]


def word_lines(folder, list_name):
    rows = [r for r in records(folder, "word_list_lines") if r["list_name"] == list_name]
    return [r["line"] for r in sorted(rows, key=lambda r: r["line_no"])], rows


def alternatives(folder):
    out = set()
    for line in word_lines(folder, "alternatives")[0]:
        t = line.strip()
        if not t or t.startswith("#"):
            continue
        out |= {p.strip() for p in t.split("|")} - {""}
    return out


def folded(folder):
    out = set()
    for line in word_lines(folder, "flat")[0]:
        t = line.strip()
        if len(t) > 1:
            out |= {t, t.lower()}
    return out


def graded(folder):
    _, rows = word_lines(folder, "graded")
    g = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        t = r["line"].strip()
        if not t or "," not in t:
            continue
        term, level = (x.strip() for x in t.split(",", 1))
        first = g[term][1] if term in g else r["line_no"]
        g[term] = (level, first)
    return g


def tiers(folder):
    sev = {x.strip() for x in word_lines(folder, "severe_keywords")[0]} - {""}
    abu = {x.strip() for x in word_lines(folder, "abusive_keywords")[0]} - {""}

    def tier(t):
        if any(k in t for k in sev):
            return "p0"
        if any(k in t for k in abu) or len(t) <= 3:
            return "p1"
        return "p2"
    return {t: tier(t) for t in alternatives(folder)}


def hits_of(text, terms):
    return sorted(t for t in terms if text and t in text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_lexicons(spark, folder):
    assert {r[0] for r in lexicons.lexicon_alternatives(spark, folder).collect()} == alternatives(folder)
    assert {r[0] for r in lexicons.lexicon_folded(spark, folder).collect()} == folded(folder)
    want = {t: (lv, "P0" if lv == "P0" else "P1" if lv == "P1" else "P2", first)
            for t, (lv, first) in graded(folder).items()}
    got = {r["term"]: (r["level"], r["tier"], r["first_line"]) for r in lexicons.lexicon_graded(spark, folder).collect()}
    assert got == want
    assert {r["term"]: r["tier"] for r in lexicons.tier_terms(spark, folder).collect()} == tiers(folder)


def review_key(r):
    return (r["order_id"], str(r["created_time"])[:19], r["ai_review"])


def test_review_matching_masking_and_levels(spark, folder):
    terms, fterms, tmap = alternatives(folder), folded(folder), tiers(folder)
    want_hits, want_fold, want_mask, want_level = Counter(), Counter(), Counter(), Counter()
    for r in records(folder, "order_reviews"):
        text = r["ai_review"]
        h = hits_of(text, terms)
        want_hits[(text, tuple(h))] += 1
        want_fold[(text, tuple(hits_of(text.lower() if text else text, fterms)))] += 1
        m = text
        for t in sorted(h, key=lambda t: (-len(t), t)):
            m = m.replace(t, "***")
        want_mask[(text, m)] += 1
        c = [sum(1 for t in h if tmap.get(t, "p2") == k) for k in ("p0", "p1", "p2")]
        lvl = "CRITICAL" if c[0] else "HIGH" if c[1] >= 2 else "MEDIUM" if c[1] >= 1 or c[2] >= 3 else "LOW"
        want_level[(text, *c, lvl)] += 1
    got = Counter((r["ai_review"], tuple(r["hits"])) for r in screening.match_terms(spark, folder).collect())
    assert got == want_hits
    got = Counter((r["ai_review"], tuple(r["hits"])) for r in screening.match_terms_folded(spark, folder).collect())
    assert got == want_fold
    got = Counter((r["ai_review"], r["masked_review"]) for r in screening.mask_terms(spark, folder).collect())
    assert got == want_mask
    got = Counter((r["ai_review"], r["p0_count"], r["p1_count"], r["p2_count"], r["violation_level"])
                  for r in screening.violation_level(spark, folder).collect())
    assert got == want_level


def test_graded_matching(spark, folder):
    g = graded(folder)
    want = Counter()
    for r in records(folder, "order_reviews"):
        text = r["ai_review"]
        h = sorted((t for t in g if text and t in text), key=lambda t: g[t][1])
        flag = any(g[t][0] in ("P0", "P1") for t in h)
        want[(text, flag, ",".join(f"{t}({g[t][0]})" for t in h))] += 1
    got = Counter((r["ai_review"], r["flagged"], r["graded_hits"]) for r in screening.match_graded(spark, folder).collect())
    assert got == want


HAN = "一-龥"


def repair(t):
    if t is None or any(ord(c) > 0xFF for c in t):
        return t
    b = t.encode("latin-1")
    for codec in ("utf-8", "gbk", "gb2312"):
        try:
            return b.decode(codec)
        except UnicodeDecodeError:
            pass
    return t


def cut_before(text, first, last):
    """Two parts of a text, the second from its first character in a range on."""
    place = min((i for i, c in enumerate(text) if first <= c <= last), default=len(text))
    return text[:place], text[place:]


def split_strict(desc):
    if not (desc or "").strip():
        return "", "", "", desc
    full = repair(desc)
    brand, tail = cut_before(full, "丨", "丨")
    english, chinese = cut_before(tail[1:], "一", "龥")
    if brand and chinese and "\n" not in chinese[:-1]:
        return brand.strip(), english.strip(), chinese.strip(), full
    english, chinese = cut_before(full, "一", "龥")
    return "", english.strip() if chinese else full, chinese.strip(), full


def split_lenient(desc):
    brand, tail = cut_before((desc or "").strip(), "丨", "丨")
    english, chinese = cut_before(tail[1:].strip(), "一", "龥") if tail else cut_before(brand, "一", "鿿")
    return brand.strip() if tail else "", english.strip(), chinese.strip()


@pytest.mark.parametrize("title", ["😀 shoe 女士 T恤", "a丨😀 go 女士", "a丨b 女\n", "a丨b 女\nx", "a丨b\nc 女", "丨女", "a丨b", " \n女", "plain "])
def test_title_splits_of_odd_titles(spark, title):
    row = spark.createDataFrame([(title,)], "t string").select(
        titles.split_title(F.col("t")).alias("s"), titles.split_title_lenient(F.col("t")).alias("l")).first()
    assert tuple(row["s"]) == split_strict(title) and tuple(row["l"]) == split_lenient(title)


def test_titles(spark, folder):
    prods = {r["id"]: r["product_desc"] for r in records(folder, "products")}
    got = {r["id"]: r["repaired"] for r in catalog.repair_encoding(spark, folder).collect()}
    assert got == {i: repair(d) for i, d in prods.items()}
    got = {r["id"]: (r["brand"], r["english_name"], r["chinese_name"], r["full_text"])
           for r in catalog.split_title(spark, folder).collect()}
    assert got == {i: split_strict(d) for i, d in prods.items()}
    got = {r["id"]: tuple(r[1:]) for r in catalog.split_title_lenient(spark, folder).collect()}
    assert got == {i: split_lenient(d) for i, d in prods.items()}


def _pairs(pairs):
    d = {}
    for k, v in pairs:
        d[k] = v
    return d


def classify(value):
    try:
        obj = json.loads(value, object_pairs_hook=_pairs, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    c = obj.get("user_comment")
    if isinstance(c, str) or not c:
        return None, obj
    return "comment_not_text", None


def as_text(x):
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def test_comment_routing(spark, folder):
    terms = folded(folder)
    want_v, want_e = {}, {}
    for r in records(folder, "comment_topic"):
        if r["value"] is None:
            continue
        err, obj = classify(r["value"])
        if err:
            want_e[r["record_offset"]] = err
            continue
        c = obj.get("user_comment")
        h = hits_of(c.lower(), terms) if isinstance(c, str) and c else []
        want_v[r["record_offset"]] = (as_text(obj.get("order_id")), as_text(obj.get("user_id")),
                                      c if isinstance(c, str) else None, tuple(h))
    got = {r["record_offset"]: (r["order_id"], r["user_id"], r["user_comment"], tuple(r["sensitive_words"]))
           for r in comments.moderation_verdicts(spark, folder, clock_ms=0).collect()}
    assert got == want_v
    got = {r["record_offset"]: r["error"] for r in comments.dead_letters(spark, folder, clock_ms=0).collect()}
    assert got == want_e


DEVICE_KEYS = ["brand", "plat", "platv", "softv", "uname", "userkey", "datatype", "device", "ip", "net", "opa"]


def test_jsonl_ingest(spark, folder):
    want = {}
    for r in records(folder, "device_lines"):
        t = r["line"].strip()
        if not t or t.startswith("﻿"):
            continue
        try:
            obj = json.loads(t, object_pairs_hook=_pairs)
        except ValueError:
            continue
        if isinstance(obj, dict) and all(k in obj for k in DEVICE_KEYS):
            want[(r["path"], r["line_no"])] = tuple(as_text(obj[k]) for k in DEVICE_KEYS)
    got = {(r["path"], r["line_no"]): tuple(r[k] for k in DEVICE_KEYS) for r in devices.jsonl_ingest(spark, folder).collect()}
    assert got == want


def cell(x):
    if x is None:
        return "null"
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def test_keyed_upsert(spark, folder):
    state = {}
    for r in sorted(records(folder, "cell_writes"), key=lambda r: r["seq"]):
        if r["op"] != "put" or r["payload"] is None:
            continue
        try:
            obj = json.loads(r["payload"], object_pairs_hook=_pairs)
        except ValueError:
            continue
        if isinstance(obj, dict):
            for k, v in obj.items():
                state[(r["row_key"], k)] = cell(v)
    got = {(r["row_key"], r["column"]): r["value"] for r in keyed.keyed_upsert(spark, folder).collect()}
    assert got == state
