"""Facts known at the time of a row, against a plain loop."""

import random

import pytest

from vigil.operators.asof import known_before
from vigil.plans import comments, orders


def plain(rows, facts):
    out = []
    for number, key, time in rows:
        own = [f for f in facts if key is not None and f[0] == key and f[1] <= time]
        if own:
            last = max(own, key=lambda f: (f[1], f[2]))
            out.append((number, min(f[1] for f in own), last[1], last[3]))
    return sorted(out)


@pytest.mark.parametrize("slot", [1, 7, 1000])
def test_latest_fact_of_a_busy_key(spark, slot):
    rng = random.Random(slot)

    def key():
        return rng.choice(["busy"] * 4 + ["a", "b", "B", None])

    facts = [(key(), rng.randrange(20, 90), i, f"w{i}") for i in range(60)]
    rows = [(i, key(), rng.randrange(100)) for i in range(200)]
    got = known_before(spark.createDataFrame(rows, "n long, k string, t long"), spark.createDataFrame(facts, "k string, t long, tie long, w string"),
                       "k", "t", "tie", slot)
    assert sorted((r["n"], r["first"], r["last"]["t"], r["last"]["w"]) for r in got.collect()) == plain(rows, facts)


def test_blacklisted_orders(spark, sf0001):
    blocks = [(r["user_id"], r["ts"], r["record_offset"], r["sensitive_words"]) for r in comments.blacklist_rows(spark, sf0001).collect()
              if r["user_id"] and r["ts"]]
    lines = [(r["line_id"], r["user_id"], r["ts"]) for r in orders.order_lines(spark, sf0001).select("line_id", "user_id", "ts").collect()]
    got = comments.blacklisted_orders(spark, sf0001).collect()
    assert sorted((r["line_id"], r["first_blocked_ts"], r["last_blocked_ts"], r["sensitive_words"]) for r in got) == plain(lines, blocks) != []
