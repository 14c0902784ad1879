"""Tables and stores that last from run to run."""

import json
import random

import pytest

from vigil.operators import keyed
from vigil.session import allow_duplicate_json_keys, new_run_dir
from vigil.sinks.stored import StoredTable


def test_runs_are_added_once_and_lost_parts_are_not_read(spark, monkeypatch):
    folder = new_run_dir(spark, "test_stored")
    table = StoredTable(spark, folder, "a long, b string")
    assert table.read().count() == 0 and table.parts() == []
    one, two = (spark.createDataFrame([(n, str(n))], "a long, b string") for n in (1, 2))
    assert table.write(one, "one") and not table.write(two, "one")
    monkeypatch.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(OSError("stopped")) if len(a[0]) else type(spark).createDataFrame(spark, *a))
    with pytest.raises(OSError):  # the rows are written, the commit is not
        table.write(two, "two")
    monkeypatch.undo()
    assert [r["a"] for r in table.read().collect()] == [1]
    assert table.write(two, "two") and {r["a"] for r in StoredTable(spark, folder, "a long, b string").read().collect()} == {1, 2}
    assert table.write(one, "three", replace=True) and [r["a"] for r in table.read().collect()] == [1] and table.holds("two")


def test_numbers_keep_their_digits_everywhere(spark):
    payload = r'{"a":{"p":1.50,"q":1e2,"s":"2.50 \" 3.0"},"b":[2.50,-0.0],"c":7.10,"d":"8.10","e":null,"f":true,"g":"x\\","h":"1\\\"2.0"}'
    allow_duplicate_json_keys(spark)
    df = spark.createDataFrame([("k", 1, "put", payload)], "row_key string, seq long, op string, payload string")
    got = {r["column"]: r["value"] for r in keyed.upsert(df).collect()}
    assert got == {"a": r'{"p":1.50,"q":1e2,"s":"2.50 \" 3.0"}', "b": "[2.50,-0.0]", "c": "7.10", "d": "8.10", "e": "null", "f": "true",
                   "g": "x\\", "h": '1\\"2.0'}


@pytest.mark.parametrize("batches", [1, 5])
def test_store_equals_a_replay_of_all_writes(spark, batches):
    rng = random.Random(batches)
    allow_duplicate_json_keys(spark)
    writes = []
    for seq in range(200):
        op = rng.choice(["put"] * 6 + ["delete", "touch"])
        cells = {rng.choice("abc"): rng.randrange(9) for _ in range(rng.randrange(3))}
        writes.append((f"k{rng.randrange(8) if rng.random() < .6 else 0}", seq, op, (json.dumps(cells) if rng.random() < .9 else "{bad") if op == "put" else None))
    expected = {}
    for key, _, op, payload in writes:
        if op == "delete":
            expected = {c: v for c, v in expected.items() if c[0] != key}
        elif op == "put" and payload != "{bad":
            expected |= {(key, c): str(v) for c, v in json.loads(payload).items()}
    folder, size = new_run_dir(spark, "test_store"), 200 // batches
    for i in range(batches):
        part = writes[i * size:(i + 1) * size]
        df = spark.createDataFrame(part + part[:9], "row_key string, seq long, op string, payload string")
        assert keyed.KeyedStore(spark, folder, merge_after=2).apply(df, str(i))
    store = keyed.KeyedStore(spark, folder, merge_after=2)
    assert not store.apply(df, str(batches - 1))
    assert {(r["row_key"], r["column"]): r["value"] for r in store.read().collect()} == expected
    assert len(store.table.parts()) <= 3
