"""Detection and keys of the personal data surrogates.  All people, numbers and addresses are made up or documented examples."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from vigil.llm import language_id, surrogates


@pytest.mark.parametrize("text, kind, secret", [
    ("pay to DE89 3704 0044 0532 0130 00.", "iban", "3704 0044 0532 0130"),
    ("pay to GB82WEST12345698765432", "iban", "WEST1234"),
    ("number 078-05-1120, please", "ssn", "078-05-1120"),
    ("host 2001:db8:0:0:8a2e:370:7334:1 answers", "ipv6", "8a2e:370:7334"),
    ("host fe80::1ff:fe23:4567:890a answers", "ipv6", "4567:890a"),
    ("Tel. 030 1234567", "phone", "1234567"),
    ("write to jörg@köln.example", "email", "jörg@köln"),
])
def test_found_kinds(text, kind, secret):
    new, [(found, start, end)] = surrogates.replace_entities(text, b"key")
    assert found == kind and secret not in new and len(new) == len(text)
    assert re.sub(r"\w", "x", new) == re.sub(r"\w", "x", text) and new[:start] + new[end:] == text[:start] + text[end:]
    assert kind != "iban" or surrogates.valid_iban(new[start:end])
    assert kind != "ipv6" or surrogates.valid_ipv6(new[start:end])


@pytest.mark.parametrize("text", ["at 12:34:56, std::ab::cd", "pay to DE89 3702 0044 0532 0130 00", "part 000-12-3456", "phone 12 or 13", "a:b:c:d"])
def test_left_alone(text):
    assert surrogates.replace_entities(text, b"key") == (text, [])


def test_joined_and_accented_names():
    new, found = surrogates.replace_entities("Dr Smith-Jones met Herr Müller and Dr O'Neil. Jones, Neil and Müller left.", b"key")
    double, mueller, neil, *later = [new[a:b] for _, a, b in found]
    assert later == [double.split("-")[1], neil[2:], mueller]
    assert not re.search("Smith|Jones|Neil|M.ller|ü", new)


def test_key_comes_from_the_session(spark):
    assert surrogates.secret_key(spark) != surrogates.secret_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "mine")
    try:
        assert surrogates.secret_key(spark) == "mine"
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


def test_executors_do_not_need_the_package(tmp_path):
    """The function works in a process that cannot import it."""
    text = "Mrs Anna Smith, 10.20.30.40"
    (tmp_path / "function").write_bytes(cloudpickle.dumps(surrogates.replace_entities))
    code = ("import pickle, sys; sys.modules['vigil'] = None; "
            f"print(pickle.load(open('function', 'rb'))({text!r}, b'key')[0])")
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, check=True)
    assert done.stdout.strip() == surrogates.replace_entities(text, b"key")[0]


def test_clashing_and_odd_rows(spark):
    rows = [(1, "a@b.example", "x", "y", 5), (1, "a@b.example", "x", "y", 5), (2, None, None, None, None), (3, "", "x", "y", 5)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, _replaced string, _language string, entities int")
    done = surrogates.replace_personal_data(texts, "key")
    assert sorted(done.columns) == sorted(texts.columns)
    assert sorted(done.select("doc_id", "_replaced", "_language").collect(), key=str) == sorted(
        texts.select("doc_id", "_replaced", "_language").collect(), key=str)
    assert surrogates.replace_personal_data(texts.limit(0), "key").count() == 0
    named = language_id.identify_language(texts, language_id.learn_profiles(texts.selectExpr("doc_id", "text", "'en' AS lang")))
    assert {r["_language"] for r in named.collect()} == {"y", None}
