"""Lexicon loading, matching, masking, grading and title functions."""

import pytest
from pyspark.sql import functions as F

from vigil.functions.epoch import epoch_to_ms, ms_to_day_text
from vigil.functions.titles import repair_encoding, split_title, split_title_lenient
from vigil.operators import grading
from vigil.operators.matching import hits, hits_by_join
from vigil.functions.text import mask_all
from vigil.sources import lexicon as lx


def lines(spark, name, values):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(values)],
                                 "list_name string, line_no int, line string")


def col_set(df, c="term"):
    return {r[c] for r in df.collect()}


def test_flat_lexicon_strips_and_folds(spark):
    df = lines(spark, "flat", ["Ab\r", "x\r", "\r", "#c\r", "　Zq\t"])
    assert col_set(lx.lexicon_folded(df)) == {"Ab", "ab", "#c", "Zq", "zq"}


def test_alternatives_lexicon(spark):
    df = lines(spark, "alternatives", ["#c", "a| b|", "x", "", "  "])
    assert col_set(lx.lexicon_alternatives(df)) == {"a", "b", "x"}


def test_graded_lexicon_last_level_wins(spark):
    df = lines(spark, "graded", ["a,P0", "b", "c,p0", "a,P1", "d,P1,extra"])
    got = {r["term"]: (r["level"], r["tier"], r["first_line"]) for r in lx.lexicon_graded(df).collect()}
    assert got == {"a": ("P1", "P1", 1), "c": ("p0", "P2", 3), "d": ("P1,extra", "P2", 5)}


def test_tiers_from_keywords(spark):
    terms = spark.createDataFrame([("badly",), ("abc",), ("abcd",)], "term string")
    kw = spark.createDataFrame([("severe", "bad")], "kind string, keyword string")
    got = {r["term"]: r["tier"] for r in grading.tier_terms(terms, kw).collect()}
    assert got == {"badly": "p0", "abc": "p1", "abcd": "p2"}


@pytest.mark.parametrize("method", ["literal", "automaton"])
def test_matchers_find_nested_terms_once(spark, method):
    df = spark.createDataFrame([("xabcd ab",), ("aaa",), ("",), (None,), ("SPAM",)], "t string")
    terms = ["ab", "abc", "bcd", "a*", "Spam"]
    got = [r[0] for r in df.select(hits(F.col("t"), terms, method)).collect()]
    assert got == [["ab", "abc", "bcd"], [], [], [], []]


def test_join_matcher_agrees(spark):
    df = spark.createDataFrame([(1, "xabcd ab"), (2, "aaa"), (3, None), (4, "Spam spam")], "k int, t string")
    lex = spark.createDataFrame([(t,) for t in ["ab", "abc", "bcd", "a*", "Spam", "spam"]], "term string")
    got = {r["k"]: r["hits"] for r in hits_by_join(df, "t", lex, "k").collect()}
    assert got == {1: ["ab", "abc", "bcd"], 2: [], 3: [], 4: ["Spam", "spam"]}


def test_folded_matching_reports_lower_case(spark):
    df = spark.createDataFrame([("SPAM and Eggs",)], "t string")
    assert df.select(hits(F.lower("t"), ["spam", "Eggs"])).first()[0] == ["spam"]


def test_mask_longest_first(spark):
    df = spark.createDataFrame([("xabcd",), (None,)], "t string")
    got = [r[0] for r in df.select(mask_all(F.col("t"), F.array(F.lit("ab"), F.lit("abc")))).collect()]
    assert got == ["x***d", None]


def test_violation_levels(spark):
    df = spark.createDataFrame([(1, 0, 0), (0, 2, 0), (0, 1, 9), (0, 0, 3), (0, 0, 2)], "a int, b int, c int")
    got = [r[0] for r in df.select(grading.level_expr(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["CRITICAL", "HIGH", "MEDIUM", "MEDIUM", "LOW"]


def test_repair_encoding(spark):
    # Mojibake samples made up for the test: UTF-8 and GBK bytes shown as Latin-1.
    df = spark.createDataFrame([("Ã©",), ("ÖÐÎÄ",), ("女士",), ("Å®Ê¿",), ("plain",), (None,)], "t string")
    got = [r[0] for r in df.select(repair_encoding(F.col("t"))).collect()]
    assert got == ["é", "中文", "女士", "Ůʿ", "plain", None]


def test_split_title(spark):
    df = spark.createDataFrame([("acme丨Go Far 女士 T恤",), ("acme丨Go Far",), ("Only English",), ("  ",)], "t string")
    got = [tuple(r[0]) for r in df.select(split_title(F.col("t"))).collect()]
    assert got == [("acme", "Go Far", "女士 T恤", "acme丨Go Far 女士 T恤"), ("", "acme", "丨Go Far", "acme丨Go Far"),
                   ("", "Only English", "", "Only English"), ("", "", "", "  ")]


def test_split_title_lenient(spark):
    df = spark.createDataFrame([("acme丨Go Far 女士 T恤",), ("acme丨Go Far",), ("Go 女士",), (None,)], "t string")
    got = [tuple(r[0]) for r in df.select(split_title_lenient(F.col("t"))).collect()]
    assert got == [("acme", "Go Far", "女士 T恤"), ("acme", "Go Far", ""), ("", "Go", "女士"), ("", "", "")]


def test_epoch_units_and_days(spark):
    df = spark.createDataFrame([(1704067200,), (1704067200000,), (9999999999,), (10000000000,)], "v long")
    got = [r[0] for r in df.select(ms_to_day_text(epoch_to_ms(F.col("v")))).collect()]
    assert got == ["20240101", "20240101", "22861120", "19700426"]


def test_repair_agrees_with_python_codecs_on_invalid_utf8(spark):
    import pandas as pd

    from vigil.functions.titles import _repairer
    # Byte strings shown as Latin-1, made up for the test: a UTF-8 surrogate,
    # an overlong form, valid UTF-8, a code point above U+10FFFF, stray bytes.
    samples = ["\xed\xa0\x80", "\xc0\xaf", "\xe4\xb8\xad", "\xf4\x90\x80\x80", "a\xffb"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(repair_encoding(F.col("t"))).collect()]
    assert got == list(_repairer(("utf-8", "gbk", "gb2312"))(pd.Series(samples)))


def test_large_lexicon_travels_as_a_broadcast(spark):
    # Terms made up for the test: 25,000 numbered tokens plus two real ones.
    terms = [f"t{i:05d}x" for i in range(25_000)] + ["needle", "edl"]
    df = spark.createDataFrame([("a needle and t00042x",), ("none here",), (None,)], "t string")
    got = [r[0] for r in df.select(hits(F.col("t"), terms, "automaton", spark)).collect()]
    assert got == [["edl", "needle", "t00042x"], [], []]
