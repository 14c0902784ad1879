"""Regrading reviews when a text file of terms replaces the word list."""

import pytest

from test_bruteforce import records
from vigil.plans import lexicons, screening
from vigil.sources.lexicon import text_file_lines


def level(hits, tiers):
    p0, p1, p2 = [sum(tiers[t] == tier for t in hits) for tier in ("p0", "p1", "p2")]
    return None if not hits else "CRITICAL" if p0 else "HIGH" if p1 >= 2 else "MEDIUM" if p1 or p2 >= 3 else "LOW"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_changed_levels(spark, data_dir, tmp_path, size):
    folder = f"{data_dir}/{size}"
    old = {r["term"] for r in lexicons.lexicon_alternatives(spark, folder).collect()}
    new = set(sorted(old)[::2]) | {"good", "bad", "的", "很好", "a"}
    path = tmp_path / "new.txt"
    path.write_bytes(("﻿# comment\r\n" + "\r".join(sorted(new)[:9]) + "\n\n" + " | ".join(sorted(new)[9:])).encode())
    keywords = {k: [r["line"].strip() for r in records(folder, "word_list_lines") if r["list_name"] == k and r["line"] and r["line"].strip()]
                for k in ("severe_keywords", "abusive_keywords")}
    tiers = {t: "p0" if any(k in t for k in keywords["severe_keywords"])
             else "p1" if any(k in t for k in keywords["abusive_keywords"]) or len(t) <= 3 else "p2" for t in old | new}
    want = []
    for r in records(folder, "order_reviews"):
        hits = {t for t in old | new if r["ai_review"] and t in r["ai_review"]}
        before, after = level(hits & old, tiers), level(hits & new, tiers)
        if before != after:
            want.append((r["order_id"], r["ai_review"], before, after, sorted(hits - old), sorted(hits - new)))
    got = [(r["order_id"], r["ai_review"], r["old_level"], r["new_level"], r["added_words"], r["removed_words"])
           for r in screening.word_list_changes(spark, folder, str(path)).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_equal_lists_change_nothing(spark, sf0001, tmp_path):
    path = tmp_path / "same.txt"
    path.write_text("\n".join(r["term"] for r in lexicons.lexicon_alternatives(spark, sf0001).collect()), encoding="utf-8")
    assert screening.word_list_changes(spark, sf0001, str(path)).count() == 0
    path.write_text("")  # then every hit goes
    assert {r["new_level"] for r in screening.word_list_changes(spark, sf0001, str(path)).collect()} == {None}


def test_line_ends(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_bytes("﻿a,P0\rb\r\n\nç ".encode())
    assert [tuple(r) for r in text_file_lines(spark, str(path), "x").orderBy("line_no").collect()] == [
        ("x", 1, "a,P0"), ("x", 2, "b"), ("x", 3, ""), ("x", 4, "ç ")]
