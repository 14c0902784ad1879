"""Lexicons of any size give the same hits, tiers and levels."""

import pytest
from hypothesis import given, strategies as st

from helpers import rows_of
from vigil.operators import matching
from vigil.operators.packed import PackedTerms
from vigil.plans import comments, lexicons, orders, screening

SHORT = st.text("ab😀é的", max_size=4)


@given(st.sets(SHORT, max_size=20), st.lists(st.none() | st.text("ab😀é的", max_size=30), max_size=8))
def test_packed_terms_are_plain_containment(terms, texts):
    terms = sorted(terms)
    packed = PackedTerms(terms)
    assert packed.find(texts) == [[t for t in terms if text and t in text] for text in texts]
    values = [*terms, "none"]
    assert packed.places(values).tolist() == [*range(len(terms)), -1]


@pytest.mark.parametrize("query", [
    screening.match_terms, screening.match_terms_folded, screening.match_by_tier, screening.match_graded, screening.mask_terms,
    screening.violation_level, screening.detector_recall_audit, lexicons.tier_terms, orders.enrich_orders, orders.violation_frame,
    comments.blacklist_rows], ids=lambda q: q.__name__)
def test_large_lexicons_change_no_result(spark, sf0001, monkeypatch, query):
    def result():
        found = query(spark, sf0001)
        return rows_of(found.drop("detected_time"))

    small = result()
    monkeypatch.setattr(matching, "LITERAL_MAX_TERMS", 0)
    monkeypatch.setattr(matching, "AUTOMATON_MAX_TERMS", 0)
    for module in matching, __import__("vigil.operators.grading", fromlist=["grading"]):
        monkeypatch.setattr(module, "MAP_MAX_TERMS", 0)
    assert small and result() == small
