"""Queries against their expected-result SQL run in DuckDB on the same tables."""

import pytest

from helpers import duck_rows, rows_of
from vigil.plans import keyed, lexicons, orders, relay, screening
from vigil.plans.oracles import ORACLE_SQL

TABLES = ["documents", "word_list_lines", "order_lines", "app_users", "cell_writes"]
QUERIES = {
    "violation_level_counts": screening.violation_level_counts,
    "lexicon_alternatives": lexicons.lexicon_alternatives,
    "lexicon_folded": lexicons.lexicon_folded,
    "top_values": orders.top_values,
    "head_rows": orders.head_rows,
    "orders_self_join": orders.orders_self_join,
    "camel_columns": orders.camel_columns,
    "normalize_orders": orders.normalize_orders,
    "keyed_count": keyed.keyed_count,
    "incremental_scan": relay.incremental_scan,
    "jdbc_scan": relay.jdbc_scan,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf001, name):
    got = rows_of(QUERIES[name](spark, sf001))
    want = duck_rows(sf001, ORACLE_SQL[name], TABLES)
    assert got == want


def test_flagship_counts_at_smallest_scale(spark, sf0001):
    got = dict(rows_of(screening.violation_level_counts(spark, sf0001)))
    assert got == {"CRITICAL": 3, "HIGH": 2, "MEDIUM": 81, "LOW": 55}
