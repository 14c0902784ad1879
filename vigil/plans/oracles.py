"""Expected-result SQL of the queries whose result plain SQL can state, by query
name.  Each string is DuckDB SQL over the input tables registered as views
under their table names."""

from __future__ import annotations

from vigil.plans.keyed import KEYED_COUNT_SQL
from vigil.plans.lexicons import LEXICON_ALTERNATIVES_SQL, LEXICON_FOLDED_SQL
from vigil.plans.orders import (CAMEL_COLUMNS_SQL, HEAD_ROWS_SQL, NORMALIZE_ORDERS_SQL, ORDERS_SELF_JOIN_SQL,
                                TOP_VALUES_SQL)
from vigil.plans.relay import INCREMENTAL_SCAN_SQL, JDBC_SCAN_SQL
from vigil.plans.screening import VIOLATION_LEVEL_COUNTS_SQL

ORACLE_SQL = {
    "violation_level_counts": VIOLATION_LEVEL_COUNTS_SQL,
    "lexicon_alternatives": LEXICON_ALTERNATIVES_SQL,
    "lexicon_folded": LEXICON_FOLDED_SQL,
    "top_values": TOP_VALUES_SQL,
    "head_rows": HEAD_ROWS_SQL,
    "orders_self_join": ORDERS_SELF_JOIN_SQL,
    "camel_columns": CAMEL_COLUMNS_SQL,
    "normalize_orders": NORMALIZE_ORDERS_SQL,
    "keyed_count": KEYED_COUNT_SQL,
    "incremental_scan": INCREMENTAL_SCAN_SQL,
    "jdbc_scan": JDBC_SCAN_SQL,
}
