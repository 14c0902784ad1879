"""The jobs by name, for the command line."""

from __future__ import annotations

from vigil.plans import (catalog, comments, devices, keyed, lexicons, loads, logs, orders, relay, responses,
                         screening, streams)

_MODULES = [lexicons, screening, comments, orders, catalog, logs, keyed, devices, responses, relay, loads, streams]
_HELPERS = {"reviews", "with_batch_hits", "plant_terms", "graded_text", "tier_counts", "order_lines",
            "enhanced_orders", "violation_frame", "worked_queue", "scored_comments", "parsed_logs", "store",
            "products", "device_lines", "render_reviews", "relay_once", "enhanced_table", "region_metrics",
            "word_list_changes"}


def catalogue() -> dict:
    """Every job taking ``(spark, folder)``, by name."""
    out = {}
    for m in _MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or name in _HELPERS or not callable(fn) or getattr(fn, "__module__", "") != m.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                out[name] = fn
    return out
