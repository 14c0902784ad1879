"""Relays of new table rows to a topic, and range reads of a table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.orders import change_records
from vigil.plans.orders import enrich_orders, order_lines
from vigil.session import new_run_dir
from vigil.sinks.topics import Topic, publish, read_topic
from vigil.sources.ranges import CursorStore, incremental_scan as scan, ranged_read

ENHANCED_MESSAGE_FIELDS = [
    "id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name", "brand",
    "english_name", "chinese_name", "ai_review", "has_sensitive_content", "sensitive_words",
    "violation_handled", "ds", "created_time"]


def incremental_scan(spark: SparkSession, folder: str, cursor: int = 0) -> DataFrame:
    """Order lines above a cursor, each with the new cursor."""
    rows, new_cursor = scan(order_lines(spark, folder), "line_id", cursor)
    return rows.select("line_id", "order_id", "user_id", "product_id", "sale_num", "total_amount", "ds", "ts",
                       F.lit(new_cursor).cast("long").alias("new_cursor"))


def published_keys(spark: SparkSession, topic: Topic) -> DataFrame | None:
    """The keys a topic holds; None before its first message."""
    try:
        return read_topic(spark, topic).select("key").distinct()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def relay_once(table: DataFrame, id_col: str, topic: Topic, cursors: CursorStore,
               columns: list[str] | None = None) -> tuple[int, int]:
    """One poll: publish rows above the saved cursor as change messages,
    then save the new cursor.  A failed publish leaves the cursor unchanged.
    Returns the old and new cursor.

    Before publishing, the poll saves how far it will go.  If it is cut off
    before the cursor is saved, the next one finds that mark, asks the topic
    which of those rows arrived, and publishes only the others."""
    start, plans = cursors.load(), CursorStore(cursors.spark, f"{cursors.folder}_planned", cursors.start)
    planned = plans.load()
    if planned > start:
        rows, hi = table.where(F.col(id_col).between(start + 1, planned)), planned
    else:
        rows, hi = scan(table, id_col, start)
        if hi == start:
            return start, start
        plans.save(hi)
    msgs = change_records(rows, id_col, columns)
    if planned > start and (arrived := published_keys(table.sparkSession, topic)) is not None:
        msgs = msgs.join(arrived, "key", "left_anti")
    publish(msgs.select("key", "value"), topic)
    cursors.save(hi)
    return start, hi


def keep_relaying(read: Callable[[], DataFrame], id_col: str, topic: Topic, cursors: CursorStore, stopped: Event,
                  interval_s: float = 3.0, columns: list[str] | None = None) -> None:
    """Poll a growing table until ``stopped`` is set, always once before that.

    ``read`` gives the table as it is now.  A poll that fails is reported, and the next one tries again."""
    while True:
        try:
            relay_once(read(), id_col, topic, cursors, columns)
        except Exception:
            logging.getLogger(__name__).exception("A poll failed and will be repeated")
        if stopped.wait(interval_s):
            return


def _read_messages(spark: SparkSession, topic: Topic, id_col: str) -> DataFrame:
    msgs = read_topic(spark, topic)
    return msgs.select(F.col("key").cast("long").alias(id_col), "key", "value")


def table_relay(spark: SparkSession, folder: str) -> DataFrame:
    """One relay run of the order lines from a fresh cursor."""
    run = new_run_dir(spark, "table_relay")
    topic = Topic("order_lines_changes", folder=f"{run}/topics")
    relay_once(order_lines(spark, folder), "line_id", topic, CursorStore(spark, f"{run}/cursor"))
    return _read_messages(spark, topic, "line_id")


def enhanced_table(spark: SparkSession, folder: str) -> DataFrame:
    """The enhanced orders as stored: id from line_id, unhandled, insert time."""
    e = enrich_orders(spark, folder)
    return e.select(F.col("line_id").alias("id"), *[c for c in e.columns if c != "line_id"],
                    F.lit(False).alias("violation_handled"), F.current_timestamp().alias("created_time"))


def enriched_order_relay(spark: SparkSession, folder: str) -> DataFrame:
    """One relay run of the stored enhanced orders as 16-field messages."""
    run = new_run_dir(spark, "enriched_order_relay")
    stored = f"{run}/enhanced"
    enhanced_table(spark, folder).write.parquet(stored)
    topic = Topic("enhanced_order_changes", folder=f"{run}/topics")
    relay_once(spark.read.parquet(stored), "id", topic, CursorStore(spark, f"{run}/cursor"),
               ENHANCED_MESSAGE_FIELDS)
    return _read_messages(spark, topic, "id")


def jdbc_scan(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """The order-line columns of a query, read in parallel id ranges."""
    cols = ["line_id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name", "ds"]
    return ranged_read(order_lines(spark, folder).select(*cols), "line_id", partitions)


# Order lines above cursor 0 with the new cursor, in DuckDB SQL.
INCREMENTAL_SCAN_SQL = """
SELECT line_id, order_id, user_id, product_id, sale_num, total_amount, ds, ts,
       max(line_id) OVER () AS new_cursor
FROM order_lines WHERE line_id > 0
"""

# The order-line columns read by the ranged scan, in DuckDB SQL.
JDBC_SCAN_SQL = """
SELECT line_id, order_id, user_id, user_name, product_id, total_amount, product_name, ds FROM order_lines
"""
