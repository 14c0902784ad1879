"""Load jobs: order, log, device and enhanced-order tables, CSV backups and
topic publishing."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import orders as ops
from vigil.operators import violations as vio
from vigil.operators.logs import log_envelope as envelopes, parse_logs
from vigil.plans.common import graded_entries, tier_map
from vigil.plans.orders import enhanced_orders, enrich_orders as enriched, order_lines
from vigil.plans.screening import graded_text
from vigil.session import allow_duplicate_json_keys, new_run_dir
from vigil.sinks import files, tables
from vigil.sinks.topics import Topic, json_messages, publish, read_topic
from vigil.sources import jsonl
from vigil.functions.titles import split_title_lenient
from vigil.tables import read_table

# Column widths of the enhanced-order table.
ENHANCED_WIDTHS = {"product_name": 500, "brand": 100, "english_name": 200, "chinese_name": 300,
                   "ai_review": 1000, "sensitive_words": 500}
GRADED_WIDTHS = {**ENHANCED_WIDTHS, "user_name": 200}
# Moderation columns of the enhanced-order table: (type, default).
MODERATION_COLUMNS = {"has_sensitive_content": ("INT", "0"), "sensitive_words": ("STRING", None),
                      "violation_handled": ("BOOLEAN", "false")}
ENHANCED_COLUMNS = ["line_id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name",
                    "brand", "english_name", "chinese_name", "ai_review", "has_sensitive_content",
                    "sensitive_words", "ds"]
CSV_COLUMNS = ["line_id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name", "ds"]


def _table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _create_like(spark: SparkSession, df: DataFrame, prefix: str, location: str,
                 defaults: dict[str, str] | None = None) -> str:
    name = _table(prefix)
    tables.create_table(spark, name, df.schema, location, defaults)
    return name


def table_append(spark: SparkSession, folder: str, jdbc_url: str | None = None, jdbc_table: str = "orders",
                 jdbc_properties: dict[str, str] | None = None, batch_size: int = 1000) -> DataFrame:
    """Normalized order lines appended to an empty order table.

    By default the table is a Parquet catalog table, whose append commits as
    one job; with ``jdbc_url`` the rows go to a database table in statements
    of ``batch_size`` rows and are read back from it."""
    rows = ops.normalize_orders(order_lines(spark, folder))
    if jdbc_url:
        tables.jdbc_append(rows, jdbc_url, jdbc_table, jdbc_properties, batch_size)
        stored = spark.read.jdbc(jdbc_url, jdbc_table, properties=dict(jdbc_properties or {}))
        return stored.select("line_id", "order_id", "user_id", "product_id", "sale_num", "sale_amount",
                             "total_amount", "product_name", "is_online_sales", "recommendations_product_ids",
                             "ds", "ts")
    run = new_run_dir(spark, "table_append")
    t = _create_like(spark, rows, "orders", f"{run}/orders")
    tables.append(rows, t)
    return spark.table(t).select("line_id", "order_id", "user_id", "product_id", "sale_num", "sale_amount",
                                 "total_amount", "product_name", "is_online_sales",
                                 "recommendations_product_ids", "ds", "ts")


def checked_append(spark: SparkSession, folder: str) -> DataFrame:
    """Log envelopes appended after checking the log table's columns."""
    allow_duplicate_json_keys(spark)
    run = new_run_dir(spark, "checked_append")
    rows = envelopes(parse_logs(read_table(spark, folder, "log_topic")))
    t = _create_like(spark, rows, "logs", f"{run}/logs")
    tables.checked_append(rows, t, ["log_id", "log"])
    return spark.table(t)


def tolerant_append(spark: SparkSession, folder: str) -> DataFrame:
    """Enhanced orders cut to column widths; rejected rows set aside."""
    run = new_run_dir(spark, "tolerant_append")
    rows = enriched(spark, folder).select(*ENHANCED_COLUMNS)
    t = _create_like(spark, rows, "enhanced", f"{run}/enhanced")
    tables.tolerant_append(rows, t, ENHANCED_WIDTHS, ["line_id", "order_id"], f"{run}/rejected")
    return spark.table(t)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines written as a CSV backup and read back."""
    run = new_run_dir(spark, "csv_export")
    rows = order_lines(spark, folder).select(*CSV_COLUMNS)
    files.write_csv(rows, f"{run}/backup")
    return files.read_csv(spark.read, f"{run}/backup")


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """An existing order table given the moderation columns it lacks."""
    run = new_run_dir(spark, "ensure_table")
    base = order_lines(spark, folder).select("line_id", "order_id", "user_id", "product_id", "total_amount",
                                             "product_name", "ds")
    t = _create_like(spark, base, "enhanced", f"{run}/enhanced")
    tables.append(base, t)
    tables.ensure_table(spark, t, f"{run}/enhanced", base.schema, MODERATION_COLUMNS)
    tables.ensure_table(spark, t, f"{run}/enhanced", base.schema, MODERATION_COLUMNS)
    return spark.table(t)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines published as JSON messages, read back from the topic."""
    run = new_run_dir(spark, "topic_publish")
    topic = Topic("order_lines_json", folder=f"{run}/topics")
    publish(json_messages(order_lines(spark, folder)), topic)
    msgs = read_topic(spark, topic)
    return msgs.select(F.get_json_object("value", "$.line_id").cast("long").alias("line_id"), "value")


def day_partitioned_sink(spark: SparkSession, folder: str, field: str = "ts") -> DataFrame:
    """Comment values written under day folders of their epoch field."""
    run = new_run_dir(spark, "day_partitioned_sink")
    allow_duplicate_json_keys(spark)
    files.route_by_day(read_table(spark, folder, "comment_topic"), field).write.parquet(f"{run}/routed")
    routed = spark.read.parquet(f"{run}/routed")
    files.write_day_partitioned(routed, f"{run}/days")
    return routed


def order_log_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows to the order table, log envelopes to the log table, and
    every readable log published as JSON; returns the order rows written."""
    allow_duplicate_json_keys(spark)
    run = new_run_dir(spark, "order_log_load_job")
    rows = ops.normalize_orders(order_lines(spark, folder))
    orders_t = _create_like(spark, rows, "orders", f"{run}/orders")
    logs = read_table(spark, folder, "log_topic").where(F.col("value").isNotNull())
    env = envelopes(parse_logs(logs))
    logs_t = _create_like(spark, env, "logs", f"{run}/logs")
    if not rows.isEmpty():
        tables.append(rows, orders_t)
    sent = {"published": 0, "failed": 0}
    if not env.isEmpty():
        tables.append(env, logs_t)
        sent = publish(env.select(F.col("log").alias("value")), Topic("behaviour_logs", folder=f"{run}/topics"))
    seen = logs.count()
    report = [(sent["published"], sent["failed"] + seen - sent["published"])]
    spark.createDataFrame(report, "published bigint, failed bigint").write.parquet(f"{run}/publish_report")
    return spark.table(orders_t)


def device_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Device lines loaded into a device table after a column check."""
    allow_duplicate_json_keys(spark)
    run = new_run_dir(spark, "device_ingest_job")
    lines = read_table(spark, folder, "device_lines")
    rows = jsonl.ingest(lines)
    t = _create_like(spark, rows, "devices", f"{run}/devices")
    start = time.perf_counter()
    tables.checked_append(rows, t, rows.columns)
    jsonl.ingest_report(spark, lines, duration_s=time.perf_counter() - start).write.mode("append").parquet(f"{run}/report")
    return spark.table(t)


def enrich_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch enrichment job; returns the violation table after the
    queue is worked once."""
    run = new_run_dir(spark, "enrich_orders_job")
    tiers = tier_map(spark, folder)
    enhanced = enhanced_orders(spark, folder, sorted(tiers))
    stored = f"{run}/enhanced_rows"
    enhanced.write.parquet(stored)
    enhanced = spark.read.parquet(stored)
    rows = enhanced.select(*ENHANCED_COLUMNS)
    t = _create_like(spark, rows.drop("has_sensitive_content", "sensitive_words"), "enhanced", f"{run}/enhanced")
    tables.ensure_columns(spark, t, MODERATION_COLUMNS)
    tables.append(rows, t)
    files.write_csv(rows.drop("line_id"), f"{run}/backup")
    v1 = tables.append_with_ids(vio.violation_records(enhanced, tiers), "violations", f"{run}/violations/v1")
    spark.table(v1).write.parquet(f"{run}/violations/v1_snapshot")
    marked = vio.mark_handled(spark.read.parquet(f"{run}/violations/v1_snapshot"))
    marked.write.parquet(f"{run}/violations/v2")
    vio.moderation_summary(spark.table(t)).write.parquet(f"{run}/summary")
    return spark.read.parquet(f"{run}/violations/v2").select(
        "line_id", "user_id", "order_id", "sensitive_words", "review_content", "violation_level",
        "p0_count", "p1_count", "p2_count", "handled")


def graded_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The graded enrichment variant, written with column widths and a CSV
    backup; returns the rows as computed, before the widths are applied."""
    run = new_run_dir(spark, "graded_enrichment_job")
    lines = order_lines(spark, folder)
    names = ops.lookup_user_name(lines)
    text, flag = graded_text(F.col("ai_review"), graded_entries(spark, folder), spark)
    base = lines.select("line_id", "order_id", "user_id", "product_id", "total_amount", "product_name", "ds")
    df = base.join(names, "user_id", "left").join(ops.latest_review(read_table(spark, folder, "order_reviews")),
                                                 "order_id", "left")
    title = split_title_lenient(F.col("product_name"))
    blank = F.col("ai_review").isNull() | (F.col("ai_review") == "")
    rows = df.select(
        "line_id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name",
        title["brand"].alias("brand"), title["english_name"].alias("english_name"),
        title["chinese_name"].alias("chinese_name"), "ai_review",
        F.when(blank, F.lit(0)).when(flag, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("has_sensitive_content"),
        F.when(blank, F.lit("")).otherwise(F.coalesce(text, F.lit(""))).alias("sensitive_words"), "ds")
    rows.write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    t = _create_like(spark, rows, "graded", f"{run}/graded")
    tables.tolerant_append(rows, t, GRADED_WIDTHS, ["line_id"], f"{run}/rejected")
    files.write_csv(spark.table(t).drop("line_id"), f"{run}/backup")
    return rows
