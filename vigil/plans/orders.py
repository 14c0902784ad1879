"""Jobs over order lines: coercion, assembly, enrichment, previews and the
violation queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.text import camel_case
from vigil.operators import orders as ops
from vigil.operators import violations as vio
from vigil.operators.matching import hits
from vigil.plans.common import batch_terms, tier_map
from vigil.session import new_run_dir
from vigil.tables import read_table

LINES = "order_lines"


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines coerced for a relational table."""
    return ops.normalize_orders(order_lines(spark, folder))


def assemble_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines rebuilt from their sales, the catalogue and the users."""
    sales = order_lines(spark, folder).select("line_id", "order_id", "product_id", "user_id", "sale_num", "ts")
    return ops.assemble_orders(sales, read_table(spark, folder, "products"),
                               read_table(spark, folder, "app_users"))


def enhanced_orders(spark: SparkSession, folder: str, terms: list[str] | None = None) -> DataFrame:
    """The enhanced orders with the review hits kept in ``hits``."""
    terms = terms if terms is not None else batch_terms(spark, folder)
    return ops.enrich_orders(order_lines(spark, folder), read_table(spark, folder, "order_reviews"),
                             lambda c: hits(c, terms, spark=spark))


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with title parts, the latest review, its hits, a flag and a masked copy."""
    return enhanced_orders(spark, folder).drop("hits")


def violation_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Violation records of the enhanced orders, not yet written."""
    tiers = tier_map(spark, folder)
    return vio.violation_records(enhanced_orders(spark, folder, sorted(tiers)), tiers)


VIOLATION_COLUMNS = ["line_id", "user_id", "order_id", "sensitive_words", "review_content", "violation_level",
                     "p0_count", "p1_count", "p2_count", "handled"]


def violation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Violation records appended to a violation table, each with a new id
    and its insert time; returns the appended records."""
    from vigil.sinks.tables import append_with_ids
    run = new_run_dir(spark, "violation_records")
    table = append_with_ids(violation_frame(spark, folder), "violations", f"{run}/violations")
    return spark.table(table).select(*VIOLATION_COLUMNS)


def worked_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Violation records written as a snapshot, marked once and written as
    the next snapshot.  Reading the first snapshot back means the enrichment
    runs once even though marking reads the records twice."""
    run = new_run_dir(spark, "violation_queue")
    violation_frame(spark, folder).withColumn("created_time", F.current_timestamp()) \
        .write.parquet(f"{run}/violations/v1")
    vio.mark_handled(spark.read.parquet(f"{run}/violations/v1")).write.parquet(f"{run}/violations/v2")
    return spark.read.parquet(f"{run}/violations/v2")


def mark_handled(spark: SparkSession, folder: str) -> DataFrame:
    """The violation table after pending users' records are marked handled."""
    return worked_queue(spark, folder).select("line_id", "user_id", "violation_level", "handled")


def pending_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Unhandled CRITICAL, HIGH and MEDIUM violation records, newest first."""
    v = violation_frame(spark, folder).withColumn("created_time", F.current_timestamp())
    return vio.pending_violations(v)


def moderation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, sensitive count and sensitive percentage of the enhanced orders."""
    return vio.moderation_summary(enrich_orders(spark, folder))


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as keyed change messages with every column as text."""
    return ops.change_records(order_lines(spark, folder), "line_id")


def lookup_user_name(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per user, or empty text."""
    return ops.lookup_user_name(order_lines(spark, folder))


def orders_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines left-joined to themselves on user_id for a user name."""
    return ops.orders_self_join(order_lines(spark, folder))


def top_values(spark: SparkSession, folder: str, column: str = "ds", k: int = 5) -> DataFrame:
    """The k most frequent non-null values of a column, ties by value."""
    counts = (order_lines(spark, folder).where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("count")))
    top = counts.orderBy(F.desc("count"), "value").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "value")).cast("int")
    return top.select("value", "count", rank.alias("rank"))


def head_rows(spark: SparkSession, folder: str, n: int = 20, key: str = "line_id") -> DataFrame:
    """A preview of n order lines in key order."""
    cols = ["line_id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name", "ds"]
    return order_lines(spark, folder).select(*cols).orderBy(key).limit(n)


def camel_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Users with every column renamed to lower camel case."""
    users = read_table(spark, folder, "app_users")
    return users.toDF(*[camel_case(c) for c in users.columns])


# The five most frequent ds values of the order lines, in DuckDB SQL.
TOP_VALUES_SQL = """
SELECT value, count, CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank FROM (
  SELECT CAST(ds AS VARCHAR) AS value, count(*) AS count FROM order_lines
  WHERE ds IS NOT NULL GROUP BY 1 ORDER BY count DESC, value LIMIT 5)
"""

# The first twenty order lines by line_id, in DuckDB SQL.
HEAD_ROWS_SQL = """
SELECT line_id, order_id, user_id, user_name, product_id, total_amount, product_name, ds
FROM order_lines ORDER BY line_id LIMIT 20
"""

# The left self-join of order lines on user_id, in DuckDB SQL.
ORDERS_SELF_JOIN_SQL = """
SELECT o.line_id, o.order_id, o.user_id, u.user_name, o.total_amount, o.product_id, o.product_name, o.ds
FROM order_lines o LEFT JOIN order_lines u ON o.user_id = u.user_id
"""

# Users with camel-case column names, in DuckDB SQL.
CAMEL_COLUMNS_SQL = """
SELECT user_id AS userId, uname, phone_num AS phoneNum, address FROM app_users
"""

# Order lines coerced for a relational table, in DuckDB SQL.
NORMALIZE_ORDERS_SQL = """
SELECT line_id, order_id, user_id, user_name, phone_number, substring(product_link, 1, 255) AS product_link,
       product_id, color, size, coalesce(item_id, '') AS item_id, coalesce(material, '') AS material,
       sale_num, sale_amount, total_amount, substring(product_name, 1, 255) AS product_name,
       CAST(CASE WHEN is_online_sales THEN 1 ELSE 0 END AS INTEGER) AS is_online_sales,
       substring(shipping_address, 1, 255) AS shipping_address,
       substring(coalesce(array_to_string(recommendations_product_ids, ','), ''), 1, 1000)
         AS recommendations_product_ids,
       ds, ts
FROM order_lines
"""


def user_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violation records per user and level after the queue is worked once:
    the starting point of a blacklist review.  Partial aggregation keeps a
    user with many records from landing whole in one task."""
    marked = worked_queue(spark, folder)
    lv = F.col("violation_level")
    return marked.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("violations"),
        *[F.count_if(lv == level).alias(level.lower()) for level in ("CRITICAL", "HIGH", "MEDIUM", "LOW")],
        F.count_if("handled").alias("handled"),
        F.sort_array(F.collect_set(F.when(lv != "LOW", lv))).alias("levels"))


def brand_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and share of sensitive reviews per day and brand."""
    return ops.brand_sales(enrich_orders(spark, folder))


def recommendation_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """How many users each product was recommended to, and how many of them bought it afterwards."""
    return ops.recommendation_uptake(order_lines(spark, folder))
