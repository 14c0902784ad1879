"""Orders held against the behaviour logs that led to them or paid them.

A retried insert repeats an order under a new ``line_id``; the line of smallest
id stands for the order.  Logs are reduced to one row per order before any join,
so an order that most logs name costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Each order once, with columns of its first line."""
    orders = lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
    return orders.agg(F.min_by(F.struct(*columns), "line_id").alias("line")).select("order_id", "line.*")


def keyword_sales(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Searches, paid orders and their revenue per search keyword.

    An order counts in full for every keyword whose search led to it, once."""
    searches = (logs.where(F.col("log_type") == "search")
                .select("log_id", "day", "order_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
                .where(F.col("keyword").isNotNull()).distinct()
                .groupBy("keyword", "order_id").agg(F.count("*").alias("searches")))
    paid = logs.where((F.col("log_type") == "payment") & F.col("order_id").isNotNull()).select("order_id").distinct()
    sales = paid.join(first_lines(lines, "total_amount"), "order_id", "left").withColumn("paid", F.lit(True))
    return searches.join(sales, "order_id", "left").groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.count("paid").alias("orders"), F.sum("total_amount").alias("revenue"))


def reconcile(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and payments that miss, repeat or contradict each other.

    ``payments`` holds each payment once.  Those without an order id share one row."""
    checked = ["product_id", "user_id"]
    paid = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        *[f(c).alias(f"{name}_{c}") for c in checked for name, f in (("least", F.min), ("most", F.max), ("known", F.count))])
    orders = first_lines(lines, "total_amount", *checked).withColumn("ordered", F.lit(True))
    both = orders.join(paid, "order_id", "full").withColumn("payments", F.coalesce("payments", F.lit(0)))

    def differs(column: str) -> Column:
        """Whether some payment has another value than the order; null equals only null."""
        own = F.col(column)
        same = (own.eqNullSafe(F.col(f"least_{column}")) & own.eqNullSafe(F.col(f"most_{column}"))
                & (own.isNull() | (F.col(f"known_{column}") == F.col("payments"))))
        return F.col("ordered").isNotNull() & (F.col("payments") > 0) & ~same

    problems = {
        "no_order": F.col("ordered").isNull(),
        "no_payment": F.col("payments") == 0,
        "other_product": differs("product_id"),
        "other_user": differs("user_id"),
        "several_payments": F.col("order_id").isNotNull() & (F.col("payments") > 1),
    }
    named = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in problems.items()]))
    return both.select("order_id", named.alias("problems"), "payments", "total_amount").where(F.size("problems") > 0)
