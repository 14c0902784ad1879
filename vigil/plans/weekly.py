"""The order enrichment run week by week on tables that last."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.epoch import usable_ms
from vigil.operators import orders as ops
from vigil.operators import violations as vio
from vigil.operators.matching import hits
from vigil.plans.common import tier_map
from vigil.plans.orders import VIOLATION_COLUMNS, order_lines
from vigil.session import new_run_dir
from vigil.sinks.stored import StoredTable
from vigil.tables import read_table

ENHANCED = ("line_id long, order_id string, user_id string, user_name string, product_id string, total_amount decimal(18,2), "
            "product_name string, brand string, english_name string, chinese_name string, ai_review string, masked_review string, "
            "has_sensitive_content int, sensitive_words string, ds string, hits array<string>, week date")
VIOLATIONS = ("line_id long, week date, user_id string, order_id string, sensitive_words string, review_content string, "
              "violation_level string, p0_count int, p1_count int, p2_count int, handled boolean")
SUMMARY = "week date, total long, sensitive long"


def week_of(seconds: Column) -> Column:
    """The Monday on or before a time in epoch seconds, in UTC."""
    days = F.floor(usable_ms(seconds * 1000) / 86_400_000)
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


@dataclass
class EnrichmentTables:
    """The enhanced orders, the violations and the summary of each run, under names of the caller's choice."""

    enhanced: StoredTable
    violations: StoredTable
    summary: StoredTable

    @classmethod
    def below(cls, spark: SparkSession, folder: str, enhanced: str = "enhanced_orders", violations: str = "violations",
              summary: str = "moderation_summary") -> EnrichmentTables:
        return cls(*[StoredTable(spark, f"{folder}/{name}", schema)
                     for name, schema in ((enhanced, ENHANCED), (violations, VIOLATIONS), (summary, SUMMARY))])


def run_week(week: date, lines: DataFrame, reviews: DataFrame, tiers: dict[str, str], tables: EnrichmentTables) -> None:
    """Add one week's order lines and work the violation queue of all weeks so far.

    The tables know which weeks they hold.  So a run that was cut off is taken
    up where it stopped, and one that is repeated changes nothing."""
    run = str(week)
    own = lines.where(week_of(F.col("ts")) == F.lit(week))
    if not tables.enhanced.holds(run):
        enhanced = ops.enrich_orders(own, reviews, lambda c: hits(c, sorted(tiers), spark=lines.sparkSession))
        tables.enhanced.write(enhanced.withColumn("week", F.lit(week)), run)
    if not tables.violations.holds(run):
        added = vio.violation_records(tables.enhanced.read().where(F.col("week") == F.lit(week)), tiers).withColumn("week", F.lit(week))
        tables.violations.write(vio.mark_handled(tables.violations.read().unionByName(added)), run, replace=True)
    if not tables.summary.holds(run):
        total = tables.enhanced.read().agg(F.count("*").alias("total"), F.count_if(F.col("has_sensitive_content") == 1).alias("sensitive"))
        tables.summary.write(total.withColumn("week", F.lit(week)), run)


def weekly_enrichment_job(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """The violation table after one run for each week of order lines, on the tables below ``saved``."""
    lines, reviews, tiers = order_lines(spark, folder), read_table(spark, folder, "order_reviews"), tier_map(spark, folder)
    tables = EnrichmentTables.below(spark, saved or new_run_dir(spark, "weekly_enrichment"))
    for r in lines.select(week_of(F.col("ts")).alias("week")).dropna().distinct().orderBy("week").collect():
        run_week(r["week"], lines, reviews, tiers, tables)
    return tables.violations.read().select(*VIOLATION_COLUMNS, "week")
