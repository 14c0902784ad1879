"""Jobs over the behaviour-log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import logs as ops
from vigil.operators import payments
from vigil.session import allow_duplicate_json_keys
from vigil.tables import read_table

LOGS = "log_topic"


def parsed_logs(spark: SparkSession, folder: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return ops.parse_logs(read_table(spark, folder, LOGS))


def assemble_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour logs nested into device, gis and network, a missing device defaulted."""
    return ops.assemble_logs(ops.flat_logs(parsed_logs(spark, folder)))


def log_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable log as its id and the whole record as JSON text."""
    return ops.log_envelope(parsed_logs(spark, folder))


def normalize_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Each log's event time in milliseconds and its UTC day."""
    return ops.normalize_epoch(parsed_logs(spark, folder))


def device_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Logs and distinct users per day, device brand and platform."""
    return ops.device_metrics(ops.daily_logs(parsed_logs(spark, folder)))


def page_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and distinct users per day and page type."""
    return ops.page_metrics(ops.daily_logs(parsed_logs(spark, folder)))


def search_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per day and keyword."""
    return ops.search_metrics(ops.daily_logs(parsed_logs(spark, folder), "keywords"))


def lateness_audit(spark: SparkSession, folder: str, delay_s: int = 600) -> DataFrame:
    """Out-of-order, prior-day and beyond-delay log counts per topic partition."""
    return ops.lateness_audit(parsed_logs(spark, folder), delay_s)


def watermark_delay_choice(spark: SparkSession, folder: str, shares: tuple[str, ...] = ("0.5", "0.9", "0.99", "0.999")) -> DataFrame:
    """The watermark delay that each share of a topic partition's logs needs not to be late."""
    return ops.delay_choice(parsed_logs(spark, folder), list(shares))


def keyword_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, paid orders and revenue per search keyword."""
    return payments.keyword_sales(ops.daily_logs(parsed_logs(spark, folder), "keywords"), read_table(spark, folder, "order_lines"))


def payment_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and payment logs that miss, repeat or contradict each other."""
    return payments.reconcile(ops.payment_logs(parsed_logs(spark, folder)), read_table(spark, folder, "order_lines"))


def region_metrics(spark: SparkSession, folder: str, networks: DataFrame | None = None) -> DataFrame:
    """Logs and distinct users per day and region of the client IP, by the
    folder's or a caller's ``(network, region)`` table of IPv4 networks."""
    networks = networks if networks is not None else read_table(spark, folder, "ip_regions")
    return ops.region_metrics(ops.daily_logs(parsed_logs(spark, folder)), networks)


def visit_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user with their searches and paid orders; a long enough gap begins a new one."""
    return ops.visits(ops.daily_logs(parsed_logs(spark, folder)), gap_minutes * 60_000)


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day reaching each page type, from their behaviour logs."""
    return ops.order_funnel(ops.daily_logs(parsed_logs(spark, folder)))
