"""Four lasting tables of daily figures, kept up to date from the log stream.

The stream removes repeated logs once, by ``log_id``, whenever they arrive.
Each micro-batch adds to every table one row for each group and user in it, and
reading a table sums them up.  So no batch reads what came before it, and
distinct users stay exact.  A batch is added under its number, which makes a
replay after a stop harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.logs import daily_logs, parse_logs, region_of_ip
from vigil.sinks.stored import StoredTable
from vigil.streaming.metrics import stateful
from vigil.streaming.runner import with_retries

METRICS = ["device", "region", "search", "page"]
COUNTED = "day date, name string, detail string, user_id string, logs long"


def counted(logs: DataFrame, metric: str, networks: DataFrame) -> DataFrame:
    """Logs for each day, name, detail and user of one metric."""
    n = F.count("*")
    if metric == "region":
        logs, n = region_of_ip(logs.groupBy("day", "ip", "user_id").agg(n.alias("n")), "ip", networks), F.sum("n")
    elif metric == "search":
        logs = logs.where(F.col("log_type") == "search").withColumn("keyword", F.explode(F.array_distinct("keywords"))).where("keyword is not null")
    name = {"device": "brand", "region": "region", "search": "keyword", "page": "log_type"}[metric]
    detail = F.col("plat") if metric == "device" else F.lit(None).cast("string")
    return logs.groupBy("day", F.col(name).alias("name"), detail.alias("detail"), "user_id").agg(n.alias("logs"))


class DailyTables:
    """The tables of all metrics below a folder; their parts are merged once there are ``merge_after``."""

    def __init__(self, spark: SparkSession, folder: str, merge_after: int = 50):
        self.tables = {m: StoredTable(spark, f"{folder}/{m}", COUNTED) for m in METRICS}
        self.merge_after = merge_after

    def add(self, logs: DataFrame, run: str, networks: DataFrame) -> None:
        logs = logs.persist()
        try:
            for metric, table in self.tables.items():
                table.write(counted(logs, metric, networks), run)
                if len(table.parts()) > self.merge_after:
                    total = table.read().groupBy("day", "name", "detail", "user_id").agg(F.sum("logs").alias("logs"))
                    table.write(total, f"{run} merged", replace=True)
        finally:
            logs.unpersist()

    def read(self, metric: str) -> DataFrame:
        """``day, name, detail, logs, users`` of one table."""
        return self.tables[metric].read().groupBy("day", "name", "detail").agg(
            F.sum("logs").alias("logs"), F.count_distinct("user_id").alias("users"))


def start_daily_tables(stream: DataFrame, tables: DailyTables, networks: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Start the stream; returns the running query.

    Log ids are kept in the state store for good, since a repeat may come at any time."""
    logs = daily_logs(parse_logs(stream), "keywords").dropDuplicates(["log_id"])
    writer = (logs.writeStream.foreachBatch(lambda df, number: with_retries(lambda: tables.add(df, f"batch {number}", networks)))
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})))
    with stateful(stream.sparkSession):
        return writer.start()
