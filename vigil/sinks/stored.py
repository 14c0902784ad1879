"""Tables that last from run to run of a job.

Each write puts its rows in a folder of their own, and then one row in the
table of commits makes them part of the table, all at once.  What a stopped run
left behind without that row is never read.  Every write carries the name of
its run, and a run that has been committed isn't written again, so a job may be
repeated after any failure.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT = "number long, run string, replaces boolean, path string"


class StoredTable:
    """A table below ``folder`` with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def commits(self) -> list:
        """All commits in order: one small row for each run."""
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda r: r["number"])

    def holds(self, run: str) -> bool:
        return any(r["run"] == run for r in self.commits())

    def parts(self) -> list[str]:
        """The folders that make up the table: the last replacement and what was added since."""
        paths: list[str] = []
        for r in self.commits():
            paths = [r["path"]] if r["replaces"] else [*paths, r["path"]]
        return paths

    def read(self) -> DataFrame:
        paths = self.parts()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{p}" for p in paths])

    def write(self, rows: DataFrame, run: str, replace: bool = False) -> bool:
        """Adds the rows, or puts them in place of all others; False if the run was committed before."""
        commits = self.commits()
        if any(r["run"] == run for r in commits):
            return False
        path = f"parts/{uuid.uuid4().hex}"
        rows.select(*self.spark.createDataFrame([], self.schema).columns).write.parquet(f"{self.folder}/{path}")
        number = commits[-1]["number"] + 1 if commits else 0
        (self.spark.createDataFrame([(number, run, replace, path)], COMMIT).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/commits"))
        return True
