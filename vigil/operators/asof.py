"""Looking up what was last known of a key at the time of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(rows: DataFrame, facts: DataFrame, key: str, time: str, tie: str, slot: int = 3600) -> DataFrame:
    """Rows of whose key a fact of the same time or an earlier one exists.

    Adds ``first``, the time of the earliest such fact, and ``last``, the latest
    as a struct of all columns of ``facts`` but the key; of facts of one time
    the greatest ``tie`` counts.  Rows without a key or time are left out.

    Running aggregates go over slots of time: within each slot of a key, and
    over the slots' totals.  So a key that holds most rows is spread over as many
    tasks as it has slots."""
    others = [c for c in facts.columns if c not in (key, time, tie)]
    fact = facts.select(key, time, F.struct(time, tie, *others).alias("_fact"))
    events = (rows.select(key, time, F.struct(*rows.columns).alias("_row")).unionByName(fact, allowMissingColumns=True)
              .dropna(subset=[key, time]).withColumn("_slot", F.floor(F.col(time) / slot)))
    so_far = Window.partitionBy(key, "_slot").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (events.groupBy(key, "_slot").agg(F.max("_fact").alias("_most"), F.min(f"_fact.{time}").alias("_least"))
             .select(key, "_slot", F.max("_most").over(earlier).alias("_last"), F.min("_least").over(earlier).alias("_first")))
    within = events.withColumns({"_most": F.max("_fact").over(so_far), "_least": F.min(f"_fact.{time}").over(so_far)})
    return (within.where(F.col("_row").isNotNull()).join(slots, [key, "_slot"])
            .select("_row.*", F.least("_first", "_least").alias("first"), F.coalesce("_most", "_last").alias("last"))
            .where(F.col("last").isNotNull()))
