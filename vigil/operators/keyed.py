"""A wide-row keyed store as a ``(row_key, column, value)`` table.

Writes are ``(row_key, seq, op, payload)`` rows.  The store's state is a
grouped ``max_by`` over puts, which aggregates partially in every task, so a
hot key costs one buffer per task rather than a single oversized group.
Updates never rewrite files in place: each operation returns a new snapshot.

:class:`KeyedStore` keeps a store between runs.  A batch of writes is reduced to
the latest change of each cell and added to the stored changes; reading merges
them, and now and then the merged cells replace the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.sinks.stored import StoredTable

#: Precedes a number that stands in quotes to keep its digits.
_NUMBER = "number 5f0c7a "


def _fields(payload: Column) -> Column:
    """The fields of a JSON object as text.

    A JSON reader writes numbers anew, without trailing zeros.  So all numbers
    outside strings are quoted with a mark first, also within lists and objects.
    To tell what is outside, escaped quotes and backslashes are written as codes."""
    plain = F.replace(F.replace(payload, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    quoted = F.transform(F.split(plain, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, r"-?[0-9][-+.0-9eE]*+", f'"{_NUMBER}$0"')).otherwise(part))
    return F.from_json(F.array_join(quoted, '"'), "map<string,string>", {"allowSingleQuotes": "false"})


def cells(writes: DataFrame) -> DataFrame:
    """``row_key, column, value, seq, place`` for every cell that a put names.

    A cell holds a string as is, null as ``null`` and anything else as the
    JSON text that was written, digits and field order included.  ``place``
    orders the fields of one payload, of which the last counts."""
    puts = jsonv.with_parsed(writes.where(F.col("op") == "put").select("row_key", "seq", "payload"), "payload")
    named = (puts.where(jsonv.is_object(F.col("_v"), F.col("payload")))
             .select("row_key", "seq", F.posexplode(_fields(F.col("payload"))).alias("place", "column", "value")))
    value = F.regexp_replace(F.regexp_replace("value", f'"{_NUMBER}([^"]*)"', "$1"), f"^{_NUMBER}", "")
    return named.select("row_key", "column", F.coalesce(value, F.lit("null")).alias("value"), "seq", "place")


def upsert(writes: DataFrame) -> DataFrame:
    """Apply put rows in ascending seq; cells not named keep their value."""
    return cells(writes).groupBy("row_key", "column").agg(F.max_by("value", F.struct("seq", "place")).alias("value"))


def get(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells of the requested keys; a key asked twice gives its cells once."""
    return store.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def scan(store: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` smallest row keys (UTF-8 byte order), cells as a map."""
    first = store.select("row_key").distinct().orderBy("row_key").limit(limit)
    rows = store.join(first, "row_key", "left_semi")
    return rows.groupBy("row_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("column", "value")))).alias("cells"))


def delete(store: DataFrame, keys: DataFrame) -> DataFrame:
    """The store without the listed keys; deleting twice equals once."""
    return store.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def count_rows(store: DataFrame) -> DataFrame:
    """Number of rows (distinct keys with a cell), not cells."""
    return store.agg(F.count_distinct("row_key").alias("rows"))


def changes(writes: DataFrame) -> DataFrame:
    """The latest put of each cell, and the latest delete of each key as a row without column.

    Other operations do nothing, and copies of a write count once."""
    deletes = writes.where(F.col("op") == "delete").groupBy("row_key").agg(F.max("seq").alias("seq"))
    latest = cells(writes).groupBy("row_key", "column").agg(F.max_by(F.struct("value", "seq", "place"), F.struct("seq", "place")).alias("c"))
    return latest.select("row_key", "column", "c.*").unionByName(deletes, allowMissingColumns=True)


def merged(changed: DataFrame) -> DataFrame:
    """The cells that changes leave: the latest put of each, unless its key was deleted later."""
    gone = changed.where(F.col("column").isNull()).groupBy("row_key").agg(F.max("seq").alias("gone"))
    latest = (changed.where(F.col("column").isNotNull()).groupBy("row_key", "column")
              .agg(F.max_by(F.struct("value", "seq", "place"), F.struct("seq", "place")).alias("c")).select("row_key", "column", "c.*"))
    return latest.join(gone, "row_key", "left").where(F.col("gone").isNull() | (F.col("seq") > F.col("gone"))).drop("gone")


class KeyedStore:
    """A wide-row store below a folder, updated batch by batch in ascending seq."""

    def __init__(self, spark: SparkSession, folder: str, merge_after: int = 8):
        self.table = StoredTable(spark, folder, "row_key string, column string, value string, seq long, place int")
        self.merge_after = merge_after

    def apply(self, writes: DataFrame, run: str) -> bool:
        """Add a batch without reading earlier ones; False if it was applied before."""
        added = self.table.write(changes(writes), run)
        if len(self.table.parts()) > self.merge_after:
            self.table.write(merged(self.table.read()), f"{run} merged", replace=True)
        return added

    def read(self) -> DataFrame:
        return merged(self.table.read()).select("row_key", "column", "value")
