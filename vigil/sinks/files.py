"""File sinks: CSV backups, day-partitioned and rolling text archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.epoch import epoch_to_ms, ms_to_day_text

ERROR_BUCKET = "error_bucket"
MAX_FILE_BYTES = 128 * 1024 * 1024


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with one header row and no index column; quotes doubled, fields
    with a delimiter, quote or line break quoted, non-ASCII kept."""
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_csv(df_reader, path: str) -> DataFrame:
    return (df_reader.option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).csv(path))


def day_of_field(value: Column, field: str, numeric_only: bool = False, parsed: Column | None = None,
                 missing_to_error: bool = False) -> Column:
    """``yyyyMMdd`` of a JSON epoch field; a value that is not a JSON object
    goes to the error bucket.  A missing or null field counts as 0 (1970),
    or goes to the error bucket with ``missing_to_error``.  So does a time
    outside the years 1 to 9999, which has no day.  ``parsed`` is the
    value already parsed (see ``jsonv.with_parsed``)."""
    v = parsed if parsed is not None else jsonv.parse(value)
    f = jsonv.field(v, field)
    if numeric_only:
        epoch = jsonv.whole_number(f)
    else:
        epoch = F.coalesce(jsonv.whole_number(f), jsonv.digits_or_integer(f))
    day = ms_to_day_text(epoch_to_ms(F.coalesce(epoch, F.lit(0))))
    bad = value.isNull() | ~jsonv.is_object(v, value)
    if missing_to_error:
        bad = bad | epoch.isNull()
    return F.when(bad, F.lit(ERROR_BUCKET)).otherwise(F.coalesce(day, F.lit(ERROR_BUCKET)))


def route_by_day(df: DataFrame, field: str, value_col: str = "value", numeric_only: bool = False,
                 missing_to_error: bool = False) -> DataFrame:
    """``(record_offset, day, line)``; a null value is an empty line."""
    p = jsonv.with_parsed(df.select("record_offset", value_col), value_col, "_rv")
    day = day_of_field(F.col(value_col), field, numeric_only, parsed=F.col("_rv"), missing_to_error=missing_to_error)
    return p.select("record_offset", day.alias("day"), F.coalesce(F.col(value_col), F.lit("")).alias("line"))


def records_per_file(df: DataFrame, line_col: str = "line", max_bytes: int = MAX_FILE_BYTES) -> int:
    """Lines per file so that no file exceeds ``max_bytes``, from the longest
    line of the batch (one small aggregate)."""
    longest = df.agg(F.max(F.octet_length(line_col) + 1).alias("m")).collect()[0]["m"] or 1
    return max(1, max_bytes // int(longest))


def write_day_partitioned(df: DataFrame, path: str, mode: str = "append",
                          max_bytes: int = MAX_FILE_BYTES) -> None:
    """UTF-8 lines under ``day=...`` folders, files capped at ``max_bytes``."""
    out = df.select("day", "line")
    out.write.mode(mode).option("maxRecordsPerFile", records_per_file(out, "line", max_bytes)) \
        .partitionBy("day").text(path)


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "append",
                max_bytes: int = MAX_FILE_BYTES) -> None:
    """UTF-8 lines in one folder, files capped at ``max_bytes``."""
    out = df.select(F.col(line_col).alias("value"))
    out.write.mode(mode).option("maxRecordsPerFile", records_per_file(out, "value", max_bytes)).text(path)
