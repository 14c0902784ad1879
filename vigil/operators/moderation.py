"""Moderation of comment messages: verdicts, alerts, error records and
blacklist rows.

Each message value is parsed once as strict JSON into a variant.  A value
that is an object whose comment is text (or one of the empty values) gets a
verdict; anything else becomes an error record.  All four outputs are
projections of the same parsed frame, and :func:`moderation_output` emits
them in a single pass with ``explode`` instead of a union of re-scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.columns import add_once
from vigil.functions.text import cut
from vigil.operators.matching import hits as match_hits

ALERT_TYPE = "SENSITIVE_COMMENT"
ALERT_SEVERITY = "HIGH"
PREVIEW_CHARS = 100
BLACKLIST_COMMENT_CHARS = 1000


def _empty_value(c: Column) -> Column:
    """JSON values that count as no comment: null, false, 0, '', [], {}."""
    k = jsonv.kind(c)
    return ((k == "VOID")
            | ((k == "BOOLEAN") & ~F.try_variant_get(c, "$", "boolean"))
            | (jsonv.is_number(c) & (F.try_variant_get(c, "$", "double") == 0))
            | ((k == "STRING") & (F.try_variant_get(c, "$", "string") == ""))
            | ((k == "ARRAY") & (F.size(F.try_variant_get(c, "$", "array<variant>")) == 0))
            | (F.schema_of_variant(c) == "OBJECT<>"))


def parse_comments(messages: DataFrame, comment_field: str = "user_comment",
                   value_col: str = "value") -> DataFrame:
    """Parse non-null message values and classify them.

    Adds ``_v`` (the variant), ``comment`` (text or null), ``verdict`` (a
    verdict is due) and ``error`` (the error code otherwise).
    """
    m = messages.where(F.col(value_col).isNotNull())
    m = jsonv.with_parsed(m, value_col)
    c = jsonv.field(F.col("_v"), comment_field)
    is_obj = jsonv.is_object(F.col("_v"), F.col(value_col))
    is_text = jsonv.kind(c) == "STRING"
    ok = is_obj & (c.isNull() | is_text | _empty_value(c))
    error = (F.when(F.col("_v").isNull(), F.lit("invalid_json"))
             .when(~is_obj, F.lit("not_object"))
             .when(~ok, F.lit("comment_not_text")))
    return m.withColumns({
        "comment": F.when(is_obj & is_text, F.try_variant_get(c, "$", "string")),
        "verdict": F.coalesce(ok, F.lit(False)),
        "error": error,
    })


def with_hits(parsed: DataFrame, terms: Sequence[str], fold: bool = True,
              method: str = "auto") -> DataFrame:
    """Distinct lexicon hits of the (lower-cased) comment of verdict rows."""
    text = F.lower(F.col("comment")) if fold else F.col("comment")
    spark = parsed.sparkSession
    return add_once(parsed, "hits", F.when(F.col("verdict"), match_hits(text, terms, method, spark)))


def _text_field(name: str) -> Column:
    return jsonv.text_at(F.col("_v"), f"$.{name}")


def _text_or_empty(name: str) -> Column:
    """'' when the key is missing, null when its value is null, else text."""
    f = jsonv.field(F.col("_v"), name)
    return F.when(f.isNull(), F.lit("")).otherwise(jsonv.as_text(f))


def _preview(comment: Column) -> Column:
    return F.when(F.length(comment) <= PREVIEW_CHARS, comment).otherwise(
        F.concat(F.substring(comment, 1, PREVIEW_CHARS), F.lit("...")))


def verdicts(scored: DataFrame, clock_ms: int, value_col: str = "value") -> DataFrame:
    """One verdict per readable message, blocked ones included (unmasked)."""
    v = scored.where(F.col("verdict"))
    sensitive = F.size("hits") > 0
    return v.select(
        "record_offset",
        _text_field("order_id").alias("order_id"),
        _text_field("user_id").alias("user_id"),
        F.col("comment").alias("user_comment"),
        sensitive.alias("is_sensitive"),
        F.col("hits").alias("sensitive_words"),
        F.size("hits").cast("int").alias("sensitive_word_count"),
        F.when(sensitive, F.lit("blocked")).otherwise(F.lit("passed")).alias("action_taken"),
        F.lit(clock_ms).cast("long").alias("process_timestamp"),
        F.col(value_col).alias("raw"),
    )


def alerts(scored: DataFrame, clock_ms: int) -> DataFrame:
    """One alert per sensitive verdict, with a 100-character preview."""
    a = scored.where(F.col("verdict") & (F.size("hits") > 0))
    return a.select(
        "record_offset",
        F.lit(ALERT_TYPE).alias("alert_type"),
        _text_or_empty("order_id").alias("order_id"),
        _text_or_empty("user_id").alias("user_id"),
        F.col("hits").alias("sensitive_words"),
        _preview(F.col("comment")).alias("comment_preview"),
        F.lit(clock_ms).cast("long").alias("alert_timestamp"),
        F.lit(ALERT_SEVERITY).alias("severity"),
    )


def dead_letters(parsed: DataFrame, clock_ms: int, value_col: str = "value") -> DataFrame:
    """Error records for values that get no verdict."""
    return parsed.where(~F.col("verdict")).select(
        "record_offset", "error", F.col(value_col).alias("raw_data"),
        F.lit(clock_ms).cast("long").alias("process_timestamp"))


OUTPUT_SCHEMA_COLUMNS = [
    "record_offset", "kind", "order_id", "user_id", "is_sensitive", "sensitive_words",
    "sensitive_word_count", "action_taken", "severity", "comment_preview", "error", "raw_data",
    "process_timestamp"]
OUTPUT_SCHEMA = (
    "record_offset bigint, kind string, order_id string, user_id string, is_sensitive boolean, "
    "sensitive_words array<string>, sensitive_word_count int, action_taken string, severity string, "
    "comment_preview string, error string, raw_data string, process_timestamp bigint")


def moderation_output(scored: DataFrame, clock_ms: int, value_col: str = "value") -> DataFrame:
    """Verdicts, alerts and errors as one bag, in a single pass."""
    null_s = F.lit(None).cast("string")
    clock = F.lit(clock_ms).cast("long")
    sensitive = F.size("hits") > 0

    def rec(kind, order_id, user_id, is_s, words, count, action, severity, preview, error, raw):
        return F.struct(
            F.lit(kind).alias("kind"), order_id.alias("order_id"), user_id.alias("user_id"),
            is_s.alias("is_sensitive"), words.alias("sensitive_words"),
            count.alias("sensitive_word_count"), action.alias("action_taken"),
            severity.alias("severity"), preview.alias("comment_preview"),
            error.alias("error"), raw.alias("raw_data"))

    verdict = F.when(F.col("verdict"), rec(
        "verdict", _text_field("order_id"), _text_field("user_id"), sensitive, F.col("hits"),
        F.size("hits").cast("int"),
        F.when(sensitive, F.lit("blocked")).otherwise(F.lit("passed")),
        null_s, null_s, null_s, F.col(value_col)))
    alert = F.when(F.col("verdict") & sensitive, rec(
        "alert", _text_or_empty("order_id"), _text_or_empty("user_id"),
        F.lit(None).cast("boolean"), F.col("hits"), F.lit(None).cast("int"), null_s,
        F.lit(ALERT_SEVERITY), _preview(F.col("comment")), null_s, null_s))
    error = F.when(~F.col("verdict"), rec(
        "error", null_s, null_s, F.lit(None).cast("boolean"),
        F.lit(None).cast("array<string>"), F.lit(None).cast("int"), null_s, null_s, null_s,
        F.col("error"), F.col(value_col)))
    out = scored.select("record_offset", F.explode(F.array_compact(F.array(verdict, alert, error))).alias("r"))
    return out.select(
        "record_offset", "r.kind", "r.order_id", "r.user_id", "r.is_sensitive", "r.sensitive_words",
        "r.sensitive_word_count", "r.action_taken", "r.severity", "r.comment_preview", "r.error",
        "r.raw_data", clock.alias("process_timestamp"))


def blacklist_rows(scored: DataFrame, clock_ms: int, extra: list[str] | None = None) -> DataFrame:
    """Seven blacklist fields (plus the record offset) per sensitive verdict."""
    b = scored.where(F.col("verdict") & (F.size("hits") > 0))
    v = F.col("_v")
    ds = jsonv.field(v, "ds")
    ts = jsonv.field(v, "ts")

    def id_or_empty(name):
        return F.coalesce(_text_field(name), F.lit(""))

    return b.select(
        "record_offset",
        id_or_empty("user_id").alias("user_id"),
        id_or_empty("order_id").alias("order_id"),
        cut(F.col("comment"), BLACKLIST_COMMENT_CHARS).alias("sensitive_comment"),
        F.array_join("hits", ",").alias("sensitive_words"),
        F.lit(clock_ms).cast("long").alias("detected_time"),
        F.when(ds.isNull(), F.lit("")).otherwise(jsonv.as_text(ds)).alias("ds"),
        F.when(ts.isNull(), F.lit(0).cast("long")).otherwise(jsonv.digits_or_integer(ts)).alias("ts"),
        *(extra or []),
    )
