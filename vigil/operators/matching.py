"""Literal substring matching of a lexicon against text.

Matching is plain containment: no tokens, word boundaries, wildcards or
regular expressions; ``*`` is an ordinary character.  A term counts once per
text however often it occurs, and nested or overlapping terms all count.
Null or empty text has no hits.  Hits come back distinct and sorted by code
point.

Four interchangeable matchers give the same answer:

* ``literal``: a ``filter`` over a literal array, evaluated in the JVM with
  no Python worker; best for a handful of terms.
* ``automaton``: an Aho–Corasick automaton (Aho and Corasick, 1975) built
  once per Python worker inside an iterator pandas UDF; one pass over each
  text whatever the lexicon size.
* ``packed``: rolling hashes and a Bloom filter over arrays built once on the
  driver and broadcast, about 55 bytes a term; for lexicons of millions.
* ``join``: every substring whose length is a term length, equi-joined to
  the lexicon.  It needs no driver-side copy of the lexicon, so it is the
  exact fallback when a lexicon is larger than the broadcast bound.

The first three need the lexicon on the driver; :func:`collect_terms` checks
its size before collecting it.  What is known of each term (its tier or level)
is looked up with :func:`labels_of`, from a literal map or from the same arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.packed import PackedTerms

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# Largest lexicon collected to the driver and shipped to tasks.
MAX_BROADCAST_TERMS = 10_000_000
# Up to this many terms the JVM literal matcher is used.
LITERAL_MAX_TERMS = 24
# Above this many terms the automaton's term list travels as a broadcast
# variable instead of inside the function's closure.
CLOSURE_MAX_TERMS = 20_000
# Above this many terms an automaton takes too much memory and time per task.
AUTOMATON_MAX_TERMS = 100_000
# Up to this many terms, what is known of them is looked up in a literal map.
MAP_MAX_TERMS = 2000


def empty_hits() -> Column:
    return F.array().cast("array<string>")


class LexiconTooLarge(ValueError):
    """The lexicon exceeds the size that may be collected to the driver."""


def collect_terms(lexicon: DataFrame, column: str = "term",
                  max_terms: int = MAX_BROADCAST_TERMS) -> list[str]:
    """The distinct terms of a lexicon table, after checking its size."""
    terms = lexicon.select(F.col(column).alias("term")).where(F.col("term").isNotNull()).distinct()
    return sorted(r["term"] for r in collect_bounded(terms, max_terms))


def collect_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_TERMS) -> list[dict]:
    """All rows of a small table, in one job, after checking its size."""
    rows = df.limit(max_rows + 1).toArrow()
    if len(rows) > max_rows:
        raise LexiconTooLarge(f"table has more than {max_rows} rows")
    return rows.to_pylist()


def _no_text(text: Column) -> Column:
    return text.isNull() | (text == "")


def literal_hits(text: Column, terms: Sequence[str]) -> Column:
    """Hits by testing every term with ``contains``: plain expressions that
    whole-stage code generation compiles, with no Python worker."""
    if not terms:
        return empty_hits()
    found = F.array_compact(F.array(*[F.when(text.contains(t), F.lit(t)) for t in sorted(set(terms))]))
    return F.when(_no_text(text), empty_hits()).otherwise(found)


def count_hits(text: Column, terms: Sequence[str]) -> Column:
    """Number of distinct terms the text contains (0 for null or empty)."""
    if not terms:
        return F.lit(0)
    n = sum((text.contains(t).cast("int") for t in sorted(set(terms))), F.lit(0))
    return F.when(_no_text(text), F.lit(0)).otherwise(n)


def _automaton_matcher(shipped, bc):
    """The pandas UDF body.  It refers to nothing of this package, so
    executors only need ``pyahocorasick``, not this library, on their path."""

    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick as ac

        terms = shipped if bc is None else bc.value
        automaton = ac.Automaton()
        for t in terms:
            if t:
                automaton.add_word(t, t)
        usable = len(automaton) > 0
        if usable:
            automaton.make_automaton()
        has_empty = "" in terms
        for texts in batches:
            out = []
            for text in texts:
                if text is None or text == "":
                    out.append([])
                    continue
                found = {v for _, v in automaton.iter(text)} if usable else set()
                if has_empty:
                    found.add("")
                out.append(sorted(found))
            yield pd.Series(out, dtype=object)

    return match


def automaton_hits(text: Column, terms: Sequence[str], spark=None) -> Column:
    """Hits from an Aho–Corasick automaton, built once per task."""
    terms = sorted(set(terms))
    if not terms:
        return empty_hits()
    shipped, bc = terms, None
    if len(terms) > CLOSURE_MAX_TERMS and spark is not None:
        bc = spark.sparkContext.broadcast(terms)
        shipped = None
    udf = F.pandas_udf(_automaton_matcher(shipped, bc), "array<string>")
    return F.when(_no_text(text), empty_hits()).otherwise(udf(text))


_PACKED: dict[tuple, tuple] = {}


def _packed(terms: Sequence[str], labels: Sequence[str] | None = None):
    """The packed terms with their labels as a broadcast variable; the last few are kept for further columns."""
    context = SparkSession.active().sparkContext
    key = context.applicationId, hash(tuple(terms)), hash(labels and tuple(labels))
    if key not in _PACKED:
        for old in list(_PACKED)[:-3]:
            del _PACKED[old]
        _PACKED[key] = context.broadcast((PackedTerms(terms), labels))
    return _PACKED[key]


def packed_hits(text: Column, terms: Sequence[str]) -> Column:
    """Hits from rolling hashes of all substrings of a term's length."""
    terms = sorted(set(terms))
    if not terms:
        return empty_hits()
    shared = _packed(terms)

    def match(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value[0].find(texts.where(texts.notna(), None).tolist()), index=texts.index, dtype=object)

    return F.when(_no_text(text), empty_hits()).otherwise(F.pandas_udf(match, "array<string>")(text))


def hits(text: Column, terms: Sequence[str], method: str = "auto", spark=None) -> Column:
    """Distinct hits of ``terms`` in ``text``, sorted by code point."""
    if method == "auto":
        method = ("literal" if len(terms) <= LITERAL_MAX_TERMS
                  else "automaton" if ahocorasick is not None and len(terms) <= AUTOMATON_MAX_TERMS else "packed")
    if method == "literal":
        return F.array_sort(literal_hits(text, terms))
    if method == "automaton":
        return automaton_hits(text, terms, spark)
    if method == "packed":
        return packed_hits(text, terms)
    raise ValueError(f"unknown matcher {method!r}")


def labels_of(hit_list: Column, labels: dict[str, str]) -> Column:
    """The label of each hit, null for terms without one."""
    if not labels:
        return F.transform(hit_list, lambda t: F.lit(None).cast("string"))
    terms = sorted(labels)
    if len(terms) <= MAP_MAX_TERMS:
        m = F.create_map(*[x for t in terms for x in (F.lit(t), F.lit(labels[t]))])
        return F.transform(hit_list, lambda t: F.try_element_at(m, t))
    shared = _packed(terms, [labels[t] for t in terms])

    def look_up(lists: pd.Series) -> pd.Series:
        packed, known = shared.value
        sizes = [0 if values is None else len(values) for values in lists]
        places = packed.places([v for values in lists if values is not None for v in values]).tolist()
        found = iter([known[place] if place >= 0 else None for place in places])
        return pd.Series([[next(found) for _ in range(size)] for size in sizes], index=lists.index, dtype=object)

    return F.when(hit_list.isNotNull(), F.pandas_udf(look_up, "array<string>")(hit_list))


def terms_at(places: Column, terms: Sequence[str]) -> Column:
    """The terms at the given places, from 0, of a list of distinct terms in code-point order."""
    if len(terms) <= MAP_MAX_TERMS:
        known = F.array(*[F.lit(t) for t in terms]).cast("array<string>")
        return F.transform(places, lambda i: F.element_at(known, (i + 1).cast("int")))
    shared = _packed(terms)

    def look_up(lists: pd.Series) -> pd.Series:
        return pd.Series([[shared.value[0].term(int(i)) for i in values] for values in lists], index=lists.index, dtype=object)

    return F.pandas_udf(look_up, "array<string>")(places)


def hits_by_join(df: DataFrame, text_col: str, lexicon: DataFrame, key: str,
                 out_col: str = "hits", term_col: str = "term") -> DataFrame:
    """Exact hits without collecting the lexicon.

    Every substring of the text whose length equals some term length is
    produced and equi-joined on (length, substring) to the lexicon, so the
    work is a shuffle join that grows with the text, not a broadcast that
    grows with the lexicon.  ``key`` must identify rows of ``df``.
    """
    lex = lexicon.select(F.col(term_col).alias("_term")).where(F.col("_term").isNotNull()).distinct()
    lex = lex.select("_term", F.length("_term").alias("_n"))
    lengths = sorted(r["_n"] for r in lex.select("_n").distinct().collect())
    src = df.select(F.col(key).alias("_k"), F.col(text_col).alias("_t")).where(~_no_text(F.col("_t")))
    with_n = src.select("_k", "_t", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_n"))
    with_n = with_n.where(F.length("_t") >= F.col("_n"))
    grams = with_n.select(
        "_k", "_n",
        F.explode(F.sequence(F.lit(1), F.length("_t") - F.col("_n") + 1)).alias("_p"), "_t")
    grams = grams.select("_k", "_n", F.expr("substring(_t, _p, _n)").alias("_term"))
    matched = grams.join(lex, ["_n", "_term"], "inner").select("_k", "_term").distinct()
    per_row = matched.groupBy("_k").agg(F.array_sort(F.collect_list("_term")).alias(out_col))
    out = df.join(per_row, df[key] == per_row["_k"], "left").drop("_k")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), empty_hits()))


def tier_lookup(hit_list: Column, tiers: dict[str, str], wanted: str,
                default: str = "p2") -> Column:
    """The hits whose tier is ``wanted``; terms without a tier count as ``default``."""
    if not tiers:
        return hit_list if wanted == default else F.filter(hit_list, lambda t: F.lit(False))
    tiered = F.zip_with(hit_list, labels_of(hit_list, tiers), lambda t, tier: F.struct(t.alias("term"), tier.alias("tier")))
    return F.filter(tiered, lambda x: F.coalesce(x["tier"], F.lit(default)) == wanted)["term"]


def with_hits(df: DataFrame, text: Column, lexicon: DataFrame, out: str = "hits",
              terms: Sequence[str] | None = None, max_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Add the hits of ``text`` as ``out``, choosing the matcher by size.

    A lexicon within ``max_terms`` is collected and matched in each task; a
    larger one is matched with :func:`hits_by_join`, after numbering the
    rows and checkpointing them so both sides of the join see the same
    numbers.
    """
    try:
        if terms is None:
            terms = collect_terms(lexicon, max_terms=max_terms)
        return df.withColumn(out, hits(text, terms, spark=df.sparkSession))
    except LexiconTooLarge:
        from vigil.session import checkpoint_root

        checkpoint_root(df.sparkSession)
        keyed = df.withColumns({"_row": F.monotonically_increasing_id(), "_text": text}).checkpoint(eager=True)
        return hits_by_join(keyed, "_text", lexicon, "_row", out).drop("_row", "_text")
