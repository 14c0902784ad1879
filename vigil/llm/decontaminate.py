"""Benchmark decontamination: which words of which documents also stand in test items.

A document is hit wherever ``span`` consecutive words of an item occur in it,
or all words of a shorter item.  Candidates come from winnowing.  Texts become
hashes of word k-grams, and of every sliding window of grams only the least
hash is kept as a fingerprint.  Items slide their window by one gram and
documents by ``STEP``, with windows so long that every shared span holds a
window of the document; both sides keep the same gram of it.  Joined
fingerprints say where an item may lie in a document, and comparing the words
there extends them to exact hits.

Only DataFrame functions are used.  Arrays that later steps read many times
pass through a generator, since the optimizer would otherwise copy their
expressions into every use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 13
GRAM = 5
STEP = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The low bits of a fingerprint hold its place, which also settles ties; no text has more words.
PLACE_BITS = 30


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), lambda w: w != "")


def _once(value: Column) -> Column:
    return F.explode(F.array(value))


def _grams(hashes: str, length: int) -> Column:
    """Hash of the ``length`` words from each place on, with the place in the low bits."""
    def gram(i: Column) -> Column:
        code = F.xxhash64(*[F.get(hashes, i + j) for j in range(length)], F.lit(length))
        return code.bitwiseAND(F.lit(-(1 << PLACE_BITS))).bitwiseOR(i.cast("long"))
    return F.when(F.size(hashes) >= length, F.transform(F.sequence(F.lit(0), F.size(hashes) - length), gram))


def _least(grams: str, window: int, step: int) -> Column:
    """The least gram of every window."""
    return F.when(F.size(grams) >= window, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(grams) - (window - 1), F.lit(step)), lambda i: F.array_min(F.slice(grams, i, window)))))


def fingerprints(rows: DataFrame, span: int, step: int, short: list[int]) -> DataFrame:
    """``key, code, place`` of each row's fingerprints; rows have ``key`` and ``hashes`` of their words.

    ``short`` lists lengths under ``span`` whose every gram is a fingerprint as well."""
    window = span - GRAM + 1 - (STEP - 1)
    kept = rows.select("key", "hashes", _once(_grams("hashes", GRAM)).alias("grams")).select(
        "key", F.explode(_least("grams", window, step)).alias("f"))
    for length in short:
        kept = kept.unionByName(rows.select("key", F.explode(_grams("hashes", length)).alias("f")))
    return kept.select("key", F.col("f").bitwiseAND(F.lit(-(1 << PLACE_BITS))).alias("code"),
                       F.col("f").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int").alias("place"))


def find_contamination(documents: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", span: int = SPAN) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` words, and ``items``, the
    ids (as text, sorted, distinct) of items that occur in it.

    Null and empty texts have no words and items without words fit nothing.
    Repeated items count once, repeated documents keep their rows, and an item
    without an id can hit words but is not listed.  Other columns are left out.

    Items meet documents in joins on fingerprints and on keys.  Spark
    broadcasts their side when its size permits and shuffles otherwise.  The
    driver collects the distinct lengths of short items, fewer than ``span``."""
    if span < GRAM + STEP:
        raise ValueError(f"span must be at least {GRAM + STEP} words")
    tests = (items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(item_text)).alias("item_words"))
             .where(F.size("item_words") > 0).distinct().withColumn("key", F.xxhash64("item", "item_words")))
    short = sorted(r["n"] for r in tests.select(F.size("item_words").alias("n")).where(F.col("n") < span).distinct().collect())
    hashed = F.transform("words", lambda w: F.xxhash64(w))
    test_rows = tests.select("key", _once(F.transform("item_words", lambda w: F.xxhash64(w))).alias("hashes"))
    test_prints = fingerprints(test_rows.where(F.size("hashes") >= span), span, 1, [])
    for length in short:
        test_prints = test_prints.unionByName(fingerprints(test_rows.where(F.size("hashes") == length), span, 1, [length])
                                              .where(F.col("place") == 0))
    docs = documents.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    doc_prints = fingerprints(docs.select(F.col("doc").alias("key"), _once(words_of(F.col("text"))).alias("words"))
                              .select("key", _once(hashed).alias("hashes")), span, STEP, short)
    found = (doc_prints.withColumnsRenamed({"key": "doc", "place": "at"}).join(test_prints, "code")
             .select("doc", "key", (F.col("at") - F.col("place")).alias("shift")).distinct()
             .join(tests, "key").groupBy("doc").agg(F.collect_list(F.struct("item", "item_words", "shift")).alias("found")))

    def starts(c: Column) -> Column:
        """Places in the document where a window of the item begins, as it lies at its shift."""
        n = F.least(F.size(c["item_words"]), F.lit(span))
        return F.filter(
            F.sequence(F.greatest(F.lit(0), -c["shift"]), F.greatest(F.lit(0), -c["shift"], F.size(c["item_words"]) - n)),
            lambda s: (s + n <= F.size(c["item_words"])) & (F.slice("words", s + c["shift"] + 1, n) == F.slice(c["item_words"], s + 1, n)))

    hits = F.filter(F.transform("found", lambda c: F.struct(
        c["item"].alias("item"), F.least(F.size(c["item_words"]), F.lit(span)).alias("n"), c["shift"].alias("shift"),
        starts(c).alias("starts"))), lambda h: F.size(h["starts"]) > 0)
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.flatten(F.transform(
        h["starts"], lambda s: F.sequence(s + h["shift"], s + h["shift"] + h["n"] - 1))))))
    other = found.withColumnRenamed("doc", "found_doc")
    return (docs.join(other, F.col("doc").eqNullSafe(F.col("found_doc")), "left")
            .select("doc", "found", _once(words_of(F.col("text"))).alias("words"))
            .select("doc", F.size("words").cast("long").alias("n_words"), _once(F.when(F.col("found").isNotNull(), hits)).alias("hits"))
            .select(F.col("doc").alias(id), "n_words",
                    F.coalesce(F.when(F.col("hits").isNotNull(), F.size(covered)), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item"])))),
                               F.array().cast("array<string>")).alias("items")))
