"""The training-text operators over a data folder: each function takes
``(spark, folder)`` and returns a result per row of its whole table."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (bpe, clusters, decontaminate, divergence, language_id, near_duplicates, repeats, surrogates, top_k, toxicity, url_filter,
                       warc)
from vigil.session import new_run_dir
from vigil.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Rows that a Python worker gets at once: Spark's default of 10,000 whole texts takes hundreds of megabytes.
BATCH_ROWS = 1000
HOST_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _remainder(modulus: int) -> Column:
    """Rows are held out by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """The ranks in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


def small_batches(spark: SparkSession) -> None:
    """Lets Python workers of this session take at most ``BATCH_ROWS`` rows at once; a lower setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = [url_filter.host_rule(rule, verdict) for rule, verdict in HOST_RULES.items()]
    rules += [url_filter.pattern_rule(line) for line in url_filter.DEFAULT_PATTERNS]
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    documents, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    lexicon = toxicity.learn_lexicon(documents, labels.where(_remainder(5) != 0))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out")
    return toxicity.score_texts(documents, lexicon).select("doc_id", held_out, "score", "predicted")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and list the records read back from them."""
    archives = f"{new_run_dir(spark, 'archives')}/{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), archives)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return (warc.read_archives(spark, archives, payloads=False).where("kind = 'record'")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again."""
    small_batches(spark)
    ranks = vocabulary(spark)
    coded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_ids(coded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    small_batches(spark)
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in every document by surrogates, under the session's secret key."""
    done = surrogates.replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), surrogates.secret_key(spark))
    return done.select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by inner product of whole 256ths."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = (vectors.where(top_k.usable(F.col("embedding")))
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("embedding")))
    return top_k.top_k(whole, F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in every document, and whether they taint it."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(documents.where(_remainder(4) != 2))
    return language_id.identify_language(documents, profiles).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the 50-byte strings that earlier documents hold."""
    small_batches(spark)
    done = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_term_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the terms of each source depart from its language and from other sources."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Put every vector of 64 numbers into one of 16 clusters, in whole 64ths."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = (vectors.where(top_k.usable(F.col("embedding")) & (F.size("embedding") == 64))
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("embedding")))
    found = clusters.cluster_vectors(whole, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids)]
    inertia = {r["cluster"]: r["inertia"] for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    named = spark.createDataFrame([(*digest, inertia.get(digest[0]), sum(inertia.values())) for digest in digests],
                                  "cluster int, centroid_sha256 string, cluster_inertia long, inertia long")
    return found.rows.join(F.broadcast(named), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
