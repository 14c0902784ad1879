"""From raw documents to token ids: the stages of a training corpus.

Every stage takes ``(spark, docs, folder)``: the documents that the stage
before it kept, and the folder with the other tables.  Its result is written as
Parquet and read again for the next stage.  All but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, decontaminate, language_id, near_duplicates, surrogates
from vigil.llm.components import save
from vigil.llm.queries import small_batches, vocabulary
from vigil.session import new_run_dir
from vigil.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter and puts the predicted language in ``lang``, which stays as it is if no text has a label to learn from."""
    small_batches(spark)
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(docs, profiles).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of least id in each group of near duplicates."""
    small_batches(spark)
    dropped = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of whose words at least a twentieth stand in benchmark items."""
    found = decontaminate.find_contamination(docs, read_table(spark, folder, "benchmark"))
    tainted = found.where((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).select("doc_id")
    return docs.join(tainted, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts surrogates in place of personal data and counts the characters again."""
    small_batches(spark)
    done = surrogates.replace_personal_data(docs, surrogates.secret_key(spark))
    return done.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; ``round_trip`` tells whether they decode to its text."""
    small_batches(spark)
    ranks = vocabulary(spark)
    coded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data surrogates", replace_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs, scratch = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, folder), scratch, str(i))
    return docs
