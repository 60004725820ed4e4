"""Prepare a text corpus for training: filter, clean and encode documents.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder of corpus
tables) and works on every document its predecessor kept; all but the last
return the columns of ``documents``.  ``run`` writes each step's result to the
shared checkpoint folder before the next one reads it, so a step survives lost
executors and is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.contamination import without_contamination
from souk.llm.languages import UNDETERMINED, identify_languages, learn_languages, letters_only
from souk.llm.near_duplicates import near_duplicate_groups
from souk.llm.pseudonyms import pseudonymise
from souk.llm.queries import pseudonym_key, tokenizer_file
from souk.llm.scratch import settled
from souk.llm.subwords import encode_documents


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those with no text or no letters."""
    model = learn_languages(docs)
    if not model.languages:  # no labels to learn from
        return docs.where(letters_only(F.col("text")) != "")
    identified = identify_languages(docs, model, "_language", "_score")
    return identified.where(F.col("_language") != UNDETERMINED).drop("_language", "_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Ids may be missing or repeated, so rows are grouped by a key of their own.
    """
    keyed = settled(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "component_id")
        .join(keyed.select("_row", "doc_id"), "_row")
        .groupBy("component_id")
        .agg(best.alias("best"))
        .select("best._row")
    )
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    return without_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonymise(docs, pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts as token ids and check them by decoding."""
    return encode_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
