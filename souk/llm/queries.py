"""Text-corpus jobs over a folder of corpus tables.

Each takes (spark, folder) and applies one operator to the whole
``documents`` or ``pages`` table of that folder.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.contamination import contaminated_documents
from souk.llm.languages import identify_languages, learn_languages
from souk.llm.main_text import extract_main_text
from souk.llm.manifest import dataset_manifest, row_digest
from souk.llm.near_duplicates import near_duplicate_groups
from souk.llm.pseudonyms import pseudonymise
from souk.llm.repeated_bytes import remove_repeated_bytes
from souk.llm.repeated_phrases import remove_repeated_phrases
from souk.llm.search import best_documents
from souk.llm.sharding import shard_documents
from souk.llm.subwords import encode_documents
from souk.llm.toxicity import learn_toxicity, tag_toxicity

SHARDS = 16


def pseudonym_key(spark: SparkSession) -> str:
    """Secret of the pseudonyms, from the session setting ``spark.souk.pseudonymKey``."""
    return spark.conf.get("spark.souk.pseudonymKey", "souk")


def tokenizer_file() -> str:
    """Tokenizer with end-of-word marks in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark), count="n_replaced")


def documents_without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing runs of 20 words that occurred earlier."""
    return remove_repeated_phrases(spark.read.parquet(f"{folder}/documents.parquet"), length=20)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing all strings of 200 bytes that occur more than once."""
    return remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"), length=200)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, percent=80)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), SHARDS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the items."""
    return contaminated_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, by source, and a test of the proofs.

    For every fifth document the test folds the digest of a tampered row, its
    text in lower case.  ``verified`` tells whether the root came out again.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ("source", "lang", "n_chars", "text")
    tampered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        "doc_id", "source", row_digest("doc_id", *columns).alias("leaf"), F.when(fifth, tampered).alias("text"), "lang", "n_chars"
    ).select("doc_id", "source", "leaf", F.when(fifth, row_digest("doc_id", *columns)).alias("tampered"))
    found = dataset_manifest(leaves, "doc_id", "source", "leaf", "tampered")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its passages; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    return tag_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return best_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), k=20
    )
