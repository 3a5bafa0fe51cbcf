"""Ready-made jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame.

Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import (decontamination, language_id, licenses, near_dedup, packing, quality_rules, sharding, token_counts,
                            topk, toxicity)
from tenderlens.llm.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a label is kept out of training, for one document in three."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    machine = toxicity.fit(docs, training_labels(spark, folder))
    return toxicity.toxicity_scores(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of which ones."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.license_notices(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.try_element_at("places", F.lit(1)).alias("first_word"), F.try_element_at("places", F.lit(-1)).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = topk.integer_vectors(read_table(spark, folder, "embeddings"))
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page."""
    profiles = language_id.learn_profiles(read_table(spark, folder, "documents"))
    found = language_id.identify_languages(language_id.page_evidence(read_table(spark, folder, "pages")), profiles)
    return found.withColumnRenamed("id", "page_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens packed from all documents."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary(packing.VOCABULARY))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(read_table(spark, folder, "documents"), vocabulary(token_counts.VOCABULARY))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the documents with near-equal bytes."""
    return sharding.balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes them and the perplexity band of its language."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"))
