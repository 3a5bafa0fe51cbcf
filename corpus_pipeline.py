"""From raw documents to training sequences, in five stages.

Documents in no known language go, then toxic ones, then all but one of each group of near
duplicates, then those that repeat benchmark items.  What is left is packed into sequences.
Each stage takes and returns documents with all their columns; the last returns packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import decontamination, language_id, near_dedup, packing, toxicity
from tenderlens.llm.queries import training_labels, vocabulary
from tenderlens.llm.tables import read_table, without_ids
from tenderlens.session import shared_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language stays in doubt."""
    evidence = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                           F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    found = language_id.identify_languages(evidence, language_id.learn_profiles(docs))
    return without_ids(docs, found.where("not accepted").select(F.col("id").alias("doc_id")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    machine = toxicity.fit(docs, training_labels(spark, sf_dir))
    scores = toxicity.toxicity_scores(docs, machine)
    return without_ids(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = near_dedup.near_duplicate_groups(docs)
    once = without_ids(docs, groups.where("not kept"))
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return once
    return without_ids(once, repeated).unionByName(
        once.join(repeated, "doc_id", "left_semi").select(once.columns).dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark items."""
    found = decontamination.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, found.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(docs, vocabulary(packing.VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written before the next one starts."""
    folder = f"{shared_work_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
