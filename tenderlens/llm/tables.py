"""Reading tables and cutting lineage for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.session import shared_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder and read it from there.

    Later steps then start from files that outlive any executor.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def with_ids(rows: DataFrame, wanted: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is among the ``wanted``; few ids are sent to the rows, which then need no shuffle."""
    wanted = settle(wanted.select("doc_id").distinct())
    return rows.join(F.broadcast(wanted) if wanted.count() <= broadcast_rows else wanted, "doc_id", "left_semi")


def without_ids(docs: DataFrame, rejected: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is among the ``rejected``; NULL ids stay.

    The ids are counted first: few enough, they are sent to the documents, which then need no shuffle.
    """
    rejected = settle(rejected.select("doc_id").where("doc_id is not null").distinct())
    few = rejected.count() <= broadcast_rows
    return docs.join(F.broadcast(rejected) if few else rejected, "doc_id", "left_anti")
