"""Readers for the raw scrape tables, the company register and the region lookups."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.sources import schemas as S


def table_path(base_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    ``base_dir`` is a folder of ``<name>.parquet`` tables, or a mapping from
    table name to an already opened DataFrame.  Declaring the schema
    keeps a build stable when a scrape export drifts, and lets Spark prune
    columns and push filters into the Parquet scan.
    """
    if isinstance(base_dir, Mapping):
        return base_dir[name]
    schema = S.RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_company_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a register export in its original CSV form (header row, quoted fields)."""
    return (spark.read.schema(S.COMPANY_REGISTER)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .csv(path))


def ingest_company_register(register: DataFrame) -> DataFrame:
    """Typed register with only the six columns the crosswalk uses.

    The e-mail column and the ten other unused columns are dropped before
    anything else happens, so personal data never reaches an output.
    """
    return register.select(
        F.col("CORPORATE_IDENTIFICATION_NUMBER").alias("cin"),
        F.col("COMPANY_NAME").alias("company_name"),
        F.col("COMPANY_STATUS").alias("status"),
        F.try_to_date(F.col("DATE_OF_REGISTRATION"), "d-M-yyyy").alias("reg_date"),
        F.col("REGISTERED_STATE").alias("reg_state"),
        F.col("PAIDUP_CAPITAL").cast("double").alias("paidup_capital"),
    )


def empty_register(spark: SparkSession) -> DataFrame:
    """A register with no rows, for builds run without one."""
    return spark.createDataFrame([], S.COMPANY_REGISTER)
