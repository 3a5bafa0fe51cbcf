"""Link vendors to the company register by a conservative company-name key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.text import company_name_key

REGISTER_COLUMNS = ("cin", "company_name", "status", "reg_date", "reg_state", "paidup_capital")


def company_name_keys(register: DataFrame) -> DataFrame:
    """Every typed register row with its conservative name key ``nm`` (duplicates kept)."""
    return register.select("cin", "company_name", company_name_key("company_name").alias("nm"))


def collapse_register(register: DataFrame) -> DataFrame:
    """One representative company per name key, and how many register rows share the key.

    Preference: status ``ACTV``, then the newest registration (NULL last), then
    the smallest company id.  One aggregation picks the row and counts the
    namesakes, with a partial aggregate before the shuffle, so a very common
    name does not gather its rows in one task.
    """
    keyed = register.withColumn("nm", company_name_key("company_name")).where(F.col("nm").isNotNull())
    pick = F.struct(
        F.when(F.col("status") == "ACTV", F.lit(0)).otherwise(F.lit(1)).alias("k_status"),
        F.col("reg_date").isNull().alias("k_undated"),
        F.negative(F.unix_date("reg_date")).alias("k_newest"),
        *[F.col(c) for c in REGISTER_COLUMNS],
    )
    grouped = keyed.groupBy("nm").agg(F.min(pick).alias("p"), F.count(F.lit(1)).alias("mca_namesakes"))
    return grouped.select("nm", *[F.col("p").getField(c).alias(c) for c in REGISTER_COLUMNS],
                          "mca_namesakes")


def match_vendors_to_register(dim_vendor: DataFrame, register: DataFrame) -> DataFrame:
    """Vendors whose conservative name key equals a register company's key, with that company."""
    collapsed = collapse_register(register)
    vendors = (dim_vendor.select("vendor_id", "name_raw", company_name_key("name_raw").alias("nm"))
               .where(F.col("nm").isNotNull()))
    return vendors.join(collapsed, "nm", "inner").select(
        "vendor_id", "name_raw", *REGISTER_COLUMNS, "mca_namesakes", F.lit("exact").alias("match_type"))


def is_dead_status(status) -> F.Column:
    """True for register statuses of companies that no longer trade."""
    c = F.col(status) if isinstance(status, str) else status
    return c.isin(*R.DEAD_COMPANY_STATUSES)
