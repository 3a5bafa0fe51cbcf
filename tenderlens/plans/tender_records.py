"""Tenders as a whole: one nested record of notices and awards each, and their history across scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators import model
from tenderlens.operators.staging import is_standard_tender_id
from tenderlens.plans.tables import Tables

NOTICE_FIELDS = ("internal_id", "status", "epublished_at", "bid_end_at", "emd_inr", "has_corrigendum")
AWARD_FIELDS = ("internal_id", "vendor_id", "winner_name_raw", "contract_at", "bids_received", "contract_value_inr")


def _record_id(kind: str) -> Column:
    """The tender's standard id; other ids count within one buyer only, and a row without either stands alone."""
    named = F.coalesce(F.col("tender_id") != "", F.lit(False))
    return (F.when(named & is_standard_tender_id("tender_id"), F.col("tender_id"))
            .when(named & F.col("org_id").isNotNull(), F.concat_ws("/", "org_id", "tender_id"))
            .otherwise(F.concat(F.lit(f"{kind}/"), F.col("internal_id").cast("string"))))


def tender_records(t: Tables) -> DataFrame:
    """One record per tender with its notices and awards; each notice and each award stands in exactly one record.

    Buyer and title are those of the notice that represents the tender or, without notices, of the award with the lowest id.
    """
    first = (~F.coalesce("has_detail", F.lit(False)), F.col("epublished_at").isNull(), F.col("epublished_at"))
    notices = t.fact_tender.select(
        _record_id("notice").alias("record_id"), F.struct(*NOTICE_FIELDS).alias("notice"),
        F.struct(*[c.alias(f"by_{i}") for i, c in enumerate(first)], "internal_id", "org_id", "title").alias("notice_head"))
    awards = t.fact_award.withColumns({
        "vendor_id": model.vendor_id_by_name("winner_name_raw"),
        "contract_value_inr": F.when(~F.col("value_is_suspect"), F.col("contract_value_inr")),
    }).select(_record_id("award").alias("record_id"), F.struct(*AWARD_FIELDS).alias("award"),
              F.struct("internal_id", "org_id", "title").alias("award_head"))
    found = notices.unionByName(awards, allowMissingColumns=True).groupBy("record_id").agg(
        F.min("notice_head").alias("n"), F.min("award_head").alias("a"),
        F.array_sort(F.collect_list("notice")).alias("notices"), F.array_sort(F.collect_list("award")).alias("awards"))
    head = {c: F.when(F.col("n").isNotNull(), F.col("n")[c]).otherwise(F.col("a")[c]).alias(c) for c in ("org_id", "title")}
    return found.select("record_id", head["org_id"], head["title"], "notices", "awards")


def publish_tender_records(t: Tables, path: str) -> DataFrame:
    """Write the records as JSON, one per line, in place of the folder's earlier version; returns them as read back."""
    records = tender_records(t)
    records.write.mode("overwrite").json(path)
    return t.spark.read.schema(records.schema).option("mode", "FAILFAST").json(path)


TRACKED = ("status", "bid_end_at", "emd_inr", "tender_fee_inr", "has_corrigendum")


def tender_change_history(t: Tables) -> DataFrame:
    """One row per version of a tender: what its notice said, from which scrape on, and how far the deadline moved.

    Scrapes follow each other by scrape time, those without one first.  What a scrape lacks is taken from the one before, so
    gaps are no changes, and scrapes that then agree are one version.
    """
    scrapes = t.fact_tender.where("tender_id <> ''").select("tender_id", "scraped_at", "internal_id", *TRACKED)
    order = Window.partitionBy("tender_id").orderBy(F.asc_nulls_first("scraped_at"), "internal_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = scrapes.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in TRACKED}).withColumn("said", F.struct(*TRACKED))
    # The first scrape has none before it, and a struct is never NULL, so it always starts a version.
    changed = filled.withColumn("starts", ~F.col("said").eqNullSafe(F.lag("said").over(order)))
    versions = (changed.withColumn("version", F.sum(F.col("starts").cast("int")).over(so_far).cast("int"))
                .groupBy("tender_id", "version").agg(
                    F.max(F.when(F.col("starts"), F.col("scraped_at"))).alias("valid_from"),
                    F.count("*").alias("n_scrapes"), F.first("said").alias("said")))
    in_turn = Window.partitionBy("tender_id").orderBy("version")
    shift = F.datediff(F.col("said.bid_end_at").cast("date"), F.lag("said.bid_end_at").over(in_turn).cast("date"))
    return versions.select("tender_id", "version", "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"), "n_scrapes",
                           "said.*", shift.cast("bigint").alias("deadline_shift_days"))
