"""Links from awards to notices where tender ids fail, by buyer and title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.text import blank_to_null
from tenderlens.operators import model
from tenderlens.operators.staging import is_standard_tender_id
from tenderlens.plans.tables import Tables
from tenderlens.rules import DEFAULT_RULES

NOTICE_FIELDS = ("bid_window_days", "emd_inr", "tender_fee_inr", "has_corrigendum")


def _by_title(awards: DataFrame, notices: DataFrame) -> DataFrame:
    """``internal_id, found``: the notice of each award's buyer and title, where all candidates are one tender.

    Awards and notices of a buyer and title stand in the order of time, and each award looks at what was published
    up to its contract date through running extremes, so candidates are never paired with awards one by one.
    """
    place = ["org_id", F.lower("title").alias("title")]
    # A notice without a tender id is a tender of its own.
    tender = F.struct(blank_to_null(F.col("tender_id")).alias("id"), F.when(F.coalesce("tender_id", F.lit("")) == "", F.col("internal_id")).alias("row"))
    rank = F.struct((~F.col("has_detail")).alias("bare"), "epublished_at", F.col("internal_id").alias("notice_id"), *NOTICE_FIELDS)
    published = notices.select(*place, F.col("epublished_at").alias("at"), is_standard_tender_id("tender_id").alias("standard"),
                               tender.alias("tender"), rank.alias("notice"))
    signed = awards.select(*place, F.col("contract_at").alias("at"), is_standard_tender_id("tender_id").alias("standard"), "internal_id")
    known = published.unionByName(signed, allowMissingColumns=True).where("org_id is not null and title is not null and at is not null")
    so_far = Window.partitionBy("org_id", "title").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Two different standard ids name different tenders, so an award with one only takes notices without.
    usable = {"any": F.lit(True), "other": ~F.col("standard")}
    running = known.select("internal_id", "standard", *[
        pick(F.when(ok, F.col(column))).over(so_far).alias(f"{name}_{kind}") for kind, ok in usable.items()
        for name, pick, column in (("first", F.min, "tender"), ("last", F.max, "tender"), ("notice", F.min, "notice"))])
    first, last, notice = (F.when(F.col("standard"), F.col(f"{name}_other")).otherwise(F.col(f"{name}_any")) for name in ("first", "last", "notice"))
    return running.where("internal_id is not null").select("internal_id", F.when(first == last, notice).alias("found")).where("found is not null")


def recover_notice_links(t: Tables) -> DataFrame:
    """Every award with its notice, how it was found, and the risk score that follows.

    ``link_kind`` is ``tender_id`` for awards whose id a notice has; ``title`` where buyer and title, apart from letter
    case, lead to a single tender published by the contract date; else ``none``.  Several tenders are never guessed among.
    """
    notices = t.notices.select(F.col("tender_id").alias("n_tender_id"), F.col("internal_id").alias("notice_id"), *NOTICE_FIELDS)
    awards = t.fact_award.select("internal_id", "tender_id", "org_id", "title", "contract_at", "bids_received", "contract_value_inr", "value_is_suspect")
    linked = model.left_join_present_key(awards, notices, blank_to_null(F.col("tender_id")), "n_tender_id", "internal_id")
    found = linked.join(_by_title(linked.where("notice_id is null"), t.fact_tender), "internal_id", "left")
    has_id = F.col("notice_id").isNotNull()
    window, emd, fee, amended = (F.when(has_id, F.col(c)).otherwise(F.col("found")[c]) for c in NOTICE_FIELDS)
    flags = model.flag_columns(F.col("bids_received"), F.col("contract_value_inr"), F.col("value_is_suspect"), window, emd, fee, amended,
                               rules=DEFAULT_RULES)
    kind = F.when(has_id, "tender_id").when(F.col("found").isNotNull(), "title").otherwise("none")
    return found.select("internal_id", F.coalesce("notice_id", F.col("found.notice_id")).alias("notice_id"), kind.alias("link_kind"),
                        flags["risk_score"].alias("risk_score"))
