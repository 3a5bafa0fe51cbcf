"""Queries that help people review buyers' tenders: outcomes, winning streaks and leftover repeats."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.text import vendor_name_key
from tenderlens.operators import model
from tenderlens.plans.served import ServedTables


def _named(tender_id: str = "tender_id") -> Column:
    return F.coalesce(F.trim(tender_id) != "", F.lit(False))


def buyer_tender_outcomes(t: ServedTables) -> DataFrame:
    """Per buyer: tenders, how many were cancelled, re-tendered or awarded, and the median days to award.

    A tender is all notices with one tender id; buyer and status are those of the latest scrape.
    """
    latest = F.max_by(F.struct("org_id", F.lower(F.trim("status")).alias("status")),
                      F.struct(F.coalesce("scraped_at", F.lit("")), -F.col("internal_id")))
    tenders = t.fact_tender.where(_named()).groupBy("tender_id").agg(
        latest.alias("last"), F.min("epublished_at").alias("published"))
    awarded = t.fact_award.where(_named()).groupBy("tender_id").agg(
        F.lit(1).alias("awarded"), F.min("contract_at").alias("contract"))
    days = F.datediff(F.col("contract").cast("date"), F.col("published").cast("date"))
    return (tenders.join(awarded, "tender_id", "left").where("last.org_id is not null")
            .groupBy(F.col("last.org_id").alias("org_id")).agg(
                F.count("*").alias("n_tenders"), F.count_if(F.col("last.status") == "cancelled").alias("n_cancelled"),
                F.count_if(F.col("last.status") == "retender").alias("n_retendered"),
                F.count("awarded").alias("n_awarded"), F.median(days).alias("median_days")))


def buyer_vendor_repeat_wins(t: ServedTables) -> DataFrame:
    """Per buyer and vendor: wins, the longest run of wins in a row, and runs of two or more.

    Wins are put in order within each month of a buyer.  Only a month's first and last run can go on
    in another month, so only these are joined across months, and no task orders all of a buyer's wins.
    """
    facts = t.fact_award.withColumn("vendor_id", model.vendor_id_by_name("winner_name_raw"))
    tender = F.when(_named(), F.col("tender_id")).otherwise(F.concat(F.lit(" "), F.col("internal_id").cast("string")))
    wins = (facts.where("org_id is not null and vendor_id is not null and closing_at is not null")
            .groupBy("org_id", "vendor_id", tender.alias("tender")).agg(F.min(F.struct("closing_at", "internal_id")).alias("at"))
            .select("org_id", "vendor_id", "at", F.date_trunc("month", "at.closing_at").alias("month")))

    def runs(df: DataFrame, part: list[str], order: list[str], breaks: Column) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*order)
        new = F.coalesce((F.lag("vendor_id").over(w) != F.col("vendor_id")) | breaks, F.lit(True))
        return df.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(w))

    in_month = (runs(wins, ["org_id", "month"], ["at"], F.lit(False)).groupBy("org_id", "month", "run", "vendor_id")
                .agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    of_month = in_month.groupBy("org_id", "month").agg(F.max("run").alias("runs"))
    placed = in_month.join(of_month, ["org_id", "month"])
    edge = (F.col("run") == 1) | (F.col("run") == F.col("runs"))
    # A month's last run does not continue its first one when others lie between.
    apart = (F.col("run") > 1) & (F.col("runs") > 2)
    joined = (runs(placed.where(edge), ["org_id"], ["first"], apart)
              .groupBy("org_id", "run", "vendor_id").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    every = placed.where(~edge).select("org_id", "vendor_id", "n", "first", "last").unionByName(
        joined.select("org_id", "vendor_id", "n", "first", "last"))
    longest = F.min(F.struct((-F.col("n")).alias("n"), "first", "last"))
    return (every.groupBy("org_id", "vendor_id").agg(F.sum("n").alias("n_wins"), longest.alias("long"),
                                                      F.count_if(F.col("n") > 1).alias("n_runs"))
            .join(t.dim_vendor.select("vendor_id", F.col("name_raw").alias("vendor")), "vendor_id", "left")
            .select("org_id", "vendor_id", "vendor", "n_wins", (-F.col("long.n")).alias("longest_run"), "n_runs",
                    F.col("long.first.closing_at").alias("run_start"), F.col("long.last.closing_at").alias("run_end")))


REPEAT_FACTS = ("winner", "contract_value_inr", "contract_at", "bids_received")


def residual_duplicate_awards(t: ServedTables) -> DataFrame:
    """Awards that still repeat another one: same buyer, tender and title, and no fact that differs.

    A missing fact differs from nothing.  Awards with equal facts form a class; each class is matched
    with every way of leaving out facts of the others, so no pairs within a tender are compared.
    Tenders whose awards all have equal facts need no such match.
    """
    name = vendor_name_key("winner_name_raw")
    rows = t.fact_award.where(_named() & F.col("org_id").isNotNull()).select(
        "internal_id", "org_id", "tender_id", "title", F.when(name != "", name).otherwise(F.col("winner_name_raw")).alias("winner"),
        *REPEAT_FACTS[1:], F.when(~F.col("value_is_suspect"), F.col("contract_value_inr")).alias("repeated_value"))

    def key(facts: Iterable[str]) -> Column:
        return F.unhex(F.sha2(F.to_json(F.struct("org_id", "tender_id", "title", *facts)), 256))

    rows = rows.select("internal_id", "repeated_value", key(()).alias("tender"), key(REPEAT_FACTS).alias("key"),
                       "org_id", "tender_id", "title", *REPEAT_FACTS)
    firsts = rows.groupBy("key").agg(F.min("internal_id").alias("first_id"))
    # Only where the awards of a tender differ can one class cover another.
    facts = F.xxhash64("key")
    mixed = rows.groupBy("tender").agg(F.min(facts).alias("low"), F.max(facts).alias("high")).where("low < high")
    subsets = [[f for i, f in enumerate(REPEAT_FACTS) if not n >> i & 1] for n in range(1, 1 << len(REPEAT_FACTS))]
    partial = (rows.join(mixed.select("tender"), "tender", "left_semi")
               .select("key", "internal_id", F.explode(F.array_distinct(F.array(*[key(s) for s in subsets]))).alias("covers"))
               .where("covers <> key").groupBy("key", "covers").agg(F.min("internal_id").alias("first_id")))
    whole = firsts.join(partial.select(F.col("covers").alias("key")), "key", "left_anti")
    kept = whole.unionByName(partial.join(whole.select("key"), "key", "left_semi").select(F.col("covers").alias("key"), "first_id"))
    best = kept.groupBy("key").agg(F.min("first_id").alias("repeats_id"))
    return (rows.select("internal_id", "repeated_value", "key").join(best, "key").where("internal_id <> repeats_id")
            .select("internal_id", "repeats_id", "repeated_value"))
