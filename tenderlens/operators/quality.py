"""Data-quality and build-check reports over the published tables.

Each report is one global aggregate per table, unpivoted into (name, value)
rows, so a metric costs a column in one scan rather than a scan of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.numeric import pct1
from tenderlens.operators.summaries import count_true


def _unpivot(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate into one (name, value) row per metric column, in the given order."""
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def linked_award_count(fact_award: DataFrame, fact_tender: DataFrame) -> DataFrame:
    """One row: awards whose tender id appears among the non-blank notice tender ids.

    Awards with a blank or NULL tender id cannot match and are filtered out
    before the semi-join, so they are never shuffled to one task.
    """
    ids = fact_tender.select("tender_id").where(F.col("tender_id").isNotNull() & (F.col("tender_id") != ""))
    cand = fact_award.select("tender_id").where(F.col("tender_id").isNotNull() & (F.col("tender_id") != ""))
    return cand.join(ids.distinct(), "tender_id", "left_semi").agg(F.count(F.lit(1)).alias("matched"))


def dq_report(fact_award: DataFrame, fact_tender: DataFrame, flag_award: DataFrame,
              dim_vendor: DataFrame, dim_org: DataFrame) -> DataFrame:
    """Nineteen coverage and parse-failure counts as (tbl, metric, v) rows."""
    fa = fact_award.agg(
        F.count(F.lit(1)).alias("rows"),
        count_true("has_detail").alias("has_detail"),
        count_true(F.col("value_quality") == "junk_magnitude").alias("vq_junk_magnitude"),
        count_true(F.col("value_quality") == "junk_sequence").alias("vq_junk_sequence"),
        count_true(F.col("value_quality") == "review").alias("vq_review"),
        count_true(F.col("value_quality") == "suspect_placeholder").alias("vq_suspect"),
        count_true("value_is_suspect").alias("value_excluded"),
        count_true("misaligned_scrape").alias("misaligned_scrape"),
        count_true(F.col("contract_value_inr").isNull()).alias("null_value"),
        count_true(F.col("bids_received").isNull()).alias("null_bids"),
    ).crossJoin(linked_award_count(fact_award, fact_tender).withColumnRenamed("matched", "matched_to_notice"))
    ft = fact_tender.agg(F.count(F.lit(1)).alias("rows"), count_true("has_detail").alias("has_detail"),
                         count_true(F.col("bid_window_days") < 7).alias("short_window"))
    fl = flag_award.agg(F.count(F.lit(1)).alias("rows"), count_true("f_single_bid").alias("single_bid"),
                        count_true("f_zero_bid").alias("zero_bid"))
    dv = dim_vendor.agg(F.count(F.lit(1)).alias("rows"))
    do = dim_org.agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        ("fact_award", fa, ["rows", "has_detail", "vq_junk_magnitude", "vq_junk_sequence", "vq_review",
                            "vq_suspect", "value_excluded", "misaligned_scrape", "null_value", "null_bids",
                            "matched_to_notice"]),
        ("fact_tender", ft, ["rows", "has_detail", "short_window"]),
        ("flag_award", fl, ["rows", "single_bid", "zero_bid"]),
        ("dim_vendor", dv, ["rows"]),
        ("dim_org", do, ["rows"]),
    ]
    out = None
    for tbl, df, names in parts:
        rows = _unpivot(df, names, "metric", "v").select(F.lit(tbl).alias("tbl"), "metric", "v")
        out = rows if out is None else out.unionByName(rows)
    return out


def notice_linkage(fact_award: DataFrame, fact_tender: DataFrame) -> DataFrame:
    """Awards in total, awards linked to a notice by tender id, and the linked share."""
    n = fact_award.agg(F.count(F.lit(1)).alias("n_awards"))
    m = linked_award_count(fact_award, fact_tender)
    return n.crossJoin(m).select("n_awards", "matched", pct1("matched", "n_awards").alias("pct"))


def flag_audit(flag_award: DataFrame) -> DataFrame:
    """Row count, each flag's count and risk-score bands of the flag table, as (m, v) rows."""
    names = ["rows", "single_bid", "zero_bid", "short_window", "low_emd", "high_fee", "corrigendum",
             "risk_score_null", "risk_score_ge_1", "risk_score_ge_5"]
    agg = flag_award.agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_true(f"f_{n}").alias(n) for n in ("single_bid", "zero_bid", "short_window", "low_emd",
                                                  "high_fee", "corrigendum")],
        count_true(F.col("risk_score").isNull()).alias("risk_score_null"),
        count_true(F.col("risk_score") >= 1).alias("risk_score_ge_1"),
        count_true(F.col("risk_score") >= 5).alias("risk_score_ge_5"))
    return _unpivot(agg, names, "m", "v")


def row_counts(tables: dict[str, DataFrame], name_col: str = "m", value_col: str = "v") -> DataFrame:
    """One (name, row count) row per table, in the given order."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias(value_col)).select(
            F.lit(name).alias(name_col), value_col)
        out = row if out is None else out.unionByName(row)
    return out


def hierarchy_audit(state_award: DataFrame, sum_state: DataFrame, sum_state_unit: DataFrame,
                    central_award: DataFrame, sum_central: DataFrame, sum_central_unit: DataFrame) -> DataFrame:
    """Row counts of both hierarchy maps and their four summaries."""
    return row_counts({
        "state_award": state_award, "state_summary": sum_state, "state_unit_summary": sum_state_unit,
        "central_award": central_award, "central_summary": sum_central,
        "central_unit_summary": sum_central_unit,
    })


def register_match_coverage(dim_vendor: DataFrame, vendor_cin: DataFrame) -> DataFrame:
    """Vendors in total, matched to the register, matched unambiguously and matched to a dead company."""
    total = dim_vendor.agg(F.count(F.lit(1)).alias("vendors_total"))
    matched = vendor_cin.agg(
        F.countDistinct("vendor_id").alias("vendors_matched"),
        count_true(F.col("mca_namesakes") == 1).alias("matched_unambiguous"),
        count_true(F.col("status").isin(*R.DEAD_COMPANY_STATUSES)).alias("matched_dead"))
    return _unpivot(total.crossJoin(matched),
                    ["vendors_total", "vendors_matched", "matched_unambiguous", "matched_dead"], "m", "v")


def check_artifacts(fact_award: DataFrame, sum_value_quality: DataFrame, sum_value_anomaly: DataFrame,
                    known_junk_id: str) -> DataFrame:
    """Four invariants over the published value-quality tables, each PASS or FAIL."""
    tiers = sum_value_quality.agg((F.count(F.lit(1)) >= 5).alias("ok"))
    only = sum_value_anomaly.agg(
        (count_true(~F.col("value_quality").isin(*R.ANOMALY_TIERS)) == 0).alias("ok"))
    listed = sum_value_anomaly.agg(
        (count_true((F.col("portal_id") == F.lit(known_junk_id))
                    & F.col("value_quality").startswith("junk")) > 0).alias("ok"))
    disclosed = fact_award.agg(
        (count_true(F.col("value_quality").isin("junk_magnitude", "junk_sequence")
                    & ~F.col("value_is_suspect")) == 0).alias("ok"))
    out = None
    for name, df in (("tiers_present", tiers), ("anomaly_tiers_only", only),
                     ("known_junk_listed", listed), ("no_junk_disclosed", disclosed)):
        row = df.select(F.lit(name).alias("check"), "ok")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("result", F.when(F.col("ok"), F.lit("PASS")).otherwise(F.lit("FAIL")))
