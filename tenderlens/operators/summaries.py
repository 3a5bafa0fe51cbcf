"""Precomputed summary tables: trends, scorecards, concentration and value quality.

Shared measures:

* ``total_value`` sums disclosed values only (``value_is_suspect`` false) and
  is NULL, not 0, when nothing is disclosed.
* Percentages are ``100 * matching / all awards`` rounded half up to one
  place; awards with an unknown bid count stay in the denominator.
* Distinct counts are exact and ignore NULL.

Every summary is a grouped aggregate with a partial aggregate before the
shuffle, so a buyer or state holding a large share of the awards costs one
pre-aggregated row per map task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.numeric import hhi_from_counts, pct1


def disclosed_total(value: str = "contract_value_inr", suspect: str = "value_is_suspect") -> Column:
    """Sum of disclosed values, NULL when none is disclosed."""
    return F.sum(F.when(~F.col(suspect), F.col(value)))


def count_true(c: Column | str) -> Column:
    """Rows where a boolean is true; NULL never counts; 0 when none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.count(F.when(c, F.lit(1)))


def sum_year(fact_award: DataFrame) -> DataFrame:
    """Awards, disclosed value and single-bid awards per listing year."""
    return (fact_award.where(F.col("award_year").isNotNull())
            .groupBy("award_year")
            .agg(F.count(F.lit(1)).alias("n_awards"),
                 disclosed_total().alias("total_value"),
                 count_true(F.col("bids_received") == 1).alias("n_single_bid")))


def sum_month(fact_award: DataFrame) -> DataFrame:
    """Award counts per calendar year and month of the contract date."""
    return (fact_award.where(F.col("contract_at").isNotNull())
            .groupBy(F.year("contract_at").alias("award_year"), F.month("contract_at").alias("award_month"))
            .agg(F.count(F.lit(1)).alias("n_awards")))


def _with_flags(fact_award: DataFrame, flag_award: DataFrame | None, *flag_cols: str) -> DataFrame:
    """Attach flag columns to awards; with ``flag_award=None`` the awards already carry them."""
    if flag_award is None:
        return fact_award
    return fact_award.join(flag_award.select("internal_id", *flag_cols), "internal_id", "left")


def sum_vendor(fact_award: DataFrame, dim_vendor: DataFrame, flag_award: DataFrame | None = None) -> DataFrame:
    """Per-vendor scorecard over awards with a resolved vendor."""
    rows = _with_flags(fact_award.where(F.col("vendor_id").isNotNull()), flag_award, "f_single_bid")
    agg = rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_awards"),
        disclosed_total().alias("total_value"),
        count_true("f_single_bid").alias("n_single_bid"),
        F.countDistinct("org_id").alias("n_orgs"))
    return (agg.join(dim_vendor.select("vendor_id", F.col("name_raw").alias("vendor_name")), "vendor_id", "left")
            .select("vendor_id", "vendor_name", "n_awards", "total_value", "n_single_bid",
                    pct1("n_single_bid", "n_awards").alias("single_bid_pct"), "n_orgs"))


def _count_index(n: Column) -> Column:
    """HHI of a buyer from its award counts per vendor, in exact integer arithmetic, rounded half up to one place."""
    return hhi_from_counts(F.sum(n.cast("decimal(38,0)") * n), F.sum(n))


def _value_index(v: Column) -> Column:
    """HHI of a buyer from its disclosed value per vendor; NULL without any value.

    The sums are exact, so the order of the rows cannot change the last place.
    """
    v = v.cast("decimal(19,2)")
    total = F.sum(v).cast("double")
    return F.when(total > 0, F.round(F.lit(10000.0) * F.sum(v * v).cast("double") / (total * total), 1))


def hhi_by_count(fact_award: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each buyer's award counts across its known vendors."""
    pairs = (fact_award.where(F.col("org_id").isNotNull() & F.col("vendor_id").isNotNull())
             .groupBy("org_id", "vendor_id").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("org_id").agg(_count_index(F.col("n")).alias("hhi_count"))


def hhi_by_value(fact_award: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each buyer's disclosed value across its known vendors."""
    pairs = (fact_award.where(F.col("org_id").isNotNull() & F.col("vendor_id").isNotNull())
             .groupBy("org_id", "vendor_id").agg(disclosed_total().alias("v")))
    return (pairs.groupBy("org_id").agg(_value_index(F.col("v")).alias("hhi_value"))
            .where(F.col("hhi_value").isNotNull()))


def sum_org(fact_award: DataFrame, dim_org: DataFrame, flag_award: DataFrame | None = None) -> DataFrame:
    """Buyer scorecard with both concentration indices.

    Awards are grouped once, by buyer and vendor; every figure of a buyer
    follows from those totals, so a buyer with most of the awards is spread
    over its vendors and no distinct count or second pass is needed.
    """
    rows = _with_flags(fact_award.where(F.col("org_id").isNotNull()), flag_award, "f_single_bid")
    pairs = rows.groupBy("org_id", "vendor_id").agg(
        F.count(F.lit(1)).alias("n"), disclosed_total().alias("v"),
        count_true(~F.col("value_is_suspect")).alias("disclosed"), count_true("f_single_bid").alias("single_bid"))
    known = F.col("vendor_id").isNotNull()
    agg = pairs.groupBy("org_id").agg(
        F.sum("n").alias("n_awards"), F.sum("v").cast(pairs.schema["v"].dataType).alias("total_value"),
        F.sum("disclosed").alias("n_disclosed"), F.sum("single_bid").alias("n_single_bid"),
        F.count("vendor_id").alias("n_vendors"),
        _count_index(F.when(known, F.col("n"))).alias("hhi_count"),
        _value_index(F.when(known, F.col("v"))).alias("hhi_value"))
    out = agg.join(dim_org.select("org_id", F.col("org_name_raw").alias("org_name"), "govt_level"), "org_id", "left")
    return out.select("org_id", "org_name", "govt_level", "n_awards", "total_value",
                      pct1("n_disclosed", "n_awards").alias("value_disclosed_pct"), "n_single_bid",
                      pct1("n_single_bid", "n_awards").alias("single_bid_pct"), "n_vendors",
                      "hhi_count", "hhi_value")


def sum_flag(flag_award: DataFrame) -> DataFrame:
    """Awards raising each of the six reportable red flags, one row per flag."""
    agg = flag_award.agg(*[count_true(c).alias(label) for label, c in R.RED_FLAGS.items()])
    stack = ", ".join(f"'{label}', `{label}`" for label in R.RED_FLAGS)
    return agg.selectExpr(f"stack({len(R.RED_FLAGS)}, {stack}) as (flag, n)")


def sum_risk(flag_award: DataFrame) -> DataFrame:
    """Histogram of risk scores; a NULL score forms its own row."""
    return flag_award.groupBy("risk_score").agg(F.count(F.lit(1)).alias("n_awards"))


def sum_overview(fact_award: DataFrame, fact_tender: DataFrame, dim_vendor: DataFrame,
                 dim_org: DataFrame, flag_award: DataFrame | None = None) -> DataFrame:
    """One row of headline figures: each part is a one-row global aggregate."""
    a = fact_award.agg(F.count(F.lit(1)).alias("total_awards"), disclosed_total().alias("total_value"))
    t = fact_tender.agg(F.count(F.lit(1)).alias("total_tenders"))
    v = dim_vendor.agg(F.count(F.lit(1)).alias("total_vendors"))
    o = dim_org.agg(F.count(F.lit(1)).alias("total_orgs"))
    f = (fact_award if flag_award is None else flag_award).agg(
        count_true("f_single_bid").alias("n_single_bid"))
    return (a.crossJoin(t).crossJoin(v).crossJoin(o).crossJoin(f)
            .select("total_awards", "total_tenders", "total_vendors", "total_orgs", "total_value",
                    "n_single_bid"))


def sum_value_quality(fact_award: DataFrame) -> DataFrame:
    """Count and unfiltered sum of parsed values per value-quality tier."""
    return fact_award.groupBy("value_quality").agg(
        F.count(F.lit(1)).alias("n"), F.sum("contract_value_inr").alias("sum_value"))


def sum_value_anomaly(fact_award: DataFrame, dim_org: DataFrame) -> DataFrame:
    """Every award whose contract value falls in an anomaly tier, for human review."""
    rows = fact_award.where(F.col("value_quality").isin(*R.ANOMALY_TIERS))
    return (rows.join(dim_org.select("org_id", F.col("org_name_raw").alias("org_name")), "org_id", "left")
            .select("internal_id", "value_quality", "portal_id", "contract_value_raw", "contract_value_inr",
                    "org_name", F.col("winner_name_raw").alias("winner"), "contract_at", "award_year",
                    F.coalesce(F.col("contract_value_raw").contains(R.SEQUENCE_SIGNATURE),
                               F.lit(False)).alias("seq_signature")))


# ---------------------------------------------------------------------------
# Hierarchy summaries.


def _state_rows(state_award: DataFrame, fact_award: DataFrame, flag_award: DataFrame | None) -> DataFrame:
    facts = _with_flags(fact_award, flag_award, "f_single_bid").select(
        "internal_id", "vendor_id", "contract_value_inr", "value_is_suspect", "f_single_bid")
    return state_award.join(facts, "internal_id", "inner")


def sum_state(state_award: DataFrame, fact_award: DataFrame, flag_award: DataFrame | None = None) -> DataFrame:
    """Per-state scorecard of de-duplicated state-portal awards."""
    agg = _state_rows(state_award, fact_award, flag_award).groupBy("state").agg(
        F.count(F.lit(1)).alias("awards"),
        count_true(~F.col("value_is_suspect")).alias("n_disclosed"),
        disclosed_total().alias("total_value"),
        count_true("f_single_bid").alias("n_single_bid"),
        F.countDistinct("unit").alias("n_units"),
        F.countDistinct("vendor_id").alias("n_vendors"))
    return agg.select("state", "awards", pct1("n_disclosed", "awards").alias("value_disclosed_pct"),
                      "total_value", "n_single_bid", pct1("n_single_bid", "awards").alias("single_bid_pct"),
                      "n_units", "n_vendors")


def sum_state_unit(state_award: DataFrame, fact_award: DataFrame, flag_award: DataFrame | None = None) -> DataFrame:
    """Per state and buying unit: awards, disclosed value, single-bid share and vendors."""
    rows = _state_rows(state_award.where(F.col("unit").isNotNull()), fact_award, flag_award)
    agg = rows.groupBy("state", "unit").agg(
        F.count(F.lit(1)).alias("awards"),
        disclosed_total().alias("total_value"),
        count_true("f_single_bid").alias("n_single_bid"),
        F.countDistinct("vendor_id").alias("n_vendors"))
    return agg.select("state", "unit", "awards", "total_value",
                      pct1("n_single_bid", "awards").alias("single_bid_pct"), "n_vendors")


def _central_rows(fact_award: DataFrame, dim_org: DataFrame, flag_award: DataFrame | None,
                  central_award: DataFrame) -> DataFrame:
    """Central-portal awards with a known buyer, their flag and their sub-unit (NULL if none).

    The central map is keyed by award id, so the left join keeps one row per award.
    """
    facts = (_with_flags(fact_award.where(F.col("portal_type") == "central"), flag_award, "f_single_bid")
             .select("internal_id", "org_id", "vendor_id", "contract_value_inr", "value_is_suspect",
                     "f_single_bid"))
    orgs = dim_org.select("org_id", F.col("org_name_raw").alias("org_name"), "org_type")
    return (facts.join(orgs, "org_id", "inner")
            .join(central_award, "internal_id", "left"))


def sum_central(fact_award: DataFrame, dim_org: DataFrame, flag_award: DataFrame | None,
                central_award: DataFrame) -> DataFrame:
    """Per-buyer scorecard over central-portal awards, with sub-unit and vendor counts."""
    agg = _central_rows(fact_award, dim_org, flag_award, central_award).groupBy(
        "org_id", "org_name", "org_type").agg(
        F.count(F.lit(1)).alias("awards"),
        count_true(~F.col("value_is_suspect")).alias("n_disclosed"),
        disclosed_total().alias("total_value"),
        count_true("f_single_bid").alias("n_single_bid"),
        F.countDistinct("sub_unit").alias("n_units"),
        F.countDistinct("vendor_id").alias("n_vendors"))
    return agg.select("org_id", "org_name", "org_type", "awards",
                      pct1("n_disclosed", "awards").alias("value_disclosed_pct"), "total_value",
                      "n_single_bid", pct1("n_single_bid", "awards").alias("single_bid_pct"),
                      "n_units", "n_vendors")


def sum_central_unit(fact_award: DataFrame, dim_org: DataFrame, flag_award: DataFrame | None,
                     central_award: DataFrame) -> DataFrame:
    """Per central buyer and sub-unit: awards, disclosed value, single-bid share and vendors."""
    rows = _central_rows(fact_award, dim_org, flag_award, central_award).where(F.col("sub_unit").isNotNull())
    agg = rows.groupBy("org_id", "org_name", "sub_unit").agg(
        F.count(F.lit(1)).alias("awards"),
        disclosed_total().alias("total_value"),
        count_true("f_single_bid").alias("n_single_bid"),
        F.countDistinct("vendor_id").alias("n_vendors"))
    return agg.select("org_id", "org_name", "sub_unit", "awards", "total_value",
                      pct1("n_single_bid", "awards").alias("single_bid_pct"), "n_vendors")
