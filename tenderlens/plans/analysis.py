"""Analyst queries: rankings, drill-downs, profiles and keyword search.

Every drill-down takes an optional entity id.  Without it the query covers
every entity at once and a per-entity limit becomes ``row_number() <= k`` in a
window; Spark then applies a partial group limit before the shuffle, so a
buyer or vendor holding a large share of the awards sends at most ``k`` rows
per map task.  Whole-table limits are ``orderBy(...).limit(k)``, which Spark
runs as a distributed top-k.

Sorts are descending with NULLs last and end on a unique key, so results are
deterministic.  Crore amounts are rounded half up, 3 places for one award and 2
for totals.  Keyword arguments are passed to Spark as literals; ``%`` and
``_`` act as LIKE wildcards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.numeric import band, pct1, pct_tenths, ratio_half_up, to_crore, weighted_pct1
from tenderlens.functions.text import like_contains
from tenderlens.operators.summaries import count_true
from tenderlens.plans.tables import Tables
from tenderlens.rules import DEFAULT_RULES


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by construction (years, months, types, states) in one partition.

    This skips the sampling job of a distributed sort; results that grow with
    the data use ``orderBy``.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of each group in the given order."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def _only(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def _org_names(t: Tables, alias: str = "organisation") -> DataFrame:
    return t.dim_org.select("org_id", F.col("org_name_raw").alias(alias))


def _no_rows(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


# ---------------------------------------------------------------------------
# Trends.


def yearly_trend(t: Tables, lo: int = 2010, hi: int = 2026) -> DataFrame:
    """Awards, single-bid share and disclosed value per listing year within [lo, hi]."""
    return (t.sum_year.where(F.col("award_year").between(lo, hi))
            .select("award_year", "n_awards", "n_single_bid",
                    pct1("n_single_bid", "n_awards").alias("single_bid_pct"),
                    to_crore("total_value", 2).alias("value_cr"))
            .transform(lambda df: sorted_small(df, "award_year")))


def _months(t: Tables, year: int | None) -> DataFrame:
    return _only(t.sum_month, "award_year", year)


def monthly_profile(t: Tables, year: int | None = None) -> DataFrame:
    """Awards per calendar month of the contract date, labelled year-end (Jan to Mar) or not."""
    months = F.array(*[F.lit(m) for m in R.MONTH_ABBREVIATIONS])
    return (_months(t, year).groupBy("award_month").agg(F.sum("n_awards").cast("bigint").alias("n_awards"))
            .select("award_month", "n_awards", F.element_at(months, F.col("award_month")).alias("month"),
                    F.when(F.col("award_month") <= 3, F.lit("Jan to Mar (year-end)"))
                    .otherwise(F.lit("Apr to Dec")).alias("period"))
            .transform(lambda df: sorted_small(df, "award_month")))


def year_end_clustering(t: Tables, year: int | None = None) -> DataFrame:
    """Share of awards in March and in January to March, and their excess over an even spread."""
    agg = _months(t, year).agg(
        F.sum("n_awards").alias("total"),
        F.sum(F.when(F.col("award_month") == 3, F.col("n_awards"))).alias("march"),
        F.sum(F.when(F.col("award_month") <= 3, F.col("n_awards"))).alias("q4"))
    total = F.when(F.coalesce(F.col("total"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("total")).cast("double")
    march_pct = F.lit(100.0) * F.coalesce(F.col("march"), F.lit(0)).cast("double") / total
    q4_pct = F.lit(100.0) * F.coalesce(F.col("q4"), F.lit(0)).cast("double") / total
    return agg.select(march_pct.alias("march_pct"), q4_pct.alias("q4_pct"),
                      (march_pct - F.lit(100.0 / 12)).alias("march_excess"),
                      (q4_pct - F.lit(25.0)).alias("q4_excess"))


# ---------------------------------------------------------------------------
# Red flags.


def red_flag_explorer(t: Tables, lo: int = 2020, hi: int = 2026, flags: Iterable[str] = ("Single bid",),
                      min_risk: int = 0, org_kw: str | None = None, k: int = 500) -> DataFrame:
    """Highest-risk awards having every chosen red flag, by risk and then value."""
    cond = F.col("award_year").between(lo, hi) & (F.col("risk_score") >= min_risk)
    for label in flags:
        cond = cond & F.coalesce(F.col(R.RED_FLAGS[label]), F.lit(False))
    rows, names = t.awards.where(cond), t.sum_org.select("org_id", F.col("org_name").alias("organisation"))
    if org_kw is not None:
        rows = rows.join(names.where(like_contains("organisation", org_kw)), "org_id", "left_semi")
    order = [F.col("risk_score").desc(), F.col("contract_value_inr").desc_nulls_last(), F.col("internal_id").asc()]
    # Only the awards that are shown need their buyer's name.
    return (rows.orderBy(*order).limit(k).join(names, "org_id", "left").orderBy(*order)
            .select("internal_id", F.col("award_year").alias("year"), "title", "organisation",
                    F.col("winner_name_raw").alias("winner"), to_crore("contract_value_inr", 3).alias("value_cr"),
                    F.col("bids_received").alias("bids"), "risk_score", "portal_id"))


# ---------------------------------------------------------------------------
# Vendors.

VENDOR_RANKINGS = ("single_bid_pct", "n_awards", "total_value")


def vendor_leaderboard(t: Tables, min_awards: int = 50, by: str = "single_bid_pct", k: int = 300) -> DataFrame:
    """Vendors with at least ``min_awards`` awards, ranked by single-bid share, awards or value."""
    if by not in VENDOR_RANKINGS:
        raise ValueError(f"by must be one of {VENDOR_RANKINGS}")
    return (t.sum_vendor.where(F.col("n_awards") >= min_awards)
            .orderBy(F.col(by).desc_nulls_last(), F.col("vendor_id").asc()).limit(k)
            .select("vendor_id", "vendor_name", "n_awards", "n_single_bid", "single_bid_pct",
                    to_crore("total_value", 2).alias("total_value_cr"), "n_orgs"))


def find_vendors(t: Tables, kw: str, k: int = 50) -> DataFrame:
    """Vendors whose name contains ``kw`` ignoring case, shortest names first."""
    return (t.dim_vendor.where(like_contains("name_raw", kw))
            .orderBy(F.length("name_raw").asc(), F.col("vendor_id").asc()).limit(k)
            .select("vendor_id", "name_raw", "address_raw", "address_hash"))


def vendor_profile(t: Tables, vendor_id: str | None = None) -> DataFrame:
    """Headline figures and address of every vendor with a linked award, or of one vendor."""
    s = _only(t.sum_vendor, "vendor_id", vendor_id)
    return (s.join(t.dim_vendor.select("vendor_id", "address_raw"), "vendor_id", "left")
            .select("vendor_id", "n_awards", "total_value", "single_bid_pct", "n_orgs", "address_raw"))


def status_label(status: Column) -> Column:
    """Readable label of a register status code; unknown codes are shown as they are."""
    out = status
    for code, label in reversed(list(R.COMPANY_STATUS_LABELS.items())):
        out = F.when(status == code, F.lit(label)).otherwise(out)
    return out


def vendor_identity(t: Tables, vendor_id: str | None = None) -> DataFrame:
    """Register identity of matched vendors, hidden unless the name matches exactly one company."""
    x = _only(t.vendor_cin, "vendor_id", vendor_id)
    ambiguous = F.col("mca_namesakes") != 1

    def shown(c: Column) -> Column:
        return F.when(~ambiguous, c)

    return x.select("vendor_id", shown(F.col("cin")).alias("cin"),
                    shown(F.col("company_name")).alias("company_name"),
                    shown(status_label(F.col("status"))).alias("status_label"),
                    shown(F.col("status").isin(*R.DEAD_COMPANY_STATUSES)).alias("is_dead"),
                    shown(F.col("reg_date")).alias("reg_date"), shown(F.col("reg_state")).alias("reg_state"),
                    shown(F.col("paidup_capital")).alias("paidup_capital"), ambiguous.alias("ambiguous"))


def incorporation_timing(t: Tables, vendor_id: str | None = None) -> DataFrame:
    """Awards dated before a matched company's incorporation, or within its first year.

    Only unambiguous matches with a registration date count.  Awards are joined
    to the matched companies first (the awards side streams; a dominant vendor
    is split by adaptive skew handling), aggregated, then attached back to
    every matched vendor so vendors without dated awards show zeros.
    """
    x = (_only(t.vendor_cin, "vendor_id", vendor_id)
         .where((F.col("mca_namesakes") == 1) & F.col("reg_date").isNotNull())
         .select("vendor_id", "reg_date"))
    start = F.col("reg_date").cast("timestamp_ntz")
    end = F.date_add("reg_date", 365).cast("timestamp_ntz")
    dated = t.fact_award.where(F.col("contract_at").isNotNull() & F.col("vendor_id").isNotNull()).select(
        "vendor_id", "contract_at")
    counts = (dated.join(x, "vendor_id", "inner")
              .groupBy("vendor_id").agg(
                  count_true(F.col("contract_at") < start).alias("before_incorp"),
                  count_true((F.col("contract_at") >= start) & (F.col("contract_at") < end)).alias("within_1yr")))
    out = x.join(counts, "vendor_id", "left").select(
        "vendor_id", "reg_date",
        F.coalesce(F.col("before_incorp"), F.lit(0)).cast("bigint").alias("before_incorp"),
        F.coalesce(F.col("within_1yr"), F.lit(0)).cast("bigint").alias("within_1yr"))
    note = (F.when(F.col("before_incorp") > 0, F.lit("before_incorporation"))
            .when(F.col("within_1yr") > 0, F.lit("within_first_year")))
    return out.withColumn("note", note)


def vendor_timeline(t: Tables, vendor_id: str | None = None, lo: int = 2010, hi: int = 2026) -> DataFrame:
    """Awards per listing year of every vendor, or one vendor."""
    rows = _only(t.fact_award.where(F.col("vendor_id").isNotNull()), "vendor_id", vendor_id)
    return (rows.where(F.col("award_year").between(lo, hi))
            .groupBy("vendor_id", F.col("award_year").alias("year")).agg(F.count(F.lit(1)).alias("awards"))
            .orderBy("vendor_id", "year"))


def vendor_buyers(t: Tables, vendor_id: str | None = None, k: int = 50, disclosed_only: bool = False) -> DataFrame:
    """Buyers of each vendor by number of awards, with total awarded value.

    Junk-tier values are summed too unless ``disclosed_only``.
    """
    rows = _only(t.fact_award.where(F.col("vendor_id").isNotNull()), "vendor_id", vendor_id)
    value = F.when(~F.col("value_is_suspect"), F.col("contract_value_inr")) if disclosed_only \
        else F.col("contract_value_inr")
    pairs = rows.groupBy("vendor_id", "org_id").agg(F.count(F.lit(1)).alias("awards"), F.sum(value).alias("v"))
    named = pairs.join(_org_names(t), "org_id", "left")
    top = top_per_group(named, ["vendor_id"], [F.col("awards").desc(), F.col("organisation").asc_nulls_last()], k)
    return top.select("vendor_id", "organisation", "awards", to_crore("v", 2).alias("value_cr"))


def vendor_top_awards(t: Tables, vendor_id: str | None = None, k: int = 500) -> DataFrame:
    """Each vendor's largest awards by contract value (junk tiers shown too)."""
    rows = _only(t.fact_award.where(F.col("vendor_id").isNotNull()), "vendor_id", vendor_id)
    top = top_per_group(rows, ["vendor_id"],
                        [F.col("contract_value_inr").desc_nulls_last(), F.col("internal_id").asc()], k)
    return (top.join(_org_names(t), "org_id", "left")
            .select("vendor_id", "internal_id", F.col("award_year").alias("year"), "title", "organisation",
                    to_crore("contract_value_inr", 3).alias("value_cr"), F.col("bids_received").alias("bids"),
                    "portal_id"))


def shared_address_vendors(t: Tables, vendor_id: str | None = None, k: int = 50) -> DataFrame:
    """Other vendors at the same address (by address hash), the first ``k`` by id per vendor.

    A vendor's first ``k`` partners are always among the ``k + 1`` smallest
    ids at its address, so only those candidates are joined: the join emits
    at most ``k + 1`` rows per vendor, never every pair of a crowded address.
    """
    v = t.dim_vendor.where(F.col("address_hash") != R.EMPTY_MD5).select("vendor_id", "address_hash")
    cand = top_per_group(t.dim_vendor.where(F.col("address_hash") != R.EMPTY_MD5), ["address_hash"],
                         [F.col("vendor_id").asc()], k + 1).select(
        "address_hash", F.col("vendor_id").alias("other_vendor_id"), F.col("name_raw").alias("other_vendor"))
    v = _only(v, "vendor_id", vendor_id)
    pairs = v.join(cand, "address_hash", "inner").where(F.col("vendor_id") != F.col("other_vendor_id"))
    top = top_per_group(pairs, ["vendor_id"], [F.col("other_vendor_id").asc()], k)
    return top.select("vendor_id", "other_vendor_id", "other_vendor")


# ---------------------------------------------------------------------------
# Buyers.

ORG_RANKINGS = ("single_bid_pct", "hhi_count", "hhi_value", "n_awards", "total_value")


def org_scorecard(t: Tables, min_awards: int = 200, levels: Iterable[str] = R.GOVT_LEVELS,
                  by: str = "single_bid_pct", k: int = 300) -> DataFrame:
    """Buyers with at least ``min_awards`` awards, ranked, with a concentration band."""
    if by not in ORG_RANKINGS:
        raise ValueError(f"by must be one of {ORG_RANKINGS}")
    levels = list(levels)
    s = t.sum_org.where((F.col("n_awards") >= min_awards) & F.col("govt_level").isin(*levels)) if levels \
        else _no_rows(t.sum_org)
    rules = DEFAULT_RULES
    return (s.orderBy(F.col(by).desc_nulls_last(), F.col("org_id").asc()).limit(k)
            .select("org_id", "org_name", "govt_level", "n_awards", "single_bid_pct", "hhi_count", "hhi_value",
                    band("hhi_count", rules.hhi_high, rules.hhi_moderate).alias("concentration"),
                    "value_disclosed_pct", to_crore("total_value", 2).alias("total_value_cr"), "n_vendors"))


def concentration_vs_competition(t: Tables, min_awards: int = 200, levels: Iterable[str] = R.GOVT_LEVELS,
                                 k: int = 500) -> DataFrame:
    """Buyers with a concentration index, largest first, for plotting against single-bid share."""
    levels = list(levels)
    s = t.sum_org.where((F.col("n_awards") >= min_awards) & F.col("govt_level").isin(*levels)
                        & F.col("hhi_count").isNotNull()) if levels else _no_rows(t.sum_org)
    return (s.orderBy(F.col("n_awards").desc(), F.col("org_id").asc()).limit(k)
            .select("org_id", "org_name", "govt_level", "n_awards", "single_bid_pct", "hhi_count",
                    to_crore(F.coalesce(F.col("total_value"), F.lit(0).cast("decimal(28,2)")), 2).alias("value_cr")))


def find_orgs(t: Tables, kw: str, k: int = 50) -> DataFrame:
    """Buyers whose display name contains ``kw`` ignoring case, shortest names first."""
    return (t.dim_org.where(like_contains("org_name_raw", kw))
            .orderBy(F.length("org_name_raw").asc(), F.col("org_id").asc()).limit(k)
            .select("org_id", "org_name_raw", "govt_level"))


def org_profile(t: Tables, org_id: str | None = None) -> DataFrame:
    """Headline figures and concentration bands of every buyer, or of one buyer."""
    rules = DEFAULT_RULES
    lower_bands = ("high", "moderate", "low")
    d = _only(t.dim_org, "org_id", org_id).select("org_id", "govt_level")
    s = t.sum_org.select("org_id", "n_awards", "total_value", "single_bid_pct", "n_vendors", "hhi_count",
                         "hhi_value", "value_disclosed_pct")
    return d.join(s, "org_id", "left").select(
        "org_id", "govt_level", "n_awards", "total_value", "single_bid_pct", "n_vendors", "hhi_count",
        band("hhi_count", rules.hhi_high, rules.hhi_moderate, lower_bands).alias("hhi_count_band"),
        "hhi_value", band("hhi_value", rules.hhi_high, rules.hhi_moderate, lower_bands).alias("hhi_value_band"),
        "value_disclosed_pct")


def org_timeline(t: Tables, org_id: str | None = None, lo: int = 2010, hi: int = 2026) -> DataFrame:
    """Awards per listing year of every buyer, or one buyer."""
    rows = _only(t.fact_award.where(F.col("org_id").isNotNull()), "org_id", org_id)
    return (rows.where(F.col("award_year").between(lo, hi))
            .groupBy("org_id", F.col("award_year").alias("year")).agg(F.count(F.lit(1)).alias("awards"))
            .orderBy("org_id", "year"))


def org_flag_counts(t: Tables, org_id: str | None = None) -> DataFrame:
    """Single-bid, zero-bid, short-window and amended-notice awards per buyer."""
    rows = _only(t.flag_award.where(F.col("org_id").isNotNull()), "org_id", org_id)
    return rows.groupBy("org_id").agg(
        count_true("f_single_bid").alias("single_bid"), count_true("f_zero_bid").alias("zero_bid"),
        count_true("f_short_window").alias("short_window"), count_true("f_corrigendum").alias("corrigendum"))


def org_top_vendors(t: Tables, org_id: str | None = None, k: int = 50, disclosed_only: bool = False) -> DataFrame:
    """Each buyer's vendors by awards, with their share of the buyer's vendor-known awards.

    The share is computed before the limit, from a per-buyer total joined back
    to the (buyer, vendor) aggregate.
    """
    rows = _only(t.awards.where(F.col("org_id").isNotNull() & F.col("vendor_id").isNotNull()), "org_id", org_id)
    value = F.when(~F.col("value_is_suspect"), F.col("contract_value_inr")) if disclosed_only \
        else F.col("contract_value_inr")
    pairs = rows.groupBy("org_id", "vendor_id").agg(
        F.count(F.lit(1)).alias("awards"), F.sum(value).alias("v"), count_true("f_single_bid").alias("n_single"))
    totals = pairs.groupBy("org_id").agg(F.sum("awards").alias("org_awards"))
    named = (pairs.join(totals, "org_id", "inner")
             .join(t.dim_vendor.select("vendor_id", F.col("name_raw").alias("vendor")), "vendor_id", "left"))
    top = top_per_group(named, ["org_id"], [F.col("awards").desc(), F.col("vendor").asc()], k)
    return top.select("org_id", "vendor", "awards", pct1("awards", "org_awards").alias("share_pct"),
                      to_crore("v", 2).alias("value_cr"), pct1("n_single", "awards").alias("single_bid_pct"))


def org_flagged_awards(t: Tables, org_id: str | None = None, k: int = 300) -> DataFrame:
    """Each buyer's awards with a positive risk score, highest risk and value first."""
    rules = DEFAULT_RULES
    rows = _only(t.awards.where(F.col("org_id").isNotNull() & (F.col("risk_score") >= 1)), "org_id", org_id)
    top = top_per_group(rows, ["org_id"], [F.col("risk_score").desc(), F.col("contract_value_inr").desc_nulls_last(),
                                           F.col("internal_id").asc()], k)
    v = F.col("contract_value_inr")
    round_number = F.when(v.isNotNull(), (v > 0) & ((v % F.lit(rules.round_number_unit)) == 0))
    return top.select("org_id", "internal_id", "title", to_crore(v, 3).alias("value_cr"),
                      F.col("bids_received").alias("bids"), "risk_score", round_number.alias("round_number"),
                      F.col("contract_at").alias("award_date"), F.col("portal_type").alias("portal"), "portal_id")


# ---------------------------------------------------------------------------
# Search.


def _all_terms(keywords: str, cols: Sequence[str]) -> Column | None:
    terms = keywords.split()
    if not terms:
        return None
    cond = None
    for term in terms:
        any_col = None
        for c in cols:
            m = F.coalesce(like_contains(c, term), F.lit(False))
            any_col = m if any_col is None else any_col | m
        cond = any_col if cond is None else cond & any_col
    return cond


def search_awards(t: Tables, keywords: str, k: int = 300) -> DataFrame:
    """Awards whose title or description contains every term, largest value first."""
    cond = _all_terms(keywords, ["title", "description"])
    rows = t.fact_award.where(cond) if cond is not None else _no_rows(t.fact_award)
    top = rows.orderBy(F.col("contract_value_inr").desc_nulls_last(), F.col("internal_id").asc()).limit(k)
    return (top.join(_org_names(t), "org_id", "left")
            .select("internal_id", F.col("award_year").alias("year"), "title", "organisation",
                    F.col("winner_name_raw").alias("winner"), to_crore("contract_value_inr", 3).alias("value_cr"),
                    "portal_id"))


def search_notices(t: Tables, keywords: str, k: int = 300) -> DataFrame:
    """Notices whose title or work description contains every term, newest first."""
    cond = _all_terms(keywords, ["title", "work_description"])
    rows = t.fact_tender.where(cond) if cond is not None else _no_rows(t.fact_tender)
    top = rows.orderBy(F.col("epublished_at").desc_nulls_last(), F.col("internal_id").asc()).limit(k)
    return (top.join(_org_names(t), "org_id", "left")
            .select("internal_id", F.col("epublished_at").alias("published"), "title", "organisation",
                    F.col("tender_category").alias("category"), F.col("emd_inr").alias("emd"),
                    F.col("tender_id").alias("portal_id")))


# ---------------------------------------------------------------------------
# States and regions.

STATE_RANKINGS = ("single_bid_pct", "awards", "total_value", "n_vendors")


def state_ranking(t: Tables, by: str = "single_bid_pct", k: int | None = None, state: str | None = None) -> DataFrame:
    """States ranked by single-bid share, awards, disclosed value or vendors; all, top ``k`` or one."""
    if by not in STATE_RANKINGS:
        raise ValueError(f"by must be one of {STATE_RANKINGS}")
    s = _only(t.sum_state, "state", state)
    order = (F.col(by).desc_nulls_last(), F.col("state").asc())
    s = s.orderBy(*order).limit(k) if k is not None else sorted_small(s, *order)
    return s.select("state", "awards", "value_disclosed_pct", "total_value",
                    to_crore("total_value", 2).alias("total_value_cr"), "single_bid_pct", "n_units", "n_vendors")


def _state_geo(t: Tables, geo_alias: DataFrame) -> DataFrame:
    # The alias table is a fixed lookup of a handful of rows, so it is broadcast.
    alias = F.broadcast(geo_alias.select(F.col("state").alias("alias_state"), F.col("geo").alias("alias_geo")))
    s = t.sum_state
    return (s.join(alias, s["state"] == alias["alias_state"], "left")
            .withColumn("geo", F.coalesce(F.col("alias_geo"), F.col("state"))))


def region_rollup(t: Tables, geo_alias: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """State scorecards rolled up to map regions, keeping regions without awards.

    Percentages are re-weighted from the states' rounded percentages, exactly.
    """
    s = _state_geo(t, geo_alias)
    per_geo = s.groupBy("geo").agg(
        F.sum("awards").alias("awards"),
        F.sum(F.coalesce(to_crore("total_value", 2).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")))
        .alias("value_cr"),
        F.sum(F.col("awards").cast("decimal(38,0)") * pct_tenths("single_bid_pct")).alias("sb_tenths"),
        F.sum(F.col("awards").cast("decimal(38,0)") * pct_tenths("value_disclosed_pct")).alias("vd_tenths"))
    # The region list is a fixed lookup of a few dozen rows; it drives the outer join.
    regions = geo_regions.select("geo").distinct()
    out = regions.join(per_geo, "geo", "left")
    return out.select("geo", "awards", F.col("value_cr").cast("double").alias("total_value_cr"),
                      weighted_pct1("sb_tenths", "awards").alias("single_bid_pct"),
                      weighted_pct1("vd_tenths", "awards").alias("value_disclosed_pct"))


def unmapped_regions(t: Tables, geo_alias: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """State names with awards that match no map region after aliasing."""
    s = _state_geo(t, geo_alias).select("geo").distinct()
    return s.join(F.broadcast(geo_regions.select("geo")), "geo", "left_anti")


def state_units(t: Tables, state: str | None = None, unit_kw: str | None = None, k: int = 500) -> DataFrame:
    """Each state's buying units by number of awards, optionally filtered by unit name."""
    s = _only(t.sum_state_unit, "state", state)
    if unit_kw is not None:
        s = s.where(like_contains("unit", unit_kw))
    top = top_per_group(s, ["state"], [F.col("awards").desc(), F.col("unit").asc()], k)
    return top.select("state", "unit", "awards", to_crore("total_value", 2).alias("value_cr"), "single_bid_pct",
                      "n_vendors")


def state_top_awards(t: Tables, state: str | None = None, unit: str | None = None, k: int = 300) -> DataFrame:
    """Largest de-duplicated awards of each state, or of one unit."""
    m = _only(_only(t.state_award, "state", state), "unit", unit)
    rows = m.join(t.awards, "internal_id", "inner")
    top = top_per_group(rows, ["state"], [F.col("contract_value_inr").desc_nulls_last(), F.col("internal_id").asc()], k)
    return top.select("state", "internal_id", F.col("award_year").alias("year"), "title",
                      F.col("winner_name_raw").alias("winner"), to_crore("contract_value_inr", 3).alias("value_cr"),
                      F.col("bids_received").alias("bids"), "risk_score", "portal_id")


# ---------------------------------------------------------------------------
# Central bodies.

CENTRAL_RANKINGS = ("single_bid_pct", "awards", "total_value", "n_vendors")


def _central(t: Tables) -> DataFrame:
    return t.sum_central.withColumn("org_type", F.coalesce(F.col("org_type"), F.lit("Unknown")))


def central_ranking(t: Tables, types: Iterable[str] | None = None, by: str = "single_bid_pct",
                    k: int = 400) -> DataFrame:
    """Central bodies of the chosen types ranked by single-bid share, awards, value or vendors."""
    if by not in CENTRAL_RANKINGS:
        raise ValueError(f"by must be one of {CENTRAL_RANKINGS}")
    s = _central(t)
    if types is not None:
        types = list(types)
        s = s.where(F.col("org_type").isin(*types)) if types else _no_rows(s)
    return (s.orderBy(F.col(by).desc_nulls_last(), F.col("org_id").asc()).limit(k)
            .select("org_id", "org_name", "org_type", "awards", "value_disclosed_pct", "total_value",
                    to_crore("total_value", 2).alias("total_value_cr"), "single_bid_pct", "n_units", "n_vendors"))


def single_bid_by_org_type(t: Tables) -> DataFrame:
    """Award-weighted single-bid share of central-portal awards per buyer type."""
    per_type = _central(t).groupBy("org_type").agg(
        F.sum("awards").alias("awards"),
        F.sum(F.col("awards").cast("decimal(38,0)") * pct_tenths("single_bid_pct")).alias("sb_tenths"))
    return (per_type.where(F.col("awards") > 0)
            .select("org_type", "awards", weighted_pct1("sb_tenths", "awards").alias("single_bid_pct"))
            .transform(lambda df: sorted_small(df, F.col("awards").desc(), F.col("org_type").asc())))


def central_profile(t: Tables, org_id: str | None = None) -> DataFrame:
    """Headline figures per central body, withholding value unless most awards disclose one."""
    rules = DEFAULT_RULES
    s = _only(_central(t), "org_id", org_id)
    shown = F.col("value_disclosed_pct") > rules.disclosure_majority_pct
    return s.select("org_id", "org_name", "org_type", "awards", "value_disclosed_pct",
                    F.when(shown, F.col("total_value")).alias("total_value"),
                    F.when(shown, to_crore("total_value", 2)).alias("total_value_cr"),
                    "single_bid_pct", "n_units", "n_vendors")


def central_units(t: Tables, org_id: str | None = None, k: int = 500) -> DataFrame:
    """Each central body's sub-units by number of awards."""
    s = _only(t.sum_central_unit, "org_id", org_id)
    top = top_per_group(s, ["org_id"], [F.col("awards").desc(), F.col("sub_unit").asc()], k)
    return top.select("org_id", "sub_unit", "awards", to_crore("total_value", 2).alias("value_cr"),
                      "single_bid_pct", "n_vendors")


def central_top_awards(t: Tables, org_id: str | None = None, sub_unit: str | None = None,
                       k: int = 300) -> DataFrame:
    """Largest awards of each central body, of any one chosen body, or of one sub-unit.

    Without a sub-unit every award of the body counts, whatever its portal.
    """
    rows = (t.awards.join(t.sum_central.select("org_id"), "org_id", "left_semi") if org_id is None
            else _only(t.awards, "org_id", org_id))
    if sub_unit is not None:
        rows = rows.join(t.central_award.where(F.col("sub_unit") == F.lit(sub_unit)).select("internal_id"),
                         "internal_id", "left_semi")
    top = top_per_group(rows, ["org_id"], [F.col("contract_value_inr").desc_nulls_last(), F.col("internal_id").asc()], k)
    return top.select("org_id", "internal_id", F.col("award_year").alias("year"), "title",
                      F.col("winner_name_raw").alias("winner"), to_crore("contract_value_inr", 3).alias("value_cr"),
                      F.col("bids_received").alias("bids"), "risk_score", "portal_id")


# ---------------------------------------------------------------------------
# Value quality.


def value_quality_headline(t: Tables) -> DataFrame:
    """Awards excluded as junk, flagged for review and suspect placeholders."""
    s = t.sum_value_quality

    def n_of(*tiers: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("value_quality").isin(*tiers), F.col("n"))), F.lit(0)).cast("bigint")

    agg = s.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_awards"),
                n_of("junk_magnitude", "junk_sequence").alias("n_excluded"),
                n_of("review").alias("n_review"), n_of("suspect_placeholder").alias("n_suspect"))
    return agg.select("total_awards", "n_excluded",
                      ratio_half_up("n_excluded", "total_awards", 100, 3).alias("excluded_pct"),
                      "n_review", "n_suspect")


def browse_value_anomalies(t: Tables, tiers: Iterable[str] = R.ANOMALY_TIERS, only_seq: bool = False) -> DataFrame:
    """Anomalous contract values of the chosen tiers, largest first; no limit."""
    tiers = list(tiers)
    a = t.sum_value_anomaly
    rows = a.where(F.col("value_quality").isin(*tiers)) if tiers else _no_rows(a)
    if only_seq:
        rows = rows.where(F.col("seq_signature"))
    return (rows.orderBy(F.col("value_quality").asc(), F.col("contract_value_inr").desc_nulls_last(),
                         F.col("internal_id").asc())
            .select("internal_id", "value_quality", "portal_id", F.col("contract_value_raw").alias("raw_value"),
                    to_crore("contract_value_inr", 3).alias("parsed_value_cr"), "seq_signature", "org_name",
                    "winner", F.col("contract_at").alias("award_date"), "award_year"))


# ---------------------------------------------------------------------------
# Vendor linking.


def vendor_spelling_variants(t: Tables) -> DataFrame:
    """Winner-name spellings per vendor key, their awards, and whether the exact-spelling link reaches them.

    Awards link to a vendor only under the dimension's kept spelling, so every
    other spelling's awards stay out of vendor totals.  This lists each
    spelling with its de-duplicated award count so the gap can be sized.
    Spellings are counted first, then keyed, so the name rules run once per
    distinct spelling.
    """
    from tenderlens.functions.text import vendor_name_key

    spellings = (t.fact_award.where(F.col("winner_name_raw").isNotNull())
                 .groupBy(F.col("winner_name_raw").alias("spelling")).agg(F.count(F.lit(1)).alias("awards"))
                 .withColumn("name_norm", vendor_name_key("spelling"))
                 .where(F.col("name_norm") != ""))
    dim = t.dim_vendor.select("vendor_id", "name_norm", F.col("name_raw").alias("kept_name"))
    return (spellings.join(dim, "name_norm", "inner")
            .select("vendor_id", "name_norm", "spelling", "awards",
                    (F.col("spelling") == F.col("kept_name")).alias("linked")))


def unlinked_award_share(t: Tables) -> DataFrame:
    """Per buyer: awards naming a winner, how many have no vendor id, and that share in percent."""
    rows = t.fact_award.where(F.col("org_id").isNotNull() & F.col("winner_name_raw").isNotNull())
    agg = rows.groupBy("org_id").agg(F.count(F.lit(1)).alias("named_awards"),
                                     count_true(F.col("vendor_id").isNull()).alias("unlinked"))
    return agg.select("org_id", "named_awards", "unlinked", pct1("unlinked", "named_awards").alias("unlinked_pct"))


def flag_cooccurrence(t: Tables) -> DataFrame:
    """Awards raising each pair of the six reportable red flags, one row per pair, in one scan."""
    labels = list(R.RED_FLAGS)
    pairs = [(a, b) for i, a in enumerate(labels) for b in labels[i + 1:]]
    agg = t.flag_award.agg(*[count_true(F.col(R.RED_FLAGS[a]) & F.col(R.RED_FLAGS[b])).alias(f"p{i}")
                             for i, (a, b) in enumerate(pairs)])
    stack = ", ".join(f"'{a}', '{b}', p{i}" for i, (a, b) in enumerate(pairs))
    return agg.selectExpr(f"stack({len(pairs)}, {stack}) as (flag_a, flag_b, n)")
