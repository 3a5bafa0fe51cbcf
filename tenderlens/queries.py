"""Named entry points: each takes a session and a raw data folder and returns a DataFrame.

The folder holds the raw tables as ``<name>.parquet``: award_listing,
award_detail, notice_listing, notice_detail, company_register, geo_alias and
geo_regions.  Queries over the derived tables share the tables published
under the session's shared work folder, which are built when missing and rebuilt when the
raw files change (see :mod:`tenderlens.plans.served`).
Parameters take the defaults an analyst sees first; call the functions in
:mod:`tenderlens.plans.analysis` for other values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import quality
from tenderlens.plans import analysis as A
from tenderlens.plans import builds, forecasts, notice_links, prices, reviews, tender_records
from tenderlens.plans.served import RECIPES, tables_for
from tenderlens.session import publish_dir
from tenderlens.sources import raw as raw_io

# ---------------------------------------------------------------------------
# Staging, model and single-rule jobs.


def stage_award_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Award listings joined to their JSON detail, every field typed."""
    return tables_for(spark, sf_dir).stg_award


def stage_notice_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notice listings joined to their JSON detail, every field typed, listing dates as fallback."""
    return tables_for(spark, sf_dir).stg_tender


def build_buyer_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One canonical buyer per canonical name, with type and government level."""
    return tables_for(spark, sf_dir).dim_org


def build_vendor_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One vendor per aggressive name key, with one name and one address."""
    return tables_for(spark, sf_dir).dim_vendor


def build_award_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-duplicated award facts with graded values, portal ids, types, buyer and vendor."""
    return tables_for(spark, sf_dir).fact_award


def build_notice_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notice facts with buyer, canonical category and type, and bid window."""
    return tables_for(spark, sf_dir).fact_tender


def collapse_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One representative notice per non-blank tender id."""
    return tables_for(spark, sf_dir).notices


def flag_and_score_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seven red flags and the weighted risk score of every award."""
    return tables_for(spark, sf_dir).flag_award


def ingest_company_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The register with its six used columns; no e-mail column."""
    return tables_for(spark, sf_dir).register


def map_state_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State and buying unit of every scraped state-portal award with detail."""
    return tables_for(spark, sf_dir).state_award


def map_central_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sub-unit path of every scraped central-portal award."""
    return tables_for(spark, sf_dir).central_award


def match_vendors_to_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendors linked to register companies by exact name key."""
    return tables_for(spark, sf_dir).vendor_cin


# ---------------------------------------------------------------------------
# Summaries and quality reports.


def sum_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards, disclosed value and single-bid awards per listing year."""
    return tables_for(spark, sf_dir).sum_year


def sum_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Award counts per calendar year and month of the contract date."""
    return tables_for(spark, sf_dir).sum_month


def sum_vendor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-vendor scorecard: awards, disclosed value, single bids and distinct buyers."""
    return tables_for(spark, sf_dir).sum_vendor


def hhi_by_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concentration (HHI) of each buyer's award counts across its known vendors."""
    from tenderlens.operators.summaries import hhi_by_count as hhi

    return hhi(tables_for(spark, sf_dir).fact_award)


def hhi_by_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concentration (HHI) of each buyer's disclosed value across its known vendors."""
    from tenderlens.operators.summaries import hhi_by_value as hhi

    return hhi(tables_for(spark, sf_dir).fact_award)


def sum_org(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyer scorecard with disclosure, single-bid share, vendor count and both concentration indices."""
    return tables_for(spark, sf_dir).sum_org


def sum_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards raising each of the six reportable red flags."""
    return tables_for(spark, sf_dir).sum_flag


def sum_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Histogram of award risk scores, NULL scores in their own row."""
    return tables_for(spark, sf_dir).sum_risk


def sum_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of headline figures over the whole model."""
    return tables_for(spark, sf_dir).sum_overview


def sum_value_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards and unfiltered parsed value per contract-value quality tier."""
    return tables_for(spark, sf_dir).sum_value_quality


def sum_value_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every award whose contract value falls in an anomaly tier, for review."""
    return tables_for(spark, sf_dir).sum_value_anomaly


def sum_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-state scorecard of de-duplicated state-portal awards."""
    return tables_for(spark, sf_dir).sum_state


def sum_state_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state and buying unit: awards, disclosed value, single-bid share and vendors."""
    return tables_for(spark, sf_dir).sum_state_unit


def sum_central(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-buyer scorecard over central-portal awards with sub-unit and vendor counts."""
    return tables_for(spark, sf_dir).sum_central


def sum_central_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per central buyer and sub-unit: awards, disclosed value, single-bid share and vendors."""
    return tables_for(spark, sf_dir).sum_central_unit


def data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nineteen coverage and parse-failure counts over facts, flags and dimensions."""
    return tables_for(spark, sf_dir).read("dq_report")


def notice_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many de-duplicated awards link to a tender notice by tender id."""
    t = tables_for(spark, sf_dir)
    return quality.notice_linkage(t.fact_award, t.fact_tender)


def flag_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row, flag and risk-band counts of the flag table, as a build check."""
    return quality.flag_audit(tables_for(spark, sf_dir).flag_award)


def hierarchy_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of both hierarchy maps and their four summaries."""
    t = tables_for(spark, sf_dir)
    return quality.hierarchy_audit(t.state_award, t.sum_state, t.sum_state_unit, t.central_award, t.sum_central,
                                   t.sum_central_unit)


def register_match_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendors in total, matched to the register, matched unambiguously and matched to dead companies."""
    t = tables_for(spark, sf_dir)
    return quality.register_match_coverage(t.dim_vendor, t.vendor_cin)


def largest_junk_award_id(spark: SparkSession, sf_dir: str) -> str | None:
    """Portal id of the largest junk-tier award, found by a distributed top-1."""
    t = tables_for(spark, sf_dir)
    row = (t.fact_award.where(F.col("value_quality").startswith("junk") & F.col("portal_id").isNotNull())
           .orderBy(F.col("contract_value_inr").desc_nulls_last(), F.col("internal_id").asc())
           .select("portal_id").limit(1).collect())
    return row[0][0] if row else None


def check_artifacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invariant checks, with the largest junk-tier award as the record known to be junk."""
    t = tables_for(spark, sf_dir)
    junk_id = largest_junk_award_id(spark, sf_dir)
    return quality.check_artifacts(t.fact_award, t.sum_value_quality, t.sum_value_anomaly, junk_id or "")


def value_quality_headline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards excluded as junk, flagged for review and suspect placeholders."""
    return A.value_quality_headline(tables_for(spark, sf_dir))


def browse_value_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Anomalous contract values of all four anomaly tiers, largest first."""
    return A.browse_value_anomalies(tables_for(spark, sf_dir))


# ---------------------------------------------------------------------------
# Analyst queries.


def yearly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards, single-bid share and disclosed value per listing year, 2010 to 2026."""
    return A.yearly_trend(tables_for(spark, sf_dir))


def monthly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards per calendar month over all years, labelled year-end or not."""
    return A.monthly_profile(tables_for(spark, sf_dir))


def year_end_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much awarding clusters in March and in January to March, over all years."""
    return A.year_end_clustering(tables_for(spark, sf_dir))


def red_flag_explorer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Highest-risk single-bid awards of 2020 to 2026, the first 500."""
    return A.red_flag_explorer(tables_for(spark, sf_dir))


def vendor_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendors with at least 50 awards ranked by single-bid share, the first 300."""
    return A.vendor_leaderboard(tables_for(spark, sf_dir))


def find_vendors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vendors whose name contains "infra", a common trade word in winner names."""
    return A.find_vendors(tables_for(spark, sf_dir), "infra")


def vendor_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline figures and address of every vendor with a linked award."""
    return A.vendor_profile(tables_for(spark, sf_dir))


def vendor_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register identity of matched vendors, shown only for unambiguous matches."""
    return A.vendor_identity(tables_for(spark, sf_dir))


def incorporation_timing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards dated before a matched company's incorporation or in its first year."""
    return A.incorporation_timing(tables_for(spark, sf_dir))


def vendor_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards per listing year of every vendor, 2010 to 2026."""
    return A.vendor_timeline(tables_for(spark, sf_dir))


def vendor_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vendor's buyers by awards, the first 50 per vendor, with total value."""
    return A.vendor_buyers(tables_for(spark, sf_dir))


def vendor_top_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vendor's 500 largest awards by contract value."""
    return A.vendor_top_awards(tables_for(spark, sf_dir))


def shared_address_vendors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vendor, up to 50 other vendors at the same address."""
    return A.shared_address_vendors(tables_for(spark, sf_dir))


def org_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyers with at least 200 awards ranked by single-bid share, with a concentration band."""
    return A.org_scorecard(tables_for(spark, sf_dir))


def concentration_vs_competition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyers with a concentration index and at least 200 awards, largest first."""
    return A.concentration_vs_competition(tables_for(spark, sf_dir))


def find_orgs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyers whose display name contains "board"."""
    return A.find_orgs(tables_for(spark, sf_dir), "board")


def org_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline figures and concentration bands of every buyer."""
    return A.org_profile(tables_for(spark, sf_dir))


def org_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards per listing year of every buyer, 2010 to 2026."""
    return A.org_timeline(tables_for(spark, sf_dir))


def org_flag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Single-bid, zero-bid, short-window and amended-notice awards per buyer."""
    return A.org_flag_counts(tables_for(spark, sf_dir))


def org_top_vendors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each buyer's 50 largest vendors by awards, with their share of its vendor-known awards."""
    return A.org_top_vendors(tables_for(spark, sf_dir))


def org_flagged_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each buyer's 300 highest-risk awards with a positive score."""
    return A.org_flagged_awards(tables_for(spark, sf_dir))


def search_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards mentioning both "supply" and "works"."""
    return A.search_awards(tables_for(spark, sf_dir), "supply works")


def search_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notices mentioning "road"."""
    return A.search_notices(tables_for(spark, sf_dir), "road")


def state_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All states ranked by single-bid share."""
    return A.state_ranking(tables_for(spark, sf_dir))


def region_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State scorecards rolled up to map regions, keeping regions without awards."""
    return A.region_rollup(tables_for(spark, sf_dir), raw_io.read_raw(spark, sf_dir, "geo_alias"),
                           raw_io.read_raw(spark, sf_dir, "geo_regions"))


def unmapped_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State names with awards that match no map region after aliasing."""
    return A.unmapped_regions(tables_for(spark, sf_dir), raw_io.read_raw(spark, sf_dir, "geo_alias"),
                              raw_io.read_raw(spark, sf_dir, "geo_regions"))


def state_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each state's buying units by awards, the first 500 per state."""
    return A.state_units(tables_for(spark, sf_dir))


def state_top_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each state's 300 largest de-duplicated awards."""
    return A.state_top_awards(tables_for(spark, sf_dir))


def central_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Central bodies of every type ranked by single-bid share, the first 400."""
    return A.central_ranking(tables_for(spark, sf_dir))


def single_bid_by_org_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Award-weighted single-bid share of central-portal awards per buyer type."""
    return A.single_bid_by_org_type(tables_for(spark, sf_dir))


def central_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline figures per central body, value withheld unless most awards disclose one."""
    return A.central_profile(tables_for(spark, sf_dir))


def central_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each central body's sub-units by awards, the first 500 per body."""
    return A.central_units(tables_for(spark, sf_dir))


def central_top_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each central body's 300 largest awards, whatever their portal."""
    return A.central_top_awards(tables_for(spark, sf_dir))


def vendor_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winner spellings per vendor key with their awards and whether the exact-spelling link reaches them."""
    return A.vendor_spelling_variants(tables_for(spark, sf_dir))


def unlinked_award_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per buyer: awards naming a winner and how many carry no vendor id."""
    return A.unlinked_award_share(tables_for(spark, sf_dir))


def flag_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards raising each pair of the six reportable red flags."""
    return A.flag_cooccurrence(tables_for(spark, sf_dir))


def buyer_tender_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per buyer: tenders, cancelled, re-tendered and awarded ones, and median days to award."""
    return reviews.buyer_tender_outcomes(tables_for(spark, sf_dir))


def buyer_vendor_repeat_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per buyer and vendor: wins, longest run of wins in a row and number of runs."""
    return reviews.buyer_vendor_repeat_wins(tables_for(spark, sf_dir))


def residual_duplicate_awards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Awards that still repeat another one after de-duplication, with the value counted twice."""
    return reviews.residual_duplicate_awards(tables_for(spark, sf_dir))


def recover_notice_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every award's notice by tender id, else by buyer and title, and the risk score with it."""
    return notice_links.recover_notice_links(tables_for(spark, sf_dir))


def compare_award_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each award's value beside the median that other buyers paid for equally described work."""
    return prices.compare_award_prices(tables_for(spark, sf_dir))


def tender_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tender's versions across scrapes: deadline, deposit, fee and status, and from when to when they held."""
    return tender_records.tender_change_history(tables_for(spark, sf_dir))


def publish_tender_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One nested record per tender with its notices and awards, written as JSON lines."""
    return tender_records.publish_tender_records(tables_for(spark, sf_dir), publish_dir(spark, sf_dir) + "/exports/tender_records")


def forecast_single_bids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tender's chance of drawing a single bid, learned from other tenders."""
    return forecasts.forecast_single_bids(tables_for(spark, sf_dir))


# ---------------------------------------------------------------------------
# Builds and maintenance.


def _build(spark: SparkSession, sf_dir: str, make: Callable[[str], DataFrame], names: Iterable[str],
           needs: Iterable[str] = ()) -> DataFrame:
    """Run a build over the folder's published tables, after making sure of those it ``needs``."""
    t = tables_for(spark, sf_dir)
    for name in needs:
        t.read(name)
    t.unmark(names)
    result = make(t.published_dir)
    t.mark(names)
    return result


CORE = (*builds.CORE_TABLES, builds.SERVING_AWARDS)


def core_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish staging, dimensions, facts and flags from the raw scrapes; row counts per table."""
    return _build(spark, sf_dir, lambda out: builds.core_build(spark, sf_dir, out), CORE)


def summary_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the nine summary tables over the published core tables; row counts per table."""
    return _build(spark, sf_dir, lambda out: builds.summary_build(spark, out), builds.SUMMARY_TABLES, CORE)


def state_hierarchy_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the state map and its two summaries; row counts."""
    return _build(spark, sf_dir, lambda out: builds.state_hierarchy_build(spark, sf_dir, out),
                  ("state_award", "sum_state", "sum_state_unit"), ("fact_award", "flag_award"))


def central_hierarchy_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the central sub-unit map and its two summaries; row counts."""
    return _build(spark, sf_dir, lambda out: builds.central_hierarchy_build(spark, sf_dir, out),
                  ("central_award", "sum_central", "sum_central_unit"), ("fact_award", "flag_award", "dim_org"))


def register_crosswalk_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the vendor-to-register crosswalk; match coverage counts."""
    register = raw_io.read_raw(spark, sf_dir, "company_register")
    return _build(spark, sf_dir, lambda out: builds.register_crosswalk_build(spark, out, register),
                  ("vendor_cin",), ("dim_vendor",))


def rebuild_all_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every table from the raw scrapes and the register; row counts per table."""
    register = raw_io.read_raw(spark, sf_dir, "company_register")
    return _build(spark, sf_dir, lambda out: builds.rebuild_all_tables(spark, sf_dir, out, register=register),
                  (*builds.ALL_TABLES, builds.SERVING_AWARDS))


def export_result_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The buyer scorecard exported as CSV and read back."""
    out = publish_dir(spark, sf_dir) + "/exports/sum_org_csv"
    return builds.export_csv(tables_for(spark, sf_dir).sum_org, out)


def backfill_portal_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Portal ids recomputed from the raw rows and written to the award facts, counted per kind."""
    t = tables_for(spark, sf_dir)
    filled = builds.backfill_portal_ids(t.fact_award, t.raw("award_listing"), t.raw("award_detail"))
    return builds.portal_id_kind_counts(t.publish("fact_award", filled.checkpoint()))


def remap_org_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyers re-keyed by the current rule in the dimension, facts and flags; counts before and after."""
    t = tables_for(spark, sf_dir)
    new = builds.remap_org_ids(t.dim_org, t.fact_award, t.fact_tender, t.flag_award)
    # Every result is complete before the first of the tables it reads is replaced.
    new = {name: df.checkpoint() for name, df in new.items()}
    report = new.pop("report")
    # Summaries follow the new ids when they are next asked for.
    t.unmark(name for name in RECIPES if name.startswith("sum_") or name == "dq_report")
    for name, df in new.items():
        t.publish(name, df)
    t.publish(builds.SERVING_AWARDS, RECIPES[builds.SERVING_AWARDS](t))
    return report


# ---------------------------------------------------------------------------
# Streams.  Each runs the stream over the folder's tables until every row
# available now is processed, then returns the stream's current table; a later
# call resumes from the same checkpoint.


# Layout of the stream folders; a new layout starts new checkpoints instead of
# resuming ones whose state or logs have another shape.
STREAM_LAYOUT = 3
