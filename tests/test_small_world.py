"""Results worked out by hand over a few invented awards, notices and companies."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderlens import queries
from tenderlens.functions.text import portal_timestamp
from tenderlens.operators import staging
from tenderlens.plans import analysis, builds
from tenderlens.plans.served import tables_for
from tenderlens.sources import schemas as S

# id, tender, portal, buyer chain or state, value, bids, winner, unit, title
AWARDS = [
    (1, "2021_RB_1_1", "central", "Roads Board||North", "1500250", "1", "Alpha Works", "", "Supply of road works"),
    (2, "2021_RB_2_1", "central", "Roads Board||North", "3000500", "3", "Alpha Works", "", "Bridge repair"),
    (3, "2021_RB_3_1", "central", "Roads Board||South", "1500250", "1", "Beta Traders", "", "Works and supply"),
    (4, "2021_SV_4_1", "state", "Sundarvan", "2000750", "2", "Beta Traders", "Water Office", "Pumps"),
    (5, "2021_SV_4_1", "state", "Sundarvan", "2000750", "2", "Beta Traders", "Water Office", "Pumps"),
]
# id, tender, title; the first award's notice was open for two days
NOTICES = [(11, "2021_RB_1_1", "Road works", "01-Mar-2021 10:00 AM", "03-Mar-2021 10:00 AM"),
           (12, "2021_XX_9_9", "Garden benches", "01-Mar-2021 10:00 AM", "30-Mar-2021 10:00 AM")]


def write_tables(spark, folder: str, awards=AWARDS) -> str:
    def table(name, rows):
        schema = S.RAW_SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    table("award_listing", [{"internal_id": i, "tender_id": t, "portal_type": p, "year": 2021, "org_name": o, "title": title,
                             "closing_date": "05-Mar-2021 03:30 PM"} for i, t, p, o, _, _, _, _, title in awards])
    table("award_detail", [{"internal_id": i, "scraped_at": f"2024-01-0{i} 00:00:00", "details_json": json.dumps({
        "Contract Value": v, "Number of bids received": b, "Name of the selected bidder(s)": w, "Organisation Name": u,
        "Contract Date": "10-Mar-2021 02:30 AM"})} for i, _, _, _, v, b, w, u, _ in awards])
    table("notice_listing", [{"internal_id": i, "tender_id": t, "portal_type": "central", "title": title,
                              "organisation_name": "Roads Board", "e_published_date": a, "bid_submission_closing_date": b}
                             for i, t, title, a, b in NOTICES])
    table("notice_detail", [{"internal_id": i, "details_json": json.dumps({"Work Description": title, "Bid Submission Start Date": a,
                             "Bid Submission End Date": b})} for i, _, title, a, b in NOTICES])
    table("company_register", [
        {"CORPORATE_IDENTIFICATION_NUMBER": "C1", "COMPANY_NAME": "ALPHA WORKS PRIVATE LIMITED", "COMPANY_STATUS": "ACTV",
         "DATE_OF_REGISTRATION": "01-02-2021", "EMAIL_ADDR": "made-up@example.com"}])
    table("geo_alias", [])
    table("geo_regions", [{"geo": "Sundarvan"}, {"geo": "Nowhere"}])
    return folder


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("world")))


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_buyer_scorecard(spark, world):
    # Roads Board: vendors with 2 and 1 of 3 awards, and with 3/4 and 1/4 of the value.
    assert rows(queries.sum_org(spark, world), "org_name", "govt_level", "n_awards", "total_value", "single_bid_pct",
                "n_vendors", "hhi_count", "hhi_value") == [
        ("Roads Board", "central", 3, Decimal("6001000.00"), 66.7, 2, 5555.6, 6250.0),
        ("Sundarvan", "state", 1, Decimal("2000750.00"), 0.0, 1, 10000.0, 10000.0)]


def test_vendor_scorecard(spark, world):
    assert rows(queries.sum_vendor(spark, world), "vendor_name", "n_awards", "total_value", "single_bid_pct", "n_orgs") == [
        ("Alpha Works", 2, Decimal("4500750.00"), 50.0, 1), ("Beta Traders", 2, Decimal("3501000.00"), 50.0, 2)]
    assert rows(queries.org_top_vendors(spark, world), "vendor", "awards", "share_pct", "value_cr") == [
        ("Alpha Works", 2, 66.7, 0.45), ("Beta Traders", 1, 100.0, 0.2), ("Beta Traders", 1, 33.3, 0.15)]


def test_central_and_state_summaries(spark, world):
    assert rows(queries.sum_central(spark, world), "org_name", "awards", "n_units", "n_vendors") == [("Roads Board", 3, 2, 2)]
    assert rows(queries.sum_central_unit(spark, world), "sub_unit", "awards", "single_bid_pct") == [
        ("North", 2, 50.0), ("South", 1, 100.0)]
    assert rows(queries.sum_state(spark, world), "state", "awards", "total_value", "n_units") == [
        ("Sundarvan", 1, Decimal("2000750.00"), 1)]
    assert rows(queries.region_rollup(spark, world), "geo", "awards", "total_value_cr") == [
        ("Nowhere", None, None), ("Sundarvan", 1, 0.2)]


def test_time_summaries(spark, world):
    assert rows(queries.sum_month(spark, world), "award_year", "award_month", "n_awards") == [(2021, 3, 4)]
    assert rows(queries.sum_year(spark, world), "award_year", "n_awards", "n_single_bid") == [(2021, 4, 2)]


def test_red_flags_and_searches(spark, world):
    found = queries.red_flag_explorer(spark, world).collect()
    assert [(r["internal_id"], r["organisation"], r["risk_score"]) for r in found] == [(1, "Roads Board", 5), (3, "Roads Board", 3)]
    assert rows(queries.search_awards(spark, world), "internal_id") == [(1,), (3,)]
    assert rows(queries.search_notices(spark, world), "internal_id") == [(11,)]
    together = {(r["flag_a"], r["flag_b"]): r["n"] for r in queries.flag_cooccurrence(spark, world).collect()}
    assert len(together) == 15 and {k for k, n in together.items() if n} == {("Single bid", "Short window")}


def test_top_awards_of_any_chosen_buyer(spark, world):
    t = tables_for(spark, world)
    state = t.dim_org.where("org_name_raw = 'Sundarvan'").first()["org_id"]
    assert len(analysis.central_top_awards(t, org_id=state).collect()) == 1
    assert rows(analysis.central_top_awards(t), "internal_id") == [(1,), (2,), (3,)]


def test_quality_reports(spark, world):
    report = {(r["tbl"], r["metric"]): r["v"] for r in queries.data_quality_report(spark, world).collect()}
    assert report["fact_award", "rows"] == 4 and report["fact_award", "matched_to_notice"] == 1
    assert report["fact_tender", "short_window"] == 1 and len(report) == 19
    assert rows(queries.notice_linkage(spark, world), "n_awards", "matched", "pct") == [(4, 1, 25.0)]
    assert dict(map(tuple, queries.register_match_coverage(spark, world).collect())) == {
        "vendors_total": 2, "vendors_matched": 1, "matched_unambiguous": 1, "matched_dead": 0}


def test_winner_names_without_vendor(spark, world):
    assert rows(queries.unlinked_award_share(spark, world), "named_awards", "unlinked") == [(1, 0), (3, 0)]
    assert rows(queries.vendor_spelling_variants(spark, world), "spelling", "awards", "linked") == [
        ("Alpha Works", 2, True), ("Beta Traders", 2, True)]


def test_maintenance_writes_its_tables(spark, world):
    t = tables_for(spark, world)
    t.publish("fact_award", t.fact_award.withColumn("portal_id_kind", F.lit("none")).checkpoint())
    assert rows(queries.backfill_portal_ids(spark, world), "portal_id_kind", "n_awards") == [("Tender ID", 4)]
    assert spark.read.parquet(f"{t.published_dir}/fact_award").where("portal_id_kind = 'Tender ID'").count() == 4
    queries.remap_org_ids(spark, world)
    assert spark.read.parquet(f"{t.published_dir}/dim_org").count() == 2


def test_buyers_are_rekeyed_before_any_table_was_asked_for(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    assert dict(map(tuple, queries.remap_org_ids(spark, folder).collect()))["orgs_after"] == 2
    assert rows(queries.flag_and_score_awards(spark, folder), "internal_id", "f_short_window")[0] == (1, True)


def test_a_trend_reads_only_its_columns(spark, world):
    plan = queries.yearly_trend(spark, world)._jdf.queryExecution().executedPlan().toString()
    assert "/sum_year" in plan and "ExistingRDD" not in plan


def test_clock_times_do_not_move_with_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("10-Mar-2024 02:30 AM",), ("31-Feb-2021 01:00 PM",), (None,)], "t string")
        assert [r[0] for r in df.select(portal_timestamp("t").cast("string")).collect()] == ["2024-03-10 02:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_malformed_json_gives_no_fields(spark):
    blobs = ["{\"Contract Value\": \"5\"} ", "{'Contract Value': '5'}", "{\"Contract Value\": \"5\"} and more", "{\"Contract"]
    df = spark.createDataFrame([(i, b, None) for i, b in enumerate(blobs)], S.AWARD_DETAIL)
    got = staging.parse_award_detail(df).select("internal_id", F.col("j")["Contract Value"]).collect()
    assert [r[1] for r in sorted(got)] == ["5", None, None, None]


def test_csv_export_keeps_the_text(spark, tmp_path):
    texts = ["  Sundarvan  ", "two\nlines", 'a "quoted", word']
    back = builds.export_csv(spark.createDataFrame([(t,) for t in texts], "t string"), str(tmp_path / "csv"))
    assert sorted(r[0] for r in back.collect()) == sorted(texts)


def test_a_stopped_write_leaves_every_query_working(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    before = rows(queries.sum_org(spark, folder), "org_id", "n_awards")
    t = tables_for(spark, folder)
    broken = spark.range(3).withColumn("title", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        t.publish("fact_award", broken)
    assert queries.build_award_facts(spark, folder).count() == len(AWARDS) - 1
    assert queries.backfill_portal_ids(spark, folder).count() > 0
    queries.remap_org_ids(spark, folder)
    assert tables_for(spark, folder)._built_from("sum_org") == "none"
    assert rows(queries.sum_org(spark, folder), "org_id", "n_awards") == before
