"""Hand-computed cases for the cleaning, typing, keying, grading, flag and rounding rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderlens.functions.grading import value_quality
from tenderlens.functions.numeric import hhi_from_counts, pct1, ratio_half_up, to_crore
from tenderlens.functions.text import (
    canonical_org_name,
    clean_text,
    company_name_key,
    money,
    portal_timestamp,
    vendor_name_key,
    whole,
)
from tenderlens.operators import hierarchy, model, registry, staging
from tenderlens.operators.summaries import hhi_by_count
from tenderlens.sources import schemas as S


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_clean_text(spark):
    got = one_col(spark, ["A &amp; B", "x&ampamp#x0d y", "a &lt; b", "   ", None, "a\t\tb\n c", "  x  ",
                          "&amp;"], clean_text)
    assert got == ["A B", "x y", "a &lt; b", None, None, "a b c", "x", None]


def test_money(spark):
    got = one_col(spark, ["₹ 20,441", "Rs. 500", "-500", "1.2.3", ".", "2.345", "12345678901234567", "", None,
                          "45946.40", "1,234,567", "NA"], money)
    assert got == [Decimal("20441.00"), Decimal("0.50"), Decimal("500.00"), None, None, Decimal("2.35"), None,
                   None, None, Decimal("45946.40"), Decimal("1234567.00"), None]


def test_whole(spark):
    assert one_col(spark, ["3", "3.0", "NA", "", "99999999999", None, " 12 "], whole) == [3, 30, None, None, None,
                                                                                            None, 12]


def test_portal_timestamp(spark):
    got = one_col(spark, ["05-Mar-2021 03:30 PM", "5-Mar-2021 3:30 AM", "31-Feb-2021 03:30 PM", "05-Mar-2021",
                          "2021-03-05 15:30:00", "n/a", None, " 1-Jan-2020 12:05 AM "], portal_timestamp)
    assert got == [dt.datetime(2021, 3, 5, 15, 30), dt.datetime(2021, 3, 5, 3, 30), None, None, None, None, None,
                   dt.datetime(2020, 1, 1, 0, 5)]


@pytest.mark.parametrize("raw,tier", [
    ("99.99", "too_small"), ("100", "clean"), ("999999", "suspect_placeholder"), ("1,23,45,678", "clean"),
    ("12345678", "junk_sequence"), ("15000000000", "review"), ("10000000000", "clean"),
    ("100000000001", "junk_magnitude"), ("", "missing"), (None, "missing"), ("123456", "suspect_placeholder"),
    ("1123456", "suspect_placeholder"), ("1111111.50", "suspect_placeholder"), ("11111", "clean"),
    ("NA", "missing"), ("Rs. 50", "too_small"), ("500", "clean"), ("500.00", "clean"),
])
def test_value_tiers(spark, raw, tier):
    assert one_col(spark, [raw], value_quality) == [tier]


def test_canonical_org_name(spark):
    got = one_col(spark, ["Orissa ||Roads", "SUNDARVAN", "Ministry X||Zone 1||Office", "  Telengana  ", "a  b",
                          "Uttaranchal||x"], canonical_org_name)
    assert got == ["odisha", "sundarvan", "ministry x", "telangana", "a b", "uttarakhand"]


def test_vendor_name_key(spark):
    # Made-up firm names for the test.
    got = one_col(spark, ["M/s. Acme Constructions Pvt. Ltd.", "The India Company", "अंबर निर्माण",
                          "ACME", "Acme and co", "Acme Enterprises"], vendor_name_key)
    assert got == ["acme", "", "", "acme", "acme", "acme"]


def test_company_name_key(spark):
    got = one_col(spark, ["ACME CONSTRUCTIONS PRIVATE LIMITED   ", "M/s. Acme Constructions Pvt. Ltd.",
                          "The India Company", "LIMITED", None], company_name_key)
    assert got == ["acme constructions", "acme constructions", "the india", None, None]


def test_portal_ids(spark):
    df = spark.createDataFrame([("4711", None, "R-9"), ("4711", "", "R-9"), ("2021_PWD_55_1", None, None),
                                ("T/2021/5", " X1 ", "R")], "tender_id string, json_ref string, listing_ref string")
    out = staging.with_portal_ids(df.withColumn(
        "ref_no", staging.portal_ref_no(F.col("json_ref"), F.col("listing_ref"))))
    got = [tuple(r) for r in out.select("ref_no", "portal_id", "portal_id_kind").collect()]
    assert got == [("R-9", "R-9", "Reference Number"), (None, None, "none"),
                   (None, "2021_PWD_55_1", "Tender ID"), ("X1", "X1", "Reference Number")]


def test_tender_types(spark):
    df = spark.createDataFrame([("42",), (" GOODS ",), ("open/advertised",), ("",), (None,), ("Turnkey",)], "raw string")
    ttype, misaligned = staging.award_tender_type("raw")
    got = [tuple(r) for r in df.select(ttype, misaligned, staging.notice_tender_type("raw")).collect()]
    assert got == [(None, True, "42"), ("Goods", False, "Goods"), ("open/advertised", False, "Open"),
                   (None, False, None), (None, False, None), ("Turnkey", False, "Turnkey")]


def test_org_types(spark):
    got = one_col(spark, ["Central Govt. Ministry/Department", " state government ", "", None, "Society",
                          "AUTONOMOUS BOS"], staging.org_type)
    assert got == ["Central", "State", None, None, "Society", "Autonomous Body"]


def test_map_central_units(spark):
    listing = spark.createDataFrame(
        [(1, "central", "A||B||C"), (2, "central", "A"), (3, "central", "A||"), (4, "central", None),
         (5, "state", "A||B"), (6, "central", "A|| B  ||C ")],
        "internal_id bigint, portal_type string, org_name string")
    got = sorted(tuple(r) for r in hierarchy.map_central_units(listing).collect())
    assert got == [(1, "B / C"), (2, None), (3, None), (4, None), (6, "B / C")]


def test_map_state_units(spark):
    listing = spark.createDataFrame(
        [(1, "state", "Orissa"), (2, "state", " Sundarvan  "), (3, "state", "x"), (4, "central", "Orissa")],
        "internal_id bigint, portal_type string, org_name string")
    detail = spark.createDataFrame(
        [(1, '{"Organisation Name": " PWD   Zone &amp; 1 "}', None), (2, '{"Organisation Name": ""}', None),
         (4, "{}", None)], "internal_id bigint, details_json string, scraped_at string")
    got = sorted(tuple(r) for r in hierarchy.map_state_units(listing, detail).collect())
    assert got == [(1, "Odisha", "PWD Zone &amp; 1"), (2, " Sundarvan  ", None)]


def test_pct_and_crore_rounding(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 16), (3, 80), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct1("n", "d")).collect()]
    assert got == [12.5, 33.3, 66.7, 6.3, 3.8, 0.0, None]
    got3 = [r[0] for r in df.select(ratio_half_up("n", "d", 100, 3)).collect()]
    assert got3[3] == 6.25 and got3[1] == 33.333
    vals = spark.createDataFrame([(Decimal("12345.00"),), (Decimal("5000.00"),), (Decimal("15000.00"),), (None,)],
                                 "v decimal(18,2)")
    assert [r[0] for r in vals.select(to_crore("v", 3)).collect()] == [0.001, 0.001, 0.002, None]
    assert [r[0] for r in vals.select(to_crore("v", 2)).collect()] == [0.0, 0.0, 0.0, None]


def test_hhi_examples(spark):
    rows = [("o1", "a"), ("o1", "a"), ("o1", "a"), ("o1", "b"),
            ("o2", "a"), ("o2", "b"), ("o2", "c"), ("o2", "d"),
            ("o3", "a"), ("o3", "a"), ("o3", "a"), ("o3", "a"), ("o3", "a"),
            ("o4", None), (None, "a")]
    df = spark.createDataFrame(rows, "org_id string, vendor_id string")
    got = dict(tuple(r) for r in hhi_by_count(df).collect())
    assert got == {"o1": 6250.0, "o2": 2500.0, "o3": 10000.0}
    s = spark.createDataFrame([(Decimal(7),), (Decimal(1),)], "s decimal(38,0)")
    assert s.select(hhi_from_counts(F.col("s"), F.lit(3))).first()[0] == pytest.approx(7777.8)


def _fact(spark, rows):
    schema = ("internal_id bigint, tender_id string, org_id string, vendor_id string, bids_received int, "
              "contract_value_inr decimal(18,2), value_is_suspect boolean")
    return spark.createDataFrame(rows, schema)


def _notices(spark, rows):
    schema = ("tender_id string, internal_id bigint, has_detail boolean, epublished_at timestamp_ntz, "
              "bid_window_days bigint, emd_inr decimal(18,2), tender_fee_inr decimal(18,2), has_corrigendum boolean")
    return spark.createDataFrame(rows, schema)


def test_flags_and_score(spark):
    facts = _fact(spark, [
        (1, None, "o", "v", 1, Decimal("500.00"), False),              # one bid, no notice
        (2, "T1", "o", "v", 0, None, True),                             # unknown value, known EMD
        (3, "T1", "o", "v", None, Decimal("2000000.00"), False),        # low EMD, short window, fee, amended
        (4, "", "o", "v", 2, Decimal("2000000.00"), False),             # blank tender id never matches
        (5, "T2", "o", "v", 3, Decimal("2000000.00"), False),           # notice without EMD or fee
    ])
    notices = _notices(spark, [("T1", 10, True, None, 3, Decimal("100.00"), Decimal("20000.00"), True),
                               ("T2", 11, True, None, 30, None, None, False),
                               ("", 12, True, None, 1, Decimal("1.00"), Decimal("99999.00"), True)])
    out = {r["internal_id"]: r for r in model.flag_awards(facts, notices).collect()}
    assert out[1]["risk_score"] == 3 and out[1]["f_high_fee"] is None and out[1]["f_corrigendum"] is False
    assert out[2]["f_low_emd"] is None and out[2]["risk_score"] is None and out[2]["f_zero_bid"] is True
    assert out[3]["f_single_bid"] is None and out[3]["f_low_emd"] is True and out[3]["f_short_window"] is True
    assert out[3]["f_high_fee"] is True and out[3]["risk_score"] == 2 + 2 + 1 + 1
    assert out[4]["f_short_window"] is False and out[4]["f_high_fee"] is None and out[4]["risk_score"] == 0
    assert out[5]["f_low_emd"] is False and out[5]["f_high_fee"] is None
    safe = {r["internal_id"]: r for r in model.flag_awards(facts, notices, null_safe=True).collect()}
    assert safe[2]["risk_score"] == 2 + 2 + 1 + 1


def test_bid_window_days(spark):
    stg = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 8, 1, 0)),
                                 (dt.datetime(2024, 1, 8, 1, 0), dt.datetime(2024, 1, 1, 23, 0)), (None, None)],
                                "epublished_at timestamp_ntz, bid_end_at timestamp_ntz")
    got = [r[0] for r in stg.select(F.datediff(F.to_date("bid_end_at"), F.to_date("epublished_at"))).collect()]
    assert got == [7, -7, None]


def test_collapse_notices_prefers_detail_then_dated(spark):
    rows = [("T", 3, True, None, 5, None, None, False),
            ("T", 2, True, dt.datetime(2024, 2, 1), 9, None, None, True),
            ("T", 1, False, dt.datetime(2024, 1, 1), 1, None, None, False),
            ("", 4, True, dt.datetime(2024, 1, 1), 1, None, None, False),
            (None, 5, True, dt.datetime(2024, 1, 1), 1, None, None, False)]
    df = _notices(spark, rows)
    got = [tuple(r) for r in model.collapse_notices(df).select("tender_id", "internal_id").collect()]
    assert got == [("T", 2)]


def test_dedupe_laws(spark, odd_dir):
    from tenderlens.plans.tables import BuiltTables

    t = BuiltTables(spark, odd_dir, persist=False)
    stg = t.stg_award
    kept = model.dedupe_awards(stg)
    ids = {r[0] for r in kept.select("internal_id").collect()}
    again = {r[0] for r in model.dedupe_awards(kept).select("internal_id").collect()}
    shuffled = {r[0] for r in model.dedupe_awards(stg.repartition(7, "title")).select("internal_id").collect()}
    all_ids = {r[0] for r in stg.select("internal_id").collect()}
    groups = stg.groupBy(*[F.col(c) for c in model.COPY_KEY]).count().count()
    assert ids <= all_ids and ids == again == shuffled and len(ids) == groups


def test_dedupe_prefers_detail_then_latest_scrape(spark):
    base = dict(org_name_raw="o", tender_id="t", ref_no=None, title="x", winner_name_raw=None,
                contract_value_raw=None, contract_at=None, bids_received=None)
    rows = [dict(base, internal_id=1, has_detail=False, scraped_at=None),
            dict(base, internal_id=2, has_detail=True, scraped_at="2024-01-01 00:00:00"),
            dict(base, internal_id=3, has_detail=True, scraped_at="2025-01-01 00:00:00"),
            dict(base, internal_id=4, has_detail=True, scraped_at=None),
            dict(base, internal_id=5, has_detail=True, scraped_at="2025-01-01 00:00:00", contract_value_raw="500"),
            dict(base, internal_id=6, has_detail=True, scraped_at="2025-01-01 00:00:00", contract_value_raw="500.00")]
    schema = ("internal_id bigint, org_name_raw string, tender_id string, ref_no string, title string, "
              "winner_name_raw string, contract_value_raw string, contract_at timestamp_ntz, bids_received int, "
              "has_detail boolean, scraped_at string")
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    assert sorted(r[0] for r in model.dedupe_awards(df).select("internal_id").collect()) == [3, 5, 6]


def test_collapse_register(spark):
    reg = spark.createDataFrame(
        [("C1", "ACME PRIVATE LIMITED", "ACTV", dt.date(2001, 1, 1), "S", 1.0),
         ("C2", "Acme Limited", "STOF", dt.date(2020, 1, 1), "S", 2.0),
         ("C3", "BETA LIMITED", "ACTV", None, "S", 1.0),
         ("C4", "BETA PVT LTD", "ACTV", dt.date(1999, 1, 1), "S", 1.0),
         ("C4", "BETA PVT LTD", "ACTV", dt.date(1999, 1, 1), "S", 1.0),
         ("C5", "LIMITED", "ACTV", None, "S", 1.0)],
        "cin string, company_name string, status string, reg_date date, reg_state string, paidup_capital double")
    got = {r["nm"]: (r["cin"], r["mca_namesakes"]) for r in registry.collapse_register(reg).collect()}
    assert got == {"acme": ("C1", 2), "beta": ("C4", 3)}


def test_register_ingest_drops_email(spark, sf001):
    from tenderlens.sources import raw

    df = raw.ingest_company_register(raw.read_raw(spark, sf001, "company_register"))
    assert "EMAIL_ADDR" not in df.columns and not any("mail" in c.lower() for c in df.columns)
    assert [f.name for f in df.schema.fields] == ["cin", "company_name", "status", "reg_date", "reg_state",
                                                  "paidup_capital"]


def test_vendor_link_modes(spark):
    stg = spark.createDataFrame(
        [(1, "Acme Pvt Ltd", None), (2, "ACME PRIVATE LIMITED", "Addr"), (3, None, None)],
        "internal_id bigint, winner_name_raw string, winner_addr_raw string")
    dim = model.build_dim_vendor(stg)
    assert dim.count() == 1
    row = dim.first()
    assert row["name_raw"] == "ACME PRIVATE LIMITED" and row["address_raw"] == "Addr"
    facts = stg.withColumn("vendor_key", F.lit(1))
    raw_link = model.left_join_present_key(facts, dim.select("name_raw", "vendor_id"), F.col("winner_name_raw"),
                                           "name_raw", "internal_id")
    got = {r["internal_id"]: r["vendor_id"] for r in raw_link.collect()}
    assert got[2] == row["vendor_id"] and got[1] is None and got[3] is None


def test_incorporation_timing_example(spark):
    from tenderlens.plans import analysis

    class T:
        vendor_cin = spark.createDataFrame([("v", 1, dt.date(2020, 1, 1)), ("w", 1, None), ("u", 2, dt.date(2020, 1, 1)),
                                            ("z", 1, dt.date(2020, 1, 1))],
                                           "vendor_id string, mca_namesakes bigint, reg_date date")
        fact_award = spark.createDataFrame(
            [("v", dt.datetime(2019, 12, 31, 10)), ("v", dt.datetime(2020, 1, 1)), ("v", dt.datetime(2020, 12, 30)),
             ("v", dt.datetime(2020, 12, 31)), ("v", None), ("u", dt.datetime(2019, 1, 1))],
            "vendor_id string, contract_at timestamp_ntz")

    got = {r["vendor_id"]: (r["before_incorp"], r["within_1yr"], r["note"])
           for r in analysis.incorporation_timing(T).collect()}
    assert got == {"v": (1, 2, "before_incorporation"), "z": (0, 0, None)}


def test_json_detail_parse_is_null_safe(spark):
    listing = spark.createDataFrame([(1, None, None, None, None, None, None, None, None),
                                     (2, None, None, None, None, None, None, None, None)], S.AWARD_LISTING)
    detail = spark.createDataFrame([(1, '{"Contract Value": "500", "Tender Type"', "2024-01-01 00:00:00")],
                                   S.AWARD_DETAIL)
    rows = {r["internal_id"]: r for r in staging.stage_awards(listing, detail).collect()}
    assert rows[1]["has_detail"] is True and rows[1]["contract_value_raw"] is None
    assert rows[2]["has_detail"] is False and rows[2]["scraped_at"] is None


def test_tidy_text_passes_without_patterns(spark):
    """Cheap checks come first, so patterns run only on text that they would change."""
    rows = spark.createDataFrame([("Road works",), (" a \t b ",), ("R &amp; D",), ("R & D",), ("",), (None,)], "t string")
    cleaned = rows.select(clean_text("t").alias("t"))
    plan = str(cleaned._jdf.queryExecution().analyzed()).lower()
    assert 0 < plan.find("contains(") < plan.find("regexp_replace(")
    assert [r.t for r in cleaned.collect()] == ["Road works", "a b", "R D", "R & D", None, None]
