"""Pinned choices: level from the largest portal type, LIKE wildcards in keywords, junk values in drill-downs."""

from __future__ import annotations

from decimal import Decimal

from tenderlens.operators import model
from tenderlens.plans import analysis


def test_level_prefers_type_then_largest_portal(spark):
    awards = spark.createDataFrame(
        [("Board X", "central"), ("Board X", "central"), ("Dept Y||Zone", "central"), ("Corp Z", "other")],
        "org_name_raw string, portal_type string")
    notices = spark.createDataFrame(
        [("BOARD X", "state", None), ("Dept Y", "state", " Central Govt. Ministry/Department "),
         ("Dept Y", "central", "Public Sector Undertakings"), ("Dept Y", "central", "public sector undertakings")],
        "org_name_raw string, portal_type string, org_type_raw string")
    got = {r["name_norm"]: (r["org_name_raw"], r["org_type"], r["govt_level"])
           for r in model.build_dim_org(awards, notices).collect()}
    assert got == {"board x": ("BOARD X", None, "state"), "dept y": ("Dept Y", "PSU", "psu"),
                   "corp z": ("Corp Z", None, "other")}


class _Orgs:
    def __init__(self, spark):
        self.dim_org = spark.createDataFrame(
            [("1", "A_B Board", "state"), ("2", "AxB Board", "state"), ("3", "50% Board", "psu"),
             ("4", "500 Board", "psu"), ("5", "C\\D Board", "other"), ("6", "CxD Board", "other")],
            "org_id string, org_name_raw string, govt_level string")


def test_keywords_use_like_wildcards(spark):
    t = _Orgs(spark)
    assert sorted(r[0] for r in analysis.find_orgs(t, "a_b").collect()) == ["1", "2"]
    assert sorted(r[0] for r in analysis.find_orgs(t, "50%").collect()) == ["3", "4"]
    # A backslash is matched literally, not as an escape.
    assert sorted(r[0] for r in analysis.find_orgs(t, "c\\d").collect()) == ["5"]


class _Awards:
    def __init__(self, spark):
        self.fact_award = spark.createDataFrame(
            [(1, "o", "v", Decimal("200000000000.00"), True), (2, "o", "v", Decimal("1000000.00"), False),
             (3, "o", "w", None, True)],
            "internal_id bigint, org_id string, vendor_id string, contract_value_inr decimal(18,2), "
            "value_is_suspect boolean")
        self.awards = self.fact_award.selectExpr("*", "cast(null as boolean) as f_single_bid")
        self.dim_org = spark.createDataFrame([("o", "Org O")], "org_id string, org_name_raw string")
        self.dim_vendor = spark.createDataFrame([("v", "Vendor V"), ("w", "Vendor W")],
                                                "vendor_id string, name_raw string")


def test_drill_downs_sum_junk_values_unless_asked(spark):
    t = _Awards(spark)
    every = {r["vendor"]: r["value_cr"] for r in analysis.org_top_vendors(t).collect()}
    disclosed = {r["vendor"]: r["value_cr"] for r in analysis.org_top_vendors(t, disclosed_only=True).collect()}
    assert every == {"Vendor V": 20000.1, "Vendor W": None}
    assert disclosed == {"Vendor V": 0.1, "Vendor W": None}
    buyers = {r["vendor_id"]: r["value_cr"] for r in analysis.vendor_buyers(t).collect()}
    assert buyers == {"v": 20000.1, "w": None}
