"""A release with invented requests: removed awards are gone from all figures, corrected ones are marked."""

from __future__ import annotations

from decimal import Decimal

from test_small_world import write_tables

from tenderlens.plans.corrections import apply_requests, publish_release
from tenderlens.plans.served import tables_for

REQUEST = "portal_id string, remove boolean, value_raw string"


def test_release_follows_requests(spark, scratch):
    t = tables_for(spark, write_tables(spark, f"{scratch}/raw"))
    before = {r["internal_id"]: r for r in t.fact_award.collect()}
    requests = spark.createDataFrame([("2021_RB_1_1", True, None), ("2021_RB_1_1", False, "7"), ("2021_RB_2_1", None, "250000"),
                                      ("2021_SV_4_1", False, "12"), ("unknown", True, None), (None, True, None)], REQUEST)
    awards = publish_release(t, requests, f"{scratch}/release")
    got = {r["internal_id"]: (r["contract_value_inr"], r["value_is_suspect"], r["corrected"], r["original_value_raw"]) for r in awards.collect()}
    water = next(i for i in before if i in (4, 5))
    assert got == {2: (Decimal("250000.00"), False, True, "3000500"), 3: (Decimal("1500250.00"), False, False, None),
                   water: (Decimal("12.00"), True, True, "2000750")}

    def table(name):
        return spark.read.parquet(f"{scratch}/release/{name}")

    overview = table("sum_overview").first()
    assert (overview["total_awards"], overview["total_value"], overview["n_single_bid"]) == (3, Decimal("1750250.00"), 1)
    assert {r["vendor_name"]: r["n_awards"] for r in table("sum_vendor").collect()} == {"Alpha Works": 1, "Beta Traders": 2}
    assert {r["internal_id"]: r for r in tables_for(spark, f"{scratch}/raw").fact_award.collect()} == before

    again = apply_requests(table("fact_award"), requests)
    assert sorted(map(str, again.collect())) == sorted(map(str, table("fact_award").collect()))
