"""Slid award scrapes, made up for these tests, come back whole; sound ones stay as they are."""

from __future__ import annotations

import json

from tenderlens.operators import realign, staging

KEYS = ("Tender Type", "Contract Value", "Number of bids received", "Name of the selected bidder(s)",
        "Address of the selected bidder(s)", "Contract Date")
PLACE = "4, Hill Road, Milanpet - 520327"
SIGNED = "26-Jun-2025 06:37 AM"

SCRAPES = {
    # The value is gone and a date stands before the address.
    1: ("7", "M/s. 3 Star Traders", SIGNED, PLACE, PLACE, SIGNED),
    2: ("7", "Ganesh Works", "n/a", None, None, "n/a"),
    # Everything stands one key early.
    3: ("45946", "3", "Ganesh Works", PLACE, None, SIGNED),
    # Sound, or of no known layout.
    4: ("Open", "₹ 500", "3", "Ganesh Works", PLACE, SIGNED),
    5: ("7", "₹ 500", "3", "Ganesh Works", PLACE, SIGNED),
    6: ("7", "Ganesh Works", SIGNED, "Durga Works", PLACE, SIGNED),
    7: ("Open", "Ganesh Works", SIGNED, PLACE, PLACE, SIGNED),
    8: None,
    # The same award as scrape 1, scraped soundly.
    9: ("Open", "₹ 900", "7", "M/s. 3 Star Traders", PLACE, SIGNED),
}


def staged(spark, stage):
    listing = spark.createDataFrame(
        [(i, "t" if i in (1, 9) else f"t{i}", None, None, None, 2025, "Road", "Buyer", None) for i in [*SCRAPES, 10]],
        "internal_id long, tender_id string, ref_no string, detail_url string, portal_type string, year int, title string, "
        "org_name string, closing_date string")
    detail = spark.createDataFrame(
        [(i, json.dumps({k: v for k, v in zip(KEYS, row) if v is not None}) if row else "{cut", "2025") for i, row in SCRAPES.items()],
        "internal_id long, details_json string, scraped_at string")
    return {r["internal_id"]: r for r in stage(listing, detail).collect()}


def test_fields_return_to_their_places(spark):
    got = staged(spark, lambda *tables: realign.with_values_of_copies(realign.stage_realigned_awards(*tables)))
    fields = {i: (r["tender_type_raw"], r["contract_value_raw"], r["bids_received"], r["winner_name_raw"], r["winner_addr_raw"])
              for i, r in got.items() if r["realigned"]}
    assert fields == {1: (None, "₹ 900", 7, "M/s. 3 Star Traders", PLACE),
                      2: (None, None, 7, "Ganesh Works", None),
                      3: (None, "45946", 3, "Ganesh Works", PLACE)}
    assert got[1]["contract_at"] == got[3]["contract_at"] == got[4]["contract_at"] is not None


def test_other_rows_stay(spark):
    got, before = staged(spark, realign.stage_realigned_awards), staged(spark, staging.stage_awards)
    assert got.keys() == before.keys()
    for i, row in got.items():
        if not row["realigned"]:
            assert {k: v for k, v in row.asDict().items() if k != "realigned"} == before[i].asDict()
