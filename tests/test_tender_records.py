"""Tender records, their history and price comparisons over invented notices and awards."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median
from types import SimpleNamespace

from tenderlens.plans.prices import compare_award_prices
from tenderlens.plans.tender_records import publish_tender_records, tender_change_history

NOTICE = ("internal_id long, tender_id string, org_id string, title string, status string, epublished_at timestamp_ntz, "
          "bid_end_at timestamp_ntz, emd_inr decimal(18,2), tender_fee_inr decimal(18,2), has_corrigendum boolean, scraped_at string, "
          "has_detail boolean")
AWARD = ("internal_id long, tender_id string, org_id string, title string, winner_name_raw string, contract_at timestamp_ntz, "
         "bids_received int, contract_value_inr decimal(18,2), value_is_suspect boolean")


def day(n):
    return dt.datetime(2021, 3, n, 15, 30)


def notice(i, tender, org="o", title="Road", status="open", published=1, end=9, emd=None, scraped=None, detail=True):
    return (i, tender, org, title, status, published and day(published), end and day(end), emd and Decimal(emd), None, False, scraped, detail)


def test_records_hold_every_row_once(spark, scratch):
    notices = [notice(1, "2021_A_1", title="Late", published=5), notice(2, "2021_A_1", org="p", title="Early", published=2),
               notice(3, "2021_A_1", title="Bare", published=1, detail=False), notice(4, "7", title='Line\nbreak "7"'), notice(5, "7", org=None),
               notice(6, ""), notice(7, None, title=None)]
    awards = [(2, "2021_A_1", "q", "x", "Alpha Works", day(9), 1, Decimal("5.50"), True), (1, "2021_A_1", "q", "x", None, None, None, Decimal("900000"), False),
              (3, "7", "o", "x", "(((", None, 2, None, True), (4, "7", "r", "Pumps", None, None, 2, None, True), (9, "7", "r", "Wells", None, None, 2, None, True),
              (5, None, None, "Own", None, None, 2, None, True)]
    t = SimpleNamespace(spark=spark, fact_tender=spark.createDataFrame(notices, NOTICE), fact_award=spark.createDataFrame(awards, AWARD))
    for _ in range(2):  # the second version takes the place of the first
        got = {r["record_id"]: r for r in publish_tender_records(t, f"{scratch}/records").collect()}
    assert {k: (r["org_id"], r["title"], [n["internal_id"] for n in r["notices"]], [a["internal_id"] for a in r["awards"]]) for k, r in got.items()} == {
        "2021_A_1": ("p", "Early", [1, 2, 3], [1, 2]), "o/7": ("o", 'Line\nbreak "7"', [4], [3]), "notice/5": (None, "Road", [5], []),
        "notice/6": ("o", "Road", [6], []), "notice/7": ("o", None, [7], []), "r/7": ("r", "Pumps", [], [4, 9]), "award/5": (None, "Own", [], [5])}
    first, second = got["2021_A_1"]["awards"]
    assert (first["contract_value_inr"], first["vendor_id"], second["contract_value_inr"]) == (Decimal("900000.00"), None, None)
    assert second["vendor_id"] and second["contract_at"] == day(9) and got["o/7"]["awards"][0]["vendor_id"] is None


def test_history_has_a_version_per_change(spark):
    notices = [notice(1, "a", end=9, scraped="2021-03-02"), notice(2, "a", end=9, emd=5, scraped="2021-03-03"),
               notice(3, "a", end=None, scraped="2021-03-04"), notice(4, "a", end=12, scraped="2021-03-05"), notice(5, "a", end=7, status=None, scraped="2021-03-06"),
               notice(6, "b", end=None), notice(8, "b", end=None, scraped="2021-01-01"), notice(7, "b", end=None), notice(9, "", end=1), notice(10, None)]
    got = tender_change_history(SimpleNamespace(fact_tender=spark.createDataFrame(notices, NOTICE)))
    rows = [(r["tender_id"], r["version"], r["valid_from"], r["valid_to"], r["n_scrapes"], r["status"], r["emd_inr"], r["deadline_shift_days"])
            for r in got.orderBy("tender_id", "version").collect()]
    assert rows == [("a", 1, "2021-03-02", "2021-03-03", 1, "open", None, None), ("a", 2, "2021-03-03", "2021-03-05", 2, "open", 5, 0),
                    ("a", 3, "2021-03-05", "2021-03-06", 1, "open", 5, 3), ("a", 4, "2021-03-06", None, 1, "open", 5, -5),
                    ("b", 1, None, None, 3, "open", None, None)]


def test_prices_equal_plain_medians(spark, monkeypatch):
    monkeypatch.setattr("tenderlens.plans.prices.SPAN", 4)
    draw = random.Random(3)
    titles = {"Repair of culvert, km 12": 0, "REPAIR OF CULVERT KM 7": 0, "culvert km of repair repair": 0, "Réparation 2": 1, "सड़क 5": 2, "12-7": None, None: None}
    awards = []
    for i in range(400):
        value = Decimal(draw.choice([1000, 1000, 99999, 100000, draw.randrange(1000, 2000000)])) + Decimal(draw.choice(["0", "0.25"]))
        awards.append((i, None, draw.choice(["a", "a", "a", "b", "c", None]), draw.choice(list(titles)), None, None, 1, value, draw.random() < .1))
    awards.append((400, None, "a", "Alone", None, None, 1, Decimal(1000), False))
    titles["Alone"] = 3
    counted = [(i, org, titles[title], value) for i, _, org, title, _, _, _, value, suspect in awards if org and not suspect]
    got = {r["internal_id"]: (r["n_comparable"], r["median_value"], r["price_ratio"])
           for r in compare_award_prices(SimpleNamespace(fact_award=spark.createDataFrame(awards, AWARD))).collect()}
    want = {}
    for i, org, work, value in counted:
        others = [float(v) for _, o, w, v in counted if o != org and w == work is not None]
        middle = median(others) if others else None
        want[i] = (len(others), middle, middle and float(value) / middle)
    assert got == want
