"""Each rule of the links by buyer and title, over invented awards and notices."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from tenderlens.operators import model
from tenderlens.plans.notice_links import recover_notice_links

AWARD = ("internal_id long, tender_id string, org_id string, title string, contract_at timestamp_ntz, bids_received int, "
         "contract_value_inr decimal(18,2), value_is_suspect boolean")
NOTICE = ("internal_id long, tender_id string, org_id string, title string, epublished_at timestamp_ntz, has_detail boolean, "
          "bid_window_days long, emd_inr decimal(18,2), tender_fee_inr decimal(18,2), has_corrigendum boolean")


def day(n):
    return dt.datetime(2021, 3, n)


def test_links_and_scores(spark):
    awards = [(1, "2021_A_1", "o", "Road", day(9)), (2, None, "o", "ROAD north", day(9)), (3, "7", "o", "road north", day(2)),
              (4, None, "o", "Bridge", day(9)), (5, None, "o", "Pumps", day(9)), (6, "2021_B_9", "o", "Wells", day(9)),
              (7, "2021_B_9", "o", "Lamps", day(9)), (8, None, None, "Road north", day(9)), (9, "", "p", "Road north", day(9)),
              (10, None, "o", "Pipes", None), (11, None, "o", "Road north", day(3)), (12, None, "o", "Sheds", day(9))]
    notices = [(101, "2021_A_1", "x", "Other", day(1), True, 3), (102, "2021_C_1", "o", "Road North", day(3), True, 3),
               (103, "a", "o", "Bridge", day(1), True, 30), (104, "b", "o", "Bridge", day(2), True, 30),
               (105, "c", "o", "Pumps", day(2), False, 30), (106, "c", "o", "Pumps", day(3), True, 30), (107, "c", "o", "Pumps", day(4), True, 30),
               (108, "2021_W_1", "o", "Wells", day(1), True, 30), (109, "", "o", "Lamps", day(1), True, 3), (110, None, "o", "Pipes", day(1), True, 3),
               (111, None, "o", "Sheds", day(1), True, 3), (112, None, "o", "Sheds", day(1), True, 3)]
    facts = spark.createDataFrame([(*a, 1, None, False) for a in awards], AWARD)
    tenders = spark.createDataFrame([(*n, None, None, False) for n in notices], NOTICE)
    t = SimpleNamespace(fact_award=facts, fact_tender=tenders, notices=model.collapse_notices(tenders))
    got = {r["internal_id"]: (r["notice_id"], r["link_kind"], r["risk_score"]) for r in recover_notice_links(t).collect()}
    old = {r["internal_id"]: r["risk_score"] for r in model.attach_flags(facts, t.notices).collect()}
    assert {i: g[:2] for i, g in got.items()} == {
        1: (101, "tender_id"), 2: (102, "title"), 3: (None, "none"), 4: (None, "none"), 5: (106, "title"), 6: (None, "none"), 7: (109, "title"),
        8: (None, "none"), 9: (None, "none"), 10: (None, "none"), 11: (102, "title"), 12: (None, "none")}
    assert all(score == old[i] for i, (_, kind, score) in got.items() if kind != "title")
    assert got[2][2] > old[2] and got[5][2] == old[5]
