"""Forecasts of single bids over invented tenders: a trait that decides, none that does, and few known outcomes."""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import pytest

from tenderlens.plans.forecasts import forecast_single_bids

TENDER = ("internal_id long, tender_id string, org_id string, tender_type string, tender_category string, product_category string, "
          "location string, emd_inr decimal(18,2), tender_fee_inr decimal(18,2), bid_window_days long")


def forecasts(spark, tenders, outcomes):
    facts = spark.createDataFrame(tenders, TENDER)
    flags = spark.createDataFrame(outcomes, "tender_id string, f_single_bid boolean")
    t = SimpleNamespace(notices=facts.select("tender_id", "internal_id"), fact_tender=facts, flag_award=flags)
    return {r["tender_id"]: (r["single_bid"], r["chance"]) for r in forecast_single_bids(t).collect()}


@pytest.fixture(scope="module")
def tenders():
    draw = random.Random(5)
    return [(i, f"t{i}", f"org{draw.randrange(60)}", draw.choice(["Open", "Open", "Open", "Limited", None]), draw.choice("xyz"), f"p{draw.randrange(30)}",
             f"place{draw.randrange(500)}", None, None, draw.randrange(30)) for i in range(2600)]


def test_a_deciding_trait_is_found(spark, tenders):
    outcomes = [(r[1], r[3] == "Limited") for r in tenders[:2500]]
    got = forecasts(spark, tenders, outcomes)
    limited = [got[r[1]][1] for r in tenders if r[3] == "Limited"]
    others = [got[r[1]][1] for r in tenders if r[3] != "Limited"]
    assert sum(c > 0.8 for c in limited) >= 0.95 * len(limited) and sum(c < 0.2 for c in others) >= 0.95 * len(others)

    # A tender's own outcome has no say in its chance.
    flipped = forecasts(spark, tenders, [(outcomes[0][0], not outcomes[0][1]), *outcomes[1:]])
    assert flipped["t0"][1] == got["t0"][1] and flipped["t0"][0] != got["t0"][0]


def test_chance_outcomes_are_not_read_into(spark, tenders):
    draw = random.Random(6)
    got = forecasts(spark, tenders, [(r[1], draw.random() < 0.5) for r in tenders])
    share = sum(single for single, _ in got.values()) / len(got)

    def loss(chance):
        return -sum(math.log(chance(c) if single else 1 - chance(c)) for single, c in got.values()) / len(got)

    assert loss(lambda c: c) <= 1.02 * loss(lambda c: share)
    assert abs(sum(c for _, c in got.values()) / len(got) - share) < 0.02


def test_few_or_no_outcomes(spark, tenders):
    few = forecasts(spark, tenders[:4], [("t0", True), ("t0", False), ("t1", False), ("t2", None), ("", True)])
    assert few == {"t0": (True, 0.25), "t1": (False, 0.75), "t2": (None, 0.5), "t3": (None, 0.5)}
    assert forecasts(spark, tenders[:2], [("t0", True)]) == {"t0": (True, None), "t1": (None, 0.75)}
    assert forecasts(spark, tenders[:0], []) == {}
