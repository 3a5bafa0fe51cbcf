"""Review queries against plain loops over the same facts."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from tenderlens.functions.text import vendor_name_key
from tenderlens.operators import model
from tenderlens.plans import reviews
from tenderlens.plans.served import tables_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return tables_for(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def named(r):
    return bool((r["tender_id"] or "").strip(" "))


def test_tender_outcomes(tables):
    tenders, awards = defaultdict(list), defaultdict(list)
    for r in tables.fact_tender.collect():
        if named(r):
            tenders[r["tender_id"]].append(r)
    for r in tables.fact_award.collect():
        awards[r["tender_id"]].append(r)
    want = defaultdict(lambda: [0, 0, 0, 0, []])
    for tender, notices in tenders.items():
        last = max(notices, key=lambda r: (r["scraped_at"] or "", -r["internal_id"]))
        if last["org_id"] is None:
            continue
        w = want[last["org_id"]]
        status = (last["status"] or "").strip(" ").lower()
        w[0] += 1
        w[1] += status == "cancelled"
        w[2] += status == "retender"
        w[3] += bool(awards[tender])
        published = [r["epublished_at"] for r in notices if r["epublished_at"]]
        contracts = [r["contract_at"] for r in awards[tender] if r["contract_at"]]
        if published and contracts:
            w[4].append((min(contracts).date() - min(published).date()).days)
    got = {r["org_id"]: tuple(r)[1:] for r in reviews.buyer_tender_outcomes(tables).collect()}
    assert got == {org: (*w[:4], median(w[4]) if w[4] else None) for org, w in want.items()}


def test_repeat_wins(tables):
    facts = model.build_fact_award(tables.stg_award, tables.dim_vendor, vendor_link="normalized").collect()
    wins = {}
    for r in sorted((r for r in facts if r["org_id"] and r["vendor_id"] and r["closing_at"]),
                    key=lambda r: (r["closing_at"], r["internal_id"])):
        wins.setdefault((r["org_id"], r["vendor_id"], r["tender_id"] if named(r) else r["internal_id"]), r)
    want = defaultdict(list)
    for org, of_org in groupby(sorted(wins.values(), key=lambda r: (r["org_id"], r["closing_at"], r["internal_id"])),
                               key=lambda r: r["org_id"]):
        for vendor, run in groupby(of_org, key=lambda r: r["vendor_id"]):
            want[org, vendor].append([r["closing_at"] for r in run])
    got = {(r["org_id"], r["vendor_id"]): tuple(r)[3:] for r in reviews.buyer_vendor_repeat_wins(tables).collect()}
    assert len(got) == len(want) > 0
    for key, runs in want.items():
        longest = max(runs, key=len)
        assert got[key] == (sum(map(len, runs)), len(longest), sum(len(r) > 1 for r in runs), longest[0], longest[-1])


def test_residual_duplicates(tables):
    groups = defaultdict(list)
    for r in tables.fact_award.withColumn("name", vendor_name_key("winner_name_raw")).where(F.col("org_id").isNotNull()).collect():
        if named(r):
            facts = (r["name"] or r["winner_name_raw"], r["contract_value_inr"], r["contract_at"], r["bids_received"])
            groups[r["org_id"], r["tender_id"], r["title"]].append((r["internal_id"], facts, r))
    want = {}
    for rows in groups.values():
        def repeats(a, b):
            def within(x, y):
                return all(f is None or f == g for f, g in zip(x[1], y[1]))
            return a[0] != b[0] and within(a, b) and (not within(b, a) or a[0] > b[0])
        found = {a[0]: [b for b in rows if repeats(a, b)] for a in rows}
        for a in rows:
            if found[a[0]]:
                value = None if a[2]["value_is_suspect"] else a[2]["contract_value_inr"]
                want[a[0]] = (min(b[0] for b in found[a[0]] if not found[b[0]]), value)
    assert {r[0]: (r[1], r[2]) for r in reviews.residual_duplicate_awards(tables).collect()} == want
