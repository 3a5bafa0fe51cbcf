"""The register read from its CSV export equals the register table, and its e-mail column never survives."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq

from tenderlens.operators import registry
from tenderlens.sources import raw
from tenderlens.sources import schemas as S


def test_register_csv_round_trip(spark, scratch):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = pq.read_table(os.path.join(src, "company_register.parquet")).to_pylist()
    path = os.path.join(scratch, "register.csv")
    names = S.COMPANY_REGISTER.fieldNames()
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(names)
        for row in table:
            w.writerow(["" if row[n] is None else row[n] for n in names])
        # Made-up company for the test: a quoted comma, trailing spaces and an empty date.
        w.writerow(["U00000ZZ2000PTC00000001", "ACME, SONS PRIVATE LIMITED   ", "ACTV", "", "", "", "", "",
                    "", "", "", "", "", "", "x@example.invalid", "", ""])

    from_csv = raw.ingest_company_register(raw.read_company_register_csv(spark, path))
    from_parquet = raw.ingest_company_register(raw.read_raw(spark, src, "company_register"))
    assert "EMAIL_ADDR" not in from_csv.columns
    got = {r["cin"]: r for r in from_csv.collect()}
    extra = got.pop("U00000ZZ2000PTC00000001")
    assert extra["company_name"] == "ACME, SONS PRIVATE LIMITED   " and extra["reg_date"] is None

    def norm(v):
        return "" if v is None else str(v)

    want = {r["cin"]: r for r in from_parquet.collect()}
    assert set(got) == set(want)
    for cin, r in want.items():
        assert [norm(got[cin][c]) for c in ("company_name", "status", "reg_date", "reg_state")] == \
            [norm(r[c]) for c in ("company_name", "status", "reg_date", "reg_state")]
    keys = {r["nm"] for r in registry.company_name_keys(from_csv).collect()}
    assert "acme sons" in keys
