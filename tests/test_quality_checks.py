"""Build checks over the published value-quality tables pass on real data and fail when they should."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tenderlens import queries
from tenderlens.operators import quality
from tenderlens.plans.tables import BuiltTables


def test_check_artifacts(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = BuiltTables(spark, src)
    junk_id = queries.largest_junk_award_id(spark, src)
    assert junk_id is not None
    got = {r["check"]: (r["ok"], r["result"]) for r in queries.check_artifacts(spark, src).collect()}
    assert got == {"tiers_present": (True, "PASS"), "anomaly_tiers_only": (True, "PASS"),
                   "known_junk_listed": (True, "PASS"), "no_junk_disclosed": (True, "PASS")}

    # A made-up portal id that no award carries, and a fact table where junk leaks into totals.
    missing = {r["check"]: r["result"] for r in quality.check_artifacts(
        t.fact_award, t.sum_value_quality, t.sum_value_anomaly, "no-such-id").collect()}
    assert missing["known_junk_listed"] == "FAIL"
    leaked = t.fact_award.withColumn("value_is_suspect", F.lit(False))
    broken = {r["check"]: r["result"] for r in quality.check_artifacts(
        leaked, t.sum_value_quality, t.sum_value_anomaly, junk_id).collect()}
    assert broken["no_junk_disclosed"] == "FAIL"
