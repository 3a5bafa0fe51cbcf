"""Invariants of the model over whole tables, including the small tables with NULLs and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tenderlens.operators import model, summaries
from tenderlens.plans.tables import BuiltTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return BuiltTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_one_flag_row_per_award(tables):
    facts = tables.fact_award.select("internal_id")
    flags = tables.flag_award.select("internal_id")
    assert facts.count() == flags.count() == flags.distinct().count()
    assert facts.exceptAll(flags).count() == 0


def test_hhi_within_bounds(tables):
    for df, col in ((summaries.hhi_by_count(tables.fact_award), "hhi_count"),
                    (summaries.hhi_by_value(tables.fact_award), "hhi_value")):
        lo, hi, nulls = df.agg(F.min(col), F.max(col), F.count(F.when(F.col(col).isNull(), 1))).first()
        assert lo > 0 and hi <= 10000 and nulls == 0


def test_totals_add_up(tables):
    n = tables.fact_award.count()
    assert tables.sum_value_quality.agg(F.sum("n")).first()[0] == n
    assert tables.sum_value_quality.count() <= 7
    assert tables.sum_risk.agg(F.sum("n_awards")).first()[0] == n
    scores = tables.sum_risk.where(F.col("risk_score").isNotNull())
    assert scores.agg(F.min("risk_score"), F.max("risk_score")).first() >= (0, 0)
    assert scores.agg(F.max("risk_score")).first()[0] <= 9
    with_year = tables.fact_award.where(F.col("award_year").isNotNull()).count()
    assert tables.sum_year.agg(F.sum("n_awards")).first()[0] == with_year


def test_excluded_tiers_never_reach_money_totals(tables):
    leaked = tables.fact_award.where(F.col("value_quality").isin("missing", "too_small", "junk_magnitude",
                                                                  "junk_sequence") & ~F.col("value_is_suspect"))
    assert leaked.count() == 0
    total = tables.sum_overview.first()["total_value"]
    disclosed = tables.fact_award.where(~F.col("value_is_suspect")).agg(F.sum("contract_value_inr")).first()[0]
    assert total == disclosed


def test_units_add_up_to_states(tables):
    per_state = tables.sum_state_unit.groupBy("state").agg(F.sum("awards").alias("unit_awards"))
    with_unit = (tables.state_award.where(F.col("unit").isNotNull())
                 .join(tables.fact_award.select("internal_id"), "internal_id")
                 .groupBy("state").agg(F.count(F.lit(1)).alias("n")))
    a, b = per_state.alias("a"), with_unit.alias("b")
    joined = a.join(b, F.col("a.state").eqNullSafe(F.col("b.state")), "full_outer")
    assert joined.where(F.coalesce("unit_awards", F.lit(0)) != F.coalesce("n", F.lit(0))).count() == 0
    s = tables.sum_state.select("state", "awards").alias("s")
    over = a.join(s, F.col("a.state").eqNullSafe(F.col("s.state"))).where(F.col("unit_awards") > F.col("awards"))
    assert over.count() == 0


def test_vendor_link_modes(spark, tables):
    raw_linked = tables.fact_award.where(F.col("vendor_id").isNotNull()).select("internal_id", "vendor_id")
    normalized = model.build_fact_award(tables.stg_award, tables.dim_vendor, vendor_link="normalized")
    norm_linked = normalized.where(F.col("vendor_id").isNotNull()).select("internal_id", "vendor_id")
    # Every exact-spelling link is also a key link, to the same vendor.
    assert raw_linked.exceptAll(norm_linked).count() == 0
    assert norm_linked.count() >= raw_linked.count()
    with pytest.raises(ValueError):
        model.build_fact_award(tables.stg_award, tables.dim_vendor, vendor_link="fuzzy")


def test_null_safe_score_has_no_nulls(tables):
    strict = tables.flag_award
    safe = model.flag_awards(tables.fact_award, tables.notices, null_safe=True)
    assert safe.where(F.col("risk_score").isNull()).count() == 0
    nulls = strict.where(F.col("risk_score").isNull())
    assert nulls.where(F.col("f_low_emd").isNotNull()).count() == 0
    both = strict.alias("a").join(safe.alias("b"), "internal_id").where(F.col("a.risk_score").isNotNull())
    assert both.where(F.col("a.risk_score") != F.col("b.risk_score")).count() == 0


def test_keys_are_unique(tables):
    for df, key in ((tables.dim_org, "org_id"), (tables.dim_vendor, "vendor_id"), (tables.fact_award, "internal_id"),
                    (tables.fact_tender, "internal_id"), (tables.notices, "tender_id"), (tables.sum_org, "org_id"),
                    (tables.vendor_cin, "vendor_id")):
        assert df.count() == df.select(key).distinct().count(), key
