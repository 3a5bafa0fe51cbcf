"""Physical plans: no Python UDFs, no pair explosions, pruned scans, partial group limits."""

from __future__ import annotations

import os

import pytest

from tenderlens import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


QUERY_NAMES = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
               and getattr(getattr(queries, n), "__module__", "") == queries.__name__
               and not n.endswith("_build") and not n.startswith("stream_")
               and n not in ("rebuild_all_tables", "export_result_csv", "largest_junk_award_id", "check_artifacts")]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_no_python_udf_and_no_cartesian_product(spark, small, name):
    df = getattr(queries, name)(spark, small)
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, small):
    text = optimized_text(queries.vendor_top_awards(spark, small))
    assert "WindowGroupLimit" in text


def test_facts_settle_copies_on_few_fields(spark, small):
    from tenderlens.operators import model
    from tenderlens.plans.served import tables_for

    t = tables_for(spark, small)
    facts = model.build_fact_award(t.stg_award, t.dim_vendor)
    lines = optimized_text(facts).splitlines()
    picked = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line)
    assert "description" not in lines[picked + 1]
    # Whole awards meet the result in a hash join, which needs no sort of them.
    assert "ShuffledHashJoin" in plan_text(facts)


def test_flags_come_from_few_fields_of_each_award(spark, small):
    from tenderlens.plans.served import RECIPES, tables_for

    text = plan_text(RECIPES["flag_award"](tables_for(spark, small)))
    assert "award_flags" not in text and "fact_award" in text
    assert "description" not in text


def test_portal_filter_reaches_the_scan(spark, small):
    from tenderlens.operators import hierarchy
    from tenderlens.sources import raw

    df = hierarchy.map_central_units(raw.read_raw(spark, small, "award_listing"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(portal_type), EqualTo(portal_type,central)]" in text
    assert "ReadSchema: struct<internal_id:bigint,portal_type:string,org_name:string>" in text


def test_shared_address_join_is_bounded(spark, small):
    text = optimized_text(queries.shared_address_vendors(spark, small))
    assert text.count("WindowGroupLimit") >= 1


def test_listing_detail_join_is_never_broadcast(spark, small):
    from tenderlens.operators import hierarchy, staging
    from tenderlens.sources import raw

    for df in (staging.stage_awards(raw.read_raw(spark, small, "award_listing"),
                                    raw.read_raw(spark, small, "award_detail")),
               staging.stage_notices(raw.read_raw(spark, small, "notice_listing"),
                                     raw.read_raw(spark, small, "notice_detail")),
               hierarchy.map_state_units(raw.read_raw(spark, small, "award_listing"),
                                         raw.read_raw(spark, small, "award_detail"))):
        text = plan_text(df)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        assert text.count("from_json") == 1
