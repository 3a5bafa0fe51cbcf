"""Builds publish every table, repeatably, without personal data; round trips through files."""

from __future__ import annotations

import os

from compare import diff
from pyspark.sql import functions as F

from tenderlens import queries
from tenderlens.plans import analysis, builds
from tenderlens.plans.tables import BuiltTables, PublishedTables
from tenderlens.sources import raw


def _small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _content(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_rebuild_all_tables_is_repeatable(spark, scratch):
    src = _small(spark)
    out = os.path.join(scratch, "published")
    reg = raw.read_raw(spark, src, "company_register")
    first = {r[0]: r[1] for r in builds.rebuild_all_tables(spark, src, out, register=reg).collect()}
    assert list(first) == list(builds.ALL_TABLES)
    snapshot = {n: _content(spark.read.parquet(f"{out}/{n}")) for n in ("fact_award", "flag_award", "sum_org")}
    second = {r[0]: r[1] for r in builds.rebuild_all_tables(spark, src, out, register=reg).collect()}
    assert first == second
    for n, rows in snapshot.items():
        assert _content(spark.read.parquet(f"{out}/{n}")) == rows

    t = BuiltTables(spark, src, persist=False)
    assert first["fact_award"] == t.fact_award.count() == first["flag_award"]
    assert first["stg_award"] == t.raw("award_listing").count()
    assert first["stg_tender"] == t.raw("notice_listing").count()
    assert first["fact_award"] <= first["stg_award"]
    assert first["sum_flag"] == 6 and first["sum_overview"] == 1 and first["dq_report"] == 19
    for name in builds.ALL_TABLES:
        cols = spark.read.parquet(f"{out}/{name}").columns
        assert not any("mail" in c.lower() for c in cols), name


def test_published_tables_serve_the_same_answers(spark, scratch):
    src = _small(spark)
    out = os.path.join(scratch, "published")
    builds.rebuild_all_tables(spark, src, out, register=raw.read_raw(spark, src, "company_register"))
    built, published = BuiltTables(spark, src, persist=False), PublishedTables(spark, out)
    for fn in (analysis.yearly_trend, analysis.org_scorecard, analysis.vendor_top_awards, analysis.state_units,
               analysis.central_units, analysis.value_quality_headline):
        assert _content(fn(built)) == _content(fn(published)), fn.__name__


def test_crosswalk_without_register_is_empty(spark, scratch):
    src = _small(spark)
    out = os.path.join(scratch, "published")
    builds.core_build(spark, src, out)
    coverage = {r[0]: r[1] for r in builds.register_crosswalk_build(spark, out, None).collect()}
    assert coverage["vendors_matched"] == coverage["matched_unambiguous"] == coverage["matched_dead"] == 0
    assert coverage["vendors_total"] > 0
    assert spark.read.parquet(f"{out}/vendor_cin").count() == 0


def test_csv_export_round_trip(spark, scratch):
    t = BuiltTables(spark, _small(spark), persist=False)
    df = analysis.org_scorecard(t, min_awards=1, k=1000)
    back = builds.export_csv(df, os.path.join(scratch, "export"))
    assert _content(back) == _content(df)
    with open(next(os.path.join(scratch, "export", f) for f in sorted(os.listdir(os.path.join(scratch, "export")))
                   if f.endswith(".csv"))) as fh:
        assert fh.readline().strip().split(",") == df.columns


def test_backfill_portal_ids_restores_columns(spark):
    t = BuiltTables(spark, _small(spark), persist=False)
    stripped = t.fact_award.drop("ref_no", "portal_id", "portal_id_kind")
    filled = builds.backfill_portal_ids(stripped, t.raw("award_listing"), t.raw("award_detail"))
    cols = ["internal_id", "ref_no", "portal_id", "portal_id_kind"]
    assert _content(filled.select(*cols)) == _content(t.fact_award.select(*cols))
    counts = builds.portal_id_kind_counts(filled).agg(F.sum("n_awards")).first()[0]
    assert counts == t.fact_award.count()


def test_remap_org_ids_merges_aliased_names(spark):
    t = BuiltTables(spark, _small(spark), persist=False)

    # An older build keyed buyers by the trimmed, lower-cased first chain segment, without state aliases.
    old_norm = F.lower(F.trim(F.split_part(F.col("org_name_raw"), F.lit("||"), F.lit(1))))
    old_dim = (t.dim_org.withColumn("name_norm", old_norm).withColumn("org_id", F.md5("name_norm")))
    old_ids = t.dim_org.select(F.col("org_id").alias("current_id"), F.md5(old_norm).alias("old_id"))

    def old_keys(df):
        return (df.join(old_ids, df["org_id"] == old_ids["current_id"], "left")
                .withColumn("org_id", F.coalesce("old_id", "org_id")).select(*df.columns))

    remapped = builds.remap_org_ids(old_dim, old_keys(t.fact_award), old_keys(t.fact_tender),
                                    old_keys(t.flag_award))
    report = {r[0]: r[1] for r in remapped["report"].collect()}
    assert report["orgs_after"] == t.dim_org.count() <= report["orgs_before"]
    changed = t.fact_award.join(old_ids, t.fact_award["org_id"] == old_ids["current_id"]).where(
        F.col("old_id") != F.col("current_id")).count()
    assert report["awards_rekeyed"] == changed
    got = sorted(tuple(r) for r in remapped["fact_award"].select("internal_id", "org_id").collect())
    want = sorted(tuple(r) for r in t.fact_award.select("internal_id", "org_id").collect())
    assert got == want
    assert sorted(r[0] for r in remapped["dim_org"].select("org_id").collect()) == \
        sorted(r[0] for r in t.dim_org.select("org_id").collect())


def test_published_summaries_are_read_not_recomputed(spark, scratch):
    src = _small(spark)
    out = os.path.join(scratch, "published")
    builds.core_build(spark, src, out)
    computed = PublishedTables(spark, out).sum_org
    assert "award_flags" in computed._jdf.queryExecution().executedPlan().toString()
    builds.summary_build(spark, out)
    served = PublishedTables(spark, out).sum_org
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert "/sum_org" in plan and "award_flags" not in plan
    assert _content(served) == _content(computed)


def test_state_summaries_need_no_whole_awards_with_flags(spark, scratch):
    from tenderlens.operators import summaries
    from tenderlens.plans.served import tables_for

    folder = os.path.join(scratch, "raw")
    os.symlink(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    queries.state_hierarchy_build(spark, folder).collect()
    t = tables_for(spark, folder)
    assert not os.path.exists(f"{t.published_dir}/award_flags")
    for name in ("sum_state", "sum_state_unit"):
        want = getattr(summaries, name)(t.state_award, t.awards)
        problem = diff(spark.read.parquet(f"{t.published_dir}/{name}").collect(), want.collect())
        assert problem is None, problem
