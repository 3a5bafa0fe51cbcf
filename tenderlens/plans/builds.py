"""Repeatable builds that publish the model's tables as Parquet folders.

Each table is written whole with ``mode("overwrite")`` into its own folder and
read back before the next step uses it; tables that do not depend on each other
are written at the same time.  The read-back cuts the lineage: later
steps start from durable files, so a lost executor costs a re-read rather than
a recomputation of the JSON parsing and de-duplication, and a rerun after an
interrupted build rewrites every table identically, as every job is
deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import hierarchy, model, quality, registry, staging, summaries
from tenderlens.plans.tables import PublishedTables, Tables
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources import raw as raw_io

CORE_TABLES = ("stg_award", "stg_tender", "dim_org", "dim_vendor", "fact_award", "fact_tender", "flag_award")
SUMMARY_TABLES = ("sum_year", "sum_month", "sum_vendor", "sum_org", "sum_flag", "sum_risk", "sum_overview",
                  "sum_value_quality", "sum_value_anomaly")
ALL_TABLES = (*CORE_TABLES, "state_award", "central_award", "vendor_cin", *SUMMARY_TABLES, "sum_state",
              "sum_state_unit", "sum_central", "sum_central_unit", "dq_report")
DERIVED_TABLES = ALL_TABLES[len(CORE_TABLES):]
# Award facts with their flag columns, published beside the core tables so that
# readers needing both never re-join the two largest tables.
SERVING_AWARDS = "award_flags"


class Publisher:
    """Writes tables into one folder and hands back the written copies."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.tables = PublishedTables(spark, self.out_dir)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the table as read back from its files."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.tables.refresh(name)

    def write_together(self, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Build and write tables that do not depend on each other at the same time.

        Each value is a function returning the table's DataFrame.  Every table is
        planned and written from its own thread as a separate Spark job, so the
        cluster runs them side by side instead of idling between small jobs.
        """
        def build_and_write(name: str, make: Callable[[], DataFrame]) -> DataFrame:
            return self.write(name, make())

        if len(tables) == 1:
            (name, make), = tables.items()
            return {name: build_and_write(name, make)}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {name: pool.submit(build_and_write, name, make) for name, make in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def counts(self, names, name_col: str = "table_name", value_col: str = "n_rows") -> DataFrame:
        """One (table, row count) row per published table, in the given order, counted in one job."""
        tagged = None
        for name in names:
            part = self.read(name).select(F.lit(name).alias(name_col))
            tagged = part if tagged is None else tagged.unionByName(part)
        found = tagged.groupBy(name_col).agg(F.count(F.lit(1)).alias(value_col))
        order = self.spark.createDataFrame([(i, n) for i, n in enumerate(names)], f"_pos int, {name_col} string")
        # One row per table: sorted in a single partition, without a sampled global sort.
        return (order.join(F.broadcast(found), name_col, "left")
                .select("_pos", name_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col))
                .coalesce(1).sortWithinPartitions("_pos").drop("_pos"))


def _core_tables(p: Publisher, spark: SparkSession, raw_dir: str, *, vendor_link: str, null_safe: bool,
                 rules: Rules, extra_first: dict[str, Callable[[], DataFrame]] | None = None,
                 extra_third=None) -> dict[str, DataFrame]:
    """Publish the seven core tables in dependency waves; returns every table written."""

    def raw(name: str) -> DataFrame:
        return raw_io.read_raw(spark, raw_dir, name)

    done = p.write_together({
        "stg_award": lambda: staging.stage_awards(raw("award_listing"), raw("award_detail")),
        "stg_tender": lambda: staging.stage_notices(raw("notice_listing"), raw("notice_detail")),
        **(extra_first or {}),
    })
    done.update(p.write_together({
        "dim_org": lambda: model.build_dim_org(done["stg_award"], done["stg_tender"]),
        "dim_vendor": lambda: model.build_dim_vendor(done["stg_award"]),
        "fact_tender": lambda: model.build_fact_tender(done["stg_tender"]),
    }))
    done.update(p.write_together({
        "fact_award": lambda: model.build_fact_award(done["stg_award"], done["dim_vendor"],
                                                     vendor_link=vendor_link, rules=rules),
        **(extra_third(done) if extra_third else {}),
    }))
    done.update(p.write_together({
        SERVING_AWARDS: lambda: model.attach_flags(done["fact_award"], model.collapse_notices(done["fact_tender"]),
                                                   null_safe=null_safe, rules=rules),
    }))
    done.update(p.write_together({
        "flag_award": lambda: done[SERVING_AWARDS].select(*model.FLAG_AWARD_COLUMNS),
    }))
    return done


def core_build(spark: SparkSession, raw_dir: str, out_dir: str, *, vendor_link: str = "raw",
               null_safe: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staging, dimensions, facts and flags from the four scraped tables, published as tables."""
    p = Publisher(spark, out_dir)
    _core_tables(p, spark, raw_dir, vendor_link=vendor_link, null_safe=null_safe, rules=rules)
    return p.counts(CORE_TABLES)


def _summary_tables(t: Tables) -> dict[str, Callable[[], DataFrame]]:
    return {
        "sum_year": lambda: summaries.sum_year(t.fact_award),
        "sum_month": lambda: summaries.sum_month(t.fact_award),
        "sum_vendor": lambda: summaries.sum_vendor(t.awards, t.dim_vendor),
        "sum_org": lambda: summaries.sum_org(t.awards, t.dim_org),
        "sum_flag": lambda: summaries.sum_flag(t.flag_award),
        "sum_risk": lambda: summaries.sum_risk(t.flag_award),
        "sum_overview": lambda: summaries.sum_overview(t.fact_award, t.fact_tender, t.dim_vendor, t.dim_org,
                                                       t.flag_award),
        "sum_value_quality": lambda: summaries.sum_value_quality(t.fact_award),
        "sum_value_anomaly": lambda: summaries.sum_value_anomaly(t.fact_award, t.dim_org),
    }


def _hierarchy_summaries(t: Tables, state_award: DataFrame,
                         central_award: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "sum_state": lambda: summaries.sum_state(state_award, t.awards),
        "sum_state_unit": lambda: summaries.sum_state_unit(state_award, t.awards),
        "sum_central": lambda: summaries.sum_central(t.awards, t.dim_org, None, central_award),
        "sum_central_unit": lambda: summaries.sum_central_unit(t.awards, t.dim_org, None, central_award),
    }


def summary_recipes(t: Tables, state_award: DataFrame, central_award: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every summary table over one set of facts, each as a function that plans it."""
    return {**_summary_tables(t), **_hierarchy_summaries(t, state_award, central_award)}


def summary_build(spark: SparkSession, published_dir: str) -> DataFrame:
    """The nine precomputed summaries, from the core build's published tables."""
    p = Publisher(spark, published_dir)
    p.write_together(_summary_tables(p.tables))
    return p.counts(SUMMARY_TABLES)


def state_hierarchy_build(spark: SparkSession, raw_dir: str, published_dir: str) -> DataFrame:
    """State map from the raw scrapes, and the state and unit summaries over the published facts and flags.

    Both summaries read a few fields of each award, so they join facts and flags themselves; whole awards with flags are not needed.
    """
    p = Publisher(spark, published_dir)
    t = p.tables
    state_award = p.write("state_award", hierarchy.map_state_units(raw_io.read_raw(spark, raw_dir, "award_listing"),
                                                                   raw_io.read_raw(spark, raw_dir, "award_detail")))
    p.write_together({"sum_state": lambda: summaries.sum_state(state_award, t.fact_award, t.flag_award),
                      "sum_state_unit": lambda: summaries.sum_state_unit(state_award, t.fact_award, t.flag_award)})
    return p.counts(("state_award", "sum_state", "sum_state_unit"), "m", "v")


def central_hierarchy_build(spark: SparkSession, raw_dir: str, published_dir: str) -> DataFrame:
    """Central sub-unit map from the raw listing, and the body and sub-unit summaries over published facts and flags."""
    p = Publisher(spark, published_dir)
    t = p.tables
    central = p.write("central_award", hierarchy.map_central_units(raw_io.read_raw(spark, raw_dir, "award_listing")))
    p.write_together({
        "sum_central": lambda: summaries.sum_central(t.fact_award, t.dim_org, t.flag_award, central),
        "sum_central_unit": lambda: summaries.sum_central_unit(t.fact_award, t.dim_org, t.flag_award, central)})
    return p.counts(("central_award", "sum_central", "sum_central_unit"), "m", "v")


def _crosswalk(dim_vendor: DataFrame, spark: SparkSession, register: DataFrame | None) -> DataFrame:
    src = register if register is not None else raw_io.empty_register(spark)
    return registry.match_vendors_to_register(dim_vendor, raw_io.ingest_company_register(src))


def register_crosswalk_build(spark: SparkSession, published_dir: str, register: DataFrame | None) -> DataFrame:
    """Vendor-to-register crosswalk and its match coverage; an empty crosswalk without a register.

    ``register`` is the raw 17-column export; only the six used columns are
    kept, so the e-mail column is never written.
    """
    p = Publisher(spark, published_dir)
    t = p.tables
    cin = p.write("vendor_cin", _crosswalk(t.dim_vendor, spark, register))
    return quality.register_match_coverage(t.dim_vendor, cin)


def _dq(t: Tables) -> DataFrame:
    return quality.dq_report(t.fact_award, t.fact_tender, t.flag_award, t.dim_vendor, t.dim_org)


def dq_build(spark: SparkSession, published_dir: str) -> DataFrame:
    """The data-quality report over the published tables."""
    p = Publisher(spark, published_dir)
    return p.write("dq_report", _dq(p.tables))


def derived_build(spark: SparkSession, raw_dir: str, published_dir: str, *,
                  register: DataFrame | None = None) -> DataFrame:
    """Every table that builds on the published core tables, written together, with row counts.

    The two hierarchy maps re-read the raw award scrapes; the crosswalk reads
    the register when one is given.
    """
    p = Publisher(spark, published_dir)
    t = p.tables
    listing, detail = raw_io.read_raw(spark, raw_dir, "award_listing"), raw_io.read_raw(spark, raw_dir, "award_detail")
    maps = p.write_together({
        "state_award": lambda: hierarchy.map_state_units(listing, detail),
        "central_award": lambda: hierarchy.map_central_units(listing),
        "vendor_cin": lambda: _crosswalk(t.dim_vendor, spark, register),
    })
    p.write_together({**summary_recipes(t, maps["state_award"], maps["central_award"]), "dq_report": lambda: _dq(t)})
    return p.counts(DERIVED_TABLES)


def rebuild_all_tables(spark: SparkSession, raw_dir: str, out_dir: str, *, register: DataFrame | None = None,
                       vendor_link: str = "raw", null_safe: bool = False,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every published table from the raw scrapes and an optional register, with row counts.

    Tables are written in dependency waves; the tables of one wave are written
    together (see :meth:`Publisher.write_together`).
    """
    p = Publisher(spark, out_dir)
    listing, detail = raw_io.read_raw(spark, raw_dir, "award_listing"), raw_io.read_raw(spark, raw_dir, "award_detail")
    done = _core_tables(
        p, spark, raw_dir, vendor_link=vendor_link, null_safe=null_safe, rules=rules,
        extra_first={"state_award": lambda: hierarchy.map_state_units(listing, detail),
                     "central_award": lambda: hierarchy.map_central_units(listing)},
        extra_third=lambda d: {"vendor_cin": lambda: _crosswalk(d["dim_vendor"], spark, register)})
    t = p.tables
    p.write_together({**summary_recipes(t, done["state_award"], done["central_award"]), "dq_report": lambda: _dq(t)})
    return p.counts(ALL_TABLES)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Export a result as CSV with a header row; returns the exported rows read back.

    The export is written by every task in parallel (one part file each), so
    no result passes through one task or the driver.
    """
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**exact).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**exact, multiLine=True).csv(path)


# ---------------------------------------------------------------------------
# Maintenance.


def backfill_portal_ids(fact_award: DataFrame, listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Fill ref_no, portal_id and portal_id_kind of an award fact table from its raw rows.

    Any earlier values of the three columns are replaced; the detail JSON is
    parsed for the one key needed.
    """
    base = fact_award.drop("ref_no", "portal_id", "portal_id_kind")
    d = staging.parse_award_detail(detail).select(
        "internal_id", F.col("j").getField("Tender Ref. No.").alias("json_ref"))
    refs = (listing.select("internal_id", F.col("ref_no").alias("listing_ref"))
            .join(d, "internal_id", "left")
            .select("internal_id", staging.portal_ref_no(F.col("json_ref"), F.col("listing_ref")).alias("ref_no")))
    filled = staging.with_portal_ids(base.join(refs, "internal_id", "left"))
    added = [c for c in ("ref_no", "portal_id", "portal_id_kind") if c not in fact_award.columns]
    return filled.select(*fact_award.columns, *added)


def portal_id_kind_counts(fact_award: DataFrame) -> DataFrame:
    """Awards per portal id kind."""
    return fact_award.groupBy("portal_id_kind").agg(F.count(F.lit(1)).alias("n_awards"))


def remap_org_ids(dim_org: DataFrame, fact_award: DataFrame, fact_tender: DataFrame, flag_award: DataFrame,
                  canonical=None) -> dict[str, DataFrame]:
    """Re-key buyer ids after the canonical-name rule changed, without re-reading any JSON.

    ``canonical`` maps a display-name column to the new canonical name
    (default: the current rule).  Old dimension rows that now share a
    canonical name merge into one: the smallest display name, the most
    frequent type, and the level recomputed from them.  The three fact tables
    are re-keyed through the old-to-new id map, one row per old buyer.  Returns
    the new tables and a report: buyers before and after, and the award,
    notice and flag rows whose buyer id changed.
    """
    from tenderlens.functions.text import canonical_org_name, md5_id
    from tenderlens import rules as R

    canon = canonical or canonical_org_name
    mapped = dim_org.withColumn("new_norm", canon(F.col("org_name_raw"))).withColumn("new_id", md5_id("new_norm"))
    id_map = mapped.select(F.col("org_id").alias("old_id"), "new_id")
    merged = mapped.groupBy("new_norm").agg(
        F.min("org_name_raw").alias("org_name_raw"), F.mode("org_type", True).alias("org_type"),
        F.max(F.when(F.col("govt_level").isin("central", "state"), F.col("govt_level"))).alias("portal_level"))
    level = (F.when(F.col("org_type").isin(*R.LEVEL_TYPES), F.lower("org_type"))
             .when(F.col("portal_level").isNotNull(), F.col("portal_level")).otherwise(F.lit("other")))
    new_dim = merged.select(md5_id("new_norm").alias("org_id"), "org_name_raw", F.col("new_norm").alias("name_norm"),
                            "org_type", level.alias("govt_level"))

    def rekey(df: DataFrame) -> DataFrame:
        j = df.join(id_map, df["org_id"] == id_map["old_id"], "left")
        return j.withColumn("org_id", F.coalesce(F.col("new_id"), F.col("org_id"))).select(*df.columns)

    def changed(df: DataFrame) -> DataFrame:
        j = df.join(id_map, df["org_id"] == id_map["old_id"], "inner")
        return j.where(F.col("new_id") != F.col("old_id"))

    report = quality.row_counts({
        "orgs_before": dim_org, "orgs_after": new_dim, "awards_rekeyed": changed(fact_award),
        "notices_rekeyed": changed(fact_tender), "flags_rekeyed": changed(flag_award),
    })
    return {"dim_org": new_dim, "fact_award": rekey(fact_award), "fact_tender": rekey(fact_tender),
            "flag_award": rekey(flag_award), "report": report}
