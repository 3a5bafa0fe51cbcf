"""The model's tables, built lazily from raw scrapes or read from a published folder.

``BuiltTables`` derives every table from the raw folder on first use and can keep
the shared ones for the session; it serves one-off work that publishes nothing.

``PublishedTables`` reads the tables that :func:`tenderlens.plans.builds.rebuild_all_tables`
wrote.  The named jobs use its subclass in :mod:`tenderlens.plans.served`, which also
builds what is missing or out of date.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import hierarchy, model, registry, staging, summaries
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources import raw as raw_io


class Tables:
    """Common accessors of the model's tables; subclasses supply the base tables."""

    spark: SparkSession

    # Base tables every subclass provides.
    stg_award: DataFrame
    stg_tender: DataFrame
    dim_org: DataFrame
    dim_vendor: DataFrame
    fact_award: DataFrame
    fact_tender: DataFrame
    flag_award: DataFrame
    state_award: DataFrame
    central_award: DataFrame
    vendor_cin: DataFrame

    def _keep(self, df: DataFrame) -> DataFrame:
        return df

    @cached_property
    def awards(self) -> DataFrame:
        """Award facts with their flag columns and risk score, one row per award."""
        flags = self.flag_award.select("internal_id", *model.FLAG_COLUMNS, "risk_score")
        return self._keep(self.fact_award.join(flags, "internal_id", "left"))

    @cached_property
    def notices(self) -> DataFrame:
        """One representative notice per non-blank tender id."""
        return model.collapse_notices(self.fact_tender)

    @cached_property
    def sum_year(self) -> DataFrame:
        return self._keep(summaries.sum_year(self.fact_award))

    @cached_property
    def sum_month(self) -> DataFrame:
        return self._keep(summaries.sum_month(self.fact_award))

    @cached_property
    def sum_vendor(self) -> DataFrame:
        return self._keep(summaries.sum_vendor(self.awards, self.dim_vendor))

    @cached_property
    def sum_org(self) -> DataFrame:
        return self._keep(summaries.sum_org(self.awards, self.dim_org))

    @cached_property
    def sum_flag(self) -> DataFrame:
        return summaries.sum_flag(self.flag_award)

    @cached_property
    def sum_risk(self) -> DataFrame:
        return summaries.sum_risk(self.flag_award)

    @cached_property
    def sum_overview(self) -> DataFrame:
        return summaries.sum_overview(self.fact_award, self.fact_tender, self.dim_vendor, self.dim_org,
                                      self.flag_award)

    @cached_property
    def sum_value_quality(self) -> DataFrame:
        return self._keep(summaries.sum_value_quality(self.fact_award))

    @cached_property
    def sum_value_anomaly(self) -> DataFrame:
        return self._keep(summaries.sum_value_anomaly(self.fact_award, self.dim_org))

    @cached_property
    def sum_state(self) -> DataFrame:
        return self._keep(summaries.sum_state(self.state_award, self.awards))

    @cached_property
    def sum_state_unit(self) -> DataFrame:
        return self._keep(summaries.sum_state_unit(self.state_award, self.awards))

    @cached_property
    def sum_central(self) -> DataFrame:
        return self._keep(summaries.sum_central(self.awards, self.dim_org, None, self.central_award))

    @cached_property
    def sum_central_unit(self) -> DataFrame:
        return self._keep(summaries.sum_central_unit(self.awards, self.dim_org, None, self.central_award))


class BuiltTables(Tables):
    """Tables derived from one raw folder, built on first use and kept for the session.

    ``materialize`` says how a shared table is kept: ``"checkpoint"`` writes
    it to the session's checkpoint folder (``spark.checkpoint.dir``) and cuts
    its lineage, so a lost executor costs a re-read, not a recomputation;
    ``"persist"`` caches it (memory, spilling to disk) with its lineage;
    ``"none"`` keeps nothing.  The default, ``"auto"``, checkpoints when the
    session names a checkpoint folder and persists otherwise.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, *, vendor_link: str = "raw",
                 null_safe: bool = False, rules: Rules = DEFAULT_RULES, with_register: bool = True,
                 persist: bool = True, materialize: str = "auto"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.vendor_link = vendor_link
        self.null_safe = null_safe
        self.rules = rules
        self.with_register = with_register
        if not persist:
            materialize = "none"
        if materialize == "auto":
            materialize = "checkpoint" if spark.sparkContext.getCheckpointDir() else "persist"
        if materialize not in ("checkpoint", "persist", "none"):
            raise ValueError(f"materialize must be auto, checkpoint, persist or none, not {materialize!r}")
        self.materialize = materialize
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.materialize == "checkpoint":
            return df.checkpoint(eager=True)
        if self.materialize == "persist":
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept.append(df)
        return df

    def release(self) -> None:
        """Drop every persisted table of this folder from the session's cache."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def raw(self, name: str) -> DataFrame:
        """A raw input table read with its declared schema."""
        return raw_io.read_raw(self.spark, self.raw_dir, name)

    @cached_property
    def stg_award(self) -> DataFrame:
        return self._keep(staging.stage_awards(self.raw("award_listing"), self.raw("award_detail")))

    @cached_property
    def stg_tender(self) -> DataFrame:
        return self._keep(staging.stage_notices(self.raw("notice_listing"), self.raw("notice_detail")))

    @cached_property
    def dim_org(self) -> DataFrame:
        return self._keep(model.build_dim_org(self.stg_award, self.stg_tender))

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return self._keep(model.build_dim_vendor(self.stg_award))

    @cached_property
    def fact_tender(self) -> DataFrame:
        return self._keep(model.build_fact_tender(self.stg_tender))

    @cached_property
    def _fact_award_built(self) -> DataFrame:
        return model.build_fact_award(self.stg_award, self.dim_vendor, vendor_link=self.vendor_link,
                                      rules=self.rules)

    @cached_property
    def awards(self) -> DataFrame:
        """Award facts and their flags computed in one pass and persisted once."""
        return self._keep(model.attach_flags(self._fact_award_built, self.notices,
                                             null_safe=self.null_safe, rules=self.rules))

    @cached_property
    def fact_award(self) -> DataFrame:
        return self.awards.select(*model.FACT_AWARD_COLUMNS)

    @cached_property
    def flag_award(self) -> DataFrame:
        return self.awards.select(*model.FLAG_AWARD_COLUMNS)

    @cached_property
    def state_award(self) -> DataFrame:
        return self._keep(hierarchy.map_state_units(self.raw("award_listing"), self.raw("award_detail")))

    @cached_property
    def central_award(self) -> DataFrame:
        return self._keep(hierarchy.map_central_units(self.raw("award_listing")))

    @cached_property
    def register(self) -> DataFrame:
        """Typed company register (six columns), empty when built without one."""
        src = self.raw("company_register") if self.with_register else raw_io.empty_register(self.spark)
        return raw_io.ingest_company_register(src)

    @cached_property
    def vendor_cin(self) -> DataFrame:
        return self._keep(registry.match_vendors_to_register(self.dim_vendor, self.register))


class PublishedTables(Tables):
    """Tables read from a folder written by a build, one Parquet folder per table.

    Each table is listed and its schema read once; later accesses reuse the
    same DataFrame until the table is replaced.  What is derived from a table is
    planned anew each time, so that it never refers to files that were replaced.
    """

    def __init__(self, spark: SparkSession, published_dir: str):
        self.spark = spark
        self.published_dir = published_dir.rstrip("/")
        self._read: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def read(self, name: str) -> DataFrame:
        with self._lock:
            df = self._read.get(name)
        if df is None:
            df = self.spark.read.parquet(f"{self.published_dir}/{name}")
            with self._lock:
                self._read[name] = df
        return df

    @property
    def notices(self) -> DataFrame:
        """One representative notice per non-blank tender id."""
        return model.collapse_notices(self.fact_tender)

    @property
    def awards(self) -> DataFrame:
        """Award facts with flags: the published serving table when a build wrote it, else a join."""
        try:
            return self.read("award_flags")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            flags = self.flag_award.select("internal_id", *model.FLAG_COLUMNS, "risk_score")
            return self.fact_award.join(flags, "internal_id", "left")

    def refresh(self, name: str) -> DataFrame:
        """Forget a table's cached read (after it was rewritten) and read it again."""
        with self._lock:
            self._read.pop(name, None)
        return self.read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "published_dir"):
            raise AttributeError(name)
        return self.read(name)


SUMMARY_TABLES = ("sum_year", "sum_month", "sum_vendor", "sum_org", "sum_flag", "sum_risk", "sum_overview",
                  "sum_value_quality", "sum_value_anomaly", "sum_state", "sum_state_unit", "sum_central",
                  "sum_central_unit")


def _published_or_computed(name: str) -> property:
    """A summary read from its published folder when a build wrote it, else computed from the facts."""
    compute = getattr(Tables, name).func

    def get(self: PublishedTables) -> DataFrame:
        try:
            return self.read(name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return compute(self)

    return property(get, doc=f"The published ``{name}`` table, or the same summary computed from the published facts.")


for _name in SUMMARY_TABLES:
    setattr(PublishedTables, _name, _published_or_computed(_name))
