"""The tables behind the named jobs, published once per state of the raw folder.

``ServedTables`` reads every derived table from one published folder.  A table that is missing,
or was built from other input files than those now in the raw folder, is built and published
first, with the tables it depends on.  Later jobs and sessions find it there, so they scan only
the columns they need and never see results of replaced input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import hierarchy, model, quality, realign, registry, staging, summaries
from tenderlens.plans.tables import PublishedTables
from tenderlens.rules import DEFAULT_RULES
from tenderlens.session import publish_dir
from tenderlens.sources import raw as raw_io

RAW_INPUTS = ("award_listing", "award_detail", "notice_listing", "notice_detail", "company_register")
# Raise this when a rule changes, so that published tables are rebuilt.
MODEL_VERSION = 3

RECIPES: dict[str, Callable[[ServedTables], DataFrame]] = {
    "stg_award": lambda t: staging.stage_awards(t.raw("award_listing"), t.raw("award_detail")),
    "stg_award_realigned": lambda t: realign.stage_realigned_awards(t.raw("award_listing"), t.raw("award_detail")),
    "stg_tender": lambda t: staging.stage_notices(t.raw("notice_listing"), t.raw("notice_detail")),
    "dim_org": lambda t: model.build_dim_org(t.stg_award, t.stg_tender),
    "dim_vendor": lambda t: model.build_dim_vendor(t.stg_award),
    "fact_tender": lambda t: model.build_fact_tender(t.stg_tender),
    "fact_award": lambda t: model.build_fact_award(t.stg_award, t.dim_vendor, vendor_link=t.vendor_link, rules=t.rules),
    "award_flags": lambda t: model.attach_flags(t.fact_award, t.notices, null_safe=False, rules=t.rules),
    # From the few fields of each award that flags need, not from whole awards with their flags.
    "flag_award": lambda t: model.flag_awards(t.fact_award, t.notices, null_safe=False, rules=t.rules),
    "state_award": lambda t: hierarchy.map_state_units(t.raw("award_listing"), t.raw("award_detail")),
    "central_award": lambda t: hierarchy.map_central_units(t.raw("award_listing")),
    "company_register": lambda t: raw_io.ingest_company_register(t.raw("company_register")),
    "vendor_cin": lambda t: registry.match_vendors_to_register(t.dim_vendor, t.register),
    "sum_year": lambda t: summaries.sum_year(t.fact_award),
    "sum_month": lambda t: summaries.sum_month(t.fact_award),
    "sum_vendor": lambda t: summaries.sum_vendor(t.awards, t.dim_vendor),
    "sum_org": lambda t: summaries.sum_org(t.awards, t.dim_org),
    "sum_flag": lambda t: summaries.sum_flag(t.flag_award),
    "sum_risk": lambda t: summaries.sum_risk(t.flag_award),
    "sum_overview": lambda t: summaries.sum_overview(t.fact_award, t.fact_tender, t.dim_vendor, t.dim_org, t.flag_award),
    "sum_value_quality": lambda t: summaries.sum_value_quality(t.fact_award),
    "sum_value_anomaly": lambda t: summaries.sum_value_anomaly(t.fact_award, t.dim_org),
    "sum_state": lambda t: summaries.sum_state(t.state_award, t.awards),
    "sum_state_unit": lambda t: summaries.sum_state_unit(t.state_award, t.awards),
    "sum_central": lambda t: summaries.sum_central(t.awards, t.dim_org, None, t.central_award),
    "sum_central_unit": lambda t: summaries.sum_central_unit(t.awards, t.dim_org, None, t.central_award),
    "dq_report": lambda t: quality.dq_report(t.fact_award, t.fact_tender, t.flag_award, t.dim_vendor, t.dim_org),
}


def input_state(spark: SparkSession, raw_dir: str) -> str:
    """A digest of the names, sizes and times of the raw folder's files, from their listing alone."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    found = [f"model {MODEL_VERSION}"]
    for name in RAW_INPUTS:
        path = hadoop.Path(raw_io.table_path(raw_dir, name))
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if system.exists(path):
            files = system.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{name} {f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode()).hexdigest()


class ServedTables(PublishedTables):
    """Published tables that are built when first asked for and rebuilt when their input changed."""

    def __init__(self, spark: SparkSession, raw_dir: str, published_dir: str):
        super().__init__(spark, published_dir)
        self.raw_dir = raw_dir
        self.vendor_link = "raw"
        self.rules = DEFAULT_RULES
        self.state = input_state(spark, raw_dir)

    def raw(self, name: str) -> DataFrame:
        """A raw input table read with its declared schema."""
        return raw_io.read_raw(self.spark, self.raw_dir, name)

    @property
    def register(self) -> DataFrame:
        """Typed company register (six columns)."""
        return self.read("company_register")

    def read(self, name: str) -> DataFrame:
        if name in RECIPES and name not in self._read and self._built_from(name) != self.state:
            return self.publish(name, RECIPES[name](self))
        return super().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a published table and return it as read back from its files.

        The table counts as missing while it is being replaced, so a stopped write leaves nothing that is taken for valid.
        """
        self.unmark([name])
        df.write.mode("overwrite").parquet(f"{self.published_dir}/{name}")
        self.mark([name])
        return self.refresh(name)

    def unmark(self, names: Iterable[str]) -> None:
        """Note that tables are being replaced or rest on replaced ones, so that they are built again when next asked for."""
        self.mark(names, "none")

    def mark(self, names: Iterable[str], built_from: str | None = None) -> None:
        """Note that tables were built from the present input."""
        for name in names:
            state = self.spark.createDataFrame([(built_from or self.state,)], "value string").coalesce(1)
            state.write.mode("overwrite").text(f"{self.published_dir}/inputs/{name}")

    def _built_from(self, name: str) -> str | None:
        try:
            row = self.spark.read.text(f"{self.published_dir}/inputs/{name}").first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row and row[0]


def tables_for(spark: SparkSession, raw_dir: str) -> ServedTables:
    """The tables of a raw folder, published under the session's shared work folder."""
    return ServedTables(spark, raw_dir, publish_dir(spark, raw_dir))
