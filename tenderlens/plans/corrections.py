"""A public release of the awards in which correction and removal requests are applied."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.grading import is_excluded_tier, value_quality
from tenderlens.functions.text import money
from tenderlens.operators import model
from tenderlens.plans import builds
from tenderlens.plans.tables import Tables
from tenderlens.rules import DEFAULT_RULES, Rules


def apply_requests(awards: DataFrame, requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Award facts without removed awards and with corrected values, marked by ``corrected`` and ``original_value_raw``.

    ``requests`` has ``portal_id``, ``remove`` and ``value_raw``, the new value's text.  Each reaches all awards with its
    portal id.  Where several name one id, a removal wins, else the greatest text, whatever their order.  Applying
    requests to awards that already carry them changes nothing more.
    """
    if "corrected" not in awards.columns:
        awards = awards.withColumns({"corrected": F.lit(False), "original_value_raw": F.lit(None).cast("string")})
    asked = (requests.where("portal_id is not null").groupBy(F.col("portal_id").alias("asked_id"))
             .agg(F.max(F.coalesce("remove", F.lit(False))).alias("remove"), F.max("value_raw").alias("new_raw")))
    found = model.left_join_present_key(awards, asked, F.col("portal_id"), "asked_id", "internal_id").where("not coalesce(remove, false)")
    asks, new = F.col("new_raw").isNotNull(), F.col("new_raw")
    quality = value_quality(new, rules)
    fixed = {"original_value_raw": F.when(asks & ~F.col("corrected"), F.col("contract_value_raw")).otherwise(F.col("original_value_raw")),
             "corrected": asks | F.col("corrected")}
    for name, value in {"contract_value_raw": new, "contract_value_inr": money(new), "value_quality": quality,
                        "value_is_suspect": is_excluded_tier(quality)}.items():
        fixed[name] = F.when(asks, value).otherwise(F.col(name))
    return found.withColumns(fixed).select(awards.columns)


def publish_release(t: Tables, requests: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the release's award, flag, vendor and summary tables to a folder of their own; returns its awards with flags.

    Vendors are listed from what is left, so nothing of a removed award shows there.  The tables that ``t`` reads are not changed.
    """
    release = builds.Publisher(t.spark, out_dir)
    awards = release.write(builds.SERVING_AWARDS, model.attach_flags(apply_requests(t.fact_award, requests, rules), t.notices, rules=rules))
    written = release.write_together({
        "fact_award": lambda: awards.select(*model.FACT_AWARD_COLUMNS, "corrected", "original_value_raw"),
        "flag_award": lambda: awards.select(*model.FLAG_AWARD_COLUMNS),
        "dim_vendor": lambda: model.build_dim_vendor(awards),
    })
    tables = SimpleNamespace(**written, awards=awards, dim_org=t.dim_org, fact_tender=t.fact_tender)
    release.write_together(builds.summary_recipes(tables, t.state_award, t.central_award))
    return awards
