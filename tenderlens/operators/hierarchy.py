"""Buyer hierarchies: state portals by state and buying unit, central portals by sub-unit.

Both maps read the raw scrapes, so they hold every scraped copy of an award;
summaries inner-join them to the de-duplicated facts, which drops the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.text import clean_unit, replace_whole_value, trim_spaces
from tenderlens.operators.staging import parse_award_detail


def map_state_units(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """State and buying unit of every scraped state-portal award that has a detail row.

    The state is the scraped name, or its canonical display form for the known
    spelling variants; other names are kept exactly as scraped.
    """
    d = parse_award_detail(detail).select(
        "internal_id", F.col("j").getField("Organisation Name").alias("unit_raw"))
    # Both sides grow with the data: a shuffle join, never a broadcast.
    rows = listing.where(F.col("portal_type") == "state").select("internal_id", "org_name").join(
        d.hint("merge"), "internal_id", "inner")
    key = F.lower(trim_spaces("org_name"))
    state = replace_whole_value(key, R.STATE_DISPLAY_ALIASES)
    state = F.when(key.isin(*R.STATE_DISPLAY_ALIASES.keys()), state).otherwise(F.col("org_name"))
    return rows.select("internal_id", state.alias("state"), clean_unit("unit_raw").alias("unit"))


def map_central_units(listing: DataFrame) -> DataFrame:
    """Sub-unit path below the top-level body of every scraped central-portal award.

    Chain segments two onwards are joined with `` / ``; a name without a
    chain has no sub-unit.
    """
    parts = F.split(F.col("org_name"), r"\|\|")
    sub = F.when(F.size(parts) > 1,
                 clean_unit(F.array_join(F.slice(parts, 2, F.size(parts) - 1), " / ")))
    return (listing.where(F.col("portal_type") == "central")
            .select("internal_id", sub.alias("sub_unit")))
