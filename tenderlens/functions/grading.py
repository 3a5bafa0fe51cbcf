"""Contract-value quality tiers.

A scraped contract value is graded into one of seven ordered tiers.  The
first four are kept out of money totals: the value is missing, implausibly
small, implausibly large, or typed as a digit sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens import rules as R
from tenderlens.functions.text import money, money_intpart
from tenderlens.rules import DEFAULT_RULES, Rules


def value_quality(raw: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Tier of raw contract-value text; the first condition that holds wins."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    v = money(raw)
    ip = money_intpart(raw)
    repeated = (F.length(ip) >= rules.placeholder_min_repeat) & (
        ip == F.repeat(F.left(ip, F.lit(1)), F.length(ip)))
    return (F.when(v.isNull(), F.lit("missing"))
            .when(v < F.lit(rules.min_value), F.lit("too_small"))
            .when(v > F.lit(rules.junk_magnitude), F.lit("junk_magnitude"))
            .when(F.coalesce(raw, F.lit("")).contains(R.SEQUENCE_SIGNATURE), F.lit("junk_sequence"))
            .when(v > F.lit(rules.review_magnitude), F.lit("review"))
            .when(ip.isin(*R.PLACEHOLDER_INTPARTS) | repeated, F.lit("suspect_placeholder"))
            .otherwise(F.lit("clean")))


def is_excluded_tier(tier: Column | str) -> Column:
    """True for tiers whose value is left out of money totals; never NULL for a tier."""
    tier = F.col(tier) if isinstance(tier, str) else tier
    return tier.isin(*R.EXCLUDED_TIERS)
