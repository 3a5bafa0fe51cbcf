"""Awards compared with what other buyers paid for equally described work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.model import left_join_present_key
from tenderlens.plans.tables import Tables

# Neighbouring places of the price order that one task looks at together.
SPAN = 4096


def work_key(title: str) -> Column:
    """A digest of the title's set of words: order, repetition, case, digits and punctuation do not count."""
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    distinct = F.array_sort(F.array_distinct(F.transform(words, F.lower)))
    return F.when(F.size(distinct) > 0, F.md5(F.array_join(distinct, " ")))


def _in_price_order(counts: DataFrame, group: list[str]) -> DataFrame:
    """Adds how many of the group's awards are cheaper (``before``) and how many it has (``total``).

    ``counts`` has one row per group and ``value``, with its number of awards ``n``.  Values that share their length and first
    three digits are put in order together, so that no task orders all prices of a group.
    """
    rupees = F.floor("value").cast("string")
    counts = counts.withColumn("block", F.length(rupees) * 1000 + F.left(rupees, F.lit(3)).cast("int"))
    whole = Window.partitionBy(*group)
    blocks = counts.groupBy(*group, "block").agg(F.sum("n").alias("n")).select(
        *group, "block", (F.sum("n").over(whole.orderBy("block")) - F.col("n")).alias("lower"), F.sum("n").over(whole).alias("total"))
    inside = F.sum("n").over(Window.partitionBy(*group, "block").orderBy("value")) - F.col("n")
    return (counts.withColumn("inside", inside).join(blocks, [*group, "block"])
            .select(*group, "value", "n", (F.col("lower") + F.col("inside")).alias("before"), "total"))


def _values_at(prices: DataFrame, asked: DataFrame) -> DataFrame:
    """The value at each asked ``place`` of a work's price order, found by one pass over each span of places."""
    held = prices.select("work", "value", F.col("before").alias("place"),
                         F.explode(F.expr(f"sequence(before div {SPAN}, (before + n - 1) div {SPAN})")).alias("span"))
    rows = held.unionByName(asked.withColumn("span", F.expr(f"place div {SPAN}")), allowMissingColumns=True)
    so_far = (Window.partitionBy("work", "span").orderBy("place", F.col("org_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).where("org_id is not null")


def compare_award_prices(t: Tables) -> DataFrame:
    """Each award's value beside the median that other buyers paid under a title with the same words.

    A buyer's own awards are left out of its median.  The k-th cheapest award of the others stands as many places
    further on in the order of all awards as the buyer has awards before it, so each median is looked up in one
    shared order and no awards are paired.
    """
    awards = t.fact_award.where("not value_is_suspect and org_id is not null").select(
        "internal_id", "org_id", "contract_value_inr", work_key("title").alias("work"))
    own = (awards.where("work is not null").groupBy("work", "org_id", F.col("contract_value_inr").alias("value"))
           .agg(F.count("*").alias("n")))
    prices = _in_price_order(own.groupBy("work", "value").agg(F.sum("n").alias("n")), ["work"])
    placed = (_in_price_order(own, ["work", "org_id"])
              .join(prices.select("work", "value", F.col("before").alias("all_before"), F.col("total").alias("all_total")), ["work", "value"])
              .withColumn("others", F.col("all_total") - F.col("total")).where("others > 0"))

    def place(kth: str) -> Column:
        k = F.expr(kth)
        return F.max(k) + F.sum(F.when(F.col("all_before") - F.col("before") <= k, F.col("n")).otherwise(0))

    middle = placed.groupBy("work", "org_id").agg(
        F.max("others").alias("others"), F.array(place("(others - 1) div 2"), place("others div 2")).alias("places"))
    medians = (_values_at(prices, middle.select("work", "org_id", "others", F.explode("places").alias("place")))
               .groupBy("work", "org_id").agg(F.max("others").alias("others"), F.avg("value").cast("double").alias("median_value"))
               .select(F.concat("work", "org_id").alias("compared"), "others", "median_value"))
    return left_join_present_key(awards, medians, F.concat("work", "org_id"), "compared", "internal_id").select(
        "internal_id", "org_id", "contract_value_inr", F.coalesce("others", F.lit(0)).alias("n_comparable"), "median_value",
        (F.col("contract_value_inr").cast("double") / F.col("median_value")).alias("price_ratio"))
