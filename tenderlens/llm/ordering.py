"""Places and running sums of rows in one order over all tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted over all partitions by ``order``, with ``row``, a number that rises in that order.

    Rows are dealt by ranges of the whole order, so a group of equal first columns may span tasks.
    """
    return settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))


def _part() -> Column:
    return F.shiftright("row", 33)


def with_places(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``) and ``total`` within each non-NULL ``group``."""
    rows = in_order(rows, group, *order).withColumn("part", _part())
    starts = rows.groupBy("part", group).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select("part", group, "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    return (rows.join(starts, ["part", group]).withColumn("place", F.col("before") + F.col("row") - F.col("first"))
            .drop("part", "row", "first", "before"))


def with_running_sums(rows: DataFrame, sums: dict[str, str], *order: str) -> DataFrame:
    """``rows`` with a column for each entry of ``sums`` (new name to summed column), up to and with each row."""
    rows = in_order(rows, *order).withColumn("part", _part())
    totals = rows.groupBy("part").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    # One row for each partition of the sorted rows.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums])
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(before, "part").select("*", *[(F.sum(c).over(within) + F.col(f"{name}_before")).alias(name) for name, c in sums.items()])
            .drop("part", "row", *[f"{name}_before" for name in sums]))
