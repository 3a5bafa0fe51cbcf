"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle


LINKS_PER_TASK = 250_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every node to the smallest one that a task's links connect it with."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    nodes = [node for node in above if top(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], names=["a", "b"])


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _least(pairs: DataFrame) -> DataFrame:
    """For each ``u`` of ``pairs (u, v)``, the smallest of itself and its partners."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """``(node, component)`` for every node in ``links (a, b)``; the component is its smallest node.

    Each task first joins the nodes that its own share of the links connects, which is all of them where one
    share is enough.  Otherwise rounds follow.  Every round first hangs each node's larger neighbours on its smallest one, then its
    smaller neighbours likewise, until the links form stars.  Hot nodes cost no more than
    their links: minima are pre-aggregated and the joins can be split by adaptive execution.
    Links of a node to itself give a component of one; no links give no rows; NULLs are ignored.
    """
    both = links.select("a", "b").where("a is not null and b is not null")
    loops = both.where("a = b").select("a", "b")
    links = settle(both.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    tasks = links.count() // links_per_task + 1
    links = settle(links.coalesce(tasks).mapInArrow(_stars, "a long, b long"))
    state = _state(links)
    while tasks > 1:
        each_way = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = (each_way.join(_least(each_way), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _least(large)
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct())
        links = settle(small)
        new = _state(links)
        if new == state:
            break
        state = new
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("component").alias("node"), "component")
    return (stars.unionAll(roots).unionAll(loops.select(F.col("a").alias("node"), F.col("a").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))
