"""Merkle manifest of a dataset: a digest of every row, one root over all, and a witness for each row.

The rows of a group are the leaves of its tree; the groups' roots are the leaves of the top tree.
Every ``RUN`` neighbours are hashed into their parent.  Leaves are appended in order to an open
tree.  A new leaf gets a partial witness at once: the run that it stands in.  Later siblings extend
it, and a run that fills up is appended one level higher, which extends the witnesses below it.

Leaves are dealt in aligned blocks, each a subtree of ``BLOCK_LEVELS`` levels.  The blocks' roots are
appended to the trees above in the same way, so no tree has to pass through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.ordering import with_places
from tenderlens.llm.tables import settle

RUN = 16
BLOCK_LEVELS = 3
DIGEST_LETTERS = 64

_NODE = "tree string, place long, total long, digest string"
_WITNESS = "tree string, block long, places array<int>, siblings array<string>, subroot string, root string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Run:
    """Up to ``RUN`` neighbours, and the place of their parent once they are complete."""

    __slots__ = ("above", "nodes", "place")

    def __init__(self) -> None:
        self.nodes: list[str] = []
        self.above: Run | None = None
        self.place = 0


class OpenTree:
    """A tree that grows by appending digests; each level has one run that is still open."""

    def __init__(self) -> None:
        self.open = [Run()]

    def append(self, digest: str, level: int = 0) -> tuple[Run, int]:
        """The run and the place of the new node: its witness, which grows with the tree."""
        if level == len(self.open):
            self.open.append(Run())
        run = self.open[level]
        run.nodes.append(digest)
        place = len(run.nodes) - 1
        if place == RUN - 1:
            self._complete(level)
        return run, place

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], Run()
        run.above, run.place = self.append(sha256("".join(run.nodes)), level + 1)

    def close(self, levels: int | None = None) -> str:
        """The root, after completing open runs: up to ``levels``, or until one node is left."""
        level = 0
        while level < levels if levels else len(self.open[level].nodes) > 1 or any(r.nodes for r in self.open[level + 1:]):
            if self.open[level].nodes:
                self._complete(level)
            level += 1
        return self.open[level].nodes[0]


def siblings(run: Run, place: int) -> Iterator[tuple[int, str]]:
    """Place and siblings at every level below the root of a closed tree, from the leaf up."""
    while run.above:
        yield place, "".join(run.nodes[:place] + run.nodes[place + 1:])
        run, place = run.above, run.place


def fold(digest: str, path: list[tuple[int, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for place, others in path:
        at = place * DIGEST_LETTERS
        digest = sha256(others[:at] + digest + others[at:])
    return digest


def _grown(frame: pd.DataFrame, levels: int) -> tuple[str, list[tuple[Run, int]]]:
    """The root of a block and the witness of each of its nodes, in order."""
    tree = OpenTree()
    witnesses = [tree.append(d) for d in frame["digest"]]
    return tree.close(levels if frame["total"].iloc[0] > RUN ** levels else None), witnesses


def _block_root(levels: int) -> Callable:
    def grow(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        root, _ = _grown(frame.sort_values("place"), levels)
        total = -(-int(frame["total"].iloc[0]) // RUN ** levels)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [total], "digest": [root]})
    return grow


def _node_witnesses(levels: int) -> Callable:
    """Witnesses of inner nodes, each the root of a block below."""
    def grow(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, upper = frame.sort_values("place"), above.iloc[0]
        rows = []
        for place, (run, at) in zip(frame["place"], _grown(frame, levels)[1]):
            path = [*siblings(run, at), *zip(upper["places"], upper["siblings"])]
            rows.append((upper["tree"], place, [p for p, _ in path], [s for _, s in path], upper["subroot"], upper["root"]))
        return pd.DataFrame(rows, columns=["tree", "block", "places", "siblings", "subroot", "root"])
    return grow


def _leaf_witnesses(levels: int) -> Callable:
    def grow(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, upper = frame.sort_values("place", ignore_index=True), above.iloc[0]
        rest = list(zip(upper["places"], upper["siblings"]))
        proofs, folded = [], []
        for claimed, (run, at) in zip(frame["claimed"], _grown(frame, levels)[1]):
            path = [*siblings(run, at), *rest]
            proofs.append(sha256("".join(others for _, others in path)))
            folded.append(fold(claimed, path))
        return pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "leaf": frame["digest"], "subroot": upper["subroot"],
                             "root": upper["root"], "proof_sha256": proofs, "folded_root": folded})
    return grow


class _Blocks:
    """The levels of blocks over one or more trees, the leaves first and the trees' roots last."""

    def __init__(self, leaves: DataFrame, levels: int) -> None:
        self.levels = levels
        self.block = F.floor(F.col("place") / RUN ** levels).alias("block")
        largest = leaves.agg(F.max("total")).first()[0] or 0
        self.nodes = [leaves]
        while largest > 1 or len(self.nodes) == 1:
            nodes = self.nodes[-1].select("tree", "place", "total", "digest")
            self.nodes.append(settle(nodes.groupBy("tree", self.block).applyInPandas(_block_root(levels), _NODE)))
            largest = -(-largest // RUN ** levels)

    @property
    def roots(self) -> DataFrame:
        return self.nodes[-1]

    def witnesses(self, above: DataFrame, down_to: int) -> DataFrame:
        """Witnesses of the nodes of a level, from ``above``, those of the trees' roots."""
        for nodes in reversed(self.nodes[down_to:-1]):
            above = nodes.groupBy("tree", self.block).cogroup(above.groupBy("tree", "block")).applyInPandas(_node_witnesses(self.levels), _WITNESS)
        return above


def field(column: Column) -> Column:
    """A value as it enters a digest: its length in bytes and its text, or ``-`` for NULL."""
    text = column.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values; no two different rows have the same text."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def manifest(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digests and witnesses of ``rows (doc_id, source, leaf, claimed)``.

    ``leaf`` is the digest that was published for a row, ``claimed`` the digest of the row as it is
    now.  Returns ``doc_id, leaf, subroot`` (of the row's source), ``root, proof_sha256`` (SHA-256 of
    the row's siblings, from its run up to the root), ``folded_root`` (what ``claimed`` and those siblings
    give) and ``verified``, whether that is the root.

    Leaves stand in the order of ``doc_id`` and sources in that of their UTF-8 bytes, NULL first.  Equal ids
    stand in the order of their digests.  An empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = with_places(rows.select(source.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "claimed"),
                         "tree", "doc_id", "digest")
    trees = _Blocks(leaves, block_levels)
    sources = trees.roots.select(F.lit("top").alias("tree"), F.col("tree").alias("source"), "digest")
    top = _Blocks(with_places(sources, "tree", "source"), block_levels)
    start, none = F.lit(0).cast("long").alias("block"), F.array()
    root = top.roots.select("tree", start, none.cast("array<int>").alias("places"), none.cast("array<string>").alias("siblings"),
                            F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = top.witnesses(root, 0).select(F.col("block").alias("place"), "places", "siblings", "root")
    named = top.nodes[0].select("place", F.col("source").alias("tree"), F.col("digest").alias("subroot"))
    above = named.join(subroots, "place").select("tree", start, "places", "siblings", "subroot", "root")
    return (leaves.groupBy("tree", trees.block).cogroup(settle(trees.witnesses(above, 1)).groupBy("tree", "block"))
            .applyInPandas(_leaf_witnesses(block_levels),
                           "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
