"""Equal-sized shards by histogram sort.

Documents are put in the order of a key that spreads them evenly but keeps equal texts side
by side: the hash of the text, then the hash of the id.  The splitters between shards are
found by counting: each pass sums the exact bytes between candidate boundaries over all
partitions, then probes the interval that holds each splitter more finely, until every
splitter is within the tolerance.  The rows are exchanged once, after the splitters are known.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle

PROBES = 256
TOLERANCE = 0.0005
ROWS_PER_RUN = 100_000

KEY_BITS = 62


class Interval(NamedTuple):
    """A stretch of keys: of the first key, or of the second key within one value of the first."""

    within: int | None
    low: int
    high: int

    @property
    def step(self) -> int:
        return -(-(self.high - self.low) // PROBES)


def _histogram(rows: DataFrame, intervals: list[Interval]) -> dict[Interval, list[tuple[int, int]]]:
    """Exact bytes in each step of each interval, as (step start, bytes) in order; one pass over the rows."""
    probes = []
    for i, v in enumerate(intervals):
        key, group = ("k1", "true") if v.within is None else ("k2", f"k1 = {v.within}L")
        probes.append(f"if({group} and {key} >= {v.low}L and {key} < {v.high}L, "
                      f"struct({i} as i, int(({key} - {v.low}L) div {v.step}L) as slot), null)")
    found = (rows.select("size", F.explode(F.array_compact(F.expr(f"array({', '.join(probes)})"))).alias("p"))
             .groupBy("p.i", "p.slot").agg(F.sum("size").alias("bytes")).collect())
    out: dict[Interval, list[tuple[int, int]]] = {v: [] for v in intervals}
    for r in sorted(found):
        v = intervals[r["i"]]
        out[v].append((v.low + r["slot"] * v.step, r["bytes"]))
    return out


def splitters(rows: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """``n_shards - 1`` keys that cut ``rows (k1, k2, size)`` into near-equal bytes.

    A cut falls between groups of equal ``k1`` where that meets the tolerance (a share of one
    shard's bytes), and inside a group, at ``k2``, where the group is too heavy for that.  What
    reaches the driver is at most ``PROBES`` counts for each splitter and pass.
    """
    whole = Interval(None, 0, 1 << KEY_BITS)
    pending = {i: (whole, 0) for i in range(1, n_shards)}
    cuts: dict[int, tuple[int, int]] = {}
    total = None
    while pending:
        counted = _histogram(rows, sorted({v for v, _ in pending.values()}, key=str))
        if total is None:
            total = sum(size for _, size in counted[whole])
            if not total:
                return []
        for i, (v, below) in list(pending.items()):
            target = total * i // n_shards
            for start, size in counted[v]:
                if below + size >= target:
                    break
                below += size
            end, short, over = min(start + v.step, v.high), target - below, below + size - target
            single = v.step == 1
            if min(short, over) <= tolerance * total / n_shards or single and v.within is not None:
                cut = start if short <= over else end
                cuts[i] = (cut, 0) if v.within is None else (v.within, cut)
                del pending[i]
            else:
                pending[i] = (Interval(start, 0, 1 << KEY_BITS) if single else Interval(v.within, start, end), below)
    return [cuts[i] for i in sorted(cuts)]


def balanced_shards(docs: DataFrame, n_shards: int = 8, tolerance: float = TOLERANCE) -> DataFrame:
    """Every row of ``docs (doc_id, text, ...)`` with its ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 bytes of the text plus one (NULL has none).  Shards differ in bytes by
    no more than twice the tolerance, or by single documents where those are larger.  ``slot``
    numbers a shard's rows from 0 without gaps.  Other columns are kept, except that the four
    new names replace columns of the same name.  Repeated rows are separate rows, and equal
    texts share a shard unless a splitter has to cut their group.  An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.withColumns({
        "size": (F.octet_length(text) + F.lit(1)).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")),
        "_k1": F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS),
        "_k2": F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("order")), 64 - KEY_BITS),
    })
    narrow = settle(keyed.select(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"), "size"))
    shard = F.lit(0)
    for k1, k2 in splitters(narrow, n_shards, tolerance):
        shard = shard + ((F.col("_k1") > k1) | ((F.col("_k1") == k1) & (F.col("_k2") >= k2))).cast("int")
    runs = narrow.count() // (n_shards * ROWS_PER_RUN) + 1
    return _numbered(keyed.withColumn("shard", shard), runs)


def _numbered(sharded: DataFrame, runs: int) -> DataFrame:
    """Adds ``slot``: rows are numbered in runs of bounded size, each starting where the last one ends."""
    dealt = sharded.withColumn("_run", F.pmod("_k2", F.lit(runs)).cast("int"))
    starts = dealt.groupBy("shard", "_run").agg(F.count("*").alias("_n")).withColumn(
        "_start", F.sum("_n").over(Window.partitionBy("shard").orderBy("_run")) - F.col("_n")).drop("_n")
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("_k1", "_k2"))
    return (dealt.withColumn("_place", place).join(starts, ["shard", "_run"])
            .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_run", "_k1", "_k2", "_place", "_start"))
