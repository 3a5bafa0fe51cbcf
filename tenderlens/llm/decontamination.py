"""Benchmark passages in documents, found by winnowing.

Every window of ``WINDOW`` words is represented by the smallest hash of its ``GRAM``-word
runs.  Neighbouring windows mostly share that minimum, yet any passage of a full window that
a document and a benchmark item share gives both sides the same fingerprint.  Fingerprints of
both sides are joined, each hit is extended to its whole window, and overlapping windows are
merged into spans.  Words are runs of ASCII letters and digits and of any non-ASCII
characters, compared with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.shingles import gram_hashes, mix, word_hashes
from tenderlens.llm.tables import settle

WINDOW = 13
GRAM = 5
MIN_SHARE = 20
FILTER_BITS = 1 << 23

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_WINDOWS = "n_words long, windows array<struct<start: int, length: int, fingerprint: long, window: long>>"


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _fingerprints(h: np.ndarray) -> np.ndarray:
    """The fingerprint of every full window, by its first word."""
    low = gram_hashes(h, GRAM)
    reach, goal = 1, WINDOW - GRAM + 1
    while reach < goal:
        step = min(reach, goal - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return low


def windows(h: np.ndarray, short: list[int], known: np.ndarray | None, item: bool) -> list[np.ndarray]:
    """Start, length, fingerprint and full hash of the windows of a word sequence.

    ``known`` is a bit filter of the other side's fingerprints.  An item shorter than a window
    is one window of its own length, so a document also has windows of the ``short`` lengths.
    """
    n = len(h)
    if item:
        lengths = [min(n, WINDOW)] if n else []
    else:
        lengths = [size for size in (*short, WINDOW) if size <= n]
    parts = []
    for size in lengths:
        mark = _fingerprints(h) if size == WINDOW else gram_hashes(h, size)
        start = np.arange(len(mark))
        if known is not None:
            slot = mark % np.uint64(FILTER_BITS)
            start = start[(known[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)]
        if len(start):
            full = h[start[:, None] + np.arange(size)]
            whole = np.full(len(start), size, np.uint64)
            for i in range(size):
                whole = mix(whole * np.uint64(3) + full[:, i])
            parts.append((start, np.full(len(start), size), mark[start].view(np.int64), whole.view(np.int64)))
    return [np.concatenate(p) for p in zip(*parts)] if parts else [np.empty(0, np.int64)] * 4


def _scan(key: str, short: list[int], known: Callable[[], np.ndarray | None], item: bool) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known()
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                h = word_hashes(word_list(text.as_py()))
                sizes.append(len(h))
                found.append(windows(h, short, bits, item))
            start, length, mark, whole = (np.concatenate([*c, np.empty(0, np.int64)]) for c in zip(*found)) \
                if found else [np.empty(0, np.int64)] * 4
            rows = pa.StructArray.from_arrays(
                [pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)),
                 pa.array(mark.astype(np.int64)), pa.array(whole.astype(np.int64))],
                names=["start", "length", "fingerprint", "window"])
            ends = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, rows)],
                names=[key, "n_words", "windows"])
    return scan


def _bit_filter(marks: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits, whatever the number of fingerprints."""
    slot = F.expr(f"fingerprint & {FILTER_BITS - 1}L")
    words = (marks.select(F.shiftright(slot, 6).alias("w"), F.expr("shiftleft(1L, int(fingerprint & 63))").alias("b"))
             .groupBy("w").agg(F.bit_or("b").alias("b")).collect())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for r in words:
        bits[r["w"]] = r["b"]
    return bits.view(np.uint64)


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each row of ``docs (doc_id, text)`` shares with the benchmark ``items (item_id, text)``.

    Returns ``doc_id, n_words, n_hit`` (words inside a shared window), ``spans`` (first word and
    end of each shared span), ``item_ids`` (items with a shared window, sorted as text) and
    ``contaminated`` (hits are at least one word in ``MIN_SHARE``).  A shared window is
    ``WINDOW`` consecutive words of an item, or all words of a shorter item.  NULL and wordless
    texts share nothing.  Every row gets its own result, also with repeated or NULL ids.  Other
    columns are ignored; without items no row is hit, and without rows the result is empty.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    bench = settle(items.mapInArrow(_scan("item_id", [], lambda: None, True), f"item_id string, {_WINDOWS}")
                   .select("item_id", F.explode("windows").alias("w"))
                   .select("item_id", "w.length", "w.fingerprint", "w.window").distinct())
    short = sorted(r[0] for r in bench.where(F.col("length") < WINDOW).select("length").distinct().collect())
    known = spark.sparkContext.broadcast(_bit_filter(bench))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = settle(docs.mapInArrow(_scan("doc_id", short, lambda: known.value, False), f"doc_id long, {_WINDOWS}")
                     .withColumn("row", F.monotonically_increasing_id()))
    marked = scanned.select("row", F.explode("windows").alias("w")).select("row", "w.*")
    same = ["fingerprint", "window"]
    hits = marked.join(bench.select(*same).distinct(), same, "left_semi")
    found = (marked.select("row", *same).distinct().join(bench.select("item_id", *same), same)
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    before = Window.partitionBy("row").orderBy("start", "length")
    reach = F.max(F.col("start") + F.col("length")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
             .groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                 F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (scanned.select("row", "doc_id", "n_words").join(spans, "row", "left").join(found, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), "spans",
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * MIN_SHARE >= F.col("n_words"))).alias("contaminated")))
