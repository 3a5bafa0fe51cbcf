"""Near-duplicate groups by MinHash: banded buckets, star-shaped candidates, exact confirmation.

1. Each text becomes a set of word shingles and a one-permutation MinHash signature.
2. Texts with equal sets collapse to their smallest id, so copies cost one row each.
3. Signature bands are bucket keys.  In each bucket the ``HUBS`` texts that share most
   buckets with others are compared with all members, so the pairs stay in proportion to
   the members however large a bucket is.  The original of a group of near copies is such
   a text, since it is closer to every copy than they are to each other.
4. Each text also has a parity bitmap of its set.  Bits in which two bitmaps differ prove that the sets do, so
   pairs that cannot reach the similarity drop out without their sets, and no true link does.
5. The others are confirmed on their full sets.  First every text meets a single partner; pairs that are in one
   component by then need no further proof.
6. Where a larger bucket still holds several components, its texts are compared through their
   rarest shingles: similar sets must share one of those.  This finds the links between texts
   of which neither is a hub, as among forms that share most of their wording.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.components import connected_components
from tenderlens.llm.shingles import band_keys, mix, shingle_set, signature
from tenderlens.llm.tables import settle, with_ids

SIMILARITY_PCT = 75
HUBS = 2
BITMAP_BITS = 1024
SETS_AT_ONCE = 1000

_SKETCH = "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>, bitmap array<long>"


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64))


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's hashes ends in each of ``BITMAP_BITS`` values, packed into 64-bit integers."""
    slot = (shingles % np.uint64(BITMAP_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slot, minlength=BITMAP_BITS) & 1).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, one, two, bands, maps = [], [], [], [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_py())
            sizes.append(len(s))
            one.append(s.sum(dtype=np.uint64))
            two.append(mix(s).sum(dtype=np.uint64))
            bands.append(band_keys(signature(s)) if len(s) else none)
            maps.append(parity_bitmap(s))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
             pa.array(np.array(two, np.uint64).view(np.int64)), _lists(bands), _lists(maps)],
            names=["doc_id", "n_shingles", "set1", "set2", "bands", "bitmap"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, SETS_AT_ONCE):
            part = batch.slice(i, SETS_AT_ONCE)
            rows = [shingle_set(text.as_py()).view(np.int64) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(rows)], names=["doc_id", "shingles"])


def candidate_pairs(keyed: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Distinct ``(a, b)`` pairs of each bucket's hubs with its members, from ``(bucket, doc_id)`` rows."""
    crowded = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = settle(keyed.join(crowded, "bucket"))
    shared = members.groupBy("doc_id").agg(F.sum("n").alias("shared"))
    ranked = members.join(shared, "doc_id").select(
        "bucket", "doc_id", F.struct("shared", (-F.col("doc_id")).alias("low")).alias("rank"))
    rest, found = ranked, []
    for _ in range(hubs):
        top = rest.groupBy("bucket").agg((-F.max("rank")["low"]).alias("hub"))
        found.append(top)
        rest = rest.join(top, "bucket").where("doc_id <> hub").drop("hub")
    pairs = None
    for top in found:
        p = members.join(top, "bucket").where("doc_id <> hub").select(
            F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        pairs = p if pairs is None else pairs.unionAll(p)
    return pairs.distinct()


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of the documents whose ids are ``wanted``."""
    return settle(with_ids(docs.select("doc_id", "text"), wanted)
                  .mapInArrow(_sets, "doc_id long, shingles array<long>"))


def likely_pairs(pairs: DataFrame, sketched: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``pairs (a, b)`` without those whose sizes or bitmaps in ``sketched`` rule out the similarity."""
    a, b = (sketched.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("bitmap").alias(f"m{x}")) for x in "ab")
    bits = F.aggregate(F.zip_with("ma", "mb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    most = (F.col("na") + F.col("nb")) * (100 - similarity_pct)
    near = pairs.join(a, "a").join(b, "b").where(F.abs(F.col("na") - F.col("nb")) * (100 + similarity_pct) <= most)
    return near.where(bits * (100 + similarity_pct) <= most).select("a", "b")


def confirmed_links(pairs: DataFrame, sets: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    # Most texts meet one of few others, so those few sets are sent to the pairs that carry the rest.
    pairs = settle(pairs)
    a, b = (with_ids(sets, pairs.select(F.col(x).alias("doc_id"))).select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    both = pairs.join(b, "b").join(a, "a")
    shared = F.size(F.array_intersect("sa", "sb"))
    return (both.select("a", "b", shared.alias("i"), (F.size("sa") + F.size("sb") - shared).alias("u"))
            .where(F.col("i") * 100 >= F.col("u") * similarity_pct).select("a", "b"))


def joined_groups(placed: DataFrame, pairs: DataFrame, sets: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``placed (doc_id, component)`` with components joined where ``pairs`` between them are confirmed."""
    for single in (True, False):
        a, b = (placed.select(F.col("doc_id").alias(x), F.col("component").alias(f"c{x}")) for x in "ab")
        apart = settle(pairs.join(a, "a").join(b, "b").where("ca <> cb"))
        if apart.isEmpty():
            break
        chosen = apart.groupBy("b").agg(F.min("a").alias("a")) if single else apart.select("a", "b")
        links = confirmed_links(chosen, sets, similarity_pct).join(apart, ["a", "b"])
        whole = connected_components(links.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
        placed = settle(placed.join(whole.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
                        .select("doc_id", F.coalesce("whole", "component").alias("component")))
    return placed


def unsettled(keyed: DataFrame, placed: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Rows of ``placed (doc_id, component)`` in buckets with members that no hub was compared for.

    These are buckets of several components and at least two members besides the hubs.
    """
    members = keyed.join(placed, "doc_id")
    mixed = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where((F.col("n") > hubs + 1) & (F.col("low") < F.col("high"))).select("bucket"))
    return members.join(mixed, "bucket", "left_semi").select("doc_id", "component").distinct()


def rare_shingle_pairs(sets: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """All ``(a, b)`` pairs of different components that can reach the similarity.

    ``sets (doc_id, component, shingles)`` are put in one order, rarest shingles first.  Two sets
    with enough in common have their first common shingle so early in both that enough can follow.
    Shingles of a single component link nothing; they come first and are only counted.
    """
    sets = sets.withColumn("n", F.size("shingles").cast("long"))
    each = sets.select("doc_id", "component", F.explode("shingles").alias("s"))
    linking = (each.groupBy("s").agg(F.count("*").alias("df"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("s", "df"))
    ordered = (each.join(linking, "s").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("common"))
               .join(sets.select("doc_id", "component", "n"), "doc_id")
               .where(F.size("common") * 100 >= F.col("n") * similarity_pct))
    # A set needs this share of itself in common with a smaller one; with a larger one it needs more.
    spare = F.floor(F.col("n") * (100 - similarity_pct) / 100)
    early = settle(
        ordered.withColumn("own", F.col("n") - F.size("common"))
        .select("doc_id", "component", "n", "own", F.posexplode(F.slice("common", F.lit(1), (spare - F.col("own") + 1).cast("int"))))
        .select("doc_id", "component", "n", (F.col("own") + F.col("pos")).alias("before"), F.col("col.s").alias("s")))
    # Within a shingle's largest component nothing is left to find, so its texts only meet the others.
    largest = (early.groupBy("s", "component").agg(F.count("*").alias("k")).groupBy("s")
               .agg(F.max_by("component", F.struct("k", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").select("s", "largest"))
    placed = settle(early.join(largest, "s").withColumn("inner", F.col("component") == F.col("largest")).drop("largest"))
    small = placed.where((F.col("n") - F.col("before")) * (100 + similarity_pct) >= F.col("n") * 2 * similarity_pct)
    x, y = small.alias("x"), placed.alias("y")
    least = (F.col("x.n") + F.col("y.n")) * similarity_pct
    fits = ((F.col("x.s") == F.col("y.s")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.n") <= F.col("y.n"))
            & ((F.col("x.n") - F.col("x.before")) * (100 + similarity_pct) >= least)
            & ((F.col("y.n") - F.col("y.before")) * (100 + similarity_pct) >= least))
    ends = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    return (x.where("not inner").join(y, fits).select(*ends)
            .unionAll(x.where("inner").join(y.where("not inner"), fits).select(*ends)).distinct())


def near_duplicate_groups(docs: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """One row per row of ``docs (doc_id, text, ...)`` with its near-duplicate group.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of its shingle set, the
    smallest id reachable over links of at least ``similarity_pct`` percent, and whether the
    row is that document.  NULL, empty and blank texts have no shingles and stay alone.
    Rows that repeat an id count as one document; a NULL id stays alone, with a NULL group.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = settle(docs.mapInArrow(_sketches, _SKETCH))
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set1", "set2"]
    first = settle(filled.groupBy(*same_set).agg(F.min("doc_id").alias("first_id")))
    distinct = (filled.join(first.withColumnRenamed("first_id", "doc_id"), [*same_set, "doc_id"], "left_semi")
                .dropDuplicates(["doc_id"]))
    distinct = settle(distinct.select("doc_id", "n_shingles", "bands", "bitmap"))
    buckets = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    pairs = settle(likely_pairs(candidate_pairs(buckets), distinct, similarity_pct))
    compared = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    placed = joined_groups(distinct.select("doc_id", F.col("doc_id").alias("component")), pairs, compared, similarity_pct)
    left = settle(unsettled(buckets, placed))
    if not left.isEmpty():
        sets = shingle_sets(docs, left.select("doc_id")).dropDuplicates(["doc_id"])
        more = settle(likely_pairs(rare_shingle_pairs(sets.join(left, "doc_id"), similarity_pct), distinct, similarity_pct))
        placed = joined_groups(placed, more, sets, similarity_pct)
    placed = first.join(placed.withColumnRenamed("doc_id", "first_id"), "first_id").select(*same_set, "component")
    return (sketched.drop("bands", "bitmap").join(placed, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
