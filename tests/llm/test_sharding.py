"""Shards hold every row once, in near-equal bytes."""

from __future__ import annotations

import random
import zlib

from tenderlens.llm.sharding import balanced_shards


def test_near_equal_bytes_with_a_heavy_group(table):
    r = random.Random(2)
    docs = [(i, "copied text " * 9 if i % 3 == 0 else "é" * r.randrange(300)) for i in range(6000)]
    got = balanced_shards(table(docs, "doc_id long, text string"), 5).collect()
    assert {g["doc_id"]: (g["size"], g["text_crc32"]) for g in got} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs}
    sizes = []
    for shard in range(5):
        rows = [g for g in got if g["shard"] == shard]
        assert sorted(g["slot"] for g in rows) == list(range(len(rows)))
        sizes.append(sum(g["size"] for g in rows))
    assert max(sizes) - min(sizes) < 1500


def test_odd_rows(odd_docs, no_docs):
    got = balanced_shards(odd_docs, 3)
    assert got.count() == 9 and set(odd_docs.columns) <= set(got.columns)
    assert balanced_shards(no_docs).count() == 0
