"""Top-k search against a full sort."""

from __future__ import annotations

import random

from tenderlens.llm import topk


def test_equals_a_full_sort_with_ties_and_odd_vectors(table, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 7)
    r = random.Random(1)
    rows = [(i, [r.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(6)]) for i in range(300)]
    rows += [(400, None), (401, [0.1, None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, [1.5] * 4)]
    vectors = topk.integer_vectors(table(rows, "vec_id long, embedding array<float>"))
    got: dict[int, list] = {}
    for g in topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 10).orderBy("query_id", "rank").collect():
        got.setdefault(g["query_id"], []).append((g["vec_id"], g["score"]))
    whole = {v["vec_id"]: v["vector"] for v in vectors.collect()}
    assert set(whole) == set(range(300)) | {404, 405}
    for q in range(0, 300, 20):
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scored[:10]]


def test_few_and_no_candidates(table):
    two = topk.integer_vectors(table([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, topk.top_k(two, two, 5).collect())) == [(0, 1, 1, 2097152), (1, 1, 0, 2097152)]
    assert topk.top_k(two.where("false"), two).count() == 0
    assert topk.top_k(two, two.where("false")).count() == 0


def test_huge_components_do_not_overflow(table):
    rows = topk.integer_vectors(table([(0, [3e38, 1.0]), (1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.5, 0.5])], "vec_id long, embedding array<float>"))
    got = [tuple(r) for r in topk.top_k(rows.where("vec_id = 0"), rows, 3).orderBy("rank").collect()]
    assert [g[2] for g in got] == [1, 3, 2] and got[0][3] == 2 ** 63 - 1 and got[2][3] == -2 ** 63
