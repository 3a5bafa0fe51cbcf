"""Shared benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

from tenderlens.llm.decontamination import benchmark_overlap

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text, items):
    def words(t):
        return WORD.findall(bytes(c + 32 if 65 <= c <= 90 else c for c in (t or "").encode()))

    w, hit, found = words(text), set(), set()
    for item, t in items:
        x = words(t)
        for size in ([min(13, len(x))] if x else []):
            windows = {tuple(x[i:i + size]) for i in range(len(x) - size + 1)}
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_equals_a_full_search(table):
    r = random.Random(3)
    vocabulary = [f"é{i}" if i % 7 == 0 else f"Word{i}" for i in range(60)]

    def some(n):
        return [r.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(some(n))) for i, n in enumerate([1, 2, 5, 12, 13, 14, 30, 60])] + [(50, None), (51, "..")]
    docs = [(0, None), (1, ""), (2, items[4][1]), (3, items[4][1].upper() + "; " + items[5][1])]
    for i in range(4, 60):
        parts = some(r.randrange(80))
        for _ in range(r.randrange(3)):
            taken = r.choice(items[:8])[1].split()
            start = r.randrange(len(taken))
            at = r.randrange(len(parts) + 1)
            parts[at:at] = taken[start:start + r.choice([12, 13, 20])]
        docs.append((i, ", ".join(parts)))
    got = benchmark_overlap(table(docs, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    for g in got:
        assert (g["n_words"], g["n_hit"], g["item_ids"], g["contaminated"]) == brute_force(dict(docs)[g["doc_id"]], items)
        assert sum(s["end"] - s["start"] for s in g["spans"] or []) == g["n_hit"]


def test_odd_rows(odd_docs, no_docs, table):
    items = table([(1, "one two three four five six"), (None, "short"), (3, None)], "item_id long, text string")
    got = benchmark_overlap(odd_docs, items).collect()
    assert sorted((g["doc_id"] or 0, g["n_hit"]) for g in got) == [
        (0, 0), (1, 6), (1, 6), (2, 0), (3, 0), (4, 0), (5, 0), (6, 1), (7, 6)]
    assert benchmark_overlap(no_docs, items).count() == 0
    assert benchmark_overlap(odd_docs, items.where("false")).where("contaminated").count() == 0
