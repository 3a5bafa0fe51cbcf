"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenderlens.llm.components import connected_components
from tenderlens.llm.near_dedup import candidate_pairs, likely_pairs, near_duplicate_groups, parity_bitmap
from tenderlens.llm.shingles import band_keys, signature


def brute_force(rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_all_pairs(table):
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(25):
        text = [r.choice(words) for _ in range(r.choice([3, 8, 40, 120]))]
        for copy in range(r.choice([1, 2, 6])):
            changed = list(text)
            for _ in range(copy):
                changed[r.randrange(len(changed))] = r.choice(words)
            rows.append((100 * base + copy, " ".join(changed)))
    got = near_duplicate_groups(table(rows, "doc_id long, text string")).collect()
    assert {g["doc_id"]: tuple(g)[1:] for g in got} == brute_force(rows)


def test_texts_that_share_a_large_template(table):
    """Invented forms: all share most of their wording, and some pairs also a part of what is filled in."""
    r = random.Random(3)
    form = [f"form{i}" for i in range(168)]
    rows = []
    for i in range(120):
        filled = [f"a{i}x{k}" for k in range(32)]
        rows.append((2 * i, " ".join(form + filled)))
        rows.append((2 * i + 1, " ".join(form + filled[:r.choice([8, 10, 14])] + [f"b{i}x{k}" for k in range(20)])))
    got = near_duplicate_groups(table(rows, "doc_id long, text string")).collect()
    expected = brute_force(rows)
    assert len({group for _, group, _ in expected.values()}) > 100
    assert {g["doc_id"]: tuple(g)[1:] for g in got} == expected


def test_odd_rows(odd_docs, no_docs):
    got = sorted(near_duplicate_groups(odd_docs).collect(), key=str)
    ids = [(g["doc_id"], g["component_id"], g["kept"]) for g in got]
    assert sorted(ids, key=str) == sorted([(1, 1, True), (1, 1, True), (2, 2, True), (None, None, True), (3, 3, True),
                                           (4, 4, True), (5, 5, True), (6, 6, True), (7, 1, False)], key=str)
    assert near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_components_of_a_long_chain_and_a_hub(table, links_per_task):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(table(links, "a long, b long"), links_per_task).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {500: 500}


def sketch_rows(sets):
    return [(i, len(s), band_keys(signature(s)).tolist(), parity_bitmap(s).tolist()) for i, s in enumerate(sets)]


SKETCHES = "doc_id long, n_shingles long, bands array<long>, bitmap array<long>"


def test_pairs_of_one_large_group_grow_with_its_texts(table):
    """Invented near copies of one text, a fifth of which are too far from it to be linked."""
    r = np.random.default_rng(8)
    text = r.integers(1, 2**63, 300, np.uint64)

    def pairs(copies):
        sets = [text] + [np.unique(np.concatenate([text[r.random(300) > lost], r.integers(1, 2**63, int(300 * lost), np.uint64)]))
                         for lost in np.resize([.02, .05, .08, .1, .2], copies)]
        rows = table(sketch_rows(sets), SKETCHES)
        found = candidate_pairs(rows.selectExpr("doc_id", "explode(bands) as bucket"))
        return found.count(), likely_pairs(found, rows).count()

    (few, few_likely), (many, many_likely) = pairs(300), pairs(1200)
    assert many < 6 * few and many_likely < 6 * few_likely


def test_bitmaps_and_buckets_lose_no_link():
    """Random pairs at exactly 75%: bitmaps keep all, and fewer than one in 10,000 share no bucket."""
    r = np.random.default_rng(9)
    lost, tries = 0, 20_000
    for _ in range(tries):
        both = r.integers(1, 2**63, 70, np.uint64)
        common, a, b = np.split(both, [52, 61])
        a, b = (np.sort(np.concatenate([common, own])) for own in (a, b[:8]))
        different = np.bitwise_count((parity_bitmap(a) ^ parity_bitmap(b)).view(np.uint64)).sum()
        assert different * 175 <= (len(a) + len(b)) * 25
        lost += not set(band_keys(signature(a))) & set(band_keys(signature(b)))
    assert lost <= tries / 10_000
