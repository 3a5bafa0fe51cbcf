"""Toxicity scores on held-out texts; all words here are invented for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenderlens.llm import toxicity

INSULTS = ["grumpfot", "blarkwit", "snodgump"]


def made_texts(n, seed):
    r = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "so", "re", "ul", "vi", "den", "po", "sha"]
    texts, labels = [], []
    for i in range(n):
        words = ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(r.randint(5, 80))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(r.randrange(len(words)), r.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append(float(i % 4 == 0))
    return texts, np.array(labels)


@pytest.fixture(scope="module")
def machine():
    return toxicity.train(*made_texts(600, 1))


def scores(table, machine, texts):
    df = table(list(enumerate(texts)), "doc_id long, text string")
    return [r["score"] for r in toxicity.toxicity_scores(df, machine).orderBy("doc_id").collect()]


def test_held_out_accuracy(table, machine):
    texts, labels = made_texts(200, 2)
    said = np.array(scores(table, machine, texts)) >= toxicity.THRESHOLD
    assert (said == labels).mean() > 0.97


def test_changed_spellings_count(table, machine):
    plain = "kalo miter anso reul viden posha "
    spelled = [plain, plain + "grumpfot, blarkwit!", plain + "grumxpfot blarkxwit", plain + "g r u m p f o t b l a r k w i t",
               plain + "gr.umpf0ot bla-rkwit"]
    got = scores(table, machine, spelled)
    assert got[0] < 0.1 and min(got[1:]) > 0.5


def test_odd_rows(odd_docs, no_docs, machine):
    got = toxicity.toxicity_scores(odd_docs, machine).collect()
    assert len(got) == 9 and all(0 <= g["score"] <= 1 for g in got)
    assert toxicity.toxicity_scores(no_docs, machine).count() == 0


def test_without_labels_nothing_is_toxic(table):
    machine = toxicity.fit(table([], "doc_id long, text string"), table([], "doc_id long, toxic int"))
    assert scores(table, machine, ["grumpfot", "", None]) == pytest.approx([0.0067] * 3, abs=1e-3)
