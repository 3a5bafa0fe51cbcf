import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenderlens.llm import quality_rules as Q


def docs_of(spark, texts, lang="en"):
    return spark.createDataFrame([(i, lang, t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")


def prose(rng, words=80):
    return " ".join(rng.choice(["the", "river", "walks", "slowly", "under", "a", "bridge", "of", "stone", "and", "light"]) for _ in range(words))


def plain_model(texts):
    """Smoothed chances of letter sequences, straight from the formulas."""
    held, total = Counter(), Counter()
    for t in texts:
        t = f" {t} "
        grams = [t[i:i + Q.ORDER] for i in range(len(t) - Q.ORDER + 1)]
        total.update(grams)
        held.update(set(grams))
    counts = {g: n - math.ceil(n / held[g]) for g, n in total.items()}
    levels = [counts]
    while len(next(iter(levels[-1]))) > 1:
        below = Counter({g[1:]: 0 for g in levels[-1]})
        below.update(g[1:] for g, c in levels[-1].items() if c > 0)
        levels.append(dict(below))
    lower = None
    for level in reversed(levels):
        n = [sum(c == i for c in level.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] + 2 * n[1] else None
        d = [min(i - .05, max(.05, i - (i + 1) * y * n[i] / n[i - 1])) if y is not None and n[i - 1] else i / 2 for i in (1, 2, 3)]
        taken = {g: 0 if c <= 0 else d[min(c, 3) - 1] for g, c in level.items()}
        whole, spared = Counter(), Counter()
        for g, c in level.items():
            whole[g[:-1]] += c
            spared[g[:-1]] += taken[g]
        lower = {g: ((c - taken[g] + spared[g[:-1]] * below) / whole[g[:-1]] if whole[g[:-1]] else below)
                 for g, c in level.items() for below in [lower[g[1:]] if lower else 1 / (len(level) + 1)]}
    return lower


def test_model_equals_plain_formulas(spark):
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(12)] + ["quartz vexes"]
    want = plain_model(texts)
    rows = Q.letter_model(docs_of(spark, texts)).collect()
    got = {"".join(chr(r["gram"] >> 16 * i & 0xFFFF) for i in reversed(range(Q.ORDER))): math.exp(r["log_p"]) for r in rows}
    assert got.keys() == want.keys()
    assert all(got[g] == pytest.approx(p) for g, p in want.items())


def test_large_models_give_the_same_result_by_a_join(spark):
    rng = random.Random(2)
    docs = docs_of(spark, [prose(rng) for _ in range(20)] + ["zyx wvu", None, ""])
    sent, joined = ({r["doc_id"]: r["surprise"] for r in Q.measured_texts(docs, n).collect()} for n in (10_000, 60))
    assert sent.keys() == joined.keys() and sent[21] is None
    assert all(joined[k] == (v if v is None else pytest.approx(v, rel=1e-5)) for k, v in sent.items())


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b ", "é\n", "# ", "<\t", "\n", "\x1c", " ", "😀 ", "a b a\n"]) for _ in range(rng.randrange(40)))
        assert Q.word_counts(text) == plain_counts(text)


def test_bands_reject_gibberish_and_keep_prose(spark):
    rng = random.Random(4)
    noise = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(2400))
    texts = [prose(rng) for _ in range(60)] + [noise, "same words again " * 40, None, "", "short text"]
    rows = {r["doc_id"]: r for r in Q.quality_verdicts(docs_of(spark, texts).withColumn("letters", F.lit(1))).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i]["kept"] for i in range(60) if not rows[i]["base_failed"])
    assert not rows[60]["kept"] and not rows[60]["base_failed"]
    assert all(rows[i]["base_failed"] and not rows[i]["kept"] for i in range(61, 65))


def test_null_languages_and_empty_tables(spark):
    rows = Q.quality_verdicts(docs_of(spark, ["one two", "one two"], None)).collect()
    assert [r["n_words"] for r in rows] == [2, 2]
    assert Q.quality_verdicts(docs_of(spark, [])).count() == 0
