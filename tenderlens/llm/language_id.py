"""Language of texts by Bayesian fusion of several kinds of evidence.

Letter trigrams of the text give the likelihood of each language.  To it come the language that
the markup declares, which is right most of the time, and a prior for the host.  The host's
prior is counted over all its texts and smoothed towards that of its address suffix, which in
turn is smoothed towards that of all texts, so rare hosts lean on what they belong to.

A text in another language than those learnt consists of trigrams that are rare in all of them.
How rare they may be is set by texts of the known languages that were held out of the profiles.  Texts on other
subjects than those learnt from can be as odd; they are told by the words that any text of their language has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.tables import settle

SLOTS = 1 << 16
# So many texts of each language are learnt from, so rare languages get a profile as well; fewer, if all languages
# together would need more than the second number.  Of more languages than the third, the rarest get no profile.
TRAINING_TEXTS = 1000
ALL_TRAINING_TEXTS = 20_000
MOST_LANGUAGES = 200
LONGEST_TRAINING_TEXT = 20_000
# A text counts as at most so many independent trigrams, since neighbours depend on each other.
INDEPENDENT = 60
DECLARED_RIGHT = 0.9
PRIOR_WEIGHT = 20.0
LEAST_CONFIDENCE = 0.5
FOLDS = 4
# A text is in no known language if it is so many times as odd as all but one in a thousand held-out texts.
ODDITY_MARGIN = 2.0
# A language's everyday words stand in this share of its texts.  One such word in ten shows that a text is in a known language.
EVERYDAY_SHARE = 0.3
EVERYDAY_WORDS = 0.1
# What an everyday word adds to the log likelihood of its languages.
EVERYDAY_WEIGHT = 1.5

_WORD = re.compile(r"[^\W\d_]{2,}")
_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", re.S | re.I)


class Profiles(NamedTuple):
    """Log probability of every trigram slot in every language, and how odd a text of them can be."""

    languages: list[str]
    log_p: np.ndarray
    usual: float = 0.0
    odd: float = np.inf
    everyday: dict[str, np.ndarray] = {}

    def everyday_words(self, text: str) -> tuple[np.ndarray, bool]:
        """How many different everyday words of each language a text has, and whether they are common enough in it."""
        words = _WORD.findall(text.lower())
        found = {w for w in words if w in self.everyday}
        # A single word of two letters can be chance.
        enough = (len(found) > 1 or any(len(w) > 2 for w in found)) and sum(w in found for w in words) >= EVERYDAY_WORDS * len(words)
        return np.sum([self.everyday[w] for w in found], axis=0) if found else np.zeros(len(self.languages)), enough


def trigrams(text: str) -> np.ndarray:
    """Slots of the letter trigrams of a text; trigrams without any letter are left out."""
    plain = re.sub(r"[\W\d_]+", " ", text.lower())
    c = np.frombuffer(f" {plain} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if len(c) < 3 or not plain.strip():
        return np.empty(0, np.int64)
    code = (c[:-2] * np.uint64(0x9E3779B1) + c[1:-1]) * np.uint64(0x85EBCA77) + c[2:]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    counts = counts + 0.05
    return np.log(counts / counts.sum(axis=0))


def _oddity(familiar: np.ndarray, slots: np.ndarray, usual: float) -> float:
    """How far a text's mean falls below the usual one, in proportion to what chance allows at its length."""
    return (usual - familiar[slots].mean()) * min(len(slots), INDEPENDENT) ** 0.5


def learn_profiles(docs: DataFrame) -> Profiles:
    """Trigram profiles from at most ``TRAINING_TEXTS`` texts of each language of ``docs (doc_id, text, lang)``,
    none longer than ``LONGEST_TRAINING_TEXT`` characters, chosen as good as at random."""
    usable = docs.where("lang is not null and text is not null").where(F.length("text") <= LONGEST_TRAINING_TEXT)
    counted = usable.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(MOST_LANGUAGES).collect()
    wanted = min(TRAINING_TEXTS, ALL_TRAINING_TEXTS // max(1, len(counted)))
    shares = docs.sparkSession.createDataFrame([(r["lang"], 2.0 * wanted / r["texts"]) for r in counted], "lang string, share double")
    # Twice as many as needed are drawn by their hash, so that no language's texts have to be ranked in one task.
    draw = F.xxhash64("doc_id", F.lit("profile"))
    drawn = usable.join(F.broadcast(shares), "lang").where(F.pmod(draw, F.lit(1 << 30)) < F.col("share") * (1 << 30))
    chosen = (drawn.select("doc_id", "lang").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(draw)))
              .where(F.col("place") <= wanted).select("doc_id", "lang").distinct())
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"]).toPandas()
    languages = sorted(sample["lang"].unique())
    counts = np.zeros((FOLDS, SLOTS, len(languages)))
    texts, everyday = [], {}
    for i, language in enumerate(languages):
        own = sample.loc[sample["lang"] == language, "text"]
        holding: Counter[str] = Counter()
        for k, text in enumerate(own):
            holding.update({*_WORD.findall(text.lower())})
            slots = trigrams(text)
            if len(slots):
                counts[k % FOLDS, :, i] += np.bincount(slots, minlength=SLOTS)
                texts.append((k % FOLDS, slots))
        for word, n in holding.items():
            if n >= EVERYDAY_SHARE * len(own):
                everyday.setdefault(word, np.zeros(len(languages)))[i] = 1.0
    total = counts.sum(axis=0)
    log_p = _log_shares(total)
    if not texts:
        return Profiles(languages, log_p)
    others = [_log_shares(total - fold).max(axis=1) for fold in counts]
    usual = float(np.median([others[fold][slots].mean() for fold, slots in texts]))
    odd = np.quantile([_oddity(others[fold], slots, usual) for fold, slots in texts], 0.999)
    return Profiles(languages, log_p, usual, ODDITY_MARGIN * float(odd), everyday)


def _likelihoods(profiles: Callable[[], Profiles]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = profiles()
        languages, log_p, usual, odd = learnt[:4]
        familiar = log_p.max(axis=1)
        for batch in batches:
            out = np.zeros((batch.num_rows, len(languages)))
            letters, known = [], []
            for i, text in enumerate(batch.column("text")):
                visible = _HIDDEN.sub(" ", text.as_py() or "")
                slots = trigrams(visible)
                letters.append(len(slots))
                if not len(slots):
                    known.append(True)
                    continue
                out[i] = log_p[slots].mean(axis=0) * min(len(slots), INDEPENDENT)
                strange = _oddity(familiar, slots, usual) > odd
                words, everyday = learnt.everyday_words(visible) if strange else (0.0, True)
                out[i] += EVERYDAY_WEIGHT * words
                known.append(everyday)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(languages)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "declared", "host", "suffix")), pa.array(letters, pa.int64()),
                 pa.array(known, pa.bool_()), pa.ListArray.from_arrays(ends, out.ravel())],
                names=["id", "declared", "host", "suffix", "trigrams", "known", "likelihood"])
    return score


def _smoothed(counts: str, above: str) -> Column:
    """Shares of the counts, with the shares one level up as ``PRIOR_WEIGHT`` further texts."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + PRIOR_WEIGHT
    return F.zip_with(counts, above, lambda n, p: (n + p * PRIOR_WEIGHT) / total)


def identify_languages(rows: DataFrame, profiles: Profiles) -> DataFrame:
    """Language of every row of ``rows (id, text, declared, host, suffix)``.

    Markup in the text is skipped.  Returns ``id, lang, confidence`` (posterior probability of
    ``lang``), ``text_lang`` (by the text alone) and ``accepted``: the text has letters, is in
    a known language and the confidence is at least ``LEAST_CONFIDENCE``.  A text in no known language
    has NULL languages and confidence 0; profiles of only a few texts cannot tell and take it for known.  NULL or unknown declarations say nothing, and
    NULL hosts and suffixes count as one host and one suffix.  Without letters ``text_lang`` is
    NULL and ``lang`` rests on the other evidence.  Repeated rows and NULL ids get their own
    results, and an empty table gives an empty result.  Without profiles nothing is accepted.
    """
    languages = profiles.languages
    if not languages:
        return rows.select("id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_lang"), F.lit(False).alias("accepted"))
    names = F.array(*map(F.lit, languages))
    shared = rows.sparkSession.sparkContext.broadcast(profiles)
    blank = F.lit("")
    kind = dict(rows.dtypes)["id"]
    scored = settle(
        rows.select("id", F.col("text").cast("string").alias("text"), F.lower(F.substring("declared", 1, 2)).alias("declared"),
                    F.coalesce("host", blank).alias("host"), F.coalesce("suffix", blank).alias("suffix"))
        .mapInArrow(_likelihoods(lambda: shared.value),
                    f"id {kind}, declared string, host string, suffix string, trigrams long, known boolean, likelihood array<double>"))
    legible = F.col("known") & (F.col("trigrams") > 0)
    best = F.when(legible, F.array_position("likelihood", F.array_max("likelihood")))
    tally = [F.sum((F.col("best") == i + 1).cast("double")) for i in range(len(languages))]
    zero = [F.coalesce(t, F.lit(0.0)) for t in tally]
    hosts = scored.withColumn("best", best).groupBy("suffix", "host").agg(F.array(*zero).alias("n"))
    add = [F.sum(F.col("n")[i]) for i in range(len(languages))]
    suffixes = settle(hosts.groupBy("suffix").agg(F.array(*add).alias("m")))
    every = suffixes.agg(*[F.sum(F.col("m")[i]) for i in range(len(languages))]).first()
    counts = [1.0 + (c or 0.0) for c in every]
    overall = F.array(*[F.lit(c / sum(counts)) for c in counts])
    priors = (hosts.join(suffixes.withColumn("all", overall).select("suffix", _smoothed("m", "all").alias("above")), "suffix")
              .select("suffix", "host", _smoothed("n", "above").alias("prior")))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    markup = F.transform(names, lambda x: F.when(~F.array_contains(names, F.coalesce("declared", blank)), 0.0)
                         .when(x == F.col("declared"), float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(wrong))))
    fused = (scored.join(priors, ["suffix", "host"])
             .withColumn("log", F.zip_with(F.zip_with("likelihood", markup, lambda a, b: a + b), "prior",
                                           lambda a, p: a + F.log(p)))
             .withColumn("top", F.array_max("log")))
    norm = reduce(lambda a, b: a + b, [F.exp(F.col("log")[i] - F.col("top")) for i in range(len(languages))])
    confidence = 1 / norm
    return fused.select(
        "id", F.when(F.col("known"), F.element_at(names, F.array_position("log", F.col("top")).cast("int"))).alias("lang"),
        F.when(F.col("known"), confidence).otherwise(0.0).alias("confidence"),
        F.when(legible, F.element_at(names, best.cast("int"))).alias("text_lang"),
        (legible & (confidence >= LEAST_CONFIDENCE)).alias("accepted"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of ``pages (page_id, url, html)`` for :func:`identify_languages`."""
    host = F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/:?#]+)", 1)
    return pages.select(
        F.col("page_id").alias("id"), F.col("html").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        host.alias("host"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))
