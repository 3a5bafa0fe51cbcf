"""Quality rules for texts: counts of words, symbols and repeats, and bands of perplexity for each language.

The language model predicts a letter from the three before it, with modified Kneser-Ney smoothing.  Letters
rather than words, since an open vocabulary leaves most word sequences with a single witness.  Spark counts
the sequences of all texts and smooths the counts by joins from one length to the next.  A sequence that only one text
holds counts as unseen, so no text vouches for itself.

The smoothed model lies in sorted hash arrays that go to every task.  Should it hold more than ``MODEL_GRAMS`` sequences,
only the frequent ones are sent, of which there can be no more than that; texts find the others by a join.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tenderlens.llm.shingles import gram_hashes, mix, word_hashes
from tenderlens.llm.tables import settle

ORDER = 4
TEXTS_AT_ONCE = 1000
LETTER_BITS = 16
MODEL_GRAMS = 4_000_000
LEAST_WORDS = 50
REPEATED_PCT = 50
REPEAT_WORDS = 3
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
# A language's band reaches beyond the quartiles of its texts by so many times their distance, and at least so far.
BAND_WIDTH = 4.0
LEAST_MARGIN = 0.12
# Shorter texts vary more, so their band is wider.
STEADY_LETTERS = 1000
# With fewer texts to learn from, a language has no band.
LEAST_TEXTS = 30

_BLANKS = re.compile(r"\s+")


def letter_grams(text: str) -> np.ndarray:
    """Every run of ``ORDER`` letters as one integer; case and the kind of blanks are ignored."""
    units = np.frombuffer(f" {_BLANKS.sub(' ', text.lower()).strip()} ".encode("utf-16-le", "replace"), "<u2").astype(np.uint64)
    n = len(units) - ORDER + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return reduce(lambda code, i: code << np.uint64(LETTER_BITS) | units[i:i + n], range(ORDER), np.zeros(n, np.uint64))


def word_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines that repeat an earlier one, and words in repeated runs."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    runs = gram_hashes(word_hashes(words), REPEAT_WORDS)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    repeated = np.zeros(len(words), bool)
    for i in range(REPEAT_WORDS):
        repeated[starts + i] = True
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n, texts`` of each batch."""
    def added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        grams, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return grams, *(np.bincount(which, np.concatenate([p[i] for p in parts]), len(grams)).astype(np.int64) for i in (1, 2))

    for batch in batches:
        found: dict[str, list[tuple[np.ndarray, ...]]] = {}
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(i, TEXTS_AT_ONCE)
            new: dict[str, list[tuple[np.ndarray, ...]]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text")):
                grams, n = np.unique(letter_grams(text.as_py() or ""), return_counts=True)
                new.setdefault(lang, []).append((grams, n, np.ones(len(grams), np.int64)))
            for lang, each in new.items():
                found[lang] = [added(found.get(lang, []) + each)]
        for lang, ((grams, n, texts),) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(len(grams), np.int64))), pa.array(grams.view(np.int64)), pa.array(n), pa.array(texts)],
                names=["lang", "gram", "n", "texts"])


def _discounts(grams: DataFrame) -> DataFrame:
    """``lang, d1, d2, d3``: what is taken from counts of one, two and more, by the modified Kneser-Ney estimate."""
    n = [F.sum((F.col("c") == i).cast("double")) for i in range(1, 5)]
    few = grams.groupBy("lang").agg(*[c.alias(f"n{i}") for i, c in enumerate(n, 1)])
    y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
    found = [F.coalesce(i - (i + 1) * y * F.try_divide(f"n{i + 1}", f"n{i}"), F.lit(i / 2)) for i in (1, 2, 3)]
    return few.select("lang", *[F.greatest(F.lit(0.05), F.least(F.lit(i - 0.05), d)).alias(f"d{i}") for i, d in enumerate(found, 1)])


def _taken(count: Column) -> Column:
    return F.when(count <= 0, 0.0).when(count == 1, F.col("d1")).when(count == 2, F.col("d2")).otherwise(F.col("d3"))


def _smoothed(grams: DataFrame, order: int) -> DataFrame:
    """``lang, gram, p`` for all ``grams (lang, gram, c)`` of ``order`` letters: the chance of the last letter after the others."""
    grams = settle(grams)
    known = grams.join(_discounts(grams), "lang").withColumn("context", F.shiftrightunsigned("gram", LETTER_BITS))
    contexts = known.groupBy("lang", "context").agg(F.sum("c").alias("total"), F.sum(_taken(F.col("c"))).alias("spared"))
    known = known.join(contexts, ["lang", "context"])
    if order == 1:
        known = known.join(grams.groupBy("lang").agg((1 / (F.count("*") + 1)).alias("lower")), "lang")
    else:
        shorter = F.expr(f"gram & {(1 << LETTER_BITS * (order - 1)) - 1}L")
        # A shorter sequence counts once for each letter that was seen before it.
        below = grams.groupBy("lang", shorter.alias("gram")).agg(F.sum((F.col("c") > 0).cast("long")).alias("c"))
        known = known.withColumn("shorter", shorter).join(
            _smoothed(below, order - 1).select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower")), ["lang", "shorter"])
    return known.select("lang", "gram", F.when(
        F.col("total") > 0, (F.col("c") - _taken(F.col("c")) + F.col("spared") * F.col("lower")) / F.col("total")).otherwise(F.col("lower")).alias("p"))


def letter_model(docs: DataFrame) -> DataFrame:
    """``lang, gram, n, log_p`` of every letter sequence in ``docs (lang, text)``; texts without any are fine."""
    counted = settle(docs.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long, texts long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    # A text's own share is left out.
    others = counted.select("lang", "gram", (F.col("n") - F.ceil(F.col("n") / F.col("texts"))).alias("c"))
    return settle(counted.join(_smoothed(others, ORDER), ["lang", "gram"]).select("lang", "gram", "n", F.log("p").alias("log_p")))


class HashArrays(NamedTuple):
    """Hashes of language and letters in ascending order, and the log probability of each."""

    hashes: np.ndarray
    log_p: np.ndarray

    def find(self, lang: str, grams: np.ndarray) -> np.ndarray:
        """Log probabilities; NaN for sequences that are not here."""
        wanted = gram_keys(lang, grams)
        at = np.minimum(np.searchsorted(self.hashes, wanted), max(0, len(self.hashes) - 1))
        return np.where(self.hashes[at] == wanted, self.log_p[at], np.nan) if len(self.hashes) else np.full(len(grams), np.nan)


def gram_keys(lang: str, grams: np.ndarray) -> np.ndarray:
    return mix(grams ^ np.uint64(xxh3_64_intdigest(lang)))


def _hash_arrays(model: DataFrame) -> HashArrays:
    rows = model.select("lang", "gram", F.col("log_p").cast("float").alias("log_p")).toArrow()
    langs = rows.column("lang").combine_chunks().dictionary_encode()
    grams, which = rows.column("gram").to_numpy().view(np.uint64), langs.indices.to_numpy()
    hashes = np.zeros(len(grams), np.uint64)
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        hashes[which == i] = gram_keys(lang, grams[which == i])
    order = np.argsort(hashes)
    return HashArrays(hashes[order], rows.column("log_p").to_numpy()[order])


def _measure(arrays: Callable[[], HashArrays]) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = arrays()
        for batch in batches:
            counts, sums = [], []
            sizes, missing = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                grams = letter_grams(text)
                found = known.find(lang, grams)
                lacking = np.isnan(found)
                counts.append(word_counts(text))
                sums.append((len(grams), float(found[~lacking].sum())))
                sizes.append(int(lacking.sum()))
                missing.append(grams[lacking].view(np.int64))
            numbers = np.array(counts, np.int64).reshape(-1, 5).T
            n, total = np.array(sums, float).reshape(-1, 2).T
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *map(pa.array, numbers), pa.array(n), pa.array(total),
                 pa.ListArray.from_arrays(ends, np.concatenate([*missing, np.empty(0, np.int64)]))],
                names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "letters", "log_p", "missing"])
    return measure


def measured_texts(docs: DataFrame, model_grams: int = MODEL_GRAMS) -> DataFrame:
    """Counts and ``surprise`` of every row: the mean negative log probability of its letters, NULL without letters.

    The perplexity is the exponential of the surprise.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    model = letter_model(docs)
    size = model.agg(F.count("*").alias("grams"), F.sum("n").alias("letters")).first()
    whole = size["grams"] <= model_grams
    frequent = model if whole else model.where(F.col("n") * model_grams >= size["letters"])
    shared = docs.sparkSession.sparkContext.broadcast(_hash_arrays(frequent))
    measured = settle(docs.mapInArrow(_measure(lambda: shared.value),
                                      "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                      "n_repeat_words long, letters double, log_p double, missing array<long>")
                      .withColumn("row", F.monotonically_increasing_id()))
    if whole:
        rest = F.lit(0.0)
    else:
        rare = (measured.select("row", "lang", F.explode("missing").alias("gram")).join(model.select("lang", "gram", F.col("log_p").alias("rare")), ["lang", "gram"])
                .groupBy("row").agg(F.sum("rare").alias("rare")))
        measured, rest = measured.join(rare, "row", "left"), F.coalesce("rare", F.lit(0.0))
    return measured.withColumn("surprise", -F.try_divide(F.col("log_p") + rest, F.col("letters"))).drop("row", "log_p", "missing", "rare")


def quality_verdicts(docs: DataFrame, model_grams: int = MODEL_GRAMS) -> DataFrame:
    """One row per row of ``docs (doc_id, lang, text)`` with its counts and whether to keep it.

    Returns ``doc_id, lang, n_words, word_chars`` (characters in words), ``n_symbols, n_dup_lines`` (lines with a word that
    repeat an earlier one), ``n_repeat_words`` (words in runs of three that occur again), ``surprise``
    (logarithm of the perplexity per letter), ``base_failed`` (too few words or too many repeats) and ``kept``: neither that
    nor a perplexity outside the band of its language.  The bands lie around the quartiles of all texts that pass the counts.

    NULL and empty texts have no words and fail.  NULL languages count as one language.  Repeated rows and NULL ids get
    results of their own, other columns are ignored, and an empty table gives an empty result.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PCT * F.col("n_words"))
    texts = settle(measured_texts(docs, model_grams).withColumn("base_failed", failed))
    quartiles = F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    bands = (texts.where(~failed).groupBy("lang").agg(quartiles.alias("q"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
             .select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))
    margin = (F.greatest(F.lit(LEAST_MARGIN), (F.col("high") - F.col("low")) * BAND_WIDTH)
              * F.sqrt(F.greatest(F.lit(1.0), STEADY_LETTERS / F.greatest(F.lit(1.0), "letters"))))
    usual = F.coalesce(F.col("surprise").between(F.col("low") - margin, F.col("high") + margin), F.lit(True))
    return texts.join(bands, "lang", "left").select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "surprise", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"))
