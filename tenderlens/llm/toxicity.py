"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares two words by the short letter sequences they share.  A sequence may skip a
letter, at a discount, so an insult with inserted, dropped or swapped letters stays close to the
plain one.  Landmark words and the Nyström method turn the kernel into a linear machine, and the
trained machine is folded into one weight per letter sequence, which makes scoring fast.

Labels belong to whole texts, while a toxic text is toxic in a few words.  Training therefore
first finds the word beginnings that set toxic texts apart, takes the words that carry them as
toxic examples and words of clean texts as clean ones, and finally learns, on other texts, how
the strongest word scores of a text turn into a probability.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tenderlens.llm.shingles import mix, shingle_set, signature

GAP_DISCOUNT = 0.5
SLOTS = 1 << 19
LANDMARKS = 300
TOXIC_TEXTS = 2500
CLEAN_TEXTS = 4000
LONGEST_TRAINING_TEXT = 20_000
CLEAN_WORDS = 20_000
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 500
TOP_WORDS = 4
# A word beginning is a sign of toxicity from this share of toxic texts and this log likelihood ratio.
LEAST_SHARE = 0.8
LEAST_EVIDENCE = 9.0
THRESHOLD = 0.7

# Letter offsets of the sequences: three or four letters within five.
_OFFSETS = [(0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4), (0, 1, 4), (0, 3, 4),
            (0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]
_NO_MARKS = str.maketrans("", "", string.punctuation + string.digits)
_SPELLED = re.compile(r"(?<!\S)(?:\S\s){2,}\S(?!\S)")


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case tokens between blanks; letters set apart one by one are joined."""
    return set(_SPELLED.sub(lambda m: "".join(m[0].split()), (text or "").lower()).split())


def plain_words(found: list[str]) -> list[str]:
    """The tokens without digits and marks, in the same order."""
    return "\n".join(found).translate(_NO_MARKS).split("\n") if found else []


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, slot and weight of every letter sequence; each word has unit length."""
    joined = "".join(f"^{w}$" for w in words)
    letters = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owner, slot, weight = [], [], []
    for offsets in _OFFSETS:
        last = offsets[-1]
        at = np.flatnonzero(word[last:] == word[:len(word) - last]) if len(word) > last else np.empty(0, np.int64)
        code = np.full(len(at), len(offsets), np.uint64)
        for o in offsets:
            code = code * np.uint64(0x9E3779B97F4A7C15) + letters[at + o]
        owner.append(word[at])
        slot.append((mix(code) % np.uint64(SLOTS)).astype(np.int64))
        weight.append(np.full(len(at), GAP_DISCOUNT ** (last + 1 - len(offsets))))
    who, where, much = map(np.concatenate, (owner, slot, weight))
    length = np.sqrt(np.bincount(who, much * much, len(words)))
    return who, where, much / length[who]


class Machine(NamedTuple):
    """A trained scorer: a weight per letter sequence, and how top word scores make a probability."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = [np.empty(0)]
        for i in range(0, len(words), 10_000):
            part = words[i:i + 10_000]
            who, where, much = sequences(part)
            out.append(np.bincount(who, self.weights[where] * much, len(part)) + self.bias)
        return np.concatenate(out)


def _kernel_rows(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of every word with every landmark."""
    who, where, much = sequences(landmarks)
    slots, column = np.unique(where, return_inverse=True)
    table = np.zeros((len(slots) + 1, len(landmarks)))
    np.add.at(table, (column, who), much)
    out = []
    for i in range(0, len(words), 200):
        part = words[i:i + 200]
        who, where, much = sequences(part)
        found = np.searchsorted(slots, where)
        found[slots[np.minimum(found, len(slots) - 1)] != where] = len(slots)
        keep = found < len(slots)
        dense = np.zeros((len(part), len(slots) + 1))
        np.add.at(dense, (who[keep], found[keep]), much[keep])
        out.append(dense @ table)
    return np.concatenate(out)


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a, c = x[active], cost[active]
        new = np.linalg.solve((a.T * c) @ a + np.eye(len(w)) * 0.5, (a.T * c) @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _tops(scores: np.ndarray) -> np.ndarray:
    """The ``TOP_WORDS`` highest distinct word scores, highest first, none below -1."""
    top = np.full(TOP_WORDS, -1.0)
    found = np.unique(scores)[::-1][:TOP_WORDS]
    top[:len(found)] = found
    return np.clip(top, -1, 2)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x.T * (p * (1 - p))) @ x + np.eye(len(w)) * 0.1
        w += np.linalg.solve(h, x.T @ (y - p) - 0.1 * w)
    return w


def _apart(texts: list[str]) -> np.ndarray:
    """Positions of texts that are no near copies of an earlier one, by single signature values."""
    seen: set[int] = set()
    keep = []
    for i, text in enumerate(texts):
        s = shingle_set(text)
        marks = {int(v) for v in signature(s)[:16]} if len(s) else set()
        if not marks & seen:
            keep.append(i)
        seen |= marks
    return np.array(keep, np.int64)


def train(texts: list[str], labels: np.ndarray) -> Machine:
    """Fits the machine to labelled texts; without texts of both labels nothing scores as toxic."""
    keep = _apart(texts)
    labels = np.asarray(labels)[keep]
    nothing = Machine(np.zeros(SLOTS, np.float32), -1.0, np.array([0.0] * TOP_WORDS + [-5.0]))
    if not 0 < labels.sum() < len(labels):
        return nothing
    number: dict[str, int] = {}
    bags = [np.unique([number.setdefault(w, len(number)) for w in plain_words(list(tokens(texts[i])))]).astype(int) for i in keep]
    words = np.array(list(number), object)
    suspect = _suspects(words, bags, labels)
    bad, good = (np.bincount(np.concatenate([b for b, label in zip(bags, labels) if label == wanted]), minlength=len(words))
                 for wanted in (1, 0))
    order = np.lexsort(([xxh3_64_intdigest(w) for w in words], -good))
    toxic = np.argsort(-bad * suspect, kind="stable")[:min(int((bad * suspect > 0).sum()), CLEAN_WORDS // 4)]
    order = order[(good[order] > 0) & (~suspect[order] | (good[order] > bad[order]))]
    if not len(toxic):
        return nothing
    # The most frequent clean words, and others as good as at random.
    frequent, other = order[:CLEAN_WORDS // 4], order[CLEAN_WORDS // 4:]
    other = other[np.argsort([xxh3_64_intdigest(w) for w in words[other]], kind="stable")]
    clean, rest = np.concatenate([frequent, other[:CLEAN_WORDS * 3 // 4]]), other[CLEAN_WORDS * 3 // 4:]
    landmarks = toxic[:LANDMARKS * 2 // 3]
    landmarks = np.concatenate([landmarks, clean[:LANDMARKS - len(landmarks)]])
    while True:
        machine = nothing._replace(**_kernel_machine(words[toxic].tolist(), words[clean].tolist(), words[landmarks].tolist()))
        # Clean words that look toxic to the first machine join the examples and the landmarks of the second.
        hard = rest[machine.word_scores(words[rest].tolist()) > -0.5][:CLEAN_WORDS // 10]
        if not len(hard) or len(landmarks) > LANDMARKS:
            break
        clean, landmarks = np.concatenate([clean, hard]), np.concatenate([landmarks, hard[:LANDMARKS // 3]])
        rest = np.setdiff1d(rest, hard)
    scores = machine.word_scores(words.tolist())
    return machine._replace(calibration=_logistic(np.array([_tops(scores[b]) for b in bags]), labels))


def _suspects(words: np.ndarray, bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which words are, or begin with, something that is far more common in toxic texts than in others."""
    starts = np.array([[xxh3_64_intdigest(w[:n]) for n in range(3, 9)] + [xxh3_64_intdigest(w + "$")] for w in words],
                      np.uint64)
    known, starts = np.unique(starts, return_inverse=True)
    starts = starts.reshape(len(words), -1)
    seen, toxic = np.zeros(len(known)), np.zeros(len(known))
    for bag, label in zip(bags, labels):
        here = np.unique(starts[bag])
        seen[here] += 1
        toxic[here] += label
    share, part = labels.mean(), toxic / seen
    evidence = toxic * np.log(np.maximum(part, 1e-9) / share) + (seen - toxic) * np.log((1 - part + 1e-9) / (1 - share))
    return ((toxic >= 3) & (part > LEAST_SHARE) & (evidence > LEAST_EVIDENCE))[starts].any(axis=1)


def _kernel_machine(toxic: list[str], clean: list[str], landmarks: list[str]) -> dict[str, object]:
    """Trains on words and folds the result into a weight per letter sequence and a bias."""
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, max(1.0, len(clean) / len(toxic) / 4), 1.0)
    values, vectors = np.linalg.eigh(_kernel_rows(landmarks, landmarks))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    w = _linear_machine(_kernel_rows(toxic + clean, landmarks) @ root, y, cost)
    who, where, much = sequences(landmarks)
    return {"weights": np.bincount(where, (root @ w[:-1])[who] * much, SLOTS).astype(np.float32), "bias": float(w[-1])}


def _scorer(machine: Callable[[], Machine]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, known = machine(), {}
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                bags = [tokens(text.as_py()) for text in part.column("text")]
                if len(known) > CACHED_WORDS:
                    known = {}
                new = list(set().union(*bags).difference(known))
                known.update(zip(new, m.word_scores(plain_words(new)).tolist()))
                top = np.array([_tops(np.array([known[w] for w in bag])) for bag in bags])
                chance = 1 / (1 + np.exp(-np.clip(top @ m.calibration[:-1] + m.calibration[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])
    return score


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled texts, as good as random: ``text, toxic``."""
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = (known.where("toxic = 1").orderBy(order).limit(TOXIC_TEXTS)
              .unionAll(known.where("toxic = 0").orderBy(order).limit(CLEAN_TEXTS)))
    return (docs.select("doc_id", "text").where(F.length("text") <= LONGEST_TRAINING_TEXT)
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def fit(docs: DataFrame, labels: DataFrame) -> Machine:
    """Trains on at most ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` texts of ``docs (doc_id, text)`` that
    ``labels (doc_id, toxic)`` marks, none longer than ``LONGEST_TRAINING_TEXT`` characters."""
    sample = training_sample(docs, labels).toPandas().sort_values(["text", "toxic"])
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(float))


def toxicity_scores(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for every row of ``docs``.

    Only the whole text counts.  NULL and empty texts score as texts without any toxic word.
    Repeated rows are scored again, NULL ids are kept, other columns are ignored, and an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scorer(lambda: shared.value), "doc_id long, score double"))
