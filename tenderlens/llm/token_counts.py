"""Token counts of the sections of documents.

A document is encoded once, as a whole, so the counts of its sections add up to the count of
the document.  The lengths of the tokens give their byte spans, which are joined with the spans
of the sections.  A section is a line with its line break.  A token that crosses a boundary is
allocated by an explicit rule: to the section of its first byte, or to that of its last.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last")
# The pattern tries every end of a run of blanks, which longer ones than this make too deep.
LONGEST_BLANKS = 10_000
_LONG_BLANKS = re.compile("[\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONGEST_BLANKS)


def load_vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the byte length of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


class Encoder:
    """Token ids of whole texts.

    All but the last character of a run of blanks before a word are one piece, which is merged on its own.
    Very long runs are cut there by hand, so the ids are those of the whole text.
    """

    def __init__(self, path: str) -> None:
        self.words, self.lengths = load_vocabulary(path)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self.words._mergeable_ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.words.encode_ordinary(text[at:run.start()]) + self.blanks.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.words.encode_ordinary(text[at:])


def section_starts(data: bytes) -> np.ndarray:
    """Byte offset of every line; a text has at least one."""
    starts = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.concatenate([[0], starts[starts < len(data)]])


def allocate(token_lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, by an interval join of the token spans with the sections."""
    ends = np.cumsum(token_lengths)
    place = ends - token_lengths if rule == "first" else ends - 1
    return np.bincount(np.searchsorted(starts, place, "right") - 1, minlength=len(starts))


def _count(path: str, rule: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(path)
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode("utf-8", "replace")
                starts = section_starts(data)
                spans = encode.lengths[encode(data.decode())] if data else np.empty(0, np.int64)
                found.append((np.arange(len(starts)), starts, np.append(starts[1:], len(data)) - starts,
                              allocate(spans, starts, rule)))
                sizes.append(len(starts))
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [np.concatenate([*c, np.empty(0, np.int64)]).astype(np.int64) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), *map(pa.array, columns)],
                                             names=["doc_id", "section", "start_byte", "n_bytes", "n_tokens"])
    return count


def section_tokens(docs: DataFrame, vocabulary_path: str, rule: str = "first") -> DataFrame:
    """One row per section of every row of ``docs (doc_id, text, ...)``.

    Returns ``doc_id, section`` (from 0), ``start_byte, n_bytes`` and ``n_tokens``.  ``rule`` says
    whether a token that crosses a boundary belongs to the section of its ``"first"`` or
    ``"last"`` byte.  NULL and empty texts are one section without tokens.  Repeated rows are
    counted again, NULL ids are kept, other columns are ignored, and an empty table gives an
    empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_count(vocabulary_path, rule),
                           "doc_id long, section long, start_byte long, n_bytes long, n_tokens long")
