"""Token sequences of fixed length packed from whole documents by best-two-fit.

Documents are tokenized, closed with an end id and, only where longer than a sequence, cut into
pieces.  Pieces are dealt at random into lots of bounded size and each lot is packed on its own:
a sequence takes the largest piece left, then again and again the largest that still fits.  If a
gap stays, its smallest piece makes way for two unpacked pieces that fill the gap more tightly.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlens.llm.tables import settle

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_LOT = 10_000
VOCABULARY = "word_bpe_49k.json"

# How the vocabulary splits a lower-case text, and characters outside the letters and marks that
# split and compare alike in every library.
_WORDS = re.compile(r"[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)|\d|(?:[^\w\s]|_)+")
_OTHER_LETTERS = re.compile("[^\\t\\n\\r -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u012f\u0131-\u024f\u2013\u2014\u2018\u2019\u201c\u201d\u2026]")
# Anything but Latin letters, blanks and single commas and full stops.
_MORE_THAN_PROSE = re.compile("[^ \\na-zA-Z,.\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]|[,.]{2}")


def _marked(text: str) -> str:
    """The words and marks of a lower-case text, each followed by a zero byte; more zeros do no harm."""
    if _MORE_THAN_PROSE.search(text):
        return "\0".join([*_WORDS.findall(text), ""])
    return text.replace(" ", "\0").replace("\n", "\0").replace(",", "\0,\0").replace(".", "\0.\0") + "\0"


def _byte_letters() -> dict[int, int]:
    """The byte behind each letter of a written token: printable ones as themselves, others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {b: b for b in plain} | {256 + i: b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers.

    The vocabulary merges the bytes of a lower-case word, the last one marked as its end.  For texts
    in plain Latin letters that is done by a faster library, with a zero byte as the mark and the
    ids as merge order; any other text, and one with special tokens, goes through the tokenizer itself.  Both give the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        end, letters = "</w>", _byte_letters()
        ranks = {token.removesuffix(end).translate(letters).encode("latin-1") + b"\0" * token.endswith(end): number
                 for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if not token.startswith("<|")}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text or _OTHER_LETTERS.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merges.encode_ordinary(_marked(text.lower()))
        return np.array(ids, "<u4").tobytes()


def _pieces(path: str, size: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = tokenize(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


class _Stock:
    """Unpacked pieces by length, with the distinct lengths in order."""

    def __init__(self, lengths: np.ndarray):
        self.rows: dict[int, list[int]] = {}
        for row, length in enumerate(lengths.tolist()):
            self.rows.setdefault(length, []).append(row)
        self.lengths = sorted(self.rows)

    def take(self, length: int) -> int:
        rows = self.rows[length]
        if len(rows) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return rows.pop()

    def put(self, length: int, row: int) -> None:
        if not self.rows[length]:
            self.lengths.insert(bisect_left(self.lengths, length), length)
        self.rows[length].append(row)

    def largest(self, room: int) -> int:
        """The largest length that fits, or 0."""
        i = bisect_right(self.lengths, room)
        return self.lengths[i - 1] if i else 0

    def pair(self, room: int) -> tuple[int, int]:
        """The two lengths in stock that fill ``room`` most tightly, or zeros."""
        have = np.array(self.lengths[:bisect_right(self.lengths, room)], np.int64)
        if not len(have):
            return 0, 0
        other = np.searchsorted(have, room - have, "right") - 1
        alone = np.array([len(self.rows[x]) == 1 for x in have.tolist()])
        other -= (other == np.arange(len(have))) & alone
        total = np.where(other >= 0, have + have[other], 0)
        best = int(total.argmax())
        return (int(have[best]), int(have[other[best]])) if total[best] else (0, 0)


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no length may exceed ``size``."""
    stock = _Stock(lengths)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while stock.lengths:
        held: list[tuple[int, int]] = []
        gap = size
        while fit := stock.largest(gap):
            held.append((fit, stock.take(fit)))
            gap -= fit
        while gap and stock.lengths:
            small, row = held[-1]
            a, b = stock.pair(gap + small)
            if a + b <= small:
                break
            held.pop()
            held += [(a, stock.take(a)), (b, stock.take(b))]
            held.sort(reverse=True)
            stock.put(small, row)
            gap += small - a - b
        at = 0
        for length, row in held:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs every row of ``docs (doc_id, text, ...)`` into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (the document's tokens before
    it), ``length, ids_crc32`` (over its ids as unsigned little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there, gapless from 0).  NULL and empty texts are one
    end id.  Repeated rows are packed again, NULL ids are kept, other columns are ignored, and an
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = settle(docs.mapInArrow(_pieces(tokenizer_path, size),
                                    "doc_id long, piece int, start long, length long, ids_crc32 long"))
    lots = pieces.count() // PIECES_PER_LOT + 1

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        sequence, offset = best_two_fit(frame["length"].to_numpy(), size)
        frame["sequence_id"], frame["offset"] = (int(key[0]) << 32) + sequence, offset
        return frame.drop(columns="lot")

    return (pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
            .groupBy("lot").applyInPandas(pack, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                                "sequence_id long, offset long"))
