"""Packing: nothing is lost, nothing overlaps, and few sequences are needed."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tenderlens.llm.packing import VOCABULARY, WordTokenizer, best_two_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_best_two_fit_fills_sequences():
    r = np.random.default_rng(4)
    lengths = np.concatenate([r.integers(1, 2049, 3000), r.integers(1, 300, 4000)])
    sequence, offset = best_two_fit(lengths, 2048)
    for s in range(sequence.max() + 1):
        at = np.flatnonzero(sequence == s)
        order = at[np.argsort(offset[at])]
        assert offset[order].tolist() == [0, *np.cumsum(lengths[order])[:-1]]
        assert lengths[order].sum() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 2


def test_two_pieces_replace_the_smallest():
    sequence, _ = best_two_fit(np.array([60, 30, 25, 15]), 100)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_ids_equal_the_tokenizer():
    own, plain = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    for text in ("Don't PANIC, it's naïve: 1234 ½ x_y", "Σίσυφος 日本語   é İ", "été\x00été", "<|endoftext|> a", "one<|endoftext|>two <|startoftext|>", "a <|b|> c", "<b>'ll</b>", " "):
        assert own(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert own(None) == own("") == b""


def test_pieces_rebuild_the_documents(odd_docs, no_docs):
    own = WordTokenizer(PATH)
    got = pack_documents(odd_docs, PATH, 512).collect()
    for doc_id, text, copies in [(1, "one two three four five six", 2), (2, None, 1), (None, "some text without an id", 1),
                                 (5, odd_docs.where("doc_id = 5").first()["text"], 1)]:
        ids = own(text) + bytes(4)
        pieces = sorted((g["piece"], g["start"], g["length"], g["ids_crc32"]) for g in got if g["doc_id"] == doc_id)
        assert pieces == sorted((i, 512 * i, len(ids[j:j + 2048]) // 4, zlib.crc32(ids[j:j + 2048]))
                                for i, j in enumerate(range(0, len(ids), 2048)) for _ in range(copies))
    assert pack_documents(no_docs, PATH).count() == 0
