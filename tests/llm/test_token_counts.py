"""Tokens of sections against the tokens' own spans."""

from __future__ import annotations

import os

import pytest

from tenderlens.llm.token_counts import VOCABULARY, Encoder, load_vocabulary, section_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_follow_the_rule(table, rule):
    encoding, _ = load_vocabulary(PATH)
    texts = ["one line", "two\nlines", "a\n\n\n  gap\n", "é日本\n\n語 \n \n x", "\n", None]
    got = section_tokens(table(list(enumerate(texts)), "doc_id long, text string"), PATH, rule).collect()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        lines = data.splitlines(keepends=True) or [b""]
        counts, at = [0] * len(lines), 0
        for token in encoding.encode_ordinary(text or ""):
            size = len(encoding.decode_single_token_bytes(token))
            counts[data[:at if rule == "first" else at + size - 1].count(b"\n")] += 1
            at += size
        rows = sorted((g["section"], g["n_bytes"], g["n_tokens"]) for g in got if g["doc_id"] == i)
        assert rows == [(n, len(line), counts[n]) for n, line in enumerate(lines)]


def test_odd_rows_and_unknown_rule(odd_docs, no_docs):
    assert section_tokens(odd_docs, PATH).count() == 10
    assert section_tokens(no_docs, PATH).count() == 0
    with pytest.raises(ValueError):
        section_tokens(odd_docs, PATH, "middle")


def test_long_runs_of_blanks_keep_the_ids():
    encode = Encoder(PATH)
    for text in ("a" + " " * 30_000 + "b", "a\n" + "\n \t" * 9_000 + "\nb", " " * 20_000, "x" + "　" * 11_000 + "1"):
        assert encode(text) == encode.words.encode_ordinary(text)
    assert sum(encode.lengths[encode("a" + " " * 2_000_000 + "b")]) == 2_000_002
