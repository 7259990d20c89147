"""Byte-pair encoding against the tokenizers library, and decoding back to text."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoded_texts_equal_the_library(docs, nothing, path):
    library = Tokenizer.from_file(path)
    found = byte_pairs.decoded_texts(byte_pairs.encoded_texts(docs, path), path)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = found.collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.decoded_texts(byte_pairs.encoded_texts(nothing, path), path).count() == 0


@pytest.mark.parametrize("text", [
    "It's <|endoftext|>we'LL <|startoftext|>", "é Ångström İstanbul ΣΣ", "\x1c   a\u0085b \x00", "12 3½ ٣",
    "a<|endoftext|><|endoftext|>b", "\U0001f469‍\U0001f469‍\U0001f467 #!?...", "�  漢字かな",
])
def test_odd_characters(text, path):
    ids = np.concatenate([np.zeros(0, np.int32), *byte_pairs.Transducer(path).encode(text)])
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_long_words_keep_a_window_only(path):
    machine, library = byte_pairs.Transducer(path), Tokenizer.from_file(path)
    pick = random.Random(5)
    held = []
    merged = byte_pairs.merged
    for letters in ("a", "ab", "aehinorst", "xyz", "0"):
        word = "".join(pick.choices(letters, k=5000))
        assert np.concatenate(list(machine.encode(word))).tolist() == library.encode(word, add_special_tokens=False).ids
    byte_pairs.merged = lambda symbols, ranks: held.append(len(symbols)) or merged(symbols, ranks)
    try:
        assert sum(1 for _ in machine.stream("ab" * 20_000)) > 0
    finally:
        byte_pairs.merged = merged
    assert max(held) <= machine.window + 1


def test_lookahead_suffices_for_every_continuation():
    """Boundaries further from the end than the lookahead stay, whatever follows."""
    pick = random.Random(11)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 9:
            pair = pick.choice(tokens), pick.choice(tokens)
            if pair not in merges and len("".join(pair)) <= 5:
                merges.append(pair)
                tokens.append("".join(pair))
        ranks = {pair: i for i, pair in enumerate(merges)}
        reach = byte_pairs.sufficient_lookahead(merges)
        cuts = lambda word: set(np.cumsum([len(t) for t in byte_pairs.merged(list(word), ranks)]).tolist())
        for _ in range(20):
            word = "".join(pick.choices("abc", k=reach + 6))
            stable = {c for c in cuts(word) if c <= len(word) - reach}
            for more in map("".join, product("abc", repeat=3)):
                assert {c for c in cuts(word + more) if c <= len(word) - reach} == stable


def test_readable_text_and_split_characters(spark, path):
    texts = ["héllo wörld", "漢字 \U0001f469", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = byte_pairs.decoded_texts(byte_pairs.encoded_texts(docs, path), path, readable=True)
    assert {r["doc_id"]: r["decoded"].rstrip() for r in found.collect()} == {i: t or "" for i, t in enumerate(texts)}
    # a character whose bytes stand in two tokens comes out once, with the second
    assert list(byte_pairs.decode(np.array([0, 1]), {0: b"a\xc3", 1: b"\xa9b"})) == ["aéb", ""]
    assert "".join(byte_pairs.decode(np.array([0]), {0: b"a\xc3"})) == "a�"
