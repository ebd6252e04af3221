"""Token ids and texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from cinelytics.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "e", "the", "ing", " ", "  ", "\n", "\t", "1", "23", "'s", "'", "é", "日本", "😀", "\x1c", "\x85", " ", "࢏", "\U0001e5f0",
          "<|endoftext|>", "<|", "=", "---", "\x00", "ſ"]


def test_tables_match_the_library(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|>" * 3, "a" * 50_000, "=-" * 9000, "word " * 60_000]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(1, 30))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoin"[:k], k=9000)) for k in (1, 2, 3, 6)]
    rows = [*enumerate(texts), (3, texts[3])]  # one row comes twice
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS tokens").repartition(4)
    library = Library.from_file(FILE)
    found = bpe.decode_tokens(bpe.encode_texts(docs, FILE), FILE).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_tokens_leave_early_and_final():
    with open(FILE, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(file.read())
    rng = random.Random(5)
    for letters in (b"a", b"ab", b"etaoin", b"etaoinshrdlucmfw"):
        word = bytes(rng.choices(letters, k=5000))
        read = 0

        def pieces():
            nonlocal read
            for a in range(0, len(word), 50):
                read = a + 50
                yield word[a:a + 50]

        tokens, written = [], 0
        for token in tokenizer.stream(pieces()):
            assert read - written <= tokenizer.lookahead + 50 + 128  # what is kept stays bounded
            tokens.append(token)
            written += len(tokenizer.pieces[token])
        assert tokens == tokenizer.merge(word)


def test_any_ids_decode_as_in_the_library():
    library, rng = Library.from_file(FILE), random.Random(8)
    with open(FILE, encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(file.read())
    for _ in range(200):
        ids = [rng.randrange(50_257) for _ in range(40)]
        assert "".join(tokenizer.decode(np.array(ids, "<u4").tobytes())) == library.decode(ids, skip_special_tokens=False)


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError):
        signs = {s: i for i, s in enumerate(bpe.byte_signs())} | {"ab": 256, "abc": 257}
        bpe.Tokenizer(__import__("json").dumps({
            "normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}, "added_tokens": [],
            "model": {"ignore_merges": False, "vocab": signs, "merges": ["ab c", "a b"]}}))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_tokens(bpe.encode_texts(docs, FILE), FILE).collect() == []
