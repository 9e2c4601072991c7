"""Byte-pair coding against the tokenizers library."""

import numpy as np

from kiln.llm import byte_pairs
from kiln.llm.tokenizers import load_tokenizer

NAME = "word_bpe_49k.json"


def check(texts):
    tokenizer = load_tokenizer(NAME)
    coder = byte_pairs.pair_coder(NAME)
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        assert coder.decode(ids) == tokenizer.decode(want, skip_special_tokens=False)


def test_random_texts():
    random = np.random.default_rng(6)
    letters = list("aabeehinorst  .,'!\n\tIİΣσßÄ1290<|>日本語🙂́̇ \x85\x1c \U00030000")
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "it's", "don't've ", "the ", "straße"]
    texts = ["".join(random.choice(letters + parts, random.integers(1, 40))) for _ in range(5000)]
    check([*texts, "", " ", "\n", "a", "<|endoftext|>" * 3, "ΟΔΟΣ ΟΔΟΣ. Σ"])


def test_long_words():
    random = np.random.default_rng(7)
    check(["a" * 99_999, "".join(random.choice(list("etaoin"), 100_000)), "=" * 5000, "字" * 5000])


def test_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "The cat", 0), (3, "The cat", 0), (None, "x <|endoftext|>", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    got = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert sorted((str(r.doc_id), len(r.ids) // 4, r.text) for r in got) == [
        ("1", 0, ""), ("2", 0, ""), ("3", 2, "the</w> cat</w>"), ("3", 2, "the</w> cat</w>"), ("None", 2, "x</w> <|endoftext|>")]
    assert byte_pairs.encode(docs.limit(0)).count() == 0
