"""Token counts against the tokenizer itself, prefix by prefix. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.token_counts import PrefixCounts, count_tokens, fitting, tokens_before

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", " The", " unbelievable", "ing", "'re", "'ve", "'ll", "'s", "'", "''", " 's", "!!", " ==", "====", "  ", "   ", " ", "\n", "\n\n", "\t",
         "1", " 2024", "12,5", "é", " über", "日本", "語", "🙂", "👩‍💻", "՘", "꟎", "\x00", "\x1c", "\xa0", "<|endoftext|>", "<|endo", "|>", "a" * 40,
         " " * 30, "-" * 70, "aaab", "http://www."]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_every_prefix(encoded):
    pick, prefixes = random.Random(3), PrefixCounts(FILE)
    for _ in range(400):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randrange(12)))
        assert prefixes.of(text).tolist() == [encoded(text[:i]) for i in range(1, len(text) + 1)], text


def test_rows(spark, encoded):
    pick = random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(n)) for n in (3, 50, 400, 20_000)] + ["x" * 30_000, "", "", None, None]
    docs = spark.createDataFrame([(i // 2, t, 1, "a") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, steps string")
    found = count_tokens(docs, FILE, budget=100, steps=True).coalesce(1)
    found = found.select("*", tokens_before("steps", F.lit(20)).alias("before"), fitting("steps", F.lit(7)).alias("short"))
    by_size = sorted(found.collect(), key=lambda r: (r.n_bytes, r.doc_id))
    expected = sorted(((i // 2, t or "") for i, t in enumerate(texts)), key=lambda r: (len(r[1].encode()), r[0]))
    for row, (doc_id, text) in zip(by_size, expected, strict=True):
        assert (row.doc_id, row.n_bytes, row.n_tokens) == (doc_id, len(text.encode()), encoded(text))
        assert row.before == encoded(text[:20])
        for end, budget in ((row.n_fitting, 100), (row.short, 7)):
            assert encoded(text[:end]) <= budget
            assert all(encoded(text[:i]) > budget for i in range(end + 1, min(end + 40, len(text) + 1)))


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounts(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
