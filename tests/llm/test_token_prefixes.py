"""Prefix token counts against encoding every prefix with the tokenizer library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatekit.llm import token_prefixes

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "b", "the", "ing", "'", "r", "'re", "'LL", "!", "!!", "?", "..", "1", "23", " ", "  ", "\n", "é", "ß", "İ", "Σ", "日本", "한",
         "😀", " ", "\x1c", "<|endoftext|>", "<|", "|>", "<|startoftext|>", "ﬁ", "̈", "ABC", "ooo", "xyz", "--", "_"]


def _count(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_counts_as_if_encoded_alone():
    counter, library, rng = token_prefixes.PrefixCounter(PATH), Tokenizer.from_file(PATH), random.Random(4)
    for _ in range(1500):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        read, counts = counter.read(text)
        assert counts.tolist() == [_count(library, read[:i]) for i in range(1, len(read) + 1)], text
        assert _count(library, text) == (counts[-1] if len(counts) else 0), text


def test_new_letters_try_only_tokens_that_end_there():
    counter, library = token_prefixes.PrefixCounter(PATH), Tokenizer.from_file(PATH)
    tried = []

    class Watched(dict):
        def get(self, key, default=None):
            tried.append(key)
            return super().get(key, default)

    counter.tokens = Watched(counter.tokens)
    # Invented words, so that each has letters not seen before.
    text = "onedstou leoletrean thtionhaor pfheitver érétionat waseringwhhe %%%*** 'rendeden"
    assert counter.read(text)[1][-1] == _count(library, text)
    assert len(tried) <= 2 * len(text)


def test_letters_and_white_space_are_normalized_as_by_the_library():
    counter = token_prefixes.PrefixCounter(PATH)
    for code in range(0x3000):
        for text in (chr(code), f"{chr(code)} Ab", f"A{chr(code)}{chr(code)}B ", f" \n{chr(code)}"):
            assert counter.normalized(text) == counter.tokenizer.normalizer.normalize_str(text), (code, text)


def test_documents_keep_their_columns_and_can_be_cut(spark):
    library = Tokenizer.from_file(PATH)
    texts = [None, "", "Hello  world, it's me", "Hello  world, it's me", "x" * 50_000, "wor ld " * 40_000]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "doc_id int, text string, `a b` string, token_counts int")
    rows = (token_prefixes.add_token_counts(docs, PATH)
            .select("*", token_prefixes.token_count().alias("n"), token_prefixes.cut_to(3).alias("cut")).orderBy("doc_id").collect())
    assert [(r.text, r["a b"]) for r in rows] == [(t, "kept") for t in texts]
    assert [r.n for r in rows] == [_count(library, t or "") for t in texts]
    assert rows[2].cut == "hello world, " and all(_count(library, r.cut) <= 3 for r in rows)
    assert token_prefixes.add_token_counts(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_counts_equal_the_library(spark, data_root, folder):
    library = Tokenizer.from_file(PATH)
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    counted = token_prefixes.document_token_counts(spark, f"{data_root}/{folder}")
    joined = counted.join(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id").collect()
    for r in joined:
        n = _count(library, r.text)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(r.text.encode()), n, n > 2048)
