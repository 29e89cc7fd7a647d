"""Long texts without white space take seconds, and columns may have any name."""

import time

import numpy as np
import pytest

from pitchlake.llm import bpe, near_copies, packing, pseudonyms
from pitchlake.llm.tables import drop_ids, tokenizer_path


@pytest.mark.parametrize("letters", ["0123456789abcdef", "acgt", "a", "a.", "1.", "a-", "é"])
def test_a_million_characters_without_white_space(letters):
    from tokenizers import Tokenizer

    text = "".join(np.random.default_rng(1).choice(list(letters), 1_000_000))
    path, start = tokenizer_path("word_bpe_49k.json"), time.monotonic()
    pseudonyms.Pseudonyms("test key").replace(text)
    ids = bpe.Vocabulary(path)
    word = text[:200_000] if letters in ("acgt", "a") else "acgt" * 30
    merged = ids.merge_exactly(ids.symbols(word))
    assert time.monotonic() - start < 60
    assert merged == Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids


def test_long_and_short_words_merge_alike():
    ids, draw = bpe.Vocabulary(tokenizer_path("word_bpe_49k.json")), np.random.default_rng(2)
    for size in range(1, 100):
        symbols = ids.symbols("".join(draw.choice(list("aaeinrst"), size)))
        assert ids._merge_long(list(symbols)) == ids.merge_exactly(list(symbols))


def test_dropping_rows_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "a b", 6, "y"), (None, "c", 7, "z")], "doc_id bigint, text string, dropped_id int, `a.b` string")
    assert {r.dropped_id for r in drop_ids(docs, spark.createDataFrame([(1,)], "doc_id bigint")).collect()} == {6, 7}
    kept = near_copies.drop_near_copies(spark, docs)
    assert kept.columns == docs.columns and {r.dropped_id for r in kept.collect()} == {5, 7}


def test_packed_rows_carry_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    texts = {1: "One two  three.", 2: None, 3: "word " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {}
    for row in packing.packed_training_rows(spark, docs, path).orderBy("doc_id", "piece").collect():
        got.setdefault(row.doc_id, []).extend(row.ids)
    library = Tokenizer.from_file(path)
    assert got == {n: [*library.encode(t or "", add_special_tokens=False).ids, 0] for n, t in texts.items()}
