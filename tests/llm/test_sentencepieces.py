"""Encoding and decoding against the library itself, on texts with odd white space and characters."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import sentencepieces


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_those_of_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    plain, rng = SentencePieceProcessor(model_file=model_file), random.Random(1)
    parts = ["river", "The", " ", " ", " ", "   ", "\n", "\t", "▁", "▁▁", "é", "漢字", "😀", "\0", "1234", "<s>", "</s>", "<0x0A>", "don't", "x" * 50, " ", "\r\n", "é"]
    texts = [None, "", " ", "  ", "a", " a", "a ", "▁", "a" * 100_000, "two  spaces", *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, ids string")
    encoded = table.select("id", sentencepieces.encode(spark, F.col("text"), model_file, characters=2000).alias("found"))
    rows = encoded.select("id", "found", sentencepieces.decode(spark, F.col("found"), model_file).alias("back")).collect()
    for r in rows:
        ids = plain.encode(texts[r.id] or "", add_eos=True)
        assert r.found == ids and r.back == plain.decode(ids)
    assert table.limit(0).select(sentencepieces.encode(spark, F.col("text"), model_file)).count() == 0


def test_each_distinct_word_is_segmented_once(model_file):
    with open(model_file, "rb") as file:
        table = sentencepieces.WordTable(file.read(), remember=3)
    seen = []
    segment = table._segment
    table._segment = lambda texts: seen.extend(texts) or segment(texts)
    texts = ["one two one", "two three", ""]
    first = [x.tolist() for x in table.encode(texts)]
    assert sorted(seen) == ["one", "three", "two"] and [x.tolist() for x in table.encode(texts)] == first and len(seen) == 3
    table.encode(["a b"])
    assert [x.tolist() for x in table.encode(texts)] == first and first[1] == [3, 2, 0]  # started afresh


def test_ids_that_no_text_has(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    rows = spark.createDataFrame([(0, None), (1, []), (2, [2]), (3, [0, 5]), (4, [300, 200, 5]), (5, [29871, 200])], "id long, ids array<int>")
    plain = SentencePieceProcessor(model_file=model_file)
    for r in rows.select("ids", sentencepieces.decode(spark, F.col("ids"), model_file).alias("t")).collect():
        assert r.t == (None if r.ids is None else plain.decode(r.ids) if r.ids else "")
