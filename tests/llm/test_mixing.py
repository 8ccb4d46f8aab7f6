"""Mixing with documents of very different lengths."""

import pytest

from starmart.llm.mixing import mix_sources

DOCS = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("seed", range(3))
def test_one_long_document_does_not_end_the_choice(spark, seed):
    docs = spark.createDataFrame([(i, "w " * (20_000 if i % 100 == 7 else 50), "a") for i in range(400)], DOCS)
    words = 4 * 20_000 + 396 * 50
    taken = [len(r["text"].split()) for r in mix_sources(docs, (1,), share=0.15, seed=seed).collect()]
    assert abs(sum(taken) - 0.15 * words) <= 50
