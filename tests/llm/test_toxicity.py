"""Toxicity where many or most of the labelled texts are toxic."""

import random

import pytest

from starmart.llm.toxicity import drop_toxic, learn_examples, toxicity

DOCS = "doc_id bigint, text string"


def _texts(n, toxic):
    """Made-up texts; those that ``toxic`` names hold one of two made-up insults."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    return [(i, " ".join([word() for _ in range(30)] + [rng.choice(["zorgface", "quxbrain"])] * toxic(i))) for i in range(n)]


@pytest.mark.parametrize("share", [4, 5, 6])
def test_toxic_texts_are_found_at_any_share_of_toxic_labels(spark, share):
    toxic = lambda i: i % 10 < share
    docs = spark.createDataFrame(_texts(600, toxic), DOCS)
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(400)], "doc_id bigint, toxic int")
    kept = {r["doc_id"] for r in drop_toxic(docs, labels).collect()}
    right = sum((i in kept) != toxic(i) for i in range(400, 600))
    assert right >= 190


def test_clean_texts_have_evidence_too(spark):
    docs = spark.createDataFrame(_texts(300, lambda i: i % 5 == 0), DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    found = docs.select(toxicity(learn_examples(docs, labels))["evidence"].alias("ids")).collect()
    assert all(r["ids"] for r in found)
