"""Rare pairs of vectors beside a large group."""

import numpy as np

from starmart.llm.embeddings import near_duplicate_vectors


def test_lone_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    lone = unit(rng.standard_normal((1200, 64)))
    aside = rng.standard_normal((200, 64))
    aside = unit(aside - (aside * lone[:200]).sum(1, keepdims=True) * lone[:200])
    pairs = 0.905 * lone[:200] + np.sqrt(1 - 0.905**2) * aside
    group = unit(unit(rng.standard_normal(64)) + 0.01 * rng.standard_normal((300, 64)))
    rows = list(enumerate(np.vstack([lone, pairs, group]).tolist()))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(table, shard=10).collect()}
    assert sum(found[i] > 0 for i in range(200)) >= 190
