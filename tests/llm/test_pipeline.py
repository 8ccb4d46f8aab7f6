"""The whole corpus pipeline on small tables made up for the test, with NULL, empty, repeated and very long texts."""

import random

import corpus_pipeline


def test_every_stage_acts_and_no_clean_document_is_lost(spark, scratch):
    rng = random.Random(11)
    some = lambda n: " ".join("".join(rng.choice("abcdefghik") for _ in range(5)) for _ in range(n))
    texts = {i: some(60) for i in range(200)}
    for i in range(0, 200, 10):
        texts[i] += " zorgface" * 3
    item = some(15)
    texts |= {201: texts[1], 202: some(20) + " " + item, 203: None, 204: "", 205: some(30_000), 206: some(60), 207: texts[3] + " "}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(None, some(60), None, "web", None)] * 2
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, scratch)
        kept.append(sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in left.collect()))
    clean = {i for i in texts if i >= 200 or i % 10}
    assert set(kept[0]) == clean | {-1}
    assert set(kept[0]) - set(kept[1]) == {201, 204, 207} and kept[1].count(-1) == 1
    assert set(kept[1]) - set(kept[2]) == {202}
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in found} <= {None if i < 0 else i for i in kept[2]}
    starts = sorted((r["start"], r["n_tokens"]) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
