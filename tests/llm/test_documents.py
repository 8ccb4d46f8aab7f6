"""Operators on documents against brute-force versions, on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.decontaminate import benchmark_matches, covered_words, drop_contaminated
from starmart.llm.graph import connected_components
from starmart.llm.mixing import fill_targets, mix_sources, plan_mix
from starmart.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints, simhash
from starmart.llm.toxicity import drop_toxic, learn_examples, term_counts, toxicity

DOCS = "doc_id bigint, text string, source string, score double, size string"


def _docs(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, s, 0.5, "x") for i, t, s in rows], DOCS)


def _odd(spark):
    long = "lorem ipsum " * 50_000
    return _docs(spark, [(1, None, None), (2, "", "a"), (3, " \t", "a"), (4, long, None), (4, long, None), (None, "one two", "b")])


def test_components_follow_long_chains_and_hubs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    rng.shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_all_near_fingerprints_are_found(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert set(map(tuple, near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp bigint"), max_bits).collect())) == want


def test_lookups_of_fingerprints_are_not_broadcast(spark, capsys):
    near_fingerprints(spark.range(100).toDF("fp")).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_near_duplicates_with_odd_rows(spark):
    got = near_duplicates(_odd(spark)).collect()
    assert len(got) == 6
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, None: None}
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(_odd(spark)).collect()) == [0, 1, 4]
    assert near_duplicates(_odd(spark).limit(0)).count() == 0
    shared = _docs(spark, [(i, t, "a") for i, t in [(None, "one two six"), (None, "ten is far off"), (7, "red sky at night"), (7, "my own dog")]])
    assert drop_near_duplicates(shared.union(shared)).count() == 4
    assert simhash("A b") == simhash("a  B") != 0


def _reference_matches(docs, items, window):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text in docs:
        words, hit, found = cut(text), set(), set()
        for item, other in items:
            other = cut(other)
            for at in range(max(1, len(other) - window + 1)) if other else ():
                part = other[at : at + window]
                for k in range(len(words) - len(part) + 1):
                    if words[k : k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        found.add(item)
        out[i] = (len(words), len(hit), found)
    return out


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    from starmart.llm import decontaminate

    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "é"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)] + [(60, None), (61, ""), (62, "?!")]
    items = [(i, text(rng.randint(3, 9))) for i in range(12)] + [(12, None), (13, ""), (14, items_text := text(6)), (15, items_text)]
    want = _reference_matches(docs, items, 5)
    frame, bench = _docs(spark, [(i, t, None) for i, t in docs]), spark.createDataFrame(items, "item_id int, text string")
    for chars in (10**6, 20):  # in one block and in several
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        rows = benchmark_matches(frame, bench, window=5).withColumn("hit", covered_words("matches")).collect()
        assert {r["doc_id"]: (r["n_words"], r["hit"], {m["item"] for m in r["matches"]}) for r in rows} == want
        clean = {r["doc_id"] for r in drop_contaminated(frame, bench, window=5).collect()}
        assert clean == {i for i, (_, hit, _) in want.items() if not hit}
    assert drop_contaminated(_odd(spark), bench.limit(0)).count() == 6
    assert benchmark_matches(frame.limit(0), bench).count() == 0


def _fill(sizes, weights, total, most):
    """Water-filling by repetition."""
    target, open_, rest = {}, set(sizes), total
    while open_:
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("share", [0.3, 1.5, 1.9, 3.0])
def test_targets_match_repeated_filling(spark, share):
    rng = random.Random(int(share * 10))
    sizes = {f"s{i}": rng.choice([0, 5, 100, 1000]) for i in range(9)}
    weights = {s: rng.choice([1, 2, 3]) for s in sizes}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size bigint, weight int")
    got = {r["source"]: r["target"] for r in fill_targets(rows, F.lit(share * sum(sizes.values()))).collect()}
    want = _fill(sizes, weights, share * sum(sizes.values()), 2)
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = _docs(spark, rows)
    plan = {r["source"]: r for r in plan_mix(docs, (3, 1, 2), share=1.5).collect()}
    mixed = sorted(r["doc_id"] for r in mix_sources(docs, (3, 1, 2), share=1.5).collect())
    assert mixed == sorted(r["doc_id"] for r in mix_sources(docs.repartition(7), (3, 1, 2), share=1.5).collect())
    assert max(np.bincount(mixed)) <= 2
    sizes, sources = {i: len(t.split()) for i, t, _ in rows}, {i: s for i, _, s in rows}
    for source, r in plan.items():
        assert abs(sum(sizes[i] for i in mixed if sources[i] == source) - r["target"]) <= 1
    assert mix_sources(_odd(spark), (1,), share=1.0).columns == docs.columns
    assert mix_sources(docs.limit(0), (1,), share=1.0).count() == 0


def _insults(n):
    """Made-up texts, every fifth of which holds one of two made-up insults."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    return [(i, " ".join([word() for _ in range(30)] + ([rng.choice(["zorgface", "quxbrain"])] if i % 5 == 0 else []))) for i in range(n)]


def test_toxicity_on_held_out_documents(spark):
    rows = _insults(600)
    docs = _docs(spark, [(i, t, None) for i, t in rows])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows if i < 400] + [(1, None), (9999, 1)], "doc_id bigint, toxic int")
    kept = {r["doc_id"] for r in drop_toxic(docs, labels).collect()}
    assert kept == {i for i, _ in rows if i % 5}
    index = learn_examples(docs, labels)
    scores = [r[0] for r in _odd(spark).select(toxicity(index)["score"]).collect()]
    assert len(scores) == 6 and all(0 <= s < 0.5 for s in scores)
    assert drop_toxic(docs, labels.limit(0)).count() == 600


def test_nearest_examples_are_exact(spark):
    from starmart.llm.toxicity import ExampleIndex

    rng = random.Random(6)
    terms = {f"t{i}": rng.uniform(1, 5) for i in range(40)}
    some = lambda: {t: rng.randint(1, 3) for t in rng.sample(sorted(terms), rng.randint(1, 5))}
    index = ExampleIndex(terms, [(i, i % 2, some()) for i in range(1000)])
    dense = np.zeros((len(index.ids), len(terms)))
    for t, (at, weight, *_) in enumerate(index.postings):
        dense[at, t] = weight
    for _ in range(50):
        ids, weights = index._vector(some())
        cosines = dense[:, ids] @ weights
        best, found = index.nearest(ids, weights, 10)
        assert np.allclose(found, np.sort(cosines)[::-1][: len(found)]) and np.allclose(cosines[best], found)
    assert term_counts("Worthy worthy, on")["wort-"] == 2
