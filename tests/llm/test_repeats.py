"""Periodic runs and repeated passages against brute-force versions, on words made up for the tests."""

import random

import pytest

from starmart.llm.periodic_runs import LEAST, find_runs, periodic_runs, run_digests
from starmart.llm.repeated_passages import drop_repeated_passages


def _all_runs(words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and length >= max(LEAST, 2 * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_match_trying_every_period(letters):
    rng = random.Random(letters)
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 4)
            words += [b"%d" % rng.randrange(99)] * rng.randint(0, 1)
        assert [tuple(r) for r in find_runs(words).tolist()] == _all_runs(words)


def test_run_columns_of_odd_documents(spark):
    song = "la li lo " * 5 + "end"
    rows = [(1, song, 0), (2, None, 0), (3, "", 0), (3, " \t\n", 0), (None, "x " * 50_000, 0), (5, "a b c d e f", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli", "n_words")] == [1, 0, 15, 3, 5000, 16]
    assert [got[None][c] for c in ("start", "length", "period")] == [0, 50_000, 1]
    assert all(got[i]["n_runs"] == 0 and got[i]["length"] is None and got[i]["collapsed_sha256"] for i in (2, 3, 5))
    kept = docs.where("doc_id = 1").select(periodic_runs("text")["collapsed"]).first()[0]
    assert kept == "la li lo end"
    assert run_digests(docs.limit(0)).count() == 0


def _first_passages(docs, window):
    seen, out = set(), []
    for i, text in docs:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - window + 1):
            passage = tuple(words[at : at + window])
            if passage in seen:
                gone.update(range(at, at + window))
            seen.add(passage)
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return out


@pytest.mark.parametrize("window, chunk", [(4, 3_000), (10, 3_000), (10, 1_000_000)])
def test_later_passages_are_removed(spark, window, chunk):
    rng = random.Random(window)
    some = lambda n: " ".join(str(rng.randrange(30)) for _ in range(n))
    passages = [some(rng.randint(3, 40)) for _ in range(12)]
    docs = [(i, " ".join(rng.choice(passages) if rng.random() < 0.4 else some(rng.randint(0, 20)) for _ in range(6))) for i in range(-20, 130)]
    docs = [*docs, (500, None), (501, ""), (502, "  a\tb " * 300), (503, docs[3][1]), (504, docs[3][1])]
    rows = [(i, text, "x") for i, text in docs]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string")
    got = sorted(map(tuple, drop_repeated_passages(table, window=window, chunk=chunk).collect()))
    assert got == _first_passages(docs, window)


def test_rows_without_their_own_id_are_compared_too(spark):
    passage = " ".join(map(str, range(25)))
    table = spark.createDataFrame([(None, passage), (None, passage), (1, passage + " z"), (1, "y")], "doc_id bigint, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"], r["kept"]) for r in drop_repeated_passages(table).collect())
    assert got == [(0, 0, passage), (0, 25, ""), (1, 0, "y"), (1, 25, "z")]
    assert drop_repeated_passages(table.limit(0)).count() == 0
