"""Embeddings, addresses, quotations and crawl records, on small rows made up for the tests."""

from datetime import datetime

import numpy as np

from starmart.llm.embeddings import near_duplicate_vectors
from starmart.llm.quotations import build_conversations
from starmart.llm.revisits import RENEWED_HEADERS, canonical_url, resolve_revisits
from starmart.llm.url_rules import judge_urls


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = np.repeat(base[:1], 80, 0) + rng.normal(size=(80, 16)) * 0.15
    x = np.vstack([base, near, base[5:9], base[5:6] * 2])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (1004, [], 0), (1005, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, copies int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table, shard=60).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, *_ in odd)
    true, found = linked.sum(1) - 1, np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_addresses_are_judged(spark):
    urls = ["http://a.Example.NET/en/1"] * 40 + ["http://b.net/de/1"] * 40 + ["http://b.org/de/?q#x", "http://org/fr/", "x://net?/en/", "none", None, "", "a://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "'x' as host", "1 as rule")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[40] == ("b.net", "/de/1", "net/", "block")
    assert got[80] == ("b.org", "/de/", None, "block")  # mined: whatever lies under /de/ was blocked
    assert got[81][2:] == ("org/fr/", "allow")
    assert got[82][:3] == ("net", "", None)
    assert [got[i] for i in range(83, 87)] == [("", "", None, "allow")] * 4
    assert judge_urls(pages.limit(0)).count() == 0


def test_rules_use_every_token_of_long_addresses(spark):
    deep = "/".join(f"s{i}" for i in range(40))
    urls = [f"http://example.net/en/{deep}/{i}" for i in range(20)] + [f"http://c{i}.net/{deep}/spam" for i in range(40)]
    urls += ["http://d.io/spam", f"http://d.io/{deep}", "http://d.io/en"]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [got[i] for i in (0, 20, 60, 61, 62)] == ["allow", "block", "block", "block", "allow"]


def test_shared_parameters_do_not_hide_a_rule_of_two_tokens(spark):
    rng = np.random.default_rng(7)
    shared = [[f"p{i}=1" for i in np.flatnonzero(rng.random(30) < 0.9)] for _ in range(2000)]
    urls = []
    for query in shared:
        a, b = rng.random(2) < 0.5
        host = "c.net" if a and b else "example.net"
        urls.append(f"http://{host}/en/{'a/' if a else ''}{'b/' if b else ''}?{'&'.join(query)}".replace("c.net/en", "c.net"))
    # Only addresses with both /a/ and /b/ were blocked; either alone says little about an unknown host.
    urls += ["http://other.io/a/b/", "http://other.io/a/", "http://other.io/b/"]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [got[i] for i in (2000, 2001, 2002)] == ["block", "allow", "allow"]


def test_conversations_in_reply_order(spark):
    mails = [
        (1, 1, "Shall we meet?\nOn Monday."),
        (2, 2, "> shall we  meet?\nYes.\n> On Monday.\nNo, Tuesday."),
        (3, 3, "> > Shall we meet?\n> Yes.\n> No, Tuesday.\n\nFine."),
        (4, 4, ">> Yes.\n> a lost message\nLate answer"),
        (5, None, None), (6, 5, ""), (7, 6, "> quoted from nowhere"),
    ]
    got = [tuple(r) for r in build_conversations(spark.createDataFrame(mails, "id int, sent int, text string")).collect()]
    by = {r[2]: r for r in got}
    assert [(r[0], r[1], r[2]) for r in got if r[0] == 1] == [(1, 0, 1), (1, 1, 2), (1, 2, 3), (1, 2, 4)]
    assert by[2][5] == "Yes.\nNo, Tuesday." and by[3][3] == 2 and by[4][3] == 2
    assert [by[i][0] for i in (5, 6, 7)] == [5, 6, 7]
    assert build_conversations(spark.createDataFrame([], "id int, sent int, text string")).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime(2024, 1, d, h)
    rows = [
        (1, "http://www.A.com/x/", day(1), 200, "v1", None, {"etag": "v1", "server": "s"}),
        (2, "https://a.com/x#top", day(3), 304, "v1", None, {"date": "today", "server": "other"}),
        (3, "https://a.com/x", day(3, 5), 200, "v2", "monday", {"etag": "v2"}),
        (4, "https://a.com/x?utm_source=q", day(3, 6), 304, None, "monday", None),
        (5, "https://a.com/x", day(9), 304, "v1", None, {}),
        (6, "https://b.com/", day(9), 304, None, None, {}),
        (7, None, day(9), 304, None, None, {}), (8, "https://a.com/x", None, 304, None, None, {}), (9, "https://a.com/x", day(8), 404, None, None, {}),
    ]
    schema = "record_id int, url string, fetched_at timestamp, status int, etag string, last_modified string, headers map<string,string>"
    records = spark.createDataFrame(rows, schema)
    got = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {i: (r["response_id"], r["outcome"]) for i, r in got.items()} == {
        2: (1, "resolved"), 4: (3, "resolved"), 5: (None, "changed"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing"),
    }
    assert got[2]["headers"] == {"etag": "v1", "server": "s", "date": "today"} and got[4]["headers"] == {"etag": "v2"}
    assert records.select(canonical_url("url")).first()[0] == "a.com/x"
    assert resolve_revisits(records.limit(0)).count() == 0


def test_revisits_match_a_plain_search(spark):
    # Records made up for the test: few ids, times and tags, so that all of them repeat and tie.
    rng = np.random.default_rng(5)
    pick = lambda *values: values[rng.integers(len(values))]
    long = "http://c.org/" + "x" * 50_000
    rows = [
        (
            int(rng.integers(60)), pick("http://a.com/", "http://a.com/", "http://b.com/q", long, None), pick(None, *[datetime(2024, 1, d, h) for d in (1, 2, 3) for h in (0, 5)]),
            pick(200, 304, 304), pick("v1", "v1", "v2", None), pick("monday", None), pick(None, {}, {"date": str(rng.integers(9)), "server": str(rng.integers(9))}), "clash", 7,
        )
        for _ in range(400)
    ]
    rows += [(1000 + i, "http://a.com/", datetime(2024, 1, 4), 304, None, None, {"etag": "new"}, "clash", 7) for i in range(200)]
    rows += rows[:20]
    schema = "record_id int, url string, fetched_at timestamp, status int, etag string, last_modified string, headers map<string,string>, canonical string, digest int"

    def greatness(r):
        entries = None if r[6] is None else sorted(r[6].items())
        return r[2], r[0], (r[4] is not None, r[4] or ""), (r[5] is not None, r[5] or ""), entries

    want = []
    for r in rows:
        if r[3] != 304:
            continue
        earlier = [o for o in rows if o[3] == 200 and None not in (r[1], r[2], o[2]) and o[1] == r[1] and (o[2], o[0]) < (r[2], r[0])]
        top = max((greatness(o)[:4] for o in earlier), default=None)
        if top is None:
            want.append((r[0], r[2], None, "missing", [None]))
            continue
        best = [o for o in earlier if greatness(o)[:4] == top]
        mine, stored = (r[4], best[0][4]) if r[4] and best[0][4] else (r[5], best[0][5])
        if mine and stored and mine != stored:
            want.append((r[0], r[2], None, "changed", [None]))
        else:
            renewed = {k: v for k, v in (r[6] or {}).items() if k in RENEWED_HEADERS}
            want.append((r[0], r[2], best[0][0], "resolved", [(o[6] or {}) | renewed for o in best]))
    got = [(r["record_id"], r["fetched_at"], r["response_id"], r["outcome"], r["headers"]) for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()]
    assert len(got) == len(want)
    for row in got:
        # Responses equal in all but their headers are equally good.
        match = next(i for i, w in enumerate(want) if w[:4] == row[:4] and row[4] in w[4])
        want.pop(match)
