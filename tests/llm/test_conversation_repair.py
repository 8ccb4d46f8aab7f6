"""Conversation repair against trying all edits in order of cost. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

from starmart.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_messages

CHATS = "conv_id bigint, turn bigint, role string, text string, place int"


def _edits(messages):
    """The cheapest and first edits for (fault, role initial) pairs."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or len(edits) > 2 * len(messages) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + role))
        if i < len(messages):
            fault, own = messages[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + own))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, roles + role))


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(4)
    faults, roles = ["", "blank", "duplicate", "truncated"], " sua"
    for _ in range(400):
        codes = bytes(4 * rng.choice([0, 0, 0, 1, 2, 3]) + rng.randrange(4) for _ in range(rng.randint(0, 5)))
        assert cheapest_edits(codes) == _edits([(faults[c // 4], roles[c % 4]) for c in codes])[1]


def _plain_repair(rows):
    turns = {t for t, *_ in rows if t is not None}
    rows = [(t, *(" " if v is None else v for v in row)) for t, *row in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    messages, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        messages.append((fault, role, text))
    cost, edits = _edits([(f, r[:1] or " ") for f, r, _ in messages])
    left, out = iter(messages), []
    for edit in edits:
        fault, role, text = ("", "", "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if out and out[-1].startswith("u") else "user"
        if edit != "D":
            out.append(f"{role}:{text}")
    count = [sum(f == kind for f, *_ in messages) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *count, illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_figures_and_digests_match_a_plain_version(spark):
    rng = random.Random(8)
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""])
    text = lambda: rng.choice(["Hello.", "Yes!", "no", None, "", " ", " \n", "Why? ", "e.g. this", "Long. " * 2000])
    chats = {c: [(rng.choice([None, *range(6)]), role(), text()) for _ in range(rng.randint(1, 6))] for c in [None, *range(60)]}
    rows = [(c, *r, 0) for c, own in chats.items() for r in own]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, CHATS)
    every = spark.createDataFrame([(c,) for c in [*chats, 777, 777]], "conv_id bigint")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(messages, every).collect()}
    assert got == {**{c: _plain_repair(own) for c, own in chats.items()}, 777: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair_conversations(messages.limit(0)).count() == 0


def test_repaired_messages_alternate(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "assistant", "Hi.", 0), (1, 2, "assistant", "Hi.", 0), (1, 3, "user", "Bye.", 0)]
    got = repaired_messages(spark.createDataFrame(rows, CHATS)).orderBy("place").collect()
    assert "".join(r["role"][0] for r in got) in ("sua", "suaua", "ua")
    assert [r["place"] for r in got] == list(range(1, len(got) + 1))
