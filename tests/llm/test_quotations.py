"""Answers to messages whose words others wrote before."""

import random
import re
from collections import Counter, defaultdict

from starmart.llm.quotations import build_conversations, link_quotations


def test_answers_go_to_the_message_quoted_and_not_to_the_first_of_its_words(spark):
    # Made-up mails of two conversations that share short replies.
    mails = [
        (1, 1, "Lunch today?"),
        (2, 2, "> Lunch today?\nYes."),
        (3, 3, "Is the report done?"),
        (4, 4, "> Is the report done?\nYes."),
        (5, 5, ">> Is the report done?\n> Yes.\nThank you."),
        (6, 6, ">> Lunch today?\n> Yes.\nSee you there."),
        (7, 7, "> Thank you.\nWelcome."),
        (8, 8, "Yes."),
        (9, 9, "> Yes.\nWhat do you mean?"),
        (10, 10, ">>> Is the report done?\n>> Yes.\n> Thank you.\nAny time."),
    ]
    found = link_quotations(spark.createDataFrame(mails, "id int, sent int, text string"))
    assert {r["id"]: r["parent"] for r in found.collect()} == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 2, 7: 5, 8: None, 9: 8, 10: 5}


def test_parts_of_a_message_never_close_a_circle(spark):
    # Made-up mails: message 1 has a second part that answers its own answer.
    mails = [(1, 1, "Shall we meet?", "x"), (2, 2, "> Shall we meet?\nYes.", "x"), (1, 3, "> Yes.\nFine.", "x")]
    table = spark.createDataFrame(mails, "id int, sent int, text string, conversation string")
    found = sorted(tuple(r) for r in build_conversations(table).collect())
    assert found == [(1, 0, 1, None, 1, "Shall we meet?"), (1, 0, 1, None, 3, "Fine."), (1, 1, 2, 1, 2, "Yes.")]


def plain_parents(mails):
    """The parent of every id, by comparing each message with all earlier ones."""
    begun, written, asked = {}, defaultdict(set), defaultdict(Counter)
    for i, sent, _ in mails:
        begun[i] = min(begun.get(i, (float("inf"), i)), (-1 if sent is None else sent, i))
    for i, _, text in mails:
        levels = defaultdict(list)
        for line in (text or "").split("\n"):
            mark = re.match(r"(?:[ \t]*>)*", line)[0]
            if body := " ".join(line[len(mark) :].split()).lower():
                levels[mark.count(">")].append(body)
        said = [tuple(levels[n]) for n in range(max(levels, default=0) + 1)]
        if said[0]:
            written[i] |= {(tuple(said[:n]), -n) for n in range(1, len(said) + 1)} | {(x, len(x)) for x in said[0]}
        if len(said) > 1 and said[1]:
            asked[i][0, (tuple(said[1:]), 1 - len(said))] += 1
        asked[i].update((n, (x, len(x))) for n, level in enumerate(said) if n for x in level)
    parents = {}
    for i, place in begun.items():
        level, quoted = {}, Counter()
        for (n, passage), times in asked[i].items():
            if earlier := [begun[j] for j in written if begun[j] < place and passage in written[j]]:
                level[max(earlier)] = min(n, level.get(max(earlier), n))
                quoted[max(earlier)] += passage[1] * times
        parents[i] = max(((-level[o], quoted[o], o) for o in level), default=(0, 0, (0, None)))[2][1]
    return parents


def test_parents_match_a_plain_search(spark):
    # Made-up mails of few words, so that many say and quote the same; ids repeat and times tie.
    rng = random.Random(5)
    words = ["yes", "no", "Fine  then", "when?", "on monday", ""]
    mails = []
    for _ in range(400):
        lines = [rng.choice(words) for _ in range(rng.randint(1, 2))]
        if mails and rng.random() < 0.7:
            lines = [f"> {line}" for line in (rng.choice(mails)[2] or "").split("\n")] + lines
        mails.append((rng.randrange(350), rng.choice([None, *range(200)]), rng.choice([None] + ["\n".join(lines)] * 20)))
    mails.append((1000, 500, "> yes\n" + "long " * 50_000))
    found = link_quotations(spark.createDataFrame(mails, "id int, sent int, text string").repartition(7)).collect()
    assert len(found) == len(mails)
    want = plain_parents(mails)
    assert sum(p is not None for p in want.values()) > 100
    assert {(r["id"], r["parent"]) for r in found} == set(want.items())
