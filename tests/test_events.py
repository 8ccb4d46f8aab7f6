"""Visits and funnels of users' events against plain loops, on events made up for the tests."""

import os
import random
from datetime import datetime, timedelta

from starmart.plans.event_funnel import STEPS, event_funnel
from starmart.streaming.visit_stream import read_visits, run_visit_stream, update_visits

EVENTS = "event_id bigint, ts timestamp, user_id bigint, event_type string"


def _events(seed, n, users, hours):
    rng = random.Random(seed)
    start = datetime(2024, 3, 1)
    rows = [
        (rng.randrange(n // 2), start + timedelta(minutes=rng.randrange(hours * 6) * 10), rng.choice([None, *range(users)]), rng.choice([*STEPS, "error", None]))
        for _ in range(n)
    ]
    return rows + rows[:20] + [(n, None, 1, "view"), (n + 1, start, 99, "error")]


def _visits(rows):
    out = []
    for user in {r[2] for r in rows} - {None}:
        own = sorted((r[1], r[0]) for r in rows if r[2] == user and r[1])
        visits = []
        for ts, event in own:
            if not visits or ts - visits[-1][-1][0] >= timedelta(minutes=30):
                visits.append([])
            visits[-1].append((ts, event))
        out += [(user, v[0][0], v[-1][0], len({e for _, e in v})) for v in visits]
    return sorted(out)


def test_late_events_correct_visits_already_written(spark, scratch):
    rows = _events(1, 600, 5, 72)
    landing, folder, checkpoint = (os.path.join(scratch, n) for n in ("landing", "visits", "cp"))
    shuffled = random.Random(2).sample(rows, len(rows))
    for i in range(3):
        arrived = shuffled[i::3]
        spark.createDataFrame(arrived, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        run_visit_stream(spark.readStream.schema(EVENTS).parquet(landing), folder, checkpoint)
        so_far = [r for k in range(i + 1) for r in shuffled[k::3]]
        assert sorted(map(tuple, read_visits(spark, folder).collect())) == _visits(so_far)
    # A stop before a batch was recorded makes the stream repeat it.
    update_visits(spark.createDataFrame(shuffled[2::3], EVENTS), 2, folder)
    assert sorted(map(tuple, read_visits(spark, folder).collect())) == _visits(rows)


def _furthest(own, hours=24):
    best = (0, None)
    for start in {ts for ts, kind in own if kind == "view"}:
        at = start
        for step, kind in enumerate(STEPS, 1):
            later = [ts for ts, k in own if k == kind and (ts > at if step > 1 else ts == at) and ts - start <= timedelta(hours=hours)]
            if not later:
                break
            at = min(later)
            if step > best[0] or (step == best[0] and at < best[1]):
                best = (step, at)
    return best


def test_funnel_tries_every_first_view(spark):
    rows = _events(8, 800, 60, 200)
    got = {r[0]: (r[1], r[2]) for r in event_funnel(spark.createDataFrame(rows, EVENTS)).collect()}
    users = {r[2] for r in rows} - {None}
    assert got == {u: _furthest([(r[1], r[3]) for r in rows if r[2] == u and r[1]]) for u in users}
    assert {steps for steps, _ in got.values()} == {0, 1, 2, 3, 4}


def test_funnel_restarts_from_a_later_view(spark):
    day = datetime(2024, 3, 1)
    at = lambda *hm: day + timedelta(hours=hm[0], minutes=hm[1])
    rows = [(1, at(9, 0), 7, "view"), (2, at(10, 0), 7, "view"), (3, at(11, 0), 7, "click"), (4, at(33, 30), 7, "signup")]
    assert event_funnel(spark.createDataFrame(rows, EVENTS)).collect()[0][1:] == (3, at(33, 30))
