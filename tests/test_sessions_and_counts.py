"""Sessions, headcounts, undone loads and late events against plain recounts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sluice.plans import events


def test_sessions_equal_a_plain_run(spark):
    rng, start = random.Random(5), dt.datetime(2025, 3, 1, 22, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([7, 7, 7, 1, 2]), start + dt.timedelta(minutes=rng.randrange(0, 4000, 5)), rng.choice([None, 1.0, 2.5])) for _ in range(300)]
    rows += [(9, start, None), (9, start + dt.timedelta(minutes=30), None), (9, start + dt.timedelta(minutes=60, microseconds=1), None)]
    expected, last = [], {}
    for user, at, amount in sorted(rows, key=lambda r: r[:2]):
        if user not in last or at - last[user][2] > dt.timedelta(minutes=30):
            last[user] = [user, at, at, 0, None]
            expected.append(last[user])
        found = last[user]
        found[2], found[3] = at, found[3] + 1
        if amount is not None:
            found[4] = (found[4] or 0) + amount
    made = events.sessions(spark.createDataFrame(rows, "user_id long, event_time timestamp, amount double"), dt.timedelta(minutes=30))
    seconds = made.select("user_id", F.unix_micros("session_start"), F.unix_micros("session_end"), "n_events", "total_amount").collect()
    micros = lambda t: round(t.timestamp() * 1_000_000)
    assert sorted(map(tuple, seconds), key=str) == sorted(((u, micros(a), micros(b), n, total) for u, a, b, n, total in expected), key=str)


def test_an_undone_load_comes_back(spark, small):
    steps = {}
    for r in events.events_load_rollback(spark, small).collect():
        steps.setdefault(r["step"], {})[r["load_no"]] = (r["n_files"], r["n_rows"])
    *_, before, undone, after = (steps[k] for k in sorted(steps))
    assert undone == {k: v for k, v in before.items() if k != 1}
    assert after == {**undone, max(before) + 1: before[1]}


def test_late_events_add_up(spark, small):
    rows = events.load_temporal_formats(spark, small).count()
    week, never = (events.events_late_by_wave(spark, small, dt.timedelta(days=d)).collect() for d in (7, 4000))
    assert sum(r["n_events"] for r in week) == rows and sum(r["n_late"] for r in week) > 0 == sum(r["n_late"] for r in never)
