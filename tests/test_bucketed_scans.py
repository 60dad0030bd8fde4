"""Hour-bucketed visit and as-of logic against plain Python loops, on
made-up sessions that cross hour boundaries, share timestamps and have
NULL or zero durations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from simsight import schemas
from simsight.operators.usage import attribute_sessions, next_session_after, sessionize


def made_up_sessions(seed=3, customers=6, per_customer=60):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 3, 1, 22, 0, 0)
    for c in range(customers):
        t = base
        for i in range(per_customer):
            t = t + dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 45, 90, 200]), seconds=rnd.choice([0, 0, 7]))
            dur = rnd.choice([None, 0, 1, 30, 59, 120])
            rows.append((f"c{c}", f"s{c}-{i}", rnd.choice([None, 10, 1000]), dur, t))
    return rows


def brute_visits(rows, idle=dt.timedelta(minutes=30)):
    out = []
    by_c = {}
    for r in rows:
        by_c.setdefault(r[0], []).append(r)
    for c, items in by_c.items():
        items.sort(key=lambda r: (r[4], r[1]))
        cur = None
        for _, _, b, d, t in items:
            end = t + dt.timedelta(minutes=d or 0)
            if cur is None or t > cur["max_end"] + idle:
                if cur:
                    out.append(cur)
                cur = {"c": c, "start": t, "max_end": end, "n": 0, "bytes": 0}
            cur["max_end"] = max(cur["max_end"], end)
            cur["n"] += 1
            cur["bytes"] += b or 0
        out.append(cur)
    return sorted((v["c"], v["start"], v["max_end"], v["n"], v["bytes"]) for v in out)


def test_sessionize_matches_loop(spark):
    rows = made_up_sessions()
    df = spark.createDataFrame(rows, schemas.USAGE)
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == brute_visits(rows)


def test_asof_and_next_match_loops(spark):
    rows = made_up_sessions(seed=9, customers=4, per_customer=40)
    rnd = random.Random(1)
    events = []
    for r in rnd.sample(rows, 30):
        # events at exactly a session time, just before it, and ties with another model
        events.append((r[0], r[4], rnd.choice(["A", "B", None])))
        events.append((r[0], r[4] - dt.timedelta(seconds=1), "C"))
    ev = spark.createDataFrame(events, "customer_id string, activation_ts timestamp_ntz, device_model string")
    ev = ev.groupBy("customer_id", "activation_ts").agg(F.min("device_model").alias("device_model"))
    sessions = spark.createDataFrame(rows, schemas.USAGE)
    got = {r["session_id"]: (r["device_model"], r["attributed"]) for r in attribute_sessions(sessions, ev).collect()}
    best = {}
    for c, t, m in events:
        best.setdefault((c, t), []).append(m)
    for c, sid, _, _, t in rows:
        cands = [(et, ms) for (ec, et), ms in best.items() if ec == c and et <= t]
        if not cands:
            assert got[sid] == (None, False)
            continue
        et, ms = max(cands, key=lambda x: x[0])
        named = sorted(m for m in ms if m is not None)
        assert got[sid] == (named[0] if named else None, True)

    points = spark.createDataFrame([(e[0], e[1], f"p{i}") for i, e in enumerate(events)],
                                   "customer_id string, point_ts timestamp_ntz, tag string")
    found = {r["tag"]: r["next_session_ts"] for r in next_session_after(points, sessions).collect()}
    for i, (c, t, _) in enumerate(events):
        later = [r[4] for r in rows if r[0] == c and r[4] >= t]
        assert found[f"p{i}"] == (min(later) if later else None)
