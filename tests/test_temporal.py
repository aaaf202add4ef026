"""As-of and previous-row lookups against brute force, with ties and bucket edges."""

import datetime as dt
import random

from quorum.operators.temporal import asof_latest, previous_row


def made_up_events(seed=5, n=60):
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    return [(i, rng.choice(["house", "senate"]), base + dt.timedelta(minutes=rng.choice([0, 30, 59, 60, 61, 600, 3000])
                                                                        + rng.randrange(0, 5000)))
            for i in range(n)]


def test_asof_latest_matches_brute_force(spark):
    snaps = made_up_events(1, 40)
    probes = made_up_events(2, 50)
    probes += [(1000 + i, c, t) for i, c, t in snaps[:5]]  # probes at exactly a snapshot time
    snaps += [(500 + i, c, t) for i, c, t in snaps[:3]]  # snapshots sharing a timestamp
    s = spark.createDataFrame(snaps, "fetch_id long, chamber string, fetched_at timestamp")
    p = spark.createDataFrame(probes, "pid long, chamber string, fetched_at timestamp")
    got = {r["pid"]: r["snap_fetch_id"] for r in
           asof_latest(p, s, ["chamber"], "fetched_at", "fetch_id", ["fetch_id"], width_seconds=3600).collect()}
    expected = {}
    for pid, ch, t in probes:
        cands = [(st, sid) for sid, sc, st in snaps if sc == ch and st <= t]
        expected[pid] = max(cands)[1] if cands else None
    assert got == expected


def test_previous_row_matches_brute_force(spark):
    rows = made_up_events(3, 70)
    rows += [(900, "house", rows[0][2]), (901, "house", rows[0][2])]  # ties broken by id
    df = spark.createDataFrame(rows, "fetch_id long, chamber string, fetched_at timestamp")
    got = {r["fetch_id"]: r["prev_fetch_id"] for r in
           previous_row(df, ["chamber"], "fetched_at", "fetch_id", ["fetch_id"], width_seconds=1800).collect()}
    expected = {}
    for fid, ch, t in rows:
        before = [(bt, bid) for bid, bc, bt in rows if bc == ch and (bt, bid) < (t, fid)]
        expected[fid] = max(before)[1] if before else None
    assert got == expected
