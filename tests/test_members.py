"""Member analytics against brute-force computations on small made-up records."""

import itertools
import random

import numpy as np

from quorum.operators import members as mb

SCHEMA = "chamber string, vote_key string, id string, position string, party string, congress int"


def made_up_positions(seed=7, members=23, votes=37):
    """Random made-up records: two parties, some absences, an odd 'Guilty' label."""
    rng = random.Random(seed)
    rows = []
    for v in range(votes):
        congress = 110 + v % 3
        for m in range(members):
            if rng.random() < 0.15:
                continue
            party = "D" if m % 2 else "R"
            p = rng.random()
            lean = 0.8 if party == "D" else 0.2
            pos = ("Yes" if p < lean else "No") if rng.random() > 0.1 else rng.choice(
                ["Not Voting", "Present", "Guilty"])
            rows.append(("house", f"house_vote_{2007 + v % 3}_vote_{v:03d}", f"M{m:03d}", pos, party, congress))
    rows.append(("senate", "senate_vote_110_1_vote_00001", "S1", "Yes", "R", 110))
    return rows


def test_pair_agreement_matches_brute_force(spark):
    rows = made_up_positions()
    pos = spark.createDataFrame(rows, SCHEMA)
    got = {(r["chamber"], r["id_a"], r["id_b"]): (r["common"], r["agree"])
           for r in mb.member_pair_agreement(pos, min_common=10, tiles=3, target_rows=200).collect()}
    by_member = {}
    for ch, vk, mid, p, _, _ in rows:
        if p in ("Yes", "No"):
            by_member.setdefault((ch, mid), {})[vk] = p
    expected = {}
    for (ca, a), (cb, b) in itertools.combinations(sorted(by_member), 2):
        if ca != cb:
            continue
        shared = set(by_member[(ca, a)]) & set(by_member[(cb, b)])
        agree = sum(by_member[(ca, a)][v] == by_member[(cb, b)][v] for v in shared)
        if len(shared) >= 10:
            expected[(ca, min(a, b), max(a, b))] = (len(shared), agree)
    assert got == expected


def test_components_match_breadth_first_search(spark):
    edges = [("house", "a", "b"), ("house", "b", "c"), ("house", "d", "e"), ("house", "c", "f"),
             ("senate", "a", "z"), ("house", "g", "h"), ("house", "h", "i"), ("house", "i", "j"),
             ("house", "j", "k"), ("house", "k", "l")]
    nodes = sorted({(c, x) for c, a, b in edges for x in (a, b)} | {("house", "lonely"), ("senate", "b")})
    e = spark.createDataFrame(edges, "chamber string, id_a string, id_b string")
    n = spark.createDataFrame(nodes, "chamber string, id string")
    got = {(r["chamber"], r["id"]): (r["component"], r["size"]) for r in mb.similarity_components(n, e).collect()}
    adj = {}
    for c, a, b in edges:
        adj.setdefault((c, a), set()).add((c, b))
        adj.setdefault((c, b), set()).add((c, a))
    expected = {}
    for node in nodes:
        seen, todo = {node}, [node]
        while todo:
            for nxt in adj.get(todo.pop(), ()):
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        expected[node] = (min(x for _, x in seen), len(seen))
    assert got == expected


def test_ideal_points_match_numpy_svd(spark):
    rows = made_up_positions(seed=3, members=15, votes=30)
    pos = spark.createDataFrame(rows, SCHEMA)
    got = {(r["chamber"], r["congress"], r["id"]): r["score"]
           for r in mb.member_ideal_points(pos, target_rows=100).collect()}
    for congress in (110, 111, 112):
        sub = [r for r in rows if r[0] == "house" and r[5] == congress]
        ids = sorted({r[2] for r in sub})
        vks = sorted({r[1] for r in sub})
        m = np.zeros((len(ids), len(vks)))
        for _, vk, mid, p, _, _ in sub:
            m[ids.index(mid), vks.index(vk)] = 1.0 if p == "Yes" else (-1.0 if p == "No" else 0.0)
        m -= m.mean(axis=0, keepdims=True)
        u = np.linalg.svd(m)[0][:, 0]
        party = {r[2]: r[4] for r in sub}
        if np.mean([u[i] for i, x in enumerate(ids) if party[x] == "R"]) < 0:
            u = -u
        ours = np.array([got[("house", congress, x)] for x in ids])
        assert np.allclose(ours, u, atol=1e-6)
        assert abs(np.linalg.norm(ours) - 1) < 1e-9


def test_loyalty_and_attendance(spark):
    rows = [("house", "v1", "a", "Yes", "D", 1), ("house", "v1", "b", "Yes", "D", 1), ("house", "v1", "c", "No", "D", 1),
            ("house", "v2", "a", "No", "D", 1), ("house", "v2", "b", "Yes", "D", 1),
            ("house", "v2", "c", "Not Voting", "D", 1), ("house", "v1", "r", "No", "R", 1),
            ("house", "v2", "r", "Present", None, 1)]
    pos = spark.createDataFrame(rows, SCHEMA)
    loyal = {r["id"]: (r["counted"], r["with_party"]) for r in mb.member_party_loyalty(pos).collect()}
    # v1: D side Yes (2-1); v2: D tie (1-1) -> no side; R side on v1 is No.
    assert loyal == {"a": (1, 1), "b": (1, 1), "c": (1, 0), "r": (1, 1)}
    att = {r["id"]: (r["votes"], r["not_voting"], r["attendance"]) for r in mb.attendance_by_congress(pos).collect()}
    assert att["c"] == (2, 1, 0.5) and att["a"] == (2, 0, 1.0)


def test_one_dimensional_clusters_are_optimal():
    values = np.array([0.1, 0.12, 0.9, 0.95, 0.11, 1.0, -0.5])
    labels = mb._optimal_1d_clusters(values, 3)
    assert list(labels) == [1, 1, 2, 2, 1, 2, 0]


def test_groups_of_ballots_stay_small(spark, monkeypatch):
    pos = spark.range(1_200_000).selectExpr(
        "'house' AS chamber", "118 AS congress", "concat('v', id div 400) AS vote_key", "concat('m', id % 400) AS id", "'Yes' AS position")
    monkeypatch.setattr(mb, "_pair_block", lambda group: group.head(1)[["chamber"]].assign(
        id_a=str(group["vblock"].iat[0]), id_b="", common=len(group), agree=0))
    sizes = [r.common for r in mb.member_pair_agreement(pos).collect()]
    assert sum(sizes) == 1_200_000 and max(sizes) < 600_000


def test_ideal_points_are_found_from_small_groups(spark, monkeypatch):
    pos = spark.range(1_200_000).selectExpr(
        "'house' AS chamber", "118 AS congress", "concat('v', id div 400) AS vote_key", "concat('m', id % 400) AS id",
        "if(id % 2 = 0, 'Yes', 'No') AS position", "if(id % 2 = 0, 'R', 'D') AS party")
    whole = mb._gram_block

    def checked(group):
        assert len(group) < 600_000
        return whole(group)

    monkeypatch.setattr(mb, "_gram_block", checked)
    points = mb.member_ideal_points_2d(pos).collect()
    assert len(points) == 400 and all((p.dim1 > 0) == (int(p.id[1:]) % 2 == 0) for p in points)
