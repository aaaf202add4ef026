"""Duplicates, fingerprints, toxicity, archives and URL filters against brute force."""

import datetime as dt
import hashlib
import io
import random
import re
import zipfile
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quorum.llm import exact_dedup, minhash, near_dedup, toxicity, url_filters, warc
from quorum.llm.common import prepare_workers
from quorum.llm.shingles import components

SCHEMA = "doc_id long, text string, id string, kept string"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, short, empty and null ones."""
    prepare_workers(spark)
    rng, rows = random.Random(4), []
    for _ in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((3, 8, 30, 200)))]
        for _ in range(rng.choice((1, 1, 2, 5))):
            own = [w if rng.random() > 0.015 else "changed" for w in words]
            rows.append(rng.choice((" ", "  ", "\n")).join(own))
    rows += ["", None, " \t\n", "One", "one", "ONE ", "one two three four", "a b c d e f g"]
    rng.shuffle(rows)
    return spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(rows)], SCHEMA)


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 1 << 63, n, dtype=np.uint64) % np.uint64(m) for n, m in ((0, 9), (1, 9), (900, 300), (5000, 1 << 62))]
    read = [exact_dedup.QuotientFilter.from_bytes(exact_dedup.QuotientFilter(p).to_bytes()) for p in parts]
    merged = exact_dedup.QuotientFilter.merge(read)
    want, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints == want).all() and (merged.counts == counts).all()


@pytest.mark.parametrize("frequent", [1000, 20, 1])  # all, some and none of the repeated texts are frequent
def test_exact_duplicates(docs, monkeypatch, frequent):
    monkeypatch.setattr(exact_dedup, "FREQUENT", frequent)
    groups = {}
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(docs)
    assert {tuple(r) for r in found.collect()} == want
    kept = exact_dedup.keep_rows(docs, found)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {w[1] for w in want}
    assert exact_dedup.exact_duplicates(docs.filter("doc_id < 0")).count() == 0


def brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return sets, lowest


def test_near_duplicates(docs, monkeypatch):
    sets, lowest = brute_force(docs)
    want = {(i, len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == want
    monkeypatch.setattr(near_dedup, "TILE", 2)  # groups of several tiles give the same
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == want
    assert near_dedup.near_duplicates(docs.filter("doc_id < 0")).count() == 0


def test_large_groups_of_near_copies_take_linear_work(spark, monkeypatch):
    """Made-up near copies of one text, and a few others in the same bands."""
    prepare_workers(spark)
    monkeypatch.setattr(near_dedup, "TILE", 20)
    compared, likely = [], near_dedup.likely_partners
    monkeypatch.setattr(near_dedup, "likely_partners", lambda members: compared.append(members.count()) or likely(members))
    words = [f"w{i}" for i in range(300)]
    for n in (200, 800):
        texts = [" ".join([*words[:i % 290], f"changed{i}", *words[i % 290 + 1:]]) for i in range(n)]
        texts += [" ".join(words[:150] + [f"x{k}y{i}" for i in range(150)]) for k in range(5)]
        got = near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
        assert {r.doc_id: r.component_id for r in got} == dict.fromkeys(range(n), 0) | {i: i for i in range(n, n + 5)}
    assert compared[1] < 8 * compared[0]


def test_near_duplicates_with_a_low_estimate(spark):
    """The three shingles that these made-up texts share fall into one bucket, so half of their registers are equal."""
    prepare_workers(spark)
    texts = ["we met at the 1506 street market", "we met at the 1506 street market today"]
    got = near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(0, 0), (1, 0)}


def test_similar_documents(docs):
    sets, lowest = brute_force(docs)
    assert {tuple(r) for r in minhash.similar_documents(docs).collect()} == {(i, len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    order = [*range(300)]
    random.Random(5).shuffle(order)
    chain = [*zip(order, order[1:]), (900, 901), (905, 905)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == dict.fromkeys(order, 0) | {900: 900, 901: 900}


def test_fingerprints_compare_with_edited_and_next(docs, monkeypatch):
    monkeypatch.setattr(minhash, "RANGE_ROWS", 10)  # several ranges
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = {r.doc_id: r for r in minhash.compare_with_next(docs).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].near_next == minhash.likeness(minhash.signature(text), minhash.signature(following))


def test_toxicity_on_held_out_texts(spark):
    """Made-up words; "grumblewort" and "snarkfish" stand for insults."""
    prepare_workers(spark)
    rng, rows = random.Random(6), []
    for i in range(900):
        words = ["".join(rng.choice(("the", "ti", "on", "er", "an", "es")) for _ in range(rng.randint(1, 4))) for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(("grumblewort", "snarkfish"))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000, None, 0), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").filter("doc_id % 3 <> 1"))
    got = table.filter("doc_id % 3 = 1").select("toxic", model.score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in got]) > 0.97
    clean = [(1, " ".join(r.text for r in table.filter("toxic = 0").limit(300).collect())), (2, None), (3, "")]
    assert all(r.score < 0.7 for r in spark.createDataFrame(clean, "doc_id long, text string").select(model.score("text").alias("score")).collect())
    nothing = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").filter("toxic = 0"))
    assert table.select(nothing.score("text")).distinct().collect()[0][0] == 0


def test_archives_give_back_every_page(spark, work_dir, monkeypatch):
    prepare_workers(spark)
    same = "<p>é" * 400
    rows = [(1, "http://a.example/ \r\nx", same), (2, None, same), (3, "http://b.example", "short"), (4, "http://b.example", "short"),
            (5, "http://c.example", None), (9, "http://c.example", same)]
    written = warc.write_archives(warc.plan_records(spark.createDataFrame(rows, "page_id long, url string, html string")), work_dir, "2024-01-01T00:00:00Z")
    written.write.parquet(f"{work_dir}/list")
    got = {r.page_id: r for r in warc.read_archives(spark.read.parquet(f"{work_dir}/list")).collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 9, 2: 9}


def test_records_of_repeated_rows_and_of_no_rows(spark):
    same, schema = "x" * 1000, "page_id long, url string, html string, payload string"
    rows = [(1, "u", same, "y"), (1, "u", same, "y"), (7, "u", same, "y"), (7, "u", same, "y"), (8, None, None, "y"), (8, None, None, "y")]
    got = [(r.page_id, r.payload, r.refers_to) for r in warc.plan_records(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(1, None, 7), (1, None, 7), (7, same, None), (7, None, 7), (8, "", None), (8, "", None)], key=str)
    assert warc.plan_records(spark.createDataFrame([], schema)).count() == 0


def test_stored_members_of_64_bit_archives():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        with archive.open("one", "w", force_zip64=True) as member:
            member.write(b"first")
        archive.writestr("two", b"second")
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment"
    members = warc.stored_members(pa.BufferReader(data.getvalue()))
    assert {k: data.getvalue()[a:a + n] for k, (a, n) in members.items()} == {"one": b"first", "two": b"second"}
    with pytest.raises(ValueError):
        warc.stored_members(pa.BufferReader(b"nothing"))


def test_url_filters_follow_the_lists_of_the_day(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("ads", "bad.example", "add", day(10)), ("ads", "bad.example", "remove", day(50)), ("ads", "bad.example", "add", day(90)),
               ("pages", "ok.example/one", "add", day(0)), ("ads", "both.example", "add", day(1)), ("ads", "both.example", "remove", day(1)),
               (None, None, "add", day(1))]
    urls = ["https://www.bad.example/x?y=1", "http://user@BAD.example:80/", "https://notbad.example/", "https://ok.example/one#top",
            "https://ok.example/two", "https://both.example/", "nonsense", None]
    captures = [(i * 200 + n, u, dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n)) for i, u in enumerate(urls) for n in range(0, 130, 7)]
    captures.append((9999, urls[0], None))
    got = {r.page_id: r.allowed for r in url_filters.filter_urls(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, entry string, action string, dated date")).collect()}
    for i, url, at in captures:
        n = (at - dt.datetime(2024, 1, 1, 12)).days if at else -1
        blocked = url in urls[:2] and (10 <= n < 50 or n >= 90) or url == urls[3] and n >= 0
        assert got[i] == (not blocked), (url, n)


def test_url_filters_with_top_level_domains_or_no_entries(spark):
    captures = spark.createDataFrame([(i, f"https://a{i}.example/", dt.datetime(2024, 1, 2)) for i in range(40)],
                                     "page_id long, url string, fetched_at timestamp")
    schema = "list string, entry string, action string, dated date"
    every = spark.createDataFrame([("ads", "example", "add", dt.date(2024, 1, 1))], schema)
    assert {(r.allowed, r.entry) for r in url_filters.filter_urls(captures, every).collect()} == {(False, "example")}
    assert {r.allowed for r in url_filters.filter_urls(captures, every.limit(0)).collect()} == {True}
    assert url_filters.filter_urls(captures.limit(0), every).count() == 0


def test_long_held_url_entries_do_not_grow_before_they_are_broadcast(spark, work_dir):
    spark.range(20_000).selectExpr("'ads' AS list", "concat('a', id, '.example') AS entry", "'add' AS action",
                                   "DATE'2022-01-01' AS dated").write.parquet(f"{work_dir}/entries")
    spark.range(400_000).selectExpr("id AS page_id", "concat('https://a', id, '.example/', uuid()) AS url",
                                    "TIMESTAMP'2024-01-02' AS fetched_at").write.parquet(f"{work_dir}/captures")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "64MB")
    try:
        found = url_filters.filter_urls(spark.read.parquet(f"{work_dir}/captures"), spark.read.parquet(f"{work_dir}/entries"))
        assert found.filter("NOT allowed").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_url_entries_match_however_they_are_written(spark):
    day = dt.date(2024, 1, 1)
    entries = [("pages", "ok.example/fr/4200/", "add", day), ("ads", " Bad.example/", "add", day), ("ads", "dot.example.", "add", day),
               ("pages", "ok.example./two", "add", day), ("pages", "ok.example/off/", "add", day),
               ("pages", "ok.example/off", "remove", day + dt.timedelta(days=1))]
    blocked = ["https://ok.example/fr/4200/", "https://ok.example/fr/4200?x=1", "https://www.bad.example/x", "https://dot.example/",
               "https://ok.example/two", "https://ok.example./two/"]
    allowed = ["https://ok.example/fr/", "https://ok.example/fr/4200/more", "https://ok.example/off/", "https://ok.example/"]
    captures = [(i, u, dt.datetime(2024, 1, 9)) for i, u in enumerate(blocked + allowed)]
    got = url_filters.filter_urls(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, entry string, action string, dated date")).collect()
    assert {r.url for r in got if r.allowed} == set(allowed)
