"""Small job helpers: file stems and the chamber-size check."""

from pyspark.sql import functions as F

from pages_fixture import ballot, fetches, house_url, house_vote_page, senate_url, senate_vote_page
from quorum.plans import jobs
from quorum.sources.tables import PUBLISH_TARGETS_SCHEMA, VOTE_MANIFEST_SCHEMA, Tables


def test_congress_file_stems(spark):
    df = spark.createDataFrame([("house_vote_2024_vote_015",), ("house_vote_2024_vote_1234",),
                                ("senate_vote_119_1_vote_00015",)], "vote_key string")
    got = [r[0] for r in df.select(jobs.congress_file_stem(F.col("vote_key"))).collect()]
    assert got == ["house_2024_015", "house_2024_1234", "senate_119_1_vote_00015"]


def test_summary_stem_replaces_first_vote_only(spark):
    df = spark.createDataFrame([("house_vote_2024_vote_015",), ("senate_vote_119_1_vote_00015",)], "vote_key string")
    got = [r[0] for r in df.select(jobs.summary_stem(F.col("vote_key"))).collect()]
    assert got == ["house_partisan_summary_2024_vote_015", "senate_partisan_summary_119_1_vote_00015"]


def test_congress_size_check(spark):
    rows = ([("h", "house", i) for i in range(435)] + [("s", "senate", i) for i in range(99)])
    df = spark.createDataFrame(rows, "vote_key string, chamber string, ballot_pos int")
    votes = spark.createDataFrame([("h", "house"), ("s", "senate"), ("no ballots", "house")], "vote_key string, chamber string")
    got = {r["vote_key"]: (r["rows"], r["expected"], r["ok"]) for r in jobs.congress_size_check(votes, df).collect()}
    assert got == {"h": (435, 435, True), "s": (99, 100, False), "no ballots": (0, 435, False)}


def test_congress_job_stores_chambers_apart_and_checks_votes_without_ballots(spark, monkeypatch):
    pages = [(1, house_url(2024, 1), 0, 200, house_vote_page([("Democratic", 1, 0, 0, 0)], [ballot("A1", "Old", "D", "Ohio", "Yea")])),
             (2, house_url(2024, 2), 0, 200, "<html>no tables</html>"),
             (3, senate_url(118, 2, 3), 0, 200, senate_vote_page(["Kust (D-OH), Nay"]))]
    requests = [("house", 2024, None, None, n, None, "x") for n in (1, 2)] + [("senate", None, 118, 2, 3, None, "x")]
    tables = Tables(fetches(spark, pages), spark.createDataFrame(requests, VOTE_MANIFEST_SCHEMA),
                    spark.createDataFrame([], PUBLISH_TARGETS_SCHEMA))
    kept = []
    store = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, purpose, *by: kept.append(purpose) or store(df, purpose, *by))
    rows, sizes = jobs.run_congress_job(tables)
    assert kept == ["congress-house-rows", "congress-senate-rows"]
    assert {(r["vote_key"], r["name"], r["vote"]) for r in rows.collect()} == {
        ("house_vote_2024_vote_001", "Old", "Yea"), ("senate_vote_118_2_vote_00003", "Kust (D-OH)", "Nay")}
    assert {r["vote_key"]: r["rows"] for r in sizes.collect()} == {
        "house_vote_2024_vote_001": 1, "house_vote_2024_vote_002": 0, "senate_vote_118_2_vote_00003": 1}
