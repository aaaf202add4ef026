"""Publishing lists every written file with its record count, and files read back."""

from quorum.plans import jobs


def test_vote_without_totals_gets_summary_files_without_records(spark, work_dir):
    from pages_fixture import ballot, fetches, house_url, house_vote_page
    from quorum.sources.tables import Tables
    from quorum.sinks import files

    listed = [ballot("A1", "Abel", "Democratic", "Texas", "Yea")]
    pages = fetches(spark, [(1, house_url(2024, 1), 0, 200, house_vote_page([("Democratic", 1, 0, 0, 0)], listed))])
    out = jobs.run_chamber_job(spark, Tables(
        pages, spark.createDataFrame([("house", 2024, None, None, 1, None, "cli")],
                                     "chamber string, year int, congress int, session int, vote_number int, "
                                     "requested_at timestamp, source string"), None), "house", write=False)
    bare = jobs.ChamberOutputs(out.roll_call, out.summary.limit(0), out.headline, out.headcount)
    jobs.write_chamber_files(bare, "house", [jobs.Target("t", "house", f"{work_dir}/t", ("csv", "json"))])
    stem = "stem=house_partisan_summary_2024_vote_001"
    text = [spark.read.text(f"{work_dir}/t/summary_{f}/{stem}").first()[0] for f in ("csv", "json")]
    assert text == ["Vote,Democratic,Republican,total", "[]"]
    assert files.read_csv_per_stem(spark, f"{work_dir}/t/summary_csv", jobs.HOUSE_SUMMARY_COLUMNS).count() == 0
    assert files.read_csv_per_stem(spark, f"{work_dir}/t/roll_call_csv", jobs.HOUSE_ROLL_CALL_COLUMNS).count() == 1
