"""Per-vote CSV and JSON files survive a round trip, awkward values included."""

import pytest
from pyspark.sql import types as T

from quorum.sinks import files

COLUMNS = ["Name", "Representative", "State", "District", "Party", "Vote"]


def test_csv_round_trip_keeps_quotes_commas_line_breaks_and_spaces(spark, work_dir):
    # Made-up names chosen to stress quoting.
    rows = [
        ("house_vote_2025_vote_015", 0, "Smith, Jr.", 'Say "Hi"', "Ohio", "", "D", "Yes"),
        ("house_vote_2025_vote_015", 1, "  padded  ", "Line\r\nBreak", "Texas", "1st", "R", "No"),
        ("house_vote_2025_vote_015", 2, None, "Ünïcödé ✓", "Maine", "At Large", "", "Not Voting"),
        ("house_vote_2025_vote_020", 0, "Solo", "Solo", "Iowa", "2nd", "I", "Present"),
    ]
    df = spark.createDataFrame(rows, "vote_key string, ballot_pos int, " + ", ".join(f"{c} string" for c in COLUMNS))
    target = f"{work_dir}/csv"
    files.write_csv_per_stem(df, "vote_key", ["ballot_pos"], COLUMNS, target)
    back = files.read_csv_per_stem(spark, target, COLUMNS).orderBy("vote_key", "line").collect()
    assert [(r["vote_key"], r["line"]) for r in back] == [
        ("house_vote_2025_vote_015", 1), ("house_vote_2025_vote_015", 2), ("house_vote_2025_vote_015", 3),
        ("house_vote_2025_vote_020", 1)]
    expected = [tuple("" if v is None else v for v in r[2:]) for r in rows]
    assert [tuple(r[c] for c in COLUMNS) for r in back] == expected


def test_csv_rerun_replaces_a_vote_whole(spark, work_dir):
    schema = "vote_key string, ballot_pos int, " + ", ".join(f"{c} string" for c in COLUMNS)
    target = f"{work_dir}/csv"
    first = spark.createDataFrame([("v1", i, f"n{i}", "r", "s", "d", "p", "v") for i in range(3)]
                                  + [("v2", 0, "keep", "r", "s", "d", "p", "v")], schema)
    files.write_csv_per_stem(first, "vote_key", ["ballot_pos"], COLUMNS, target)
    second = spark.createDataFrame([("v1", 0, "only", "r", "s", "d", "p", "v")], schema)
    files.write_csv_per_stem(second, "vote_key", ["ballot_pos"], COLUMNS, target)
    back = {(r["vote_key"], r["Name"]) for r in files.read_csv_per_stem(spark, target, COLUMNS).collect()}
    assert back == {("v1", "only"), ("v2", "keep")}


def test_json_round_trip_keeps_nulls_and_order(spark, work_dir):
    cols = ["id", "last_name", "vote"]
    rows = [("senate_vote_119_1_vote_00015", 1, None, "B1", "Bé", "Nay"),
            ("senate_vote_119_1_vote_00015", 0, 5, None, None, "Yea"),
            ("senate_vote_119_1_vote_00015", 0, 2, "A1", 'Quo"te', None)]
    df = spark.createDataFrame(rows, "vote_key string, ballot_pos int, roster_pos int, id string, "
                                     "last_name string, vote string")
    target = f"{work_dir}/json"
    files.write_json_per_stem(df, "vote_key", ["ballot_pos", "roster_pos"], cols, target)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    back = files.read_json_per_stem(spark, target, schema).orderBy("position").collect()
    assert [(r["position"], r["id"], r["last_name"], r["vote"]) for r in back] == [
        (0, "A1", 'Quo"te', None), (1, None, None, "Yea"), (2, "B1", "Bé", "Nay")]
    raw = spark.read.text(target, wholetext=True).first()["value"]
    assert "Bé" in raw and raw.lstrip().startswith("[")


def test_many_small_files_are_written_by_many_tasks_without_leftovers(spark, work_dir):
    import os

    votes = spark.range(200).selectExpr("concat('v', id) AS vote_key", "0 AS ballot_pos", "'x' AS Name")
    folders = [f"{work_dir}/a", f"{work_dir}/b"]
    files.write_csv_per_stem(votes.coalesce(1), "vote_key", ["ballot_pos"], ["Name"], *folders)
    for folder in folders:
        assert files.read_csv_per_stem(spark, folder, ["Name"]).count() == 200
        assert {n for _, _, names in os.walk(folder) for n in names} == {files.OWN_FOLDER, f"{files.PART_FILE}.csv"}


def test_all_formats_are_written_at_once(spark, work_dir):
    rows = spark.createDataFrame([("v1", 1, "b, c"), ("v1", 0, None), ("v2", 0, "é")], "vote_key string, ballot_pos int, Name string")
    files.write_per_stem(rows, "vote_key", ["ballot_pos"], ["Name"], {"csv": [f"{work_dir}/a", f"{work_dir}/b"], "json": [f"{work_dir}/j"]})
    text = {(f, s): open(f"{work_dir}/{f}/stem={s}/{files.PART_FILE}.{'json' if f == 'j' else 'csv'}").read() for f in "abj" for s in ("v1", "v2")}
    assert text == {("a", "v1"): 'Name\n\n"b, c"\n', ("b", "v1"): 'Name\n\n"b, c"\n', ("a", "v2"): "Name\né\n", ("b", "v2"): "Name\né\n",
                    ("j", "v1"): '[{"Name":null},{"Name":"b, c"}]\n', ("j", "v2"): '[{"Name":"é"}]\n'}


def test_a_failing_file_of_many_fails_the_write(spark, work_dir):
    import os

    rows = spark.range(50).selectExpr("concat('v', id) AS vote_key", "0 AS ballot_pos", "'x' AS Name")
    files.write_csv_per_stem(rows.limit(1), "vote_key", ["ballot_pos"], ["Name"], work_dir)
    open(os.path.join(work_dir, "stem=v30"), "x").close()  # in the way of a folder
    with pytest.raises(Exception, match="stem=v30"):
        files.write_csv_per_stem(rows, "vote_key", ["ballot_pos"], ["Name"], work_dir)


def test_folders_begun_by_sparks_writer_stay_with_it(spark, work_dir):
    rows = spark.createDataFrame([("v1", 0, "old"), ("v2", 0, "keep")], "vote_key string, ballot_pos int, Name string")
    (rows.selectExpr("vote_key AS stem", "concat('Name\n', Name) AS line").write.partitionBy("stem").text(f"{work_dir}/csv"))
    files.write_csv_per_stem(rows.filter("vote_key = 'v1'").replace("old", "new"), "vote_key", ["ballot_pos"], ["Name"], f"{work_dir}/csv")
    back = {(r["vote_key"], r["Name"]) for r in files.read_csv_per_stem(spark, f"{work_dir}/csv", ["Name"]).collect()}
    assert back == {("v1", "new"), ("v2", "keep")}


def test_a_failed_write_raises_and_leaves_the_file_as_it_was(spark, work_dir):
    import pyarrow as pa

    def lines(*more):
        yield pa.RecordBatch.from_pydict({"stem": ["v/1"], "line": ["first"]})
        yield from more

    write = files._file_writer(["stem"], [work_dir], "csv")
    list(write(lines()))
    with pytest.raises(AttributeError):
        list(write(lines(pa.RecordBatch.from_pydict({"stem": ["v/1"], "line": [None]}))))
    assert [(r.stem, r.value) for r in spark.read.text(work_dir).collect()] == [("v/1", "first")]
