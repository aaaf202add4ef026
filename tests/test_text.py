"""Column functions on small hand-made rows, including awkward ones."""

from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.functions.states import state_abbreviation


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_ballot_name_key_folds_and_drops_parentheses(spark):
    got = one_col(spark, ["Lujan (D-NM)", "Luján  (D-NM)", "  Van Hollen (D-MD)", "O'Neil-Smith (R-TX)",
                          "Núñez\t(I-ME) ", None, "Müller (R-WI) (x)", "ÉCOLE"], tx.ballot_name_key)
    assert got == ["lujan", "lujan", "van hollen", "o'neil-smith", "nunez", None, "muller", "ecole"]


def test_roster_keys(spark):
    assert one_col(spark, ["Bimore (R-WI)", "  Luján   (D-NM) ", None], tx.roster_full_key) == \
        ["bimore (r-wi)", "lujan (d-nm)", None]
    assert one_col(spark, ["Luján", " Ñame ", None], tx.roster_surname_key) == ["lujan", " name ", None]


def test_fold_is_case_and_accent_invariant(spark):
    names = ["Álvarez", "ÁLVAREZ", "alvarez", "Alvárez"]
    assert len(set(one_col(spark, names, tx.ballot_name_key))) == 1


def test_fold_removes_combining_marks(spark):
    assert one_col(spark, ["Luja\u0301n (D-NM)", "\u0130nce", "x\u0323\u0301y"], tx.ballot_name_key) == ["lujan", "ince", "xy"]


def test_strip_handles_crlf_and_nbsp(spark):
    assert one_col(spark, ["\r\n  a  b  ", "\tx", "", None], tx.strip) == ["a  b", "x", "", None]


def test_strip_removes_what_python_strips(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    assert one_col(spark, [f"{c}a{c}b{c}{c}" for c in spaces] + ["\u200ba\u200b"], tx.strip) == \
        [f"a{c}b" for c in spaces] + ["\u200ba\u200b"]


def test_name_keys_of_plain_and_other_names(spark):
    names = [" Van  Hollen ", " Van Hollen ", "Van\tHollen", "Van\u00a0Hollen", "VAN HOLLEN", "Van (x) Hollen", "Van (Hollen", "", " "]
    assert one_col(spark, names, tx.ballot_name_key) == ["van hollen"] * 6 + ["van (hollen", "", ""]
    assert one_col(spark, names[4:7], tx.roster_full_key) == ["van hollen", "van (x) hollen", "van (hollen"]


def test_normalize_vote_is_whole_value_and_case_sensitive(spark):
    got = one_col(spark, ["Yea", "Aye", "Nay", "No", "Not Voting", "yea", "Present", None], tx.normalize_vote)
    assert got == ["Yes", "Yes", "No", "No", "Not Voting", "yea", "Present", None]


def test_party_letter_and_suffix(spark):
    assert one_col(spark, ["Democratic", "R", "", None], tx.party_letter) == ["D", "R", "", None]
    assert one_col(spark, ["Amodei (NV)", "Smith", "A (B) (C)", "X(Y)"], tx.strip_name_suffix) == \
        ["Amodei", "Smith", "A", "X(Y)"]


def test_split_member_name(spark):
    df = spark.createDataFrame([("A, B, Jr.",), ("Solo",), (None,), ("Last,  First\r\nX",)], "v string")
    last, first = tx.split_member_name(F.col("v"))
    rows = [tuple(r) for r in df.select(last, first).collect()]
    assert rows == [("A", "B, Jr."), ("Solo", None), (None, None), ("Last", " First\r\nX")]


def test_member_id_from_link(spark):
    got = one_col(spark, ["/Members/A000001", "https://bio.example/x?id=A1", None, "/Members//Members/B2"],
                  lambda c: tx.member_id_from_link(c, "/Members/"))
    assert got == ["A000001", "https://bio.example/x?id=A1", None, "B2"]


def test_state_abbreviation(spark):
    got = one_col(spark, ["New York", "GUAM", "District of Columbia", None, "texas", "Idaho (ID)"],
                  state_abbreviation)
    assert got == ["NY", "", "", "", "TX", ""]


def test_entities_are_decoded(spark):
    got = one_col(spark, ["a &amp; b", "&lt;x&gt;", "O&apos;Neil", "Jos&#233;", "plain"], tx.decode_entities)
    assert got == ["a & b", "<x>", "O'Neil", "José", "plain"]


def test_ballot_state(spark):
    got = one_col(spark, ["Scott (R-FL)", "Scott (R- sc )", "Vice President", "King (I)", "X (D-NM) (R-TX)"],
                  tx.ballot_state)
    assert got == ["FL", "SC", None, None, "NM"]
