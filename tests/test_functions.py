"""Column functions against Python's own string rules, and hand-written edge cases."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carecost.functions.text import join_nonempty, pad_zip, strip
from carecost.functions.words import expand_words

ZIPLIKE = st.text(alphabet=" \t\n\r\x0b\x0c\x1c\x1d\x85\xa0 　-+0123456789", max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(ZIPLIKE, min_size=1, max_size=20))
def test_strip_and_pad_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = [(r.s, r.p) for r in df.select(strip("z").alias("s"), pad_zip(strip("z")).alias("p")).collect()]
    assert got == [(v.strip(), v.strip().zfill(5)) for v in values]


@pytest.mark.parametrize("raw,clean", [("2100", "02100"), (" 2100 ", "02100"), ("0", "00000"),
                                       ("00000", "00000"), ("021001234", "021001234"), ("-12", "-0012"),
                                       ("\t07190\t", "07190"), ("+7", "+0007"), ("02100-1234", "02100-1234")])
def test_zip_cleaning_cases(spark, raw, clean):
    df = spark.createDataFrame([(raw,)], "z string")
    assert df.select(pad_zip(strip("z"))).first()[0] == clean


def test_format_address_skips_null_and_empty_parts(spark):
    df = spark.createDataFrame([("1 Main", "", None, "02100"), ("", "", None, None), ("5 Elm ", "Ames", "IA", "50010")],
                               "a string, b string, c string, d string")
    got = [r[0] for r in df.select(join_nonempty(["a", "b", "c", "d"])).collect()]
    assert got == ["1 Main, 02100", "", "5 Elm , Ames, IA, 50010"]


MAPPING = {"ct": "computed tomography", "w/o": "without", "dx": "diagnosis", "inj": "injection"}


@pytest.mark.parametrize("text,leading,ignore,want", [
    ("Ct head/brain w/o dye", True, False, " Ct head/brain without dye"),
    ("Ct thorax dx c- ", True, False, " Ct thorax diagnosis c- "),
    ('"I131 iodide cap, rx"', True, False, ' "I131 iodide cap, rx"'),
    ("Ct  head", True, True, " computed tomography  head"),
    ("", True, False, " "),
    ("inj, inj", False, False, "inj, injection"),
])
def test_expand_words(spark, text, leading, ignore, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(expand_words("t", MAPPING, leading, ignore)).first()[0] == want


def test_expansion_is_one_pass(spark):
    df = spark.createDataFrame([("a",)], "t string")
    assert df.select(expand_words("t", {"a": "b", "b": "c"}, False)).first()[0] == "b"


def test_expansion_with_a_large_dictionary(spark):
    from carecost.operators.codelines import with_expansion

    words = spark.range(150_000).selectExpr("concat('w', id) AS abbr", "concat('word ', id) AS expansion")
    df = spark.createDataFrame([(1, "w7  x w149999"), (2, None), (3, ""), (4, "w7, x")], "id int, t string")
    got = {r.id: r.expanded for r in with_expansion(df, "t", words).collect()}
    assert got == {1: " word 7  x word 149999", 2: None, 3: " ", 4: " w7, x"}
