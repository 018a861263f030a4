"""The record-line grammar, event times and the tuple-text format.

Every line below is made up for the tests, malformed ones included.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dualmode.functions.lines import parse_value
from dualmode.operators.parse import cast_int, classify_lines, parse_lines_typed, select_fields, split_fields

VALUE_CASES = [
    (" 51", 51),
    ("51 ", 51),
    ("+51", 51),
    ("051", 51),
    ("-51", -51),
    ("\t51\t", 51),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("51.0", None),
    ("5_1", None),
    ("1e2", None),
    ("0x40", None),
    ("NaN", None),
    ("n/a", None),
    ("", None),
    ("+", None),
    ("٥١", None),
    ("9223372036854775808", None),
]


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


def test_value_grammar(spark):
    df = _lines(spark, [f"t,k,{v}" for v, _ in VALUE_CASES])
    got = {r.line_id: (r.val, r.ok) for r in cast_int(df).collect()}
    for i, (text, want) in enumerate(VALUE_CASES):
        assert got[i] == (want, want is not None), text


def test_reasons_and_keys(spark):
    texts = [
        "",  # empty
        "t,k",  # short
        "ts,key,val",  # header: bad value
        "t;k;60",  # wrong separator: short
        "t,k,60,extra",  # extra field ignored
        "t,,60",  # empty key counts
        't,"x,y",60',  # a comma inside quotes still splits
        "t, k ,51",  # key kept exactly
        "not-a-date,K,60",  # event time is not checked
    ]
    rows = {r.line_id: r for r in classify_lines(_lines(spark, texts)).collect()}
    assert [rows[i].reason for i in range(len(texts))] == [
        "empty", "short", "bad_value", "short", None, None, "bad_value", None, None
    ]
    assert rows[4].key == "k" and rows[4].val == 60
    assert rows[5].key == "" and rows[7].key == " k "
    assert rows[2].key is None and rows[2].val is None


def test_split_fields_round_trip(spark):
    texts = ["a,,b,", "", ",", 'x,"y,z",1', "no-comma"]
    fields = split_fields(_lines(spark, texts)).collect()
    by_line: dict[int, list] = {}
    for r in fields:
        by_line.setdefault(r.line_id, []).append((r.pos, r.field))
    for i, text in enumerate(texts):
        parts = [f for _, f in sorted(by_line[i])]
        assert ",".join(parts) == text
        assert len(parts) == text.count(",") + 1


def test_select_fields_strict_mode(spark):
    df = _lines(spark, ["t,k,1,2", "t,k"])
    rows = {r.line_id: r for r in select_fields(df).collect()}
    assert (rows[0].key_text, rows[0].val_text, rows[0].has_fields) == ("k", "1", True)
    assert (rows[1].key_text, rows[1].val_text, rows[1].has_fields) == (None, None, False)
    with pytest.raises(Exception, match="fewer than 3 fields"):
        select_fields(df, strict=True).collect()


def test_event_times(spark):
    texts = [
        "2031-03-05 10:00:00,k,1",
        "\ufeff2031-03-05 10:00:00,k,1",  # byte-order mark at the start of a file
        " 2031-03-05 10:00:00 ,k,1",
        "2031-03-05T10:00:00,k,1",
        "2031/03/05 10:00:00,k,1",
        "2031-03-05 10:00:00.5,k,1",
        ",k,1",
        "2031-02-30 10:00:00,k,1",
    ]
    rows = {r.line_id: r for r in parse_lines_typed(_lines(spark, texts)).collect()}
    want = dt.datetime(2031, 3, 5, 10, 0, 0)
    assert [rows[i].ts for i in range(len(texts))] == [want, want, want, None, None, None, None, None]
    assert rows[1].ts_text == "\ufeff2031-03-05 10:00:00"


# Keys of any characters that both Java's and Python's Unicode tables have known for long,
# where the format must equal how Python prints a (str, int) tuple.
_known = st.characters(exclude_categories=("Cs",)).filter(lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn")


def test_value_ends_with_its_last_digit(spark):
    # Made-up lines of a file with carriage returns.
    rows = [("t,k,51\r",), ("t,k,51\n",), ("t,k,51 ",)]
    got = [r.v for r in spark.createDataFrame(rows, "line string").select(parse_value(F.split("line", ",")[2]).alias("v")).collect()]
    assert got == [None, None, 51]
