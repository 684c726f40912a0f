"""Splitting and typing of feed fields on small made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions.charsets import decode_single_byte, encode_single_byte
from starmart.functions.parsing import parse_day, parse_profit, parse_units, split_fields

from . import brute

# Made-up record texts covering quoting corner cases.
LINES = [
    "01.02.2017;Shop A;Cam A;2;10,50",
    "01.02.2017;|Shop;B|;Cam A;2;10,50",
    "01.02.2017;Shop A;|Box;Ö|;4;8,00",
    "01.02.2017;Shop A;|Cam A|;1;1,00",
    "01.02.2017;|a||b|;x;1;1",
    "01.02.2017;a||b;x;1;1",
    "a;b;c",
    "a;b;c;d;e;f;g",
    "a;b;c;d;e;",
    ";;;;",
    "x;|unterminated;quote",
    "|||;x",
    "single",
]


def test_split_matches_model(spark):
    df = spark.createDataFrame([(t,) for t in LINES], "t string")
    got = [r.f for r in df.select(split_fields(F.col("t")).alias("f")).collect()]
    assert got == [brute.split(t) for t in LINES]


DATES = ["1.4.2017", "01.04.2017", "31.02.2018", "2018-03-01", "1.4.18", "00.00.0000",
         " 1.4.2017", "29.2.2016", "29.2.2017", "123.4.2017", "", None]
UNITS = ["3", " 3 ", "+3", "-2", "3.0", "1e2", "", "x", "2147483647", "2147483648",
         "\t7\t", "0", "-0", None]
PROFITS = ["10,50", "-0,00", "0,004", "0,005", "-0,005", "1.234,56", "n/a", "nan", "inf",
           "", "1e3", " 5,5 ", "5.", ",5", "12345678901234567,00", "9999999999999999,99",
           "7", None]


def _values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.x for r in df.select(fn(F.col("v")).alias("x")).collect()]


def test_parse_day(spark):
    assert _values(spark, DATES, parse_day) == [brute.parse_day(v) for v in DATES]


def test_parse_units(spark):
    assert _values(spark, UNITS, parse_units) == [brute.parse_units(v) for v in UNITS]


def test_parse_profit(spark):
    assert _values(spark, PROFITS, parse_profit) == [brute.parse_profit(v) for v in PROFITS]


def test_latin2_round_trip(spark):
    every_byte = bytes(range(256))
    df = spark.createDataFrame([(every_byte,)], "raw binary")
    row = df.select(decode_single_byte(F.col("raw")).alias("t")).first()
    assert row.t == every_byte.decode("iso8859_2")
    back = df.select(encode_single_byte(decode_single_byte(F.col("raw"))).alias("b")).first()
    assert bytes(back.b) == every_byte


def test_quoted_fields_of_any_length(spark):
    from pyspark.sql import functions as F

    from starmart.functions.parsing import split_fields
    long_field, many = "x;" * 500_000, ";".join(["|a;b|"] * 20_000)
    rows = spark.createDataFrame([(f"1;2;3;4;5;|{long_field}|",), (many,), (";|a||b|;",)], "line string")
    found = [r[0] for r in rows.select(split_fields(F.col("line"))).collect()]
    assert found == [["1", "2", "3", "4", "5", long_field], ["a;b"] * 20_000, ["", "a|b", ""]]
