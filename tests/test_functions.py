"""Column functions: date parsing, keys and per-order averages, on hand-picked values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, parse_us_date
from salesmart.functions.keys import natural_key, surrogate_key
from salesmart.functions.measures import per_order_average

DATE_CASES = [
    ("05/14/2021", date(2021, 5, 14)),
    ("5/4/2021", date(2021, 5, 4)),
    (" 5/4/2021", date(2021, 5, 4)),
    ("\t5/4/2021", date(2021, 5, 4)),
    ("5/4/2021 10:30", date(2021, 5, 4)),
    ("5/4/2021x", date(2021, 5, 4)),
    ("2/29/2020", date(2020, 2, 29)),
    ("5/4/21", date(21, 5, 4)),
    ("12/31/999", date(999, 12, 31)),
    ("02/30/2021", None),
    ("2/29/2021", None),
    ("13/01/2021", None),
    ("2021-05-04", None),
    ("junk", None),
    ("", None),
    ("5/4/20211", None),
    ("x5/4/2021", None),
    ("5/4/0", None),
    ("005/4/2021", None),
    (None, None),
]


def test_parse_us_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r[0] for r in df.select(parse_us_date("t")).collect()]
    assert got == [d for _, d in DATE_CASES]


def test_date_key(spark):
    df = spark.createDataFrame([("5/4/21",), ("12/31/2024",)], "t string")
    assert [r[0] for r in df.select(date_key(parse_us_date("t"))).collect()] == [210504, 20241231]


# Known XXH64 (seed 42) values of UTF-8 strings, as Spark's xxhash64 computes them.
HASH_CASES = [
    ("", -7444071767201028348),
    ("ann@example.com", 4944402779275530821),
    ("Ann@example.com", 2045196882151617912),
    ("Leash||Gear||Acme||s1@example.com", 8402878232645224038),
    ("||||||", -3304828658054560156),
]


@pytest.mark.parametrize("text,expected", HASH_CASES)
def test_surrogate_key_bits(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(surrogate_key("t")).collect()[0][0] == expected


def test_null_parts_hash_as_empty(spark):
    df = spark.createDataFrame([(None, None, None, None), ("", "", "", "")], "a string, b string, c string, d string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b", "c", "d")).collect()]
    assert keys == [-3304828658054560156, -3304828658054560156]
    assert df.select(natural_key("a", "b")).collect()[0][0] == "||"
    single = df.select(surrogate_key("a")).collect()
    assert single[0][0] == single[1][0] == -7444071767201028348


def test_per_order_average(spark):
    df = spark.createDataFrame([(10.0, 4), (None, 3), (5.0, 0)], "r double, n long")
    assert [r[0] for r in df.select(per_order_average("r", "n")).collect()] == [2.5, None, None]


def test_parse_runs_without_python(spark):
    df = spark.createDataFrame([("1/2/2020",)], "t string").select(parse_us_date("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
