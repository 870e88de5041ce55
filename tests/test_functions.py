"""Column cleaners on hand-picked values, including the dirty shapes the sources deliver."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlake.functions.clean import count_items, descriptions, lenient_int, member_app_id, nan_to_null, owner_bounds
from playlake.functions.dates import date_shape, format_date, parse_date_text
from playlake.functions.money import usd_from_minor


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("out")).first().out


D = dt.datetime

DATES = [
    ("5 Nov, 2020", D(2020, 11, 5)),
    ("nov 5, 2020", D(2020, 11, 5)),
    ("Nov 5, 2020", D(2020, 11, 5)),
    ("2020-11-05", D(2020, 11, 5)),
    ("2020-01-05 13:05", D(2020, 1, 5, 13, 5)),
    ("Jul 2025", D(2025, 7, 1)),
    ("July 2025", D(2025, 7, 1)),
    ("JULY 2025", D(2025, 7, 1)),
    ("Q3 2025", D(2025, 7, 1)),
    ("Q1 2024", D(2024, 1, 1)),
    ("2025", D(2025, 1, 1)),
    ("Coming Soon", None),
    ("To be announced", None),
    ("", None),
    ("q3 2025", None),
    ("2020-1-5", None),
    ("5 Nov 2020", None),
    (" Nov 5, 2020", None),
    ("2020-01-05 13:05:00", None),
    ("2023-02-30", None),
    ("Sept 2021", None),
    ("5 ene, 2020", None),
    ("0000", None),
    ("0000-01-01", None),
    ("2020-01-05 24:00", None),
    ("2020-01-05\n", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", DATES)
def test_parse_date_text(spark, text, want):
    assert _one(spark, parse_date_text, text) == want


@pytest.mark.parametrize(
    "text,shape",
    [("2020-02-30", "iso_date"), ("Sept 2021", "full_month_year"), ("Coming soon", "announce"), (None, "null"),
     ("soon", "other"), ("Q5 2020", "other"), ("12 Dec, 2012", "day_month_year")],
)
def test_date_shape(spark, text, shape):
    assert _one(spark, date_shape, text) == shape


def test_format_date(spark):
    got = spark.range(1).select(format_date(F.make_timestamp_ntz(F.lit(2020), F.lit(11), F.lit(5), F.lit(0), F.lit(0), F.lit(0))).alias("s")).first().s
    assert got == "2020/11/05 00:00:00"


@pytest.mark.parametrize(
    "text,want",
    [("18", 18), ("17.5", 17), ("-17.9", -17), (" 16 ", 16), ("\t7\t", 7), ("18+", None), ("1e2", None),
     ("M", None), ("", None), ("17.", None), ("99999999999", None), ("+5", 5), (None, None)],
)
def test_lenient_int(spark, text, want):
    assert _one(spark, lenient_int, text) == want


@pytest.mark.parametrize(
    "text,low,high",
    [("20,000 .. 50,000", 20000, 50000), ("20 000 .. 50 000", 20000, 50000), ("1,000,000 .. 2,000,000", 1000000, 2000000),
     ("500", 500, None), ("1,000 ..", 1000, None), ("", None, None), ("N/A", None, None), (None, None, None),
     ("5,000,000,000 .. 1", None, 1)],
)
def test_owner_bounds(spark, text, low, high):
    row = spark.createDataFrame([(text,)], "v string").select(*[c.alias(n) for c, n in zip(owner_bounds(F.col("v")), "ab")]).first()
    assert (row.a, row.b) == (low, high)


@pytest.mark.parametrize(
    "member,want",
    [("prices/570.csv", 570), ("prices/570.v2.csv", 570), ("prices/notes.csv", None), ("players/4400.csv", 4400),
     ("a/b/12.json", 12), ("prices/-3.csv", None), ("prices/99999999999999999999.csv", None)],
)
def test_member_app_id(spark, member, want):
    assert _one(spark, member_app_id, member) == want


def test_usd_price(spark):
    df = spark.createDataFrame([(1999, 1.0), (1999, 0.9596), (None, 1.0), (1999, None), (1999, 0.0)], "f bigint, r double")
    got = [row.u for row in df.select(usd_from_minor(F.col("f"), F.col("r")).alias("u")).collect()]
    assert got[0] == pytest.approx(19.99, rel=1e-6)
    assert got[1] == pytest.approx(20.8316, rel=1e-4)
    assert got[2:] == [None, None, None]


def test_lists_and_counts(spark):
    df = spark.createDataFrame(
        [([("a", 1), ("b", 2), ("a", 3)],), (None,), ([(None, 4)],)],
        "v array<struct<description: string, id: int>>",
    )
    rows = df.select(descriptions(F.col("v")).alias("d"), count_items(F.col("v")).alias("n")).collect()
    assert [(r.d, r.n) for r in rows] == [(["a", "b", "a"], 3), ([], 0), ([None], 1)]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (0.0,), (None,), (5.0,)], "v double")
    assert [r.v for r in df.select(nan_to_null(F.col("v")).alias("v")).collect()] == [None, 0.0, None, 5.0]
