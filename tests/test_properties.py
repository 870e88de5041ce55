"""Generated inputs: the date parser and the lenient integer agree with small Python models."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.functions.clean import lenient_int, owner_bounds
from playlake.functions.dates import parse_date_text

ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
        "november", "december"]


def model_date(t):
    """Independent statement of the accepted shapes, with the calendar checked by datetime."""
    if t is None or t.lower() in ("coming soon", "to be announced"):
        return None

    def make(y, m, d, hh=0, mm=0):
        try:
            return dt.datetime(y, m, d, hh, mm) if y > 0 else None
        except (ValueError, TypeError):
            return None

    if m := re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t):
        return make(*map(int, m.groups()))
    if m := re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})", t):
        return make(*map(int, m.groups()))
    if m := re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]{3}), ([0-9]{4})", t):
        mon = ABBR.index(m[2].lower()) + 1 if m[2].lower() in ABBR else None
        return make(int(m[3]), mon, int(m[1]))
    if m := re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", t):
        mon = ABBR.index(m[1].lower()) + 1 if m[1].lower() in ABBR else None
        return make(int(m[3]), mon, int(m[2]))
    if m := re.fullmatch(r"([A-Za-z]{3}) ([0-9]{4})", t):
        mon = ABBR.index(m[1].lower()) + 1 if m[1].lower() in ABBR else None
        return make(int(m[2]), mon, 1)
    if m := re.fullmatch(r"([A-Za-z]+) ([0-9]{4})", t):
        mon = FULL.index(m[1].lower()) + 1 if m[1].lower() in FULL else None
        return make(int(m[2]), mon, 1)
    if m := re.fullmatch(r"Q([1-4]) ([0-9]{4})", t):
        return make(int(m[2]), 3 * int(m[1]) - 2, 1)
    if m := re.fullmatch(r"([0-9]{4})", t):
        return make(int(m[1]), 1, 1)
    return None


digits = lambda n: st.text("0123456789", min_size=n, max_size=n)
month_word = st.sampled_from(ABBR + FULL + ["Sept", "MAY", "Jun", "xyz", "June"]).map(
    lambda w: w.capitalize() if w.islower() else w
)
date_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits(4), digits(2), digits(2)),
    st.builds(lambda y, m, d, h, mi: f"{y}-{m}-{d} {h}:{mi}", digits(4), digits(2), digits(2), digits(2), digits(2)),
    st.builds(lambda d, w, y: f"{d} {w}, {y}", st.integers(0, 39).map(str), month_word, digits(4)),
    st.builds(lambda w, d, y: f"{w} {d}, {y}", month_word, st.integers(0, 39).map(str), digits(4)),
    st.builds(lambda w, y: f"{w} {y}", month_word, digits(4)),
    st.builds(lambda q, y: f"Q{q} {y}", st.integers(0, 6), digits(4)),
    digits(4),
    st.sampled_from(["Coming soon", "TO BE ANNOUNCED", "", " 2020", "2020 ", "q1 2020"]),
    st.text(max_size=12),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_texts, min_size=50, max_size=200))
def test_dates_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_date_text(F.col("t")).alias("p")).collect()]
    assert got == [model_date(t) for t in texts]


def model_int(t):
    m = re.fullmatch(r"[ \t]*([+-]?[0-9]+)(\.[0-9]+)?[ \t]*", t)
    if not m:
        return None
    v = int(m[1])
    return v if -(2**31) <= v < 2**31 else None


int_texts = st.one_of(
    st.builds(lambda a, b, c, d: f"{a}{b}{c}{d}", st.sampled_from(["", " ", "\t", "  "]),
              st.sampled_from(["", "+", "-"]), st.integers(0, 2**34).map(str),
              st.sampled_from(["", ".5", ".", "e2", "+", " ", ".25 "])),
    st.text(max_size=8),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(int_texts, min_size=50, max_size=200))
def test_lenient_int_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(lenient_int(F.col("t")).alias("v")).collect()]
    assert got == [model_int(t) for t in texts]


def model_owners(t):
    pieces = t.replace(" ", "").replace(",", "").split("..")

    def bound(p):
        if not re.fullmatch(r"[+-]?[0-9]+", p):
            return None
        v = int(p)
        return v if -(2**31) <= v < 2**31 else None

    return bound(pieces[0]), bound(pieces[1]) if len(pieces) > 1 else None


owner_texts = st.one_of(
    st.builds(lambda a, b, sep: f"{a:,}{sep}{b:,}", st.integers(0, 2**33), st.integers(0, 2**33),
              st.sampled_from([" .. ", "..", " ... ", " .. .. "])),
    st.builds(lambda a: f"{a:,}", st.integers(-10, 2**32)),
    st.text(" ,.0123456789N/A+-", max_size=12),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(owner_texts, min_size=50, max_size=200))
def test_owner_bounds_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    low, high = owner_bounds(F.col("t"))
    got = [(r.a, r.b) for r in df.select(low.alias("a"), high.alias("b")).collect()]
    assert got == [model_owners(t) for t in texts]
