"""Mixed-shape date texts of the store and the archives, parsed with built-ins.

Each accepted shape is a whole-text regular expression; the first matching
shape wins and its parts are assembled with ``try_make_timestamp_ntz``, so
parsing needs no session time zone and impossible values (Feb 30, hour 24)
give NULL instead of failing the job. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, matched case-insensitively: three-letter abbreviations
# (note: "Sep", never "Sept") and full names.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Texts that announce a date instead of giving one (compared in lower case).
ANNOUNCEMENTS = ["coming soon", "to be announced"]

# Accepted shapes in matching order: (name, whole-text pattern). `\z` anchors at
# the very end, so a trailing newline does not match.
SHAPES = [
    ("iso_date", r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"),
    ("iso_minute", r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"),
    ("day_month_year", r"^([0-9]{1,2}) ([A-Za-z]{3}), ([0-9]{4})\z"),
    ("month_day_year", r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})\z"),
    ("short_month_year", r"^([A-Za-z]{3}) ([0-9]{4})\z"),
    ("full_month_year", r"^([A-Za-z]+) ([0-9]{4})\z"),
    ("quarter", r"^Q([1-4]) ([0-9]{4})\z"),
    ("year", r"^([0-9]{4})\z"),
]
_PATTERN = dict(SHAPES)


def _month_number(name: Column, names: list[str]) -> Column:
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(name))


def _part(text: Column, shape: str, group: int) -> Column:
    return F.regexp_extract(text, _PATTERN[shape], group)


def _num(text: Column, shape: str, group: int) -> Column:
    return _part(text, shape, group).try_cast("int")


def _stamp(
    year: Column, month: Column, day: Column, hour: Column | None = None, minute: Column | None = None
) -> Column:
    zero = F.lit(0)
    hour = hour if hour is not None else zero
    minute = minute if minute is not None else zero
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, zero)
    # Year 0 is a valid proleptic year for Spark but not a calendar year here.
    return F.when(year != 0, ts)


def is_announcement(text: Column) -> Column:
    return F.lower(text).isin(*ANNOUNCEMENTS)


def date_shape(text: Column) -> Column:
    """Name of the first accepted shape the text matches.

    'announce' for coming-soon texts, 'null' for NULL and 'other' otherwise.
    A text of a known shape with an impossible value keeps its shape name.
    """
    expr = F.when(text.isNull(), F.lit("null")).when(is_announcement(text), F.lit("announce"))
    for name, pattern in SHAPES:
        expr = expr.when(text.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def _at(text: Column, start: int, length: int) -> Column:
    """Digits at a fixed position, for shapes whose whole-text pattern has already matched."""
    return F.substring(text, start, length).try_cast("int")


def parse_date_text(text: Column) -> Column:
    """Parse a date text of any accepted shape into ``timestamp_ntz`` (NULL otherwise).

    The fixed-width shapes (the archives' daily dates and minute times, the
    quarters and years) take their parts by position once their pattern has
    matched; only the shapes with month names extract by pattern.
    """
    iso_date = _stamp(_at(text, 1, 4), _at(text, 6, 2), _at(text, 9, 2))
    iso_minute = _stamp(_at(text, 1, 4), _at(text, 6, 2), _at(text, 9, 2), _at(text, 12, 2), _at(text, 15, 2))
    s = "day_month_year"
    day_month_year = _stamp(_num(text, s, 3), _month_number(_part(text, s, 2), MONTH_ABBREVIATIONS), _num(text, s, 1))
    s = "month_day_year"
    month_day_year = _stamp(_num(text, s, 3), _month_number(_part(text, s, 1), MONTH_ABBREVIATIONS), _num(text, s, 2))
    s = "short_month_year"
    short_month_year = _stamp(_num(text, s, 2), _month_number(_part(text, s, 1), MONTH_ABBREVIATIONS), F.lit(1))
    s = "full_month_year"
    full_month_year = _stamp(_num(text, s, 2), _month_number(_part(text, s, 1), MONTH_NAMES), F.lit(1))
    quarter = _stamp(_at(text, 4, 4), _at(text, 2, 1) * 3 - 2, F.lit(1))
    year = _stamp(_at(text, 1, 4), F.lit(1), F.lit(1))
    by_shape = {
        "iso_date": iso_date,
        "iso_minute": iso_minute,
        "day_month_year": day_month_year,
        "month_day_year": month_day_year,
        "short_month_year": short_month_year,
        "full_month_year": full_month_year,
        "quarter": quarter,
        "year": year,
    }
    expr = F.when(text.isNull() | is_announcement(text), F.lit(None).cast("timestamp_ntz"))
    for name, pattern in SHAPES:
        expr = expr.when(text.rlike(pattern), by_shape[name])
    return expr.otherwise(F.lit(None).cast("timestamp_ntz"))


def format_date(ts: Column) -> Column:
    """Render a timestamp the way the search index stores it: ``yyyy/MM/dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy/MM/dd HH:mm:ss")
