"""Column cleaners for store, statistics and archive fields.

All are built-in expressions (no Python UDFs), so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: decimal digits only.
_WHOLE_NUMBER = r"^[0-9]+\z"
# A lenient integer: optional sign, digits, optional point and fraction digits.
_LENIENT_INT = r"^[ \t]*([+-]?[0-9]+)(\.[0-9]+)?[ \t]*\z"
# A signed integer, as allowed in owner-range bounds.
_SIGNED_INT = r"^[+-]?[0-9]+\z"


def whole_number(text: Column) -> Column:
    """Text of decimal digits read as a bigint; NULL when not all digits or too large."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def member_app_id(member: Column) -> Column:
    """App id of an archive member: its base name up to the first '.', as a whole number.

    ``prices/570.csv`` and ``prices/570.v2.csv`` give 570; ``prices/notes.csv`` gives NULL.
    """
    base = F.substring_index(member, "/", -1)
    return whole_number(F.substring_index(base, ".", 1))


def lenient_int(text: Column) -> Column:
    """Integer part of a number written as text, the way a lenient cast reads it.

    Leading and trailing spaces and tabs are ignored and a fraction is dropped
    toward zero ('17.5' gives 17, ' 16 ' gives 16); anything else ('18+',
    '1e2', 'M', empty) and values outside the int range give NULL.
    """
    digits = F.regexp_extract(text, _LENIENT_INT, 1)
    return F.when(text.rlike(_LENIENT_INT), digits.try_cast("int"))


def _bound(piece: Column) -> Column:
    return F.when(piece.rlike(_SIGNED_INT), piece.try_cast("int"))


def owner_bounds(owners: Column) -> tuple[Column, Column]:
    """Lower and upper owner counts of a range text such as '20,000 .. 50,000'.

    Spaces and commas are removed and the text is split at each '..'; a
    missing, empty or non-numeric piece gives NULL for that bound only.
    """
    pieces = F.split(F.translate(owners, " ,", ""), r"\.\.")
    return _bound(F.get(pieces, 0)), _bound(F.get(pieces, 1))


def is_present(field: Column) -> Column:
    """True unless the field is NULL; an empty text counts as present."""
    return field.isNotNull()


def descriptions(items: Column) -> Column:
    """The `description` of each element, in order with repeats; a NULL list gives []."""
    return F.coalesce(F.transform(items, lambda x: x.getField("description")), F.array().cast("array<string>"))


def count_items(items: Column) -> Column:
    """Length of a list, 0 when NULL."""
    return F.coalesce(F.array_size(items), F.lit(0))


def nan_to_null(value: Column) -> Column:
    """A NaN measure becomes NULL; other values, NULL included, are unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))
