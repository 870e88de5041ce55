"""Keep-the-latest operators over load-stamped rows.

They are aggregations rather than window functions on purpose: an
aggregation combines rows map-side before the shuffle, so a key holding a
large share of the rows (a flagship title, a copied response) collapses to
one row per task before it moves, while a window would sort all of that
key's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order``.

    Of rows tied on ``order`` the one with the greatest payload is kept, so
    the same rows always give the same result.
    """
    order = F.col(order) if isinstance(order, str) else order
    packed = F.struct(order.alias("order"), F.struct(*[F.col(c) for c in payload]).alias("payload"))
    return df.groupBy(*keys).agg(F.max(packed).alias("__row")).select(*keys, "__row.payload.*")


def latest_load_keys(rows: DataFrame, group: Sequence[str], stamp: str = "timestamp") -> DataFrame:
    """The greatest load stamp per group: (group..., stamp), one row per group.

    Joining rows back on (group, stamp) keeps exactly the rows of each
    group's latest load, with repeats inside that load kept. The rows are
    first reduced to their distinct (group, stamp) pairs, a hash aggregation
    with no aggregate buffer, so the large table is never sorted; the
    maximum is then taken over one row per group and load. (``max_by`` is
    used rather than ``max``: the optimizer drops a distinct below ``max``,
    which ignores duplicates anyway, and string ``max`` aggregates by sorting.)
    """
    loads = rows.select(*group, stamp).distinct()
    return loads.groupBy(*group).agg(F.max_by(stamp, stamp).alias(stamp))
