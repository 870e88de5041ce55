"""Store prices in minor units and local currency, converted to US dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usd_from_minor(final: Column, units_per_usd: Column) -> Column:
    """(final / 100) / units_per_usd in double precision, stored as float.

    Every currency is divided by 100, including those without minor units;
    no rounding. NULL when the price, the currency or its rate is missing.
    """
    return F.try_divide(final / F.lit(100.0), units_per_usd).cast("float")


def with_usd_price(df: DataFrame, rates: DataFrame, currency: str, final: str, out: str) -> DataFrame:
    """Add ``out``, the USD value of the ``currency``/``final`` columns of ``df``.

    The rates table is a reference table of one row per currency; the join
    matches the code exactly (case matters) and keeps rows without a rate.
    Its size is known to the planner from the Parquet footer, so Spark
    broadcasts it when it is under the broadcast threshold and falls back to
    a shuffle join beyond it; no hint forces a broadcast of unchecked size.
    """
    r = rates.select(F.col("currency").alias("__rate_currency"), F.col("units_per_usd").alias("__units_per_usd"))
    joined = df.join(r, F.col(currency) == F.col("__rate_currency"), "left")
    return joined.withColumn(out, usd_from_minor(F.col(final), F.col("__units_per_usd"))).drop(
        "__rate_currency", "__units_per_usd"
    )
