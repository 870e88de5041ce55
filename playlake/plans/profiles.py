"""Column-cleaning jobs run over whole tables, and the date-shape drift report.

Each job applies one cleaner from :mod:`playlake.functions` to every distinct
value a raw table holds, so a change of source format shows up as a table
of texts and their parsed values. Distinct values are taken per source
before the union, so each branch is reduced map-side before it shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.clean import count_items, descriptions, lenient_int, owner_bounds
from playlake.functions.dates import date_shape, parse_date_text
from playlake.functions.money import with_usd_price


def _date_texts(store: DataFrame, prices: DataFrame, players: DataFrame) -> list[tuple[str, DataFrame]]:
    return [
        ("release_date", store.select(F.col("data.release_date.date").alias("text"))),
        ("price_date", prices.select(F.col("Date").alias("text"))),
        ("player_time", players.select(F.col("Time").alias("text"))),
    ]


def normalize_dates(store: DataFrame, prices: DataFrame, players: DataFrame) -> DataFrame:
    """Every distinct non-NULL date text of the lake with its parsed timestamp."""
    texts = [df.where(F.col("text").isNotNull()).distinct() for _, df in _date_texts(store, prices, players)]
    distinct = reduce(DataFrame.union, texts).distinct()
    return distinct.select("text", parse_date_text(F.col("text")).alias("parsed"))


def date_shape_profile(store: DataFrame, prices: DataFrame, players: DataFrame) -> DataFrame:
    """Per date column and shape: how many values have that shape and how many fail to parse."""
    parts = []
    for column_name, df in _date_texts(store, prices, players):
        parts.append(
            df.select(
                F.lit(column_name).alias("column_name"),
                date_shape(F.col("text")).alias("shape"),
                parse_date_text(F.col("text")).isNull().alias("unparsed"),
            )
        )
    rows = reduce(DataFrame.union, parts)
    return rows.groupBy("column_name", "shape").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("unparsed")).alias("unparsed")
    )


def owner_range_bounds(stats: DataFrame) -> DataFrame:
    """Every distinct owner-range text with its lower and upper owner counts."""
    owners = stats.select("owners").where(F.col("owners").isNotNull()).distinct()
    low, high = owner_bounds(F.col("owners"))
    return owners.select("owners", low.alias("min_owners"), high.alias("max_owners"))


def prices_to_usd(store: DataFrame, rates: DataFrame) -> DataFrame:
    """Every distinct (currency, final) store price with its US-dollar value."""
    prices = (
        store.where(F.col("data.price_overview").isNotNull())
        .select(
            F.col("data.price_overview.currency").alias("currency"),
            F.col("data.price_overview.final").alias("final"),
        )
        .distinct()
    )
    return with_usd_price(prices, rates, "currency", "final", "usd_price")


def lenient_int_cast(store: DataFrame) -> DataFrame:
    """Every distinct required-age text with its lenient integer reading."""
    ages = store.select(F.col("data.required_age").alias("required_age")).where(F.col("required_age").isNotNull())
    return ages.distinct().select("required_age", lenient_int(F.col("required_age")).alias("age"))


def extract_descriptions(store: DataFrame) -> DataFrame:
    """Category and genre descriptions of every valid answer as plain lists, with list lengths."""
    d = F.col("data")
    return store.where(F.col("success") & d.isNotNull()).select(
        "app_key",
        "timestamp",
        descriptions(d["categories"]).alias("categories"),
        descriptions(d["genres"]).alias("genres"),
        count_items(d["categories"]).alias("category_count"),
        count_items(d["genres"]).alias("genre_count"),
        count_items(d["dlc"]).alias("dlcs_count"),
    )
