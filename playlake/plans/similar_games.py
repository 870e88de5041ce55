"""The most similar games of every game, by the traits they share.

Comparing all games is avoided by looking them up by what they have in
common: every combination of a game's traits is a key, and under each key only
the games with the fewest traits are kept, because among games that share the
same traits those with the fewest others are the most similar. A game then
meets a handful of games for each of its own combinations, however many games
share a genre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIT_FIELDS = ["genres", "categories", "developers", "publishers"]

#: Traits of a game whose combinations are looked up. A game with more is looked up by its rarest ones; the
#: similarities shown still count all of its traits, but a better match may be missed.
LOOKED_UP = 12


def _traits_of(apps: DataFrame) -> DataFrame:
    """One row per game and different trait, as a hash of its field and text."""
    texts = F.array(*[F.coalesce(F.col(c), F.array().cast("array<string>")) for c in TRAIT_FIELDS])
    rows = apps.filter("type = 'game' and app_id is not null").select("app_id", F.posexplode(texts).alias("field", "texts"))
    rows = rows.select("app_id", "field", F.explode("texts").alias("text")).filter("text != ''")
    return rows.select("app_id", F.xxhash64("field", "text").alias("trait")).distinct()


def _combinations(traits: Column) -> Column:
    """All sets of some of the traits, each as one hash and its size."""
    none = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(0).alias("size")))

    def also_with(sets: Column, trait: Column) -> Column:
        more = F.transform(
            sets, lambda s: F.struct(s["key"].bitwiseXOR(trait).alias("key"), (s["size"] + 1).alias("size"))
        )
        return F.concat(sets, more)

    return F.filter(F.aggregate(traits, none, also_with), lambda s: s["size"] > 0)


def similar_games(apps: DataFrame, top: int = 10) -> DataFrame:
    """Per game its ``top`` most similar other games: (app_id, rank, similar_app_id, similarity).

    ``apps`` has one row per app with its type, genres, categories, developers
    and publishers. Similarity is the share of common traits among those that
    either game has; games without a common trait are not similar.
    """
    traits = _traits_of(apps)
    counted = traits.join(traits.groupBy("trait").agg(F.count("*").alias("games")), "trait")
    games = counted.groupBy("app_id").agg(F.sort_array(F.collect_list(F.struct("games", "trait"))).alias("traits"))
    games = games.select("app_id", F.col("traits.trait").alias("traits"), F.size("traits").alias("n")).checkpoint()

    keys = games.select("app_id", "n", F.inline(_combinations(F.slice("traits", 1, LOOKED_UP))))
    smallest = F.row_number().over(Window.partitionBy("key").orderBy("n", "app_id"))
    # One more than asked for, since a game may find itself.
    found = keys.withColumn("place", smallest).filter(F.col("place") <= top + 1)
    found = found.select("key", F.col("app_id").alias("similar_app_id"), F.col("n").alias("n_similar"))
    at_least = F.col("size") / (F.col("n") + F.col("n_similar") - F.col("size"))
    pairs = keys.join(found, "key").filter("app_id != similar_app_id")
    pairs = pairs.groupBy("app_id", "similar_app_id").agg(F.max(at_least).alias("at_least"))
    order = Window.partitionBy("app_id")
    best = F.row_number().over(order.orderBy(F.desc("at_least"), "similar_app_id"))
    pairs = pairs.withColumn("place", best).filter(F.col("place") <= top).select("app_id", "similar_app_id")

    other = games.select(F.col("app_id").alias("similar_app_id"), F.col("traits").alias("others"), F.col("n").alias("n_similar"))
    both = pairs.join(games, "app_id").join(other, "similar_app_id")
    shared = F.size(F.array_intersect("traits", "others"))
    both = both.withColumn("similarity", shared / (F.col("n") + F.col("n_similar") - shared))
    rank = F.row_number().over(order.orderBy(F.desc("similarity"), "similar_app_id"))
    return both.select("app_id", rank.alias("rank"), "similar_app_id", "similarity")
