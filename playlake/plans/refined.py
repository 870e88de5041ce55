"""The three refined tables: the app dimension and the price and player-count histories.

Store answers are cleaned once into narrow rows (flags instead of long
descriptions, parsed dates, a USD price) before anything is shuffled; the
dimension and both history joins are built from those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.clean import (
    count_items,
    descriptions,
    is_present,
    lenient_int,
    member_app_id,
    nan_to_null,
    owner_bounds,
    whole_number,
)
from playlake.functions.dates import parse_date_text
from playlake.functions.money import with_usd_price
from playlake.lake import Lake
from playlake.operators.latest import latest_load_keys, latest_per_key
from playlake.sinks.tables import overwrite_history, overwrite_keyed

APP_DETAILS_COLUMNS = [
    "name", "type", "dlcs_count", "app_id", "is_free", "required_age",
    "has_website", "has_about_the_game", "has_short_description", "has_detailed_description",
    "metacritic_score", "developers", "publishers", "categories", "genres",
    "is_coming_soon", "release_date", "usd_price",
    "positives_reviews", "negatives_reviews", "users_score", "min_owners", "max_owners",
]
STORE_SIDE_COLUMNS = APP_DETAILS_COLUMNS[:18]
STATS_SIDE_COLUMNS = APP_DETAILS_COLUMNS[18:]

PRICE_HISTORY_COLUMNS = [
    "name", "type", "app_id", "release_date", "initial_usd_price",
    "date", "initial_day_price", "final_day_price", "discount_percentage",
]
PLAYER_COUNT_HISTORY_COLUMNS = ["name", "type", "app_id", "release_date", "date", "player_count"]


def clean_store_answers(store: DataFrame, rates: DataFrame | None, *more: Column) -> DataFrame:
    """One narrow, cleaned row per successful store answer.

    Keeps ``app_key``, ``timestamp`` and ``key_number`` (the key read as a
    whole number) beside the store-side columns of the app dimension.
    Answers whose ``success`` is false or NULL are dropped; an answer with
    success true and no data keeps NULL columns. Without a rates table the
    USD price is left NULL (the player-count history does not need it).
    ``more`` columns of the answers are kept as they are.
    """
    d = F.col("data")
    cleaned = store.where(F.col("success")).select(
        "app_key",
        "timestamp",
        whole_number(F.col("app_key")).alias("key_number"),
        d["name"].alias("name"),
        d["type"].alias("type"),
        count_items(d["dlc"]).alias("dlcs_count"),
        d["store_appid"].alias("app_id"),
        d["is_free"].alias("is_free"),
        lenient_int(d["required_age"]).alias("required_age"),
        is_present(d["website"]).alias("has_website"),
        is_present(d["about_the_game"]).alias("has_about_the_game"),
        is_present(d["short_description"]).alias("has_short_description"),
        is_present(d["detailed_description"]).alias("has_detailed_description"),
        d["metacritic"]["score"].alias("metacritic_score"),
        d["developers"].alias("developers"),
        d["publishers"].alias("publishers"),
        descriptions(d["categories"]).alias("categories"),
        descriptions(d["genres"]).alias("genres"),
        d["release_date"]["coming_soon"].alias("is_coming_soon"),
        parse_date_text(d["release_date"]["date"]).alias("release_date"),
        d["price_overview"]["currency"].alias("currency"),
        d["price_overview"]["final"].alias("final"),
        *more,
    )
    if rates is None:
        priced = cleaned.withColumn("usd_price", F.lit(None).cast("float"))
    else:
        priced = with_usd_price(cleaned, rates, "currency", "final", "usd_price")
    return priced.drop("currency", "final")


def latest_stats(stats: DataFrame) -> DataFrame:
    """Per stats appid, the record of the latest load: (appid, stats-side columns)."""
    keyed = stats.where(F.col("appid").isNotNull())
    latest = latest_per_key(keyed, ["appid"], "timestamp", ["positive", "negative", "userscore", "owners"])
    min_owners, max_owners = owner_bounds(F.col("owners"))
    return latest.select(
        F.col("appid").alias("stats_appid"),
        F.col("positive").alias("positives_reviews"),
        F.col("negative").alias("negatives_reviews"),
        F.col("userscore").alias("users_score"),
        min_owners.alias("min_owners"),
        max_owners.alias("max_owners"),
    )


def winning_answers(cleaned: DataFrame, columns: list[str] = STORE_SIDE_COLUMNS) -> DataFrame:
    """One cleaned answer per ``app_id`` (the inner store id).

    Among an app's answers the latest load wins; within a load, the answer
    whose key equals the app id as text, then the smallest key, then the
    smallest values. Done as two
    map-side-combined aggregations (per load, then per app) so that an app
    with very many answers never lands whole in one task. Only ``columns`` are kept
    beside the keys, so callers that need few of them read few of them.
    """
    rows = cleaned.where(F.col("app_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in ["app_key", "key_number", *columns]])
    other_key = (F.col("app_key") != F.col("app_id").cast("string")).alias("other_key")
    first = F.min(F.struct(other_key, "app_key", payload.alias("payload")))["payload"]
    per_load = rows.groupBy("app_id", "timestamp").agg(first.alias("__row"))
    per_app = per_load.groupBy("app_id").agg(F.max_by(F.col("__row"), F.col("timestamp")).alias("__row"))
    return per_app.select("__row.*")


def app_details_from(cleaned: DataFrame, stats: DataFrame) -> DataFrame:
    """The app dimension from cleaned answers and raw statistics (one row per app_id).

    Statistics join on the winning answer's key read as a number, not on
    the inner id; apps without statistics keep NULL statistics columns.
    """
    apps = winning_answers(cleaned)
    joined = apps.join(latest_stats(stats), F.col("key_number") == F.col("stats_appid"), "left")
    return joined.select(*APP_DETAILS_COLUMNS)


def app_details(store: DataFrame, stats: DataFrame, rates: DataFrame) -> DataFrame:
    """Refined app dimension: one cleaned row per app with store details, statistics and a USD price."""
    return app_details_from(clean_store_answers(store, rates), stats)


def apps_by_key(cleaned: DataFrame) -> DataFrame:
    """Per store key, its latest successful answer's identity, release date and USD price.

    This is the app side of both history joins, keyed by ``key_number``.
    """
    keyed = cleaned.where(F.col("key_number").isNotNull())
    return latest_per_key(
        keyed,
        ["app_key"],
        "timestamp",
        ["key_number", "name", "type", "app_id", "release_date", "usd_price"],
    ).drop("app_key")


def _latest_history_rows(rows: DataFrame, apps: DataFrame) -> DataFrame:
    """History rows of each (input, app)'s latest load, joined to their app.

    The per-(input, app) latest stamps are computed by a map-side-combined
    aggregation and joined to the app side first; that small table then
    meets the large history in a single equi-join on (input, app, stamp),
    which both keeps only the latest load and attaches the app columns.
    The hint has tasks hold their part of the small table and stream the
    history past it: histories compress so well that the planner would take
    them for small by their files, and send them whole to every executor.
    """
    keyed = rows.where(F.col("key_number").isNotNull())
    kept_loads = latest_load_keys(keyed, ["input", "key_number"]).join(apps, "key_number")
    return keyed.join(kept_loads.hint("shuffle_hash"), ["input", "key_number", "timestamp"])


def price_history_from(prices: DataFrame, apps: DataFrame, keep_key: bool = False) -> DataFrame:
    """Daily price history: kept archive price rows with their app's identity and USD price.

    With ``keep_key`` the app key (``key_number``) is kept as a last column.
    """
    rows = prices.select(
        "input",
        "timestamp",
        member_app_id(F.col("member")).alias("key_number"),
        "Date",
        "Initialprice",
        "Finalprice",
        "Discount",
    )
    joined = _latest_history_rows(rows, apps)
    return joined.select(
        "name",
        "type",
        "app_id",
        "release_date",
        F.col("usd_price").alias("initial_usd_price"),
        parse_date_text(F.col("Date")).alias("date"),
        F.col("Initialprice").alias("initial_day_price"),
        F.col("Finalprice").alias("final_day_price"),
        F.col("Discount").alias("discount_percentage"),
        *(["key_number"] if keep_key else []),
    )


def player_count_history_from(players: DataFrame, apps: DataFrame, keep_key: bool = False) -> DataFrame:
    """Player-count history: kept archive rows of both archives with their app's identity.

    With ``keep_key`` the app key (``key_number``) is kept as a last column.
    """
    rows = players.select(
        "input",
        "timestamp",
        member_app_id(F.col("member")).alias("key_number"),
        "Time",
        "Playercount",
    )
    joined = _latest_history_rows(rows, apps)
    return joined.select(
        "name",
        "type",
        "app_id",
        "release_date",
        parse_date_text(F.col("Time")).alias("date"),
        nan_to_null(F.col("Playercount")).alias("player_count"),
        *(["key_number"] if keep_key else []),
    )


def price_history(prices: DataFrame, store: DataFrame, rates: DataFrame) -> DataFrame:
    return price_history_from(prices, apps_by_key(clean_store_answers(store, rates)))


def player_count_history(players: DataFrame, store: DataFrame) -> DataFrame:
    return player_count_history_from(players, apps_by_key(clean_store_answers(store, None)))


def refresh_refined(spark: SparkSession, raw: Lake, refined: Lake) -> DataFrame:
    """Rebuild the three refined tables of ``refined`` from the raw tables of ``raw``.

    Store answers are cleaned once and checkpointed to the session's shared
    checkpoint folder, then feed the dimension and both histories. Each
    table replaces its previous content under its own name. Returns one row
    per table with the row count it holds after the run.
    """
    store = raw.read(spark, "store_responses")
    rates = raw.read(spark, "currency_rates")
    cleaned = clean_store_answers(store, rates).checkpoint()
    apps = apps_by_key(cleaned)
    overwrite_keyed(app_details_from(cleaned, raw.read(spark, "stats_responses")), refined.path("app_details"), "app_id")
    overwrite_history(price_history_from(raw.read(spark, "price_points"), apps), refined.path("price_history"))
    overwrite_history(
        player_count_history_from(raw.read(spark, "player_counts"), apps), refined.path("player_count_history")
    )
    counts = [
        spark.read.parquet(refined.path(name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("app_details", "price_history", "player_count_history")
    ]
    return counts[0].union(counts[1]).union(counts[2])


def app_details_as_of(store: DataFrame, stats: DataFrame, rates: DataFrame, stamp: str) -> DataFrame:
    """The app dimension as it stood after load ``stamp`` (loads up to it, text order)."""
    return app_details(store.where(F.col("timestamp") <= stamp), stats.where(F.col("timestamp") <= stamp), rates)
