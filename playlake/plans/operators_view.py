"""Whole-table views of the single operators the refined jobs are built from.

Each shows one step of the pipeline on its own, over the full tables, so
the step can be inspected and tested apart from the jobs that chain them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions.clean import count_items, is_present, nan_to_null
from playlake.functions.dates import format_date
from playlake.plans import fetch, refined
from playlake.plans.profiles import normalize_dates
from playlake.sources import archives, landing


def scan_raw_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw table scanned with its declared schema across all loads: rows per (table, stamp, input)."""
    parts = [
        df.groupBy("timestamp", "input").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "timestamp", "input", "rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, parts)


def explode_app_map(files: DataFrame) -> DataFrame:
    """The id-keyed answers of the landed store batches as (path, position, app_key, success) rows."""
    batches = landing.files_ending(files, ".json").where(F.col("path").contains("/store_details/"))
    parsed = batches.select("path", F.from_json(landing.decoded_text(F.col("content")), schemas.STORE_BATCH).alias("b"))
    elements = parsed.select("path", F.posexplode("b").alias("position", "element"))
    return elements.select("path", F.col("position").cast("int"), F.explode("element").alias("app_key", "answer")).select(
        "path", "position", "app_key", F.col("answer.success").alias("success")
    )


def valid_apps(store: DataFrame) -> DataFrame:
    """Stored answers whose success is true: (app_key, timestamp, app_id)."""
    return store.where(F.col("success")).select("app_key", "timestamp", F.col("data.store_appid").alias("app_id"))


def flatten_nested(store: DataFrame, rates: DataFrame) -> DataFrame:
    """Every successful answer with its nested fields selected, renamed and cleaned (no shuffle of the raw rows)."""
    return refined.clean_store_answers(store, rates).drop("key_number")


def presence_flags(store: DataFrame) -> DataFrame:
    """Per successful answer: whether website, about, short and detailed descriptions are present."""
    d = F.col("data")
    return store.where(F.col("success")).select(
        "app_key", "timestamp",
        is_present(d["website"]).alias("has_website"),
        is_present(d["about_the_game"]).alias("has_about_the_game"),
        is_present(d["short_description"]).alias("has_short_description"),
        is_present(d["detailed_description"]).alias("has_detailed_description"),
    )


def array_counts(store: DataFrame) -> DataFrame:
    """Per successful answer: lengths of its dlc, developer, publisher, category and genre lists (NULL as 0)."""
    d = F.col("data")
    return store.where(F.col("success")).select(
        "app_key", "timestamp",
        *[count_items(d[c]).alias(f"{c}_count") for c in ("dlc", "developers", "publishers", "categories", "genres")],
    )


def format_dates(store: DataFrame, prices: DataFrame, players: DataFrame) -> DataFrame:
    """Every distinct parseable date text rendered as the search index stores it (yyyy/MM/dd HH:mm:ss)."""
    parsed = normalize_dates(store, prices, players).where(F.col("parsed").isNotNull())
    return parsed.select("text", format_date(F.col("parsed")).alias("formatted"))


def nan_to_null_counts(players: DataFrame) -> DataFrame:
    """Player-count rows with NaN counts turned into NULL: (member, Time, timestamp, input, player_count)."""
    return players.select("member", "Time", "timestamp", "input", nan_to_null(F.col("Playercount")).alias("player_count"))


def games_only(store: DataFrame) -> DataFrame:
    """Successful stored answers (keyed by a whole number) whose type is exactly 'game': (appid), repeats kept."""
    return fetch.fetched_app_types(store.where("success")).where(F.col("type") == "game").select("appid")


def request_urls(store: DataFrame, stats: DataFrame, template: str = fetch.STATS_URL) -> DataFrame:
    """The statistics request table: one URL per stored game without statistics."""
    return fetch.pending_stats_ids(store, stats).select(
        "appid", fetch.request_url(template, F.col("appid")).alias("url")
    )


def join_app_stats(store: DataFrame, stats: DataFrame) -> DataFrame:
    """Each app's winning answer left-joined to its key's latest statistics: ids and raw statistics."""
    winners = refined.winning_answers(refined.clean_store_answers(store, None))
    joined = winners.join(refined.latest_stats(stats), F.col("key_number") == F.col("stats_appid"), "left")
    return joined.select(
        "app_id", "app_key", F.col("stats_appid").isNotNull().alias("has_stats"),
        "positives_reviews", "negatives_reviews", "users_score", "min_owners", "max_owners",
    )


def union_sources(files: DataFrame) -> DataFrame:
    """Rows of both player-count archives as one bag: CSV data lines and JSON records per (archive, member)."""
    players = files.where(F.col("path").rlike(r"/players_[^/]*\.zip$"))
    records = archives.json_member_records(archives.archive_json_texts(players))
    rows = archives.archive_csv_lines(players).select("path", "member").unionAll(records.select("path", "member"))
    return rows.groupBy(F.substring_index("path", "/", -1).alias("archive"), "member").agg(
        F.count(F.lit(1)).alias("rows")
    )


def stamp_load(files: DataFrame, stamp: str) -> DataFrame:
    """The landed app list wrapped in the raw envelope: each record with the run's load stamp and input."""
    rows = landing.unnest_app_list(files)
    return rows.select(
        "appid", "name", F.lit(stamp).alias("timestamp"), landing.landing_input(F.col("path")).alias("input")
    )
