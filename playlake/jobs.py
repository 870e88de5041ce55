"""Entry points, one per job: each takes a session and the folder of the lake's tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``)
with their declared schemas and returns the result as a DataFrame; jobs that
write tables write them below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.lake import Lake, work_folder
from playlake.plans import analytics, demand, fetch, forecast, index_changes, ingest, merge
from playlake.plans import operators_view, profiles, quality, refined
from playlake.plans import landing as landing_reports
from playlake.plans import similar_games as similarity
from playlake.sinks import bulk
from playlake.sinks import landing as landing_sink
from playlake.sinks.tables import overwrite_history, overwrite_keyed
from playlake.sources import archives, landing
from playlake.streaming import fetch as streaming_fetch
from playlake.streaming import ingest as streaming_ingest
from playlake.streaming import refined as streaming_refined

# Default stamps: the newest landing run, and a load in the middle of the
# raw tables' history for as-of rebuilds, merges and version tables.
LOAD_STAMP = "20250901031500"
AUDIT_STAMP = "20241001120045"


def _app_details(spark: SparkSession, lake: Lake) -> DataFrame:
    return refined.app_details(
        lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"), lake.read(spark, "currency_rates")
    )


def _app_columns(spark: SparkSession, lake: Lake, columns: list[str]) -> DataFrame:
    """A few store-side columns of the app dimension, one row per app, without reading the others."""
    return refined.winning_answers(refined.clean_store_answers(lake.read(spark, "store_responses"), None), columns)


def _price_history(spark: SparkSession, lake: Lake) -> DataFrame:
    return refined.price_history(
        lake.read(spark, "price_points"), lake.read(spark, "store_responses"), lake.read(spark, "currency_rates")
    )


def _player_count_history(spark: SparkSession, lake: Lake) -> DataFrame:
    return refined.player_count_history(lake.read(spark, "player_counts"), lake.read(spark, "store_responses"))


def app_details(spark: SparkSession, root: str) -> DataFrame:
    """Refined app dimension, one row per app_id, written as this run's keyed app table."""
    out = Lake(work_folder(spark, "refined")).path("app_details")
    overwrite_keyed(_app_details(spark, Lake(root)), out, "app_id")
    return spark.read.parquet(out).select(*refined.APP_DETAILS_COLUMNS)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Refined daily price history of the latest archive loads, written as this run's table."""
    out = Lake(work_folder(spark, "refined")).path("price_history")
    overwrite_history(_price_history(spark, Lake(root)), out)
    return spark.read.parquet(out)


def player_count_history(spark: SparkSession, root: str) -> DataFrame:
    """Refined player-count history of the latest loads of both archives, written as this run's table."""
    out = Lake(work_folder(spark, "refined")).path("player_count_history")
    overwrite_history(_player_count_history(spark, Lake(root)), out)
    return spark.read.parquet(out)


# Column-cleaning jobs over whole tables.


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text of the lake with its parsed timestamp."""
    lake = Lake(root)
    return profiles.normalize_dates(
        lake.read(spark, "store_responses"), lake.read(spark, "price_points"), lake.read(spark, "player_counts")
    )


def date_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    """Date values per column and shape, with how many fail to parse."""
    lake = Lake(root)
    return profiles.date_shape_profile(
        lake.read(spark, "store_responses"), lake.read(spark, "price_points"), lake.read(spark, "player_counts")
    )


def owner_range_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Owner-range texts split into lower and upper owner counts."""
    return profiles.owner_range_bounds(Lake(root).read(spark, "stats_responses"))


def prices_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store prices converted to US dollars."""
    lake = Lake(root)
    return profiles.prices_to_usd(lake.read(spark, "store_responses"), lake.read(spark, "currency_rates"))


def lenient_int_cast(spark: SparkSession, root: str) -> DataFrame:
    """Distinct required-age texts read leniently as integers."""
    return profiles.lenient_int_cast(Lake(root).read(spark, "store_responses"))


def extract_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Category and genre descriptions of every valid store answer."""
    return profiles.extract_descriptions(Lake(root).read(spark, "store_responses"))


# Data-quality reports.


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and emptiness of every raw, landing and reference table."""
    lake = Lake(root)
    names = [
        "app_listing", "store_responses", "stats_responses", "price_points", "player_counts",
        "archive_apps", "landing_files", "fetch_log", "currency_rates",
    ]
    return quality.record_counts({n: lake.read(spark, n) for n in names})


def duplicate_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per id column, per load and per table."""
    lake = Lake(root)
    return quality.duplicate_key_counts(
        {
            "app_listing": (lake.read(spark, "app_listing"), "appid"),
            "store_responses": (lake.read(spark, "store_responses"), "app_key"),
            "stats_responses": (lake.read(spark, "stats_responses"), "appid"),
            "archive_apps": (lake.read(spark, "archive_apps"), "appid"),
        }
    )


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic row per app id of the archive's app table."""
    return quality.dedupe_by_key(Lake(root).read(spark, "archive_apps"))


def ids_in_one_source_only(spark: SparkSession, root: str) -> DataFrame:
    """Ids known to only one of store and statistics."""
    lake = Lake(root)
    return quality.ids_in_one_source_only(lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"))


def ids_missing_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Archive app ids the store holds no details for."""
    lake = Lake(root)
    return quality.ids_missing_from_store(lake.read(spark, "archive_apps"), lake.read(spark, "store_responses"))


def _source_ids(spark: SparkSession, lake: Lake) -> DataFrame:
    return quality.source_ids(
        lake.read(spark, "app_listing"), lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"),
        lake.read(spark, "archive_apps"), lake.read(spark, "price_points"), lake.read(spark, "player_counts"),
    )


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which sources hold each app id seen anywhere."""
    return quality.source_coverage(_source_ids(spark, Lake(root)))


def inner_key_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Store answers whose inner id differs from their request key."""
    return quality.inner_key_mismatches(Lake(root).read(spark, "store_responses"))


def currency_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which store price currencies convert to US dollars."""
    lake = Lake(root)
    return quality.currency_coverage(lake.read(spark, "store_responses"), lake.read(spark, "currency_rates"))


def superseded_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows repeated loads add and the latest-load rule drops."""
    lake = Lake(root)
    return quality.superseded_history_rows(
        {
            "price_points": (lake.read(spark, "price_points"), "Date"),
            "player_counts": (lake.read(spark, "player_counts"), "Time"),
        }
    )


def applist_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids added and removed between consecutive app-list loads."""
    return quality.applist_snapshot_diff(Lake(root).read(spark, "app_listing"))


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the six raw tables, written as a report table of this run."""
    lake = Lake(root)
    report = quality.raw_quality_report({n: lake.read(spark, n) for n in schemas.RAW_TABLES})
    out = work_folder(spark, "raw-quality-report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Fetch planning and fetch-log accounting.


def stored_app_ids(spark: SparkSession, root: str) -> DataFrame:
    """Inner app id of every stored store answer."""
    return fetch.stored_app_ids(Lake(root).read(spark, "store_responses"))


def stored_stats_ids(spark: SparkSession, root: str) -> DataFrame:
    """App ids that have a statistics record."""
    return fetch.stored_stats_ids(Lake(root).read(spark, "stats_responses"))


def fetched_app_types(spark: SparkSession, root: str) -> DataFrame:
    """(app id, type) of every stored store answer."""
    return fetch.fetched_app_types(Lake(root).read(spark, "store_responses"))


def pending_app_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the newest app list without stored details."""
    lake = Lake(root)
    return fetch.pending_app_ids(lake.read(spark, "app_listing"), lake.read(spark, "store_responses"))


def plan_detail_requests(spark: SparkSession, root: str) -> DataFrame:
    """One store request URL per distinct pending id."""
    lake = Lake(root)
    return fetch.plan_detail_requests(lake.read(spark, "app_listing"), lake.read(spark, "store_responses"))


def pending_stats_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored games that have no statistics record yet."""
    lake = Lake(root)
    return fetch.pending_stats_ids(lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"))


def route_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each logged HTTP attempt classified as kept, to retry, or failed."""
    return fetch.route_responses(Lake(root).read(spark, "fetch_log"))


def final_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One final outcome per requested (endpoint, app id)."""
    return fetch.final_fetch_outcomes(Lake(root).read(spark, "fetch_log"))


def fetch_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fetch progress per endpoint."""
    return fetch.fetch_status_counts(fetch.final_fetch_outcomes(Lake(root).read(spark, "fetch_log")))


# Landing-zone readers and reports.


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return Lake(root).read(spark, "landing_files")


def decode_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each landing text file decoded as UTF-8, else Latin-1."""
    return landing.decode_with_fallback(_landing(spark, root))


def scan_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Records of every whole-file JSON landing document."""
    return landing.scan_json_documents(_landing(spark, root))


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the archive's app table CSV."""
    return landing.scan_csv(_landing(spark, root))


def scan_zip_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every CSV member of the landing archives."""
    return archives.scan_zip_csv(_landing(spark, root))


def scan_zip_json(spark: SparkSession, root: str) -> DataFrame:
    """Records of every JSON member of the landing archives."""
    return archives.scan_zip_json(_landing(spark, root))


def archive_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Entries, successes, failures and id-less members per landing archive."""
    return archives.archive_ingest_audit(_landing(spark, root))


def unnest_app_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per app of the landed app lists."""
    return landing.unnest_app_list(_landing(spark, root))


def landing_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Kind, encoding, readability and record count of every landing file."""
    return landing_reports.landing_file_report(_landing(spark, root))


def scan_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files by snapshot and dataset."""
    return landing.scan_snapshot_files(_landing(spark, root))


def cap_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Trial-run caps over the landed app lists and archives."""
    return landing_reports.cap_inputs(_landing(spark, root))


def sample_head(spark: SparkSession, root: str) -> DataFrame:
    """First five records of every landed JSON document."""
    return landing_reports.sample_head(_landing(spark, root))


def key_rows_by_filename(spark: SparkSession, root: str) -> DataFrame:
    """App id and row count of every history member, exposing members without an id."""
    lake = Lake(root)
    return quality.key_rows_by_filename(
        {"price_points": lake.read(spark, "price_points"), "player_counts": lake.read(spark, "player_counts")}
    )


# Loads and table writes. Written tables go to a new folder below the
# session's checkpoint folder for each run.


def ingest_landing(spark: SparkSession, root: str, stamp: str = LOAD_STAMP) -> DataFrame:
    """Load the landing run of ``root`` into a new raw lake under ``stamp``; rows added per table."""
    out = work_folder(spark, "raw-lake")
    return ingest.ingest_landing(spark, _landing(spark, root), Lake(out), stamp, reports=f"{out}/_reports")


def refresh_refined(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three refined tables from the raw tables of ``root``; row count per table."""
    return refined.refresh_refined(spark, Lake(root), Lake(work_folder(spark, "refined")))


def app_details_as_of(spark: SparkSession, root: str, stamp: str = AUDIT_STAMP) -> DataFrame:
    """The app dimension as it stood after load ``stamp``."""
    lake = Lake(root)
    return refined.app_details_as_of(
        lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"), lake.read(spark, "currency_rates"),
        stamp,
    )


def merge_app_details(spark: SparkSession, root: str, since: str = AUDIT_STAMP) -> DataFrame:
    """The app table built from loads before ``since`` with the later loads merged in."""
    lake = Lake(root)
    return merge.merge_app_details(
        spark, lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"),
        lake.read(spark, "currency_rates"), f"{work_folder(spark, 'refined')}/app_details.parquet", since,
    )


def export_bulk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the refined tables of ``root`` and export them as search-index bulk files."""
    run = work_folder(spark, "export")
    refined_lake = Lake(f"{run}/refined")
    refined.refresh_refined(spark, Lake(root), refined_lake)
    tables = {
        "app_details": (refined_lake.read_any(spark, "app_details").drop("bucket"), "app_id"),
        "price_history": (refined_lake.read_any(spark, "price_history"), None),
        "player_count_history": (refined_lake.read_any(spark, "player_count_history"), None),
    }
    return bulk.export_bulk_documents(spark, tables, f"{run}/bulk")


def sync_search_index(spark: SparkSession, root: str, exported: str = AUDIT_STAMP) -> DataFrame:
    """The apps that loads after ``exported`` changed per search index, with their documents written as bulk files."""
    lake, run = Lake(root), work_folder(spark, "sync")

    def tables(until: str | None) -> dict[str, DataFrame]:
        raw = {name: lake.read(spark, name) for name in ("store_responses", "stats_responses", "price_points", "player_counts")}
        if until is not None:
            raw = {name: table.where(F.col("timestamp") <= until) for name, table in raw.items()}
        store, stats, prices, players = raw.values()
        rates = lake.read(spark, "currency_rates")
        return {
            "app_details": refined.app_details(store, stats, rates),
            "price_history": refined.price_history(prices, store, rates),
            "player_count_history": refined.player_count_history(players, store),
        }

    ids = {"app_details": "app_id", "price_history": None, "player_count_history": None}
    new = {}
    for name, table in tables(None).items():
        table.write.parquet(f"{run}/refined/{name}.parquet")
        new[name] = spark.read.parquet(f"{run}/refined/{name}.parquet")
    return index_changes.sync_search_index(spark, tables(exported), new, ids, run)


def append_landing(spark: SparkSession, root: str) -> DataFrame:
    """Append the kept responses of the fetch log of ``root`` to a landing folder as JSON Lines."""
    log = Lake(root).read(spark, "fetch_log")
    kept = fetch.kept_responses(log)
    return landing_sink.append_landing(spark, kept, work_folder(spark, "landing"))


# Analytics.


def player_count_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak and samples of concurrent players per app."""
    return analytics.player_count_daily_peaks(_player_count_history(spark, Lake(root)))


def price_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an app's archived final price changed."""
    return analytics.price_change_points(_price_history(spark, Lake(root)))


def discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each app's archived discounting summary."""
    return analytics.discount_summary(_price_history(spark, Lake(root)))


def genre_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Apps, games and free apps per genre of the app dimension."""
    return analytics.genre_app_counts(_app_columns(spark, Lake(root), ["type", "is_free", "genres"]))


def approx_distinct_apps(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct app ids per source."""
    lake = Lake(root)
    return analytics.approx_distinct_apps(
        analytics.source_id_columns(
            lake.read(spark, "app_listing"), lake.read(spark, "store_responses"),
            lake.read(spark, "stats_responses"), lake.read(spark, "archive_apps"),
            lake.read(spark, "price_points"), lake.read(spark, "player_counts"),
        )
    )


def approx_player_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of concurrent players per app."""
    return analytics.approx_player_count_percentiles(_player_count_history(spark, Lake(root)))


def resolve_redirect_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each store key's final app id after following redirects."""
    return analytics.resolve_redirect_chains(Lake(root).read(spark, "store_responses"))


def store_price_changes(spark: SparkSession, root: str, since: str = AUDIT_STAMP) -> DataFrame:
    """Each app's store price versions across loads, kept as a version table.

    The table is written from the loads before ``since``; the later loads are
    then merged into it, closing each app's open version where it changes.
    """
    store = Lake(root).read(spark, "store_responses")
    out = f"{work_folder(spark, 'versions')}/store_price_changes.parquet"
    analytics.store_price_changes(store.where(F.col("timestamp") < since)).write.mode("overwrite").parquet(out)
    earlier = spark.read.schema(analytics.VERSION_SCHEMA).parquet(out)
    merged = analytics.merge_price_versions(earlier, store.where(F.col("timestamp") >= since)).checkpoint()
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stats_history(spark: SparkSession, root: str) -> DataFrame:
    """Each app's statistics per load, as a time series."""
    return analytics.stats_history(Lake(root).read(spark, "stats_responses"))


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Apps per release month and type in the app dimension."""
    columns = ["type", "is_free", "is_coming_soon", "release_date"]
    return analytics.release_calendar(_app_columns(spark, Lake(root), columns))


def similar_games(spark: SparkSession, root: str) -> DataFrame:
    """The ten games most similar to each game, by genre, category, developer and publisher."""
    return similarity.similar_games(_app_columns(spark, Lake(root), ["type", "app_id", *similarity.TRAIT_FIELDS]))


def price_and_players_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each app's price in force and peak of players on every recorded day."""
    lake = Lake(root)
    return demand.price_and_players_daily(_price_history(spark, lake), _player_count_history(spark, lake))


def discount_player_lift(spark: SparkSession, root: str) -> DataFrame:
    """Each sale of an app, and its players during the sale compared with the week before."""
    lake = Lake(root)
    return demand.discount_player_lift(_price_history(spark, lake), _player_count_history(spark, lake))


def most_played_chart(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most played apps of every month, with their ranks in the month before."""
    lake = Lake(root)
    return demand.most_played_chart(_player_count_history(spark, lake), _app_columns(spark, lake, ["app_id", "name"]))


def complete_edition_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price of each app together with all its add-ons."""
    lake = Lake(root)
    answers = refined.clean_store_answers(
        lake.read(spark, "store_responses"), lake.read(spark, "currency_rates"), F.col("data.dlc").alias("dlc")
    )
    apps = refined.winning_answers(answers, ["app_id", "name", "is_free", "usd_price", "dlc"])
    return demand.complete_edition_prices(apps)


def forecast_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each app's daily peak of players, with a test on its last recorded week."""
    return forecast.forecast_daily_peaks(player_count_daily_peaks(spark, root))


# Streaming versions: each reads its tables from ``root`` as arriving files,
# runs until everything available is processed, and returns the table it keeps.


def stream_ingest_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landing files of ``root`` ingested as a stream; rows added per raw table and stamp."""
    run = work_folder(spark, "stream-ingest")
    return streaming_ingest.stream_ingest_landing(
        spark, root, Lake(f"{run}/raw"), f"{run}/_checkpoints", f"{run}/_reports", glob="landing_files*.parquet"
    )


def stream_app_details_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The app dimension kept current from store and statistics rows arriving in ``root``."""
    rates = Lake(root).read(spark, "currency_rates")
    return streaming_refined.stream_app_details_upsert(spark, root, rates, work_folder(spark, "stream-apps"))


def stream_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The price history kept current from archive rows and store answers arriving in ``root``."""
    rates = Lake(root).read(spark, "currency_rates")
    return streaming_refined.stream_history(spark, "price_history", root, rates, work_folder(spark, "stream-prices"))


def stream_player_count_history(spark: SparkSession, root: str) -> DataFrame:
    """The player-count history kept current from archive rows and store answers arriving in ``root``."""
    return streaming_refined.stream_history(
        spark, "player_count_history", root, None, work_folder(spark, "stream-players")
    )


def stream_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final fetch outcomes kept current from the request log arriving in ``root``."""
    return streaming_fetch.stream_fetch_outcomes(spark, root, work_folder(spark, "stream-fetch"))


# Single pipeline steps over whole tables.


def scan_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (raw table, load stamp, input), each table read with its declared schema."""
    lake = Lake(root)
    return operators_view.scan_raw_table({n: lake.read(spark, n) for n in schemas.RAW_TABLES})


def explode_app_map(spark: SparkSession, root: str) -> DataFrame:
    """Id-keyed answers of the landed store batches, one row per key."""
    return operators_view.explode_app_map(_landing(spark, root))


def valid_apps(spark: SparkSession, root: str) -> DataFrame:
    """Stored answers whose success is true."""
    return operators_view.valid_apps(Lake(root).read(spark, "store_responses"))


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """Every successful answer's nested fields, selected and cleaned."""
    lake = Lake(root)
    return operators_view.flatten_nested(lake.read(spark, "store_responses"), lake.read(spark, "currency_rates"))


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Presence flags of optional texts per successful answer."""
    return operators_view.presence_flags(Lake(root).read(spark, "store_responses"))


def array_counts(spark: SparkSession, root: str) -> DataFrame:
    """List lengths per successful answer."""
    return operators_view.array_counts(Lake(root).read(spark, "store_responses"))


def format_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every parseable date text rendered as the search index stores it."""
    lake = Lake(root)
    return operators_view.format_dates(
        lake.read(spark, "store_responses"), lake.read(spark, "price_points"), lake.read(spark, "player_counts")
    )


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Player-count rows with NaN counts as NULL."""
    return operators_view.nan_to_null_counts(Lake(root).read(spark, "player_counts"))


def games_only(spark: SparkSession, root: str) -> DataFrame:
    """Stored answers whose type is exactly 'game'."""
    return operators_view.games_only(Lake(root).read(spark, "store_responses"))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Statistics request URLs for stored games without statistics."""
    lake = Lake(root)
    return operators_view.request_urls(lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"))


def join_app_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each app's winning answer joined to its key's latest statistics."""
    lake = Lake(root)
    return operators_view.join_app_stats(lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both player-count archives as one bag of rows, counted per member."""
    return operators_view.union_sources(_landing(spark, root))


def stamp_load(spark: SparkSession, root: str, stamp: str = LOAD_STAMP) -> DataFrame:
    """The landed app list in the raw envelope under one load stamp."""
    return operators_view.stamp_load(_landing(spark, root), stamp)
