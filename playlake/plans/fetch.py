"""Incremental fetch planning and fetch-log accounting.

Which ids still need store details or statistics is answered with anti-joins
over distinct id tables (never with id lists on the driver), and every
logged HTTP attempt is classified with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.clean import whole_number
from playlake.functions.documents import is_json_document
from playlake.sinks.landing import append_landing
from playlake.sources.http import fetch_by_key

DETAILS_URL = "https://store.api.example/appdetails?appids={}"


def stored_app_ids(store: DataFrame) -> DataFrame:
    """Inner app id of every stored answer that has one; repeats kept."""
    return store.select(F.col("data.store_appid").alias("appid")).where(F.col("appid").isNotNull())


def stored_stats_ids(stats: DataFrame) -> DataFrame:
    """App id of every statistics record that has one; repeats kept."""
    return stats.select("appid").where(F.col("appid").isNotNull())


def fetched_app_types(store: DataFrame) -> DataFrame:
    """(app id, type) of every stored answer whose key is a whole number and that has a type."""
    return store.select(
        whole_number(F.col("app_key")).alias("appid"), F.col("data.type").alias("type")
    ).where(F.col("appid").isNotNull() & F.col("type").isNotNull())


def newest_listing(listing: DataFrame) -> DataFrame:
    """Rows of the latest app-list load (the greatest load stamp of the table)."""
    newest = listing.agg(F.max("timestamp").alias("timestamp"))
    return listing.join(newest, "timestamp")


def pending_app_ids(listing: DataFrame, store: DataFrame) -> DataFrame:
    """Ids of the newest app list without stored store details; an id listed twice stays twice."""
    stored = stored_app_ids(store).distinct()
    return newest_listing(listing).select("appid").join(stored, "appid", "left_anti")


def plan_detail_requests(listing: DataFrame, store: DataFrame, template: str = DETAILS_URL) -> DataFrame:
    """One store request per distinct pending id: the URL template with '{}' replaced by the id."""
    ids = pending_app_ids(listing, store).distinct()
    return ids.select("appid", request_url(template, F.col("appid")).alias("url"))


def request_url(template: str, appid: Column) -> Column:
    return F.replace(F.lit(template), F.lit("{}"), appid.cast("string"))


def stored_games(store: DataFrame) -> DataFrame:
    """Distinct keys (as whole numbers) of successful answers whose type is exactly 'game'."""
    games = store.where(F.col("success") & (F.col("data.type") == "game"))
    return games.select(whole_number(F.col("app_key")).alias("appid")).where(F.col("appid").isNotNull()).distinct()


def pending_stats_ids(store: DataFrame, stats: DataFrame) -> DataFrame:
    """Stored games without any statistics record, including ones lost in earlier runs."""
    return stored_games(store).join(stored_stats_ids(stats).distinct(), "appid", "left_anti")


def attempt_outcome(status: Column, body: Column) -> Column:
    """'ok' for a 200 with one valid JSON document, 'retry' for a 429, 'failed' otherwise."""
    return (
        F.when((status == 200) & is_json_document(body), F.lit("ok"))
        .when(status == 429, F.lit("retry"))
        .otherwise(F.lit("failed"))
    )


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per logged request id (lines written twice are copies)."""
    return log.dropDuplicates(["request_id"])


def route_responses(log: DataFrame) -> DataFrame:
    """Each logged attempt classified as 'ok', 'retry' or 'failed'.

    Bodies are judged where they are read, so copies are removed from narrow rows.
    """
    routed = log.select(
        "request_id", "endpoint", "appid", "attempt", "status",
        attempt_outcome(F.col("status"), F.col("body")).alias("outcome"),
    )
    return distinct_attempts(routed)


def final_fetch_outcomes(log: DataFrame) -> DataFrame:
    """One final outcome per (endpoint, app id): its last attempt, counting retries."""
    routed = route_responses(log)
    last = F.max_by(F.struct("attempt", "status", "outcome"), F.struct("attempt", "request_id"))
    agg = routed.groupBy("endpoint", "appid").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("outcome") == "retry").cast("int").alias("retries"),
        last.alias("__last"),
    )
    return agg.select(
        "endpoint", "appid", "attempts", "retries",
        F.col("__last.attempt").alias("final_attempt"),
        F.col("__last.status").alias("final_status"),
        F.col("__last.outcome").alias("outcome"),
    )


def fetch_status_counts(outcomes: DataFrame) -> DataFrame:
    """Per endpoint: requested, completed, remaining, ok, failed ids and total retries."""
    return (
        outcomes.groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("requested"),
            F.count_if(F.col("outcome") == "retry").alias("remaining"),
            F.count_if(F.col("outcome") == "ok").alias("ok"),
            F.count_if(F.col("outcome") == "failed").alias("failed"),
            F.sum("retries").cast("bigint").alias("retries"),
        )
        .select(
            "endpoint", "requested", (F.col("requested") - F.col("remaining")).alias("completed"),
            "remaining", "ok", "failed", "retries",
        )
    )


def kept_responses(log: DataFrame) -> DataFrame:
    """(request_id, endpoint, body) of every distinct logged attempt whose outcome is 'ok'."""
    kept = log.where(attempt_outcome(F.col("status"), F.col("body")) == "ok")
    return distinct_attempts(kept.select("request_id", "endpoint", "body"))


STATS_URL = "https://stats.api.example/?request=appdetails&appid={}"

# What a stored store answer body holds, as far as game selection needs it.
_ANSWER_TYPES = "map<string, struct<success: boolean, data: struct<type: string>>>"


def fetched_games(outcomes: DataFrame) -> DataFrame:
    """Ids whose fetched store answer succeeded with type 'game' (distinct)."""
    kept = outcomes.where((F.col("status") == 200) & is_json_document(F.col("body")))
    answers = kept.select(F.explode(F.from_json("body", _ANSWER_TYPES)).alias("app_key", "answer"))
    games = answers.where(F.col("answer.success") & (F.col("answer.data.type") == "game"))
    return games.select(whole_number(F.col("app_key")).alias("appid")).where(F.col("appid").isNotNull()).distinct()


def _fetch_once(spark: SparkSession, requests: DataFrame, endpoint: str, folder: str, fetch_options: dict) -> DataFrame:
    """Fetch, write the outcomes once, and read them back (a re-run task never refetches)."""
    out = fetch_by_key(requests, **fetch_options).withColumn("endpoint", F.lit(endpoint))
    path = f"{folder}/outcomes/endpoint={endpoint}"
    out.drop("endpoint").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).withColumn("endpoint", F.lit(endpoint))


def incremental_fetch(
    spark: SparkSession,
    listing: DataFrame,
    store: DataFrame,
    stats: DataFrame,
    folder: str,
    details_url: str = DETAILS_URL,
    stats_url: str = STATS_URL,
    prepare_requests=None,
    **fetch_options,
) -> DataFrame:
    """Fetch details for listed ids not stored yet, then statistics for every stored or
    fetched game without any, and land each kept response once as JSON Lines.

    ``prepare_requests`` may add columns to a request table (appid, url,
    endpoint) that the transport reads. Returns per endpoint: requested,
    ok, failed and retried ids, and the landing files written.
    """
    if listing.isEmpty():
        raise ValueError("no app list has been loaded: nothing to plan the fetch from")
    prepare = prepare_requests or (lambda df: df)
    details = plan_detail_requests(listing, store, details_url).withColumn("endpoint", F.lit("appdetails"))
    detail_outcomes = _fetch_once(spark, prepare(details), "appdetails", folder, fetch_options)

    games = stored_games(store).union(fetched_games(detail_outcomes)).distinct()
    lacking = games.join(stored_stats_ids(stats).distinct(), "appid", "left_anti")
    stats_requests = lacking.select(
        "appid", request_url(stats_url, F.col("appid")).alias("url"), F.lit("stats").alias("endpoint")
    )
    stats_outcomes = _fetch_once(spark, prepare(stats_requests), "stats", folder, fetch_options)

    outcomes = detail_outcomes.unionByName(stats_outcomes)
    routed = outcomes.withColumn("outcome", attempt_outcome(F.col("status"), F.col("body")))
    kept = routed.where(F.col("outcome") == "ok").select(
        F.xxhash64("endpoint", "appid").alias("request_id"), "endpoint", "body"
    )
    files = append_landing(spark, kept, f"{folder}/landing").groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("files")
    )
    summary = routed.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") != "ok").alias("failed"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
    )
    return summary.join(files, "endpoint", "left").select(
        "endpoint", "requested", "ok", "failed", "retried", F.coalesce("files", F.lit(0)).alias("files")
    )
