"""The HTTP fetcher and the incremental fetch, with an in-process transport (no socket is opened)."""

from pyspark.sql import functions as F

from playlake.lake import Lake, work_folder
from playlake.plans import fetch
from playlake.sources.http import fetch_by_key

# Answers made up for the test: per app id, the status of each attempt.
SCRIPT = {1: [200], 2: [429, 200], 3: [500], 4: [None], 5: [429, 429, 429, 429, 429, 429], 6: [200]}


def scripted(request, attempt):
    statuses = SCRIPT[request["appid"]]
    status = statuses[min(attempt, len(statuses)) - 1]
    if status is None:
        return None, None
    body = f'{{"{request["appid"]}": {{"success": true, "data": {{"type": "game"}}}}}}' if status == 200 else "error"
    return status, body


def test_fetch_by_key_retries_429_with_a_bound(spark):
    requests = spark.createDataFrame([(k, f"https://example.invalid/{k}") for k in SCRIPT], "appid bigint, url string")
    rows = {r.appid: r for r in fetch_by_key(requests, transport=scripted, partitions=3, max_attempts=4, backoff_seconds=0).collect()}
    assert set(rows) == set(SCRIPT)
    assert (rows[1].status, rows[1].attempts) == (200, 1)
    assert (rows[2].status, rows[2].attempts) == (200, 2)
    assert (rows[3].status, rows[3].attempts) == (500, 1)
    assert (rows[4].status, rows[4].body, rows[4].attempts) == (None, None, 1)
    assert (rows[5].status, rows[5].attempts) == (429, 4)


def test_incremental_fetch_requests_only_unresolved_ids(spark, sf001):
    lake = Lake(sf001)
    listing, store, stats = (lake.read(spark, n) for n in ("app_listing", "store_responses", "stats_responses"))
    def answer_all(request, attempt):
        # Made-up answers: every id is a game with a valid body.
        return 200, f'{{"{request["appid"]}": {{"success": true, "data": {{"type": "game"}}}}}}'

    folder = work_folder(spark, "fetch-test")
    summary = {r.endpoint: r for r in fetch.incremental_fetch(
        spark, listing, store, stats, folder, transport=answer_all, backoff_seconds=0).collect()}
    pending = fetch.pending_app_ids(listing, store).distinct().count()
    assert summary["appdetails"].requested == pending
    expected_stats = (
        fetch.stored_games(store)
        .union(fetch.pending_app_ids(listing, store).distinct())
        .distinct()
        .join(fetch.stored_stats_ids(stats).distinct(), "appid", "left_anti")
        .count()
    )
    assert summary["stats"].requested == expected_stats
    landed = spark.read.text(f"{folder}/landing").where(F.col("value").isNotNull()).count()
    assert landed == summary["appdetails"].ok + summary["stats"].ok


def test_incremental_fetch_needs_an_app_list(spark, sf001):
    lake = Lake(sf001)
    empty = lake.read(spark, "app_listing").where(F.lit(False))
    try:
        fetch.incremental_fetch(
            spark, empty, lake.read(spark, "store_responses"), lake.read(spark, "stats_responses"),
            work_folder(spark, "fetch-test"), transport=lambda request, attempt: (None, None),
        )
    except ValueError as err:
        assert "app list" in str(err)
    else:
        raise AssertionError("a fetch without an app list was planned")
