"""Laws of the jobs that write tables: replays, merges and refreshes."""

import json
import os

import pytest
from pyspark.sql import functions as F

from playlake import jobs
from playlake.lake import Lake, work_folder
from playlake.plans import  merge, refined
from playlake.plans import fetch as fetch_plans
from playlake.sinks import bulk
from playlake.sinks import landing as landing_sink
from tests.compare import normalize

STAMPS = ["20240305101502", "20241001120045", "20250402151210", "20990101000000"]


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("since", STAMPS)
def test_merge_equals_full_rebuild(spark, sf001, since):
    lake = Lake(sf001)
    store, stats, rates = (lake.read(spark, n) for n in ("store_responses", "stats_responses", "currency_rates"))
    path = f"{work_folder(spark, 'merge-test')}/app_details.parquet"
    merged = merge.merge_app_details(spark, store, stats, rates, path, since)
    assert _rows(merged) == _rows(refined.app_details(store, stats, rates))


def test_merge_adds_only_touched_apps_and_leaves_stored_files(spark, sf001):
    lake = Lake(sf001)
    store, stats, rates = (lake.read(spark, n) for n in ("store_responses", "stats_responses", "currency_rates"))
    path = f"{work_folder(spark, 'merge-test')}/app_details.parquet"
    stamps = ["20241001120045", "20250402151210"]
    merge.build_app_table(store.where(F.col("timestamp") < stamps[0]), stats.where(F.col("timestamp") < stamps[0]), rates, path)

    def files():
        return {f: os.stat(f).st_mtime_ns for folder, _, names in os.walk(path) for f in (os.path.join(folder, n) for n in names)}

    # The last load is merged twice, as after a lost connection.
    for since, until in [(stamps[0], stamps[1]), (stamps[1], "9"), (stamps[1], "9")]:
        before, stored = files(), {r.app_id: r for r in merge.read_app_table(spark, path, before=since).collect()}
        new_store, new_stats = (t.where(F.col("timestamp").between(since, until) & (F.col("timestamp") < until)) for t in (store, stats))
        merge.merge_app_table(spark, path, new_store, stats.where(F.col("timestamp") < until), new_stats, rates, since)
        kept = {f: t for f, t in before.items() if f"load={since}" not in f}
        assert kept and kept.items() <= files().items()
        added = {r.app_id: r.key_number for r in spark.read.parquet(f"{path}/load={since}").collect()}
        answered = {r[0] for r in new_store.where("success").select("data.store_appid").distinct().collect()}
        counted = {r[0] for r in new_stats.select("appid").distinct().collect()}
        assert added and len(added) < len(stored.keys() | added.keys())
        assert all(app in answered or key in counted for app, key in added.items())
    merged = merge.read_app_table(spark, path).select(*refined.APP_DETAILS_COLUMNS)
    assert _rows(merged) == _rows(refined.app_details(store, stats, rates))


def test_refresh_counts_match_queries_and_are_stable(spark, sf001):
    out = Lake(work_folder(spark, "refined-test"))
    first = {r.table_name: r.row_count for r in refined.refresh_refined(spark, Lake(sf001), out).collect()}
    second = {r.table_name: r.row_count for r in refined.refresh_refined(spark, Lake(sf001), out).collect()}
    assert first == second
    assert first["app_details"] == jobs.app_details(spark, sf001).count()
    assert first["price_history"] == jobs.price_history(spark, sf001).count()
    assert first["player_count_history"] == jobs.player_count_history(spark, sf001).count()


def test_append_landing_twice_adds_no_file(spark, sf001):
    kept = fetch_plans.kept_responses(Lake(sf001).read(spark, "fetch_log"))
    root = work_folder(spark, "landing-test")
    first = sorted(map(tuple, landing_sink.append_landing(spark, kept, root).collect()))
    second = sorted(map(tuple, landing_sink.append_landing(spark, kept, root).collect()))
    assert first == second
    assert sum(r[2] for r in first) == kept.count()
    assert all(1 <= r[2] <= 1000 for r in first)


def test_bulk_export_round_trip(spark, sf001):
    out = work_folder(spark, "bulk-test")
    refined_lake = Lake(f"{out}/refined")
    refined.refresh_refined(spark, Lake(sf001), refined_lake)
    apps = refined_lake.read_any(spark, "app_details").drop("bucket")
    prices = refined_lake.read_any(spark, "price_history")
    report = bulk.export_bulk_documents(spark, {"app_details": (apps, "app_id"), "price_history": (prices, None)}, f"{out}/bulk")
    files = report.collect()
    for r in files:
        assert 1 <= r.documents <= 1000 and r.bytes <= 1 << 20
        with open(r.file.removeprefix("file://").removeprefix("file:"), encoding="utf-8") as f:
            lines = f.read().split("\n")
        assert lines[-1] == "" and len(lines) - 1 == 2 * r.documents
        for action, doc in zip(lines[0:-1:2], lines[1:-1:2]):
            meta = json.loads(action)["index"]
            assert meta["_index"] == r.index_name
            if r.index_name == "app_details":
                assert meta["_id"] == str(json.loads(doc)["app_id"])
    per_index = {}
    for r in files:
        per_index[r.index_name] = per_index.get(r.index_name, 0) + r.documents
    assert per_index == {"app_details": apps.count(), "price_history": prices.count()}
    first = json.loads(open(files[0].file.removeprefix("file://").removeprefix("file:"), encoding="utf-8").read().split("\n")[1])
    assert set(first) == set(apps.columns if files[0].index_name == "app_details" else prices.columns)


def test_one_large_document_has_its_own_bulk_file(spark):
    out = work_folder(spark, "bulk-test")
    texts = ["é" * 600_000 if i == 1500 else "short\nlines" for i in range(2500)]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    report = bulk.export_bulk_documents(spark, {"texts": (table, "id")}, out).collect()
    assert sorted(r.documents for r in report) == [1, 500, 999, 1000]
    assert [r.documents for r in report if r.bytes > 1 << 20] == [1]
    nothing = bulk.export_bulk_documents(spark, {"texts": (table.where("id < 0"), "id")}, f"{out}-empty")
    assert nothing.count() == 0


def test_step_views_agree_with_the_jobs(spark, sf001):
    stats_of = {r.app_id: (r.positives_reviews, r.min_owners) for r in jobs.app_details(spark, sf001).collect()}
    joined = {r.app_id: (r.positives_reviews, r.min_owners) for r in jobs.join_app_stats(spark, sf001).collect()}
    assert joined == stats_of
    players = jobs.scan_zip_csv(spark, sf001).where(F.col("path").rlike("players_"))
    records = jobs.scan_zip_json(spark, sf001).where(F.col("path").rlike("players_"))
    assert jobs.union_sources(spark, sf001).agg(F.sum("rows")).first()[0] == players.count() + records.count()
    stamped = jobs.stamp_load(spark, sf001)
    assert stamped.count() == jobs.unnest_app_list(spark, sf001).count()
    assert {r.timestamp for r in stamped.select("timestamp").distinct().collect()} == {jobs.LOAD_STAMP}


def test_merge_with_no_loads_at_all_is_empty(spark, sf001):
    lake = Lake(sf001)
    store, stats, rates = (lake.read(spark, n) for n in ("store_responses", "stats_responses", "currency_rates"))
    nothing = F.lit(False)
    path = f"{work_folder(spark, 'merge-test')}/app_details.parquet"
    merged = merge.merge_app_details(spark, store.where(nothing), stats.where(nothing), rates, path, "20240101000000")
    assert merged.count() == 0 and merged.columns == refined.APP_DETAILS_COLUMNS
