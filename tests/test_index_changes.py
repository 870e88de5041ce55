"""Changed apps between two versions of the refined tables, and the bulk files sent for them."""

import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlake import jobs
from playlake.lake import Lake
from playlake.plans import refined
from playlake.plans.index_changes import changed_apps, sync_search_index
from tests.compare import normalize


def _by_app(df):
    apps = {}
    for row in df.collect():
        apps.setdefault(row.app_id, Counter()).update(normalize([tuple(row)], 17))
    return apps


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replacing_listed_apps_gives_the_new_table(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lake = Lake(folder)
    listed = jobs.sync_search_index(spark, folder).collect()
    store, stats, prices = (lake.read(spark, t) for t in ("store_responses", "stats_responses", "price_points"))
    players, rates = lake.read(spark, "player_counts"), lake.read(spark, "currency_rates")
    early = [t.where(F.col("timestamp") <= jobs.AUDIT_STAMP) for t in (store, stats, prices, players)]
    versions = {
        "app_details": (refined.app_details(*early[:2], rates), refined.app_details(store, stats, rates)),
        "price_history": (refined.price_history(early[2], early[0], rates), refined.price_history(prices, store, rates)),
        "player_count_history": (refined.player_count_history(early[3], early[0]), refined.player_count_history(players, store)),
    }
    want = {}
    for index, tables in versions.items():
        old, new = map(_by_app, tables)
        for app in old.keys() | new.keys():
            if old.get(app) != new.get(app):
                change = "added" if app not in old else "removed" if app not in new else "changed"
                want[index, app] = (change, sum(new.get(app, Counter()).values()))
    assert {(r.index_name, r.app_id): (r.change, r.documents) for r in listed} == want
    assert len(listed) == len(want) > 0
    newest = max(t.agg(F.max("timestamp")).first()[0] for t in (store, stats, prices, players))
    assert jobs.sync_search_index(spark, folder, newest).count() == 0


def test_moved_nulls_and_repeats_are_changes(spark, tmp_path):
    schema = "app_id long, a string, b string, names array<string>, x double"
    nan = float("nan")
    same = [(1, "p", None, [None, "q"], nan), (None, "p", None, [], 1.0), (7, "r", "s", None, 0.5), (7, "t", "u", None, 0.5)]
    old = [*same, (2, "p", None, None, 1.0), (3, "p", "p", ["q", None], 1.0), (4, "p", "p", [], 1.0), (5, "p", "p", [], 1.0)]
    new = [*reversed(same), (2, None, "p", None, 1.0), (3, "p", "p", [None, "q"], 1.0), (4, "p", "p", [], 1.0), (4, "p", "p", [], 1.0), (6, "p", "p", None, None)]
    old, new = (spark.createDataFrame(rows, schema) for rows in (old, new))
    want = {(2, "changed", 1), (3, "changed", 1), (4, "changed", 2), (5, "removed", 0), (6, "added", 1)}
    assert {tuple(r) for r in changed_apps(old, new).collect()} == want

    out = str(tmp_path / "sync")
    sync_search_index(spark, {"games": old.where("app_id is not null")}, {"games": new}, {"games": "app_id"}, out)
    lines = [line for f in glob.glob(f"{out}/bulk/**/*.txt", recursive=True) for line in open(f, encoding="utf-8")]
    sent = [json.loads(line) for line in lines]
    assert Counter(d["app_id"] for d in sent if "index" not in d) == {2: 1, 3: 1, 4: 2, 6: 1, None: 1}
    assert all(d["index"]["_index"] == "games" for d in sent if "index" in d)
