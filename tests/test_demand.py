"""Prices, players, charts and forecasts on small histories that are made up here."""

import datetime as dt
import random

import pandas as pd
import pytest

from playlake.operators.ranking import with_places
from playlake.plans import demand
from playlake.plans.forecast import forecast_daily_peaks
from playlake.plans.refined import player_count_history_from, price_history_from

NAN = float("nan")


def _day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def _prices(spark, rows):
    rows = [(app, None if n is None else _day(n) + dt.timedelta(hours=app or 0), price, discount) for app, n, price, discount in rows]
    return spark.createDataFrame(rows, "app_id long, date timestamp, final_day_price double, discount_percentage double")


def _players(spark, rows):
    rows = [(app, None if n is None else _day(n), count) for app, n, count in rows]
    return spark.createDataFrame(rows, "app_id long, date timestamp, player_count double")


def _number(day):
    return (day - _day(0).date()).days if day else None


def test_last_known_price_is_carried_forward(spark):
    prices = [(1, 3, 9.0, 10.0), (1, 3, 8.0, NAN), (1, 5, NAN, 50.0), (1, 9, 5.0, None), (2, 0, None, 1.0), (None, 1, 1.0, 1.0), (1, None, 1.0, 1.0)]
    players = [(1, 1, 7.0), (1, 3, 4.0), (1, 3, 6.0), (1, 20, None), (3, 2, 5.0)]
    want = {
        (1, 1): (None, None, None, 7.0),
        (1, 3): (8.0, 3, 10.0, 6.0),
        (1, 5): (8.0, 3, 10.0, None),
        (1, 9): (5.0, 9, None, None),
        (1, 20): (5.0, 9, None, None),
        (2, 0): (None, None, None, None),
        (3, 2): (None, None, None, 5.0),
    }
    for copies in (1, 3):
        rows = demand.price_and_players_daily(_prices(spark, prices * copies), _players(spark, players * copies)).collect()
        assert len(rows) == len(want)
        assert {(r.app_id, _number(r.day)): (r.price, _number(r.price_day), r.discount, r.peak_players) for r in rows} == want


def test_each_sale_has_its_own_week_before(spark):
    prices = [(1, n, 1.0, 20.0) for n in (10, 11, 12, 15, 16)] + [(1, 11, 1.0, 75.0), (1, 12, 1.0, NAN), (1, 13, 1.0, 0.0), (1, 14, 1.0, None)]
    prices += [(2, 4, 1.0, 5.0), (3, 4, 1.0, 5.0)]
    players = [(1, n, float(n)) for n in range(0, 20)] + [(1, 12, 100.0), (1, 9, None), (3, 2, 0.0), (3, 4, 8.0)]
    rows = demand.discount_player_lift(_prices(spark, prices), _players(spark, players)).collect()
    got = {(r.app_id, _number(r.first_day)): r for r in rows}
    assert got.keys() == {(1, 10), (1, 15), (2, 4), (3, 4)}
    first, second = got[1, 10], got[1, 15]
    assert (_number(first.last_day), first.max_discount) == (12, 75.0)
    assert first.players_before == sum(range(3, 10)) / 7
    assert first.players_during == (10 + 11 + 12 + 100) / 4
    assert first.lift == first.players_during / first.players_before
    assert second.players_before == (8 + 9 + 13 + 14) / 4
    assert (got[2, 4].players_before, got[2, 4].players_during, got[2, 4].lift) == (None, None, None)
    assert (got[3, 4].players_before, got[3, 4].players_during, got[3, 4].lift) == (0.0, 8.0, None)


def test_chart_knows_ranks_below_it(spark):
    players = [(app, 3, float(app // 2)) for app in range(150)] + [(app, 40, float(-app)) for app in range(120)]
    players += [(7, 100, 5.0), (None, 3, 999.0), (8, 3, None)]
    apps = spark.createDataFrame([(app, f"app {app}") for app in range(0, 150, 2)], "app_id long, name string")
    rows = demand.most_played_chart(_players(spark, players * 2), apps).collect()
    got = {(r.month.month, r.rank): r for r in rows}
    assert len(got) == len(rows) == 201
    before = {app: i for i, app in enumerate(sorted(range(150), key=lambda a: (-(a // 2), a)), 1)}
    assert [got[1, i].app_id for i in range(1, 101)] == [app for app, i in before.items() if i <= 100]
    assert [(got[2, i].app_id, got[2, i].previous_rank) for i in range(1, 101)] == [(a, before[a]) for a in range(100)]
    assert (got[4, 1].app_id, got[4, 1].name, got[4, 1].previous_rank) == (7, None, None)
    assert got[1, 2].previous_rank is None


def test_places_are_exact_over_many_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), rng.randrange(40)) for _ in range(900)]
    table = spark.createDataFrame(rows, "kind string, size int").repartition(7)
    for kind in "ab":
        sizes = sorted(size for k, size in rows if k == kind)
        got = with_places(table, "kind", ["size"]).where(f"kind = '{kind}'").orderBy("place").collect()
        assert [(r.place, r["size"], r.total) for r in got] == [(i, s, len(sizes)) for i, s in enumerate(sizes)]


def test_editions_count_free_unknown_and_own_ids(spark):
    rows = [
        (1, "all known", False, 10.0, [2, 2, 3, 1, None]), (2, "addon", False, 5.0, None), (3, "free", True, None, []),
        (4, "unknown", False, None, [2, 99]), (5, "nothing known", None, None, [99, 4]), (6, "own id only", False, 1.0, [6, None]),
    ]
    apps = spark.createDataFrame(rows, "app_id long, name string, is_free boolean, usd_price float, dlc array<long>")
    got = {r.app_id: tuple(r)[2:] for r in demand.complete_edition_prices(apps).collect()}
    assert got == {1: (2, 0, 15.0), 4: (2, 2, 5.0), 5: (2, 3, None)}


@pytest.fixture(scope="module")
def peaks():
    rng = random.Random(5)
    rows = []
    for app in range(60):
        level = 10 ** rng.uniform(0, 5)
        for n in range(rng.randint(28, 90)):
            if rng.random() < 0.95 or n > 80:
                rows.append((app, _day(n).date(), round(level * (1.5 if n % 7 == 5 else 1) * rng.uniform(0.7, 1.3))))
    return pd.DataFrame(rows, columns=["app_id", "day", "peak"])


def _forecasts(spark, peaks, more=()):
    rows = [(int(app), day, float(peak)) for app, day, peak in peaks.itertuples(index=False)]
    return forecast_daily_peaks(spark.createDataFrame([*rows, *more], "app_id long, day date, peak double")).toPandas()


def test_forecasts_beat_the_last_peak_and_ignore_test_days(spark, peaks):
    days = peaks.groupby("app_id").size()
    peaks = peaks.sort_values(["app_id", "day"])
    got = _forecasts(spark, peaks)
    assert set(got.app_id) == set(days[days >= 28].index)
    assert (got.groupby("app_id").size() == 14).all()
    assert got.forecast.notna().all() and (got.forecast >= 0).all()
    tests = got[got.actual.notna()].sort_values(["app_id", "day"])
    from_end = peaks.groupby("app_id").cumcount(ascending=False)
    last = tests.app_id.map(peaks[from_end == 7].set_index("app_id").peak)
    scale = tests.actual.clip(lower=1)
    assert ((tests.forecast - tests.actual).abs() / scale).mean() < 0.8 * ((last - tests.actual).abs() / scale).mean()

    changed = peaks.assign(peak=peaks.peak.where(from_end >= 7, 3 * peaks.peak + 1000))
    again = _forecasts(spark, changed)
    again = again[again.actual.notna()].sort_values(["app_id", "day"])
    assert again.forecast.tolist() == tests.forecast.tolist()


def test_short_series_and_odd_rows_have_no_forecast(spark, peaks):
    one = peaks[peaks.app_id == peaks.app_id.iloc[0]].head(28).assign(peak=0.0)
    day = one.day.iloc[0]
    assert len(_forecasts(spark, one.head(27))) == 0
    got = _forecasts(spark, one, [(None, day, 1.0), (5, None, 1.0), (5, day, None)])
    assert len(got) == 14 and (got.forecast == 0).all()


def test_histories_are_not_sent_whole_to_every_task(spark):
    rows = [("a.zip", "1", f"players/{app}.csv", f"2020-01-0{app}", 1.0) for app in (1, 2)]
    players = spark.createDataFrame(rows, "input string, timestamp string, member string, Time string, Playercount double")
    apps = spark.createDataFrame(
        [(1, "One", "game", 1, None, None)],
        "key_number long, name string, type string, app_id long, release_date timestamp, usd_price float",
    )
    history = player_count_history_from(players, apps)
    assert "ShuffledHashJoin" in history._jdf.queryExecution().executedPlan().toString()
    assert [r.app_id for r in history.collect()] == [1]


def test_price_histories_are_not_sent_whole_to_every_task(spark):
    rows = [("a.zip", "1", f"prices/{app}.csv", f"2020-01-0{app}", 2.0, 1.0, 50.0) for app in (1, 2)]
    columns = "input string, timestamp string, member string, Date string, Initialprice double, Finalprice double, Discount double"
    apps = spark.createDataFrame(
        [(1, "One", "game", 1, None, None)],
        "key_number long, name string, type string, app_id long, release_date timestamp, usd_price float",
    )
    history = price_history_from(spark.createDataFrame(rows, columns), apps)
    assert "ShuffledHashJoin" in history._jdf.queryExecution().executedPlan().toString()
    assert [(r.app_id, r.final_day_price) for r in history.collect()] == [(1, 1.0)]
