"""Similar games against a comparison of all pairs. Games built here are made up."""

import random

import pytest

from playlake import jobs
from playlake.plans.similar_games import TRAIT_FIELDS, similar_games


def _exact(games):
    """Per game the ten highest similarities, and the similarity of each pair."""
    traits = {g["app_id"]: {(f, t) for f in TRAIT_FIELDS for t in g[f] or [] if t} for g in games if g["type"] == "game"}
    share = {
        (a, b): len(x & y) / len(x | y) for a, x in traits.items() for b, y in traits.items() if a != b and x & y
    }
    best = {a: sorted((s for (g, _), s in share.items() if g == a), reverse=True)[:10] for a in traits}
    return best, share


def _check(rows, games, least):
    best, share = _exact(games)
    got = {(r.app_id, r.rank): r for r in rows}
    assert len(got) == len(rows) == len({(r.app_id, r.similar_app_id) for r in rows})
    assert all(r.similarity == pytest.approx(share[r.app_id, r.similar_app_id]) for r in rows)
    wanted = {(a, i): s for a, similar in best.items() for i, s in enumerate(similar, 1)}
    assert got.keys() <= wanted.keys()
    good = sum(key in got and got[key].similarity >= 0.9 * s for key, s in wanted.items())
    assert good >= least * len(wanted)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_tables_give_the_exact_ranks(spark, data_dir, scale):
    games = [r.asDict() for r in jobs.app_details(spark, f"{data_dir}/{scale}").collect()]
    _check(jobs.similar_games(spark, f"{data_dir}/{scale}").collect(), games, 1)


def test_copies_long_lists_and_odd_traits(spark):
    rng = random.Random(9)
    names = [f"c{i}" for i in range(40)]
    rows = [(i, "game", ["Action"], ["One", "One", None, ""], None, []) for i in range(60)]
    rows += [(100 + i, "game", rng.sample("ABCDEF", 2), rng.sample(names[:12], 5), [f"dev{i % 30}"], [None]) for i in range(150)]
    rows += [(300 + i, "game", rng.sample("ABCDEF", 3), rng.sample(names, 14), ["dev1"], ["dev1"]) for i in range(8)]
    rows += [(400, "dlc", ["Action"], ["One"], None, None), (401, "game", None, None, [" "], None), (402, None, ["A"], None, None, None)]
    rows += [(403, "game", ["Alone"], None, None, None), (None, "game", ["A"], None, None, None)]
    columns = "app_id long, type string, genres array<string>, categories array<string>, developers array<string>, publishers array<string>"
    apps = spark.createDataFrame(rows, columns)
    games = [r.asDict() for r in apps.filter("app_id is not null").collect()]
    _check(similar_games(apps).collect(), games, 0.95)
    assert similar_games(apps.limit(0)).count() == 0
