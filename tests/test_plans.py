"""Plan shape and robustness of the refined jobs: no Python in the plan, narrow scans,
and the same rows whatever the ANSI mode or the input partitioning."""

import contextlib
import io

import pytest

from playlake import jobs
from playlake.lake import Lake
from playlake.plans import refined
from tests.compare import normalize


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _jobs(spark, folder, partitions=None):
    lake = Lake(folder)

    def read(name):
        df = lake.read(spark, name)
        return df.repartition(partitions) if partitions else df

    store, stats, rates = read("store_responses"), read("stats_responses"), read("currency_rates")
    return {
        "app_details": refined.app_details(store, stats, rates),
        "price_history": refined.price_history(read("price_points"), store, rates),
        "player_count_history": refined.player_count_history(read("player_counts"), store),
    }


def test_no_python_in_refined_plans(spark, sf001):
    for name, df in _jobs(spark, sf001).items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_history_scans_skip_descriptions(spark, sf001):
    for name, df in _jobs(spark, sf001).items():
        if name == "app_details":
            continue
        schemas = [line for line in _plan(df).splitlines() if line.startswith("ReadSchema")]
        assert schemas and not any("description" in s or "about_the_game" in s for s in schemas), name


@pytest.mark.parametrize("job", [jobs.genre_app_counts, jobs.release_calendar])
def test_app_counts_skip_descriptions(spark, sf001, job):
    schemas = [line for line in _plan(job(spark, sf001)).splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("detailed_description" in s or "about_the_game" in s for s in schemas)


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("partitions", [1, 13])
def test_results_ignore_partitioning(spark, sf001, partitions):
    base = {n: _rows(df) for n, df in _jobs(spark, sf001).items()}
    spread = {n: _rows(df) for n, df in _jobs(spark, sf001, partitions).items()}
    assert base == spread


def test_results_ignore_ansi_mode(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = {n: _rows(df) for n, df in _jobs(spark, folder).items()}
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = {n: _rows(df) for n, df in _jobs(spark, folder).items()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient


def test_results_ignore_adaptive_execution(spark, sf001):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        static = {n: _rows(df) for n, df in _jobs(spark, sf001).items()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    adaptive = {n: _rows(df) for n, df in _jobs(spark, sf001).items()}
    assert static == adaptive
