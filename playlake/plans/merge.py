"""Keyed merge of newer loads into the refined app table, instead of a full rebuild.

The table keeps the rows of each merge as a load of their own, and readers take
every app's latest row. A merge recomputes only the apps that newer loads touch
(a newer answer, or newer statistics for their key) and adds their rows; what
is stored already stays as it is. Building the table anew folds all loads into
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.latest import latest_per_key
from playlake.plans.refined import (
    APP_DETAILS_COLUMNS,
    STORE_SIDE_COLUMNS,
    clean_store_answers,
    latest_stats,
    winning_answers,
)

#: Load that the table is built with; every load stamp comes after it.
BUILT = "0"


def app_state(winners: DataFrame, stats_latest: DataFrame) -> DataFrame:
    """Winning answers joined to their key's latest statistics: the stored app rows."""
    joined = winners.join(stats_latest, F.col("key_number") == F.col("stats_appid"), "left")
    return joined.select(*APP_DETAILS_COLUMNS, "key_number")


def _write_load(rows: DataFrame, path: str, load: str) -> None:
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/load={load}")


def build_app_table(store: DataFrame, stats: DataFrame, rates: DataFrame, path: str) -> None:
    """Write the app table built from the given loads."""
    winners = winning_answers(clean_store_answers(store, rates))
    _write_load(app_state(winners, latest_stats(stats)), path, BUILT)


def read_app_table(spark: SparkSession, path: str, before: str | None = None) -> DataFrame:
    """Each app's latest row, with the store key of its winning answer; only of loads ``before`` one if given."""
    # Partition values are read as text, so that stamps compare as they do elsewhere.
    rows = spark.read.parquet(path).withColumn("load", F.col("load").cast("string"))
    if before is not None:
        rows = rows.where(F.col("load") < before)
    return latest_per_key(rows, ["app_id"], "load", [*[c for c in APP_DETAILS_COLUMNS if c != "app_id"], "key_number"])


def merge_app_table(
    spark: SparkSession,
    path: str,
    new_store: DataFrame,
    all_stats: DataFrame,
    new_stats: DataFrame,
    rates: DataFrame,
    load: str,
) -> None:
    """Upsert the loads in ``new_store``/``new_stats`` into the app table at ``path`` as one ``load``.

    Newer loads always carry greater stamps, so an app with a newer valid
    answer takes its winner from the newer answers alone; an app whose key
    has newer statistics keeps its store columns and takes the latest
    statistics over all loads. Merging the same load again replaces it.
    """
    current = read_app_table(spark, path, before=load)
    fresh = winning_answers(clean_store_answers(new_store, rates))
    restats_ids = new_stats.select(F.col("appid").alias("key_number")).where(F.col("key_number").isNotNull()).distinct()
    restated = (
        current.join(restats_ids, "key_number", "left_semi")
        .join(fresh.select("app_id"), "app_id", "left_anti")
        .select("key_number", *STORE_SIDE_COLUMNS)
    )
    changed = fresh.select("key_number", *STORE_SIDE_COLUMNS).unionByName(restated)
    _write_load(app_state(changed, latest_stats(all_stats)), path, load)


def merge_app_details(
    spark: SparkSession, store: DataFrame, stats: DataFrame, rates: DataFrame, path: str, since: str
) -> DataFrame:
    """Build the app table from loads before ``since``, then merge the later loads into it."""
    build_app_table(store.where(F.col("timestamp") < since), stats.where(F.col("timestamp") < since), rates, path)
    merge_app_table(
        spark, path, store.where(F.col("timestamp") >= since), stats, stats.where(F.col("timestamp") >= since), rates, since
    )
    return read_app_table(spark, path).select(*APP_DETAILS_COLUMNS)
