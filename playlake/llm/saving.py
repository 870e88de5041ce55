"""Tables that one run writes between its steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlake.lake import work_folder


def saver(spark: SparkSession, label: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a table into this run's shared folder and reads it back.

    What is read back survives lost executors, has a short plan and is computed once.
    """
    folder = work_folder(spark, label)
    written = iter(range(1 << 30))

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{next(written)}-{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return save
