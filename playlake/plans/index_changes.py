"""What changed between two versions of the refined tables, app by app.

Two versions of an app are compared by fingerprints that do not depend on the
order of its rows: each row's hash counts positively in the new table and
negatively in the old one, so equal rows cancel out. One aggregation over both
tables settles it, and no row is compared with another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.sinks import bulk


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of all columns. Hashing skips NULLs, so where they stand is hashed too."""
    parts = [F.lit(seed)]
    for field in df.schema.fields:
        column = F.col(field.name)
        parts += [column, column.isNull()]
        if isinstance(field.dataType, T.ArrayType):
            parts += [F.size(column), F.transform(column, lambda x: x.isNull())]
    return F.xxhash64(*parts)


def changed_apps(old: DataFrame, new: DataFrame) -> DataFrame:
    """The apps whose rows differ between two tables: (app_id, change, documents).

    ``change`` is 'added', 'removed' or 'changed', ``documents`` the app's rows
    in the new table. Repeated rows count, their order does not, and rows
    without an app are one group.
    """

    def signed(df: DataFrame, sign: int) -> DataFrame:
        hashes = [_row_hash(df, seed) for seed in (1, 2)]
        # Halves of 32 bits, so that the sums of billions of rows still fit.
        halves = [half * sign for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]
        return df.select("app_id", F.lit(sign).alias("sign"), *[half.alias(f"half{i}") for i, half in enumerate(halves)])

    halves = [f"half{i}" for i in range(4)]
    apps = signed(old, -1).unionAll(signed(new, 1)).groupBy("app_id").agg(
        F.count_if(F.col("sign") == -1).alias("before"),
        F.count_if(F.col("sign") == 1).alias("documents"),
        *[F.sum(half).alias(half) for half in halves],
    )
    same = reduce(Column.__and__, [F.col(half) == 0 for half in halves], F.col("before") == F.col("documents"))
    change = F.when(F.col("before") == 0, "added").when(F.col("documents") == 0, "removed").otherwise("changed")
    return apps.where(~same).select("app_id", change.alias("change"), "documents")


def sync_search_index(
    spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], ids: dict[str, str | None], out: str
) -> DataFrame:
    """Write bulk files with the current documents of the apps that changed; one row per index and such app.

    ``old`` and ``new`` hold the tables by index name, ``ids`` the column that
    names an index's documents, if one does. The list of changes is kept at
    ``<out>/changes`` and the files below ``<out>/bulk``.
    """
    changes = [changed_apps(old[name], new[name]).select(F.lit(name).alias("index_name"), "*") for name in new]
    reduce(DataFrame.unionAll, changes).write.parquet(f"{out}/changes")
    listed = spark.read.parquet(f"{out}/changes")
    current = {}
    for name, table in new.items():
        apps = listed.where(F.col("index_name") == name).select(F.col("app_id").alias("listed_id"))
        current[name] = (table.join(apps, F.col("app_id").eqNullSafe(F.col("listed_id")), "left_semi"), ids[name])
    bulk.export_bulk_documents(spark, current, f"{out}/bulk")
    return listed
