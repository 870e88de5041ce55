"""Exact places in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_places(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The rows with their ``place`` in their group, from 0 on, and the group's ``total``.

    A window would sort each group in one task. Here one range partitioning
    sorts all groups over all tasks, and only the first place of each group in
    each partition is gathered. Rows equal in ``order`` get places of their
    own. ``group`` must not be NULL.
    """
    columns = rows.columns
    keys = [group, *order, "__row"]
    ranged = rows.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).withColumn("__part", F.spark_partition_id())
    # The partitions must stay as they are while their sizes are added up.
    ranged = ranged.withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    runs = ranged.groupBy(group, "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__size"))
    whole = Window.partitionBy(group)
    before = F.sum("__size").over(whole.orderBy("__part")) - F.col("__size")
    runs = runs.select(group, "__part", "__first", before.alias("__before"), F.sum("__size").over(whole).alias("total"))
    place = F.col("__at") - F.col("__first") + F.col("__before")
    return ranged.join(runs, [group, "__part"]).select(*columns, place.alias("place"), "total")
