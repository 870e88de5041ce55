"""Table locations and declared-schema reads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlake import schemas


@dataclass(frozen=True)
class Lake:
    """A folder holding one Parquet table per name, at ``<root>/<name>.parquet``.

    The same layout serves the raw zone, the refined zone and the reference
    tables; a table may be a single file or a (partitioned) directory.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a known table with its declared schema, columns in canonical order."""
        schema = schemas.TABLES[name]
        df = spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def read_any(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table this library wrote itself (schema from its footer)."""
        return spark.read.parquet(self.path(name))


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's written tables, under the session's checkpoint folder.

    ``spark.checkpoint.dir`` names the storage every executor shares; a run
    writes below it and never into a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
