"""Append kept fetch responses to the landing zone as JSON Lines files.

A batch of responses is written once: its folder is named by a
fingerprint of the request ids it holds, and a folder whose write finished
is left alone, so running again with the same input adds no file. A folder
that a stopped run left half-written is written anew. Spark's commit
protocol keeps a re-run task from writing its records twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.documents import one_line

MAX_RECORDS_PER_FILE = 1000


def batch_fingerprint(ids: DataFrame, column: str) -> str:
    """An order-independent fingerprint of a set of ids (one small aggregation)."""
    row = ids.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(F.col(column)).cast("decimal(38,0)")).alias("h"),
        F.bit_xor(F.xxhash64(F.col(column), F.lit(1))).alias("x"),
    ).first()
    return f"{row.n}-{abs(int(row.h or 0)) % (1 << 63):x}-{(row.x or 0) & ((1 << 64) - 1):x}"


def _finished(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` was committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def append_landing(spark: SparkSession, kept: DataFrame, landing_root: str) -> DataFrame:
    """Write ``kept`` (request_id, endpoint, body) as JSON Lines under a folder per endpoint.

    A body of several lines is written on one, which leaves its JSON the same.

    Returns one row per written file of this batch: endpoint, file, records.
    """
    folder = f"{landing_root.rstrip('/')}/fetch-{batch_fingerprint(kept, 'request_id')}"
    if not _finished(spark, folder):
        (
            kept.select("endpoint", one_line(F.col("body")).alias("value"))
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("endpoint")
            .text(folder)
        )
    written = spark.read.text(folder)
    if "endpoint" not in written.columns:
        # Nothing was kept, so no endpoint folder was written.
        return spark.createDataFrame([], "endpoint string, file string, records int")
    lines = written.select(F.input_file_name().alias("file"), "endpoint")
    return lines.groupBy("endpoint", "file").agg(F.count(F.lit(1)).cast("int").alias("records"))
