"""Live fetch outcomes from the request log, with Structured Streaming state.

Log lines are deduplicated by request id in the state store (a line
written twice, or replayed, counts once) and aggregated per (endpoint, app
id) in update mode; each micro-batch's updated keys are upserted into the
outcome table. The final attempt is picked by (attempt, request id), so
attempts arriving out of order give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.plans.fetch import attempt_outcome
from playlake.sinks.tables import APP_BUCKETS, app_bucket, create_if_missing, recorded_buckets, replace_keys
from playlake.streaming.refined import table_stream

OUTCOME_COLUMNS = ["endpoint", "appid", "attempts", "retries", "final_attempt", "final_status", "outcome"]


def outcome_updates(log: DataFrame) -> DataFrame:
    """Per (endpoint, app id), the running outcome over deduplicated attempts."""
    attempts = log.dropDuplicates(["request_id"]).withColumn(
        "outcome", attempt_outcome(F.col("status"), F.col("body"))
    )
    agg = attempts.groupBy("endpoint", "appid").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("outcome") == "retry").cast("int").alias("retries"),
        F.max_by(F.struct("attempt", "status", "outcome"), F.struct("attempt", "request_id")).alias("__last"),
    )
    return agg.select(
        "endpoint", "appid", "attempts", "retries",
        F.col("__last.attempt").alias("final_attempt"),
        F.col("__last.status").alias("final_status"),
        F.col("__last.outcome").alias("outcome"),
    )


def stream_fetch_outcomes(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``out``/fetch_outcomes current from fetch-log files arriving in ``source``."""
    table = f"{out}/fetch_outcomes.parquet"
    buckets = recorded_buckets(spark, out, "fetch_outcomes", APP_BUCKETS)
    updates = outcome_updates(table_stream(spark, source, "fetch_log", files_per_batch))
    schema = updates.withColumn("bucket", app_bucket(F.col("appid"), buckets)).schema
    create_if_missing(spark, schema, table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_keys(spark, batch.withColumn("bucket", app_bucket(F.col("appid"), buckets)), table, ["endpoint", "appid"])

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/_checkpoints/fetch_outcomes")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table).select(*OUTCOME_COLUMNS)
