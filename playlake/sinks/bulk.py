"""Search-index bulk export: newline-delimited action and document pairs, in bounded files.

Each refined row becomes one record of two lines (the index action, then
the document as JSON). Files hold at most 1,000 documents and at most
1 MiB; a document above that has a file of its own. Each task gathers its
records into the texts of whole files while they pass, and Spark writes one
text per file.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.dates import format_date

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DOCUMENTS = 1000
MAX_BYTES = 1 << 20


def _document(df: DataFrame) -> DataFrame:
    """Rows as search documents: timestamps rendered as text, everything else unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = format_date(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def bulk_records(df: DataFrame, index: str, id_column: str | None) -> DataFrame:
    """One text record per row: the index action line and the document line."""
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in _document(df).columns]), {"ignoreNullFields": "false"})
    if id_column is None:
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    else:
        action = F.to_json(
            F.struct(
                F.struct(F.lit(index).alias("_index"), F.col(id_column).cast("string").alias("_id")).alias("index")
            )
        )
    return _document(df).select(F.lit(index).alias("index_name"), F.concat_ws("\n", action, doc).alias("value"))


def _file_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive records joined up to the limits of a file, one row per file."""

    def as_row(records: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(["\n".join(records)])], ["value"])

    waiting, held = [], 0
    for batch in batches:
        for record in batch.column("value").to_pylist():
            size = len(record.encode()) + 1
            if waiting and (len(waiting) == MAX_DOCUMENTS or held + size > MAX_BYTES):
                yield as_row(waiting)
                waiting, held = [], 0
            waiting.append(record)
            held += size
    if waiting:
        yield as_row(waiting)


def export_bulk_documents(spark: SparkSession, tables: dict[str, tuple[DataFrame, str | None]], out: str) -> DataFrame:
    """Write each (table, id column) as bulk files under ``out/index_name=<name>/``; one row per file."""
    for index, (df, id_column) in tables.items():
        files = bulk_records(df, index, id_column).select("value").mapInArrow(_file_texts, "value string")
        (
            files.withColumn("index_name", F.lit(index))
            .write.mode("overwrite")
            .option("maxRecordsPerFile", 1)
            .partitionBy("index_name")
            .text(f"{out}/{index}")
        )
    return bulk_file_report(spark, out, list(tables))


def bulk_file_report(spark: SparkSession, out: str, indexes: list[str]) -> DataFrame:
    """Per written bulk file: its index, name, documents and size in bytes."""
    parts = []
    for index in indexes:
        lines = spark.read.text(f"{out}/{index}").select(F.input_file_name().alias("file"), "value")
        parts.append(
            lines.groupBy("file").agg(
                (F.count(F.lit(1)) / 2).cast("int").alias("documents"),
                F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"),
            ).select(F.lit(index).alias("index_name"), "file", "documents", "bytes")
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.union(p)
    return out_df
