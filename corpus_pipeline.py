"""Prepares a corpus for training: five stages, each over what the one before kept.

A stage takes the session, the documents and the folder of the other tables,
and returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.lake import work_folder
from playlake.llm import credentials, decontaminate, near_duplicates, site_quality
from playlake.llm.queries import encoded_documents


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier keeps, judged by their text and their source's record."""
    model = site_quality.fit(docs, _table(spark, root, "labels"))
    return site_quality.score(docs, model).filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaking(docs, _table(spark, root, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced in their texts and the character counts renewed."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every document."""
    return encoded_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", redact_credentials),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus from the documents of a folder; every stage is written before the next reads it."""
    folder = work_folder(spark, "corpus")
    docs = _table(spark, root, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
