"""The text operators applied to the tables of a folder, one function per job.

Each takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (
    credentials,
    decontaminate,
    language,
    near_duplicates,
    pieces,
    quality_rules,
    repeats,
    shingle_sets,
    site_quality,
    toxicity,
    url_rules,
)

# Rules for page addresses: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(_table(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, root, "pages"), rules)


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = credentials.find_credentials(_table(spark, root, "documents"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(credentials.span_text(F.filter("found", lambda s: s["clear"])), 256).alias("base_sha256"),
        credentials.span_text(F.col("found")).alias("spans"),
    )


def _fold(folds: int):
    """The fold of a document, from its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds."""
    docs = _table(spark, root, "documents")
    model = language.train(docs.filter(_fold(3) != 1))
    return language.predict(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four of five folds."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").filter(_fold(5) != 0)
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, from its text and its source's record."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    model = site_quality.fit(docs, _table(spark, root, "labels"))
    return site_quality.score(docs, model).select("document.doc_id", "site_prior", "score", "kept")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: its smallest doc_id, and the key that tells it from other classes."""
    return near_duplicates.find_classes(_table(spark, root, "documents")).select("doc_id", "class_id", "class")


def similar_shingle_sets(spark: SparkSession, root: str) -> DataFrame:
    """The number of shingles of every document and the component it is in by links of similar sets."""
    return shingle_sets.find_components(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, the digest of what stays, and the words in shared passages."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.aggregate("shared", F.lit(0).cast("long"), lambda n, s: n + s["finish"] - s["start"]).alias("n_shared_words"),
    )


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """The piece ids of each document, their number, and whether decoding gives the text back.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names, unless ``model_path`` names another.
    """
    model = pieces.load_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = pieces.plain_spaces(F.coalesce("text", F.lit("")))
    return pieces.encode(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        (pieces.decode(F.col("ids"), model) == text).alias("restored"),
        "ids",
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    return encoded_documents(_table(spark, root, "documents"))
