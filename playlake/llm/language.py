"""Language of texts: logistic regression on TF-IDF weights of character n-grams.

Document frequencies come from all training documents; the weights are
fitted on a sample of bounded size, equally many documents per language, and
the scores are calibrated by a temperature on a part of it that was not fitted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import ftrl
from playlake.llm.ftrl import softmax

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 13
SAMPLE_ROWS = 4000
UNKNOWN = "und"
SLICE = 1 << 20

# Lower-case code of every character below U+0250; others stay as they are.
_LOWER = np.array([ord(chr(i).lower()[0]) for i in range(0x250)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's character pairs and triples by hash bucket, ignoring case."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at : at + SLICE + 2].encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(codes < 0x250, _LOWER[np.minimum(codes, 0x24F)], codes)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        total += np.bincount(pairs[:SLICE] >> np.uint32(19), minlength=BUCKETS)
        if len(codes) > 2:
            triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
            total += np.bincount(triples >> np.uint32(19), minlength=BUCKETS)
    return total


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero(counts)
    values = np.log1p(counts[rows]) * idf[rows]
    return rows, values / max(float(np.sqrt(values @ values)), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            total += ngram_counts(text) > 0
    rows = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total[rows])], ["bucket", "docs"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, counts = [], []
        for text in batch.column("text").to_pylist():
            dense = ngram_counts(text)
            rows = np.flatnonzero(dense)
            buckets.append(rows.astype(np.int32).tobytes())
            counts.append(dense[rows].astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())],
            ["lang", "buckets", "counts"],
        )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Fit a model on the documents that have a language and a letter.

    ``sample_rows`` bounds the documents that reach the fit (about as many of
    each language, chosen by a hash of the text); document frequencies cover
    all of ``docs``. Without such documents the model knows no language.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    idf = np.zeros(BUCKETS)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    frequencies = (
        known.select("text")
        .mapInArrow(_document_frequencies, "bucket long, docs long")
        .groupBy("bucket")
        .agg(F.sum("docs").alias("docs"))
    )
    for r in frequencies.collect():
        idf[r["bucket"]] = np.log((1 + sum(sizes.values())) / (1 + r["docs"])) + 1
    each = max(1, sample_rows // len(languages))
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, each / n)))])
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / float(1 << 52)
    sample = (
        known.filter(spread < share[F.col("lang")])
        .limit(2 * sample_rows)
        .mapInArrow(_sample_counts, "lang string, buckets binary, counts binary")
        .collect()
    )
    examples = []
    for r in sorted(sample, key=lambda r: (r["lang"], r["buckets"], r["counts"])):
        counts = np.zeros(BUCKETS)
        counts[np.frombuffer(r["buckets"], np.int32)] = np.frombuffer(r["counts"], np.int32)
        examples.append((*_tf_idf(counts, idf), languages.index(r["lang"])))
    fitted = [x for i, x in enumerate(examples) if i % 5]
    weights = ftrl.train(fitted or examples, BUCKETS, len(languages))
    rest = examples[::5]
    scores = np.array([values @ weights[rows] for rows, values, _ in rest])
    heat = ftrl.temperature(scores, np.array([label for *_, label in rest]))
    return LanguageModel(languages, idf, weights, float(heat))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: its id, ``lang_pred`` and the calibrated ``score`` of that language.

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text when the model knows no language. Other columns are not read.
    """

    def judge(text: str | None) -> tuple[str, float]:
        if text is None or not model.languages:
            return UNKNOWN, 0.0
        rows, values = _tf_idf(ngram_counts(text), model.idf)
        chances = softmax(values @ model.weights[rows] / model.temperature)
        best = int(chances.argmax())
        return model.languages[best], float(chances[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([x for x, _ in judged], pa.string()),
                    pa.array([x for _, x in judged], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    text = F.when(_has_letter(F.col(text_col)), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
