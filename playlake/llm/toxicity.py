"""Toxicity of texts, judged after disguised words are restored.

Disguises (digits and signs for letters, stretched letters, spaced-out
words) are undone by a noisy channel: a lattice of what each written sign
may stand for, decoded by Viterbi under a character language model that is
counted over the whole corpus. Logistic regression over words and word
beginnings then scores the restored text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import ftrl

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 12_000
LEXICON_WORDS = 4_000
REMEMBERED = 200_000
SLICE = 1 << 20

# What signs stand for in disguised words; the empty string means that a sign only separates.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
SEPARATORS = ".-_*'~^​"
ALPHABET = 64
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëìíîïñòóôöùúûüœæåø"
_CODES = np.zeros(0x250, dtype=np.int64)
for _i in range(0x250):
    _CODES[_i] = _LETTERS.find(chr(_i).lower()) + 1
_CODE = {c: i + 1 for i, c in enumerate(_LETTERS)}
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_/\\=+~^`"
_SPACED = re.compile(r"(?<!\w)(?:\w[\s.\-_*]{1,2}){3,}\w(?!\w)")
_LETTER = re.compile(r"[^\W\d_]")
_STRETCHED = re.compile(r"(\w)\1\1")


@dataclass(frozen=True)
class ToxicityModel:
    """Costs of character triples, and the weight of each word or word beginning."""

    costs: np.ndarray
    weights: dict[str, float]
    bias: float
    restored: dict[str, str] = field(default_factory=dict)


def _triple_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(ALPHABET**3, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for at in range(0, len(text), SLICE):
                codes = np.frombuffer(text[at : at + SLICE + 2].encode("utf-32-le", "replace"), dtype=np.uint32)
                codes = np.where(codes < 0x250, _CODES[np.minimum(codes, 0x24F)], 0)
                total += np.bincount(
                    (codes[:-2] * ALPHABET + codes[1:-1]) * ALPHABET + codes[2:], minlength=ALPHABET**3
                )
    rows = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total[rows])], ["triple", "n"])


def character_costs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Negative log chance of each character after two others, counted over all texts."""
    counts = np.zeros(ALPHABET**3)
    triples = (
        docs.select(F.col(text_col).alias("text"))
        .filter(F.length("text") > 2)
        .mapInArrow(_triple_counts, "triple long, n long")
        .groupBy("triple")
        .agg(F.sum("n").alias("n"))
    )
    for r in triples.collect():  # at most ALPHABET ** 3 rows
        counts[r["triple"]] = r["n"]
    counts = counts.reshape(ALPHABET, ALPHABET, ALPHABET)
    last = counts.sum(axis=(0, 1)) + 1
    mixed = counts + 5 * last / last.sum()
    return -np.log(mixed / mixed.sum(axis=2, keepdims=True))


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word (lower case).

    Each written sign gives the letters it may stand for; a letter equal to
    the one before may also be a stretch and vanish. The state is the last
    two letters, so the work is linear in the word's length.
    """
    states = {("", ""): (0.0, None)}
    for sign in word:
        if sign in SEPARATORS:
            continue
        options = [(sign, 0.0)] if sign in _CODE else []
        options += [(c, 1.0) for c in DISGUISES.get(sign, "")]
        if not options:
            continue
        following: dict = {}
        for (a, b), (cost, path) in states.items():
            row = costs[_CODE.get(a, 0), _CODE.get(b, 0)]
            for letter, noise in options:
                if letter == b:  # stretched
                    best = following.get((a, b))
                    if best is None or cost + 0.7 < best[0]:
                        following[(a, b)] = (cost + 0.7, path)
                total = cost + noise + row[_CODE[letter]]
                best = following.get((b, letter))
                if best is None or total < best[0]:
                    following[(b, letter)] = (total, (letter, path))
        states = following
    cost_of_end = {k: v[0] + costs[_CODE.get(k[0], 0), _CODE.get(k[1], 0), 0] for k, v in states.items()}
    path = states[min(cost_of_end, key=cost_of_end.get)][1]
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters))


def features(text: str, costs: np.ndarray, restored: dict[str, str]) -> set[str]:
    """The restored words of a text, and their beginnings of four to six letters.

    A beginning is marked by ``~``, and once more with ``3`` or ``8`` when that
    many different words share it: insults are often one stem in many forms.
    """
    lower = text.lower()
    words = set(lower.split())
    plain = set()
    for word in words:
        if word.isalpha() and not _STRETCHED.search(word):
            plain.add(word)
            continue
        bare = word.strip(_EDGES)
        if bare.isalpha() and not _STRETCHED.search(bare):
            plain.add(bare)
        elif _LETTER.search(word):
            for written in {word, bare}:
                if written not in restored:
                    if len(restored) >= REMEMBERED:
                        restored.clear()
                    restored[written] = restore(written, costs)
                plain.add(restored[written])
    for found in _SPACED.finditer(lower):
        joined = restore("".join(found[0].split()), costs)
        plain.update(joined[i : i + 12] for i in range(len(joined)))
    shared = Counter([w[:n] for n in (4, 5, 6) for w in plain if len(w) > n])
    plain.update([f"{w}~" for w in shared])
    for least in (3, 8):
        plain.update([f"{w}~{least}" for w, n in shared.items() if n >= least])
    return plain


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    lexicon_words: int = LEXICON_WORDS,
) -> ToxicityModel:
    """Count the language model over all ``docs`` and fit the score on labelled ones.

    ``labels`` has the id and a 0/1 label. ``sample_rows`` bounds the labelled
    documents that are fitted (at most half of each label, chosen by a hash
    of the id); ``lexicon_words`` bounds the features. Rows with a null id or
    label are left out; without both labels every score is 0.
    """
    costs = character_costs(docs, text_col)
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(costs, {}, -20.0)
    chosen = [
        known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
        for label in (0, 1)
    ]
    # At most sample_rows ids, so this side may be broadcast.
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, str] = {}
        for batch in batches:
            words = [sorted(features(t or "", costs, memory)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(words, pa.list_(pa.string()))], ["label", "words"]
            )

    rows = sample.select("label", "text").mapInArrow(found, "label int, words array<string>").persist()
    fitted = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(fitted) < 2:
        rows.unpersist()
        return ToxicityModel(costs, {}, -20.0)
    with_label = [F.count(F.when(F.col("label") == i, 1)) for i in (0, 1)]
    odds = F.log((F.col("toxic") + 0.5) / fitted[1]) - F.log((F.col("clean") + 0.5) / fitted[0])
    lexicon = [
        r["word"]
        for r in rows.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(with_label[0].alias("clean"), with_label[1].alias("toxic"))
        .filter(F.col("toxic") + F.col("clean") >= 3)
        .orderBy(F.desc(F.abs(odds) * F.sqrt(F.col("toxic") + F.col("clean"))), "word")
        .limit(lexicon_words)
        .collect()
    ]
    place = {w: i + 1 for i, w in enumerate(lexicon)}
    wanted = F.array_intersect("words", F.array(*[F.lit(w) for w in lexicon])) if lexicon else F.col("words")
    examples = []
    for r in sorted(rows.select("label", wanted.alias("words")).collect(), key=lambda r: (r["label"], r["words"])):
        indices = np.array([0, *sorted(place[w] for w in r["words"] if w in place)])
        examples.append((indices, np.ones(len(indices)), r["label"]))
    rows.unpersist()
    weights = ftrl.train(examples, len(lexicon) + 1, 2, epochs=8, alpha=0.3, l1=2.0, l2=0.1)
    weights = weights[:, 1] - weights[:, 0]
    # The sample may hold more toxic documents than the corpus: shift the intercept back.
    shift = np.log(sizes[1] / sizes[0]) - np.log(fitted[1] / fitted[0])
    kept = {w: float(weights[i]) for w, i in place.items() if weights[i]}
    return ToxicityModel(costs, kept, float(weights[0] + shift))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: its id and the chance that its label is 1.

    Null texts count as empty. Other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, memory = model.weights, {}
        for batch in batches:
            sums = [
                model.bias + sum(weights[w] for w in weights.keys() & features(t or "", model.costs, memory))
                for t in batch.column("text").to_pylist()
            ]
            chances = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
