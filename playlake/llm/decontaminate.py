"""Training documents that contain test items: BM25 retrieval with block maxima, then overlap checks.

The test items form an inverted index; every passage of every document is a
query. Scores are shares of what an item scores against itself, so one
threshold fits all items. As in block-max WAND, a passage is dropped when it has
only words too common to reach the threshold, or when the best impacts of its
words cannot; then blocks of items are, and only what is left is scored in full. Retrieved items count when the
passage holds most of their five-word shingles and their answer.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from playlake.llm.words import labelled, shingles, word_hashes

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_WORDS = 1_000_000
BLOCK = 8
SHINGLE = 5
OVERLAP = 0.8
RETRIEVED = 0.7
K1, B = 1.2, 0.75

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _plain(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(None, _PUNCTUATION)


def plain_words(text: str) -> np.ndarray:
    """Hashes of the words without ASCII punctuation and case."""
    return word_hashes(_plain(text))


@dataclass(frozen=True)
class Lists:
    """Lists of (target, impact), one per term, laid end to end."""

    starts: np.ndarray
    targets: np.ndarray
    impacts: np.ndarray

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of the terms' lists: which term it belongs to, and its place."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        owner = np.repeat(np.arange(len(terms)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return owner, np.repeat(self.starts[terms], sizes) + within


@dataclass(frozen=True)
class ItemIndex:
    """Impacts of terms on items and, as maxima, on blocks of items and on any item.

    ``needed`` marks the terms without any of which no item reaches the
    threshold; ``maybe_needed`` and ``maybe_listed`` tell by a word's first
    20 bits whether it can be such a term or any term.
    """

    terms: np.ndarray
    needed: np.ndarray
    maybe_needed: np.ndarray
    maybe_listed: np.ndarray
    bounds: np.ndarray
    blocks: Lists
    items: Lists
    words: list[np.ndarray]
    answers: list[int]
    width: int


def _answer_words(text: str) -> int:
    """Words of the last sentence when others come before it, else 0."""
    sentences = [s for s in re.split(r"(?<=[.?!])\s+|\n", text) if s.strip()]
    return len(plain_words(sentences[-1])) if len(sentences) > 1 else 0


def _lists(terms: np.ndarray, targets: np.ndarray, impacts: np.ndarray, n_terms: int) -> Lists:
    order = np.argsort(terms, kind="stable")
    return Lists(np.searchsorted(terms[order], np.arange(n_terms + 1)), targets[order], impacts[order])


def _first_bits(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 20, dtype=bool)
    table[hashes >> np.uint64(44)] = True
    return table


def build_index(texts: list[str], idf: dict[int, float], mean_length: float) -> ItemIndex:
    """An index of some test items with the word weights of all of them."""
    words = [plain_words(t) for t in texts]
    triples = []
    for item, w in enumerate(words):
        terms, counts = np.unique(w, return_counts=True)
        weight = np.array([idf[int(t)] for t in terms.view(np.int64)])
        impact = weight * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(w) / mean_length))
        triples.append((terms, np.full(len(terms), item), impact / impact.sum()))
    terms, items, impacts = (np.concatenate(x) for x in zip(*triples, strict=True))
    known, place = np.unique(terms, return_inverse=True)
    n_blocks = len(texts) // BLOCK + 1
    cells, cell = np.unique(place * n_blocks + items // BLOCK, return_inverse=True)
    highest = np.zeros(len(cells))
    np.maximum.at(highest, cell, impacts)
    bounds = np.zeros(len(known))
    np.maximum.at(bounds, place, impacts)
    # Taking each item's terms from the commonest on (of equally common ones the shorter first),
    # those before the threshold is reached are not needed.
    spread, size = np.bincount(place), np.zeros(len(known), dtype=int)
    letters = np.array([len(w) for t in texts for w in _plain(t).split()])
    size[np.searchsorted(known, np.concatenate(words))] = letters
    order = np.lexsort((place, size[place], -spread[place], items))
    sums = np.cumsum(impacts[order])
    before = np.searchsorted(items[order], np.arange(len(texts)))
    sums -= np.concatenate(([0.0], sums))[before][items[order]]
    needed = np.zeros(len(known), dtype=bool)
    needed[place[order][sums >= RETRIEVED - 1e-9]] = True
    return ItemIndex(
        known,
        needed,
        _first_bits(known[needed]),
        _first_bits(known),
        bounds,
        _lists(cells // n_blocks, cells % n_blocks, highest, len(known)),
        _lists(place, items, impacts, len(known)),
        words,
        [_answer_words(t) for t in texts],
        max(len(w) for w in words),
    )


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's shingles that the passage has; short parts are one shingle."""
    if not len(part):
        return 1.0
    size = min(SHINGLE, len(part))
    wanted = labelled(shingles(part, size))
    return len(np.intersect1d(wanted, labelled(shingles(passage, size)), assume_unique=True)) / len(wanted)


def search(words: np.ndarray, index: ItemIndex) -> dict[int, tuple[float, float, float, int]]:
    """The items that a document holds: score, overlap, answer overlap and first word of the passage.

    Passages are twice as wide as the longest item and start half a width
    apart, so every occurrence lies in one of them.
    """
    bits = words >> np.uint64(44)
    if not index.maybe_needed[bits].any():
        return {}
    places = np.flatnonzero(index.maybe_listed[bits])
    terms = np.minimum(np.searchsorted(index.terms, words[places]), len(index.terms) - 1)
    same = index.terms[terms] == words[places]
    places, terms = places[same], terms[same]
    step, n_terms = index.width, len(index.terms)
    passages = places // step
    worthy = np.zeros(len(words) // step + 2, dtype=bool)  # the last one stands for the passage before the first
    worthy[passages[index.needed[terms]]] = True
    worthy[passages[index.needed[terms]] - 1] = True
    worthy[-1] = False
    here, before = worthy[passages], worthy[passages - 1]
    keys = np.unique(
        np.concatenate((passages[here] * n_terms + terms[here], (passages[before] - 1) * n_terms + terms[before]))
    )
    if not len(keys):
        return {}
    passages, terms = keys // n_terms, keys % n_terms
    reach = np.bincount(passages, weights=index.bounds[terms]) >= RETRIEVED
    if not reach.any():
        return {}
    alive = reach[passages]
    passages, terms = passages[alive], terms[alive]
    owner, at = index.blocks.of(terms)
    n_blocks = len(index.words) // BLOCK + 1
    cells = passages[owner] * n_blocks + index.blocks.targets[at]
    known, cell = np.unique(cells, return_inverse=True)
    open_cells = known[np.bincount(cell, weights=index.blocks.impacts[at]) >= RETRIEVED]
    owner, at = index.items.of(terms)
    items = index.items.targets[at]
    alive = np.isin(passages[owner] * n_blocks + items // BLOCK, open_cells)
    pairs, pair = np.unique(passages[owner][alive] * len(index.words) + items[alive], return_inverse=True)
    scores = np.bincount(pair, weights=index.items.impacts[at][alive], minlength=len(pairs))
    found: dict[int, tuple[float, float, float, int]] = {}
    for i in np.flatnonzero(scores >= RETRIEVED):
        passage, item = divmod(int(pairs[i]), len(index.words))
        text = words[passage * step : passage * step + 2 * step]
        overlap = _overlap(index.words[item], text)
        answer = _overlap(index.words[item][len(index.words[item]) - index.answers[item] :], text)
        hit = (float(scores[i]), overlap, answer, passage * step)
        if overlap >= OVERLAP and answer >= 0.5 and hit > found.get(item, (0.0,)):
            found[item] = hit
    return found


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [plain_words(t).view(np.int64) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), batch.column("text"), pa.array(words, pa.list_(pa.int64()))],
            ["item_id", "text", "terms"],
        )


def _indexes(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[ItemIndex, list]]:
    """One index per shard of the items, with the items' ids."""
    known = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).filter("text is not null")
    item_type = known.schema["item_id"].dataType.simpleString()
    known = known.mapInArrow(_item_terms, f"item_id {item_type}, text string, terms array<long>").filter(
        F.size("terms") > 0
    )
    total = known.agg(F.count("*").alias("n"), F.sum(F.size("terms")).alias("words")).first()
    if not total["n"]:
        return
    shards = math.ceil(total["words"] / SHARD_WORDS)
    known = known.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    seen = known.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    idf = F.log(1 + (total["n"] - F.col("count") + 0.5) / (F.col("count") + 0.5))
    for shard in range(shards):
        part = known.filter(F.col("shard") == shard)
        own = part.select(F.explode("terms").alias("term")).distinct()
        weights = {r["term"]: r["idf"] for r in seen.join(own, "term").select("term", idf.alias("idf")).collect()}
        listed = sorted(((r["text"], r["item_id"]) for r in part.select("text", "item_id").collect()), key=str)
        if listed:
            yield build_index([t for t, _ in listed], weights, total["words"] / total["n"]), [i for _, i in listed]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document row and test item that it holds: doc_id, item_id, score, overlaps, first word.

    Null and empty texts hold nothing and are held by nothing; items with
    equal text each give a row. The index is cut into shards of about
    ``SHARD_WORDS`` words, so a task never holds more than one of any number
    of items; document frequencies of words cover all items. Other columns
    are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("text is not null")
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    item_type = items.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, overlap double, answer_overlap double, at long"
    leaks = docs.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(leaks.schema)

    def leaks_of(index: ItemIndex, ids: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                hits = [(d, ids[item], *hit) for d, t in texts for item, hit in search(plain_words(t), index).items()]
                columns = zip(*hits, strict=True) if hits else [[]] * 6
                arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, arrow.names)

        return rows.mapInArrow(run, schema)

    for index, ids in _indexes(items, item_id_col, item_text_col):
        leaks = leaks.unionByName(leaks_of(index, ids))
    return leaks


def drop_leaking(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The document rows that hold no test item, with all their columns, judged as in ``find_leaks``."""

    def clean(rows: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.names.index(text_col)).to_pylist()
                yield batch.filter(pa.array([t is None or not search(plain_words(t), index) for t in texts], pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    for index, _ in _indexes(items, item_id_col, item_text_col):
        docs = clean(docs, index)
    return docs
