"""Links documents whose sets of word shingles overlap, and gives each its connected component.

A pair is linked when the Jaccard similarity of its sets reaches a threshold.
Sets that reach it share one of their first few shingles in any common order,
so with rare shingles first each set stands in few tiles: one for each of
those shingles, split into bands of similar size. In a tile the most central
set is compared with all others first, which joins groups of near copies at
the cost of one comparison each; after that only sets of different components
are paired. A pair's hashed bitmaps bound its overlap from above, and only
what the bound leaves open is decided by intersecting the sorted sets.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.components import components
from playlake.llm.saving import saver
from playlake.llm.words import mix, shingles, word_hashes

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 4
#: Least similarity of a link, in percent.
PERCENT = 85
#: Shingles are counted by the first bits of their hash. The counts only order them: any order finds all pairs.
COUNT_BITS = 18
COUNT_PART = 1 << 10
#: Bits of a set's bitmap for each of its shingles, at least.
BITMAP_BITS = 4


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingles of a text's word hashes; a text of fewer words is one shingle."""
    if 0 < len(words) < SHINGLE:
        return shingles(words, len(words)) ^ mix(np.array([len(words)], np.uint64))
    return np.unique(shingles(words, SHINGLE))


@lru_cache(maxsize=64)
def _set_of(words: bytes) -> np.ndarray:
    return shingle_set(np.frombuffer(words, np.uint32).astype(np.uint64))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size and key of its set, and the hashes of its words."""
    for batch in batches:
        sizes, keys, words = [], [], []
        for text in batch.column("text").to_pylist():
            # Lower-casing bytes changes A-Z only.
            hashes = word_hashes((text or "").encode("utf-8", "replace").lower()).astype(np.uint32)
            items = shingle_set(hashes.astype(np.uint64))
            sizes.append(len(items))
            keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
            words.append(hashes.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(words, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "words"],
        )


def _slots(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's count of the shingles in each slot, in parts."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for words in batch.column("words").to_pylist():
            np.add.at(counts, _slots(_set_of(words)), 1)
    parts = counts.reshape(-1, COUNT_PART)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
        ["part", "counts"],
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"]
    )


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each slot: a table of fixed size, whatever the corpus."""
    schema = "part int, counts binary"
    parts = texts.select("words").mapInArrow(_counted, schema).repartition("part").mapInArrow(_summed, schema)
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(parts.collect())])


def bitmap(items: np.ndarray) -> bytes:
    """The set hashed into a bitmap whose size grows with it, by powers of two."""
    width = 1 << max(6, (BITMAP_BITS * len(items) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[items & np.uint64(width - 1)] = True
    return np.packbits(bits).tobytes()


def most_shared(n_a: int, a: bytes, n_b: int, b: bytes) -> int:
    """An upper bound of what two sets share, from their sizes and bitmaps.

    Each bit that only one has stands for an element at least that the other
    lacks. The wider bitmap is folded to the width of the other one.
    """
    width = min(len(a), len(b))
    x, y = (np.bitwise_or.reduce(np.frombuffer(m, np.uint8).reshape(-1, width), axis=0) for m in (a, b))
    both = x & y
    return min(n_a - int(np.bitwise_count(x ^ both).sum()), n_b - int(np.bitwise_count(y ^ both).sum()))


def _is_link(shared: int, n_a: int, n_b: int) -> bool:
    return 100 * shared >= PERCENT * (n_a + n_b - shared)


def _first_shingles(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per set its bitmap and those of its shingles, rarest first, of which every linked set has one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, bitmaps = [], []
            for words in batch.column("words").to_pylist():
                items = _set_of(words)
                needed = -(-PERCENT * len(items) // 100)
                order = np.lexsort((items, counts[_slots(items)]))
                firsts.append(items[order[: len(items) - needed + 1]].view(np.int64))
                bitmaps.append(bitmap(items))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["set_key", "n_shingles"]).columns, pa.array(firsts, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["set_key", "n_shingles", "firsts", "bitmap"],
            )

    return run


def _in_tiles(sets: DataFrame) -> DataFrame:
    """Sets by tile: one of their first shingles, and a band of sizes that doubles from one to the next.

    A set whose partners may be in the next band stands in that one too.
    """

    def band(size: Column) -> Column:
        return F.length(F.bin(size))

    own, next_one = band(F.col("n_shingles")), band(F.floor(F.col("n_shingles") * 100 / PERCENT))
    placed = sets.select("set", "n_shingles", F.array_distinct(F.array(own, next_one)).alias("bands"), F.posexplode("firsts").alias("place", "shingle"))
    return placed.select("shingle", F.explode("bands").alias("band"), "set", "n_shingles", "place")


def _may_link(n: str, place: str, m: str, there: str) -> Column:
    """Whether sizes and places leave a link possible.

    Before the first shingle that two sets share they have none in common,
    which bounds what can follow.
    """
    n, place, m, there = (F.col(c) for c in (n, place, m, there))
    at_most = F.least(n - place, m - there)
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * at_most >= PERCENT * (n + m))


_TILE = ["shingle", "band"]


def _pairs(some: DataFrame, others: DataFrame, condition: Column) -> DataFrame:
    """Different pairs of ``some`` with ``others`` in the same tile."""
    others = others.toDF(*[c if c in _TILE else f"{c}_there" for c in others.columns])
    pairs = some.join(others, _TILE).filter(condition & _may_link("n_shingles", "place", "n_shingles_there", "place_there"))
    return pairs.select(F.least("set", "set_there").alias("a"), F.greatest("set", "set_there").alias("b")).distinct()


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "bitmap_a", "n_b", "bitmap_b")), strict=True)
        open_ = [_is_link(most_shared(n_a, a, n_b, b), n_a, n_b) for n_a, a, n_b, b in rows]
        yield batch.select(["a", "b"]).filter(pa.array(open_, pa.bool_()))


def _intersected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for words_a, words_b in zip(*(batch.column(c).to_pylist() for c in ("words_a", "words_b")), strict=True):
            a, b = _set_of(words_a), _set_of(words_b)
            links.append(_is_link(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)))
        yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, words: DataFrame, save: Callable) -> DataFrame:
    """Those pairs whose sets are similar enough."""

    def both(pairs: DataFrame, table: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(table.toDF(side, *[f"{c}_{side}" for c in table.columns[1:]]), side)
        return pairs

    sized = both(pairs, sets.select("set", F.col("n_shingles").alias("n"), "bitmap"))
    open_ = save(sized.mapInArrow(_bounded, "a long, b long"), "open")
    return save(both(open_, words).mapInArrow(_intersected, "a long, b long"), "links")


def _classed(placed: DataFrame, classes: DataFrame) -> DataFrame:
    named = placed.join(classes.withColumnRenamed("node", "set"), "set", "left")
    return named.withColumn("class", F.coalesce("component", "set")).drop("component")


def find_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the size of the text's set of distinct four-word
    shingles, A-Z in lower case; a text of one to three words is one shingle.
    ``component_id`` is the smallest id that links lead to, its own included.

    Null texts and texts without a word have an empty set and stand alone.
    Copies, and repeated rows and ids, each keep their row. A document without
    an id has the component's smallest id, if there is one. An empty table
    gives no rows. Other columns of ``docs`` are not read.
    """
    save = saver(docs.sparkSession, "shingle-sets")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_key binary, words binary"
    hashed = save(rows.mapInArrow(_hashed, schema), "hashed")

    texts = hashed.filter("set_key is not null")
    firsts = texts.select("set_key", "n_shingles", "words").mapInArrow(
        _first_shingles(_shingle_counts(texts)), "set_key binary, n_shingles long, firsts array<long>, bitmap binary"
    )
    sets = save(firsts.dropDuplicates(["set_key"]).withColumn("set", F.monotonically_increasing_id()), "sets")
    in_tiles = _in_tiles(sets)
    shared = in_tiles.groupBy(*_TILE).agg(F.count("*").alias("sets")).filter("sets > 1").select(*_TILE)
    placed = save(in_tiles.join(shared, _TILE), "tiles")
    involved = sets.select("set_key", "set").join(placed.select("set").distinct(), "set", "left_semi")
    words = save(texts.select("set_key", "words").join(involved, "set_key").select("set", "words").dropDuplicates(["set"]), "words")

    # The set in which a tile's shingle comes first has the fewest rarer ones, so it is the most like the others.
    one = F.struct("set", "n_shingles", "place")
    central = placed.groupBy(*_TILE).agg(F.min_by(one, F.struct("place", "set")).alias("one")).select(*_TILE, "one.*")
    tested = save(_pairs(placed, central, F.expr("set != set_there")), "pairs")
    links = _links(tested, sets, words, save)
    classes = components(links, save)

    named = _classed(placed, classes)
    sizes = named.groupBy(*_TILE, "class").agg(F.count("*").alias("size")).groupBy(*_TILE)
    mixed = sizes.agg(F.max_by("class", F.struct("size", "class")).alias("largest"), F.count("*").alias("classes"))
    named = save(named.join(mixed.filter("classes > 1").drop("classes"), _TILE), "mixed")
    # Of two sets in different components one at least is outside the tile's largest.
    pairs = _pairs(named.filter("class != largest"), named.drop("largest"), F.expr("class != class_there"))
    more = _links(save(pairs.join(tested, ["a", "b"], "left_anti"), "pairs"), sets, words, save)
    if not more.isEmpty():
        classes = components(more.unionByName(classes.toDF("a", "b")), save)

    placed = hashed.select("doc_id", "n_shingles", "set_key").join(sets.select("set_key", "set"), "set_key", "left")
    placed = _classed(placed, classes)
    first = placed.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )
