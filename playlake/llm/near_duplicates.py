"""Near-duplicate texts: order min-hash finds candidates, banded alignment confirms them.

A text is the sequence of its five-word shingles, repeated ones told apart by
their occurrence number. A sketch keeps the few shingles with the smallest
hashes in text order, so texts agree on it when they share both content and
order. Candidates are confirmed by aligning their words, so a word changed in
every twenty still leaves a near copy, though it breaks a quarter of the
shingles. In each bucket of equal sketches the most central text is compared
with the others first, then the next few, so large groups of copies cost one
comparison each. What is not in one class after that meets by its rare
shingles: first a few texts of each class, then, where classes stay apart,
all of them. No class is expanded into the pairs within it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlake.lake import work_folder
from playlake.llm.components import components
from playlake.llm.words import labelled, mix, shingles, word_hashes

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
SIMILARITY = 0.8
#: The least share of common shingles of a near copy. Sketches find most pairs between this share and
#: ``SIMILARITY``; from there on, rare shingles find what sketches leave open.
COMMON = 0.5
#: Shingles from which on a text is long. Long texts often share a passage, so their sketches keep more
#: shingles to tell them apart, and there are more of them to find each similar pair all the same.
LONG = 40
SHORT_SKETCHES, SHORT_KEPT = 32, 4
LONG_SKETCHES, LONG_KEPT = 56, 6
#: Texts of each bucket that are compared with all others in it.
LEADERS = 4
_SEEDS = mix(np.arange(1, SHORT_SKETCHES + LONG_SKETCHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _sketches(items: np.ndarray, seeds: np.ndarray, kept: int) -> np.ndarray:
    """For each seed, a hash of the ``kept`` items that it orders first, in text order."""
    kept = min(kept, len(items))
    keys = []
    step = max(1, (1 << 20) // len(items))
    for at in range(0, len(seeds), step):
        some = seeds[at : at + step, None]
        ranks = (items[None, :] ^ some) * np.uint64(0xBF58476D1CE4E5B9)
        ranks ^= ranks >> np.uint64(32)
        first = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)
        total = some[:, 0].copy()
        for i in range(kept):
            total = mix(total + items[first[:, i]])
        keys.append(total)
    return np.concatenate(keys)


def sketches(words: np.ndarray) -> np.ndarray:
    """The order min-hash sketches of a text's labelled shingles.

    Texts just above ``LONG`` have those of short texts too, so that similar
    texts on both sides of it meet.
    """
    items = labelled(shingles(words, SHINGLE))
    keys = [np.zeros(0, dtype=np.uint64)]
    if len(items) and len(words) <= (LONG + SHINGLE - 1) / SIMILARITY:
        keys.append(_sketches(items, _SEEDS[:SHORT_SKETCHES], SHORT_KEPT))
    if len(items) >= LONG:
        keys.append(_sketches(items, _SEEDS[SHORT_SKETCHES:], LONG_KEPT))
    return np.concatenate(keys)


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most words of two texts that pair up in order, each within ``band`` places of its partner.

    A row of the alignment is one integer with a bit for each word of ``b``:
    zeros mark where the number of pairs grows.
    """
    places: dict[int, int] = {}
    for place, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << place
    window = (1 << 2 * band + 1) - 1
    row = (1 << len(b)) - 1
    for place, word in enumerate(a.tolist()):
        near = window << place - band if place >= band else window >> band - place
        met = row & places.get(word, 0) & near
        if met:
            row = (row + met) | (row - met)
    return len(b) - (row & (1 << len(b)) - 1).bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared over all words of two word sequences, counting only those that align in order.

    Alignments that reach ``least`` stay within a band around the diagonal;
    words outside it are not matched. Where the value reaches ``least`` it may
    be a lower bound, below it an upper bound. Texts with less than ``COMMON`` of their shingles in
    common have none.
    """
    if np.array_equal(a, b):
        return 1.0
    x, y = labelled(shingles(a, SHINGLE)), labelled(shingles(b, SHINGLE))
    if not len(x) or not len(y) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if len(at_x) < COMMON * (len(x) + len(y) - len(at_x)):
        return 0.0

    def share(matched: int) -> float:
        return matched / (len(a) + len(b) - matched)

    most = share(len(np.intersect1d(labelled(a), labelled(b), assume_unique=True)))
    if most < least:  # whatever their order
        return most
    order = np.argsort(at_x)
    steps = np.minimum(np.diff(at_x[order]), np.diff(at_y[order]))
    if (steps > 0).all():  # all common shingles are in order: often their words are enough
        matched = SHINGLE + int(np.minimum(steps, SHINGLE).sum())
        if share(matched) >= least:
            return share(matched)
    band = int((1 / least - 1) * min(len(a), len(b))) + 1
    size = min(len(a), len(b))
    head = int(np.argmin(np.append(a[:size] == b[:size], False)))
    size -= head
    tail = int(np.argmin(np.append(a[::-1][:size] == b[::-1][:size], False)))
    return share(head + tail + aligned_words(a[head : len(a) - tail], b[head : len(b) - tail], band))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes((t or "").encode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_md5"),
                pa.array(
                    [hashlib.blake2b(w.tobytes(), digest_size=16).digest() if len(w) else None for w in words],
                    pa.binary(),
                ),
                pa.array([sketches(w).view(np.int64) for w in words], pa.list_(pa.int64())),
                pa.array([w.astype(np.uint32).tobytes() for w in words], pa.binary()),
            ],
            ["doc_id", "text_md5", "text_key", "sketches", "words"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [[np.frombuffer(w, np.uint32).astype(np.uint64) for w in batch.column(c).to_pylist()] for c in "xy"]
        alike = pa.array([similarity(x, y) >= SIMILARITY for x, y in zip(*texts, strict=True)], pa.bool_())
        yield batch.select(["a", "b"]).filter(alike)


def _saver(docs: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Writes a table into this run's shared folder and reads it back."""
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    written = iter(range(1 << 30))

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{next(written)}-{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return save


def _members(texts: DataFrame) -> DataFrame:
    """Texts by bucket of equal sketches, without those alone in theirs; ``size`` counts the bucket's texts."""
    placed = texts.select("text_key", "n_shingles", F.explode("sketches").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return placed.join(sizes, "bucket").select("bucket", "text_key", "n_shingles", "size")


def _leaders(members: DataFrame) -> DataFrame:
    """The first texts of each bucket, ranked from the one with most company over all its buckets.

    Each task passes on only its own first texts of a bucket, so a bucket of any size is ranked from a few.
    """
    company = members.groupBy("text_key").agg(F.sum("size").alias("company"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("company"), "text_key"))
    ranked = members.join(company, "text_key").select("bucket", "text_key", "n_shingles", rank.alias("rank"))
    return ranked.filter(F.col("rank") <= LEADERS)


def _of_similar_length(a: str, b: str) -> Column:
    """Texts whose lengths differ more cannot be similar enough."""
    return F.least(a, b) + (SHINGLE - 1) >= SIMILARITY * (F.greatest(a, b) + (SHINGLE - 1))


def _classes_apart(placed: DataFrame) -> DataFrame:
    """The classes of each bucket that holds several: one row for each, however many texts it has there."""
    held = placed.select("bucket", "class").distinct()
    several = held.groupBy("bucket").agg(F.count("*").alias("classes")).filter("classes > 1")
    return held.join(several, "bucket").select("bucket", "class")


def _pairs_with_leaders(placed: DataFrame, leaders: DataFrame) -> DataFrame:
    """The leaders of each bucket with every text of it that is in another class."""
    leaders = leaders.select(
        "bucket", F.col("text_key").alias("leader"), F.col("n_shingles").alias("n_led"), F.col("class").alias("of")
    )
    return (
        placed.join(leaders, "bucket")
        .filter(F.expr("class != of") & _of_similar_length("n_shingles", "n_led"))
        .select(F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b"))
        .distinct()
    )


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            items = labelled(shingles(np.frombuffer(row["words"], np.uint32).astype(np.uint64), SHINGLE))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["text_key"]] * len(items), pa.binary()),
                    pa.array(np.full(len(items), len(items), np.int32)),
                    pa.array(items.view(np.int64)),
                ],
                ["text_key", "n_shingles", "shingle"],
            )


def _rare_shingles(words: DataFrame, texts: DataFrame) -> DataFrame:
    """The rare shingles of ``texts``: two with ``SIMILARITY`` of theirs in common share one of these.

    With shingles in order from the rarest on, two texts with a share s in
    common have one of the first (1 - s) of each. Texts that only have a short
    passage in common differ in their rare shingles, so they do not meet,
    however many they are. ``place`` is a shingle's place in its text's order.
    """
    items = words.join(texts, "text_key").mapInArrow(_exploded, "text_key binary, n_shingles int, shingle long")
    shared = items.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    text = Window.partitionBy("text_key")
    single = F.col("n_shingles") - F.count("*").over(text)
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILARITY) + 1
    return (
        items.join(shared, "shingle")
        .withColumn("place", single + F.row_number().over(text.orderBy("texts", "shingle")))
        .filter(F.col("place") <= first)
        .select("shingle", "text_key", "n_shingles", "place")
    )


def _pairs_by_rare_shingles(rare: DataFrame, every: bool) -> DataFrame:
    """Pairs of texts in different classes that can have ``SIMILARITY`` of their shingles in common.

    ``rare`` has the rare shingles with the class of their text. At each one a
    few texts stand for a large class, others at every shingle. With ``every``
    the pairs are those that this leaves out: all texts of a large class with
    all of other classes. No class meets itself.
    """
    if every:
        sizes = rare.groupBy("shingle", "class").agg(F.count("*").alias("size"))
        large = sizes.filter(F.col("size") > LEADERS).select("shingle", "class")
        met = large.join(sizes.select("shingle", F.col("class").alias("of")), "shingle").filter("class != of")
        some, with_other = met.join(rare, ["shingle", "class"]), ["shingle", "of"]
    else:
        turn = F.row_number().over(
            Window.partitionBy("shingle", "class").orderBy(F.xxhash64("text_key", "shingle"), "text_key")
        )
        some = rare = rare.withColumn("turn", turn).filter(F.col("turn") <= LEADERS)
        with_other = ["shingle"]
    other = rare.select(
        "shingle",
        F.col("class").alias("of"),
        F.col("text_key").alias("other"),
        F.col("n_shingles").alias("n_other"),
        F.col("place").alias("place_there"),
    )
    # Before the first shingle that two texts share there is none in common, which bounds what can follow.
    at_most = 1 + F.least(F.col("n_shingles") - F.col("place"), F.col("n_other") - F.col("place_there"))
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("n_shingles") + F.col("n_other")) - 1e-6
    return (
        some.join(other, with_other)
        .filter(F.expr("class != of") & (at_most >= needed) & _of_similar_length("n_shingles", "n_other"))
        .select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b"))
        .distinct()
    )


def find_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: ``doc_id``, ``text_md5``, ``text_key``, ``class`` and ``class_id``.

    ``class`` is the smallest text key of the class and tells classes apart;
    ``class_id`` is the smallest id in it, which is null or stands on several
    classes where ids are missing or repeated.

    Texts of equal words are copies; texts with ``COMMON`` or more of their
    shingles in common whose words align by ``SIMILARITY`` or more are linked,
    and classes are the connected parts.
    Texts of fewer than five words only match copies. Null texts and texts
    without a word have a null key and class and stand alone. Repeated rows and ids
    each keep their row. Other columns of ``docs`` are not read.
    """
    save = _saver(docs)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text_md5", F.md5("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_md5 string, text_key binary, sketches array<long>, words binary"
    sketched = save(rows.mapInArrow(_sketched, schema), "sketches")
    texts = sketched.filter("text_key is not null")
    n_shingles = (F.octet_length("words") / 4 - (SHINGLE - 1)).cast("int").alias("n_shingles")
    once = texts.select("text_key", n_shingles, "sketches").dropDuplicates(["text_key"])
    members = save(_members(once), "members")
    leaders = save(_leaders(members), "leaders")
    involved = members.select("text_key").distinct()
    words = save(texts.select("text_key", "words").join(involved, "text_key").dropDuplicates(["text_key"]), "words")

    classes = tested = rare = None

    def with_class(df: DataFrame) -> DataFrame:
        if classes is None:
            return df.withColumn("class", F.col("text_key"))
        df = df.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        return df.withColumn("class", F.coalesce("component", "text_key")).drop("component")

    for low, high in ((1, 1), (2, LEADERS), (LEADERS + 1, None), (LEADERS + 1, None)):
        if rare is None:
            placed = with_class(members.filter(f"size > {low}"))
            if classes is not None:
                apart = save(_classes_apart(placed), "apart")
                if apart.isEmpty():
                    break
        if high is not None:
            leading = with_class(leaders.filter(F.col("rank").between(low, high)))
            if classes is not None:
                leading = leading.join(apart, ["bucket", "class"])
            pairs = _pairs_with_leaders(placed, leading)
        else:
            every = rare is not None
            if rare is None:
                whole = with_class(involved).join(apart.select("class").distinct(), "class")
                rare = save(_rare_shingles(words, whole.select("text_key")), "rare")
            pairs = _pairs_by_rare_shingles(with_class(rare), every)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = save(pairs, "pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        compared = pairs.join(words.select(F.col("text_key").alias("a"), F.col("words").alias("x")), "a")
        compared = compared.join(words.select(F.col("text_key").alias("b"), F.col("words").alias("y")), "b")
        found = save(compared.select("a", "b", "x", "y").mapInArrow(_confirmed, "a binary, b binary"), "links")
        if classes is None or not found.isEmpty():
            known = found if classes is None else found.unionByName(classes.toDF("a", "b"))
            classes = components(known, save)

    placed = sketched.select("doc_id", "text_md5", "text_key").join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    placed = placed.withColumn("class", F.coalesce("component", "text_key"))
    first = placed.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "class", "left").select(
        "doc_id", "text_md5", "text_key", "class", F.coalesce("first_id", "doc_id").alias("class_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document rows without near-duplicates: of each class, the one with the smallest id stays whole.

    Ids may be missing or repeated: a document without an id stays only where
    its class has none with one, and rows with the same id and the same text
    are one document. Null texts and texts without a word all stay. Columns of
    any name come through.
    """
    classes = find_classes(docs, id_col, text_col)
    key = F.struct("doc_id", "text_md5").alias("staying")
    alone = classes.filter("class is null").select(key, F.lit(True).alias("alone")).distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_md5")
    first = classes.filter("class is not null").groupBy("class").agg(F.min(order).alias("first"))
    first = first.select(F.struct("first.doc_id", "first.text_md5").alias("staying"), F.lit(False).alias("alone"))
    rows = docs.select(
        F.struct("*").alias("document"),
        F.struct(F.col(id_col).alias("doc_id"), F.md5(text_col).alias("text_md5")).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    return (
        rows.join(alone.unionByName(first), F.col("key").eqNullSafe(F.col("staying")))
        .withColumn("row", F.when(F.col("alone"), F.col("row")))
        .dropDuplicates(["key", "row"])
        .select("document.*")
    )
