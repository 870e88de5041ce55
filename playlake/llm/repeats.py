"""Removes long byte strings that occur more than once in a collection of texts.

A string of ``length`` bytes that repeats is found without comparing every
position with every other: each window of that length has one anchor, its
shorter string with the smallest hash, so equal windows have equal anchors.
The windows of one anchor form a region of the text. Regions that occur twice
repeat as a whole; where different regions share an anchor, a suffix array of
those regions tells which of their windows are equal. It is built in two
stages: suffixes smaller than their successors are sorted directly, the others
are induced from them by scans over the buckets of first bytes; windows repeat
where neighbours in it have a common prefix of the full length.

Passages that texts share are told by their words, since even long ones may
have fewer bytes. They are found by anchors too, over the hashes of the words,
and their windows are then counted over all texts.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlake.lake import work_folder
from playlake.llm.words import mix, shingles, word_hashes

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 400
ANCHOR = 128
#: Words from which on a passage that another text also holds is reported.
PASSAGE = 50
SLICE = 1 << 20
CHUNK = 1 << 19
LARGE_GROUP = 20_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def regions(text: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> list[tuple[int, int, int]]:
    """(anchor hash, first window, window count) of each region; every window of ``length`` items lies in one.

    The items of a text are its bytes or the hashes of its words. Long texts are read in overlapping slices, which may cut a region in two.
    """
    found = []
    step = SLICE - length
    up, down = (_powers(b, min(len(text), SLICE) + 1) for b in (_BASE, _INVERSE))
    for offset in range(0, max(len(text) - length + 1, 0), step):
        codes = text[offset : offset + step + length - 1]
        n_windows = len(codes) - length + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * down[: len(codes)])))
        hashes = mix((sums[anchor:] - sums[:-anchor]) * up[: len(codes) - anchor + 1])
        # The place in the low bits makes the first of equal hashes the smallest.
        ordered = (hashes & ~np.uint64(SLICE - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width = length - anchor + 1
        padded = np.full(-(-len(ordered) // width) * width, np.uint64(2**64 - 1))
        padded[: len(ordered)] = ordered
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:n_windows], ahead[width - 1 : width - 1 + n_windows])
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        counts = np.diff(np.append(starts, n_windows))
        keys = hashes[(least[starts] & np.uint64(SLICE - 1)).astype(np.int64)].view(np.int64)
        found += zip(keys.tolist(), (starts + offset).tolist(), counts.tolist(), strict=True)
    return found


def _suffix_array(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes, as far as ``windows`` (strings at each place) tell them apart.

    ``text`` ends with its smallest value.
    """
    size = len(text)
    following = np.append(text[1:], 0)
    turns = np.flatnonzero(text != following)
    next_turn = turns[np.searchsorted(turns, np.arange(size))]
    rises = text[next_turn] < following[next_turn]
    # Stage one: sort the suffixes smaller than their successors, one bucket of two leading bytes at a time.
    direct = np.flatnonzero(rises)
    leading = text[direct].astype(np.int64) * 256 + following[direct]
    direct = direct[np.argsort(leading, kind="stable")]
    edges = np.flatnonzero(np.diff(np.sort(leading), prepend=-1, append=1 << 20))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start > 1:
            bucket = direct[start:end]
            direct[start:end] = bucket[np.argsort(windows[bucket], kind="stable")]
    # Stage two: scan the buckets of first bytes; a larger suffix follows the order of its successor.
    rank = np.full(size + 1, -1, dtype=np.int64)
    rank[size] = 0
    falls = np.flatnonzero(~rises)
    falls = falls[np.argsort(text[falls], kind="stable")]
    at_falls = np.searchsorted(text[falls], np.arange(257))
    at_direct = np.searchsorted(text[direct], np.arange(257))
    order = []
    placed = 1
    for byte in range(256):
        bucket = falls[at_falls[byte] : at_falls[byte + 1]]
        batch = bucket[following[bucket] != byte] if len(bucket) else bucket
        batch = batch[np.argsort(rank[batch + 1], kind="stable")]
        parts = []
        while len(batch):  # suffixes that repeat the byte once more than the last ones
            parts.append(batch)
            rank[batch] = np.arange(placed, placed + len(batch))
            placed += len(batch)
            batch = batch[batch > 0] - 1
            batch = batch[text[batch] == byte]
        parts.append(direct[at_direct[byte] : at_direct[byte + 1]])
        rank[parts[-1]] = np.arange(placed, placed + len(parts[-1]))
        placed += len(parts[-1])
        order += parts
    return np.concatenate(order)


def repeated_windows(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each part, which of its windows of ``length`` bytes occur elsewhere in the parts."""
    # UTF-8 has no bytes above 244: shifted by two, they leave 1 to mark where a part ends.
    text = np.concatenate([np.append(np.frombuffer(p, np.uint8) + np.uint8(2), np.uint8(1)) for p in parts])
    padded = np.append(text, np.ones(length, np.uint8))
    windows = np.ndarray(len(text), dtype=f"S{length}", buffer=padded.data, strides=(1,))
    ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.array([max(len(p) - length + 1, 0) for p in parts])
    whole = np.zeros(len(text), dtype=bool)
    for end, part, count in zip(ends, parts, counts, strict=True):
        whole[end - len(part) - 1 : end - len(part) - 1 + count] = True
    order = _suffix_array(text, windows)
    order = order[whole[order]]
    alike = np.arange(max(len(order) - 1, 0))
    for i in range(length):  # common prefixes of neighbours: go on only where all bytes so far are equal
        if not len(alike):
            break
        alike = alike[padded[order[alike] + i] == padded[order[alike + 1] + i]]
    again = np.zeros(len(text), dtype=bool)
    again[order[alike]] = again[order[alike + 1]] = True
    return [
        again[end - len(part) - 1 : end - len(part) - 1 + count]
        for end, part, count in zip(ends, parts, counts, strict=True)
    ]


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


_REGION = pa.schema(
    [("anchor", pa.int64()), ("region", pa.binary()), ("text_key", pa.binary()), ("first", pa.int64()), ("n", pa.int64())]
)
_SPAN = pa.schema([("text_key", pa.binary()), ("first", pa.int64()), ("last", pa.int64())])
_ANCHORS = pa.schema([("text_key", pa.binary()), ("anchors", pa.list_(pa.int64()))])
_WINDOWS = pa.schema([("text_key", pa.binary()), ("first", pa.int64()), ("windows", pa.list_(pa.int64()))])


def _merged(runs: Iterable[tuple[int, int]], length: int) -> list[dict]:
    """What windows of ``length`` cover, given ordered runs of them (first, and one past the last)."""
    spans: list[dict] = []
    for first, last in runs:
        if spans and first <= spans[-1]["finish"]:
            spans[-1]["finish"] = max(spans[-1]["finish"], last - 1 + length)
        else:
            spans.append({"start": first, "finish": last - 1 + length})
    return spans


def _in_several_texts(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that different texts have."""
    text = F.xxhash64("text_key")
    return rows.groupBy(key).agg(F.min(text).alias("a"), F.max(text).alias("b")).filter("a < b").select(key)


def shared_windows(texts: DataFrame, save: Callable[[DataFrame, str], DataFrame], length: int = PASSAGE) -> DataFrame:
    """text_key and place (``at``, in words) of each window of ``length`` words that a different text also has.

    ``texts`` has text_key and text, ``save`` writes a table and reads it back.
    """
    anchor = max(1, length * ANCHOR // LENGTH)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            different = dict(zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
            cuts = ((key, regions(word_hashes(data.as_py()), length, anchor)) for key, data in different.items())
            yield _table([(key, list({a for a, _, _ in found})) for key, found in cuts], _ANCHORS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            different = dict(zip(batch.column(0).to_pylist(), zip(batch.column(1), batch.column(2), strict=True), strict=True))
            for key, (data, anchors) in different.items():
                words, wanted = word_hashes(data.as_py()), set(anchors.as_py())
                hashes = shingles(words, length).view(np.int64)
                found = regions(words, length, anchor)
                yield _table([(key, at, hashes[at : at + n]) for a, at, n in found if a in wanted], _WINDOWS)

    data = texts.filter(F.octet_length("text") >= 2 * length - 1).select("text_key", F.col("text").cast("binary").alias("data"))
    found = save(data.mapInArrow(find, "text_key binary, anchors array<long>"), "word_anchors")
    found = found.select("text_key", F.explode("anchors").alias("anchor"))
    wanted = (
        found.join(_in_several_texts(found, "anchor"), "anchor", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    runs = data.join(wanted, "text_key").mapInArrow(cut, "text_key binary, first long, windows array<long>")
    windows = save(runs, "word_windows").select("text_key", "first", F.posexplode("windows").alias("nth", "window"))
    windows = windows.select("text_key", (F.col("first") + F.col("nth")).alias("at"), "window")
    return windows.join(_in_several_texts(windows, "window"), "window", "left_semi").select("text_key", "at")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, passage: int = PASSAGE
) -> DataFrame:
    """One row per document row: doc_id, n_bytes, ``spans`` removed (start and end in bytes) and the ``kept`` bytes.

    ``shared`` are the passages of ``passage`` words or more that another
    document also holds (start and end in words). They are only reported: what
    is removed depends on ``length`` alone.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same text or another, is removed; overlapping
    occurrences count, and copies of a text repeat each other. Null texts are
    empty. Repeated rows are copies. Other columns of ``docs`` are not read.
    """
    anchor = max(1, length * ANCHOR // LENGTH)
    spark = docs.sparkSession
    folder = work_folder(spark, "repeats")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5("text")))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                rows = [
                    (a, hashlib.md5(data[at : at + n + length - 1]).digest(), key, at, n)
                    for a, at, n in regions(np.frombuffer(data, np.uint8), length, anchor)
                ]
                if rows:
                    yield _table(rows, _REGION)

    group, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "region")
    found = (
        texts.filter(F.octet_length("text") >= length)
        .select("text_key", F.col("text").cast("binary").alias("data"))
        .mapInArrow(find, "anchor long, region binary, text_key binary, first long, n long")
        .repartition("anchor")
        .dropDuplicates(["anchor", "region", "text_key", "first"])
        .withColumn("in_group", F.count("*").over(group))
        .withColumn("alike", F.count("*").over(same))
        .filter("in_group > 1")
        .withColumn("nth", F.row_number().over(same.orderBy("text_key", "first")))
        .select("text_key", "first", "n", "anchor", "in_group", "alike", "nth")
    )
    found = save(found, "regions")

    # One of each different region of an anchor is compared with the others.
    compared = found.filter("in_group > alike and nth = 1")
    wanted = compared.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "first", "n", "in_group")).alias("cuts"))
    one_each = texts.select("text_key", F.col("text").cast("binary").alias("data"))
    cut = (
        one_each.join(wanted, "text_key")
        .dropDuplicates(["text_key"])
        .select("text_key", F.explode("cuts").alias("cut"), "data")
        .select(
            "text_key", "cut.*", F.substring("data", F.col("cut.first") + 1, F.col("cut.n") + length - 1).alias("part")
        )
    )
    cut = save(cut, "parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        size = 0

        def spans(rows: list[dict]) -> pa.RecordBatch:
            marks = repeated_windows([r["part"] for r in rows], length)
            return _table(
                [(r["text_key"], r["first"] + a, r["first"] + b) for r, m in zip(rows, marks, strict=True) for a, b in _runs(m)],
                _SPAN,
            )

        for batch in batches:
            for row in batch.to_pylist():
                if size > CHUNK and row["anchor"] != waiting[-1]["anchor"]:
                    yield spans(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["part"])
        if waiting:
            yield spans(waiting)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                digests = [hashlib.md5(row["part"][i : i + length]).digest() for i in range(row["n"])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["text_key"]] * row["n"], pa.binary()),
                        pa.array(range(row["first"], row["first"] + row["n"]), pa.int64()),
                        pa.array(digests, pa.binary()),
                    ],
                    ["text_key", "first", "digest"],
                )

    ordered = cut.filter(F.col("in_group") <= LARGE_GROUP).repartition("anchor").sortWithinPartitions("anchor")
    partly = ordered.select("text_key", "anchor", "first", "part").mapInArrow(
        compare, "text_key binary, first long, last long"
    )
    # Groups too large for one task: count their windows by digest instead.
    large = cut.filter(F.col("in_group") > LARGE_GROUP).select("text_key", "first", "n", "part")
    large = large.mapInArrow(windows, "text_key binary, first long, digest binary")
    twice = large.groupBy("digest").count().filter("count > 1")
    singly = large.join(twice, "digest").select("text_key", "first", (F.col("first") + 1).alias("last"))
    copied = (
        texts.groupBy("text_key")
        .agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size"))
        .filter(F.col("copies") > 1)
    )
    copies = (
        copied.filter(F.col("size") >= length)
        .select("text_key", F.lit(0).cast("long").alias("first"), (F.col("size") - length + 1).cast("long").alias("last"))
    )
    whole = found.filter("alike > 1").select("text_key", "first", (F.col("first") + F.col("n")).alias("last"))
    removed = (
        whole.unionByName(partly)
        .unionByName(singly)
        .unionByName(copies)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("repeats"))
    )
    # Copies of a text share all of it, which a missing place stands for.
    shared = (
        shared_windows(texts, save, passage)
        .unionByName(copied.select("text_key", F.lit(None).cast("long").alias("at")))
        .groupBy("text_key")
        .agg(F.collect_set("at").alias("places"), F.bool_or(F.col("at").isNull()).alias("copied"))
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("finish", pa.int64())]))
        for batch in batches:
            spans, kept, passages = [], [], []
            for data, repeats, places, copied in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                merged = _merged(((r["first"], r["last"]) for r in repeats or []), length)
                edges = [0, *[x for m in merged for x in (m["start"], m["finish"])], len(data)]
                spans.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                if copied:
                    n_windows = len(data.split()) - passage + 1
                    passages.append(_merged([(0, n_windows)] if n_windows > 0 else [], passage))
                else:
                    passages.append(_merged(((at, at + 1) for at in sorted(places or [])), passage))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(d) for d in batch.column("data").to_pylist()], pa.int64()),
                    pa.array(spans, span),
                    pa.array(kept, pa.binary()),
                    pa.array(passages, span),
                ],
                ["doc_id", "n_bytes", "spans", "kept", "shared"],
            )

    span_type = "array<struct<start:bigint,finish:bigint>>"
    return (
        texts.join(removed, "text_key", "left")
        .join(shared, "text_key", "left")
        .select("doc_id", F.col("text").cast("binary").alias("data"), "repeats", "places", "copied")
        .mapInArrow(cut_out, f"doc_id {id_type}, n_bytes long, spans {span_type}, kept binary, shared {span_type}")
    )
