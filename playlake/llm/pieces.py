"""Encodes texts as ids of a SentencePiece model, and decodes them, by relational steps.

A text is cut into units (a word with the spaces before it, the signs from a
full stop or comma after a letter on, or a line feed) that no piece crosses. The units that are frequent in the
corpus are encoded once and sent to the tasks as a dictionary, rare ones by the task that meets them. The substrings
of a unit, bounded by the longest piece, are looked up in the piece table, and the lattice of pieces found is folded,
for many units at once. Models with piece probabilities take the likeliest path (Viterbi); merge models, whose
scores only rank the merges, apply the best-ranked merge until none is left,
since the path of the highest sum would not be the model's own encoding.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.lake import work_folder
from playlake.llm.words import mix, span_hashes

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
#: The places where a new unit starts; ``_unit_starts`` finds the same ones in bytes.
#: The sign ahead is tested first, since it rules out most places.
UNIT_EDGES = r"(?<=\n)|(?=[\n .,])(?:(?=\n)|(?= )(?<=[^ ])|(?=[.,])(?<=[A-Za-zÀ-ÿ]))"
#: Longer units have more cuts than a number has bits, and are encoded one by one.
LONG_UNIT = 60
MISSING = -1e12
#: The most frequent units, up to this number, are sent to the tasks as a dictionary (about 25 bytes each).
DICTIONARY_UNITS = 4_000_000
#: Letters of units that are encoded at once, and bytes of texts that are cut at once.
LETTERS, BYTES = 1 << 16, 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceModel:
    """Pieces with their scores, the ids of single bytes (empty if there are none), and the kind of scores."""

    pieces: list[tuple[str, int, float]]
    bytes: list[int]
    unknown: int
    merges: bool
    size: int


def load_model(path: str) -> PieceModel:
    """Read a ``.model`` file on the driver."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    single = [i for i in range(size) if model.is_byte(i)]
    special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)} | set(single)
    pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in range(size) if i not in special]
    crossing = [p for p, _, _ in pieces if len(p) > 1 and re.search(UNIT_EDGES, p.replace(SPACE, " "))]
    if crossing:
        raise ValueError(f"pieces that cross the units of a text: {crossing[:5]}")
    # Merge models number their pieces by rank: whole negative scores.
    merges = all(float(score).is_integer() for _, _, score in pieces)
    return PieceModel(pieces, single if len(single) == 256 else [], model.unk_id(), merges, size)


def _cuts_of_long(unit: str, scores: dict[str, float], merges: bool, longest: int) -> list[int]:
    """The same cuts for one unit of any length, in time almost linear in it."""
    size = len(unit)
    if not merges:
        best = [(0.0, 0)]
        for end in range(1, size + 1):
            options = [(best[end - 1][0] + MISSING, end - 1)]
            for start in range(max(0, end - longest), end):
                if unit[start:end] in scores:
                    options.append((best[start][0] + scores[unit[start:end]], start))
            best.append(max(options))
        cuts = [size]
        while cuts[-1]:
            cuts.append(best[cuts[-1]][1])
        return cuts[::-1]
    before, after = list(range(-1, size)), list(range(1, size + 2))  # neighbours of each cut
    waiting: list[tuple[float, int, int, int]] = []

    def offer(start: int, middle: int, finish: int) -> None:
        if start >= 0 and finish <= size and finish - start <= longest and unit[start:finish] in scores:
            heapq.heappush(waiting, (-scores[unit[start:finish]], start, middle, finish))

    for middle in range(1, size):
        offer(middle - 1, middle, middle + 1)
    while waiting:
        _, start, middle, finish = heapq.heappop(waiting)
        if after[start] == middle and after[middle] == finish and before[middle] == start:
            after[start], before[finish] = finish, start
            after[middle] = before[middle] = -1
            offer(before[start], start, finish)
            offer(start, finish, after[finish])
    cuts = [0]
    while cuts[-1] < size:
        cuts.append(after[cuts[-1]])
    return cuts


def _runs(letters: np.ndarray, sizes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where runs of so many letters start within a unit, and their hashes."""
    at = np.arange(len(letters))
    left = np.repeat(np.cumsum(sizes), sizes) - at
    total = np.zeros(len(letters), np.uint64)
    for length in range(1, longest + 1):
        within = left[at] >= length
        at, total = at[within], total[within]
        total = total * _BASE + letters[at + length - 1] + np.uint64(1)
        yield length, at, mix(total)


def _in_turn(units: np.ndarray) -> Iterator[np.ndarray]:
    """The places of the first entry of every unit, then those of the second ones, and so on; ``units`` is sorted."""
    firsts = np.flatnonzero(np.diff(units, prepend=-1))
    counts = np.diff(np.append(firsts, len(units)))
    order = np.argsort(-counts)
    firsts, counts = firsts[order], counts[order]
    for n in range(counts[0] if len(counts) else 0):
        yield firsts[: np.searchsorted(-counts, -n)] + n


class Lattice:
    """Encodes units of text: the pieces that stand in them, and the path through these that the model takes.

    The cuts of a unit are the set bits of a number; longer units than
    ``LONG_UNIT`` are cut one by one.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        names = [piece for piece, _, _ in model.pieces]
        self.longest = max(map(len, names))
        self.ids = np.array([i for _, i, _ in model.pieces], np.int32)
        self.scores = np.array([score for _, _, score in model.pieces])
        self.by_name = {piece: score for piece, _, score in model.pieces}
        self.ranks = np.unique(-self.scores, return_inverse=True)[1]
        letters, sizes = self._letters(names)
        piece_at = np.full(len(letters), -1)
        piece_at[np.cumsum(sizes) - sizes] = np.arange(len(names))
        hashes = np.zeros(len(names), np.uint64)
        for length, at, found in _runs(letters, sizes, self.longest):
            whole = (piece_at[at] >= 0) & (sizes[piece_at[at]] == length)
            hashes[piece_at[at[whole]]] = found[whole]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.possible = np.zeros(1 << 20, bool)  # rules out most runs of letters that are no piece
        self.possible[hashes >> np.uint64(44)] = True

    @staticmethod
    def _letters(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
        return letters, np.fromiter(map(len, units), np.int64, len(units))

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in one row, and their number in each unit."""
        edges = np.cumsum([0, *map(len, units)])
        parts, at = [(np.zeros(0, np.int32), np.zeros(0, np.int64))], 0
        while at < len(units):
            end = max(at + 1, int(np.searchsorted(edges, edges[at] + LETTERS, "right")) - 1)
            parts.append(self._encode([unit.replace(" ", SPACE) for unit in units[at:end]]))
            at = end
        ids, sizes = zip(*parts, strict=True)
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters, sizes = self._letters(units)
        firsts = np.cumsum(sizes) - sizes
        # The piece of each length that starts at each letter.
        pieces = np.full((self.longest + 1, len(letters)), -1, np.int32)
        for length, at, hashes in _runs(letters, sizes, self.longest):
            possible = self.possible[hashes >> np.uint64(44)]
            at, hashes = at[possible], hashes[possible]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            pieces[length, at] = np.where(self.hashes[place] == hashes, self.order[place], -1)
        unit = np.repeat(np.arange(len(units)), sizes)
        place = np.arange(len(letters)) - firsts[unit]
        short = sizes[unit] <= LONG_UNIT
        cuts = (self._merged if self.model.merges else self._likeliest)(np.where(short, pieces, -1), unit, place, sizes)
        starts = (cuts[unit] >> np.minimum(place, LONG_UNIT)) & 1 == 1
        starts[~short] = False
        for i in np.flatnonzero(sizes > LONG_UNIT):
            starts[firsts[i] + np.array(_cuts_of_long(units[i], self.by_name, self.model.merges, self.longest)[:-1])] = True
        starts = np.flatnonzero(starts)
        found = pieces[np.diff(np.append(starts, len(letters))), starts]
        # A letter that is no piece has the ids of its bytes, or the unknown one.
        lone, signs = found < 0, letters[starts]
        n_ids = np.ones(len(starts), np.int64)
        if self.model.bytes:
            n_ids += lone * ((signs >= 0x80).astype(np.int64) + (signs >= 0x800) + (signs >= 0x10000))
        ids = np.repeat(np.where(lone, self.model.unknown, self.ids[found]), n_ids).astype(np.int32)
        if self.model.bytes and lone.any():
            data = signs[lone].astype(np.uint32).tobytes().decode("utf-32-le").encode()
            ids[np.repeat(lone, n_ids)] = np.array(self.model.bytes)[np.frombuffer(data, np.uint8)]
        return ids, np.add.reduceat(n_ids, np.searchsorted(starts, firsts))

    def _merged(self, pieces: np.ndarray, unit: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Cuts after all merges, which remove the cut between two neighbours.

        A merge model ranks each piece after its parts, so one pass over the
        pieces by rank, then from the left, applies them all.
        """
        length, at = np.nonzero(pieces[2:] >= 0)
        rank = self.ranks[pieces[length + 2, at]]
        order = np.argsort((unit[at] * (rank.max(initial=0) + 1) + rank) * 64 + place[at])
        length, at = length[order] + 2, at[order]
        low, high, of = np.int64(1) << place[at], np.int64(1) << place[at] + length, unit[at]
        ends, span = low | high, (high << 1) - low
        cuts = (np.int64(1) << np.minimum(sizes, LONG_UNIT) + 1) - 1
        for n in _in_turn(of):
            now = cuts[of[n]]
            n = n[(np.bitwise_count(now & span[n]) == 3) & (now & ends[n] == ends[n])]
            cuts[of[n]] = cuts[of[n]] & ~span[n] | ends[n]
        return cuts

    def _likeliest(self, pieces: np.ndarray, unit: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Cuts on the path with the highest sum of scores; letters without a piece cost more than any."""
        length, at = np.nonzero(pieces >= 0)
        score = np.append(self.scores[pieces[length, at]], np.full(len(unit), MISSING))
        length, at = np.append(length, np.ones(len(unit), np.int64)), np.append(at, np.arange(len(unit)))
        kept = place[at] + length <= LONG_UNIT
        length, at, score = length[kept], at[kept], score[kept]
        order = np.argsort((unit[at] * 64 + place[at] + length) * 64 + place[at])
        of, start, finish, score = unit[at][order], place[at][order], (place[at] + length)[order], score[order]
        best = np.full((len(sizes), LONG_UNIT + 1), -np.inf)
        best[:, 0] = 0
        cuts = np.ones(best.shape, np.int64)
        for n in _in_turn(of):
            there, here = (of[n], start[n]), (of[n], finish[n])
            total, path = best[there] + score[n], cuts[there] | np.int64(1) << finish[n]
            better = (total > best[here]) | ((total == best[here]) & (path > cuts[here]))
            best[here], cuts[here] = np.where(better, total, best[here]), np.where(better, path, cuts[here])
        return cuts[np.arange(len(sizes)), np.minimum(sizes, LONG_UNIT)]


def _as_lists(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids, pa.int32()))


def encode_units(units: DataFrame, model: PieceModel) -> DataFrame:
    """``unit`` and its ``ids`` for distinct units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        for batch in batches:
            ids = _as_lists(*lattice.encode(batch.column("unit").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("unit"), ids], ["unit", "ids"])

    return units.select("unit").mapInArrow(run, "unit string, ids array<int>")


def plain_spaces(text: Column) -> Column:
    """The text with the model's space signs as spaces, as decoding gives it back."""
    return F.replace(text, F.lit(SPACE), F.lit(" "))


def _prepared(text: Column) -> Column:
    """The text as the model sees it: a space in front, and the space sign read as a space."""
    return F.when(text != "", F.concat(F.lit(" "), plain_spaces(text)))


def _unit_starts(codes: np.ndarray) -> np.ndarray:
    space, line = codes == 32, codes == 10
    starts = line.copy()
    starts[0] = True
    starts[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    # Letters of one byte, and those of two bytes from À to ÿ.
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    letter[1:] |= (codes[:-1] == 0xC3) & (codes[1:] >= 0x80)
    starts[1:] |= letter[:-1] & ((codes[1:] == 46) | (codes[1:] == 44))
    return np.flatnonzero(starts)


def _hashed_units(encoded: DataFrame) -> DataFrame:
    """Units by the hash that they have in a text: (unit_hash, ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [u.encode() for u in batch.column("unit").to_pylist()]
            sizes = np.array([len(u) for u in units])
            hashes = span_hashes(np.frombuffer(b"".join(units), np.uint8), np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("ids")], ["unit_hash", "ids"])

    return encoded.mapInArrow(run, "unit_hash long, ids array<int>")


class UnitDictionary:
    """Units by their sorted hashes, with the number of ids that each has in one long row of ids."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
        self.hashes, self.sizes, self.ids = hashes, sizes, ids
        self.starts = np.cumsum(sizes, dtype=np.int64) - sizes

    @staticmethod
    def parts(encoded: DataFrame, id_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gather what a dictionary is made of, sorted and packed by the tasks, one task's part after the other."""

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("ids")
                sizes = np.diff(np.asarray(ids.offsets)).astype(np.int32)
                parts = (np.asarray(batch.column("unit_hash")), sizes, np.asarray(ids.flatten()).astype(id_type))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], ["hashes", "sizes", "ids"])

        units = _hashed_units(encoded).repartitionByRange("unit_hash").sortWithinPartitions("unit_hash")
        gathered = [bytearray() for _ in range(3)]
        for row in units.mapInArrow(packed, "hashes binary, sizes binary, ids binary").toLocalIterator():
            for whole, part in zip(gathered, row, strict=True):
                whole += part
        hashes, sizes, ids = (np.frombuffer(g, kind) for g, kind in zip(gathered, (np.int64, np.int32, id_type), strict=True))
        return hashes, sizes, ids

    def encode(self, texts: list[str | None], lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and their number in each; units that are not here go through ``lattice``."""
        data = [(" " + text.replace(SPACE, " ")).encode("utf-8", "replace") if text else b"" for text in texts]
        edges = np.cumsum([0, *map(len, data)])
        data = b"".join(data)
        if not data:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(data, np.uint8)
        starts = np.union1d(_unit_starts(codes), edges[:-1][np.diff(edges) > 0])
        ends = np.append(starts[1:], len(codes))
        hashes = span_hashes(codes, starts, ends - starts).view(np.int64)
        known = np.zeros(len(hashes), bool)
        sizes, froms = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        if len(self.hashes):
            units = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[units] == hashes
            sizes[known], froms[known] = self.sizes[units[known]], self.starts[units[known]]
        rare_ids = np.zeros(0, np.int32)
        if not known.all():
            _, first, unit = np.unique(hashes[~known], return_index=True, return_inverse=True)
            at = np.flatnonzero(~known)[first]
            rare = [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            rare_ids, n_ids = lattice.encode(rare)
            sizes[~known], froms[~known] = n_ids[unit], (np.cumsum(n_ids) - n_ids)[unit]
        totals = np.append(0, np.cumsum(sizes))
        source = np.arange(totals[-1]) + np.repeat(froms - totals[:-1], sizes)
        if known.all():
            ids = self.ids[source].astype(np.int32)
        else:
            here = np.repeat(known, sizes)
            ids = np.empty(len(source), np.int32)
            ids[here], ids[~here] = self.ids[source[here]], rare_ids[source[~here]]
        return ids, np.diff(totals[np.searchsorted(starts, edges)])


def _least_count(units: DataFrame, most: int) -> int:
    """The count from which on there are at most ``most`` units, as a power of two."""
    power = F.floor(F.log2("count")).cast("int").alias("power")
    sizes = {r.power: r["count"] for r in units.groupBy(power).count().collect()}
    total, least = 0, max(sizes, default=0) + 1
    while least > 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return 2**least


def encode(
    docs: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    dictionary_units: int = DICTIONARY_UNITS,
) -> DataFrame:
    """One row per document row: doc_id, text and its piece ``ids``.

    Null and empty texts have no ids. The ``dictionary_units`` most frequent
    units go to the tasks as a dictionary of that size at most; rarer ones are
    encoded where they stand, so no text moves, whatever the size of the corpus.
    Repeated rows stay; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    folder = work_folder(spark, "units")
    units = texts.select(F.explode(F.split(_prepared(F.col("text")), UNIT_EDGES, -1)).alias("unit"))
    units.filter("unit != ''").groupBy("unit").count().write.parquet(f"{folder}/in-texts")
    units = spark.read.schema("unit string, count long").parquet(f"{folder}/in-texts")
    encode_units(units.filter(F.col("count") >= _least_count(units, dictionary_units)), model).write.parquet(f"{folder}/frequent")
    frequent = spark.read.schema("unit string, ids array<int>").parquet(f"{folder}/frequent")
    # Sent once to each executor, where the function below would carry a copy each.
    sent = spark.sparkContext.broadcast(UnitDictionary.parts(frequent, np.uint16 if model.size <= 1 << 16 else np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lattice = UnitDictionary(*sent.value), Lattice(model)
        for batch in batches:
            edges = np.cumsum(np.append(0, pc.fill_null(pc.binary_length(batch.column("text")), 0)))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(edges, edges[at] + BYTES, "right")) - 1)
                part = batch.slice(at, end - at)
                ids = _as_lists(*known.encode(part.column("text").to_pylist(), lattice))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], ["doc_id", "text", "ids"])
                at = end

    return texts.mapInArrow(run, f"doc_id {id_type}, text string, ids array<int>")


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of piece ids: spaces for space signs, without the one that encoding put in front."""
    spelled = [""] * model.size
    for piece, i, _ in model.pieces:
        spelled[i] = piece.replace(SPACE, " ").encode().hex()
    for byte, i in enumerate(model.bytes):
        spelled[i] = f"{byte:02x}"
    # One constant that Spark splits once, where an array of as many literals would swell the plan.
    table = F.split(F.lit(",".join(spelled)), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), "")), "UTF-8")
    # Named once: plans, which the session keeps for a while, spell the table out wherever it stands.
    return F.regexp_replace(text, "^ ", "")
