"""Document quality rules: a table of thresholds compiled into one projection.

The measures (lengths, symbols, stop words, repeated lines and phrases) and
the rules over their ratios are built-in expressions, so a document is
judged where it is read, without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et la le les pour que qui sur un une "
    "al asi con del el las lo los no para por se su una y"
).split()

# measure, lowest and highest ratio of a good document (None: no bound).
RULES = [
    ("chars_per_word", 2.0, 14.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
    ("repeated_word_share", None, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside the lambdas of ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once."""
    windows = F.when(
        F.size(words) >= 4,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    )

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def places(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(ordered, places), covered)
        ).otherwise(0)

    return F.coalesce(_let(windows, count), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    Words are runs without space, tab, line feed, vertical tab, form feed or
    carriage return; lines end at line feeds and count when they hold a word.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.translate(text, SPACES, "")
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    of_words = _let(words, counts)
    of_lines = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    of_chars = F.struct(
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), of_chars.alias("chars"))


def _ratios(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["words"]["n_words"], F.lit(1)), F.greatest(m["lines"]["n_lines"], F.lit(1))
    return {
        "chars_per_word": m["chars"]["word_chars"] / words,
        "symbols_per_word": m["chars"]["n_symbols"] / words,
        "stop_word_share": m["words"]["n_stop_words"] / words,
        "repeated_line_share": m["lines"]["n_dup_lines"] / lines,
        "repeated_word_share": m["words"]["n_repeat_words"] / words,
    }


def compile_rules(rules: list[tuple[str, float | None, float | None]], ratios: dict[str, Column]) -> Column:
    """The rule table as one boolean expression: every ratio lies within its bounds."""
    tests = [F.lit(True)]
    for name, low, high in rules:
        if low is not None:
            tests.append(ratios[name] >= low)
        if high is not None:
            tests.append(ratios[name] <= high)
    return reduce(lambda a, b: a & b, tests)


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list = RULES) -> DataFrame:
    """One row per document row: id, counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    their words in repeated three-word windows; the other documents are kept
    when every rule of the table holds. Null and empty texts have zero counts
    and fail. Other columns of ``docs`` are not read.
    """
    m = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m"))
    n_words, repeated = F.col("m.words.n_words"), F.col("m.words.n_repeat_words")
    failed = (n_words < 50) | (100 * repeated > 50 * n_words)
    return m.select(
        "doc_id",
        n_words.alias("n_words"),
        F.col("m.chars.word_chars").alias("word_chars"),
        F.col("m.chars.n_symbols").alias("n_symbols"),
        F.col("m.lines.n_dup_lines").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & compile_rules(rules, _ratios(F.col("m")))).alias("kept"),
        F.col("m.words.n_stop_words").alias("n_stop_words"),
        F.col("m.lines.n_lines").alias("n_lines"),
    )
