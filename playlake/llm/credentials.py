"""Credentials in texts, with the parts of multi-part credentials linked by position.

Clear findings (assigned secrets, access keys, long hex strings) always
count. Weak candidates (account names, bare key-like strings, endpoints)
say little alone, so an interval join within a scope of the text keeps them
only where their complementary parts stand near: an account name needs a
secret, a bare key needs an identifier, an endpoint needs both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Part:
    """A kind of span: its pattern, the role it plays, and whether it counts alone.

    ``hint`` is a cheaper test that every text with a match passes;
    ``value`` and ``least`` drop matches whose group ``value`` is shorter.
    """

    kind: str
    role: str
    clear: bool
    pattern: str
    hint: str
    value: int = 0
    least: int = 1


PARTS = [
    Part(
        "assign",
        "secret",
        True,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i)(?:passw|secret|token|api_?key)""",
        value=2,
        least=6,
    ),
    Part("access", "identifier", True, r"AKIA[A-Z0-9]{16,}", r"AKIA"),
    Part("hex", "secret", True, r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
    Part(
        "account",
        "identifier",
        False,
        r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
        r"""(?i)(?:user|login|client_?id|account)""",
    ),
    Part(
        "bare",
        "secret",
        False,
        r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        r"[A-Za-z0-9+/]{40}",
    ),
    Part("endpoint", "endpoint", False, r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", r"://"),
]

#: Roles that must stand in scope for a weak candidate of each role to count.
NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _matches(text: Column, rank: int, part: Part) -> Column:
    """Each match of ``part`` in order: the code points since the last one, its length, and whether it is long enough."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    between = F.split(text, part.pattern, -1)
    return F.when(
        text.rlike(part.hint),
        F.transform(
            F.arrays_zip(between.alias("gap"), found.alias("match")),
            lambda x, i: F.struct(
                F.lit(rank).alias("rank"),
                i.alias("nth"),
                F.length(x["gap"]).cast("long").alias("gap"),
                F.length(x["match"]).cast("long").alias("size"),
                (F.length(F.regexp_extract(x["match"], part.pattern, part.value)) >= part.least).alias("long_enough"),
            ),
        ),
    )


def _spans(texts: DataFrame) -> DataFrame:
    """All candidate spans of the distinct texts: text_key, rank, start, finish."""
    lists = [_matches(F.col("text"), rank, part) for rank, part in enumerate(PARTS)]
    matches = (
        texts.select("text_key", F.flatten(F.filter(F.array(*lists), lambda x: x.isNotNull())).alias("matches"))
        .filter(F.size("matches") > 0)
        .dropDuplicates(["text_key"])
        .select("text_key", F.inline("matches"))
        .filter("size is not null")
    )
    before = Window.partitionBy("text_key", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    finish = F.sum(F.col("gap") + F.col("size")).over(before)
    return (
        matches.withColumn("finish", finish)
        .filter("long_enough")
        .select("text_key", "rank", (F.col("finish") - F.col("size")).alias("start"), "finish")
    )


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """The weak candidates whose complementary parts begin within ``scope`` code points of them."""
    role = F.element_at(F.array(*[F.lit(p.role) for p in PARTS]), F.col("rank") + 1)
    parts = spans.select("text_key", role.alias("part_role"), F.col("start").alias("part_start")).withColumn(
        "block", F.floor(F.col("part_start") / scope)
    )
    needs = F.create_map(*[x for k, v in NEEDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    weak = (
        spans.filter(~F.col("clear"))
        .select("text_key", "rank", "start", "finish", needs[role].alias("needs"))
        .withColumn("near", F.floor(F.col("start") / scope))
        .withColumn("block", F.explode(F.array(F.col("near") - 1, F.col("near"), F.col("near") + 1)))
    )
    return (
        weak.join(parts, ["text_key", "block"])
        .filter(F.abs(F.col("part_start") - F.col("start")) <= scope)
        .filter(F.array_contains("needs", F.col("part_role")))
        .groupBy("text_key", "rank", "start", "finish", F.size("needs").alias("needed"))
        .agg(F.count_distinct("part_role").alias("present"))
        .filter("present = needed")
        .select("text_key", "rank", "start", "finish")
    )


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 400) -> DataFrame:
    """One row per document row: its id and ``found``, an array of spans in text order.

    A span has ``start`` and ``finish`` (code points, end exclusive), ``rank``
    (the kind's place in ``PARTS``), ``kind`` and ``clear``. Weak candidates
    that begin inside a clear finding are part of it and not reported. Null
    and empty texts have no spans; repeated rows and repeated ids each keep
    their row. Spans depend on the text alone, so copies are searched for
    links once. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.sha2("text", 256))
    found = _found(texts, scope)
    none = F.expr("array()").cast(found.schema["found"].dataType)
    return (
        texts.select("doc_id", "text_key")
        .join(found, "text_key", "left")
        .select("doc_id", F.coalesce("found", none).alias("found"))
    )


def redact(docs: DataFrame, text_col: str = "text", scope: int = 400, mark: str = "[secret]") -> DataFrame:
    """All document rows and columns, with each credential in the text replaced by ``mark``.

    Overlapping spans are replaced together. Texts without credentials and
    null texts stay as they are.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text")).withColumn(
        "text_key", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    found = _found(rows.select("text_key", F.coalesce("text", F.lit("")).alias("text")), scope)
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring("text", (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["done"], between, F.lit(mark)))
            .otherwise(state["done"])
            .alias("done"),
            F.greatest(state["at"], span["finish"]).alias("at"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring("text", (state["at"] + 1).cast("int"), F.length("text")))

    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(F.aggregate("found", start, replace, finish))
    columns = [text.alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns]
    return rows.join(found, "text_key", "left").select(*columns)


def _found(texts: DataFrame, scope: int) -> DataFrame:
    """The spans of every distinct text that has any: ``text_key`` and ``found``."""
    clear = F.element_at(F.array(*[F.lit(p.clear) for p in PARTS]), F.col("rank") + 1)
    earlier = Window.partitionBy("text_key").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("clear"), F.col("finish"))).over(earlier) > F.col("start"), F.lit(False))
    spans = (
        _spans(texts)
        .withColumn("clear", clear)
        .withColumn("covered", covered)
        .filter(F.col("clear") | ~F.col("covered"))
        .drop("covered")
    )
    kind = F.element_at(F.array(*[F.lit(p.kind) for p in PARTS]), F.col("rank") + 1)
    return (
        spans.filter("clear")
        .select("text_key", "rank", "start", "finish")
        .unionByName(_linked(spans, scope))
        .withColumn("span", F.struct("start", "rank", "finish", kind.alias("kind"), clear.alias("clear")))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list("span")).alias("found"))
    )


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["finish"])), ",")
