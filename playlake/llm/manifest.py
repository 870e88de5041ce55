"""A Merkle manifest: one digest that stands for a whole dataset, and a proof for every row.

Rows are ordered within their group, and their ranks written in octal are
their places in a tree of eight children a node. Blocks of 4,096 neighbouring
rows are rolled up by grouping one digit of the rank away after the other, so
each block becomes one nested struct; the blocks' digests are the leaves of
the next tree above. The proofs are read off the nested structs on the way
back down, by unfolding one digit after the other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlake.llm.saving import saver

FANOUT = 8
#: Digits of the rank that are rolled up inside one block, and the leaves that such a block holds.
DIGITS = 4
BLOCK = FANOUT**DIGITS
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values, each written as its UTF-8 length, a colon and itself, or ``-`` for null."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root digest that a row's digest gives together with the siblings on its path."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_text(path: Column) -> Column:
    """All siblings on a path from the row up to the root, written one after the other."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _placed(nodes: DataFrame, order: list[str], save: Callable) -> DataFrame:
    """The nodes with their ``place`` in their group, from 0 on, and the group's ``total``.

    A range partitioning sorts all nodes at once, so a group of any size is
    ranked by many tasks; only the first place of each group in each
    partition is gathered.
    """
    columns = nodes.columns
    keys = ["group", *order, "row"]
    ranged = nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id())
    ranged = save(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    runs = ranged.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("group")
    before = F.sum("size").over(group.orderBy("part")) - F.col("size")
    runs = runs.select("group", "part", "first", before.alias("before"), F.sum("size").over(group).alias("total"))
    place = F.col("at") - F.col("first") + F.col("before")
    return ranged.join(runs, ["group", "part"]).select(*columns, place.alias("place"), "total")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Each block of neighbouring nodes as one nested struct: (group, total, block, node).

    A node holds its digest, its item (leaves only) and its children. A digit
    beyond those that the group's ranks have leaves its only child as it is.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    place = F.col("place")
    rows = nodes.select(
        "group",
        "total",
        F.floor(place / BLOCK).cast("long").alias("block"),
        *[(F.shiftright(place, 3 * i) % FANOUT).cast("int").alias(d) for i, d in enumerate(digits)],
        F.struct("digest", "item").alias("node"),
    ).repartition("group", "block")
    for level, digit in enumerate(digits):
        child = F.struct(F.col(digit).alias("digit"), F.col("node"))
        rows = rows.groupBy("group", "total", "block", *digits[level + 1 :]).agg(
            F.sort_array(F.collect_list(child)).alias("children")
        )
        digests = F.transform("children", lambda c: c["node"]["digest"])
        above = F.when(F.col("total") > FANOUT**level, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        node = F.struct(above.alias("digest"), F.transform("children", lambda c: c["node"]).alias("children"))
        rows = rows.select("group", "total", "block", *digits[level + 1 :], node.alias("node"))
    return rows


def _climb(nodes: DataFrame, save: Callable) -> list[DataFrame]:
    """The blocks of every storey of the tree, from the leaves up to one block a group."""
    storeys = []
    while True:
        blocks = save(_blocks(nodes), "blocks")
        storeys.append(blocks)
        if blocks.filter(F.col("total") > BLOCK).isEmpty():
            return storeys
        nodes = blocks.filter(F.col("total") > BLOCK).select(
            "group",
            F.col("block").alias("place"),
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("node.digest").alias("digest"),
            F.lit(None).cast("int").alias("item"),
        )


def _tops(storeys: list[DataFrame]) -> DataFrame:
    """The top digest of every group."""
    tops = [b.filter(F.col("total") <= BLOCK).select("group", F.col("node.digest").alias("digest")) for b in storeys]
    return reduce(DataFrame.unionByName, tops)


def _unfold(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves of the blocks with their paths, given those of the blocks themselves in ``above``."""

    def with_siblings(node: Column, i: Column) -> Column:
        digests = F.transform("node.children", lambda c: c["digest"])
        sides = F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("after"),
        )
        return F.struct(node.alias("node"), F.array(sides).alias("level"))

    rows = blocks.join(above, ["group", "block"]).withColumn("at", F.col("block"))
    for level in reversed(range(DIGITS)):
        children = F.posexplode(F.transform("node.children", with_siblings)).alias("digit", "child")
        rows = rows.select("group", "total", "at", "top", "path", children)
        path = F.when(F.col("total") > FANOUT**level, F.concat("child.level", "path")).otherwise(F.col("path"))
        rows = rows.select(
            "group",
            "total",
            (F.col("at") * FANOUT + F.col("digit")).alias("at"),
            "top",
            path.alias("path"),
            F.col("child.node").alias("node"),
        )
    return rows.select("group", F.col("at").alias("block"), "top", "path", "node.item", "node.digest")


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """All leaves with the top digest of their group and their paths; ``above`` has both for each group."""
    leaves = None
    for blocks in reversed(storeys):
        known = above.join(blocks.filter(F.col("total") <= BLOCK).select("group", "block"), "group")
        known = known.select("group", "block", "top", "path")
        if leaves is not None:
            known = known.unionByName(leaves.select("group", "block", "top", "path"))
        leaves = _unfold(blocks, known)
    return leaves


def prove(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Every row of ``rows`` as ``item``, with its ``subroot``, the ``root`` and its ``path``.

    Within a group rows ascend by ``order``, nulls first. While a group has
    several nodes, every eight neighbouring ones (the last run may be shorter)
    become the digest of their digests written one after the other; what
    remains is its subroot. The subroots, ordered by group with null first,
    give the root in the same way. ``path`` holds, from the row up to the root,
    the digests before and after its own on each level.

    Rows with equal ``order`` are ordered by their digests, so copies only
    swap equal places, and every row of a table of copies keeps a proof of its
    own. Missing groups are a group. An empty table gives no rows.
    """
    save = saver(rows.sparkSession, "manifest")
    # A mark before each name keeps the null group apart from all others and ahead of them.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        named.alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("item")
    )
    # Digests are made once here; the range partitioning reads its input twice.
    leaves = save(leaves, "leaves")
    storeys = _climb(_placed(leaves, ["order", "digest"], save), save)

    tops = _tops(storeys).select(F.lit("").alias("group"), F.col("group").alias("item"), "digest")
    upper = _climb(_placed(tops, ["item"], save), save)
    start = _tops(upper).select("group", F.col("digest").alias("top"), F.array().cast(_PATH).alias("path"))
    subroots = _descend(upper, start).select(
        F.col("item").alias("group"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path"
    )
    return _descend(storeys, subroots).select("item", "top.subroot", "top.root", "path")
