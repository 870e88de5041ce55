"""The Merkle manifest against a plain version of the same tree. All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from playlake.llm import manifest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top digest and, per node, the siblings before and after it on each level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for i, run in enumerate(runs):
            for j in range(len(run)):
                for leaf in below[8 * i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [_digest(*run) for run in runs]
    return nodes[0], paths


def _docs(spark):
    rows = [(i, "en", f"text {i}") for i in range(150)]
    rows += [(i, "de", "Größe") for i in range(9)] + [(1, "fr", None), (None, None, ""), (None, None, ""), (5, None, "x")]
    return spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, lang string, text string, digest string, path int")


@pytest.mark.parametrize("digits", [1, 4])
def test_proofs_match_a_plain_tree(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FANOUT**digits)
    docs = _docs(spark).withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    groups = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, n or ""))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf))
        trees[name] = _tree([r.leaf for r in groups[name]])
    root, above = _tree([trees[n][0] for n in names])
    want = [
        (row.leaf, trees[name][0], root, tuple(path + upper))
        for name, upper in zip(names, above, strict=True)
        for row, path in zip(groups[name], trees[name][1], strict=True)
    ]
    proofs = manifest.prove(docs, group="lang", order="doc_id", digest="leaf")
    got = proofs.withColumn("folded", manifest.fold(F.col("item.leaf"), F.col("path"))).collect()
    assert sorted(want) == sorted((r.item.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got)
    assert {r.folded for r in got} == {root}


def test_digest_writes_lengths_and_nulls(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert row.select(manifest.row_digest(*map(F.col, row.columns))).first()[0] == _digest("2:12-2:é")


def test_single_rows_and_empty_tables(spark):
    docs = _docs(spark).withColumn("leaf", manifest.row_digest(F.col("text")))
    assert manifest.prove(docs.limit(0), "lang", "doc_id", "leaf").count() == 0
    alone = manifest.prove(docs.filter("lang = 'fr'"), "lang", "doc_id", "leaf").first()
    assert alone.item.leaf == alone.subroot == alone.root
    assert alone.path == []
