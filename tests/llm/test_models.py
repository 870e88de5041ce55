"""Piece encoding against the model's own library, and the learned operators on held-out made-up texts."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from playlake.llm import language, pieces, site_quality, toxicity


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("dictionary_units", [1000, 0])
def test_pieces_equal_the_library_and_decode(spark, piece_file, dictionary_units):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=piece_file)
    model = pieces.load_model(piece_file)
    texts = [None, "", " ", "\n", "  Two  spaces\n\nand lines ", "é😀\x00\t中文", "ab1" * 200, "the cat.The hat!"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts * 2)], "doc_id long, text string, ids int")
    encoded = pieces.encode(docs, model, dictionary_units=dictionary_units)
    rows = encoded.withColumn("back", pieces.decode(F.col("ids"), model)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id % len(texts)] or ""
        assert list(row.ids) == own.encode(text)
        assert row.back == text


def test_plans_name_the_piece_table_once(spark, piece_file):
    model = pieces.load_model(piece_file)
    back = spark.createDataFrame([([],), (None,)], "ids array<int>").select(pieces.decode(F.col("ids"), model).alias("back"))
    longest = max((piece for piece, _, _ in model.pieces), key=len).replace(pieces.SPACE, " ").encode().hex()
    assert back._jdf.queryExecution().executedPlan().toString().count(longest) == 1
    assert [r.back for r in back.collect()] == ["", None]


def test_rare_units_are_encoded_without_moving_texts(spark, piece_file):
    docs = spark.createDataFrame([(1, "a rare wordling"), (2, "a")], "doc_id long, text string")
    encoded = pieces.encode(docs, pieces.load_model(piece_file), dictionary_units=1)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert encoded.count() == 2


def test_probability_models_take_the_likeliest_path(spark):
    table = [("▁", 1, -4.0), ("a", 2, -3.0), ("b", 3, -3.5), ("ab", 4, -5.0), ("ba", 5, -4.5), ("▁a", 6, -5.5), ("aba", 7, -9.0)]
    model = pieces.PieceModel(table, [], 0, False, 8)
    scores = {p: s for p, _, s in table}
    ids = {p: i for p, i, _ in table}
    units = [" " + "".join(x) for n in range(1, 6) for x in itertools.product("ab", repeat=n)]

    def best(text):
        if not text:
            return 0.0, []
        options = [(scores[text[:n]], text[:n], best(text[n:])) for n in (1, 2, 3) if text[:n] in scores]
        return max((s + rest, [ids[p], *path]) for s, p, (rest, path) in options)

    def total(path):
        return sum(s for _, i, s in table for p in path if p == i)

    for row in pieces.encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), model).collect():
        assert total(row.ids) == pytest.approx(best(row.unit.replace(" ", "▁"))[0])


def _sentence(rng, words, size=40):
    return " ".join(rng.choices(words, k=size))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    words = {"en": "the and of with this from house water".split(), "de": "der und mit für über nicht haus wasser".split()}
    docs = [(i, _sentence(rng, words[x]), x) for i, x in enumerate(["en", "de"] * 30)]
    model = language.train(spark.createDataFrame([*docs, (97, None, "en"), (98, "text", None)], "doc_id long, text string, lang string"))
    new = [(1, _sentence(rng, words["en"])), (2, _sentence(rng, words["de"]).upper()), (3, None), (4, ""), (5, "12 !?"), (6, "the " * 400_000)]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.predict(spark.createDataFrame(new[:1], "doc_id long, text string"), empty).first().lang_pred == "und"


def test_disguised_insults_are_scored_like_plain_ones(spark):
    rng = random.Random(4)
    plain = "the house water river stone small green walk open light".split()
    docs = [(i, _sentence(rng, plain) + (" you stupid idiot" if i % 2 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert toxicity.restore("1d10t", model.costs) == "idiot"
    new = [(1, "you 1d10t stone"), (2, "so s t u p i d water"), (3, "small stuuuupid river"), (4, "green light"), (5, None), (6, "")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert min(scores[1], scores[2], scores[3]) > 0.5 > max(scores[4], scores[5], scores[6])


def test_sparse_sites_lean_on_the_global_record(spark):
    rng = random.Random(8)
    plain = "the house water river stone small green walk open light".split()

    def text(good):
        return _sentence(rng, plain) if good else "#### " * 40

    rows = [(i, text(i % 10), "good", "a") for i in range(300)] + [(1000 + i, text(i % 10 == 0), "bad", "b") for i in range(300)]
    rows += [(5000, text(True), "new", None), (5001, None, None, None), (5002, " ", "good", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int("#" not in r[1])) for r in rows[:600:2]], "doc_id long, quality int")
    model = site_quality.fit(docs, labels)
    got = {r.doc_id: r for r in site_quality.score(docs, model).select("document.doc_id", "site_prior", "score", "kept").collect()}
    assert got[1000].site_prior < got[5000].site_prior < 1 and got[1000].site_prior < 0.3 < 0.7 < got[1].site_prior
    assert got[5000].kept and not got[5001].kept and not got[5002].kept and not got[10].kept and got[11].kept
    # A site's only document does not vouch for itself: good or bad, its prior is the mean of all.
    alone = spark.createDataFrame([(6000, text(True), "x", "a"), (6001, text(False), "y", "a")], docs.schema)
    docs = docs.unionByName(alone)
    model = site_quality.fit(docs, labels)
    rows.extend(alone.collect())
    priors = {r.doc_id: r.site_prior for r in site_quality.score(docs, model).select("document.doc_id", "site_prior").collect()}
    assert priors[6000] == pytest.approx(model.overall) and priors[6001] == pytest.approx(model.overall)
    flat = site_quality.fit(docs, labels.limit(0))
    assert site_quality.score(docs, flat).count() == len(rows)
