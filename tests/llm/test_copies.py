"""Repeated strings, near-duplicates and test items in texts, against brute force. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from playlake.llm import decontaminate, near_duplicates, queries, repeats
from playlake.llm.words import word_hashes


def _words(rng, count):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(count)]


def test_windows_in_a_suffix_array_match_brute_force():
    rng = random.Random(3)
    for _ in range(40):
        blocks = [bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(5)]
        parts = [b"".join(rng.choices(blocks, k=rng.randint(0, 4))) for _ in range(7)]
        length = rng.choice([3, 17, 40])
        seen = Counter(p[i : i + length] for p in parts for i in range(len(p) - length + 1))
        for part, marks in zip(parts, repeats.repeated_windows(parts, length), strict=True):
            assert marks.tolist() == [seen[part[i : i + length]] > 1 for i in range(len(part) - length + 1)]


@pytest.mark.parametrize("large_group", [20_000, 0])
def test_repeats_match_brute_force(spark, monkeypatch, large_group):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large_group)
    rng = random.Random(5)
    passage = " ".join(_words(rng, 30))
    texts = [None, "", "short", passage, passage, "é" * 90, "aé" * 80]
    texts += [f"{' '.join(_words(rng, 20))} {passage[rng.randint(0, 20) :]} {' '.join(_words(rng, 20))}" for _ in range(12)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    length = 50
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = repeats.remove_repeats(docs, length=length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        d = data[row.doc_id]
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            gone[i : i + length] |= seen[d[i : i + length]] > 1
        assert bytes(row.kept) == bytes(np.frombuffer(d, np.uint8)[~gone])
        assert sum(s.finish - s.start for s in row.spans) == gone.sum()
    assert repeats.remove_repeats(docs.limit(0), length=length).count() == 0


def test_passages_shared_with_another_document_match_brute_force(spark, tmp_path):
    rng = random.Random(23)
    passages = [" ".join(_words(rng, n)) for n in (49, 50, 55, 70)]
    twice = " ".join(_words(rng, 60))
    copy = " ".join(rng.choices("ab", k=52))
    texts = [None, "", "short", "short", f"{twice} {twice}", copy, copy, " ".join(_words(rng, 300))]
    for i in range(16):
        inner = passages[i % 4].replace(" ", "\n " if i % 3 else " ")
        texts.append(f"{' '.join(_words(rng, rng.randint(0, 90)))} {inner} {' '.join(_words(rng, rng.randint(0, 90)))}")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    words = [(t or "").split() for t in texts]
    holders = Counter(x for w in words for x in {tuple(w[i : i + 50]) for i in range(len(w) - 49)})
    found = {r.doc_id: r for r in queries.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for doc_id, w in enumerate(words):
        shared = {j for i in range(len(w) - 49) if holders[tuple(w[i : i + 50])] > 1 for j in range(i, i + 50)}
        assert found[doc_id].n_shared_words == len(shared)
    # A passage of 55 short words has fewer bytes than a string that is removed.
    assert len(passages[2]) < repeats.LENGTH
    assert found[10].n_shared_words >= 55
    assert found[10].n_removed == 0


def _paired(a, b):
    """The length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_banded_alignment_matches_the_full_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (np.array(rng.choices(range(5), k=rng.randint(1, 40)), np.uint64) for _ in range(2))
        assert near_duplicates.aligned_words(a, b, 40) == _paired(a.tolist(), b.tolist())
    a = np.arange(50, dtype=np.uint64)
    assert near_duplicates.aligned_words(a, np.roll(a, 3), 3) == 47
    assert near_duplicates.aligned_words(a, np.roll(a, 3), 2) == 0


def test_copies_with_a_word_changed_in_every_twenty_are_found(spark):
    rng = random.Random(17)
    texts = []
    for _ in range(150):
        base = _words(rng, rng.choice([40, 100, 400]))
        copy = list(base)
        for at in range(rng.randrange(20), len(base), 20):
            copy[at] = "changed" + str(rng.random())
        texts += [" ".join(base), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert all(classes[i] in (i, i - i % 2) for i in classes)
    assert sum(classes[i] == i - 1 for i in range(1, 300, 2)) >= 0.9 * 150


def _near_copies(rng):
    texts = [None, "", "  ", "one two", "one  two", "one two three"]
    for size in (12, 60, 300):
        base = _words(rng, size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "edited" + str(rng.random())
            texts.append(" ".join(copy))
    shared = _words(rng, 60)
    return texts + [" ".join(_words(rng, 50) + shared) for _ in range(25)]


def test_classes_are_the_components_of_all_similar_pairs(spark):
    texts = _near_copies(random.Random(11))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in ((t or "").split() for t in texts)]
    parent = list(range(len(texts)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, x in enumerate(sets):
        for j in range(i):
            a, b = (texts[i] or "").split(), (texts[j] or "").split()
            near = x and sets[j] and len(x & sets[j]) >= 0.5 * len(x | sets[j])
            if a == b != [] or (near and _paired(a, b) >= 0.8 * (len(a) + len(b) - _paired(a, b))):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    rows = near_duplicates.find_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: top(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if top(i) == i]
    assert kept.columns == docs.columns


def test_missing_and_repeated_ids_keep_unrelated_texts(spark):
    rng = random.Random(13)
    texts = [" ".join(_words(rng, 30)) for _ in range(8)]
    ids = [None, None, None, 7, 7, 7, 1, None]
    rows = [(i, t, n) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    rows += [(9, texts[0], 8), (None, texts[1], 9), (8, f"{texts[3]} more", 10), (7, texts[4], 11)]
    rows += [(None, None, 12), (None, None, 13), (None, " ", 14), (7, "", 15), (7, "", 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(r.text for r in kept if (r.text or "").strip()) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == texts[0]} == {9}
    assert sorted(r.place for r in kept if not (r.text or "").strip()) == [12, 13, 14, 15, 16]
    classes = near_duplicates.find_classes(docs).filter("class is not null")
    assert classes.select("class").distinct().count() == len(texts)


def test_every_text_of_a_large_class_meets_other_classes(spark):
    many, other = [bytes([i]) for i in range(50)], [b"x", b"y"]
    rows = [(7, key, 20, 1, b"many") for key in many] + [(7, key, 20, 1, b"other") for key in other]
    rare = spark.createDataFrame(rows, "shingle long, text_key binary, n_shingles int, place int, class binary")
    pairs = {
        (bytes(r.a), bytes(r.b))
        for every in (False, True)
        for r in near_duplicates._pairs_by_rare_shingles(rare, every).collect()
    }
    assert pairs == {(a, b) for a in many for b in other}


def test_a_class_meets_another_through_a_text_that_shares_no_bucket_with_it(spark, monkeypatch):
    rng = random.Random(19)
    base = _words(rng, 100)
    linking = [*base[:10], *(f"linking{i}" for i in range(9)), *base[19:]]
    other = [*linking[:30], *(f"other{i}" for i in range(6)), *linking[36:]]
    texts = [" ".join(w) for w in (*([*base[:-1], f"copy{i}"] for i in range(5)), linking, other)]
    buckets = dict.fromkeys(texts[:5], [1, 2]) | {texts[5]: [2], texts[6]: [1]}
    placed = {word_hashes(t.encode()).tobytes(): np.array(b, np.uint64) for t, b in buckets.items()}
    monkeypatch.setattr(near_duplicates, "sketches", lambda words: placed[words.tobytes()])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.find_classes(docs).collect()} == {0}


def test_buckets_apart_have_one_row_for_each_class(spark):
    rows = [(1, b"many", i) for i in range(500)] + [(1, b"other", 0), (2, b"many", 1), (2, b"many", 2), (3, b"other", 0)]
    apart = near_duplicates._classes_apart(spark.createDataFrame(rows, "bucket long, class binary, text int"))
    assert sorted((r["bucket"], bytes(r["class"])) for r in apart.collect()) == [(1, b"many"), (1, b"other")]


def test_large_buckets_are_ranked_from_few_texts(spark):
    texts = spark.range(20_000).selectExpr(
        "cast(cast(id as string) as binary) text_key", "9 n_shingles", "if(id % 2 = 0, array(1L, id + 9), array(1L)) sketches"
    )
    members = near_duplicates._members(texts.repartition(8))
    assert [tuple(r) for r in members.groupBy("bucket", "size").count().collect()] == [(1, 20_000, 20_000)]
    leaders = near_duplicates._leaders(members)
    first = sorted(str(i).encode() for i in range(20_000))[:4]
    assert [bytes(r.text_key) for r in leaders.orderBy("rank").collect()] == first
    plan = leaders._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == plan.count(f"{near_duplicates.LEADERS}, Partial") == 1


def test_order_matters_for_similarity():
    a = np.arange(1, 101, dtype=np.uint64)
    assert near_duplicates.similarity(a, a) == 1
    assert near_duplicates.similarity(a, np.concatenate((a[50:], a[:50]))) < 0.6


def test_leaks_are_found_whatever_surrounds_them(spark):
    rng = random.Random(2)
    items = [(i, f"{' '.join(_words(rng, 15))}. {' '.join(_words(rng, 6))}.") for i in range(30)] + [(98, None), (99, "")]
    other = [" ".join(_words(rng, 400)) for _ in range(20)]
    docs = [(i, f"{t} {items[i][1].upper()} {t}") for i, t in enumerate(other)]
    docs += [(100 + i, t) for i, t in enumerate(other)] + [(200, None), (201, ""), (202, items[3][1][:40])]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(docs, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]
    clean = decontaminate.drop_leaking(docs, table)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [*range(100, 120), 200, 201, 202]
    assert decontaminate.find_leaks(docs, table.limit(0)).count() == 0
