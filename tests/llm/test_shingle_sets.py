"""The set join against all pairs. All texts are made up."""

import random
import re

import numpy as np

from playlake.llm import shingle_sets


def _words(rng, count, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def _texts(rng):
    texts = [None, "", " \t", "one", "One", "one two three", "one two", "ÉÉ éé a b c", "éé éé a b c", "a b c d", "a b c d d"]
    for size in (8, 40, 55, 150, 400):
        base = _words(rng, size)
        for edits in (0, 0, 1, 1, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"edited{rng.random()}"
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.4 else base
        # Grows by a few words at a time, through the edges of the size bands.
        texts += [" ".join(base + _words(rng, n)) for n in range(3, size // 3, 5)]
    passage = _words(rng, 60)
    texts += [" ".join(passage + _words(rng, rng.randint(3, 15))) for _ in range(40)]
    return texts + ["same words again " * 50, "same words again " * 60, texts[20].upper()]


def test_components_match_all_pairs(spark):
    texts = _texts(random.Random(8))
    sets = [_set(t) for t in texts]
    top = list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_sets.find_components(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert shingle_sets.find_components(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (5, "a b c d e"), (5, "f g h i"), (None, "k l m n"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(shingle_sets.find_components(docs).collect(), key=str)
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(
        map(str, [(None, 2, 5), (None, 2, 5), (5, 2, 5), (5, 1, 5), (None, 1, None), (None, 0, None)])
    )


def test_bitmaps_bound_what_sets_share():
    rng = np.random.default_rng(6)
    for size in (1, 9, 60, 700):
        pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        for _ in range(30):
            a, b = (np.unique(rng.choice(pool, rng.integers(1, 2 * size + 1))) for _ in range(2))
            bound = shingle_sets.most_shared(len(a), shingle_sets.bitmap(a), len(b), shingle_sets.bitmap(b))
            assert len(np.intersect1d(a, b)) <= bound <= min(len(a), len(b))
