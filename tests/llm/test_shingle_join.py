"""Documents linked by their shingles, against all pairs of sets."""

import random

import numpy as np
import pytest

from workclock.llm.shingle_join import _Sets, dense_sketch, link_similar_texts, lookup_keys, shingle_hashes

from test_near_duplicates import groups


def plain_set(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def test_similar_sets_share_a_key_and_have_near_sketches():
    rng = np.random.default_rng(5)
    for n in [*range(1, 60), *rng.integers(60, 3000, 300)]:
        common = rng.integers(0, 2**64, n, np.uint64)
        # The most differing shingles that are allowed, all in one set or some in each.
        spare = int(n / 0.85) - n
        left = rng.integers(0, spare + 1)
        a = np.unique(np.concatenate([common, rng.integers(0, 2**64, left, np.uint64)]))
        b = np.unique(np.concatenate([common, rng.integers(0, 2**64, spare - left, np.uint64)]))
        assert spare == 0 or np.isin(lookup_keys(a), lookup_keys(b)).any()
        assert len(_Sets(np.array([len(a), len(b)]), [dense_sketch(a), dense_sketch(b)], 85).near(0, np.array([1]))) == 1


def test_hashes_are_those_of_distinct_shingles():
    for text in ["a", "a b c", "A b c d", "a a a a a a", "a b c d e a b c d e", "É b  c\td\ne", " ".join(map(str, range(50_000)))]:
        assert len(shingle_hashes(text)) == len(plain_set(text))
    assert (shingle_hashes("A b É d e") == shingle_hashes("a B É  d E")).all()
    assert len({int(shingle_hashes(t)[0]) for t in ("a", "a b", "b a", "a b c", "a b c d", "b a c d", "a a b b", "b b a a")}) == 8
    assert len(shingle_hashes(None)) == len(shingle_hashes(" \n")) == 0


@pytest.mark.parametrize("block", [5_000, 7])
def test_links_equal_all_pairs(spark, block):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = ["", None, "one", "one", "One", "two words", "a b c d e f g h i", "a b c d e f g h i j", "b c d e f g h i j k"]
    texts += [" ".join(word() for _ in range(rng.randrange(1, 300))) for _ in range(60)]
    for length in (40, 90, 400):
        at = [word() for _ in range(length)]
        shared = [word() for _ in range(length // 3)]
        for _ in range(50):  # a drifting chain, texts around its start, and others that share a passage with it
            at[rng.randrange(length)] = word()
            near = list(at)
            for _ in range(rng.randrange(4)):
                near.insert(rng.randrange(length), word())
            texts += [" ".join(at), " ".join(near), " ".join(shared + [word() for _ in range(length // 2)])]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows = [(3 * n + 1, text) for n, (_, text) in enumerate(rows)]
    sets = {i: plain_set(t) for i, t in rows}
    want = groups(sets, [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])])
    found = link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(found) == len(rows) and len(set(want.values())) < len(rows) - 100


def test_nulls_and_repeated_ids(documents):
    a, b = (" ".join(f"{c}{i}" for i in range(90)) for c in "ab")
    rows = [(5, a), (5, a), (3, a + " more"), (None, a), (7, b), (3, b), (9, b.upper()), (4, None), (2, "")]
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in link_similar_texts(
        documents(rows).selectExpr("*", "1 as node", "2 as size")).collect()), key=str)
    assert found == sorted([(5, 87, 3), (5, 87, 3), (3, 88, 3), (0, 87, None), (7, 87, 3), (3, 87, 3), (9, 87, 3), (4, 0, 4), (2, 0, 2)], key=str)
    assert link_similar_texts(documents([])).count() == 0
