"""The language model: a proper distribution that beats plain counts on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from workclock.llm.language_model import DISCOUNTS, STRENGTHS, fit, packed, score, seat, summed, tokens, unpacked
from workclock.llm.texts import lower_words


def corpus(n, seed):
    """Texts in two made-up languages that share no word; the common word of each tells them apart."""
    rng = random.Random(seed)
    word = lambda lang: f"{lang}{int(rng.paretovariate(0.7))}"
    return [(i, " ".join(word("a" if i % 2 else "b") for _ in range(rng.randrange(5, 60)))) for i in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark.createDataFrame(corpus(400, 1), "doc_id long, text string"))


def test_probabilities_of_each_context_sum_to_one(model):
    words, held = {r.h: r for r in model.words.collect()}, Counter()
    for r in model.pairs.collect():
        held[r.c] += r.held
    assert sum(r.p for r in words.values()) + model.totals.parent(0.0) == pytest.approx(1)
    assert set(held) == set(words)
    assert all((held[h] + r.opens) / (STRENGTHS[0] + r.n) == pytest.approx(1) for h, r in words.items())


def test_any_word_before_another_tells_of_it(spark):
    # Each of 300 words, none of them common, has one that always follows it.
    rng = random.Random(3)
    text = lambda step: " ".join(f"w{i} v{(i + step) % 300}" for i in rng.sample(range(300), 40))
    learnt = fit(spark.createDataFrame([(i, text(0)) for i in range(200)], "doc_id long, text string"))
    rows = spark.createDataFrame([(0, text(0)), (1, text(1))], "doc_id long, text string")
    usual, odd = (r.score for r in score(rows, learnt).orderBy("doc_id").collect())
    assert usual > odd + 40


def test_held_out_texts_and_the_base_score(spark, model):
    rows = [*corpus(200, 2), (900, None), (901, ""), (901, ""), (None, "a1 A1"), (902, "new " * 30_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as h", "3 as score")
    found = score(table, model).collect()
    counts = Counter(w for _, t in corpus(400, 1) for w in [*t.split(), " "])
    n, v = sum(counts.values()), len(counts)
    texts = dict(rows)
    for r in found:
        words = [*(texts[r.doc_id] or "").lower().split(), " "]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    usual = [r for r in found if r.doc_id is not None and r.doc_id < 900]
    assert sum(r.score for r in usual) > 0.95 * sum(r.base_score for r in usual)
    # Looking words up in the tasks or joining them gives the same scores.
    joined = {(r.doc_id, r.n_known): r for r in score(table, model, common_words=20).collect()}
    for r in found:
        other = joined[r.doc_id, r.n_known]
        assert (other.base_score, other.score) == pytest.approx((r.base_score, r.score), rel=1e-5)


def test_rare_words_are_learnt_like_common_ones(spark, model):
    table = spark.createDataFrame(corpus(200, 2) + corpus(50, 1), "doc_id long, text string")
    texts = spark.createDataFrame(corpus(400, 1), "doc_id long, text string")
    all_common = {tuple(r)[:3]: r for r in score(table, model).collect()}
    for common_words in (0, 30):
        learnt = fit(texts, common_words=common_words)
        assert learnt.words.count() == model.words.count() and learnt.pairs.count() == model.pairs.count()
        for r in score(table, learnt).collect():
            other = all_common[tuple(r)[:3]]
            assert (r.base_score, r.score) == (pytest.approx(other.base_score), pytest.approx(other.score, rel=0.03))


def test_word_pairs_take_few_bytes():
    # As many pairs as words of a large corpus: written as two hashes and a count, each would take 17 bytes or more.
    rng = np.random.default_rng(1)
    c, h = (np.minimum(rng.zipf(1.3, 300_000), 1 << 20) for _ in range(2))
    (c, h), (n,) = summed([c, h], [np.ones(len(c), np.int64)])
    rows = pa.table({name: [packed(x)] for name, x in (("c", c), ("h", h), ("n", n))})
    assert all((unpacked(rows, name) == x).all() for name, x in (("c", c), ("h", h), ("n", n)))
    assert sum(len(rows[name][0].as_py()) for name in ("c", "h", "n")) < 5 * len(c)


def test_tokens_are_words_and_ends():
    texts = ["  A\x0bb\x1cc É ", None, "", " \t", "a a"]
    hashes, ids, begins = tokens(pa.array(texts))
    words = [w for t in texts for w in (*(w.decode() for w in lower_words(t)), "")]
    assert begins.tolist() == [0, 4, 5, 6, 7, 10] and len(words) == len(ids) == 10
    assert len(set(zip(words, hashes[ids].tolist()))) == len(set(words)) == len(hashes)


def test_seating_follows_the_expected_number_of_tables():
    rng, customers, opens = np.random.default_rng(1), 300, 5.0
    expected = 1.0
    for k in range(1, customers):
        expected += opens / (opens + k - DISCOUNTS[0] * expected)
    found = seat(np.full(4000, float(customers)), np.full(4000, opens), DISCOUNTS[0], rng)
    assert found.mean() == pytest.approx(expected, rel=0.05)
    assert seat(np.array([0.0, 1.0]), np.ones(2), 0.5, rng).tolist() == [0, 1]


def test_no_training_texts(spark, documents):
    empty = fit(documents([]))
    assert [r.n_known for r in score(documents([(1, "a b")]), empty).collect()] == [0]
    assert score(documents([]), empty).count() == 0
