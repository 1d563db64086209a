"""Mixing against targets dealt round by round, as their definition has it."""

import random

import pytest
from pyspark.sql import functions as F

from workclock.llm.mixing import KEY_RANGES, key_range, mix, text_quality


def dealt(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, free = share * sum(sizes.values()), {}, set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_sources_reach_their_targets(documents):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 400]), rng.choice(["a", "b", "b", "b", "b", "c", "d", "É", None])) for i in range(500)]
    table = documents(rows)
    found = mix(table).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = dealt(sizes)
    for source in sizes:
        mine = [r for r in found if r.source == source]
        assert mine[0].source_size == sizes[source]
        assert mine[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 1
        # Whole epochs first: every document is taken as often, but for one epoch more or a part of it.
        epochs = int(targets[source] // sizes[source])
        assert all(epochs * r.size <= r.taken <= (epochs + 1) * r.size for r in mine)
    assert sorted(map(tuple, mix(table).collect()), key=str) == sorted(map(tuple, found), key=str)


def test_better_documents_come_first(documents):
    rows = [(i, "good words " * 20 if i % 2 else "b$d w$rds " * 20, "a") for i in range(2000)] + [(9999, "x " * 90_000, "b")]
    taken = {r.doc_id: r.taken for r in mix(documents(rows), share=0.2).collect()}
    good, bad = (sum(t for i, t in taken.items() if i < 2000 and i % 2 == odd) for odd in (1, 0))
    assert good > 2 * bad > 0


def test_texts_of_symbols_have_the_least_weight(documents):
    rows = documents([(1, "plain"), (2, "a$"), (3, "a$$$"), (4, "$#@")]).orderBy("doc_id")
    assert [r[0] for r in rows.select(text_quality(F.col("text"))).collect()] == [1, 0.1, 0.1, 0.1]


@pytest.mark.parametrize("weight", [0.1, 0.15, 0.39, 1.0])
def test_ranges_of_keys_are_even_for_any_weight(spark, weight):
    n = 400_000
    keys = spark.range(n).select((-F.log((F.col("id") + 0.5) / n) / weight).alias("key"))
    ranges = keys.groupBy(key_range(F.col("key")).alias("range")).agg(F.count("*").alias("n"), F.min("key").alias("a"), F.max("key").alias("b"))
    rows = ranges.orderBy("range").collect()
    assert max(r.n for r in rows) <= 8 * n / KEY_RANGES + 2
    assert all(x.b <= y.a for x, y in zip(rows, rows[1:]))


def test_odd_tables(documents):
    assert mix(documents([])).count() == 0
    assert [r.taken for r in mix(documents([(1, None), (2, ""), (None, " ")])).collect()] == [0, 0, 0]
    rows = documents([(1, "a b c"), (1, "a b c"), (None, "d")]).selectExpr("*", "1 as size", "2 as taken", "3 as range", "4 as key")
    assert sum(r.taken for r in mix(rows).collect()) in (10, 11)
