"""Benchmark passages against a direct search for word windows."""

import random
import re

import pytest

from workclock.llm.decontamination import benchmark_contamination, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        for i in range(max(1, len(p) - window + 1) if p else 0):
            piece = p[i:i + window]
            for at in range(len(w) - len(piece) + 1):
                if w[at:at + len(piece)] == piece:
                    hit |= set(range(at, at + len(piece)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("item_chars", [10**7, 40])
def test_hits_equal_a_direct_search(spark, documents, item_chars):
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choice(["A", "b", "É", "c-d", "1", "x.", "\n"]) for _ in range(n))
    items = [(i, some(rng.randrange(2, 9))) for i in range(12)] + [(90, None), (91, "..."), (92, "b"), (5, "zz yy"), (None, "b c"), (None, "no id")]
    rows = [(i, some(rng.randrange(80))) for i in range(40)] + [(100, None), (101, ""), (102, "?!"), (103, "Zz, YY!"), (104, "only no-id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents(rows), benchmark, 4, item_chars=item_chars).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted({str(h.item_id) for h in r.hits})) for r in found} == {
        i: expected(t, items, 4) for i, t in rows}


def test_offsets_lead_to_the_text_as_it_was(spark, documents):
    benchmark = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    hit = find_benchmark_passages(documents([(1, "Ü ONE -- Two\n(three) four!")]), benchmark, 3).first().hits[0]
    assert (hit.item_id, hit.start, hit.end) == ("7", 2, 25)


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = documents([(1, "a b"), (1, "a b")]).selectExpr("*", "1 as hits", "2 as n_hit")
    assert [r.n_hit for r in find_benchmark_passages(rows, none).collect()] == [0, 0]
    assert find_benchmark_passages(documents([]), none).count() == 0


def test_items_without_an_id_contaminate_but_are_not_listed(spark, documents, tmp_path):
    documents([(1, "a passage without id"), (2, "clean")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(None, "without ID")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = benchmark_contamination(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_items, r.contaminated) for r in found] == [(2, 0, True), (0, 0, False)]


def test_blocks_of_a_large_benchmark_are_not_held_together(spark, documents):
    benchmark = spark.createDataFrame([(i, f"word{i} " * 5) for i in range(4)], "item_id long, text string")
    rows = documents([(1, "word1 " * 5 + "word3 " * 5)]).selectExpr("*", "1 as hits")
    found = find_benchmark_passages(rows, benchmark, 3, item_chars=60)
    # The scans are over: no block waits in the plan of the result.
    assert "EvalPython" not in found._jdf.queryExecution().toString()
    assert [h.item_id for h in found.first().hits] == ["1", "3"]
