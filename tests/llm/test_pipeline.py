"""The corpus pipeline as a whole, and its stages on odd rows."""

import os

import pytest

import corpus_pipeline

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_run_keeps_whole_documents(spark):
    found = corpus_pipeline.run(spark, SAMPLE).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{SAMPLE}/documents.parquet").collect()}
    assert 100 < len(found) == len({r.doc_id for r in found}) < len(docs)
    for r in found:
        assert 0 < r.taken <= 2 * len(r.text.split())
        assert set(r.text.split("\n")) <= set(docs[r.doc_id].text.split("\n"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_survive_odd_rows(spark, documents, name, stage):
    clean = [(i, f"text {i} " + " ".join(f"w{(i * 37 + k * k) % 997}" for k in range(40)), f"s{i % 3}") for i in range(12)]
    rows = [*clean, (2, clean[2][1], "s2"), (None, clean[3][1], None), (50, None, "s1"), (51, "", None)]
    docs = documents(rows, extra=True).selectExpr("*", "'mine' as score", "'own' as hits", "1 as n_lines", "2 as size")
    found = stage(spark, docs, SAMPLE)
    assert [c for c in found.columns if c != "taken"] == docs.columns
    kept = found.collect()
    assert {r.score for r in kept} == {"mine"} and {r.hits for r in kept} == {"own"}
    if name != "mixing":
        assert {r.doc_id for r in kept} >= set(range(12))
    assert stage(spark, docs.where("false"), SAMPLE).count() == 0
