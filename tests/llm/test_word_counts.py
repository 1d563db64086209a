"""Quality measurements and policies against a plain count."""

import random
import re

import pytest

from workclock.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def texts():
    rng = random.Random(5)
    odd = [None, "", " \n\t ", "a", "a b", "a a a a", "a a a a a b", "x\r\ny\r\nx\r\n", "\n\nü|ü\nü|ü\n", "😀 😀 😀 😀",
           "a b c " * 3000]
    return odd + [" ".join(rng.choice("a b c d\n e\t f# <g>".split(" ")) for _ in range(rng.randrange(60))) for _ in range(60)]


def test_measurements_equal_a_plain_count(documents):
    rows = list(enumerate(texts()))
    found = quality.ledger(documents(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: measured(t) if t is None or len(t) < 5000 else (9000, 9000, 0, 0, 9000)
                                                   for i, t in rows}


def test_policies_and_ablation_read_the_bits(spark):
    bit = {r: quality.mask([r]) for r in quality.RULES}
    failed = [0, 0, bit["few_words"], bit["few_words"] | bit["many_symbols"], bit["shouting"]]
    ledger = spark.createDataFrame([(f,) for f in failed], "failed long")
    kept = ledger.where(quality.passes(ledger.failed, quality.POLICIES["v1"])).count()
    assert kept == 3
    found = {r.rule: (r.fail, r.fail_only_this) for r in quality.ablation(ledger, quality.POLICIES["v1"]).collect()}
    assert found["few_words"] == (2, 1)
    assert found["many_symbols"] == (1, 0)
    assert found["repeated_lines"] == (0, 0)


@pytest.mark.parametrize("columns", [["n_words", "failed"], ["h"]])
def test_clashing_columns_and_empty_tables(spark, columns):
    docs = spark.createDataFrame([], ", ".join(["doc_id long", "text string", *[f"{c} string" for c in columns]]))
    found = quality.ledger(docs)
    assert found.count() == 0
    assert len(found.columns) == len(set(found.columns))
