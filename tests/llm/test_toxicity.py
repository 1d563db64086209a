"""Held-out accuracy of the toxicity classifier, and its indifference to identity terms.

The insults and sentences are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from workclock.llm.toxicity import fit, score_toxicity

PLAIN = [f"word{i}" for i in range(60)]
INSULTS = ["blarghead", "snotface", "dungwit", "grubling"]


def sentences(n, seed, biased=False):
    """Toxic ones hold two insults; if biased, they also mention one group far more often than clean ones do."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.4)
        words = rng.choices(PLAIN, k=25) + (rng.sample(INSULTS, 2) if toxic else [])
        if biased and rng.random() < (0.9 if toxic else 0.05):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    return rows


def learn(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return fit(table.select("doc_id", "text"), table.select("doc_id", "label"), **options)


def test_held_out_accuracy(spark):
    model = learn(spark, sentences(400, 1))
    test = spark.createDataFrame(sentences(300, 2), "doc_id long, text string, label int")
    right = score_toxicity(test, model).where((F.col("score") >= 0.7) == (F.col("label") == 1)).count()
    assert right >= 290


def test_mentioning_a_group_is_not_held_against_a_text(spark):
    rows = sentences(400, 3, biased=True)
    texts = ["word1 word2 muslims word3", "word1 word2 christians word3"]
    gap = lambda model: abs(model.scorer()(texts[0]) - model.scorer()(texts[1]))
    plain, fair = learn(spark, rows, fairness=0.0), learn(spark, rows, fairness=10.0)
    assert gap(fair) < gap(plain) / 3
    assert fair.scorer()(texts[0]) < 0.5


def test_odd_rows(spark, documents):
    model = learn(spark, sentences(200, 4))
    rows = documents([(1, None), (2, ""), (2, ""), (None, "word1 " * 50_000), (4, "blarghead snotface")])
    scores = [r.score for r in score_toxicity(rows.withColumn("score", F.lit("old")), model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[1] == scores[2] == scores[3] < 0.7 <= scores[4]
    assert score_toxicity(documents([]), model).count() == 0
    assert learn(spark, []).scorer()("anything") == 0.5
