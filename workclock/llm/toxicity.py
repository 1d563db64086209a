"""Score texts for toxicity with a classifier that ignores who a text is about.

A logistic regression on words and word beginnings learns from labelled documents.  Labelled toxic text mentions
some groups more often than others, so a plain classifier learns to distrust the mere mention.  Each training text
that holds an identity term is therefore paired with a copy in which the terms are swapped for others of their
group, and the squared difference between the two scores is penalised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.decontamination import plain_words
from workclock.llm.texts import read

#: Groups of identity terms that may stand for each other without changing whether a text is toxic.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "locals", "refugees", "natives"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
FEATURES = 1 << 20
PREFIXES = (4, 5)
#: Most labelled documents of either class that the classifier learns from.
SAMPLE = 4000
THRESHOLD = 0.7


def features(word: str) -> list[int]:
    """Feature numbers of a word: itself, and its first letters where it has more."""
    keys = ["=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [xxhash.xxh32_intdigest(k) % FEATURES for k in keys]


def swaps(terms=IDENTITY_TERMS) -> dict[str, str]:
    """For each identity term, the next one of its group."""
    return {t: group[(i + 1) % len(group)] for group in terms for i, t in enumerate(group)}


def _examples(docs: DataFrame, labels: DataFrame, sample: int, terms) -> DataFrame:
    """Feature numbers of labelled documents, and those of the identity terms swapped away and in.

    The sample is drawn from the ids alone, by their hash; only its documents have their text read on.
    """
    other = swaps(terms)

    @F.pandas_udf("held array<int>, gone array<int>, come array<int>")
    def featured(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = set(plain_words(t)) - {""}
            found = words & other.keys()
            swapped = (words - found) | {other[w] for w in found}
            rows.append([[f for w in sorted(some) for f in features(w)]
                         for some in (words, words - swapped, swapped - words)])
        return pd.DataFrame(rows, columns=["held", "gone", "come"])

    picked = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    chosen = docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")  # at most 2 * sample rows
    return chosen.select("doc_id", "label", featured("text").alias("f")).select("doc_id", "label", "f.*")


class Model:
    """Weights of the features and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scorer(self):
        """A function from text to score that remembers the weight of each word it has met."""
        known: dict[str, float] = {"": 0.0}

        def score(text: str | None) -> float:
            if len(known) > 2_000_000:
                known.clear()
                known[""] = 0.0
            total = self.bias
            for w in set(plain_words(text)):
                if (x := known.get(w)) is None:
                    x = known[w] = float(self.weights[features(w)].sum())
                total += x
            return 1 / (1 + np.exp(-min(max(total, -500.0), 500.0)))

        return score


def _cut(z: np.ndarray, y: np.ndarray, alarm: float = 5.0) -> float:
    """The value that parts the classes best, a share of false alarms counting ``alarm`` times a share of misses."""
    order = np.sort(z)
    middles = (order[1:] + order[:-1]) / 2
    toxic, clean = np.sort(z[y == 1]), np.sort(z[y == 0])
    cost = np.searchsorted(toxic, middles) / len(toxic) + alarm * (1 - np.searchsorted(clean, middles) / len(clean))
    return float(np.median(middles[cost <= cost.min() + 1e-9]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, terms=IDENTITY_TERMS, fairness: float = 10.0,
        ridge: float = 0.02, steps: int = 100, least: int = 3, threshold: float = THRESHOLD) -> Model:
    """Learn from documents (``doc_id``, ``text``) with labels (``doc_id``, ``label``), at most ``sample`` per class.

    ``fairness`` weighs the penalty on score changes under swapped identity terms.  A fifth of the sample is left out
    of the fit and sets the bias, so that a score of ``threshold`` parts the classes best on texts not learnt from.
    Labels other than 0 and 1 are left out; unless both occur, every text scores 0.5.
    """
    rows = _examples(docs, labels, sample, terms).toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])
    y = rows["label"].to_numpy().astype(np.float32)
    weights, bias = np.zeros(FEATURES, np.float32), 0.0
    if len(set(y)) < 2:
        return Model(weights, bias)

    def matrix(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = rows[name].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        return np.repeat(np.arange(len(y), dtype=np.int32), sizes), lists.values.to_numpy()[lists.offsets[0].as_py():]

    (row, held), (gone_row, gone), (come_row, come) = map(matrix, ("held", "gone", "come"))
    del rows

    def add_up(to: np.ndarray, size: int, value=lambda part: None) -> np.ndarray:
        """Sums of values by place, over a million entries at a time, as the whole would need several copies of them."""
        parts = [slice(i, i + 1_000_000) for i in range(0, len(to), 1_000_000)]
        return sum((np.bincount(to[p], value(p), size) for p in parts), np.zeros(size))

    often = add_up(held, FEATURES) >= least
    used, at = np.flatnonzero(often), np.full(FEATURES, -1, np.int32)
    at[used] = np.arange(len(used))
    kept = often[held]
    row, held = row[kept], at[held[kept]]
    extra = np.setdiff1d(come, used)
    at[extra] = np.arange(len(used), len(used) + len(extra))
    used = np.concatenate([used, extra])
    change = np.concatenate([at[gone], at[come]]), np.concatenate([gone_row, come_row]), np.repeat([1.0, -1.0], [len(gone), len(come)])
    aside = np.arange(len(y)) % 5 == 4
    balance = ~aside * np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    # Features scaled by how differently the classes use them need fewer examples to stand out.
    counts = [add_up(held[(~aside & (y == c))[row]], len(used)) for c in (1, 0)]
    rates = [(n + 1) / (n.sum() + len(used)) for n in counts]
    scale = np.log(rates[0] / rates[1])
    w = np.zeros(len(used))
    m, v, mb, vb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for step in range(1, steps + 1):
        scaled = scale * w
        z = bias + add_up(row, len(y), lambda p: scaled[held[p]])
        miss = balance * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y)
        slope = scale * add_up(held, len(w), lambda p: miss[row[p]]) + ridge * w
        if len(change[0]):
            moved = np.bincount(change[1], change[2] * scaled[change[0]], len(y))
            slope += 2 * fairness * scale * np.bincount(change[0], change[2] * (balance * moved)[change[1]], len(w))
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        mb, vb = 0.9 * mb + 0.1 * miss.sum(), 0.99 * vb + 0.01 * miss.sum() ** 2
        rate = 0.05 / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
        w -= rate * m / (np.sqrt(v) + 1e-6)
        bias -= rate * mb / (np.sqrt(vb) + 1e-6)
    w *= scale
    if len(set(y[aside])) == 2:
        cut = _cut((bias + add_up(row, len(y), lambda p: w[held[p]]))[aside], y[aside])
        # A text without any telling word scores the bias alone, and is never taken for toxic.
        bias += np.log(threshold / (1 - threshold)) - max(cut, bias + 0.5)
    weights[used] = w
    return Model(weights, float(bias))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher for texts likelier to be toxic.

    Rows are scored one by one on their whole text, so repeated rows score alike; NULL and empty texts get the score
    of a text without words.  An existing column ``score`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = held.value.scorer()
        for batch in texts:
            yield batch.map(of, na_action=None).astype("float64")

    return docs.withColumn("score", score(F.col(text)))


def held_out():
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learnt_model(spark: SparkSession, tables_dir: str) -> Model:
    """The classifier learnt from the labelled documents outside the held-out fold."""
    labels = read(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return fit(read(spark, tables_dir, "documents").select("doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, the prediction, and whether it was held out from training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learnt_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
