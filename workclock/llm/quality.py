"""Quality rules on texts, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document and leaves one bit in ``failed``.  A policy is a set of rules, so
applying another version, or asking what a rule costs, reads the bits and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.texts import WORD_BREAKS, read, words

#: Rules in the order of their bits; each is true where a document fails.
RULES = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("word_chars"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "few_letters": lambda: 10 * F.col("n_letters") < 7 * F.col("word_chars"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
    "shouting": lambda: 2 * F.col("n_capitals") > F.col("n_letters"),
}
#: Rules that each version of the policy applies.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "many_symbols", "repeated_lines"],
    "v2": list(RULES),
}
POLICY = "v2"


def mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in set(rules))


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of each text and ``failed``, one bit for each of ``RULES``.

    ``n_repeat_words`` counts the words in three-word windows that stand in the text at least twice: windows are
    sorted by hash, those equal to a neighbour are put back in text order, and each adds the words that the one before
    doesn't cover.  NULL and empty texts have no words.  Rows are judged one by one and nothing is shuffled, so
    repeated rows and NULLs in other columns need no care.  Existing columns named like new ones are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({"__words": words(F.col(text)), "__lines": F.filter(
        F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    out = out.withColumn("__windows", F.sort_array(F.transform(
        F.slice("__words", 1, F.greatest(F.size("__words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.col("__words")[i + 1], F.col("__words")[i + 2]).alias("h"), i.alias("at")))))
    twin = lambda w, i: ((i > 0) & (F.get("__windows", i - 1).h == w.h)) | F.coalesce(
        F.get("__windows", i + 1).h == w.h, F.lit(False))
    out = out.withColumn("__found", F.sort_array(F.transform(F.filter("__windows", twin), lambda w: w["at"])))
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    repeated = F.aggregate("__found", begin, lambda a, at: F.struct(
        (a.n + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")), lambda a: a.n)
    letters = F.length(F.regexp_replace(whole, r"[^\p{L}]+", ""))
    out = out.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.regexp_replace(whole, WORD_BREAKS + "+", "")).cast("long"),
        "n_symbols": (F.length(whole) - _without(whole, "#*$%&|<>")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": repeated,
        "n_letters": letters.cast("long"),
        "n_capitals": F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")).cast("long"),
    }).drop("__words", "__lines", "__windows", "__found")
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return out.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(failed: Column, rules: list[str]) -> Column:
    """Whether a document breaks none of the given rules."""
    return failed.bitwiseAND(F.lit(mask(rules))) == 0


def ablation(ledger: DataFrame, rules: list[str]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it keeps out.

    Documents are first counted per combination of failure bits, of which there are few however large the table.
    """
    counts = ledger.groupBy("failed").count()
    named = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules]))
    return (counts.select("failed", "count", named.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fail"),
                 F.sum(F.when(F.col("failed").bitwiseAND(F.lit(mask(rules))) == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("fail_only_this")))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its measurements, the rules it breaks, and whether the current policy keeps it."""
    found = ledger(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~passes(F.col("failed"), POLICIES["base"])).alias("base_failed"),
                        passes(F.col("failed"), POLICIES["base"] + POLICIES[POLICY]).alias("kept"),
                        "failed", "n_lines", "n_letters", "n_capitals")
