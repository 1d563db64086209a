"""Milestones: the first time each process reached each (content, status) rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    milestone: str
    content: str
    status: str

    @property
    def column(self) -> str:
        return self.milestone.lower()


@dataclass(frozen=True)
class KpiPair:
    name: str
    start: str
    end: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the milestone rules in milestone order; each becomes a column of the result, which bounds their number."""
    rows = rules.select("milestone", "content", "process_status").collect()
    return sorted((Rule(r[0], r[1], r[2]) for r in rows), key=lambda r: r.milestone)


def load_pairs(pairs: DataFrame) -> list[KpiPair]:
    """Read the KPI pairs in KPI-name order; like the rules, they become columns."""
    rows = pairs.select("kpi_name", "start_milestone", "end_milestone").collect()
    return sorted((KpiPair(r[0], r[1], r[2]) for r in rows), key=lambda p: p.name)


def rule_match(rule: Rule) -> F.Column:
    """Exact match of content and status (case and white space matter)."""
    return (F.col("content") == F.lit(rule.content)) & (F.col("process_status") == F.lit(rule.status))


def milestone_pivot(log: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per non-NULL process_id with the earliest matching time per rule.

    A single grouped aggregation: Spark combines partial minima on the map side,
    so a hot process costs no more than any other key in the shuffle.
    """
    aggs = [F.min(F.when(rule_match(r), F.col("event_datetime"))).alias(r.column) for r in rules]
    return log.filter(F.col("process_id").isNotNull()).groupBy("process_id").agg(*aggs)


def milestone_clock_keys(pivot: DataFrame, rules: list[Rule]) -> DataFrame:
    """Milestones with their hour of day and date, the keys of a range lookup."""
    cols = [F.col("process_id")] + [F.col(r.column) for r in rules]
    cols += [F.hour(r.column).alias(f"{r.column}_hour") for r in rules]
    cols += [F.col(r.column).cast("date").alias(f"{r.column}_day") for r in rules]
    return pivot.select(*cols)


def milestones_long(pivot: DataFrame, rules: list[Rule]) -> DataFrame:
    """(process_id, milestone, at) for every non-NULL milestone."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.milestone).alias("milestone"), F.col(r.column).alias("at")) for r in rules]))
    return (pivot.select("process_id", stacked.alias("m"))
            .select("process_id", "m.milestone", "m.at")
            .filter(F.col("at").isNotNull()))


def spans(pivot: DataFrame, rules: list[Rule], pairs: list[KpiPair], complete_only: bool = True) -> DataFrame:
    """KPI spans in long form: (process_id, kpi, start_at, end_at, a, b, sign).

    ``a``/``b`` are the earlier/later end; ``sign`` is -1 when the start milestone
    is later than the end milestone.  With ``complete_only`` a span needs both ends.
    """
    col = {r.milestone: r.column for r in rules}
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p.name).alias("kpi"), F.col(col[p.start]).alias("start_at"), F.col(col[p.end]).alias("end_at"))
        for p in pairs]))
    out = (pivot.select("process_id", stacked.alias("s"))
           .select("process_id", "s.kpi", "s.start_at", "s.end_at")
           .withColumn("a", F.least("start_at", "end_at"))
           .withColumn("b", F.greatest("start_at", "end_at"))
           .withColumn("sign", F.when(F.col("start_at") > F.col("end_at"), F.lit(-1)).otherwise(F.lit(1))))
    if complete_only:
        out = out.filter(F.col("start_at").isNotNull() & F.col("end_at").isNotNull())
    return out
