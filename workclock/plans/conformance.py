"""How far processes depart from the expected order of milestones.

A process's steps are replayed by an automaton whose state is the last step that was as expected.  What a stretch of steps
does is a small matrix: from each state to each other one, the most steps that can stay.  Stretches are put together by
multiplying their matrices, with sums in place of products and the largest in place of sums.  So every (process, bucket) is
replayed on its own, and a process with many events is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workclock.operators.milestones import Rule, rule_match
from workclock.operators.ordered import SPLIT_US, bucketed_events

_NUMBERS = "array<int>"


def _one_start(start: int, states: int) -> Column:
    """Nothing kept yet: only the starting state is reached."""
    return F.array(*[F.lit(0 if s == start else None).cast("int") for s in range(states)]).cast(_NUMBERS)


def _with_step(kept: Column, step: Column) -> Column:
    """The most steps kept per last one, after one more step: it can follow any earlier milestone, or none."""
    longest = F.array_max(F.slice(kept, 1, step)) + 1
    return F.transform(kept, lambda n, state: F.when(state == step, F.greatest(n, longest)).otherwise(n))


def process_conformance(log: DataFrame, rules: list[Rule], split_us: int = SPLIT_US) -> DataFrame:
    """Per process: its ``steps``, and the fewest changes that bring them into the expected order.

    Expected is each milestone once, in the order of ``rules``.  As a process may still be running, any beginning of that
    order will do, even an empty one.  ``misplaced`` steps are dropped, ``skipped`` ones put in; among equally short ways the
    one that drops the fewest counts.  A milestone reached twice at one time is one step.
    """
    states = len(rules) + 1
    at = F.array_compact(F.array(*[F.when(rule_match(r), F.struct("t_us", F.lit(i).alias("step"))) for i, r in enumerate(rules, 1)]))
    # An event without a step, or without a time, still brings its process into the result.
    events = bucketed_events(log, split_us).select("process_id", "bucket", F.explode_outer(F.when(F.col("t_us").isNotNull(), at)).alias("step"))
    buckets = events.groupBy("process_id", "bucket").agg(F.array_sort(F.collect_set("step")).alias("steps"))
    replay = lambda start: F.aggregate("steps.step", _one_start(start, states), _with_step)
    matrices = buckets.select("process_id", F.struct(
        "bucket", F.size("steps").alias("n"), F.array(*[replay(s) for s in range(states)]).alias("ways")).alias("b"))
    joined = matrices.groupBy("process_id").agg(
        F.sum("b.n").alias("steps"), F.array_sort(F.collect_list(F.when(F.col("b.n") > 0, F.col("b")))).alias("buckets"))

    def after(kept: Column, bucket: Column) -> Column:
        of_last = lambda _, last: F.array_max(F.zip_with(kept, bucket["ways"], lambda n, way: n + F.get(way, last)))
        return F.transform(kept, of_last)

    kept = F.aggregate("buckets", _one_start(0, states), after)
    change = lambda n, last: F.when(n.isNotNull(), F.struct(
        (F.col("steps") + last - 2 * n).alias("departures"), (F.col("steps") - n).alias("misplaced"), (last - n).alias("skipped")))
    return joined.select("process_id", "steps", F.array_min(F.transform(kept, change)).alias("best")).select(
        "process_id", "steps", "best.misplaced", F.col("best.skipped").cast("int").alias("skipped"), "best.departures")
