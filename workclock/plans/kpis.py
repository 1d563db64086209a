"""Per-process KPIs: net working minutes between milestones.

``KPI(a, b)`` is the length of [a, b) that lies in valid time and outside the
process's blocked periods, negated when a > b, in minutes rounded once (halves
away from zero); NULL when a milestone is missing.

The plan is one pass over the log with a *net working clock*: for each event in
process order, ``n = W(t) - (blocked valid time before it)``, where ``W`` is the
calendar clock (:class:`~workclock.operators.calendar.WorkingClock`) and the
blocked part grows by ``W(t_i) - W(t_{i-1})`` whenever an event and its
predecessor are both blocked.  A KPI is then ``n(end) - n(start)``, because a
milestone is never a blocked event and so never falls inside a blocked run.

Physical plan: scan (four columns) -> broadcast hash join with the clock ->
**one exchange of the log** on (process_id, bucket) -> sort -> window ->
partial aggregate per bucket -> a small exchange of bucket summaries on
process_id -> window -> aggregate.  A hot process is spread over its buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import from_epoch_us, round_minutes
from workclock.operators.calendar import WorkingClock
from workclock.operators.milestones import KpiPair, Rule, rule_match
from workclock.operators.ordered import LOT, SPLIT_US, bucketed_events, dealt_by_bucket, process_window, with_lot
from workclock.operators.runs import BLOCK_STATUS


def check_rules(rules: list[Rule], pairs: list[KpiPair], block_status: str = BLOCK_STATUS) -> None:
    names = {r.milestone for r in rules}
    for p in pairs:
        if p.start not in names or p.end not in names:
            raise ValueError(f"KPI {p.name} names an unknown milestone")
    for r in rules:
        if r.status == block_status:
            raise ValueError(f"milestone {r.milestone} matches the blocking status")


def _patterns(rules: list[Rule]) -> dict[tuple[str, str], int]:
    return {of: i for i, of in enumerate(dict.fromkeys((r.content, r.status) for r in rules))}


def marked(events: DataFrame, rules: list[Rule], block_status: str = BLOCK_STATUS, version: tuple[str, ...] = ()) -> DataFrame:
    """What ``summarised`` needs of each event, in few bytes: its place, its clock reading ``w``, and two small numbers.

    ``side`` tells on which side of the blocking status its own stands (1: equal), which is all that the order of events
    at the same time matters for; ``pattern`` numbers the content and status of the rules that it matches.
    """
    status, pattern = F.col("process_status"), F.lit(None).cast("int")
    side = F.coalesce(F.when(status == F.lit(block_status), 1).when(status > F.lit(block_status), 2), F.lit(0))
    for r in rules:
        pattern = F.when(rule_match(r), _patterns(rules)[r.content, r.status]).otherwise(pattern)
    return events.select("process_id", "bucket", *version, "t_us", "w", side.cast("byte").alias("side"), pattern.alias("pattern"))


def bucket_summaries(log: DataFrame, clock: WorkingClock, rules: list[Rule], block_status: str = BLOCK_STATUS,
                     split_us: int = SPLIT_US, settled: bool = False) -> DataFrame:
    """One row per (process_id, bucket): all that ``joined_summaries`` needs of the bucket's events."""
    events = clock.attach(bucketed_events(log, split_us), "t_us", "w")
    return summarised(dealt_by_bucket(marked(events, rules, block_status)), rules, settled=settled)


def summarised(events: DataFrame, rules: list[Rule], version: tuple[str, ...] = (), settled: bool = False) -> DataFrame:
    """``bucket_summaries`` of ``marked`` events that lie together by bucket.

    Events without a time form a bucket of their own (NULL) that is never blocked and reaches no milestone, so their
    process still gets a row.
    """
    w1 = Window.partitionBy(LOT, "process_id", "bucket", *version).orderBy("t_us", "side")
    is_block = (F.col("side") == 1) & F.col("t_us").isNotNull()
    inc = F.when(F.col("_blk") & F.lag("_blk").over(w1), F.col("w") - F.lag("w").over(w1)).otherwise(F.lit(0))
    scanned = (with_lot(events).withColumn("_blk", is_block)
               .withColumn("_inc", inc.cast("long"))
               .withColumn("_first", F.row_number().over(w1) == 1)
               .withColumn("_last", F.lead(F.lit(1)).over(w1).isNull())
               .withColumn("_n", F.col("w") - F.sum("_inc").over(w1.rowsBetween(Window.unboundedPreceding, 0))))
    per_rule = []
    for r in rules:
        m = F.col("pattern") == _patterns(rules)[r.content, r.status]
        per_rule += [F.min(F.when(m, F.col("t_us"))).alias(f"{r.column}_us"),
                     F.min(F.when(m, F.col("_n"))).alias(f"{r.column}_nl")]
    if settled:
        per_rule.append(F.max(F.when(~F.col("_blk"), F.col("w") - F.col("_n"))).alias("settled"))
    return scanned.groupBy("process_id", "bucket", *version).agg(
        F.max(F.when(F.col("_first"), F.col("_blk"))).alias("first_blk"),
        F.max(F.when(F.col("_first"), F.col("w"))).alias("first_w"),
        F.max(F.when(F.col("_last"), F.col("_blk"))).alias("last_blk"),
        F.max(F.when(F.col("_last"), F.col("w"))).alias("last_w"),
        F.sum("_inc").alias("inner"),
        *per_rule)


def joined_summaries(buckets: DataFrame, rules: list[Rule], version: tuple[str, ...] = (), settled: bool = False) -> DataFrame:
    """Per process: each milestone's time (``<m>_us``) and net clock reading (``<m>_n``).

    With ``settled``, also the valid time of all blocked periods (``settled``); blocked events that nothing follows form none.
    """
    w2 = process_window(*version)
    edge = F.when(F.col("first_blk") & F.lag("last_blk").over(w2),
                  F.col("first_w") - F.lag("last_w").over(w2)).otherwise(F.lit(0))
    with_edge = buckets.withColumn("_edge", edge)
    carry = F.sum(F.col("inner") + F.col("_edge")).over(w2.rowsBetween(Window.unboundedPreceding, 0)) - F.col("inner")
    carried = with_edge.withColumn("_carry", carry)
    final = [F.min(f"{r.column}_us").alias(f"{r.column}_us") for r in rules]
    final += [F.min(F.col(f"{r.column}_nl") - F.col("_carry")).alias(f"{r.column}_n") for r in rules]
    if settled:
        final.append(F.coalesce(F.max(F.col("settled") + F.col("_carry")), F.lit(0)).alias("settled"))
    return carried.groupBy("process_id", *version).agg(*final)


def milestone_net_clock(log: DataFrame, clock: WorkingClock, rules: list[Rule], block_status: str = BLOCK_STATUS,
                        split_us: int = SPLIT_US, settled: bool = False) -> DataFrame:
    """``joined_summaries`` of a log; every distinct non-NULL process_id gets a row."""
    return joined_summaries(bucket_summaries(log, clock, rules, block_status, split_us, settled), rules, settled=settled)


def net_reading(n: str, w: str) -> F.Column:
    """The net clock at any instant: ``n`` if a milestone was reached then, or else NULL; ``w`` is the calendar clock.

    After a process's last event, or among blocked events that nothing follows, all its blocked periods are over.
    """
    return F.greatest(F.col(n), F.col(w) - F.col("settled"))


def kpi_columns(net: DataFrame, rules: list[Rule], pairs: list[KpiPair]) -> list[F.Column]:
    col = {r.milestone: r.column for r in rules}
    out = []
    for p in pairs:
        s, e = col[p.start], col[p.end]
        diff = F.col(f"{e}_n") - F.col(f"{s}_n")
        out.append(F.when(F.col(f"{s}_us").isNotNull() & F.col(f"{e}_us").isNotNull(), round_minutes(diff))
                   .cast("int").alias(p.name))
    return out


def process_kpis(log: DataFrame, calendar: DataFrame, rules: list[Rule], pairs: list[KpiPair],
                 load_date: dt.date, block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US,
                 clock: WorkingClock | None = None) -> DataFrame:
    """One KPI fact row per distinct non-NULL process_id of the log."""
    check_rules(rules, pairs, block_status)
    clock = clock or WorkingClock.build(calendar)
    return fact_rows(milestone_net_clock(log, clock, rules, block_status, split_us), rules, pairs, F.lit(load_date).cast("date"))


def fact_rows(net: DataFrame, rules: list[Rule], pairs: list[KpiPair], load_date: F.Column) -> DataFrame:
    """KPI fact rows from the milestones' times and net clock readings."""
    times = [from_epoch_us(F.col(f"{r.column}_us")).alias(r.column) for r in rules]
    return net.select("process_id", *times, *kpi_columns(net, rules, pairs), load_date.alias("insert_date"))


def kpi_minutes(log: DataFrame, calendar: DataFrame, rules: list[Rule], pairs: list[KpiPair],
                block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US) -> DataFrame:
    """KPIs in long form: (process_id, kpi, minutes)."""
    check_rules(rules, pairs, block_status)
    net = milestone_net_clock(log, WorkingClock.build(calendar), rules, block_status, split_us)
    wide = net.select("process_id", *kpi_columns(net, rules, pairs))
    stacked = F.explode(F.array(*[F.struct(F.lit(p.name).alias("kpi"), F.col(p.name).alias("minutes"))
                                  for p in pairs]))
    return wide.select("process_id", stacked.alias("k")).select("process_id", "k.kpi", "k.minutes")
