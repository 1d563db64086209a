"""Answers for any range of days or weeks, from summaries that are far smaller than the log."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import week_monday
from workclock.plans.reports import kpi_long

#: Size of the stored quantile sketches; 2000 keeps ranks within about 0.15% of all values.
SKETCH_SIZE = 2000
#: How much better a cut must fit, in units of the noise between neighbouring weeks and the logarithm of their number.
CUT_PENALTY = 3.0


def active_processes_any_period(log: DataFrame) -> DataFrame:
    """Exact number of distinct processes with an event from ``from_day`` to ``to_day``, for all days that have events.

    A process counts once in a range: on its first active day there, which is the one whose previous active day lies before
    the range.  So the log shrinks to the number of processes per pair (previous active day, active day), and ranges are
    running sums over these pairs.
    """
    active = (log.where("process_id is not null and event_datetime is not null")
              .select("process_id", F.col("event_datetime").cast("date").alias("day")).distinct())
    previous = F.lag("day").over(Window.partitionBy("process_id").orderBy("day"))
    returns = active.select("day", previous.alias("previous")).groupBy("day", "previous").agg(F.count("*").alias("n"))
    # Everything below has at most a row per pair of days.
    days = returns.select("day").distinct().withColumn("at", F.row_number().over(Window.orderBy("day")))
    numbered = (returns.join(days.withColumnRenamed("at", "to_at"), "day")
                .join(days.select(F.col("day").alias("previous"), (F.col("at") + 1).alias("from_at")), "previous", "left")
                .select("to_at", F.coalesce("from_at", F.lit(1)).alias("from_at"), "n"))
    pairs = days.select(F.col("day").alias("to_day"), F.col("at").alias("to_at"), F.explode(F.sequence(F.lit(1), "at")).alias("from_at"))
    up_to = lambda column: Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_there = (pairs.join(numbered, ["to_at", "from_at"], "left")
                   .withColumn("n", F.sum(F.coalesce("n", F.lit(0))).over(up_to("from_at").partitionBy("to_at"))))
    ranges = first_there.withColumn("processes", F.sum("n").over(up_to("to_at").partitionBy("from_at")))
    return ranges.join(days.select(F.col("day").alias("from_day"), F.col("at").alias("from_at")), "from_at").select(
        "from_day", "to_day", "processes")


def weekly_kpi_sketches(kpis: DataFrame, kpi_columns: list[str], size: int = SKETCH_SIZE) -> DataFrame:
    """(kpi, week, sketch): a mergeable quantile sketch of each KPI per week in which processes started."""
    values = kpi_long(kpis.select("process_id", "t0", *kpi_columns), kpi_columns).where("t0 is not null and minutes is not null")
    return values.groupBy("kpi", week_monday("t0").alias("week")).agg(
        F.kll_sketch_agg_bigint(F.col("minutes").cast("long"), size).alias("sketch"))


def kpi_sketch_rollup(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Percentiles of each KPI for every range of weeks, from ``weekly_kpi_sketches`` alone.

    Each range's sketch is that of the range one week shorter, merged with one more week.
    """
    starts = sketches.select("kpi", F.col("week").alias("from_week"))
    longer = Window.partitionBy("kpi", "from_week").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (sketches.join(starts, "kpi").where("week >= from_week")
              .select("kpi", "from_week", F.col("week").alias("to_week"), F.kll_merge_agg_bigint("sketch", size).over(longer).alias("s")))
    q = F.kll_sketch_get_quantile_bigint("s", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.select("kpi", "from_week", "to_week", F.kll_sketch_get_n_bigint("s").alias("processes"), q.alias("q")).select(
        "kpi", "from_week", "to_week", "processes", *[F.col("q")[i].cast("int").alias(p) for i, p in enumerate(("p50", "p90", "p99"))])


def best_segments(values: list[float], penalty: float = CUT_PENALTY) -> list[int]:
    """Where the segments start that fit a series best, each cut costing ``penalty`` times noise times log length.

    Costs are exact fractions, so that ties are real ones: the fewest, then the earliest cuts win.
    """
    n, exact = len(values), [Fraction(v) for v in values]
    noise = sum((b - a) ** 2 for a, b in zip(exact, exact[1:])) / (2 * (n - 1)) if n > 1 else Fraction(0)
    per_cut = Fraction(penalty * log(n)) * noise
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best: list[tuple[Fraction, int, list[int]]] = [(-per_cut, 0, [])]
    for end in range(1, n + 1):
        spread = lambda start: squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        best.append(min((best[start][0] + per_cut + spread(start), best[start][1] + 1, [*best[start][2], start]) for start in range(end)))
    return best[n][2]


def kpi_change_points(trend: DataFrame, penalty: float = CUT_PENALTY) -> DataFrame:
    """Stretches of weeks over which each KPI's weekly mean kept its level, and by how much it shifted between them.

    ``trend`` has a row per KPI and week (``kpi``, ``week_start``, ``avg_minutes``), so a group holds one value a week.
    """

    def segments(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start", ignore_index=True)
        starts = best_segments(weeks["avg_minutes"].tolist(), penalty)
        parts = [weeks.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(weeks)])]
        out = pd.DataFrame({"kpi": [p["kpi"].iloc[0] for p in parts], "from_week": [p["week_start"].iloc[0] for p in parts],
                            "to_week": [p["week_start"].iloc[-1] for p in parts], "weeks": [len(p) for p in parts],
                            "level": [p["avg_minutes"].mean() for p in parts]})
        return out.assign(shift=out["level"].diff())

    found = trend.select("kpi", "week_start", "avg_minutes").groupBy("kpi").applyInPandas(
        segments, "kpi string, from_week date, to_week date, weeks int, level double, shift double")
    return found.withColumn("shift", F.nanvl("shift", F.lit(None)))
