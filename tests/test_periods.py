"""Answers for ranges of weeks and days against direct computations."""

import datetime as dt
import random
from itertools import combinations
from math import log

from workclock import jobs
from workclock.plans.periods import best_segments, kpi_change_points

from table_data import data_dir


def plain_segments(values, penalty):
    """The best of all ways to cut a series, tried one by one."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        spread = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
        return round(spread + (len(starts) - 1) * penalty * noise * log(n), 9), len(starts), list(starts)

    return min(cost((0, *cuts)) for k in range(n) for cuts in combinations(range(1, n), k))[2]


def test_segments_equal_all_ways_to_cut():
    rng = random.Random(4)
    for n in range(1, 10):
        for _ in range(12):
            values = [rng.choice([0, 0, 5, 20]) + rng.choice([0, 1, 1.5]) for _ in range(n)]
            penalty = rng.choice([0.5, 3.0])
            assert best_segments(values, penalty) == plain_segments(values, penalty)
    assert best_segments([0.1] * 40) == [0]


def test_planted_shifts_are_found(spark):
    rng, week = random.Random(2), lambda i: dt.date(2024, 1, 1) + dt.timedelta(weeks=i)
    level = lambda i: 100 if i < 20 else 160 if i < 33 else 90
    rows = [("shifts", week(i), level(i) + rng.gauss(0, 5)) for i in range(60)]
    rows += [(f"noise {k}", week(i), 100 + rng.gauss(0, 5)) for k in range(30) for i in range(60)]
    rng.shuffle(rows)
    found = sorted(map(tuple, kpi_change_points(spark.createDataFrame(rows, "kpi string, week_start date, avg_minutes double")).collect()))
    shifts = [r for r in found if r[0] == "shifts"]
    assert [r[1:4] for r in shifts] == [(week(0), week(19), 20), (week(20), week(32), 13), (week(33), week(59), 27)]
    assert shifts[0][5] is None and abs(shifts[1][5] - 60) < 5 and abs(shifts[2][5] + 70) < 5
    # Chance alone makes a shift in few series of noise.
    assert sum(r[3] == 60 for r in found) >= 27


def test_sketches_answer_every_range_within_one_percent(spark):
    folder, values = data_dir("sf0.01"), {}
    names = [r.kpi_name for r in spark.read.parquet(f"{folder}/kpi_pairs.parquet").collect()]
    for r in jobs.process_kpis(spark, folder).collect():
        for name in names if r.t0 else ():
            if r[name] is not None:
                day = r.t0.date()
                values.setdefault(name, {}).setdefault(day - dt.timedelta(day.weekday()), []).append(r[name])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.kpi_sketch_rollup(spark, folder).collect()}
    assert set(found) == {(name, a, b) for name, weeks in values.items() for a in weeks for b in weeks if a <= b}
    for (name, a, b), (n, *percentiles) in found.items():
        of = [v for week, some in values[name].items() if a <= week <= b for v in some]
        assert n == len(of) and percentiles == sorted(percentiles)
        for p, v in zip((0.5, 0.9, 0.99), percentiles):
            assert v in of and sum(x <= v for x in of) >= (p - 0.01) * n and sum(x < v for x in of) <= (p + 0.01) * n
