"""A calendar planted in made-up activity is found again."""

import datetime as dt

import numpy as np
from workclock.plans.inferred_calendar import inferred_calendar

SCHEMA = "process_id string, event_datetime timestamp_ntz, content string, process_status string"
START = dt.datetime(2024, 1, 1)  # a Monday
HOLIDAYS = {dt.date(2024, 1, 23), dt.date(2024, 2, 14)}


def log_of(spark, weeks, rate, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for hour in range(weeks * 7 * 24):
        at = START + dt.timedelta(hours=hour)
        rows += [(f"p{rng.integers(10**9)}", at + dt.timedelta(minutes=int(rng.integers(60))), "a", "s") for _ in range(rng.poisson(rate(at)))]
    # One process that never rests, and rows without a process or a time.
    rows += [("busy", START + dt.timedelta(hours=h), "a", "s") for h in range(weeks * 7 * 24) for _ in range(20)]
    return spark.createDataFrame(rows + [(None, START, "a", "s"), ("x", None, "a", "s")], SCHEMA)


def opened(at, busy, quiet):
    ends = {5: 12}.get(at.weekday(), 17)
    return busy if at.weekday() < 6 and 8 <= at.hour < ends and at.date() not in HOLIDAYS else quiet


def test_a_planted_calendar_is_found(spark):
    found = inferred_calendar(log_of(spark, 8, lambda at: opened(at, 12, 1))).collect()
    weekly = sorted((r.weekday, r.start_hour, r.end_hour) for r in found if r.day_id is None)
    assert weekly == [*[(day, 8, 17) for day in range(1, 6)], (6, 8, 12)]
    assert {(r.day_id, r.weekday, r.start_hour) for r in found if r.day_id} == {(day, day.isoweekday(), None) for day in HOLIDAYS}
    assert all(r.confidence > 0.95 for r in found)


def test_confidence_falls_with_less_to_go_by(spark):
    sure = lambda weeks, busy: min(r.confidence for r in inferred_calendar(log_of(spark, weeks, lambda at: opened(at, busy, 1))).collect())
    assert sure(8, 12) > sure(3, 6) >= 0.5


def test_a_log_that_never_rests(spark):
    found = inferred_calendar(log_of(spark, 6, lambda at: 5)).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(day, None, 0, 24) for day in range(1, 8)]
    empty = log_of(spark, 0, None)
    assert inferred_calendar(empty).count() == 0
