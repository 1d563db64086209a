"""KPIs and SLA due times against a minute-by-minute brute force.

The log is made up for the test from a fixed seed: a few hundred processes on
minute-aligned times, with odd rows mixed in (NULL status, NULL time, near-miss
spellings of BLOCK, ties, exact repeats, runs at either end of the log).  The
brute force orders events, finds blocked runs and counts valid, unblocked
minutes one at a time; it shares no code with the library.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from workclock import schemas
from workclock.operators import milestones as ms
from workclock.operators.calendar import WorkingClock
from workclock.plans import kpis, reports

RULES = [("T0", "ACTION_2", "STATUS_1"), ("T1", "ACTION_2", "STATUS_2"), ("T2", "ACTION_2", "STATUS_3"),
         ("T3", "ACTION_2", "STATUS_4"), ("T4", "ACTION_3", "STATUS_5"), ("T5", "ACTION_4", "STATUS_6")]
PAIRS = [("kpi_t1_t0", "T0", "T1"), ("kpi_t2_t0", "T0", "T2"), ("kpi_t3_t0", "T0", "T3"), ("kpi_t5_t4", "T4", "T5")]
START = dt.datetime(2024, 1, 1)
MINUTES = 9 * 24 * 60
LOAD = dt.date(2024, 2, 1)
ALLOWANCE = 150


def calendar_rows():
    rows = []
    for d in range(1, 13):
        day = dt.date(2024, 1, d)
        if day.weekday() == 6:
            continue
        rows += [(day, 9, 13), (day, 14, 18)]
        if d % 3 == 0:
            rows += [(day, 11, 15), (day, 9, 13)]   # overlapping and repeated rows
    rows += [(dt.date(2024, 1, 4), 18, 9), (dt.date(2024, 1, 5), 20, 25)]   # invalid rows
    return rows


def valid_minutes(rows):
    valid = set()
    for day, s, e in rows:
        if 0 <= s < e <= 24:
            base = int((dt.datetime.combine(day, dt.time()) - START).total_seconds() // 60)
            valid.update(range(base + s * 60, base + e * 60))
    return valid


def make_log(seed=7, processes=300):
    rnd = random.Random(seed)
    statuses = ["BLOCK", "BLOCK", "BLOCK", "ACTIVE", "ACTIVE", "IN_REVIEW", None, "Block", "BLOCK "]
    rows = []
    for p in range(processes):
        pid = f"Q{p:04d}"
        begin = rnd.randrange(0, MINUTES - 3000)
        times = lambda: begin + rnd.randrange(0, 3000)
        for _ in range(rnd.randrange(2, 25)):
            rows.append((pid, times(), rnd.choice(["ACTION_1", "ACTION_7", None]), rnd.choice(statuses)))
        for m, content, status in RULES:
            for _ in range(rnd.choice([0, 1, 1, 1, 2])):
                rows.append((pid, times(), content, status))
        if rnd.random() < 0.2:
            rows.append((pid, None, "ACTION_1", "BLOCK"))
        if rnd.random() < 0.2:
            t = times()
            rows += [(pid, t, "ACTION_1", "BLOCK"), (pid, t, "ACTION_1", "ACTIVE")]
    rows += rnd.sample(rows, 40)
    rows += [(None, 100, "ACTION_2", "STATUS_1"), ("Q_ONLY_NULL_TIME", None, "ACTION_2", "STATUS_1")]
    return rows


def sort_key(r):
    _, t, content, status = r
    return (t, status is not None, status or "", content is not None, content or "")


def brute_force(rows, valid, supplied=None, spans=()):
    """Milestones, KPIs and due time per process, and the minutes of other spans (id, process, from, to).

    ``supplied`` has minutes per process that count as blocked beside those of the log, but not in the spans.
    """
    by_pid, own = {}, {}
    for r in rows:
        if r[0] is not None:
            by_pid.setdefault(r[0], []).append(r)
    out = {}
    for pid, evs in by_pid.items():
        timed = sorted((r for r in evs if r[1] is not None), key=sort_key)
        blocked = set()
        i = 0
        while i < len(timed):
            j = i
            while j + 1 < len(timed) and timed[j + 1][3] == timed[i][3]:
                j += 1
            if timed[i][3] == "BLOCK" and j + 1 < len(timed) and timed[j][1] > timed[i][1]:
                blocked.update(range(timed[i][1], timed[j][1]))
            i = j + 1
        first = {}
        for m, content, status in RULES:
            hits = [r[1] for r in timed if r[2] == content and r[3] == status]
            first[m] = min(hits) if hits else None
        own[pid] = blocked
        good = valid - blocked - (supplied or {}).get(pid, set())
        kpi = {}
        for name, s, e in PAIRS:
            a, b = first[s], first[e]
            if a is None or b is None:
                kpi[name] = None
            else:
                n = sum(1 for m in range(min(a, b), max(a, b)) if m in good)
                kpi[name] = n if a <= b else -n
        due = None
        if first["T0"] is not None:
            used, m = 0, first["T0"]
            while m < MINUTES + 3 * 24 * 60:
                if m in good:
                    used += 1
                    if used == ALLOWANCE:
                        due = m + 1
                        break
                m += 1
        out[pid] = (first, kpi, due)
    if spans:
        out = out, {i: None if a is None or b is None else
                    (1 if a <= b else -1) * len((valid - own.get(pid, set())) & set(range(min(a, b), max(a, b))))
                    for i, pid, a, b in spans}
    return out


def minute(t):
    return None if t is None else START + dt.timedelta(minutes=t)


@pytest.fixture(scope="module")
def case(spark):
    rows = make_log()
    cal = calendar_rows()
    log = spark.createDataFrame([(p, minute(t), c, s) for p, t, c, s in rows],
                                "process_id string, event_datetime timestamp_ntz, content string, process_status string")
    calendar = spark.createDataFrame(cal, schemas.CALENDAR)
    return log, calendar, brute_force(rows, valid_minutes(cal))


def config():
    return [ms.Rule(*r) for r in RULES], [ms.KpiPair(*p) for p in PAIRS]


def test_kpis_equal_brute_force(case):
    log, calendar, expected = case
    rules, pairs = config()
    got = {r["process_id"]: r for r in kpis.process_kpis(log, calendar, rules, pairs, LOAD, split_us=3_600_000_000)
           .collect()}
    assert set(got) == set(expected)
    for pid, (first, kpi, _) in expected.items():
        row = got[pid]
        for m, _, _ in RULES:
            assert row[m.lower()] == minute(first[m]), (pid, m)
        for name, _, _ in PAIRS:
            assert row[name] == kpi[name], (pid, name)


def test_sla_due_dates_equal_brute_force(case):
    log, calendar, expected = case
    rules, _ = config()
    got = {r["process_id"]: r["due_at"] for r in
           reports.sla_due_dates(log, WorkingClock.build(calendar), rules, ALLOWANCE).collect()}
    want = {pid: minute(due) for pid, (first, _, due) in expected.items() if first["T0"] is not None}
    assert got == want


def test_blocked_share_is_a_fraction(case):
    log, calendar, _ = case
    out = reports.blocked_share(log, WorkingClock.build(calendar))
    assert out.filter((F.col("share") < 0) | (F.col("share") > 1)).count() == 0
    assert out.filter(F.col("blocked_us") > F.col("valid_us")).count() == 0
