"""Jobs over whole folders of tables, against the minute-by-minute brute force or a direct definition."""

import datetime as dt
import random
import tempfile
from itertools import combinations

import pytest

from workclock import jobs, schemas
from workclock.operators.milestones import Rule
from workclock.plans import conformance, kpis, loads

from table_data import data_dir
from test_bruteforce import ALLOWANCE, MINUTES, PAIRS, RULES, brute_force, calendar_rows, make_log, minute, sort_key, valid_minutes


REASONS = ["MAINTENANCE", "maintenance", "Waiting", None]


@pytest.fixture(scope="module")
def case(spark):
    rnd, rows, calendar = random.Random(4), make_log(9, 120), calendar_rows()
    pids = sorted({r[0] for r in rows if r[0]}) + ["ABSENT"]
    at = lambda: rnd.randrange(MINUTES)
    windows = [(i, rnd.choice(pids), t := at(), t + rnd.randrange(-60, 900)) for i in range(200)]
    windows += [(900, None, 5, 900), (901, pids[0], None, 900), (902, pids[0], 5, None)]
    spans = [(i, rnd.choice(pids), at(), at()) for i in range(200)] + [(900, None, 0, MINUTES), (901, pids[0], None, 5)]
    milestones = {pid: first for pid, (first, _, _) in brute_force(rows, set()).items()}
    now = max(t for _, t, _, _ in rows if t is not None)
    requests = list(spans)
    # From each start milestone to its end, or to the last event of the log while that is not reached.
    spans += [((pid, kpi, first[a], first[b]), pid, first[a], now if first[b] is None else first[b])
              for pid, first in milestones.items() for kpi, a, b in PAIRS if first[a] is not None]
    supplied = {}
    for _, pid, start, end in windows:
        if pid and start is not None and end is not None:
            supplied.setdefault(pid, set()).update(range(start, end))
    folder = tempfile.mkdtemp(prefix="workclock-supplied-")
    tables = {
        "process_tracking": [(p, minute(t), c, s, None, None) for p, t, c, s in rows], "valid_ranges": calendar,
        "milestone_rules": RULES, "kpi_pairs": PAIRS,
        "block_windows": [(i, p, minute(a), minute(b), REASONS[i % len(REASONS)]) for i, p, a, b in windows],
        "span_requests": [(i, p, "made up", minute(a), minute(b)) for i, p, a, b in requests]}
    for name, values in tables.items():
        spark.createDataFrame(values, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder, *brute_force(rows, valid_minutes(calendar), supplied, spans)


def test_kpis_with_supplied_blocks(spark, case):
    folder, expected, _ = case
    got = {r.process_id: {name: r[name] for name, _, _ in PAIRS} for r in jobs.kpi_with_supplied_blocks(spark, folder).collect()}
    assert got == {pid: kpi for pid, (_, kpi, _) in expected.items()}


def test_due_dates_with_supplied_blocks(spark, case):
    folder, expected, _ = case
    got = {r.process_id: r.due_at for r in jobs.sla_due_dates_with_supplied_blocks(spark, folder, ALLOWANCE).collect()}
    assert got == {pid: minute(due) for pid, (first, _, due) in expected.items() if first["T0"] is not None}


def test_span_requests_leave_out_blocks_of_the_log_alone(spark, case):
    folder, _, expected = case
    expected = {i: n for i, n in expected.items() if isinstance(i, int)}
    assert {r.request_id: r.minutes for r in jobs.span_request_minutes(spark, folder).collect()} == expected


def test_weekly_compliance_counts_every_started_process(spark, case):
    folder, _, minutes = case
    want = {}
    for (_, kpi, start, end), used in ((i, n) for i, n in minutes.items() if isinstance(i, tuple)):
        day = minute(start).date()
        row = want.setdefault((day - dt.timedelta(day.weekday()), kpi), [0, 0, 0])
        row[1 if used > 200 else 0 if end is not None else 2] += 1
    found = jobs.sla_compliance_weekly(spark, folder, {name: 200 for name, _, _ in PAIRS}).collect()
    assert {(r.week_start, r.kpi): [r.met, r.breached, r.pending] for r in found} == want
    for r in found:
        assert r.started == r.met + r.breached + r.pending
        assert r.met_share == (r.met / (r.met + r.breached) if r.met + r.breached else None)


def test_survival_equals_the_product_limit(spark, case):
    folder, _, minutes = case
    runs = {}
    for (_, kpi, _, end), used in ((i, n) for i, n in minutes.items() if isinstance(i, tuple)):
        runs.setdefault(kpi, []).append((max(used, 0), end is not None))
    want = {}
    for kpi, durations in runs.items():
        share = 1.0
        for at in sorted({n for n, done in durations if done}):
            risk, finished = sum(n >= at for n, _ in durations), durations.count((at, True))
            share *= 1 - finished / risk
            want[kpi, at] = (risk, finished, pytest.approx(share))
    found = {(r.kpi, r.minutes): (r.at_risk, r.finished, r.open_share) for r in jobs.kpi_survival(spark, folder).collect()}
    assert found == want and any(finished > 1 for _, finished, _ in found.values())


def plain_departures(steps):
    """The fewest dropped and inserted steps, by trying every set of milestones to keep."""
    ways = [(len(steps), len(steps), 0)]
    for mask in range(1, 64):
        kept = [i for i in range(6) if mask >> i & 1]
        rest = iter(steps)
        if all(i in rest for i in kept):
            ways.append((len(steps) + kept[-1] + 1 - 2 * len(kept), len(steps) - len(kept), kept[-1] + 1 - len(kept)))
    return min(ways)


@pytest.mark.parametrize("minutes", [7, 24 * 60])
def test_conformance_equals_a_plain_replay(spark, minutes):
    rules = [Rule(*r) for r in RULES]
    rnd, rows = random.Random(9), [(None, minute(0), "x", "y"), ("none", None, "x", "y"), ("none", None, *RULES[0][1:])]
    steps = {"none": set()}
    for pid in map(str, range(150)):
        for _ in range(rnd.randrange(12)):
            i, t = rnd.randrange(6), rnd.randrange(40)
            rows += [(pid, minute(t), *RULES[i][1:])] * rnd.choice([1, 1, 2]) + [(pid, minute(t), "x", RULES[i][2])]
            steps.setdefault(pid, set()).add((t, i))
    log = spark.createDataFrame(rows, "process_id string, event_datetime timestamp_ntz, content string, process_status string")
    found = conformance.process_conformance(log.repartition(5), rules, minutes * 60_000_000).collect()
    want = {pid: (len(of), *plain_departures([i for _, i in sorted(of)])) for pid, of in steps.items()}
    assert {r.process_id: (r.steps, r.departures, r.misplaced, r.skipped) for r in found} == want


def log_rows(spark, folder):
    number = lambda t: t and (t - minute(0)) // dt.timedelta(minutes=1)
    rows = spark.read.parquet(f"{folder}/process_tracking.parquet").collect()
    return [(r.process_id, number(r.event_datetime), r.content, r.process_status) for r in rows], number


def test_breach_drivers_equal_a_full_enumeration(spark, case):
    folder, _, minutes = case
    rows, number = log_rows(spark, folder)
    windows = [(r.process_id, number(r.block_start), number(r.block_end), r.reason)
               for r in spark.read.parquet(f"{folder}/block_windows.parquet").collect() if r.reason and r.block_start and r.block_end]
    now, outcomes = max(r[1] for r in rows if r[1] is not None), {}
    for (pid, kpi, start, end), used in ((i, n) for i, n in minutes.items() if isinstance(i, tuple)):
        if used > 200 or end is not None:
            lo, hi = sorted((start, now if end is None else end))
            drivers = {f"status:{s}" for p, t, _, s in rows if p == pid and s is not None and t is not None and lo < t < hi}
            drivers |= {f"reason:{reason.lower()}" for p, a, b, reason in windows if p == pid and a < b and a < hi and b > lo and lo < hi}
            outcomes.setdefault(kpi, []).append((used > 200, drivers))
    want = {}
    for kpi, of in outcomes.items():
        known, breached = sorted(set().union(*(d for _, d in of))), sum(b for b, _ in of)
        for k in range(1, len(known) + 1):
            for some in combinations(known, k):
                having = [b for b, d in of if d.issuperset(some)]
                if sum(having) >= max(1, 0.3 * breached):
                    rate = sum(having) / len(having)
                    want[kpi, some] = (len(having), sum(having), pytest.approx(rate), pytest.approx(rate / (breached / len(of))))
    found = jobs.breach_drivers(spark, folder, {name: 200 for name, _, _ in PAIRS}, 0.3).collect()
    assert {(r.kpi, tuple(r.drivers)): (r.processes, r.breached, r.breach_rate, r.lift) for r in found} == want
    assert len(found) == len(want) and max(len(some) for _, some in want) > 2


def test_reopen_rate_equals_a_plain_count(spark, case):
    folder, expected, _ = case
    rows, number = log_rows(spark, folder)
    valid, spans, want = valid_minutes(calendar_rows()), {}, {}
    blocked = {}
    for r in jobs.blocked_intervals(spark, folder).collect():
        blocked.setdefault(r.process_id, set()).update(range(number(r.block_start), number(r.block_end)))
    for pid, (first, _, _) in expected.items():
        runs = []
        for _, t, _, status in sorted((r for r in rows if r[0] == pid and r[1] is not None), key=sort_key):
            if not runs or runs[-1][0] != status:
                runs.append((status, t))
        for kpi, start, end in PAIRS:
            if first[start] is None or first[end] is None:
                continue
            a, b = sorted((first[start], first[end]))
            spans[kpi] = spans.get(kpi, 0) + 1
            for i, (status, t) in enumerate(runs):
                if a <= t < b and status in [s for s, _ in runs[:i]]:
                    until = min(b, runs[i + 1][1]) if i + 1 < len(runs) else b
                    row = want.setdefault((kpi, status), [set(), 0, 0])
                    row[0].add(pid)
                    row[1] += 1
                    row[2] += len(valid.intersection(range(t, until)) - blocked.get(pid, set())) * 60_000_000
    found = jobs.kpi_span_reopen_rate(spark, folder).collect()
    assert {(r.kpi, r.process_status): (r.spans, r.reopened, r.reopen_rate, r.returns, r.returned_us) for r in found} == {
        (kpi, status): (spans[kpi], len(of), len(of) / spans[kpi], n, us) for (kpi, status), (of, n, us) in want.items()}


def test_assembly_adds_interior_time_to_every_process(spark, case):
    folder, expected, _ = case
    rows, number = log_rows(spark, folder)
    blocked = {}
    for r in jobs.blocked_intervals(spark, folder).collect():
        blocked.setdefault(r.process_id, set()).update(range(number(r.block_start), number(r.block_end)))
    # Maximal stretches of valid minutes are the ranges; those that lie whole inside a span are its interior.
    valid, ranges = sorted(valid_minutes(calendar_rows())), []
    for m in valid:
        if ranges and ranges[-1][1] == m and m % 1440:
            ranges[-1][1] = m + 1
        else:
            ranges.append([m, m + 1])
    holder = lambda t: next(((a, b) for a, b in ranges if a <= t < b), None)
    for r in jobs.kpi_assembly_join(spark, folder).collect():
        first = expected[r.process_id][0]
        assert [number(r[m.lower()]) for m, _, _ in RULES] == [first[m] for m, _, _ in RULES]
        for kpi, start, end in PAIRS:
            us = None
            if first[start] is not None and first[end] is not None:
                lo, hi = sorted((first[start], first[end]))
                inner = [(a, b) for a, b in ranges if a >= lo and b <= hi and (a, b) not in (holder(lo), holder(hi))]
                us = sum(len(set(range(a, b)) - blocked.get(r.process_id, set())) for a, b in inner) * 60_000_000
            assert r[f"{kpi}_interior_us"] == us
    assert jobs.kpi_assembly_join(spark, folder).count() == len(expected)


def test_dwell_percentiles_lie_within_their_error(spark, case):
    values = {}
    for r in jobs.status_dwell_time(spark, case[0]).collect():
        values.setdefault(r.process_status, []).append(r.valid_us)
    found = {r.process_status: r for r in jobs.status_dwell_percentiles(spark, case[0]).collect()}
    assert set(found) == set(values)
    for status, of in values.items():
        assert found[status].processes == len(of)
        for p, v in zip((0.5, 0.9, 0.99), tuple(found[status])[2:]):
            assert v in of and sum(x <= v for x in of) >= (p - 0.01) * len(of) and sum(x < v for x in of) <= (p + 0.01) * len(of)


def test_history_has_a_version_per_change(spark):
    folder, day = tempfile.mkdtemp(prefix="workclock-history-"), lambda n: n and dt.date(2025, 1, n)
    loads = [("a", None, 1), ("a", 5, 1), ("a", 9, 2), ("a", 9, 2), ("a", 12, None), ("a", 15, 1), ("a", 20, 1), ("b", 5, 3), ("b", 5, 4),
             ("b", 5, None), ("b", 9, 4)]
    rows = [(pid, *[None] * 6, value, 0, 0, 0, day(n)) for pid, n, value in loads]
    spark.createDataFrame(rows, schemas.KPI_FACTS).write.parquet(f"{folder}/process_kpi_facts.parquet")
    found = jobs.kpi_fact_history(spark, folder, out_dir=f"{folder}/out").collect()
    assert {(r.process_id, r.valid_from, r.valid_to, r.kpi_t1_t0) for r in found} == {
        ("a", None, day(9), 1), ("a", day(9), day(12), 2), ("a", day(12), day(15), None), ("a", day(15), None, 1), ("b", day(5), None, 4)}
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/out/contradictions").collect()] == [("b", day(5))]


def test_time_lost_counts_each_minute_under_its_reasons(spark, case):
    folder = case[0]
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    number = lambda t: (t - minute(0)) // dt.timedelta(minutes=1)
    valid = valid_minutes(calendar_rows())
    causes = {}
    for r in read("block_windows"):
        if r.process_id and r.block_start and r.block_end:
            of = causes.setdefault(r.process_id, {})
            of.setdefault(r.reason and r.reason.lower(), set()).update(range(number(r.block_start), number(r.block_end)))
    for r in jobs.blocked_intervals(spark, folder).collect():
        causes.setdefault(r.process_id, {}).setdefault("the log", set()).update(range(number(r.block_start), number(r.block_end)))
    want = {}
    for r in jobs.milestone_pivot(spark, folder).collect():
        for kpi, start, end in PAIRS:
            a, b = r[start.lower()], r[end.lower()]
            span = valid & set(range(number(min(a, b)), number(max(a, b)))) if a and b else set()
            of = causes.get(r.process_id, {})
            for reason in of.keys() - {"the log"}:
                lost = span & of[reason]
                if lost:
                    row = want.setdefault((kpi, reason), [0, 0, 0])
                    sole = lost.difference(*[of[other] for other in of if other != reason])
                    row[:] = row[0] + 1, row[1] + len(lost) * 60_000_000, row[2] + len(sole) * 60_000_000
    found = {(r.kpi, r.reason): [r.spans, r.lost_us, r.sole_us] for r in jobs.kpi_time_lost_by_reason(spark, folder).collect()}
    assert found == want and any(0 < row[2] < row[1] for row in want.values())


def test_restatement_lists_what_a_new_calendar_changes(spark):
    folder, out, load_date = data_dir("sf0.001"), tempfile.mkdtemp(prefix="workclock-restated-"), dt.date(2025, 9, 1)
    for run in range(2):
        changes = jobs.kpi_calendar_restatement(spark, folder, load_date=load_date, target=f"{out}/facts", out_dir=f"{out}/{run}")
        facts = {r.process_id: r for r in loads.read_facts(spark, f"{out}/facts").collect()}
        found = {(r.process_id, r.kpi): (r.minutes_before, r.minutes_after) for r in changes.collect()}
        assert set(facts) == {pid for pid, _ in found}
    rules, pairs = jobs._config(spark, folder)
    calendars = jobs._calendar(spark, folder), spark.read.parquet(f"{out}/1/valid_ranges.parquet")
    before, after = [{r.process_id: r for r in kpis.process_kpis(jobs._log(spark, folder), c, rules, pairs, load_date).collect()}
                     for c in calendars]
    assert found == {(pid, p.name): (before[pid][p.name], after[pid][p.name]) for pid in before for p in pairs
                     if before[pid][p.name] != after[pid][p.name]}
    assert found and all(facts[pid] == after[pid] for pid in facts)
    days = [{(r.day_id, r.valid_range_start_id, r.valid_range_end) for r in c.collect()} for c in calendars]
    assert days[1] - days[0] == {(dt.date(2025, 6, 14), 9, 17)} - days[0]
    assert {r[0] for r in days[0] - days[1]} <= {dt.date(2025, 5, 2), dt.date(2025, 6, 14)}
    same = {dt.date(2025, 5, 5): [r[1:] for r in days[0] if r[0] == dt.date(2025, 5, 5)]}
    assert jobs.kpi_calendar_restatement(spark, folder, same).count() == 0
