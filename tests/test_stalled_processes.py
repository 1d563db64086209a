"""Stalled processes of a streamed log, against a count of working minutes.  All events are made up for the test."""

import random
import tempfile

import pytest

from workclock import jobs, schemas
from workclock.streaming import jobs as streams

from test_bruteforce import PAIRS, RULES, calendar_rows, make_log, minute, valid_minutes


def folder_with(spark, **tables):
    folder = tempfile.mkdtemp(prefix="workclock-stalls-")
    for name, rows in {"valid_ranges": calendar_rows(), "milestone_rules": RULES, "kpi_pairs": PAIRS, **tables}.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def add_file(spark, folder, rows):
    rows = [(pid, minute(t), content, status, None, None) for pid, t, content, status in rows]
    spark.createDataFrame(rows, schemas.EVENT_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/process_tracking.parquet")


def plain_stalls(rows, blocked, valid, allowed):
    now = max(t for _, t, _, _ in rows if t is not None)
    times, done = {}, {}
    for pid, t, content, status in rows:
        if pid is not None and t is not None:
            times.setdefault(pid, set()).add(t)
            if (content, status) == RULES[-1][1:]:
                done[pid] = min(t, done.get(pid, t))
    out = set()
    for pid, of in times.items():
        of = sorted(of)
        for since, following in zip(of, [*of[1:], None]):
            good = [m for m in range(since, now if following is None else following) if m in valid and m not in blocked.get(pid, ())]
            if len(good) >= allowed and since < done.get(pid, now + 1):
                out.add((pid, minute(since), minute(good[allowed - 1] + 1), minute(following)))
    return out


def test_stream_with_late_events_and_a_restart(spark):
    rng, rows = random.Random(6), make_log(21, 60)
    rng.shuffle(rows)
    folder, out, allowed = folder_with(spark), tempfile.mkdtemp(prefix="workclock-stalls-out-"), 200
    for part in (rows[:300], rows[300:320], rows[320:]):
        add_file(spark, folder, part)
        # Each call goes on where the one before it stopped.
        found = streams.stalled_processes(spark, folder, allowed, out_dir=out, files_per_trigger=1)
    number = lambda t: int((t - minute(0)).total_seconds() // 60)
    blocked = {}
    for r in jobs.blocked_intervals(spark, folder).collect():
        blocked.setdefault(r.process_id, set()).update(range(number(r.block_start), number(r.block_end)))
    want = plain_stalls(rows, blocked, valid_minutes(calendar_rows()), allowed)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert len({r[3] is None for r in want}) == 2
    again = streams.stalled_processes(spark, folder, allowed, out_dir=out)
    assert set(map(tuple, again.collect())) == want


def test_reports_come_in_time_and_are_corrected(spark):
    nine = lambda day: (day - 1) * 24 * 60 + 9 * 60
    folder, out = folder_with(spark), tempfile.mkdtemp(prefix="workclock-stalls-out-")
    batches = [[("quiet", nine(1), "x", "ACTIVE")], [("other", nine(2), "x", "ACTIVE")], [("other", nine(3), "x", "ACTIVE")],
               [("quiet", nine(2) + 60, "x", "ACTIVE")], [("quiet", nine(1) + 60, "x", "ACTIVE")]]
    for rows in batches:
        add_file(spark, folder, rows)
        found = streams.stalled_processes(spark, folder, 480, out_dir=out, files_per_trigger=1)
    reports = [(r.batch, r.process_id, r.silent_since, r.resumed_at, r.withdrawn) for r in streams.stall_reports(spark, out).collect()]
    # Eight working hours fill a day.  Batch 3 tells when the process went on; batch 4 that it had gone on earlier, and that an
    # hour later it fell silent for eight hours again.
    assert sorted(reports, key=str) == [
        (1, "quiet", minute(nine(1)), None, False), (2, "other", minute(nine(2)), minute(nine(3)), False),
        (3, "quiet", minute(nine(1)), minute(nine(2) + 60), False),
        (4, "quiet", minute(nine(1) + 60), minute(nine(2) + 60), False), (4, "quiet", minute(nine(1)), None, True)]
    assert {tuple(r)[:2] for r in found.where("process_id = 'quiet'").collect()} == {("quiet", minute(nine(1) + 60))}


def test_parameters(spark):
    with pytest.raises(ValueError):
        streams.stalled_processes(spark, "", 0)
