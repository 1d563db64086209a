"""KPIs restated after misspelt log rows are mended, on a small made-up log."""

import datetime as dt
import tempfile

from workclock import jobs, schemas
from workclock.plans import loads

DAY, LOAD = dt.date(2025, 3, 3), dt.date(2025, 9, 1)


def at(hour):
    return dt.datetime(2025, 3, 3, hour)


#: (process, hour, content, status)
EVENTS = [
    ("whole", 8, "ACTION_2", "STATUS_1"), ("whole", 9, "ACTION_2", "STATUS_2"),
    ("case", 8, "ACTION_2", "STATUS_1"), ("case", 10, "action_2 ", "Status_2"),
    ("held", 8, "ACTION_2", "STATUS_1"), ("held", 9, "X", "BLOCK"), ("held", 11, "X", "　block"),
    ("held", 12, "ACTION_2", "STATUS_2"),
    ("split", 8, "ACTION_2", "STATUS_1"), ("split \t", 11, "ACTION_2", "STATUS_2"),
    (" alone", 8, "ACTION_2", "STATUS_1"), (" alone", 12, "ACTION_2", "STATUS_2"),
    ("CASE", 8, "ACTION_2", "STATUS_1"), ("word", 8, "ACTION_2", "STATUS_1"), ("word", 9, "ACTION_2", "blocked"),
    ("  ", 8, "ACTION_2", "STATUS_1"), (None, 9, None, None), ("odd", 9, " ", None),
]


def write_case(spark, events):
    folder = tempfile.mkdtemp(prefix="workclock-spellings-")
    tables = {
        "process_tracking": [(p, at(h), c, s, None, at(h)) for p, h, c, s in events],
        "valid_ranges": [(DAY, 7, 20)],
        "milestone_rules": [(f"T{i}", "ACTION_2", f"STATUS_{i + 1}") for i in range(6)],
        "kpi_pairs": [(f"kpi_t{b}_t{a}", f"T{a}", f"T{b}") for a, b in ((0, 1), (0, 2), (0, 3), (4, 5))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def fact(process_id, minutes, day=dt.date(2025, 8, 1)):
    return (process_id, *[None] * 6, minutes, None, None, None, day)


def test_mended_rows_restate_their_processes(spark):
    folder = write_case(spark, EVENTS + EVENTS[3:5])
    target = f"{folder}/facts"
    old = [fact("whole", 60), fact("split \t", None), fact(" alone", 240), fact("whole ", 1), fact("gone", 7), fact("gone ", 8)]
    loads.append_facts(spark.createDataFrame(old, schemas.KPI_FACTS), target)
    tables = []
    for run in range(2):
        changes = jobs.kpi_spelling_restatement(spark, folder, LOAD, target, f"{folder}/{run}")
        assert {tuple(r) for r in changes.collect()} == {
            ("case", "kpi_t1_t0", None, 120), ("held", "kpi_t1_t0", 240, 120), ("split", "kpi_t1_t0", None, 180),
            ("alone", "kpi_t1_t0", None, 240)}
        tables.append(sorted((r.process_id, r.kpi_t1_t0, r.insert_date) for r in loads.read_facts(spark, target).collect()))
    assert tables[0] == tables[1] == sorted([
        ("alone", 240, LOAD), ("case", 120, LOAD), ("held", 120, LOAD), ("split", 180, LOAD), ("gone", 7, dt.date(2025, 8, 1)),
        ("whole", 60, LOAD)])


def test_a_mended_log_changes_nothing(spark):
    folder = write_case(spark, EVENTS)
    mended = jobs.ev_src.mended_spellings(jobs._raw_log(spark, folder))
    again = jobs.ev_src.mended_spellings(mended)
    assert again.where("mended").count() == 0
    rows = {(r.process_id, r.event_datetime.hour, r.content, r.process_status) for r in mended.where("mended").collect()}
    assert rows == {("case", 10, "ACTION_2", "STATUS_2"), ("held", 11, "X", "BLOCK"), ("split", 11, "ACTION_2", "STATUS_2"),
                    ("alone", 8, "ACTION_2", "STATUS_1"), ("alone", 12, "ACTION_2", "STATUS_2"), ("word", 9, "ACTION_2", "BLOCKED"),
                    (None, 8, "ACTION_2", "STATUS_1"), ("odd", 9, None, None)}
