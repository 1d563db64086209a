"""Golden cases: hand-checked KPI values on a small office calendar.

The calendar is January 2024, Monday to Friday 9-13 and 14-18, Saturday 9-12,
closed on Sundays and on the 15th.  Each case is one made-up process whose log
has one event per milestone, a BLOCK event at each end of each blocked run and
an ACTIVE event one second after each run (unless the case says otherwise).
"""

import datetime as dt

import pytest

from workclock import schemas
from workclock.functions.time import epoch_us
from workclock.operators import breakdown as bd
from workclock.operators import calendar as cal
from workclock.operators import milestones as ms
from workclock.operators import runs
from workclock.operators.calendar import WorkingClock
from workclock.operators.intervals import merge_intervals
from workclock.operators.net_time import net_working_time
from workclock.plans import kpis

MON, TUE, WED, FRI, MON2 = (dt.date(2024, 1, d) for d in (1, 2, 3, 5, 8))
LOAD = dt.date(2024, 2, 1)

RULES = [("T0", "ACTION_2", "STATUS_1"), ("T1", "ACTION_2", "STATUS_2"), ("T2", "ACTION_2", "STATUS_3"),
         ("T3", "ACTION_2", "STATUS_4"), ("T4", "ACTION_3", "STATUS_5"), ("T5", "ACTION_4", "STATUS_6")]
PAIRS = [("kpi_t1_t0", "T0", "T1"), ("kpi_t2_t0", "T0", "T2"), ("kpi_t3_t0", "T0", "T3"), ("kpi_t5_t4", "T4", "T5")]
ENDS = {"kpi_t1_t0": ("T0", "T1"), "kpi_t2_t0": ("T0", "T2"), "kpi_t3_t0": ("T0", "T3"), "kpi_t5_t4": ("T4", "T5")}


def at(day, hh, mm=0, ss=0):
    return dt.datetime.combine(day, dt.time(hh, mm, ss))


# (case, kpi, start, end, blocked runs, expected minutes, options)
CASES = [
    ("G01", "kpi_t1_t0", at(MON, 9, 15), at(MON, 10, 45), [], 90, {}),
    ("G02", "kpi_t1_t0", at(MON, 12), at(MON, 15), [], 120, {}),
    ("G03", "kpi_t2_t0", at(MON, 10), at(WED, 15, 30), [], 1230, {}),
    ("G04", "kpi_t3_t0", at(FRI, 17), at(MON2, 9, 30), [], 270, {}),
    ("G05", "kpi_t1_t0", at(MON, 7), at(MON, 20), [], 480, {}),
    ("G06", "kpi_t1_t0", at(MON, 13, 10), at(MON, 13, 50), [], 0, {}),
    ("G07", "kpi_t5_t4", at(MON, 9), at(MON, 12), [(at(MON, 10), at(MON, 10, 30))], 150, {}),
    ("G08", "kpi_t1_t0", at(MON, 10), at(MON, 15), [(at(MON, 11), at(MON, 11, 30))], 210, {}),
    ("G09", "kpi_t1_t0", at(MON, 12), at(MON, 17), [(at(MON, 15), at(MON, 15, 45))], 195, {}),
    ("G10", "kpi_t1_t0", at(MON, 12), at(WED, 10), [(at(MON, 16), at(TUE, 15))], 420, {}),
    ("G11", "kpi_t1_t0", at(MON, 9), at(MON, 11), [(at(MON, 10), None)], 120, {}),
    ("G12", "kpi_t1_t0", at(MON, 9), at(MON, 11), [(at(MON, 11, 30), at(MON, 12))], 120, {"no_after": True}),
    ("G13", "kpi_t1_t0", at(MON, 11), at(MON, 10), [], -60, {}),
    ("G14", "kpi_t1_t0", at(MON, 10), None, [], None, {}),
    ("G15", "kpi_t2_t0", None, at(MON, 15), [], None, {}),
    ("G16", "kpi_t1_t0", at(MON, 9), at(MON, 12),
     [(at(MON, 9, 30), at(MON, 9, 40)), (at(MON, 10), at(MON, 10, 30))], 140, {}),
    ("G17", "kpi_t1_t0", at(MON, 10), at(MON, 15), [(at(MON, 12), at(MON, 13, 30))], 180, {}),
    ("G18", "kpi_t1_t0", at(MON, 12), at(TUE, 11), [(at(MON, 19), at(TUE, 10))], 360, {}),
    ("G19", "kpi_t1_t0", at(MON, 12), at(TUE, 10), [(at(MON, 15), at(MON, 15, 30))], 330, {}),
    ("G20", "kpi_t1_t0", at(MON, 12), at(TUE, 10),
     [(at(MON, 15), at(MON, 15, 30)), (at(MON, 16), at(MON, 16, 30))], 300, {}),
    ("G21", "kpi_t1_t0", at(MON, 10), at(MON, 18), [], 420, {}),
    ("G22", "kpi_t1_t0", at(MON, 12), at(TUE, 10), [(at(MON, 14), at(MON, 18))], 120, {}),
    ("G23", "kpi_t5_t4", at(MON, 10), at(MON, 15), [(at(MON, 11), at(MON, 11, 30))], 210, {}),
    ("G24", "kpi_t1_t0", at(MON, 9), at(MON, 12),
     [(at(MON, 8), at(MON, 8, 30)), (at(MON, 10), at(MON, 10, 30))], 150, {}),
    ("G25", "kpi_t1_t0", at(MON, 9), at(MON, 12),
     [(at(MON, 9, 30), at(MON, 9, 40)), (at(MON, 11), at(MON, 11, 10))], 160, {"null_after_first": True}),
    ("G26", "kpi_t1_t0", at(MON, 16), at(MON, 10), [], -300, {}),
    ("G27", "kpi_t1_t0", at(MON, 9), at(MON, 9, 10, 20), [(at(MON, 9, 2), at(MON, 9, 3, 40))], 9, {}),
    ("G28", "kpi_t1_t0", at(MON, 9), at(MON, 9, 2, 30), [], 3, {}),
]


def office_calendar(spark):
    rows = []
    for d in range(1, 32):
        day = dt.date(2024, 1, d)
        if d == 15 or day.weekday() == 6:
            continue
        ranges = [(9, 12)] if day.weekday() == 5 else [(9, 13), (14, 18)]
        rows += [(day, s, e) for s, e in ranges]
    return spark.createDataFrame(rows, schemas.CALENDAR)


def golden_log(spark):
    rule = {m: (c, s) for m, c, s in RULES}
    rows = []
    for case, kpi, start, end, blocks, _, opts in CASES:
        m0, m1 = ENDS[kpi]
        for m, t in ((m0, start), (m1, end)):
            if t is not None:
                rows.append((case, t, rule[m][0], rule[m][1]))
        for i, (bs, be) in enumerate(blocks):
            rows.append((case, bs, "ACTION_1", "BLOCK"))
            last = bs
            if be is not None:
                rows.append((case, be, "ACTION_1", "BLOCK"))
                last = be
            if opts.get("no_after"):
                continue
            if opts.get("null_after_first") and i == 0:
                rows.append((case, last + dt.timedelta(seconds=1), "ACTION_1", None))
                rows.append((case, at(MON, 10), "ACTION_1", "ACTIVE"))
            else:
                rows.append((case, last + dt.timedelta(seconds=1), "ACTION_1", "ACTIVE"))
    schema = "process_id string, event_datetime timestamp_ntz, content string, process_status string"
    return spark.createDataFrame(rows, schema)


def config():
    return [ms.Rule(*r) for r in RULES], [ms.KpiPair(*p) for p in PAIRS]


@pytest.fixture(scope="module")
def golden(spark):
    return golden_log(spark), office_calendar(spark)


def expected():
    return {(c, k): v for c, k, _, _, _, v, _ in CASES}


def test_process_kpis_golden(spark, golden):
    log, calendar = golden
    rules, pairs = config()
    rows = kpis.process_kpis(log, calendar, rules, pairs, LOAD).collect()
    got = {(r["process_id"], k): r[k] for r in rows for k in ENDS}
    for key, value in expected().items():
        assert got[key] == value, key
    assert all(r["insert_date"] == LOAD for r in rows)


def test_process_kpis_golden_with_tiny_buckets(spark, golden):
    log, calendar = golden
    rules, pairs = config()
    rows = kpis.process_kpis(log, calendar, rules, pairs, LOAD, split_us=60_000_000).collect()
    got = {(r["process_id"], k): r[k] for r in rows for k in ENDS}
    for key, value in expected().items():
        assert got[key] == value, key


def test_breakdown_golden(spark, golden):
    log, calendar = golden
    rules, pairs = config()
    sp = ms.spans(ms.milestone_pivot(log, rules), rules, pairs)
    out = bd.span_breakdown(sp, cal.merged_ranges(calendar), WorkingClock.build(calendar),
                            runs.blocked_intervals_us(log)).collect()
    got = {(r["process_id"], r["kpi"]): r for r in out}
    for (case, kpi), value in expected().items():
        if value is None:
            assert (case, kpi) not in got
            continue
        r = got[(case, kpi)]
        assert r["minutes"] == value, case
        parts = r["head_us"] - r["head_blocked_us"] + r["tail_us"] - r["tail_blocked_us"] + r["interior_us"] + r["same_us"]
        assert r["gross_us"] >= parts >= 0


def supplied_case(spark, span, windows):
    calendar = office_calendar(spark)
    spans = spark.createDataFrame([(1, "P", span[0], span[1])],
                                  "request_id long, process_id string, span_start timestamp_ntz, span_end timestamp_ntz")
    w = spark.createDataFrame([("P", s, e) for s, e in windows],
                              "process_id string, block_start timestamp_ntz, block_end timestamp_ntz")
    raw = w.select("process_id", epoch_us("block_start").alias("bs_us"), epoch_us("block_end").alias("be_us"))
    blocks = merge_intervals(raw, "process_id", "bs_us", "be_us")
    return net_working_time(spans, WorkingClock.build(calendar), blocks, ["request_id", "process_id"]).first()


def test_supplied_block_covering_span(spark):
    r = supplied_case(spark, (at(MON, 10), at(MON, 11)), [(at(MON, 9, 30), at(MON, 11, 30))])
    assert r["minutes"] == 0 and r["gross_us"] == r["blocked_us"] == 3_600_000_000


def test_supplied_overlapping_blocks(spark):
    r = supplied_case(spark, (at(MON, 9), at(MON, 12)),
                      [(at(MON, 10), at(MON, 11)), (at(MON, 10, 30), at(MON, 11, 30))])
    assert r["minutes"] == 90


def test_reversed_span_is_negated(spark):
    fwd = supplied_case(spark, (at(MON, 12), at(TUE, 10)), [])
    back = supplied_case(spark, (at(TUE, 10), at(MON, 12)), [])
    assert fwd["minutes"] == -back["minutes"] == 360
