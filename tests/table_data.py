"""Where the test tables lie, and how results are compared with SQL over them.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables.
"""

import os

import duckdb

TABLES = ["process_tracking", "valid_ranges", "milestone_rules", "kpi_pairs", "block_windows",
          "span_requests", "process_kpi_facts"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_for(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def as_multiset(rows):
    out = {}
    for r in rows:
        key = tuple(r)
        out[key] = out.get(key, 0) + 1
    return out
