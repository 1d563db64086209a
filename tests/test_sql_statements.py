"""Each query with a SQL statement beside its code equals that statement (DuckDB) on the sf0.01 and odd tables."""

import datetime as dt
from pathlib import Path

import pytest

import workclock
from workclock import jobs
from workclock.streaming import jobs as streaming_jobs

from table_data import as_multiset, data_dir, duck_for

SQL_FILES = sorted(Path(workclock.__file__).parent.rglob("*.sql"))
JOB_NAMES = {"net_working_time": "net_working_time_job"}


DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_equals_its_sql_statement(spark, sql_file, dataset):
    name = sql_file.stem
    sf_dir = data_dir(dataset)
    if not Path(sf_dir).is_dir():
        pytest.skip(f"no {dataset} tables")
    job = getattr(jobs, JOB_NAMES.get(name, name), None) or getattr(streaming_jobs, name)
    kwargs = {"load_date": dt.date.today()} if "load_date" in job.__code__.co_varnames else {}
    got = job(spark, sf_dir, **kwargs)
    expected = duck_for(sf_dir).sql(sql_file.read_text())
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    a, b = as_multiset(got.collect()), as_multiset(expected.fetchall())
    only_spark = {k: v for k, v in a.items() if b.get(k) != v}
    only_sql = {k: v for k, v in b.items() if a.get(k) != v}
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
