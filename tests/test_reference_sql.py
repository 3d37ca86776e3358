"""Jobs compared with their reference SQL in DuckDB, on the smallest feed and on the odd-rows feed."""

import datetime as dt
import os

import duckdb
import pytest

from lakeward import jobs
from lakeward.plans import warehouse_sql
from tests.conftest import data_dir

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(warehouse_sql)
               if n.endswith("_SQL") and hasattr(jobs, n[: -len("_SQL")].lower()))
FOLDERS = ["sf0.001", "odd"]


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


@pytest.fixture(scope="module")
def duck():
    connections = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for table in ("order_extract", "raw_csv_lines", "extract_manifest"):
            path = os.path.join(data_dir(), folder, f"{table}.parquet")
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        connections[folder] = con
    return connections


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, duck, name, folder):
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), folder))
    got = sorted(repr(tuple(normalize(v) for v in r)) for r in df.collect())
    result = duck[folder].execute(getattr(warehouse_sql, name.upper() + "_SQL"))
    assert [d[0] for d in result.description] == df.columns
    want = sorted(repr(tuple(normalize(v) for v in r)) for r in result.fetchall())
    assert got == want
