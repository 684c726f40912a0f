"""Each job against its DuckDB statement, as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from starmart.plans import duckdb_sql, jobs
from starmart.sources.tables import SOURCE_SCHEMAS

from .conftest import data_root


def _normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _rows(rows):
    return Counter(tuple(_normal(v) for v in r) for r in rows)


def _connect(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in SOURCE_SCHEMAS:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck():
    folder = f"{data_root()}/odd"
    con = _connect(folder)
    yield folder, con
    con.close()


@pytest.fixture(scope="module")
def duck_sf001():
    folder = f"{data_root()}/sf0.01"
    con = _connect(folder)
    yield folder, con
    con.close()


# Results of over a million rows are compared on the smallest folder only.
LARGE = {"cube_all_views"}


def _compare(spark, folder, con, job):
    got = getattr(jobs, job)(spark, folder)
    want = con.sql(duckdb_sql.JOB_STATEMENTS[job])
    assert got.columns == want.columns
    assert _rows(got.collect()) == _rows(want.fetchall())


@pytest.mark.parametrize("job", sorted(set(duckdb_sql.JOB_STATEMENTS) - LARGE))
def test_job_matches_statement(spark, duck, job):
    folder, con = duck
    _compare(spark, folder, con, job)


@pytest.mark.parametrize("job", ["rollup_sales", "crosstab_report", "feed_file_report",
                                 "load_star", "rejected_sales", "top_articles_per_state"])
def test_headline_jobs_at_scale(spark, duck_sf001, job):
    folder, con = duck_sf001
    _compare(spark, folder, con, job)


@pytest.mark.parametrize("job", sorted(LARGE))
def test_large_job_matches_statement(spark, job):
    folder = f"{data_root()}/sf0.001"
    con = _connect(folder)
    _compare(spark, folder, con, job)
    con.close()
