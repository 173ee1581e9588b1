"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from helpers import as_multiset
from tidewatch.plans import jobs, warehouse
from tidewatch.plans.oracles import oracle_queries

TABLES = ("bus_messages", "raw_events", "processed_events", "anomalies", "hourly_aggregates")
REFERENCE = oracle_queries()


def _duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _job(name):
    return getattr(jobs, name, None) or getattr(warehouse, name, None)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, data_root, sample, name):
    tables_dir = os.path.join(data_root, sample)
    got = _job(name)(spark, tables_dir).collect()
    want = _duck(tables_dir).execute(REFERENCE[name]).fetchall()
    assert as_multiset(got) == as_multiset(want)


def test_every_reference_sql_has_a_job():
    assert REFERENCE, "no reference SQL found"
    for name in REFERENCE:
        assert callable(_job(name)), name
