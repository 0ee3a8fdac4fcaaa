"""Results that SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from quire.plans import reports, resumable
from quire.plans.sql import oracle_queries
from quire.streaming import incremental

TABLES = ["earlier_files", "article_files", "text_files", "manifest_lines", "field_specs", "article_records", "legacy_records"]
ORACLES = oracle_queries()


def normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if hasattr(value, "asDict") or isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = sorted((normal(r) for r in con.execute(ORACLES[name]).fetchall()), key=repr)
    module = next(m for m in (reports, incremental, resumable) if hasattr(m, name))
    got = sorted((normal(r) for r in getattr(module, name)(spark, folder).collect()), key=repr)
    assert got == expected
