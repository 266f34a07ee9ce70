"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs at sf0.01 over the project's own tables, and over the small odd-rows copy
(nulls, repeats, repeated keys).
"""

from __future__ import annotations

import duckdb
import pytest

from pricewave import queries
from pricewave.reference_sql import REFERENCE_SQL
from tests.compare import mismatches
from tests.conftest import data_dir

TABLES = ("quotes", "sku_master", "category_rates", "yoy_history", "seller_quotes")


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, warehouse, folder, duck, name):
    fn = getattr(queries, name)
    try:
        df = fn(spark, folder, warehouse=warehouse)
    except TypeError:
        df = fn(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    bad = mismatches(got, want, rel=1e-9, abs_tol=1e-9)
    assert not bad, f"{name}: {len(bad)} differing rows, first: {bad[:3]}"
