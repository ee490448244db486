"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from txnlens.plans import queries
from txnlens.plans.reference_sql import REFERENCE_SQL

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, test_data_dir, folder, name):
    data_dir = f"{test_data_dir}/{folder}"
    result = getattr(queries, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert_same_rows(result, cols, rows)
