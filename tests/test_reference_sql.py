"""Every report with reference SQL equals DuckDB's answer over the same stored tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duckdb_views
from logsieve.plans import warehouse

NAMES = warehouse.reference_sql_names()
SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duckdb_views(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, connections, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(warehouse, name)(spark, tables), connections[scale], warehouse.reference_sql(name))


def test_every_reference_has_a_report():
    for name in NAMES:
        assert callable(getattr(warehouse, name))
