"""Jobs against their DuckDB statements, on the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from varlake.plans import queries as Q
from varlake.plans import reference_sql as R


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_import_status_counts(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = Q.import_status(spark, tables).drop("update_date")
    assert_same(got, duck(tables), R.IMPORT_STATUS_COUNTS_SQL)
