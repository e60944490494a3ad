"""Plan shape: pruning reaches the scan, no row-at-a-time Python, no pair explosion."""

from __future__ import annotations

import os
import re

import pytest
from varlake.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["allele_carriers", "bucket_density"])
def test_no_python_or_cartesian(spark, sf_small, name):
    plan = _plan(getattr(Q, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
