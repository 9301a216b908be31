"""Raking, the learned model, approximate counts and quantiles, and robust outliers."""

from __future__ import annotations

import statistics
from tallyscope.plans import areas


def test_approx_distinct_units_within_five_percent(spark, duck, sf001):
    got = {(r.period, r.stusab): r.units for r in areas.approx_distinct_units(spark, sf001).collect()}
    exact = duck.sql(
        "SELECT period, stusab, count(DISTINCT logrecno) FROM coded_records WHERE stusab IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for period, stusab, n in exact:
        assert abs(got[(period, stusab)] - n) <= 0.05 * n
