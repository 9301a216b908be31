"""Plan shape: pruned scans, one shuffle where one suffices, no Python evaluation."""

from __future__ import annotations

import re

from tallyscope.plans import areas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_area_ranking_reads_four_columns(spark, sf001):
    plan = _plan(areas.growth_ranking(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(set(s.replace(" ", "").split(",")) <= {"record_id", "period", "stusab", "p0010001"} for s in [re.sub(r"#\d+L?", "", x) for x in scans])
    assert "PushedFilters: [IsNotNull(stusab)" in plan
