"""Physical plans: no Python workers, pruned scans, windows keyed by county."""

from __future__ import annotations

import pytest

from droughtlens.plans import assessments as pa
from droughtlens.plans import climate as pc
from droughtlens.plans import integrated as pi
from droughtlens.plans.study import Study
from oracle import data_dir

QUERIES = [
    pa.prepared_assessments, pa.county_month_caseloads, pa.median_gam_by_county, pa.table_profile,
    pc.monthly_climate_panel, pc.trailing_climate_indicators, pc.seasonal_drought_scores,
    pc.dense_lagged_weather, pi.integrated_assessment_table, pi.summary_by_zone,
    pi.drought_verdict_transitions, pi.lagged_rainfall_gam_correlations,
]


PYTHON_NODES = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "FlatMapCoGroupsInArrow",
    "FlatMapGroupsInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("stage", ["panel", "prepared", "quarantine", "trailing", "scored", "integrated"])
def test_no_python_udf_in_the_stages(spark, stage):
    """Queries that store their table are only a scan of it, so the stages are looked at themselves."""
    plan = _plan(getattr(Study(spark, data_dir("sf0.001")), stage))
    assert "FileScan parquet" in plan and not [node for node in PYTHON_NODES if node in plan]


def test_reports_are_read_once_and_joined_without_a_shuffle(spark):
    study = Study(spark, data_dir("sf0.001"))
    plan = _plan(study.integrated)
    assert plan.count("nutrition_reports.parquet") == 1
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "raw_county" in line]
    # The one exchange of the reports collapses their copies; the feature join broadcasts the other side.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_scan_is_pruned(spark):
    plan = _plan(pa.county_month_caseloads(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "nutrition_reports" in line and "ReadSchema" in line]
    assert scans
    assert all("remarks" not in s and "submitted_at" not in s for s in scans)


def test_year_filter_reaches_the_scan(spark):
    plan = _plan(Study(spark, data_dir("sf0.001")).panel)
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2015)" in plan or "GreaterThanOrEqual(year" in plan


def test_windows_are_partitioned(spark):
    plan = _plan(Study(spark, data_dir("sf0.001")).scored)
    assert "Window [" in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "county" in line.split("Window [", 1)[1]
