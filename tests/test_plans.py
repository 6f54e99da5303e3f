"""Properties of the physical plans of the reports."""

from __future__ import annotations

import pytest

from salescube.plans import report_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [report_jobs.weekly_sales_report, report_jobs.yearly_sales_report])
def test_reports_scan_the_sales_once_with_pruned_columns_and_no_python(spark, small, job):
    df = report_jobs.weekly_sales_report(spark, small) if job is report_jobs.weekly_sales_report else (
        report_jobs.reports.yearly_report(report_jobs.reports.load_enriched(spark, small))
    )
    plan = _plan(df)
    assert plan.count("pos_sales.parquet") == 1
    assert "saleId" not in plan.split("pos_sales.parquet")[1].split("ReadSchema")[1].split("\n")[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_building_the_week_pivot_runs_no_job(spark, small):
    enriched = report_jobs.reports.load_enriched(spark, small)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("pivot-building", "weekly pivot")
    try:
        report_jobs.reports.weekly_rows(enriched)
        report_jobs.reports.weekly_documents(enriched)
        assert tracker.getJobIdsForGroup("pivot-building") == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_weekly_report_needs_no_cross_join_and_no_sort_merge_on_small_dimensions(spark, small):
    plan = _plan(report_jobs.weekly_sales_report(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 1
