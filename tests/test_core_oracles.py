"""Core jobs against check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from salescube.plans import inputs, report_jobs
from salescube.sources import typed

CASES = [
    (inputs.typed_sales, typed.TYPED_SALES_SQL),
    (inputs.typed_calendar, typed.TYPED_CALENDAR_SQL),
    (inputs.typed_store, typed.TYPED_STORE_SQL),
    (inputs.typed_product, typed.TYPED_PRODUCT_SQL),
    (inputs.star_inputs_load, typed.TYPED_STORE_SQL),
    (inputs.calendar_week_tags, typed.CALENDAR_WEEK_TAGS_SQL),
    (inputs.week_domain, typed.WEEK_DOMAIN_SQL),
    (inputs.division_filter, inputs.DIVISION_FILTER_SQL),
    (inputs.division_semi_join, inputs.DIVISION_SEMI_JOIN_SQL),
    (inputs.sales_with_calendar, inputs.SALES_WITH_CALENDAR_SQL),
    (inputs.enriched_sales, inputs.ENRICHED_SALES_SQL),
    (inputs.weekly_store_product_totals, inputs.WEEKLY_STORE_PRODUCT_TOTALS_SQL),
    (inputs.yearly_store_product_totals, inputs.YEARLY_STORE_PRODUCT_TOTALS_SQL),
    (inputs.store_product_week_grid, inputs.STORE_PRODUCT_WEEK_GRID_SQL),
    (report_jobs.yearly_sales_report, report_jobs.YEARLY_SALES_REPORT_SQL),
    (report_jobs.yearly_sales_report_divisions, report_jobs.YEARLY_SALES_REPORT_DIVISIONS_SQL),
    (report_jobs.distinct_segments, report_jobs.DISTINCT_SEGMENTS_SQL),
    (report_jobs.segment_week_totals, report_jobs.SEGMENT_WEEK_TOTALS_SQL),
    (report_jobs.fill_missing_weeks, report_jobs.FILL_MISSING_WEEKS_SQL),
    (report_jobs.net_sales_week_pivot, report_jobs.NET_SALES_WEEK_PIVOT_SQL),
    (report_jobs.units_week_series, report_jobs.UNITS_WEEK_SERIES_SQL),
    (report_jobs.weekly_sales_report, report_jobs.WEEKLY_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES[-4:], ids=[c[0].__name__ for c in CASES[-4:]])
def test_report_matches_check_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), sql, small)


def test_nested_documents_flatten_to_the_weekly_rows(spark, odd):
    documents = report_jobs.weekly_report(spark, odd)
    series = documents.schema["dataRows"].dataType.elementType
    assert [f.name for f in series.fields] == ["dataRowId", "dataRow"]
    labels = {tuple(r.labels) for r in documents.selectExpr("transform(dataRows, x -> x.dataRowId) AS labels").collect()}
    assert labels == {("Net Sales", "Sales Units")}
    assert_same_rows(report_jobs.reports.flatten_documents(documents), report_jobs.WEEKLY_SALES_REPORT_SQL, odd)
