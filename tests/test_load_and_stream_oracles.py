"""Loading, season, current-sales and streaming jobs against check SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from salescube.plans import audits, loading, report_jobs, requests, seasonal
from salescube.streaming import jobs as streaming

CASES = [
    (loading.sales_load_with_quarantine, loading.SALES_LOAD_WITH_QUARANTINE_SQL),
    (loading.typed_sales_table_by_year, loading.TYPED_SALES_TABLE_BY_YEAR_SQL),
    (loading.yearly_report_current_sales, loading.YEARLY_REPORT_CURRENT_SALES_SQL),
    (loading.weekly_report_current_sales, loading.WEEKLY_REPORT_CURRENT_SALES_SQL),
    (loading.weekly_report_partition_overwrite, loading.WEEKLY_REPORT_PARTITION_OVERWRITE_SQL),
    (requests.report_request_validation, requests.REPORT_REQUEST_VALIDATION_SQL),
    (seasonal.calendar_season_inference, seasonal.CALENDAR_SEASON_INFERENCE_SQL),
    (seasonal.weekly_sales_report_week_of_year, seasonal.WEEKLY_SALES_REPORT_WEEK_OF_YEAR_SQL),
    (seasonal.store_week_profile, seasonal.STORE_WEEK_PROFILE_SQL),
    (audits.weekly_yearly_reconciliation, audits.WEEKLY_YEARLY_RECONCILIATION_SQL),
    (streaming.streaming_segment_week_totals, report_jobs.SEGMENT_WEEK_TOTALS_SQL),
    (streaming.streaming_yearly_report, report_jobs.YEARLY_SALES_REPORT_SQL),
    (streaming.streaming_late_cutoff_daily_totals, streaming.STREAMING_LATE_CUTOFF_DAILY_TOTALS_SQL),
    (streaming.streaming_load_monitor, streaming.STREAMING_LOAD_MONITOR_SQL),
]
# On the main tables rows equal in sale id and load time are copies, so any one of them
# represents the group; the odd tables break that promise on purpose.
PROMISE_CASES = [
    (loading.sales_upsert_current, loading.SALES_UPSERT_CURRENT_SQL),
    (streaming.streaming_sales_dedup, streaming.STREAMING_SALES_DEDUP_SQL),
    (streaming.streaming_new_product_alerts, streaming.STREAMING_NEW_PRODUCT_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", PROMISE_CASES, ids=[c[0].__name__ for c in PROMISE_CASES])
def test_job_matches_check_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), sql, small)
