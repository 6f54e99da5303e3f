"""Audits and analyses against check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from salescube.plans import analytics, audits, estimates

CASES = [
    (audits.sales_number_parse_audit, audits.SALES_NUMBER_PARSE_AUDIT_SQL),
    (audits.dimension_key_duplicates, audits.DIMENSION_KEY_DUPLICATES_SQL),
    (audits.unmatched_sales_audit, audits.UNMATCHED_SALES_AUDIT_SQL),
    (audits.unique_key_collisions, audits.UNIQUE_KEY_COLLISIONS_SQL),
    (audits.load_delay_histogram, audits.LOAD_DELAY_HISTOGRAM_SQL),
    (audits.sale_corrections_audit, audits.SALE_CORRECTIONS_AUDIT_SQL),
    (audits.calendar_validation, audits.CALENDAR_VALIDATION_SQL),
    (audits.label_variants, audits.LABEL_VARIANTS_SQL),
    (analytics.yoy_segment_growth, analytics.YOY_SEGMENT_GROWTH_SQL),
    (analytics.top_segments_per_year, analytics.TOP_SEGMENTS_PER_YEAR_SQL),
    (analytics.channel_mix_by_division, analytics.CHANNEL_MIX_BY_DIVISION_SQL),
    (analytics.country_yearly_sales, analytics.COUNTRY_YEARLY_SALES_SQL),
    (analytics.division_rollup, analytics.DIVISION_ROLLUP_SQL),
    (analytics.store_yearly_ranking, analytics.STORE_YEARLY_RANKING_SQL),
    (analytics.best_sellers_per_week, analytics.BEST_SELLERS_PER_WEEK_SQL),
    (analytics.average_selling_price, analytics.AVERAGE_SELLING_PRICE_SQL),
    (analytics.returns_by_segment, analytics.RETURNS_BY_SEGMENT_SQL),
    (analytics.cumulative_weekly_net, analytics.CUMULATIVE_WEEKLY_NET_SQL),
    (analytics.moving_average_4_weeks, analytics.MOVING_AVERAGE_4_WEEKS_SQL),
    (analytics.segment_week_anomalies, analytics.SEGMENT_WEEK_ANOMALIES_SQL),
    (analytics.weeks_without_sales, analytics.WEEKS_WITHOUT_SALES_SQL),
    (analytics.product_first_sale, analytics.PRODUCT_FIRST_SALE_SQL),
    (analytics.channel_week_totals, analytics.CHANNEL_WEEK_TOTALS_SQL),
    (analytics.store_week_totals, analytics.STORE_WEEK_TOTALS_SQL),
    (analytics.late_sales_restatement, analytics.LATE_SALES_RESTATEMENT_SQL),
    (estimates.approx_distinct_products_per_segment, estimates.APPROX_DISTINCT_PRODUCTS_PER_SEGMENT_SQL),
    (estimates.approx_top_products_by_units, estimates.APPROX_TOP_PRODUCTS_BY_UNITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
