"""Year comparisons, product classes and the complete report against their check SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from salescube.plans import comparisons, complete_report
from salescube.sources import SALES_TABLE, read_raw

CASES = [
    (comparisons.revenue_change_bridge, comparisons.REVENUE_CHANGE_BRIDGE_SQL),
    (comparisons.like_for_like_growth, comparisons.LIKE_FOR_LIKE_GROWTH_SQL),
    (comparisons.product_abc_classes, comparisons.PRODUCT_ABC_CLASSES_SQL),
    (complete_report.complete_sales_report, complete_report.COMPLETE_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same_rows(job(spark, odd), sql, odd) > 0


def test_effects_add_up_to_the_change(spark, small):
    for r in comparisons.revenue_change_bridge(spark, small).collect():
        effects = r.volumeEffect + r.priceEffect + r.newProducts + r.droppedProducts + r.otherEffect
        assert effects == pytest.approx(r.net - r.prevNet, abs=0.01)


def test_complete_report_counts_every_sale_once(spark, small):
    counted = sum(r.sales for r in complete_report.complete_sales_report(spark, small).collect())
    assert counted == read_raw(spark, small, SALES_TABLE).select("saleId").distinct().count()
