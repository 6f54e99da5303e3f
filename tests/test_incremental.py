"""Incremental refresh of the yearly report over load days."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from salescube.plans import incremental, report_jobs
from salescube.sources import CALENDAR_TABLE, PRODUCT_TABLE, SALES_TABLE, STORE_TABLE, table_path


def _copy_inputs(spark, source, target, sales_filter=None):
    for name in (CALENDAR_TABLE, STORE_TABLE, PRODUCT_TABLE):
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(target, name))
    sales = spark.read.parquet(table_path(source, SALES_TABLE))
    if sales_filter is not None:
        sales = sales.where(sales_filter)
    sales.write.parquet(table_path(target, SALES_TABLE))


def test_refresh_over_arriving_load_days_equals_full_report(spark, odd, workdir):
    cut = "2020-06-30 00:00:00"
    early, full = f"{workdir}/early", f"{workdir}/full"
    _copy_inputs(spark, odd, early, F.col("loadedAt") < F.to_timestamp(F.lit(cut)))
    _copy_inputs(spark, odd, full)
    table = f"{workdir}/report"
    first = incremental.refresh_yearly_report(spark, early, table)
    assert first and max(first).isoformat() < cut[:10]
    second = incremental.refresh_yearly_report(spark, full, table)
    assert second and min(second) > max(first)
    assert incremental.refresh_yearly_report(spark, full, table) == []
    assert_same_rows(incremental.read_refreshed_report(spark, table), report_jobs.YEARLY_SALES_REPORT_SQL, odd)


def test_refresh_in_the_middle_of_a_load_day_counts_the_rest_later(spark, odd, workdir):
    landed = spark.read.parquet(table_path(odd, SALES_TABLE)).select("loadedAt").distinct().collect()
    times = sorted(r.loadedAt for r in landed)
    times = times[len(times) // 2 :]
    cut = next(later for sooner, later in zip(times, times[1:]) if sooner.date() == later.date())
    early, table = f"{workdir}/early", f"{workdir}/report"
    _copy_inputs(spark, odd, early, F.col("loadedAt") < F.lit(cut))
    assert max(incremental.refresh_yearly_report(spark, early, table)) == cut.date()
    for _ in range(2):
        incremental.refresh_yearly_report(spark, odd, table)
        assert_same_rows(incremental.read_refreshed_report(spark, table), report_jobs.YEARLY_SALES_REPORT_SQL, odd)
