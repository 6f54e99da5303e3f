"""Weekly documents that are delivered again after new sales landed."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from compare import assert_same_rows
from salescube.plans import loading, redelivery, reports
from salescube.sources import SALES_TABLE, table_path, write_per_key


def test_due_documents_match_check_sql(spark, odd):
    rows = redelivery.weekly_documents_redelivery(spark, odd)
    assert assert_same_rows(rows, redelivery.WEEKLY_DOCUMENTS_REDELIVERY_SQL, odd) > 0


def test_last_delivery_with_due_folders_replaced_is_the_full_report(spark, small, workdir):
    earlier, output = f"{workdir}/earlier", f"{workdir}/delivery"
    for name in ("calendar_days", "store_master", "product_master"):
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(earlier, name))
    sales = spark.read.parquet(table_path(small, SALES_TABLE))
    since = F.lit(redelivery.LAST_DELIVERY).cast("timestamp")
    sales.where(F.col("loadedAt") < since).write.parquet(table_path(earlier, SALES_TABLE))
    write_per_key(reports.weekly_documents(reports.load_enriched(spark, earlier)), output)

    def files():
        return {str(f.relative_to(output)) for f in Path(output).rglob("*.json")}

    before = files()
    redelivery.redeliver_weekly_documents(spark, small, output, redelivery.LAST_DELIVERY)
    due = {r.uniqueKey for r in redelivery.due_documents(spark, small, redelivery.LAST_DELIVERY).select("uniqueKey").collect()}
    new = files() - before
    assert 0 < len(new) <= len(due) < len(files())
    delivered = reports.flatten_documents(loading.read_weekly_documents(spark, output))
    assert_same_rows(delivered, loading.WEEKLY_SALES_REPORT_SQL, small)
