"""Delivering again only the weekly documents that newly landed sales can have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import unique_key
from salescube.plans import reports
from salescube.plans.loading import read_weekly_documents
from salescube.plans.report_jobs import WEEKLY_SALES_REPORT_SQL
from salescube.sources import shared_work_dir
from salescube.sources.sinks import PER_KEY_COLUMN, replace_partitions
from salescube.sources.typed import TYPED_INPUTS_SQL

# Time of the last delivery, which covered all sales landed before it.
LAST_DELIVERY = "2023-12-01T00:00:00Z"


def due_documents(spark: SparkSession, base_path: str, since: str) -> DataFrame:
    """Weekly documents of every report key that has a sale landed at ``since`` or later.

    A key is one folder of the delivery, so all segments that share it are due together.
    Their cells cover all sales, not only the new ones.
    """
    enriched = reports.load_enriched(spark, base_path, sales_extra=("loadedAt",))
    landed = enriched.where(F.col("loadedAt") >= F.lit(since).cast("timestamp"))
    due = landed.select(unique_key().alias("uniqueKey")).distinct()
    return reports.weekly_documents(enriched).join(due, "uniqueKey", "left_semi")


def redeliver_weekly_documents(spark: SparkSession, base_path: str, output_path: str, since: str) -> None:
    """Replace the due keys' folders of a JSON delivery and add those of new keys.

    All other folders stay untouched, and running it again gives the same output.
    """
    documents = due_documents(spark, base_path, since).select(*reports.WEEKLY_DOCUMENT_COLUMNS)
    replace_partitions(documents.withColumn(PER_KEY_COLUMN, F.col("uniqueKey")), output_path, [PER_KEY_COLUMN], "json")


def weekly_documents_redelivery(spark: SparkSession, base_path: str, since: str = LAST_DELIVERY) -> DataFrame:
    """Deliver the due weekly documents and return them, read back, as two rows per segment."""
    output = shared_work_dir(spark, "weekly-redelivery")
    redeliver_weekly_documents(spark, base_path, output, since)
    return reports.flatten_documents(read_weekly_documents(spark, output))


# Check SQL (DuckDB dialect) for this job: the same result stated independently, for the tests.
WEEKLY_DOCUMENTS_REDELIVERY_SQL = f"""
SELECT * FROM ({WEEKLY_SALES_REPORT_SQL}) WHERE uniqueKey IN (
  WITH {TYPED_INPUTS_SQL}
  SELECT uniqueKey FROM enriched_sales WHERE loadedAt >= TIMESTAMPTZ '2023-12-01 00:00:00+00'
)
"""
