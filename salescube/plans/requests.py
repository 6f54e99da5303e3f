"""Requested report runs: check each request, then run the valid ones.

A request names its divisions, granularity, output format and output folder,
like the report job's parameter file. Checks run as one DataFrame job over the
request table; only the parameters of valid requests (a short control list,
one row per requested run) come back to the driver to launch their reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.plans import reports
from salescube.sources import REQUESTS_TABLE, load_star_inputs, read_raw, shared_work_dir

# Formats that cannot hold the nested weekly documents.
FLAT_FORMATS = ("csv", "text")


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: ``valid`` and the sorted, distinct ``reasons`` it cannot run.

    Reasons: 'granularity' unless exactly 'Weekly' or 'Yearly'; 'divisions' when
    the list or one of its elements is NULL; 'format' when weekly output is
    asked in a flat format; 'path' when another request writes the same folder.
    """
    same_path = F.count(F.lit(1)).over(Window.partitionBy("outputPath"))
    granularity_ok = F.coalesce(F.col("granularity").isin(*reports.GRANULARITIES), F.lit(False))
    divisions_bad = F.col("divisions").isNull() | F.exists("divisions", lambda d: d.isNull())
    format_bad = F.coalesce(
        (F.col("granularity") == "Weekly") & F.lower(F.col("outputFormat")).isin(*FLAT_FORMATS), F.lit(False)
    )
    reasons = F.array_compact(
        F.array(
            F.when(~granularity_ok, "granularity"),
            F.when(divisions_bad, "divisions"),
            F.when(format_bad, "format"),
            F.when(F.col("_samePath") > 1, "path"),
        )
    )
    checked = requests.withColumn("_samePath", same_path).withColumn("reasons", F.sort_array(F.array_distinct(reasons)))
    return checked.select(
        "requestId", (F.size("reasons") == 0).alias("valid"), "reasons", "divisions", "granularity",
        "outputFormat", "outputPath",
    )


def report_request_validation(spark: SparkSession, base_path: str) -> DataFrame:
    """Each requested run with whether it can run and why not."""
    return validate_requests(read_raw(spark, base_path, REQUESTS_TABLE)).select("requestId", "valid", "reasons")


def run_requests(spark: SparkSession, base_path: str, requests: DataFrame, output_root: str) -> DataFrame:
    """Run every valid request's report into ``output_root/outputPath``.

    Returns one row per request: whether it ran, where it wrote and why it was
    skipped. The sales lines are read and joined once: their totals per
    segment, week and product are written to shared storage, and every
    requested report is summed from those rows with its own division filter.
    """
    checked = validate_requests(requests)
    valid = checked.where("valid").select("requestId", "divisions", "granularity", "outputFormat", "outputPath")
    inputs = load_star_inputs(spark, base_path)
    base_path_totals = f"{output_root.rstrip('/')}/_week_product_totals"
    reports.week_product_totals(reports.enriched_from_inputs(inputs)).write.parquet(base_path_totals)
    totals = spark.read.parquet(base_path_totals)
    outcomes = []
    for request in valid.orderBy("requestId").collect():
        target = f"{output_root.rstrip('/')}/{request.outputPath.lstrip('/')}"
        divisions = list(dict.fromkeys(request.divisions))
        report = reports.report_from_week_product_totals(totals, inputs.product, request.granularity, divisions)
        reports.write_report(report, request.granularity, target, fmt=request.outputFormat.lower())
        outcomes.append((request.requestId, target))
    ran = spark.createDataFrame(outcomes, "requestId BIGINT, writtenTo STRING")
    return checked.join(ran, "requestId", "left").select(
        "requestId",
        "valid",
        "reasons",
        "granularity",
        "outputFormat",
        "outputPath",
        F.col("writtenTo").isNotNull().alias("ran"),
        "writtenTo",
    )


def report_requests_run(spark: SparkSession, base_path: str) -> DataFrame:
    """Run all valid requested reports under a fresh folder of shared storage."""
    requests = read_raw(spark, base_path, REQUESTS_TABLE)
    return run_requests(spark, base_path, requests, shared_work_dir(spark, "requested-reports"))


# Check SQL (DuckDB dialect) for the request checks: the same results stated independently, for the tests.
REPORT_REQUEST_VALIDATION_SQL = """
WITH checked AS (
  SELECT requestId, list_sort(list_distinct(list_filter([
    CASE WHEN granularity IS NULL OR granularity NOT IN ('Weekly', 'Yearly') THEN 'granularity' END,
    CASE WHEN divisions IS NULL OR list_contains(list_transform(divisions, lambda d: d IS NULL), true)
         THEN 'divisions' END,
    CASE WHEN granularity = 'Weekly' AND lower(outputFormat) IN ('csv', 'text') THEN 'format' END,
    CASE WHEN count(*) OVER (PARTITION BY outputPath) > 1 THEN 'path' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM report_requests
)
SELECT requestId, len(reasons) = 0 AS valid, reasons FROM checked
"""
