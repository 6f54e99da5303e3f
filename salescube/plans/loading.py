"""Loading landed sales: quarantine, current versions and maintained outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from salescube.functions import lenient_bigint, lenient_double, lenient_int
from salescube.operators.current import RAW_SALES_COLUMNS, latest_versions, merge_latest
from salescube.operators.star import sales_with_calendar
from salescube.plans import reports
from salescube.plans.inputs import _calendar
from salescube.plans.report_jobs import WEEKLY_SALES_REPORT_SQL, deliver_yearly
from salescube.sources import (
    SALES_TABLE,
    StarInputs,
    path_exists,
    read_raw,
    read_raw_inputs,
    replace_partition,
    replace_partitions,
    shared_work_dir,
    typed_calendar,
    typed_product,
    typed_sales,
    typed_store,
    write_per_key,
)
from salescube.sources.typed import TYPED_INPUTS_SQL, calendar_week_tags

TYPED_SALES_COLUMNS = ["saleId", "netSales", "salesUnits", "storeId", "dateId", "productId", "loadedAt"]
# Year whose weekly documents the partition rebuild replaces by default.
DEFAULT_REBUILD_YEAR = 2021
# Current sales are kept by periods of so many sale days, up to the last usable day number.
PERIOD_DAYS = 30
LAST_SALE_DAY = 99_999
CURRENT_SALES_SCHEMA = (
    "saleId STRING, netSales STRING, salesUnits STRING, storeId STRING, dateId STRING, productId STRING, "
    "loadedAt TIMESTAMP, sourceFile STRING"
)
WEEKLY_DOCUMENT_SCHEMA = (
    "uniqueKey STRING, year INT, channel STRING, division STRING, gender STRING, category STRING, "
    "dataRows ARRAY<STRUCT<dataRowId: STRING, dataRow: STRUCT<"
    + ", ".join(f"W{n}: DOUBLE" for n in range(1, 53))
    + ">>>"
)


def _bad_measure(raw_col: str, typed: F.Column) -> F.Column:
    raw = F.col(raw_col)
    return raw.isNotNull() & (F.trim(raw) != F.lit("NaN")) & typed.isNull()


def sales_with_reject_reason(raw: DataFrame) -> DataFrame:
    """Typed sales lines with their load time and the first reason to reject them.

    Checks run in order: productId NULL; storeId or dateId NULL or not an
    integer; netSales or salesUnits holding text that is neither NULL, 'NaN'
    nor a number. Accepted lines carry a NULL reason. The raw columns follow,
    prefixed ``raw_``, so rejected lines can be set aside exactly as landed.
    """
    net = lenient_double("netSales")
    units = lenient_int("salesUnits")
    store = lenient_int("storeId")
    day = lenient_int("dateId")
    reason = (
        F.when(F.col("productId").isNull(), "productId")
        .when(store.isNull(), "storeId")
        .when(day.isNull(), "dateId")
        .when(_bad_measure("netSales", net), "netSales")
        .when(_bad_measure("salesUnits", units), "salesUnits")
    )
    return raw.select(
        lenient_bigint("saleId").alias("saleId"),
        net.alias("netSales"),
        units.alias("salesUnits"),
        store.alias("storeId"),
        day.alias("dateId"),
        F.col("productId"),
        F.col("loadedAt"),
        reason.alias("rejectReason"),
        *[F.col(c).alias(f"raw_{c}") for c in raw.columns],
    )


def load_with_quarantine(raw: DataFrame, table_path: str, quarantine_path: str, load_id: str) -> None:
    """Add accepted lines to a typed sales table; set rejected raw lines aside.

    Each load is the folder ``load=<load_id>`` of both tables and replaces only that
    folder, also when nothing is accepted or rejected any more. So running a load again
    after a failure leaves exactly one copy of its lines, and another load adds to them.
    """
    classified = sales_with_reject_reason(raw)
    accepted = classified.where(F.col("rejectReason").isNull()).select(*TYPED_SALES_COLUMNS)
    rejected = classified.where(F.col("rejectReason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in raw.columns], "rejectReason"
    )
    accepted.write.mode("overwrite").parquet(f"{table_path}/load={load_id}")
    rejected.write.mode("overwrite").parquet(f"{quarantine_path}/load={load_id}")


def sales_load_with_quarantine(spark: SparkSession, base_path: str) -> DataFrame:
    """Load the landed lines into a typed table and a quarantine and return both, read back."""
    raw = read_raw(spark, base_path, SALES_TABLE)
    work = shared_work_dir(spark, "sales-load")
    table, quarantine = f"{work}/sales", f"{work}/quarantine"
    load_with_quarantine(raw, table, quarantine, load_id="initial")
    accepted = spark.read.parquet(table).withColumn("rejectReason", F.lit(None).cast("string"))
    set_aside = spark.read.parquet(quarantine)
    rejected = typed_sales(set_aside, keep=("loadedAt", "rejectReason"))
    return accepted.select(*TYPED_SALES_COLUMNS, "rejectReason").unionByName(
        rejected.select(*TYPED_SALES_COLUMNS, "rejectReason")
    )


def _sale_period() -> Column:
    """Number of the 30-day period of a line's sale day; -1 where the day is no usable number."""
    day = lenient_int("dateId")
    return F.when(day.between(0, LAST_SALE_DAY), F.floor(day / PERIOD_DAYS)).otherwise(-1).cast("int").alias("period")


def read_current_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-sales table: one row per sale id, as landed, with its period."""
    return spark.read.schema(f"{CURRENT_SALES_SCHEMA}, period INT").parquet(table_path)


def upsert_current_sales(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge landed lines into the current-sales table; the latest load of a sale id wins.

    The table is partitioned by 30-day periods of the sale day. A merge rewrites the periods
    that the batch has lines for and those that hold an older version of its sale ids, so a
    correction may also move a sale to another day. All other periods stay as they are.
    Merged periods are staged first and then replace the old ones; periods left without sales
    are emptied. Merging the same batch again, also after a failure, gives the same table.
    """
    landed = batch.select(*RAW_SALES_COLUMNS).where(F.col("saleId").isNotNull())
    touched, current = [], None
    if path_exists(spark, table_path):
        stored = read_current_sales(spark, table_path)
        older = stored.join(landed.select("saleId"), "saleId", "left_semi").select("period")
        touched = [row["period"] for row in landed.select(_sale_period()).union(older).distinct().collect()]
        current = stored.where(F.col("period").isin(touched)).select(*RAW_SALES_COLUMNS)
    staging = shared_work_dir(spark, "merged-sales")
    merge_latest(current, landed).withColumn("period", _sale_period()).write.parquet(staging)
    merged = read_current_sales(spark, staging)
    replace_partitions(merged.hint("rebalance", "period"), table_path, ["period"], one_file_per_partition=False)
    filled = {row["period"] for row in merged.select("period").distinct().collect()}
    for period in set(touched) - filled:
        replace_partition(merged.limit(0), table_path, "period", period)


def sales_upsert_current(spark: SparkSession, base_path: str) -> DataFrame:
    """The current-sales table after landing every line, one row per sale id."""
    table = shared_work_dir(spark, "current-sales")
    upsert_current_sales(spark, table, read_raw(spark, base_path, SALES_TABLE))
    return read_current_sales(spark, table).select(*RAW_SALES_COLUMNS)


def current_inputs(spark: SparkSession, base_path: str) -> StarInputs:
    """The four typed inputs with sales reduced to the latest version of each sale id."""
    raw = read_raw_inputs(spark, base_path)
    return StarInputs(
        sales=typed_sales(latest_versions(raw.sales)),
        calendar=typed_calendar(raw.calendar),
        store=typed_store(raw.store),
        product=typed_product(raw.product),
    )


def yearly_report_current_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly segment rows over current sales, delivered under their written names."""
    report = reports.yearly_report(reports.enriched_from_inputs(current_inputs(spark, base_path)))
    return deliver_yearly(spark, report, shared_work_dir(spark, "yearly-current"))


def read_weekly_documents(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Weekly documents written one folder per key, read back with their schema."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(WEEKLY_DOCUMENT_SCHEMA + ", key STRING")
    return reader.load(path).select(*reports.WEEKLY_DOCUMENT_COLUMNS)


def weekly_report_current_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Weekly documents over current sales, written as JSON one folder per key, returned flat.

    The documents are computed once into a table on shared storage; the per-key
    delivery and the returned rows both read that table.
    """
    work = shared_work_dir(spark, "weekly-current")
    documents = reports.weekly_documents(reports.enriched_from_inputs(current_inputs(spark, base_path)))
    documents.write.parquet(f"{work}/documents")
    computed = spark.read.parquet(f"{work}/documents")
    write_per_key(computed, f"{work}/by-key", key="uniqueKey", fmt="json")
    return reports.flatten_documents(computed)


def rebuild_weekly_year(spark: SparkSession, base_path: str, output_path: str, year: int) -> None:
    """Recompute the weekly documents of one year and replace only that year's partition.

    The year is applied to the calendar before the join, so only that year's
    days survive the broadcast join and no other year is aggregated.
    """
    raw = read_raw_inputs(spark, base_path)
    calendar = typed_calendar(raw.calendar).where(F.col("year") == year)
    inputs = StarInputs(typed_sales(raw.sales), calendar, typed_store(raw.store), typed_product(raw.product))
    documents = reports.weekly_documents(reports.enriched_from_inputs(inputs))
    replace_partition(documents, output_path, "year", year)


def weekly_report_partition_overwrite(
    spark: SparkSession, base_path: str, year: int = DEFAULT_REBUILD_YEAR
) -> DataFrame:
    """Rebuild one year of the year-partitioned weekly output and return that year, read back."""
    path = shared_work_dir(spark, "weekly-by-year")
    rebuild_weekly_year(spark, base_path, path, year)
    written = spark.read.parquet(path).where(F.col("year") == year)
    return reports.flatten_documents(written.select(*reports.WEEKLY_DOCUMENT_COLUMNS))


def land_typed_sales_by_week(sales_calendar: DataFrame, path: str) -> None:
    """Write dated sales lines as a table partitioned by year and week tag.

    Lines are first gathered by partition, so a week is a few files of full size and not
    one from every task. Spark splits a week that is too large for one task. A NULL year
    lands in Spark's default partition.
    """
    gathered = sales_calendar.hint("rebalance", "year", "weekTag")
    gathered.write.mode("errorifexists").partitionBy("year", "weekTag").parquet(path)


TYPED_SALES_BY_WEEK_SCHEMA = StructType(
    [
        StructField("saleId", LongType()),
        StructField("netSales", DoubleType()),
        StructField("salesUnits", IntegerType()),
        StructField("storeId", IntegerType()),
        StructField("dateId", IntegerType()),
        StructField("productId", StringType()),
        StructField("loadedAt", TimestampType()),
        StructField("year", IntegerType()),
        StructField("weekTag", StringType()),
    ]
)
TYPED_SALES_BY_WEEK_COLUMNS = [
    "saleId", "netSales", "salesUnits", "storeId", "dateId", "productId", "year", "weekTag", "loadedAt",
]


def typed_sales_table_by_year(spark: SparkSession, base_path: str) -> DataFrame:
    """Land dated typed sales partitioned by year and week tag, and read the table back."""
    sales = typed_sales(read_raw(spark, base_path, SALES_TABLE), keep=("loadedAt",))
    dated = sales_with_calendar(sales, calendar_week_tags(_calendar(spark, base_path)))
    path = shared_work_dir(spark, "sales-by-week")
    land_typed_sales_by_week(dated.select(*TYPED_SALES_BY_WEEK_COLUMNS), path)
    return spark.read.schema(TYPED_SALES_BY_WEEK_SCHEMA).parquet(path).select(*TYPED_SALES_BY_WEEK_COLUMNS)


# Check SQL (DuckDB dialect) for these jobs: the same results stated independently, for the tests.
SALES_LOAD_WITH_QUARANTINE_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT s.saleId, s.netSales, s.salesUnits, s.storeId, s.dateId, s.productId, s.loadedAt,
  CASE WHEN p.productId IS NULL THEN 'productId'
       WHEN s.storeId IS NULL THEN 'storeId'
       WHEN s.dateId IS NULL THEN 'dateId'
       WHEN p.netSales IS NOT NULL AND trim(p.netSales) <> 'NaN' AND s.netSales IS NULL THEN 'netSales'
       WHEN p.salesUnits IS NOT NULL AND trim(p.salesUnits) <> 'NaN' AND s.salesUnits IS NULL THEN 'salesUnits'
  END AS rejectReason
FROM (SELECT *, row_number() OVER () AS rid FROM pos_sales) p
JOIN (SELECT *, row_number() OVER () AS rid FROM typed_sales) s USING (rid)
"""
SALES_UPSERT_CURRENT_SQL = """
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, loadedAt, sourceFile FROM (
  SELECT *, row_number() OVER (PARTITION BY saleId ORDER BY loadedAt DESC, netSales DESC NULLS LAST,
    salesUnits DESC NULLS LAST, storeId DESC NULLS LAST, dateId DESC NULLS LAST, productId DESC NULLS LAST,
    sourceFile DESC NULLS LAST) AS rn
  FROM pos_sales WHERE saleId IS NOT NULL
) WHERE rn = 1
"""
TYPED_SALES_TABLE_BY_YEAR_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, year, weekTag, loadedAt FROM sales_with_calendar
"""
CURRENT_SALES_CTE = """current_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY saleId ORDER BY loadedAt DESC, netSales DESC NULLS LAST,
      salesUnits DESC NULLS LAST, storeId DESC NULLS LAST, dateId DESC NULLS LAST, productId DESC NULLS LAST,
      sourceFile DESC NULLS LAST) AS rn
    FROM pos_sales WHERE saleId IS NOT NULL
  ) WHERE rn = 1
)"""
YEARLY_REPORT_CURRENT_SALES_SQL = (
    f"WITH {CURRENT_SALES_CTE}, "
    + TYPED_INPUTS_SQL.replace("FROM pos_sales", "FROM current_raw")
    + """
SELECT concat_ws('_', CAST(year AS VARCHAR), replace(upper(channel), 'ß', 'SS'), replace(upper(division), 'ß', 'SS'),
                 replace(upper(gender), 'ß', 'SS'), replace(upper(category), 'ß', 'SS')) AS uniqueKey,
       year, channel, division, gender, category, sum(netSales) AS netSales, CAST(sum(salesUnits) AS BIGINT) AS salesUnits
FROM enriched_sales GROUP BY year, channel, division, gender, category
"""
)
WEEKLY_REPORT_CURRENT_SALES_SQL = f"WITH {CURRENT_SALES_CTE}, " + WEEKLY_SALES_REPORT_SQL[len("WITH "):].replace(
    "FROM pos_sales", "FROM current_raw"
)
WEEKLY_REPORT_PARTITION_OVERWRITE_SQL = f"SELECT * FROM ({WEEKLY_SALES_REPORT_SQL}) WHERE year = 2021"
