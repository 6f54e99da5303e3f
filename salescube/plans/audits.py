"""Audits of the inputs and of the reports.

The report is lenient by design: malformed numbers become NULL, unknown keys
drop lines and repeated dimension keys multiply them. These jobs make each of
those silent effects visible, so a data team can see what the report did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.functions import (
    SEGMENT,
    WEEK_COLUMNS,
    days_from_day_to_load,
    lenient_double,
    lenient_int,
    normalized_label,
)
from salescube.operators.aggregates import distinct_segments as distinct_segments_of
from salescube.plans import reports
from salescube.plans.inputs import _calendar, _product, _sales, _store
from salescube.sources import CALENDAR_TABLE, PRODUCT_TABLE, SALES_TABLE, STORE_TABLE, read_raw, shared_work_dir
from salescube.sources.typed import TYPED_INPUTS_SQL


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULLs as equal; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def sales_number_parse_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """How each distinct raw measure text parses, and how many lines carry it.

    Texts are counted first and parsed once per distinct text, so the parsing
    cost does not grow with repeats.
    """
    raw = read_raw(spark, base_path, SALES_TABLE)
    pairs = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("netSales").alias("column"), F.col("netSales").alias("rawText")),
                F.struct(F.lit("salesUnits").alias("column"), F.col("salesUnits").alias("rawText")),
            )
        ).alias("p")
    ).select("p.column", "p.rawText")
    counted = pairs.groupBy("column", "rawText").agg(F.count(F.lit(1)).alias("rows"))
    parsed = F.when(F.col("column") == "netSales", lenient_double("rawText")).otherwise(
        lenient_int("rawText").cast("double")
    )
    return counted.select("column", "rawText", parsed.alias("parsed"), "rows")


def unique_key_collisions(spark: SparkSession, base_path: str) -> DataFrame:
    """Report keys carried by two or more distinct segments, with their variants."""
    segments = distinct_segments_of(reports.load_enriched(spark, base_path))
    variant = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ["channel", "division", "gender", "category"]])
    return (
        segments.groupBy("uniqueKey")
        .agg(F.count(F.lit(1)).alias("segments"), F.sort_array(F.collect_list(variant)).alias("variants"))
        .where(F.col("segments") >= 2)
    )


def _duplicates(df: DataFrame, dimension: str, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*df.columns)).alias("_variants"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.lit(dimension).alias("dimension"),
            F.col(key).cast("string").alias("keyValue"),
            "copies",
            (F.col("_variants") > 1).alias("conflicting"),
        )
    )


def dimension_key_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Dimension keys that occur more than once and would multiply joined sales."""
    return (
        _duplicates(_calendar(spark, base_path), "calendar", "dateId")
        .unionByName(_duplicates(_store(spark, base_path), "store", "storeId"))
        .unionByName(_duplicates(_product(spark, base_path), "product", "productId"))
    )


def unmatched_sales_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """The sales lines each report drops, counted by the first reason that applies.

    Keys are looked up in de-duplicated key lists, so a repeated dimension key
    does not multiply the audited lines.
    """
    sales = _sales(spark, base_path)
    calendar = _calendar(spark, base_path)
    days = (
        calendar.where(F.col("dateId").isNotNull())
        .groupBy("dateId")
        .agg(F.max(F.col("weekNumber").between(1, 52)).alias("_validWeek"))
        .withColumn("_knownDay", F.lit(True))
    )
    stores = _store(spark, base_path).where(F.col("storeId").isNotNull()).select("storeId").distinct()
    stores = stores.withColumn("_knownStore", F.lit(True))
    products = _product(spark, base_path).select("productId").distinct().withColumn("_knownProduct", F.lit(True))
    looked_up = sales.join(days, "dateId", "left").join(stores, "storeId", "left").join(products, "productId", "left")
    reason = (
        F.when(F.col("dateId").isNull(), "date_null")
        .when(F.col("_knownDay").isNull(), "date_unknown")
        .when(~F.coalesce(F.col("_validWeek"), F.lit(False)), "week_invalid")
        .when(F.col("storeId").isNull(), "store_null")
        .when(F.col("_knownStore").isNull(), "store_unknown")
        .when(F.col("productId").isNull(), "product_null")
        .when(F.col("_knownProduct").isNull(), "product_unknown")
        .otherwise("kept")
    )
    return (
        looked_up.select(reason.alias("reason"), "netSales")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("netSales").alias("netSales"))
    )


def _cell_total(cells: list[str]) -> Column:
    return F.aggregate(F.array(*[F.col(c) for c in cells]), F.lit(0.0), lambda acc, x: acc + x)


def weekly_yearly_reconciliation(spark: SparkSession, base_path: str) -> DataFrame:
    """Each segment's 52 weekly cells against its yearly totals; differences should be 0.

    Both reports are made from one small table of sums by week, so sales are read once.
    """
    path = shared_work_dir(spark, "segment-weeks")
    reports.load_enriched(spark, base_path).groupBy(*SEGMENT, "weekNumber").agg(
        F.sum("netSales").alias("netSales"), F.sum("salesUnits").alias("salesUnits")
    ).write.parquet(path)
    totals = spark.read.parquet(path)
    cells = _cell_total(WEEK_COLUMNS)
    weekly = reports.weekly_rows(totals).groupBy(*SEGMENT).agg(
        F.sum(F.when(F.col("dataRowId") == "Net Sales", cells)).alias("weeklyNet"),
        F.sum(F.when(F.col("dataRowId") == "Sales Units", cells)).alias("weeklyUnits"),
    )
    yearly = reports.yearly_report(totals).select(
        *SEGMENT,
        F.coalesce(F.col("netSales"), F.lit(0.0)).alias("yearlyNet"),
        F.coalesce(F.col("salesUnits"), F.lit(0)).cast("double").alias("yearlyUnits"),
    )
    joined = null_safe_join(weekly, yearly, SEGMENT, "full")
    return joined.select(
        *SEGMENT,
        "weeklyNet",
        "yearlyNet",
        (F.col("weeklyNet") - F.col("yearlyNet")).alias("netDiff"),
        "weeklyUnits",
        "yearlyUnits",
        (F.col("weeklyUnits") - F.col("yearlyUnits")).alias("unitsDiff"),
    )


def calendar_validation(spark: SparkSession, base_path: str) -> DataFrame:
    """Calendar rows that break the calendar's rules, each with every issue found."""
    raw = read_raw(spark, base_path, CALENDAR_TABLE)
    date_id = lenient_int("datekey")
    week = lenient_int("weeknumberofseason")
    day = lenient_int("datecalendarday")
    raw_columns = ["datekey", "datecalendarday", "datecalendaryear", "weeknumberofseason", "calendardate"]
    padded = None
    for c in raw_columns:
        p = F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False))
        padded = p if padded is None else padded | p
    copies = F.count(F.lit(1)).over(Window.partitionBy("_dateId"))
    issues = F.array_compact(
        F.array(
            F.when(F.col("_dateId").isNull(), "datekey"),
            F.when(F.col("_dateId").isNotNull() & (F.col("_copies") > 1), "duplicate"),
            F.when(F.col("_week").isNull() | ~F.col("_week").between(1, 52), "week"),
            F.when(lenient_int("datecalendaryear").isNull(), "year"),
            F.when(F.col("_day").isNull() | ~F.col("_day").between(1, 31), "day"),
            F.when(padded, "padding"),
        )
    )
    return (
        raw.withColumn("_dateId", date_id)
        .withColumn("_week", week)
        .withColumn("_day", day)
        .withColumn("_copies", copies)
        .select("datekey", "calendardate", F.sort_array(issues).alias("issues"))
        .where(F.size("issues") > 0)
    )


def label_variants(spark: SparkSession, base_path: str) -> DataFrame:
    """Dimension labels that differ only in case or surrounding spaces."""
    store = read_raw(spark, base_path, STORE_TABLE)
    product = read_raw(spark, base_path, PRODUCT_TABLE)
    values = store.select(F.lit("channel").alias("attribute"), F.col("channel").alias("value")).unionByName(
        product.select(
            F.explode(
                F.array(
                    F.struct(F.lit("division").alias("attribute"), F.col("division").alias("value")),
                    F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("value")),
                    F.struct(F.lit("category").alias("attribute"), F.col("category").alias("value")),
                )
            ).alias("v")
        ).select("v.attribute", "v.value")
    )
    per_value = (
        values.where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("normalized", normalized_label("value"))
    )
    return (
        per_value.groupBy("attribute", "normalized")
        .agg(F.sort_array(F.collect_list("value")).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.size("variants") >= 2)
        .select("attribute", "normalized", "variants", F.col("rows").cast("bigint").alias("rows"))
    )


def sale_corrections_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales restated by a later load: versions, first and last amounts, change.

    Rows equal in sale id and load time are copies, so they are collapsed before
    counting versions; the per-sale aggregation then runs with partial sums on
    each task, which keeps a sale id with very many rows from landing whole on
    one task.
    """
    raw = read_raw(spark, base_path, SALES_TABLE)
    versions = (
        raw.where(F.col("saleId").isNotNull())
        .groupBy("saleId", "loadedAt")
        .agg(F.first(lenient_double("netSales"), ignorenulls=True).alias("net"))
    )
    return (
        versions.groupBy("saleId")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loadedAt").alias("firstLoadedAt"),
            F.max("loadedAt").alias("lastLoadedAt"),
            F.min_by(F.struct("net"), "loadedAt").alias("_first"),
            F.max_by(F.struct("net"), "loadedAt").alias("_last"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "saleId",
            "versions",
            "firstLoadedAt",
            "lastLoadedAt",
            F.col("_first.net").alias("firstNet"),
            F.col("_last.net").alias("lastNet"),
            (F.col("_last.net") - F.col("_first.net")).alias("netChange"),
        )
    )


def load_delay_histogram(spark: SparkSession, base_path: str) -> DataFrame:
    """Lines and revenue by the number of days between the sale day and its load."""
    sales = _sales(spark, base_path, keep=("loadedAt",))
    days = _calendar(spark, base_path, keep=("calendardate",)).select("dateId", "calendardate")
    return (
        sales.join(days, "dateId")
        .select(days_from_day_to_load("calendardate", "loadedAt").alias("delayDays"), "netSales")
        .groupBy("delayDays")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("netSales").alias("net"))
    )


# Check SQL (DuckDB dialect) for the audits: the same results stated independently, for the tests.
SALES_NUMBER_PARSE_AUDIT_SQL = f"""WITH {TYPED_INPUTS_SQL},
texts AS (
  SELECT 'netSales' AS "column", netSales AS rawText FROM pos_sales
  UNION ALL SELECT 'salesUnits', salesUnits FROM pos_sales
)
SELECT "column", rawText,
  CASE WHEN "column" = 'netSales' THEN
         CASE WHEN regexp_full_match(trim(rawText), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(rawText) AS DOUBLE) END
       ELSE CAST(CASE WHEN regexp_full_match(trim(rawText), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(regexp_replace(trim(rawText), '\\.[0-9]*$', ''), '^([+-]?)$', '\\10') AS INTEGER)
              END AS DOUBLE) END AS parsed,
  count(*) AS "rows"
FROM texts GROUP BY "column", rawText
"""
DIMENSION_KEY_DUPLICATES_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT 'calendar' AS dimension, CAST(dateId AS VARCHAR) AS keyValue, count(*) AS copies,
       count(DISTINCT (dateId, dayOfMonth, year, weekNumber)) > 1 AS conflicting
FROM typed_calendar WHERE dateId IS NOT NULL GROUP BY dateId HAVING count(*) >= 2
UNION ALL
SELECT 'store', CAST(storeId AS VARCHAR), count(*), count(DISTINCT (storeId, channel, country)) > 1
FROM typed_store WHERE storeId IS NOT NULL GROUP BY storeId HAVING count(*) >= 2
UNION ALL
SELECT 'product', productId, count(*), count(DISTINCT (productId, division, gender, category)) > 1
FROM typed_product WHERE productId IS NOT NULL GROUP BY productId HAVING count(*) >= 2
"""
UNMATCHED_SALES_AUDIT_SQL = f"""WITH {TYPED_INPUTS_SQL},
classified AS (
  SELECT s.netSales,
    CASE WHEN s.dateId IS NULL THEN 'date_null'
         WHEN NOT EXISTS (SELECT 1 FROM typed_calendar c WHERE c.dateId = s.dateId) THEN 'date_unknown'
         WHEN NOT EXISTS (SELECT 1 FROM calendar_week_tags c WHERE c.dateId = s.dateId) THEN 'week_invalid'
         WHEN s.storeId IS NULL THEN 'store_null'
         WHEN NOT EXISTS (SELECT 1 FROM typed_store t WHERE t.storeId = s.storeId) THEN 'store_unknown'
         WHEN s.productId IS NULL THEN 'product_null'
         WHEN NOT EXISTS (SELECT 1 FROM typed_product p WHERE p.productId = s.productId) THEN 'product_unknown'
         ELSE 'kept' END AS reason
  FROM typed_sales s
)
SELECT reason, count(*) AS "rows", sum(netSales) AS netSales FROM classified GROUP BY reason
"""
UNIQUE_KEY_COLLISIONS_SQL = f"""WITH {TYPED_INPUTS_SQL},
segments AS (SELECT DISTINCT year, channel, division, gender, category, uniqueKey FROM enriched_sales)
SELECT uniqueKey, count(*) AS segments,
       list_sort(list(coalesce(channel, '') || '|' || coalesce(division, '') || '|' || coalesce(gender, '') || '|'
                      || coalesce(category, ''))) AS variants
FROM segments GROUP BY uniqueKey HAVING count(*) >= 2
"""
LOAD_DELAY_HISTOGRAM_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT CAST(CAST(s.loadedAt AS DATE) - CAST(c.calendardate AS DATE) AS INTEGER) AS delayDays,
       count(*) AS lines, sum(s.netSales) AS net
FROM typed_sales s JOIN typed_calendar c ON s.dateId = c.dateId
GROUP BY 1
"""
SALE_CORRECTIONS_AUDIT_SQL = f"""WITH {TYPED_INPUTS_SQL},
versions AS (
  SELECT saleId, loadedAt, any_value(typed_net) AS net FROM (
    SELECT p.saleId, p.loadedAt,
      CASE WHEN regexp_full_match(trim(p.netSales), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(p.netSales) AS DOUBLE) END AS typed_net
    FROM pos_sales p WHERE p.saleId IS NOT NULL)
  GROUP BY saleId, loadedAt
)
SELECT saleId, count(*) AS versions, min(loadedAt) AS firstLoadedAt, max(loadedAt) AS lastLoadedAt,
       arg_min_null(net, loadedAt) AS firstNet, arg_max_null(net, loadedAt) AS lastNet,
       arg_max_null(net, loadedAt) - arg_min_null(net, loadedAt) AS netChange
FROM versions GROUP BY saleId HAVING count(*) >= 2
"""
CALENDAR_VALIDATION_SQL = f"""WITH {TYPED_INPUTS_SQL},
typed AS (
  SELECT c.*, t.dateId, t.dayOfMonth, t.year, t.weekNumber,
         count(*) OVER (PARTITION BY t.dateId) AS copies
  FROM (SELECT *, row_number() OVER () AS rid FROM calendar_days) c
  JOIN (SELECT *, row_number() OVER () AS rid FROM typed_calendar) t USING (rid)
)
SELECT datekey, calendardate, issues FROM (
  SELECT datekey, calendardate, list_sort(list_filter([
    CASE WHEN dateId IS NULL THEN 'datekey' END,
    CASE WHEN dateId IS NOT NULL AND copies > 1 THEN 'duplicate' END,
    CASE WHEN weekNumber IS NULL OR weekNumber NOT BETWEEN 1 AND 52 THEN 'week' END,
    CASE WHEN year IS NULL THEN 'year' END,
    CASE WHEN dayOfMonth IS NULL OR dayOfMonth NOT BETWEEN 1 AND 31 THEN 'day' END,
    CASE WHEN coalesce(datekey <> trim(datekey), false) OR coalesce(datecalendarday <> trim(datecalendarday), false)
           OR coalesce(datecalendaryear <> trim(datecalendaryear), false)
           OR coalesce(weeknumberofseason <> trim(weeknumberofseason), false)
           OR coalesce(calendardate <> trim(calendardate), false) THEN 'padding' END
  ], lambda x: x IS NOT NULL)) AS issues FROM typed
) WHERE len(issues) > 0
"""
LABEL_VARIANTS_SQL = """
WITH vals AS (
  SELECT 'channel' AS attribute, channel AS value FROM store_master
  UNION ALL SELECT 'division', division FROM product_master
  UNION ALL SELECT 'gender', gender FROM product_master
  UNION ALL SELECT 'category', category FROM product_master
)
SELECT attribute, replace(upper(trim(value)), 'ß', 'SS') AS normalized, list_sort(list(DISTINCT value)) AS variants,
       count(*) AS "rows"
FROM vals WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""
WEEKLY_YEARLY_RECONCILIATION_SQL = f"""WITH {TYPED_INPUTS_SQL},
weekly AS (
  SELECT year, channel, division, gender, category,
         sum(coalesce(w_net, 0.0)) AS weeklyNet, sum(CAST(coalesce(w_units, 0) AS DOUBLE)) AS weeklyUnits
  FROM (SELECT year, channel, division, gender, category, weekNumber, sum(netSales) AS w_net, sum(salesUnits) AS w_units
        FROM enriched_sales GROUP BY ALL) GROUP BY ALL
),
yearly AS (
  SELECT year, channel, division, gender, category, coalesce(sum(netSales), 0.0) AS yearlyNet,
         CAST(coalesce(sum(salesUnits), 0) AS DOUBLE) AS yearlyUnits
  FROM enriched_sales GROUP BY ALL
)
SELECT w.year, w.channel, w.division, w.gender, w.category, weeklyNet, yearlyNet, weeklyNet - yearlyNet AS netDiff,
       weeklyUnits, yearlyUnits, weeklyUnits - yearlyUnits AS unitsDiff
FROM weekly w JOIN yearly y ON w.year IS NOT DISTINCT FROM y.year AND w.channel IS NOT DISTINCT FROM y.channel
 AND w.division IS NOT DISTINCT FROM y.division AND w.gender IS NOT DISTINCT FROM y.gender
 AND w.category IS NOT DISTINCT FROM y.category
"""
