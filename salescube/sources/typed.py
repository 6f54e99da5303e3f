"""Typed views of the raw inputs and the fixed week domain.

Each function selects its columns by name and applies the lenient parsing
rules, so every malformed number becomes NULL and no row is dropped here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import WEEKS, lenient_bigint, lenient_double, lenient_int, week_tag
from salescube.sources.raw import (
    CALENDAR_TABLE,
    PRODUCT_TABLE,
    REQUIRED_COLUMNS,
    SALES_TABLE,
    STORE_TABLE,
    RawInputs,
    read_raw_inputs,
    require_columns,
)

SALES_COLUMNS = ["saleId", "netSales", "salesUnits", "storeId", "dateId", "productId"]
CALENDAR_COLUMNS = ["dateId", "dayOfMonth", "year", "weekNumber"]
STORE_COLUMNS = ["storeId", "channel", "country"]
PRODUCT_COLUMNS = ["productId", "division", "gender", "category"]


def typed_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines typed by name; ``keep`` carries raw columns through unchanged.

    saleId is BIGINT and salesUnits, storeId and dateId INT under the integer
    rule; netSales is DOUBLE under the decimal rule; productId stays verbatim.
    """
    require_columns(raw, REQUIRED_COLUMNS[SALES_TABLE] + list(keep), SALES_TABLE)
    return raw.select(
        lenient_bigint("saleId").alias("saleId"),
        lenient_double("netSales").alias("netSales"),
        lenient_int("salesUnits").alias("salesUnits"),
        lenient_int("storeId").alias("storeId"),
        lenient_int("dateId").alias("dateId"),
        F.col("productId"),
        *[F.col(c) for c in keep],
    )


def typed_calendar(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar days typed and renamed to the report's names; no row dropped."""
    require_columns(raw, REQUIRED_COLUMNS[CALENDAR_TABLE] + list(keep), CALENDAR_TABLE)
    return raw.select(
        lenient_int("datekey").alias("dateId"),
        lenient_int("datecalendarday").alias("dayOfMonth"),
        lenient_int("datecalendaryear").alias("year"),
        lenient_int("weeknumberofseason").alias("weekNumber"),
        *[F.col(c) for c in keep],
    )


def typed_store(raw: DataFrame) -> DataFrame:
    """Store list with an integer id; channel and country kept verbatim."""
    require_columns(raw, REQUIRED_COLUMNS[STORE_TABLE], STORE_TABLE)
    return raw.select(lenient_int("storeid").alias("storeId"), F.col("channel"), F.col("country"))


def typed_product(raw: DataFrame) -> DataFrame:
    """Product list with the string id and three labels verbatim."""
    require_columns(raw, REQUIRED_COLUMNS[PRODUCT_TABLE], PRODUCT_TABLE)
    return raw.select(
        F.col("productid").alias("productId"), F.col("division"), F.col("gender"), F.col("category")
    )


def calendar_week_tags(calendar: DataFrame) -> DataFrame:
    """Typed calendar days whose season week is 1..52, with their week tag.

    Days with a NULL, 0, 53 or other week are dropped; repeated or conflicting
    day keys stay repeated and a NULL year is kept.
    """
    return calendar.where(F.col("weekNumber").between(1, WEEKS)).withColumn("weekTag", week_tag("weekNumber"))


def week_domain(spark: SparkSession) -> DataFrame:
    """The fixed 52 week labels W1..W52 with their numbers."""
    return spark.range(1, WEEKS + 1).select(
        week_tag(F.col("id")).alias("weekTag"), F.col("id").cast("int").alias("weekNumber")
    )


def week_domain_days(spark: SparkSession, calendar: DataFrame) -> DataFrame:
    """The 52 week labels with the number of calendar rows each holds (0 if none)."""
    days = (
        calendar.where(F.col("weekNumber").between(1, WEEKS))
        .groupBy("weekNumber")
        .agg(F.count(F.lit(1)).alias("calendarDays"))
    )
    return (
        week_domain(spark)
        .join(days, "weekNumber", "left")
        .select("weekTag", "weekNumber", F.coalesce("calendarDays", F.lit(0)).cast("bigint").alias("calendarDays"))
    )


@dataclass(frozen=True)
class StarInputs:
    """The four typed inputs of the sales report."""

    sales: DataFrame
    calendar: DataFrame
    store: DataFrame
    product: DataFrame


def type_inputs(raw: RawInputs) -> StarInputs:
    return StarInputs(
        sales=typed_sales(raw.sales),
        calendar=typed_calendar(raw.calendar),
        store=typed_store(raw.store),
        product=typed_product(raw.product),
    )


def load_star_inputs(
    spark: SparkSession, base_path: str, fmt: str = "parquet", file_names: Mapping[str, str] | None = None
) -> StarInputs:
    """Read the four raw inputs from one base location and return them typed."""
    return type_inputs(read_raw_inputs(spark, base_path, fmt, file_names))


__all__ = [
    "CALENDAR_COLUMNS",
    "CALENDAR_TABLE",
    "PRODUCT_COLUMNS",
    "PRODUCT_TABLE",
    "SALES_COLUMNS",
    "SALES_TABLE",
    "STORE_COLUMNS",
    "STORE_TABLE",
    "StarInputs",
    "calendar_week_tags",
    "load_star_inputs",
    "type_inputs",
    "typed_calendar",
    "typed_product",
    "typed_sales",
    "typed_store",
    "week_domain",
    "week_domain_days",
]


# Check SQL (DuckDB dialect) for the typed inputs: the same results stated independently, for the tests.
# It states the same rules independently: the integer rule keeps the integer part
# of sign-digits-fraction text, the decimal rule also allows an exponent, and
# upper-casing maps 'ß' to 'SS' as Spark does.
TYPED_INPUTS_SQL = r"""
typed_sales AS (
  SELECT
    CASE WHEN regexp_full_match(trim(saleId), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(saleId), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS BIGINT) END AS saleId,
    CASE WHEN regexp_full_match(trim(netSales), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(netSales) AS DOUBLE) END AS netSales,
    CASE WHEN regexp_full_match(trim(salesUnits), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(salesUnits), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS salesUnits,
    CASE WHEN regexp_full_match(trim(storeId), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(storeId), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS storeId,
    CASE WHEN regexp_full_match(trim(dateId), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(dateId), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS dateId,
    productId,
    loadedAt
  FROM pos_sales
),
typed_calendar AS (
  SELECT
    CASE WHEN regexp_full_match(trim(datekey), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(datekey), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS dateId,
    CASE WHEN regexp_full_match(trim(datecalendarday), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(datecalendarday), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS dayOfMonth,
    CASE WHEN regexp_full_match(trim(datecalendaryear), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(datecalendaryear), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(trim(weeknumberofseason), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(weeknumberofseason), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS weekNumber,
    calendardate
  FROM calendar_days
),
typed_store AS (
  SELECT
    CASE WHEN regexp_full_match(trim(storeid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(trim(storeid), '\.[0-9]*$', ''), '^([+-]?)$', '\10') AS INTEGER) END AS storeId,
    channel,
    country
  FROM store_master
),
typed_product AS (
  SELECT productid AS productId, division, gender, category FROM product_master
),
calendar_week_tags AS (
  SELECT dateId, dayOfMonth, year, weekNumber, 'W' || CAST(weekNumber AS VARCHAR) AS weekTag, calendardate
  FROM typed_calendar WHERE weekNumber BETWEEN 1 AND 52
),
sales_with_calendar AS (
  SELECT s.saleId, s.netSales, s.salesUnits, s.storeId, s.dateId, s.productId, c.year, c.weekNumber, c.weekTag,
         s.loadedAt, c.calendardate
  FROM typed_sales s JOIN calendar_week_tags c ON s.dateId = c.dateId
),
enriched_sales AS (
  SELECT s.saleId, s.netSales, s.salesUnits, s.storeId, s.dateId, s.productId, s.year, s.weekTag,
         st.channel, st.country, p.division, p.gender, p.category,
         concat_ws('_', CAST(s.year AS VARCHAR), replace(upper(st.channel), 'ß', 'SS'), replace(upper(p.division), 'ß', 'SS'),
                   replace(upper(p.gender), 'ß', 'SS'), replace(upper(p.category), 'ß', 'SS')) AS uniqueKey,
         s.weekNumber, s.loadedAt, s.calendardate
  FROM sales_with_calendar s
  JOIN typed_store st ON s.storeId = st.storeId
  JOIN typed_product p ON s.productId = p.productId
)
"""

TYPED_SALES_SQL = f"WITH {TYPED_INPUTS_SQL} SELECT saleId, netSales, salesUnits, storeId, dateId, productId FROM typed_sales"
TYPED_CALENDAR_SQL = f"WITH {TYPED_INPUTS_SQL} SELECT dateId, dayOfMonth, year, weekNumber FROM typed_calendar"
TYPED_STORE_SQL = f"WITH {TYPED_INPUTS_SQL} SELECT storeId, channel, country FROM typed_store"
TYPED_PRODUCT_SQL = f"WITH {TYPED_INPUTS_SQL} SELECT productId, division, gender, category FROM typed_product"
CALENDAR_WEEK_TAGS_SQL = (
    f"WITH {TYPED_INPUTS_SQL} SELECT dateId, dayOfMonth, year, weekNumber, weekTag FROM calendar_week_tags"
)
WEEK_DOMAIN_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT 'W' || CAST(n AS VARCHAR) AS weekTag, CAST(n AS INTEGER) AS weekNumber,
       CAST((SELECT count(*) FROM typed_calendar c WHERE c.weekNumber = n) AS BIGINT) AS calendarDays
FROM range(1, 53) t(n)
"""
