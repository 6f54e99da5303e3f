"""Jobs over the typed inputs: each takes a session and the inputs' base location.

These expose the building blocks of the report as tables of their own, for
checking the inputs and for downstream use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salescube.operators import star
from salescube.operators.aggregates import store_product_totals
from salescube.operators.weeks import fill_missing_weeks
from salescube.sources import (
    CALENDAR_TABLE,
    PRODUCT_TABLE,
    SALES_TABLE,
    STORE_TABLE,
    read_raw,
)
from salescube.sources import typed as typed_tables
from salescube.sources.typed import TYPED_INPUTS_SQL

# Divisions the division jobs keep when none are given.
DEFAULT_DIVISIONS = ("FOOTWEAR", "EQUIPMENT")


def _sales(spark: SparkSession, base_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return typed_tables.typed_sales(read_raw(spark, base_path, SALES_TABLE), keep)


def _calendar(spark: SparkSession, base_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return typed_tables.typed_calendar(read_raw(spark, base_path, CALENDAR_TABLE), keep)


def _store(spark: SparkSession, base_path: str) -> DataFrame:
    return typed_tables.typed_store(read_raw(spark, base_path, STORE_TABLE))


def _product(spark: SparkSession, base_path: str) -> DataFrame:
    return typed_tables.typed_product(read_raw(spark, base_path, PRODUCT_TABLE))


def typed_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales lines typed by name with lenient number parsing."""
    return _sales(spark, base_path)


def typed_calendar(spark: SparkSession, base_path: str) -> DataFrame:
    """Calendar days typed and renamed; no row dropped, no week checked."""
    return _calendar(spark, base_path)


def typed_store(spark: SparkSession, base_path: str) -> DataFrame:
    """Store list: integer id, channel and country verbatim."""
    return _store(spark, base_path)


def typed_product(spark: SparkSession, base_path: str) -> DataFrame:
    """Product list: string id and three labels verbatim."""
    return _product(spark, base_path)


def star_inputs_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Load all four typed inputs (failing on a missing column); returns the store part."""
    inputs = typed_tables.load_star_inputs(spark, base_path)
    return inputs.store


def week_domain(spark: SparkSession, base_path: str) -> DataFrame:
    """The 52 week labels with the number of calendar rows in each week."""
    return typed_tables.week_domain_days(spark, _calendar(spark, base_path))


def calendar_week_tags(spark: SparkSession, base_path: str) -> DataFrame:
    """Calendar days with a week label; days outside weeks 1-52 dropped."""
    return typed_tables.calendar_week_tags(_calendar(spark, base_path))


def division_filter(spark: SparkSession, base_path: str, divisions: Sequence[str] = DEFAULT_DIVISIONS) -> DataFrame:
    """Product rows of the chosen divisions (exact, case-sensitive)."""
    return star.division_filter(_product(spark, base_path), divisions)


def division_semi_join(
    spark: SparkSession, base_path: str, divisions: Sequence[str] = DEFAULT_DIVISIONS
) -> DataFrame:
    """Sales lines of products in the chosen divisions; an empty list keeps all."""
    return star.division_semi_join(_sales(spark, base_path), _product(spark, base_path), divisions)


def sales_with_calendar(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales lines with the year, season week and week tag of their day."""
    weeks = typed_tables.calendar_week_tags(_calendar(spark, base_path))
    return star.sales_with_calendar(_sales(spark, base_path), weeks)


def enriched_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales lines with day, store and product, their segment and report key."""
    weeks = typed_tables.calendar_week_tags(_calendar(spark, base_path))
    enriched = star.enriched_sales(_sales(spark, base_path), weeks, _store(spark, base_path), _product(spark, base_path))
    return enriched.select(*star.ENRICHED_COLUMNS)


def weekly_store_product_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue and units per store, product, year and season week."""
    return store_product_totals(sales_with_calendar(spark, base_path), by_week=True)


def yearly_store_product_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Revenue and units per store, product and year (valid weeks only)."""
    return store_product_totals(sales_with_calendar(spark, base_path), by_week=False)


def store_product_week_grid(spark: SparkSession, base_path: str) -> DataFrame:
    """Dense 52-week revenue and units for every store, product and year that sold."""
    keys = ["storeId", "productId", "year"]
    dense = fill_missing_weeks(sales_with_calendar(spark, base_path), keys)
    return dense.select(*keys, "weekNumber", "weekTag", "netSales", "salesUnits")


def typed_sales_with_load_time(spark: SparkSession, base_path: str) -> DataFrame:
    """Typed sales lines that also carry the raw load time."""
    return _sales(spark, base_path, keep=("loadedAt",))


def calendar_with_dates(spark: SparkSession, base_path: str) -> DataFrame:
    """Typed calendar days that also carry the ISO calendar date."""
    return _calendar(spark, base_path, keep=("calendardate",))


# Check SQL (DuckDB dialect) for these jobs: the same results stated independently, for the tests.
DIVISION_FILTER_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT productId, division, gender, category FROM typed_product WHERE division IN ('FOOTWEAR', 'EQUIPMENT')
"""
DIVISION_SEMI_JOIN_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT saleId, netSales, salesUnits, storeId, dateId, productId FROM typed_sales
WHERE productId IN (SELECT productId FROM typed_product WHERE division IN ('FOOTWEAR', 'EQUIPMENT'))
"""
SALES_WITH_CALENDAR_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, year, weekNumber, weekTag FROM sales_with_calendar
"""
ENRICHED_SALES_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, year, weekTag, channel, country, division, gender,
       category, uniqueKey
FROM enriched_sales
"""
WEEKLY_STORE_PRODUCT_TOTALS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT storeId, productId, year, weekTag, sum(netSales) AS netSales, CAST(sum(salesUnits) AS BIGINT) AS salesUnits
FROM sales_with_calendar GROUP BY storeId, productId, year, weekTag
"""
YEARLY_STORE_PRODUCT_TOTALS_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT storeId, productId, year, sum(netSales) AS netSales, CAST(sum(salesUnits) AS BIGINT) AS salesUnits
FROM sales_with_calendar GROUP BY storeId, productId, year
"""
STORE_PRODUCT_WEEK_GRID_SQL = f"""WITH {TYPED_INPUTS_SQL},
totals AS (
  SELECT storeId, productId, year, weekNumber, sum(netSales) AS net, sum(salesUnits) AS units
  FROM sales_with_calendar GROUP BY ALL
),
keys AS (SELECT DISTINCT storeId, productId, year FROM totals)
SELECT k.storeId, k.productId, k.year, CAST(w.n AS INTEGER) AS weekNumber, 'W' || CAST(w.n AS VARCHAR) AS weekTag,
       coalesce(t.net, 0.0) AS netSales, CAST(coalesce(t.units, 0) AS DOUBLE) AS salesUnits
FROM keys k CROSS JOIN range(1, 53) w(n)
LEFT JOIN totals t ON k.storeId IS NOT DISTINCT FROM t.storeId AND k.productId IS NOT DISTINCT FROM t.productId
 AND k.year IS NOT DISTINCT FROM t.year AND t.weekNumber = w.n
"""
