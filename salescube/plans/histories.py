"""Jobs that set each sale beside what happened to the same product before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescube.operators.current import latest_versions
from salescube.operators.returns import match_returns
from salescube.plans.inputs import _calendar, _store
from salescube.plans.loading import CURRENT_SALES_CTE
from salescube.sources import SALES_TABLE, read_raw, typed_sales
from salescube.sources.typed import TYPED_INPUTS_SQL

TYPED_VALUES = ("netSales", "salesUnits", "storeId", "dateId", "productId")


def typed_versions(raw: DataFrame, columns: Sequence[str] = TYPED_VALUES) -> DataFrame:
    """The latest version of each sale with the landed sale id as ``saleText``, its load time and typed ``columns``.

    Lines are typed before their versions are compared, so that only the values asked for are shuffled.
    """
    typed = typed_sales(raw.withColumn("saleText", F.col("saleId")), keep=("saleText", "loadedAt"))
    return latest_versions(typed.select(F.col("saleText").alias("saleId"), "loadedAt", *columns)).withColumnRenamed("saleId", "saleText")


def current_sales(spark: SparkSession, base_path: str, columns: Sequence[str] = TYPED_VALUES) -> DataFrame:
    """Typed sales in their latest versions, with the landed sale id as ``saleText``."""
    return typed_versions(read_raw(spark, base_path, SALES_TABLE), columns)


def _dated_sales(spark: SparkSession, base_path: str, columns: Sequence[str] = TYPED_VALUES) -> DataFrame:
    """Current sales of days that the calendar lists."""
    days = _calendar(spark, base_path).select("dateId").distinct()
    return current_sales(spark, base_path, columns).join(days, "dateId", "left_semi")


def returns_matched_to_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Returned units with the earlier sales they came from, oldest first, and how long they were kept."""
    lines = _dated_sales(spark, base_path, ["salesUnits", "storeId", "dateId", "productId"]).where("storeId IS NOT NULL AND productId IS NOT NULL AND salesUnits <> 0")
    return match_returns(lines.select(
        F.col("saleText").alias("saleId"), "storeId", "productId", "dateId", F.col("salesUnits").cast("long").alias("units")))


def price_before_each_sale(spark: SparkSession, base_path: str) -> DataFrame:
    """Unit price of each sale beside the product's latest earlier price in the same country.

    Prices are first averaged per product, country and day. A product has few days, so
    the day before is a neighbouring row, and a sale only has to look up its own day.
    """
    store = _store(spark, base_path).select("storeId", F.trim("country").alias("country"))
    countries = store.where("storeId IS NOT NULL AND country IS NOT NULL").distinct()
    sales = _dated_sales(spark, base_path).where("netSales IS NOT NULL AND productId IS NOT NULL AND salesUnits > 0").join(
        countries, "storeId").select("saleText", "country", "productId", "dateId", "netSales", "salesUnits")
    place = ["productId", "country"]
    days = sales.groupBy(*place, "dateId").agg((F.sum("netSales") / F.sum("salesUnits")).alias("dayPrice"))
    order = Window.partitionBy(*place).orderBy("dateId")
    before = days.select(
        *place, "dateId", F.lag("dateId").over(order).alias("previousDateId"), F.lag("dayPrice").over(order).alias("previousPrice"))
    return sales.join(before, [*place, "dateId"]).select(
        F.col("saleText").alias("saleId"), "country", "productId", "dateId",
        (F.col("netSales") / F.col("salesUnits")).alias("price"), "previousDateId", "previousPrice")


# Check SQL (DuckDB dialect) for these jobs: the same results stated independently, for the tests.
CURRENT_TYPED_SQL = f"{CURRENT_SALES_CTE}, " + TYPED_INPUTS_SQL.replace("FROM pos_sales", "FROM current_raw").replace(
    "    productId,\n    loadedAt\n", "    productId,\n    loadedAt,\n    current_raw.saleId AS saleText\n")
RETURNS_MATCHED_TO_SALES_SQL = f"""WITH {CURRENT_TYPED_SQL},
lines AS (
  SELECT saleText AS saleId, storeId, productId, dateId, CAST(salesUnits AS BIGINT) AS units FROM typed_sales
  WHERE storeId IS NOT NULL AND productId IS NOT NULL AND salesUnits <> 0
    AND dateId IN (SELECT dateId FROM typed_calendar WHERE dateId IS NOT NULL)
),
running AS (
  SELECT *, sum(greatest(units, 0)) OVER w AS sold, sum(greatest(-units, 0)) OVER w AS back FROM lines
  WINDOW w AS (PARTITION BY storeId, productId ORDER BY dateId, units < 0, saleId ROWS UNBOUNDED PRECEDING)
),
lost AS (
  SELECT *, greatest(0, max(back - sold) OVER w) AS lost FROM running
  WINDOW w AS (PARTITION BY storeId, productId ORDER BY dateId, units < 0, saleId ROWS UNBOUNDED PRECEDING)
),
returned AS (
  SELECT *, back - lost AS last, lost - coalesce(lag(lost) OVER (
    PARTITION BY storeId, productId ORDER BY dateId, units < 0, saleId), 0) AS unmatched FROM lost
)
SELECT r.saleId AS returnId, s.saleId AS soldId, r.storeId, r.productId,
  CAST(least(r.last, s.sold) - greatest(r.last + r.units + r.unmatched, s.sold - s.units) AS BIGINT) AS units,
  r.dateId - s.dateId AS daysKept
FROM returned r JOIN running s ON r.storeId = s.storeId AND r.productId = s.productId AND r.units < 0 AND s.units > 0
  AND least(r.last, s.sold) > greatest(r.last + r.units + r.unmatched, s.sold - s.units)
UNION ALL
SELECT saleId, NULL, storeId, productId, CAST(unmatched AS BIGINT), NULL FROM returned WHERE units < 0 AND unmatched > 0
"""
PRICE_BEFORE_EACH_SALE_SQL = f"""WITH {CURRENT_TYPED_SQL},
countries AS (SELECT DISTINCT storeId, trim(country, ' ') AS country FROM typed_store WHERE country IS NOT NULL),
lines AS (
  SELECT s.saleText, c.country, s.productId, s.dateId, s.netSales, s.salesUnits
  FROM typed_sales s JOIN countries c ON s.storeId = c.storeId
  WHERE s.netSales IS NOT NULL AND s.productId IS NOT NULL AND s.salesUnits > 0
    AND s.dateId IN (SELECT dateId FROM typed_calendar WHERE dateId IS NOT NULL)
),
days AS (
  SELECT productId, country, dateId, sum(netSales) / sum(salesUnits) AS price FROM lines GROUP BY productId, country, dateId
)
SELECT l.saleText AS saleId, l.country, l.productId, l.dateId, l.netSales / l.salesUnits AS price,
  d.dateId AS previousDateId, d.price AS previousPrice
FROM lines l ASOF LEFT JOIN days d ON l.productId = d.productId AND l.country = d.country AND l.dateId > d.dateId
"""
