"""The yearly segment report in which every sale counts exactly once.

The plain report drops lines with unknown keys and multiplies lines whose dimension key
is repeated. Here each sale is taken in its latest version, product ids that lost their
leading zeros are repaired, and every dimension is reduced to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import SEGMENT
from salescube.plans.loading import CURRENT_SALES_CTE, current_inputs
from salescube.sources.typed import TYPED_INPUTS_SQL

# Digits of a complete product id.
PRODUCT_ID_DIGITS = 14


def repaired_product_id(column: str) -> Column:
    """The product id with the leading zeros that a numeric export removed."""
    short = F.col(column).rlike(rf"^[0-9]{{1,{PRODUCT_ID_DIGITS - 1}}}\z")
    return F.when(short, F.lpad(column, PRODUCT_ID_DIGITS, "0")).otherwise(F.col(column))


def one_row_per_key(rows: DataFrame, key: str, attributes: dict[str, Column]) -> DataFrame:
    """Each key with its attributes; one that has no value or conflicting ones is NULL."""
    agreed = [F.when(F.min(value) == F.max(value), F.min(value)).alias(name) for name, value in attributes.items()]
    return rows.groupBy(key).agg(*agreed)


def complete_sales_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Sales, revenue and units per year and unified labels, over all current sales.

    Sales whose day, store or product is unknown or ambiguous count under NULL labels.
    They are summed per day, store and product before the joins, which keeps the rows
    without a key from gathering in one task.
    """
    inputs = current_inputs(spark, base_path)

    def labels(*names: str) -> dict[str, Column]:
        return {name: F.upper(F.trim(name)) for name in names}

    days = one_row_per_key(inputs.calendar, "dateId", {"year": F.col("year")})
    stores = one_row_per_key(inputs.store, "storeId", labels("channel"))
    products = one_row_per_key(
        inputs.product.withColumn("productId", repaired_product_id("productId")),
        "productId",
        labels("division", "gender", "category"),
    )
    sales = (
        inputs.sales.withColumn("productId", repaired_product_id("productId"))
        .groupBy("dateId", "storeId", "productId")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("netSales").alias("netSales"),
            F.sum("salesUnits").cast("bigint").alias("salesUnits"),
        )
    )
    labelled = sales.join(days, "dateId", "left").join(stores, "storeId", "left").join(products, "productId", "left")
    return labelled.groupBy(*SEGMENT).agg(
        F.sum("sales").alias("sales"), F.sum("netSales").alias("netSales"), F.sum("salesUnits").alias("salesUnits")
    )


# Check SQL (DuckDB dialect) for this job: the same result stated independently, for the tests.
_REPAIRED_ID_SQL = "CASE WHEN regexp_full_match(productId, '[0-9]{1,13}') THEN lpad(productId, 14, '0') ELSE productId END"


def _agreed_label_sql(name: str) -> str:
    label = f"replace(upper(trim({name})), 'ß', 'SS')"
    return f"CASE WHEN count(DISTINCT {label}) = 1 THEN min({label}) END AS {name}"


COMPLETE_SALES_REPORT_SQL = (
    f"WITH {CURRENT_SALES_CTE}, "
    + TYPED_INPUTS_SQL.replace("FROM pos_sales", "FROM current_raw")
    + f""",
days AS (SELECT dateId, CASE WHEN count(DISTINCT year) = 1 THEN min(year) END AS year FROM typed_calendar GROUP BY dateId),
stores AS (SELECT storeId, {_agreed_label_sql("channel")} FROM typed_store GROUP BY storeId),
products AS (
  SELECT {_REPAIRED_ID_SQL} AS id, {_agreed_label_sql("division")}, {_agreed_label_sql("gender")}, {_agreed_label_sql("category")}
  FROM typed_product GROUP BY id
),
sold AS (SELECT *, {_REPAIRED_ID_SQL} AS id FROM typed_sales)
SELECT d.year, st.channel, p.division, p.gender, p.category, count(*) AS sales, sum(s.netSales) AS netSales,
       CAST(sum(s.salesUnits) AS BIGINT) AS salesUnits
FROM sold s LEFT JOIN days d ON s.dateId = d.dateId LEFT JOIN stores st ON s.storeId = st.storeId
LEFT JOIN products p ON s.id = p.id
GROUP BY d.year, st.channel, p.division, p.gender, p.category
"""
)
