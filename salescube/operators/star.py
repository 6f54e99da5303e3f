"""Star joins: sales lines with their day, store and product.

Join strategy. No side is broadcast by hint. Spark broadcasts a side only when
its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise plans a sort-merge join; adaptive execution re-checks with the
measured sizes and splits skewed partitions (a hot store or best-selling
product) across tasks. The calendar holds one row per day, so it stays far under
the threshold whatever the volume of sales; the store and product lists grow
with the business and are broadcast only while they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescube.functions import unique_key

SALES_WITH_CALENDAR_COLUMNS = [
    "saleId", "netSales", "salesUnits", "storeId", "dateId", "productId", "year", "weekNumber", "weekTag",
]
ENRICHED_COLUMNS = [
    "saleId", "netSales", "salesUnits", "storeId", "dateId", "productId", "year", "weekTag",
    "channel", "country", "division", "gender", "category", "uniqueKey",
]


def division_filter(product: DataFrame, divisions: Sequence[str]) -> DataFrame:
    """Product rows whose division equals a listed value exactly.

    Case-sensitive and untrimmed; NULL never matches and an empty list keeps
    nothing. Repeated product rows stay repeated.
    """
    if not divisions:
        return product.where(F.lit(False))
    return product.where(F.col("division").isin(list(divisions)))


def division_semi_join(sales: DataFrame, product: DataFrame, divisions: Sequence[str]) -> DataFrame:
    """Sales lines whose product id has a row in one of ``divisions``.

    Each kept line appears once however many product rows match. An empty list
    keeps every line, including NULL and unknown products.
    """
    if not divisions:
        return sales
    kept = division_filter(product, divisions).select("productId")
    return sales.join(kept, "productId", "left_semi").select(*sales.columns)


def products_of_divisions(product: DataFrame, divisions: Sequence[str] | None) -> DataFrame:
    """Every product row whose id has at least one row in ``divisions``.

    A sale kept by the division filter still joins every row of its product id,
    so a conflicting duplicate can carry it into an unlisted division. Flagging
    ids on the product side lets the report do one join with the product list
    instead of a semi-join and a join.
    """
    if not divisions:
        return product
    listed = F.col("division").isin(list(divisions))
    flagged = product.withColumn("_listed", F.max(F.coalesce(listed, F.lit(False))).over(Window.partitionBy("productId")))
    return flagged.where("_listed").drop("_listed")


def sales_with_calendar(
    sales: DataFrame, calendar_weeks: DataFrame, calendar_extra: Sequence[str] = ()
) -> DataFrame:
    """Sales lines with the year, season week and week tag of their day.

    ``calendar_weeks`` is the week-tagged calendar. One row per matching pair:
    a day with two calendar rows gives two rows, and lines whose day is NULL,
    unknown or has no valid week vanish. Extra sales columns are kept, and
    ``calendar_extra`` names calendar columns to carry along.
    """
    days = calendar_weeks.select("dateId", "year", "weekNumber", "weekTag", *calendar_extra)
    joined = sales.join(days, "dateId")
    extra = [c for c in sales.columns if c not in SALES_WITH_CALENDAR_COLUMNS]
    return joined.select(*SALES_WITH_CALENDAR_COLUMNS, *extra, *calendar_extra)


def join_stores(df: DataFrame, store: DataFrame) -> DataFrame:
    """Inner join adding channel and country; NULL or unknown stores drop the row."""
    return df.join(store.select("storeId", "channel", "country"), "storeId")


def join_products(df: DataFrame, product: DataFrame, divisions: Sequence[str] | None = None) -> DataFrame:
    """Inner join adding division, gender and category, optionally for some divisions only."""
    products = products_of_divisions(product, divisions).select("productId", "division", "gender", "category")
    return df.join(products, "productId")


def enrich(
    sales_calendar: DataFrame,
    store: DataFrame,
    product: DataFrame,
    divisions: Sequence[str] | None = None,
) -> DataFrame:
    """Dated sales lines joined to store and product, with the report key.

    Inner joins: a NULL or unknown store or product drops the line, and a
    repeated dimension key multiplies it. With ``divisions`` only lines whose
    product id has a listed row are kept. Extra columns of the input are kept.
    """
    joined = join_products(join_stores(sales_calendar, store), product, divisions)
    extra = [c for c in sales_calendar.columns if c not in ENRICHED_COLUMNS]
    return joined.select(*ENRICHED_COLUMNS[:-1], unique_key().alias("uniqueKey"), *extra)


def enriched_sales(
    sales: DataFrame,
    calendar_weeks: DataFrame,
    store: DataFrame,
    product: DataFrame,
    divisions: Sequence[str] | None = None,
    calendar_extra: Sequence[str] = (),
) -> DataFrame:
    """Typed sales with day, store and product: the base of every report."""
    return enrich(sales_with_calendar(sales, calendar_weeks, calendar_extra), store, product, divisions)
