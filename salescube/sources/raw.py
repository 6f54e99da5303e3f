"""Reading the raw star-schema inputs.

The four inputs land as headered text, so every column is a string and nothing
is trusted. Readers select columns by name: column order and extra columns do
not matter, a missing required column is an error raised before any job runs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# File names of the raw inputs under a base location.
SALES_TABLE = "pos_sales"
CALENDAR_TABLE = "calendar_days"
STORE_TABLE = "store_master"
PRODUCT_TABLE = "product_master"
REQUESTS_TABLE = "report_requests"

# Raw columns each input must carry (header spelling of the source files).
REQUIRED_COLUMNS = {
    SALES_TABLE: ["saleId", "netSales", "salesUnits", "storeId", "dateId", "productId"],
    CALENDAR_TABLE: ["datekey", "datecalendarday", "datecalendaryear", "weeknumberofseason"],
    STORE_TABLE: ["storeid", "channel", "country"],
    PRODUCT_TABLE: ["productid", "division", "gender", "category"],
    REQUESTS_TABLE: ["requestId", "divisions", "granularity", "outputFormat", "outputPath"],
}


class MissingColumnError(ValueError):
    """A raw input lacks a column the report needs."""


def require_columns(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail early, with a readable message, when ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}; found {sorted(present)}")
    return df


def table_path(base_path: str, table: str, fmt: str = "parquet") -> str:
    """Location of one input under a base location (``{base}/{table}.{fmt}``)."""
    return f"{base_path.rstrip('/')}/{table}.{fmt}"


def read_csv_strings(spark: SparkSession, path: str, alias: str | None = None) -> DataFrame:
    """Headered CSV read as untrimmed strings, without schema inference.

    Values may hold commas, doubled quotes and line breaks. Line breaks keep Spark from
    splitting a file, so large inputs should land as a folder of several files.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    return df.alias(alias) if alias else df


def read_raw(
    spark: SparkSession, base_path: str, table: str, fmt: str = "parquet", file_name: str | None = None
) -> DataFrame:
    """One raw input from a base location, checked for its columns; ``file_name`` if it has another name."""
    path = f"{base_path.rstrip('/')}/{file_name}" if file_name else table_path(base_path, table, fmt)
    df = read_csv_strings(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    if table in REQUIRED_COLUMNS:
        require_columns(df, REQUIRED_COLUMNS[table], table)
    return df.alias(table)


@dataclass(frozen=True)
class RawInputs:
    """The four raw inputs of the sales report."""

    sales: DataFrame
    calendar: DataFrame
    store: DataFrame
    product: DataFrame


def read_raw_inputs(
    spark: SparkSession, base_path: str, fmt: str = "parquet", file_names: Mapping[str, str] | None = None
) -> RawInputs:
    """Read the four raw inputs from one base location; ``file_names`` maps tables to other names."""
    names = file_names or {}
    return RawInputs(
        sales=read_raw(spark, base_path, SALES_TABLE, fmt, names.get(SALES_TABLE)),
        calendar=read_raw(spark, base_path, CALENDAR_TABLE, fmt, names.get(CALENDAR_TABLE)),
        store=read_raw(spark, base_path, STORE_TABLE, fmt, names.get(STORE_TABLE)),
        product=read_raw(spark, base_path, PRODUCT_TABLE, fmt, names.get(PRODUCT_TABLE)),
    )
