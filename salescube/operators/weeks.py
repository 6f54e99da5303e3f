"""52-week series: pivoting, gap filling and labelled series.

Every week-shaped result is built from one pivot with the 52 week numbers given
explicitly. Spark plans it as an aggregation to (keys, week) followed by a
second aggregation that spreads the weeks into columns, so the shuffle carries
at most 52 partial rows per key and task, and the pivot values never have to be
discovered by an extra job. Gap filling reads the pivoted row, so it needs no
cross join with a week table and no self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescube.functions import WEEK_COLUMNS, WEEKS, measure_struct, week_struct

WEEK_NUMBERS = list(range(1, WEEKS + 1))


def week_pivot(
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Column],
    week: str = "weekNumber",
) -> DataFrame:
    """Sum each measure into one column per week: ``{measure}_W1 .. {measure}_W52``.

    A week without rows, or with only NULLs, is NULL. All 52 columns exist in
    week order even when no row has that week or the input is empty.
    """
    aggs = [F.sum(c).alias(name) for name, c in measures.items()]
    pivoted = df.groupBy(*keys).pivot(week, WEEK_NUMBERS).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in measures:
        for n in WEEK_NUMBERS:
            source = f"{n}_{name}" if len(measures) > 1 else f"{n}"
            cols.append(F.col(f"`{source}`").alias(f"{name}_W{n}"))
    return pivoted.select(*cols)


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL and NaN with 0 in the given numeric columns; other columns untouched."""
    filled = {c: F.when(F.isnan(c), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast(t)
              for c, t in df.select(*columns).dtypes}
    return df.withColumns(filled)


def week_columns(prefix: str, zero_fill: bool, as_double: bool = True) -> list[Column]:
    """The 52 week cells named W1..W52 from ``{prefix}W1..``."""
    out = []
    for name in WEEK_COLUMNS:
        cell = F.col(f"{prefix}{name}")
        if as_double:
            cell = cell.cast("double")
        if zero_fill:
            cell = F.coalesce(cell, F.lit(0.0))
        out.append(cell.alias(name))
    return out


def dense_weeks(
    pivoted: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Long form of a week pivot: 52 rows per key, missing weeks as 0.0 DOUBLE."""
    rows = []
    for n in WEEK_NUMBERS:
        cells = [F.coalesce(F.col(f"{m}_W{n}").cast("double"), F.lit(0.0)).alias(m) for m in measures]
        rows.append(F.struct(F.lit(n).alias("weekNumber"), F.lit(f"W{n}").alias("weekTag"), *cells))
    return pivoted.select(*keys, F.inline(F.array(*rows)))


def fill_missing_weeks(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("netSales", "salesUnits"),
) -> DataFrame:
    """Every key with a row gets all 52 weeks; 0.0 where nothing was sold.

    Each cell is the true sum of the key's rows for that week: the rows are
    summed per key and week before densifying, so keys built from several
    stores or products are not counted once per store-product pair. Until then
    a key holds only its weeks with sales, as most keys of a large table have few.
    """
    sums = df.groupBy(*keys, "weekNumber").agg(*[F.sum(m).cast("double").alias(m) for m in measures])
    sold = F.when(F.col("weekNumber").between(1, WEEKS), F.struct("weekNumber", F.struct(*measures)))
    held = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(sold)).alias("weeksSold"))
    rows = []
    for n in WEEK_NUMBERS:
        cells = [F.coalesce(F.col("weeksSold")[n][m], F.lit(0.0)).alias(m) for m in measures]
        rows.append(F.struct(F.lit(n).alias("weekNumber"), F.lit(f"W{n}").alias("weekTag"), *cells))
    return held.select(*keys, F.inline(F.array(*rows)))


def measure_series(pivoted: DataFrame, keys: Sequence[str], measure: str, label: str) -> DataFrame:
    """One labelled, zero-filled 52-week series per key: ``dataRowId`` + W1..W52."""
    return pivoted.select(*keys, F.lit(label).alias("dataRowId"), *week_columns(f"{measure}_", zero_fill=True))


def measure_series_struct(measure: str, label: str) -> Column:
    """The nested form ``{dataRowId, dataRow{W1..W52}}`` of one pivoted measure."""
    return measure_struct(label, week_struct(prefix=f"{measure}_", zero_fill=True))
