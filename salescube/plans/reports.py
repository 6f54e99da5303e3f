"""The sales report: yearly flat rows and weekly nested documents.

Both granularities share one plan up to the aggregation::

    sales ⋈ calendar (weeks 1-52) ⋈ store ⋈ product (optional division filter)
      ├─ yearly: group by segment → sums → key
      └─ weekly: group by segment → pivot W1..W52 on both measures → zero fill → nest → key

The segment is (year, channel, division, gender, category) with raw values;
the report key is only a label, since distinct segments may share it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import (
    NET_SALES_LABEL,
    SALES_UNITS_LABEL,
    SEGMENT,
    WEEK_COLUMNS,
    YEARLY_NET_NAME,
    YEARLY_UNITS_NAME,
    measure_array,
    unique_key,
)
from salescube.operators.aggregates import segment_totals
from salescube.operators.star import enriched_sales
from salescube.operators.weeks import measure_series_struct, week_columns, week_pivot
from salescube.sources import (
    StarInputs,
    calendar_week_tags,
    load_star_inputs,
    read_raw_inputs,
    typed_calendar,
    typed_product,
    typed_sales,
    typed_store,
    write_clustered,
    write_per_key,
    write_table,
)

YEARLY_COLUMNS = ["uniqueKey", "year", "channel", "division", "gender", "category", "netSales", "salesUnits"]
WEEKLY_DOCUMENT_COLUMNS = ["uniqueKey", "year", "channel", "division", "gender", "category", "dataRows"]
WEEKLY_ROW_COLUMNS = ["uniqueKey", *SEGMENT, "dataRowId", *WEEK_COLUMNS]
GRANULARITIES = ("Weekly", "Yearly")


def enriched_from_inputs(
    inputs: StarInputs, divisions: Sequence[str] | None = None, calendar_extra: Sequence[str] = ()
) -> DataFrame:
    """The enriched sales lines of typed inputs, optionally for some divisions."""
    return enriched_sales(
        inputs.sales, calendar_week_tags(inputs.calendar), inputs.store, inputs.product, divisions, calendar_extra
    )


def load_enriched(
    spark: SparkSession,
    base_path: str,
    divisions: Sequence[str] | None = None,
    sales_extra: Sequence[str] = (),
    calendar_extra: Sequence[str] = (),
) -> DataFrame:
    """Read the four raw inputs from ``base_path`` and return enriched lines.

    ``sales_extra`` and ``calendar_extra`` name raw columns (such as the load
    time or the ISO calendar date) to carry through to the enriched lines.
    """
    raw = read_raw_inputs(spark, base_path)
    inputs = StarInputs(
        sales=typed_sales(raw.sales, tuple(sales_extra)),
        calendar=typed_calendar(raw.calendar, tuple(calendar_extra)),
        store=typed_store(raw.store),
        product=typed_product(raw.product),
    )
    return enriched_from_inputs(inputs, divisions, calendar_extra)


def yearly_report(enriched: DataFrame) -> DataFrame:
    """One flat row per segment: summed revenue and units (NULL if all NULL)."""
    return segment_totals(enriched).select(*YEARLY_COLUMNS)


def yearly_output(report: DataFrame) -> DataFrame:
    """The yearly rows with the column names they are delivered under."""
    return report.withColumnRenamed("netSales", YEARLY_NET_NAME).withColumnRenamed("salesUnits", YEARLY_UNITS_NAME)


def yearly_from_output(written: DataFrame) -> DataFrame:
    """Delivered yearly rows back under the report's column names."""
    return (
        written.withColumnRenamed(YEARLY_NET_NAME, "netSales")
        .withColumnRenamed(YEARLY_UNITS_NAME, "salesUnits")
        .select(*YEARLY_COLUMNS)
    )


def weekly_pivot(enriched: DataFrame) -> DataFrame:
    """Revenue and units per segment pivoted into ``{measure}_W1..W52`` columns."""
    return week_pivot(enriched, SEGMENT, {"netSales": F.col("netSales"), "salesUnits": F.col("salesUnits")})


def weekly_documents(enriched: DataFrame) -> DataFrame:
    """One nested document per segment.

    ``dataRows`` holds two series, 'Net Sales' then 'Sales Units', each a struct
    of 52 DOUBLE cells with 0.0 where the segment sold nothing that week.
    """
    return weekly_pivot(enriched).select(
        unique_key().alias("uniqueKey"),
        *SEGMENT,
        measure_array(
            measure_series_struct("netSales", NET_SALES_LABEL),
            measure_series_struct("salesUnits", SALES_UNITS_LABEL),
        ).alias("dataRows"),
    )


def weekly_rows(enriched: DataFrame) -> DataFrame:
    """The weekly documents flattened: two rows per segment, one per series."""
    pivoted = weekly_pivot(enriched)
    series = [
        F.struct(F.lit(label).alias("dataRowId"), *week_columns(f"{measure}_", zero_fill=True))
        for measure, label in (("netSales", NET_SALES_LABEL), ("salesUnits", SALES_UNITS_LABEL))
    ]
    return pivoted.select(unique_key().alias("uniqueKey"), *SEGMENT, F.inline(F.array(*series)))


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Nested weekly documents as flat rows (the inverse of nesting)."""
    return documents.select(
        "uniqueKey", *SEGMENT, F.inline("dataRows")
    ).select("uniqueKey", *SEGMENT, "dataRowId", *[F.col(f"dataRow.{w}").alias(w) for w in WEEK_COLUMNS])


def sales_report(
    inputs: StarInputs,
    granularity: str,
    divisions: Sequence[str] | None = None,
) -> DataFrame:
    """The report at one granularity: weekly documents or yearly rows."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, not {granularity!r}")
    enriched = enriched_from_inputs(inputs, divisions)
    return weekly_documents(enriched) if granularity == "Weekly" else yearly_report(enriched)


def write_report(
    report: DataFrame,
    granularity: str,
    output_path: str,
    fmt: str = "json",
    mode: str = "errorifexists",
    folder_per_key: bool = False,
) -> None:
    """Deliver a report.

    Weekly documents are clustered by report key, so one key's documents sit in
    one file; with ``folder_per_key`` each key gets its own folder instead.
    Yearly rows are written under their delivered column names.
    """
    if granularity == "Weekly":
        if folder_per_key:
            write_per_key(report, output_path, key="uniqueKey", fmt=fmt, mode=mode)
        else:
            write_clustered(report, output_path, key="uniqueKey", fmt=fmt, mode=mode)
    else:
        write_table(yearly_output(report), output_path, fmt=fmt, mode=mode)


def week_product_totals(enriched: DataFrame) -> DataFrame:
    """Revenue and units per segment, season week and product.

    Every report, for any choice of divisions, can be summed from these rows:
    the division filter keeps or drops whole product ids, and sums of partial
    sums follow the same NULL rule as sums of lines.
    """
    return enriched.groupBy(*SEGMENT, "weekNumber", "productId").agg(
        F.sum("netSales").alias("netSales"), F.sum("salesUnits").cast("bigint").alias("salesUnits")
    )


def report_from_week_product_totals(
    totals: DataFrame, product: DataFrame, granularity: str, divisions: Sequence[str] | None = None
) -> DataFrame:
    """A report at one granularity from ``week_product_totals`` rows."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, not {granularity!r}")
    kept = totals
    if divisions:
        listed = product.where(F.col("division").isin(list(divisions))).select("productId")
        kept = totals.join(listed, "productId", "left_semi")
    return weekly_documents(kept) if granularity == "Weekly" else yearly_report(kept)


def sales_report_job(
    spark: SparkSession,
    base_path: str,
    divisions: Sequence[str],
    granularity: str,
    output_path: str,
    fmt: str = "json",
    mode: str = "errorifexists",
    input_format: str = "parquet",
    folder_per_key: bool = False,
    file_names: Mapping[str, str] | None = None,
) -> None:
    """Load the four inputs, optionally keep some divisions, report and write.

    ``file_names`` gives the inputs' names below ``base_path`` where they differ from the
    usual ones, such as ``{"pos_sales": "sales.csv"}``.
    An empty ``divisions`` list keeps all divisions. The default save mode
    refuses to write over an existing path. Weekly documents are clustered by
    report key, or written one folder per key with ``folder_per_key``.
    """
    report = sales_report(load_star_inputs(spark, base_path, input_format, file_names), granularity, divisions)
    write_report(report, granularity, output_path, fmt, mode, folder_per_key)
