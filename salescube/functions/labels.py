"""Labels of the report: week tags, segment columns and the report key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting grain: one segment per distinct combination of these raw values.
SEGMENT = ["year", "channel", "division", "gender", "category"]
# The four label columns of a segment, without the year.
SEGMENT_LABELS = ["channel", "division", "gender", "category"]
# Number of weeks in a report year; season weeks outside 1..WEEKS are not reported.
WEEKS = 52
# Week column names of the wide report, in week order.
WEEK_COLUMNS = [f"W{n}" for n in range(1, WEEKS + 1)]
# Row labels of the two measure series of a weekly document, revenue first.
NET_SALES_LABEL = "Net Sales"
SALES_UNITS_LABEL = "Sales Units"
# Column names the yearly report is written with.
YEARLY_NET_NAME = "Net Sales"
YEARLY_UNITS_NAME = "Sales (Units)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_tag(week_number: str | Column) -> Column:
    """'W' followed by the unpadded week number; NULL in, NULL out."""
    return F.concat(F.lit("W"), _col(week_number).cast("string"))


def week_number_of_tag(tag: str | Column) -> Column:
    """The number in a week tag ('W12' -> 12)."""
    return F.substring(_col(tag), 2, 3).cast("int")


def unique_key(
    year: str | Column = "year",
    channel: str | Column = "channel",
    division: str | Column = "division",
    gender: str | Column = "gender",
    category: str | Column = "category",
) -> Column:
    """Report key ``year_CHANNEL_DIVISION_GENDER_CATEGORY``.

    Labels are upper-cased (Unicode-aware, so 'ß' becomes 'SS') but not trimmed,
    and NULL parts are skipped. Distinct segments can share a key, so the key is
    a label only; the reports group by the five raw columns.
    """
    return F.concat_ws(
        "_",
        _col(year).cast("string"),
        F.upper(_col(channel)),
        F.upper(_col(division)),
        F.upper(_col(gender)),
        F.upper(_col(category)),
    )


def normalized_label(c: str | Column) -> Column:
    """Label trimmed of surrounding spaces and upper-cased; inner spaces kept."""
    return F.upper(F.trim(_col(c)))
