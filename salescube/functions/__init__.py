"""Column expressions shared by the operators: parsing, labels, dates, series."""

from salescube.functions.dates import (
    days_from_day_to_load,
    iso_day_number,
    loaded_before_day_offset,
    utc_date,
    utc_day_number,
)
from salescube.functions.labels import (
    NET_SALES_LABEL,
    SALES_UNITS_LABEL,
    SEGMENT,
    SEGMENT_LABELS,
    WEEK_COLUMNS,
    WEEKS,
    YEARLY_NET_NAME,
    YEARLY_UNITS_NAME,
    normalized_label,
    unique_key,
    week_number_of_tag,
    week_tag,
)
from salescube.functions.parsing import (
    is_decimal_text,
    is_integer_text,
    lenient_bigint,
    lenient_double,
    lenient_int,
    lenient_integer,
)

__all__ = [
    "NET_SALES_LABEL",
    "SALES_UNITS_LABEL",
    "SEGMENT",
    "SEGMENT_LABELS",
    "WEEK_COLUMNS",
    "WEEKS",
    "YEARLY_NET_NAME",
    "YEARLY_UNITS_NAME",
    "days_from_day_to_load",
    "is_decimal_text",
    "is_integer_text",
    "iso_day_number",
    "lenient_bigint",
    "lenient_double",
    "lenient_int",
    "lenient_integer",
    "loaded_before_day_offset",
    "normalized_label",
    "unique_key",
    "utc_date",
    "utc_day_number",
    "week_number_of_tag",
    "week_tag",
]
