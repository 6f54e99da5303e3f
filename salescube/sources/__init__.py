"""Inputs and outputs: raw readers, typed tables, the week domain and sinks."""

from salescube.sources.raw import (
    CALENDAR_TABLE,
    PRODUCT_TABLE,
    REQUESTS_TABLE,
    SALES_TABLE,
    STORE_TABLE,
    MissingColumnError,
    RawInputs,
    read_csv_strings,
    read_raw,
    read_raw_inputs,
    require_columns,
    table_path,
)
from salescube.sources.sinks import (
    UnsupportedFormatError,
    check_format,
    path_exists,
    replace_partition,
    replace_partitions,
    shared_work_dir,
    write_clustered,
    write_per_key,
    write_table,
)
from salescube.sources.typed import (
    StarInputs,
    calendar_week_tags,
    load_star_inputs,
    type_inputs,
    typed_calendar,
    typed_product,
    typed_sales,
    typed_store,
    week_domain,
    week_domain_days,
)

__all__ = [
    "CALENDAR_TABLE",
    "PRODUCT_TABLE",
    "REQUESTS_TABLE",
    "SALES_TABLE",
    "STORE_TABLE",
    "MissingColumnError",
    "RawInputs",
    "StarInputs",
    "UnsupportedFormatError",
    "calendar_week_tags",
    "check_format",
    "load_star_inputs",
    "path_exists",
    "read_csv_strings",
    "read_raw",
    "read_raw_inputs",
    "replace_partition",
    "replace_partitions",
    "require_columns",
    "shared_work_dir",
    "table_path",
    "type_inputs",
    "typed_calendar",
    "typed_product",
    "typed_sales",
    "typed_store",
    "week_domain",
    "week_domain_days",
    "write_clustered",
    "write_per_key",
    "write_table",
]
