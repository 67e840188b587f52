"""Column-level helpers: text cleaning, dates, numbers and rounding."""

from chainlens.functions.numeric import (
    nan_to_null,
    nulls_for_nan,
    round_floats,
    round_half_even,
    sum_or_zero,
)
from chainlens.functions.text import (
    clean_symbol,
    csv_cells,
    parse_cell,
    parse_mdy_date,
    parse_number,
    parse_percent,
    parse_plain_number,
    parse_ymd_date,
    strip_space,
)

__all__ = [
    "clean_symbol",
    "csv_cells",
    "nan_to_null",
    "nulls_for_nan",
    "parse_cell",
    "parse_mdy_date",
    "parse_number",
    "parse_percent",
    "parse_plain_number",
    "parse_ymd_date",
    "round_floats",
    "round_half_even",
    "strip_space",
    "sum_or_zero",
]
