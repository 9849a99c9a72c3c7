"""Column expressions used by the table builds.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never call Python per row.
"""

from tidewater.functions.text import (
    code,
    decode,
    match_key,
    prefer,
    remove_chars,
    split_key,
    standardize,
    strip_prefix,
    trim_spaces,
)
from tidewater.functions.dates import int_to_date, month_start, null_if_after
from tidewater.functions.measures import repair_amount, repair_price

__all__ = [
    "code",
    "decode",
    "match_key",
    "prefer",
    "remove_chars",
    "split_key",
    "standardize",
    "strip_prefix",
    "trim_spaces",
    "int_to_date",
    "month_start",
    "null_if_after",
    "repair_amount",
    "repair_price",
]
