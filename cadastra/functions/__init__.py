"""Column-level functions: missing-value tokens, lenient numbers and dates, codes, ratios."""

from cadastra.functions.values import (
    ISO_DATE_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
    department_of,
    district_code,
    district_suffix_or_null,
    integral_value,
    is_finite,
    is_number,
    iso_date,
    null_tokens,
    release_of,
    to_integral,
    to_number,
    unit_price,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "department_of",
    "district_code",
    "district_suffix_or_null",
    "integral_value",
    "is_finite",
    "is_number",
    "iso_date",
    "null_tokens",
    "release_of",
    "to_integral",
    "to_number",
    "unit_price",
]
