"""Column expressions built from Spark's native functions."""

from quarry.functions.booleans import lenient_bool
from quarry.functions.dates import (
    calendar_fields,
    lenient_date,
    lenient_timestamp,
    quarter_label,
    unpadded_us_timestamp,
    weekday_monday0,
)
from quarry.functions.fields import (
    compose_key,
    extract_coordinates,
    flag_any_tag,
    flag_pattern,
    parse_timestamps,
    percent_label,
    range_label_to_number,
    ratio,
    slice_field,
)
from quarry.functions.hashing import seeded_hash
from quarry.functions.numeric import erfc_approx, pearson, rate_pct, safe_ratio
from quarry.functions.text import (
    amount_or_zero,
    clean_numeric_text,
    count_non_ascii,
    empty_to_null,
    first_year,
    lower_email,
    normalize_text,
    phone_digits,
    split_comma_list,
    split_tag_text,
    split_words,
    tokenize,
)

__all__ = [
    "amount_or_zero",
    "compose_key",
    "extract_coordinates",
    "flag_any_tag",
    "flag_pattern",
    "parse_timestamps",
    "percent_label",
    "range_label_to_number",
    "ratio",
    "slice_field",
    "calendar_fields",
    "clean_numeric_text",
    "count_non_ascii",
    "empty_to_null",
    "erfc_approx",
    "first_year",
    "lenient_bool",
    "lenient_date",
    "lenient_timestamp",
    "lower_email",
    "normalize_text",
    "pearson",
    "phone_digits",
    "quarter_label",
    "rate_pct",
    "safe_ratio",
    "seeded_hash",
    "split_comma_list",
    "split_tag_text",
    "split_words",
    "tokenize",
    "unpadded_us_timestamp",
    "weekday_monday0",
]
