"""Column expressions shared by the operators; all are built-in Spark functions."""

from tierline.functions.columns import (
    all_of,
    any_of,
    any_token_matches,
    bucket_start,
    interval_micros,
    is_positive,
    is_present,
    token_pattern,
    utc_date,
)

__all__ = [
    "all_of",
    "any_of",
    "any_token_matches",
    "bucket_start",
    "interval_micros",
    "is_positive",
    "is_present",
    "token_pattern",
    "utc_date",
]
